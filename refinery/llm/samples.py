"""Drawing bounded training samples and splitting rows for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(key: str, folds: int) -> Column:
    """Remainder of the checksum of an id's text, a stable way to split rows."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def spread_pieces(text: str, chars: int, pieces: int = 20) -> Column:
    """The text itself up to ``chars`` characters, else that much of it in pieces spread evenly from start to end."""
    size, length = chars // pieces, F.char_length(text)
    start = lambda i: (i * (length - size) / (pieces - 1)).cast("int") + 1
    parts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.col(text).substr(start(i), F.lit(size)))
    return F.when(length <= chars, F.col(text)).otherwise(F.array_join(parts, " "))


def sample_rows(df: DataFrame, key: str, rows: int) -> list:
    """At most about ``rows`` rows, picked by a hash of ``key`` and so the same in every run.

    Only the key column is read to size the sample; the texts of the picked
    rows alone reach the driver.
    """
    total = df.select(key).count()
    grain = 10_000_000
    share = min(grain, int(grain * rows / max(total, 1)) + 1)
    picked = df.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(grain)) < share)
    return sorted(picked.limit(2 * rows).collect())
