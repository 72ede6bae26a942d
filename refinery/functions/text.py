"""Text cleaning rules as Spark Column expressions.

Every function maps a Column to a Column, is built only from Spark's own
functions (so it runs inside whole-stage codegen) and returns NULL for NULL.
"Trim" here always means Spark's ``trim``: outer U+0020 spaces only, so tabs
and other white space survive, which the cleaning rules rely on.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces; tabs and other white space are kept."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Lower-case everything, then upper-case each character at the start or after a space.

    Only U+0020 starts a word, so ``USB-C cable`` becomes ``Usb-c Cable`` and a
    tab-led word keeps its lower-case first letter.
    """
    return F.initcap(_col(c))


def title_case_trimmed(c: Column | str) -> Column:
    """Title case, then outer spaces trimmed (names, cities, categories)."""
    return F.trim(F.initcap(_col(c)))


def lower_trimmed(c: Column | str) -> Column:
    """Lower-case, then trim; used for e-mail addresses, which are not validated."""
    return F.trim(F.lower(_col(c)))


def trimmed_lower(c: Column | str) -> Column:
    """Trim, then lower-case; used for order status, where every value passes."""
    return F.lower(F.trim(_col(c)))


def map_aliases(
    c: Column | str,
    aliases: Mapping[str, Iterable[str]],
    fallback: Column | None = None,
) -> Column:
    """Replace whole values, compared case-blind, by their canonical spelling.

    ``aliases`` maps each canonical value to the lower-case spellings that mean
    it.  Values that match no spelling become ``fallback`` (default: the input).
    """
    c = _col(c)
    key = F.lower(c)
    expr = None
    for canonical, spellings in aliases.items():
        cond = key.isin([s.lower() for s in spellings])
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    other = c if fallback is None else fallback
    return other if expr is None else expr.otherwise(other)


def classify_by_substring(
    c: Column | str,
    rules: Iterable[tuple[str, str]],
    fallback: Column | None = None,
) -> Column:
    """First case-blind substring rule that matches decides the class.

    ``rules`` is an ordered list of ``(needle, label)`` pairs.  Matching is on
    ``lower(c)`` with exact letters, so an accented letter never matches its
    plain form.
    """
    c = _col(c)
    key = F.lower(c)
    expr = None
    for needle, label in rules:
        cond = key.contains(needle.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    other = c if fallback is None else fallback
    return other if expr is None else expr.otherwise(other)


def null_if_token(c: Column | str, *tokens: str) -> Column:
    """NULL when the whole value equals one of ``tokens`` case-blind, else the value.

    No trimming happens here; callers trim first where the rule says so.
    """
    c = _col(c)
    return F.when(~F.lower(c).isin([t.lower() for t in tokens]), c)
