"""Reading CSV files that each have a header of their own.

Spark's CSV reader takes one list of columns for all files and goes by position.
Here every field goes to the column that its own file's header names, whatever
the order, and records with fewer or more fields than their header are marked.

A file is read whole by one task, because quoted line breaks keep it from being
split; its records leave the task in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A field and what ends it.  Quotes count only where they enclose the whole field.
FIELD = re.compile(r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^,\n]*?))(,|\r?\n|\Z)')
RECORDS_AT_ONCE = 20_000


def split_records(text: str) -> Iterator[list[str]]:
    """The records of a file, the header first; empty lines are skipped.

    LF or CRLF ends a record.  Quoted fields may hold commas, line breaks and
    doubled quotes.
    """
    at = 0
    while at < len(text):
        end = text.find("\n", at)
        end = len(text) if end < 0 else end
        if text.find('"', at, end) < 0:
            line, at = text[at:end].removesuffix("\r"), end + 1
            if line:
                yield line.split(",")
            continue
        record, mark = [], ","
        while mark == ",":
            quoted, plain, mark = (found := FIELD.match(text, at)).groups()
            record.append(plain if quoted is None else quoted.replace('""', '"'))
            at = found.end()
        yield record


def place_fields(records: list[list[str]], header: list[str], fields: list[str]) -> list[list[str | None]]:
    """One column for each of ``fields``; empty and missing values, and columns the header lacks, are None."""
    columns = []
    for field in fields:
        at = header.index(field) if field in header else None
        columns.append([None if at is None or at >= len(r) else r[at] or None for r in records])
    return columns


def read_csv_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """The records of all CSV files in a folder: ``fields`` as text, ``landed_at`` and ``malformed``.

    ``landed_at`` is the file's modification time.  Text stays exact, padding
    included, but an empty field is NULL, quoted or not.  A ``malformed``
    record has fewer fields than its header, the missing ones being NULL, or
    more, the surplus at its end being dropped.  Columns that aren't asked for
    are ignored, and a folder without files gives no rows.
    """
    names = [*fields, "landed_at", "malformed"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, landed_at in zip(batch.column("content"), batch.column("modificationTime"), strict=True):
                records = split_records(content.as_buffer().to_pybytes().decode("utf-8-sig", "replace"))
                header = next(records, [])
                while some := list(islice(records, RECORDS_AT_ONCE)):
                    columns = [pa.array(c, pa.string()) for c in place_fields(some, header, fields)]
                    malformed = pa.array([len(record) != len(header) for record in some])
                    yield pa.RecordBatch.from_arrays([*columns, pa.repeat(landed_at, len(some)), malformed], names)

    text = ", ".join(f"{field} string" for field in fields)
    files = spark.read.format("binaryFile").load(path).select("content", F.col("modificationTime"))
    return files.mapInArrow(parse, f"{text}, landed_at timestamp, malformed boolean")
