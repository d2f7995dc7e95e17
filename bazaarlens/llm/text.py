"""Shared text helpers: what a word is, and Arrow batches as Python values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return. ``bytes.split()`` splits at the same six.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = b" \t\n\r\x0b\x0c"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def as_bytes(text: str) -> Column:
    """A text column as UTF-8 bytes, null as empty; bytes also carry malformed text safely."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the values of a binary column sum to about ``max_bytes``.

    A single longer value makes a slice of its own.
    """
    for batch in batches:
        sizes = [len(v) for v in batch.column(column).to_pylist()] if batch.num_rows else []
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)
        # Workers live on between tasks; what they no longer use goes back to the machine.
        pa.default_memory_pool().release_unused()
