"""Small helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digit_audit.sources.store import run_folder


def text_or_empty(column: str) -> Column:
    """The text column, a missing text counting as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    Later steps then survive lost executors, and the planner knows the table's size.
    """
    path = run_folder(df.sparkSession, "corpus_steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_slices(data: bytes, size: int = 1 << 19) -> Iterator[list[bytes]]:
    """The words of ``data``, cut at spaces and taken from about ``size`` bytes at a time."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
