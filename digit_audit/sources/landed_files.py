"""Rows of landed files, stored together and published one file after the other.

Storing writes the rows of all files that are not stored yet in one job; such a
write counts once it is complete.  Publishing then advances a marker file by file,
in order of arrival.  Readers take the rows up to the marker, so after each step
they see the table as it stands with that file.  Nothing stored is ever replaced: a
stop at any point leaves a table that the next run carries on from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.sources.listings import broadcast_if_small
from digit_audit.sources.store import VersionedTable


def with_arrival(landing: DataFrame) -> DataFrame:
    """``landing`` with ``arrived_at``, the earliest time at which a row's file was loaded.

    One row per file is joined back, so the rows of a large file stay spread over tasks.
    """
    arrivals = landing.groupBy("source_file").agg(F.min("ingested_at").alias("arrived_at"))
    return landing.join(broadcast_if_small(arrivals), "source_file").select(*landing.columns, "arrived_at")


class LandedFiles:
    """Stored rows with ``source_file`` and ``arrived_at``, and the marker of what is published."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows = VersionedTable(spark, f"{path.rstrip('/')}/rows")
        self.marker = VersionedTable(spark, f"{path.rstrip('/')}/published")

    def stored(self) -> DataFrame | None:
        versions = self.rows.versions()
        if not versions:
            return None
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(self.rows.version_path(v)) for v in versions])

    def store(self, rows: DataFrame) -> None:
        """Add the rows of files that are not stored yet."""
        known = self.stored()
        if known is not None:
            rows = rows.join(known.select("source_file").distinct(), "source_file", "left_anti")
        if known is None or not rows.isEmpty():
            self.rows.write(rows)

    def _last(self) -> tuple[int, str] | None:
        versions = self.marker.versions()
        if not versions:
            return None
        # A line that a stop cut short lacks its end and does not count.
        lines = self.spark.read.text([f"{self.marker.version_path(v)}/files" for v in versions]).where("value LIKE '% ;'")
        parts = F.split(F.col("value"), " ", 2)
        last = lines.agg(F.max(F.struct(parts[0].cast("long").alias("at"), F.expr("left(split(value, ' ', 2)[1], length(split(value, ' ', 2)[1]) - 2)").alias("name"))).alias("last")).first()["last"]
        return None if last is None else (last["at"], last["name"])

    def _beyond(self, rows: DataFrame, last: tuple[int, str]) -> DataFrame:
        at = F.struct(F.unix_micros("arrived_at"), "source_file")
        return rows.where(at > F.struct(F.lit(last[0]).cast("long"), F.lit(last[1])))

    def publish(self, max_files: int | None = None) -> int:
        """Publish stored files in order of arrival, at most ``max_files``; returns how many."""
        rows, last = self.stored(), self._last()
        pending = rows if last is None else self._beyond(rows, last)
        files = pending.select(F.unix_micros("arrived_at").alias("at"), "source_file").distinct().orderBy("at", "source_file")
        target = self.marker.version_path((self.marker.current_version() or 0) + 1)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(target).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        marker, done = fs.create(path(f"{target}/files"), True), 0
        fs.create(path(f"{target}/_SUCCESS"), True).close()
        for row in (files if max_files is None else files.limit(max_files)).toLocalIterator():
            # Each line moves the marker on by one file.
            marker.write(bytearray(f"{row['at']} {row['source_file']} ;\n".encode()))
            marker.hflush()
            done += 1
        marker.close()
        return done

    def published(self) -> DataFrame:
        """The rows of published files."""
        rows, last = self.stored(), self._last()
        if last is None:
            return rows.limit(0)
        at = F.struct(F.unix_micros("arrived_at"), "source_file")
        return rows.where(at <= F.struct(F.lit(last[0]).cast("long"), F.lit(last[1])))
