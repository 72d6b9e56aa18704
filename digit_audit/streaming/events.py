"""Streaming first-digit histograms of event values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from digit_audit.functions.dates import utc_hour
from digit_audit.functions.digits import is_positive_finite
from digit_audit.sources.store import run_folder
from digit_audit.sources.tables import table_glob
from digit_audit.streaming.common import first_digit, read_landed, run_to_end, write_batch

EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
    ]
)


def stream_event_histograms(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> None:
    """Hourly first-digit counts per event type, no event dropped as late.

    Counts are additive, so each batch writes its own partial counts and the
    table is their sum: no state store, and any batching gives the same sums.
    """
    events = read_landed(spark, source, EVENTS_SCHEMA, files_per_batch)
    kept = events.where(F.col("ts").isNotNull() & is_positive_finite(F.col("value"))).select(
        "event_type",
        utc_hour("ts").alias("window_start"),
        first_digit(F.col("value")).alias("bin"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("event_type", "window_start", "bin").agg(F.count(F.lit(1)).alias("observed"))
        write_batch(counts, f"{store}/counts", batch_id)

    run_to_end(kept, f"{store}/_checkpoint", on_batch)


def stored_event_histograms(spark: SparkSession, store: str) -> DataFrame:
    parts = spark.read.schema("event_type string, window_start timestamp, bin int, observed long").parquet(f"{store}/counts")
    summed = parts.groupBy("event_type", "window_start", "bin").agg(F.sum("observed").alias("observed"))
    per_window = summed.groupBy("event_type", "window_start").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "observed"))).alias("seen")
    )
    return per_window.select("event_type", "window_start", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("bin"), "seen").select(
        "event_type", "window_start", "bin", F.coalesce(F.try_element_at("seen", F.col("bin")), F.lit(0)).cast("long").alias("observed")
    )


def streaming_event_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """First digits of event values per event type and hour, counted as events stream in."""
    store = run_folder(spark, "streaming_event_histograms")
    stream_event_histograms(spark, table_glob(data_dir, "events"), store)
    return stored_event_histograms(spark, store)
