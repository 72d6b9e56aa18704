"""Streaming first-digit audits of trade reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.operators.fit import mad_from_counts
from digit_audit.sources.store import folder_exists, run_folder
from digit_audit.sources.tables import TRADE_PRINTS_SCHEMA, table_glob
from digit_audit.streaming.common import first_digit, positive_price, read_landed, run_to_end, state_on_disk, write_batch

# Reports arrive at most five days after execution; one more day of slack.
DAILY_LATENESS = "6 days"
WINDOW_SCHEMA = "symbol string, window_start timestamp, window_end timestamp, n long, " + ", ".join(
    f"c{b} long" for b in range(1, 10)
)


def stream_trade_digit_counts(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> None:
    """Running first-digit counts per symbol, each trade id counted once.

    Replays are removed by ``dropDuplicates`` on ``trade_id``, whose state
    (one key per trade, spread by hash over all tasks) survives restarts in
    the checkpoint.  It is kept on disk, as it grows with every trade.  Each
    batch's counts go to their own folder.
    """
    prints = read_landed(spark, source, TRADE_PRINTS_SCHEMA, files_per_batch)
    distinct = prints.dropDuplicates(["trade_id"]).where(positive_price())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("symbol", first_digit(F.col("price")).alias("bin")).agg(F.count(F.lit(1)).alias("observed"))
        write_batch(counts, f"{store}/counts", batch_id)

    with state_on_disk(spark):
        run_to_end(distinct, f"{store}/_checkpoint", on_batch)


def stored_trade_digit_counts(spark: SparkSession, store: str) -> DataFrame:
    """Summed counts as ``symbol, bin, observed, n`` with all nine bins per symbol."""
    parts = spark.read.schema("symbol string, bin int, observed long").parquet(f"{store}/counts")
    summed = parts.groupBy("symbol", "bin").agg(F.sum("observed").alias("observed"))
    seen = summed.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "observed"))).alias("seen"), F.sum("observed").alias("n")
    )
    return seen.select("symbol", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("bin"), "seen", "n").select(
        "symbol",
        "bin",
        F.coalesce(F.try_element_at("seen", F.col("bin")), F.lit(0)).cast("long").alias("observed"),
        F.col("n").cast("long").alias("n"),
    )


def streaming_trade_digit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-digit counts per symbol kept while trade reports stream in."""
    store = run_folder(spark, "streaming_trade_digit_counts")
    stream_trade_digit_counts(spark, table_glob(data_dir, "trade_prints"), store)
    return stored_trade_digit_counts(spark, store)


def _window_counts(distinct: DataFrame, duration: str) -> DataFrame:
    d1 = first_digit(F.col("price"))
    return distinct.groupBy("symbol", F.window("trade_ts", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(d1 == b).alias(f"c{b}") for b in range(1, 10)]
    )


def _window_rows(counts: DataFrame) -> DataFrame:
    return counts.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n",
        *[f"c{b}" for b in range(1, 10)],
    )


def stream_daily_price_mad(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> None:
    """Per symbol and UTC day of execution, first-digit counts updated as reports arrive.

    The watermark trails the latest execution time by more than the longest
    reporting delay, so no report is dropped while state for old days is
    released.  Each batch adds the windows it changed; readers take the newest
    version of a window, so a batch that is written again changes nothing.
    """
    prints = read_landed(spark, source, TRADE_PRINTS_SCHEMA, files_per_batch)
    distinct = (
        prints.withWatermark("trade_ts", DAILY_LATENESS)
        .dropDuplicates(["trade_id", "trade_ts"])
        .where(positive_price())
    )
    counts = _window_rows(_window_counts(distinct, "1 day"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{store}/windows", batch_id)

    run_to_end(counts, f"{store}/_checkpoint", on_batch, output_mode="update")


def stored_window_mads(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of every window: ``symbol, window_start, window_end, n, mad_1``."""
    versions = spark.read.schema(f"{WINDOW_SCHEMA}, batch long").parquet(f"{store}/windows")
    counts = F.struct("n", *[f"c{b}" for b in range(1, 10)])
    newest = versions.groupBy("symbol", "window_start", "window_end").agg(F.max_by(counts, "batch").alias("newest"))
    return newest.select("symbol", "window_start", "window_end", "newest.*").select("symbol", "window_start", "window_end", "n", mad_from_counts().alias("mad_1"))


def streaming_daily_price_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily first-digit MAD per symbol, kept current as trade reports stream in."""
    store = run_folder(spark, "streaming_daily_price_mad")
    stream_daily_price_mad(spark, table_glob(data_dir, "trade_prints"), store)
    return stored_window_mads(spark, store)


def stream_hourly_closed_windows(
    spark: SparkSession, source: str, store: str, lateness: str = "2 hours", files_per_batch: int | None = None
) -> None:
    """Hourly first-digit counts per symbol, emitted once when a window closes.

    Append mode with a watermark of ``lateness``: a window is written when the
    watermark passes its end, and reports arriving after that are dropped.
    Replays within the lateness limit are removed.
    """
    prints = read_landed(spark, source, TRADE_PRINTS_SCHEMA, files_per_batch)
    # Whether a report is late depends on the report alone, not on how reports fall into batches.
    closes_at = F.window("trade_ts", "1 hour").end + F.expr(f"INTERVAL {lateness}")
    prints = prints.withColumn("closes_at", closes_at).where("ingested_at <= closes_at").drop("closes_at")
    distinct = prints.withWatermark("trade_ts", lateness).dropDuplicates(["trade_id", "trade_ts"]).where(positive_price())
    counts = _window_rows(_window_counts(distinct, "1 hour"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{store}/closed", batch_id)

    run_to_end(counts, f"{store}/_checkpoint", on_batch, output_mode="append")


def streaming_watermarked_window_benford(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's hourly first-digit MAD, emitted once its window has closed."""
    store = run_folder(spark, "streaming_watermarked_window_benford")
    stream_hourly_closed_windows(spark, table_glob(data_dir, "trade_prints"), store)
    if not folder_exists(spark, f"{store}/closed"):
        return spark.createDataFrame([], "symbol string, window_start timestamp, window_end timestamp, n long, mad_1 double")
    rows = spark.read.schema(WINDOW_SCHEMA).parquet(f"{store}/closed")
    return rows.select("symbol", "window_start", "window_end", "n", mad_from_counts().alias("mad_1"))
