"""Audits that use the listing master: unlisted activity, attribution, sectors, exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digit_audit.functions.dates import utc_date
from digit_audit.operators.series import measure_values
from digit_audit.operators.verdicts import series_verdicts
from digit_audit.plans.audit import run_audit
from digit_audit.sources.listings import attribute_listing, broadcast_if_small, latest_listing, unlisted_rows
from digit_audit.sources.quotes import START_DATE, current_bars, normalize_symbol, valid_close
from digit_audit.sources.tables import read_table


def unlisted_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and quote bars whose symbol has no listing active on that day."""
    listings = read_table(spark, data_dir, "listings")
    trades = read_table(spark, data_dir, "trade_prints").select(
        F.lit("trade").alias("source"), "symbol", utc_date("trade_ts").alias("day")
    )
    quotes = read_table(spark, data_dir, "quote_landing").where(F.col("date").isNotNull()).select(
        F.lit("quote").alias("source"), normalize_symbol(F.col("symbol")).alias("symbol"), F.col("date").alias("day")
    )
    rows = trades.unionByName(quotes)
    unlisted = unlisted_rows(rows, listings, "day")
    return unlisted.groupBy("source", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def _attributed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = current_bars(read_table(spark, data_dir, "quote_landing"))
    return attribute_listing(bars, read_table(spark, data_dir, "listings"))


def bar_listing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current bar with the listing active for its symbol that day."""
    return _attributed_bars(spark, data_dir).select("symbol", "date", "listing_id", "exchange", "sector")


def sector_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes and volumes pooled by the sector of the listing active each day."""
    bars = _attributed_bars(spark, data_dir).where(F.col("listing_id").isNotNull() & valid_close(F.col("close")))
    values = measure_values(bars, ["sector"], {"close": "close", "volume": "volume"})
    audit = run_audit(values, ["sector", "measure"])
    return series_verdicts(audit.stats, audit.keys).select("sector", "measure", "n", "mad_1", "final_grade")


def current_series_verdicts(bars: DataFrame) -> DataFrame:
    """Seven grades and a verdict per close and volume series of current bars."""
    kept = bars.where((F.col("date") >= F.lit(START_DATE)) & valid_close(F.col("close")))
    values = measure_values(kept, ["symbol"], {"close": "close", "volume": "volume"})
    audit = run_audit(values, ["symbol", "measure"])
    return series_verdicts(audit.stats, audit.keys)


def exchange_verdict_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series per listing exchange and verdict, with exchange and overall totals."""
    bars = current_bars(read_table(spark, data_dir, "quote_landing"))
    verdicts = current_series_verdicts(bars)
    exchange = broadcast_if_small(latest_listing(read_table(spark, data_dir, "listings")).select("symbol", "exchange"))
    rows = verdicts.join(exchange, "symbol", "left").select(
        F.coalesce("exchange", F.lit("unlisted")).alias("exchange"),
        F.coalesce("final_grade", F.lit("undetermined")).alias("final_grade"),
    )
    rolled = rows.rollup("exchange", "final_grade").agg(
        F.count(F.lit(1)).alias("n_series"), F.grouping_id().alias("gid")
    )
    grouping = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(grouping.cast("int").alias("grouping"), "exchange", "final_grade", "n_series")


def sector_yearly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes and volumes pooled by listing sector and calendar year, graded per year.

    Shows whether a sector's prices and volumes conform year after year or
    only in some periods; bars count under the sector of the listing active on
    their day.
    """
    bars = _attributed_bars(spark, data_dir).where(F.col("listing_id").isNotNull() & valid_close(F.col("close")))
    values = measure_values(bars.withColumn("year", F.year("date")), ["sector", "year"], {"close": "close", "volume": "volume"})
    audit = run_audit(values, ["sector", "year", "measure"])
    verdicts = series_verdicts(audit.stats, audit.keys)
    return verdicts.select("sector", "measure", F.col("year").cast("int").alias("year"), "n", "mad_1", "final_grade")


def listing_gaps(listings: DataFrame) -> DataFrame:
    """Gaps between consecutive listings of a reused ticker: ``symbol, gap_start, gap_end``.

    A gap runs from the day after one listing's ``delisted_on`` to the day
    before the next listing's ``listed_on``; only gaps of at least one day count.
    """
    w = Window.partitionBy("symbol").orderBy("listed_on", "listing_id")
    ordered = listings.select("symbol", "listed_on", "delisted_on", F.lead("listed_on").over(w).alias("next_listed_on"))
    gaps = ordered.where(F.col("delisted_on").isNotNull() & F.col("next_listed_on").isNotNull()).select(
        "symbol", F.date_add("delisted_on", 1).alias("gap_start"), F.date_sub("next_listed_on", 1).alias("gap_end")
    )
    return gaps.where(F.col("gap_start") <= F.col("gap_end"))


def listing_gap_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and quote bars dated inside the gap between two listings of a reused ticker.

    Activity between listings belongs to no instrument, so it points at stale
    feeds or mis-mapped tickers.  Gaps are a small table (at most one per
    listing) and are broadcast after a size check.
    """
    gaps = broadcast_if_small(listing_gaps(read_table(spark, data_dir, "listings")).withColumnRenamed("symbol", "g_symbol"))
    trades = read_table(spark, data_dir, "trade_prints").select(
        F.lit("trade").alias("source"), "symbol", utc_date("trade_ts").alias("day")
    )
    quotes = read_table(spark, data_dir, "quote_landing").where(F.col("date").isNotNull()).select(
        F.lit("quote").alias("source"), normalize_symbol(F.col("symbol")).alias("symbol"), F.col("date").alias("day")
    )
    rows = trades.unionByName(quotes)
    cond = (F.col("symbol") == F.col("g_symbol")) & F.col("day").between(F.col("gap_start"), F.col("gap_end"))
    inside = rows.join(gaps, cond)
    return inside.groupBy("source", "symbol", "gap_start", "gap_end").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
