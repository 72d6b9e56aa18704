"""How complete and how clean the vendor's quote feed is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.functions.dates import utc_date
from digit_audit.sources.listings import broadcast_if_small
from digit_audit.sources.quotes import corrected_bars, current_bars, validate_quotes
from digit_audit.sources.tables import read_table


def covered_days(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """``listing_id, symbol, day``: every trading day that each listing covers."""
    trading = calendar.select(F.col("trading_day").alias("day")).distinct()
    last = F.lit(trading.agg(F.max("day")).first()[0]).cast("date")
    until = F.least(F.col("delisted_on"), last)
    spans = listings.where(F.col("listed_on") <= until)
    return spans.select("listing_id", "symbol", F.explode(F.sequence("listed_on", until)).alias("day")).join(broadcast_if_small(trading), "day", "left_semi")


def listing_days(listings: DataFrame, calendar: DataFrame, landing: DataFrame) -> DataFrame:
    """``covered_days`` with ``has_bar`` and the bar's ``volume``; listings without a symbol have no bars."""
    bars = current_bars(landing).select("symbol", F.col("date").alias("day"), "volume", F.lit(True).alias("has_bar"))
    return covered_days(listings, calendar).join(bars, ["symbol", "day"], "left")


def _listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_days(*[read_table(spark, data_dir, t) for t in ("listings", "trading_calendar", "quote_landing")])


def listing_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and year, trading days without a bar, and with a bar but no volume."""
    return (
        _listing_days(spark, data_dir)
        .groupBy("listing_id", "symbol", F.year("day").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col("has_bar").isNull()).alias("n_missing"),
            F.count_if(F.col("volume") == 0).alias("n_halted"),
        )
    )


def monthly_scorecard(landing: DataFrame, days: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Counts per month of what was expected from the feed and what arrived; ``days`` as from ``listing_days``.

    Rows without a date count in the UTC month in which they arrived.
    """

    def monthly(rows: DataFrame, day: Column, **counts: Column) -> DataFrame:
        return rows.groupBy(F.trunc(day, "month").alias("month")).agg(*[F.count_if(c).alias(name) for name, c in counts.items()])

    day, reason = F.coalesce("date", utc_date("ingested_at")), F.col("reason")
    parts = [
        monthly(days, F.col("day"), n_expected=F.lit(True), n_missing=F.col("has_bar").isNull()),
        monthly(
            validate_quotes(landing),
            day,
            n_rows=F.lit(True),
            n_rejected=reason.isin("missing_date", "bad_close", "high_below_low"),
            n_repeats=reason == "repeat",
            n_late=F.datediff(utc_date("ingested_at"), F.col("date")) > late_after_days,
        ),
        monthly(corrected_bars(landing), F.col("date"), n_corrected=F.lit(True)),
    ]
    names = [c for p in parts for c in p.columns[1:]]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])


def vendor_feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars expected, missing, rejected, repeated, late and corrected, month by month."""
    return monthly_scorecard(read_table(spark, data_dir, "quote_landing"), _listing_days(spark, data_dir))
