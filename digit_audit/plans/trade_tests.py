"""Tests of whole trade values: without digit bins, for repeated values, and against the last known bar.

One symbol may hold a large share of all trades.  Equal values are counted before
anything is sorted or joined, and sorting splits a series into slices of its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digit_audit.functions.dates import utc_date
from digit_audit.functions.digits import is_positive_finite, significand
from digit_audit.operators.series import measure_values
from digit_audit.sources.listings import broadcast_if_small
from digit_audit.sources.quotes import normalize_symbol
from digit_audit.sources.tables import read_table
from digit_audit.sources.trades import distinct_trade_values

SERIES = ["symbol", "measure"]
# Slices of the range 0 to 1 in which mantissas are sorted by themselves.
SLICES = 4096


def trade_values(prints: DataFrame) -> DataFrame:
    """``symbol, measure, value``: prices and sizes, one of each per distinct trade id."""
    trades = distinct_trade_values(prints, ("symbol",), ("price", "size"))
    return measure_values(trades, ["symbol"], {"price": "price", "size": "size"}).drop("digits")


def kolmogorov_p_value(n: Column, distance: Column) -> Column:
    """The chance of a Kolmogorov-Smirnov distance at least as large, for many values."""
    t = n * distance * distance
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit(40)), F.lit(0.0), lambda total, j: total + F.when(j % 2 == 1, 2.0).otherwise(-2.0) * F.exp(-2.0 * j * j * t)
    )
    # Below this the sum is 1 to the last digit, but needs ever more terms.
    p = F.when(t < 0.02, 1.0).otherwise(F.least(terms, F.lit(1.0)))
    return F.when(p < 1e-300, 0.0).otherwise(p)


def mantissa_distances(values: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., n, distance, p_value``: how far each series' mantissas are from an even spread.

    A mantissa is the fractional part of a value's base-10 logarithm.  The distance is the
    largest between the share of mantissas up to some x and x itself, just below a jump
    included.
    """
    mantissa = F.log10(significand(F.col("value")))
    counts = values.groupBy(*keys, mantissa.alias("mantissa")).agg(F.count(F.lit(1)).alias("times"))
    counts = counts.withColumn("slice", F.floor(F.col("mantissa") * SLICES))
    slices = counts.groupBy(*keys, "slice").agg(F.sum("times").alias("in_slice"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *[F.col(k).alias(f"slice_{k}") for k in keys],
        F.col("slice").alias("at"),
        F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_slice").over(Window.partitionBy(*keys)).alias("n"),
    )
    same = F.col("slice") == F.col("at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"slice_{k}"))
    within = Window.partitionBy(*keys, "slice").orderBy("mantissa")
    up_to = F.col("before") + F.sum("times").over(within)
    x = F.col("mantissa")
    gap = F.greatest(F.abs(F.col("up_to") / F.col("n") - x), F.abs((F.col("up_to") - F.col("times")) / F.col("n") - x))
    found = counts.join(slices, same).withColumn("up_to", up_to).groupBy(*keys).agg(F.max("n").alias("n"), F.max(gap).alias("distance"))
    return found.withColumn("p_value", kolmogorov_p_value(F.col("n"), F.col("distance")))


def mantissa_uniformity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the mantissas of each symbol's prices and sizes spread evenly, as the digit law implies."""
    return mantissa_distances(trade_values(read_table(spark, data_dir, "trade_prints")), SERIES)


def frequent_values(values: DataFrame, keys: list[str], least_share: float = 0.01) -> DataFrame:
    """``keys..., value, observed, n, share``: the values that make up ``least_share`` of their series or more."""
    exact = F.format_string("%.14e", F.col("value")).cast("double")
    counts = values.groupBy(*keys, exact.alias("value")).agg(F.count(F.lit(1)).alias("observed"))
    # In whole numbers, so that exactly the least share is enough.
    frequent = F.col("observed") * F.lit(round(1 / least_share)) >= F.col("n")
    totals = values.groupBy(*[F.col(k).alias(f"total_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("n"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"total_{k}"))
    found = counts.join(broadcast_if_small(totals), same).where(frequent)
    return found.select(*keys, "value", "observed", "n", (F.col("observed") / F.col("n")).alias("share"))


def repeated_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prices and sizes that make up one in a hundred of a symbol's trades or more."""
    return frequent_values(trade_values(read_table(spark, data_dir, "trade_prints")), SERIES)


def with_last_known_bar(trades: DataFrame, landing: DataFrame) -> DataFrame:
    """``trades`` (``symbol, trade_ts, ...``) with ``bar_date, last_close`` of the latest bar known at the time.

    A delivery is known from its arrival on, but not before the day after its own date.
    Days split the trades of a busy symbol: each day's row holds the best bar known when
    the day began and the few that became known during it.
    """
    day_after = F.to_timestamp(F.concat(F.date_add("date", 1).cast("string"), F.lit(" 00:00:00+00:00")))
    close_ok = is_positive_finite(F.col("close"))
    bars = landing.where(F.col("date").isNotNull() & F.col("ingested_at").isNotNull() & close_ok).select(
        normalize_symbol(F.col("symbol")).alias("symbol"),
        F.greatest("ingested_at", day_after).alias("known_at"),
        F.struct("date", "ingested_at", "source_file", "close").alias("bar"),
    )
    daily = bars.groupBy("symbol", utc_date("known_at").alias("day")).agg(
        F.max("bar").alias("best"), F.collect_set(F.struct("known_at", "bar")).alias("arrived")
    )
    days = trades.select("symbol", utc_date("trade_ts").alias("day")).distinct()
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = (
        days.join(daily, ["symbol", "day"], "full_outer")
        .select(F.col("symbol").alias("bar_symbol"), "day", F.max("best").over(earlier).alias("morning"), "arrived")
    )
    same_day = (F.col("symbol") == F.col("bar_symbol")) & (utc_date("trade_ts") == F.col("day"))
    during = F.array_max(F.transform(F.filter("arrived", lambda a: a["known_at"] <= F.col("trade_ts")), lambda a: a["bar"]))
    last = F.greatest(F.col("morning"), during)
    return trades.join(known, same_day, "left").withColumn("last", last).select(
        *trades.columns, F.col("last.date").alias("bar_date"), F.col("last.close").alias("last_close")
    )


def trade_last_known_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade beside the last daily bar known when it happened."""
    trades = distinct_trade_values(read_table(spark, data_dir, "trade_prints"), ("symbol",), ("trade_ts", "price"))
    ratio = F.when(is_positive_finite(F.col("price")), F.col("price") / F.col("last_close"))
    found = with_last_known_bar(trades, read_table(spark, data_dir, "quote_landing"))
    return found.select("trade_id", "symbol", "trade_ts", "price", "bar_date", "last_close", ratio.alias("price_ratio"))
