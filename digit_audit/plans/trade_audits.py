"""Digit audits of trade reports: prices and sizes, per symbol, venue and month.

Every job first removes replayed reports (one row per trade id).  The
symbol ``QXV`` alone holds a large share of prints: all counting runs through
map-side partial aggregation keyed by (series, dimension, bin), so no task
receives a hot symbol's raw rows.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from digit_audit.functions.dates import utc_date
from digit_audit.functions.digits import (
    digit_fields,
    digit_string,
    hex_leading_label,
    is_positive_finite,
    last_decimal_digit,
    octal_leading_label,
)
from digit_audit.functions.dimensions import CODES
from digit_audit.functions.grading import first_digit_level
from digit_audit.operators.fit import first_digit_mad
from digit_audit.operators.series import measure_values
from digit_audit.operators.verdicts import series_verdicts
from digit_audit.plans.audit import run_audit, with_label
from digit_audit.sources.listings import broadcast_if_small
from digit_audit.sources.store import run_folder
from digit_audit.sources.tables import read_table
from digit_audit.sources.trades import PRINT_COLUMNS, daily_bars, distinct_prints, distinct_trade_values

TRADE_MEASURES = {"price": "price", "size": "size"}

log = logging.getLogger(__name__)


def trade_prints_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores one row per trade id and reports the number of dropped replays."""
    prints = read_table(spark, data_dir, "trade_prints")
    folder = run_folder(spark, "trade_prints_dedup")
    seen, kept = Observation("prints_in"), Observation("prints_out")
    clean = distinct_prints(prints.observe(seen, F.count(F.lit(1)).alias("n"))).observe(kept, F.count(F.lit(1)).alias("n"))
    clean.write.mode("overwrite").parquet(f"{folder}/prints")
    log.info("dropped %d replayed trade reports", seen.get["n"] - kept.get["n"])
    return spark.read.parquet(f"{folder}/prints").select(*PRINT_COLUMNS)


def price_digit_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit string and the seven digit fields of every positive trade price."""
    prints = read_table(spark, data_dir, "trade_prints").select("trade_id", "price")
    kept = prints.where(is_positive_finite(F.col("price"))).withColumn("digits", digit_string(F.col("price")))
    fields = digit_fields(F.col("digits"))
    return kept.select(
        "trade_id",
        "price",
        "digits",
        *[fields[c].alias(c) for c in ("d1", "d12", "d123", "d2", "d3")],
        octal_leading_label(F.col("digits")).alias("oct1"),
        hex_leading_label(F.col("digits")).alias("hex1"),
    )


def _distinct_trade_values(spark: SparkSession, data_dir: str, group_col: str) -> DataFrame:
    prints = read_table(spark, data_dir, "trade_prints")
    return distinct_trade_values(prints, (group_col,), ("price", "size"))


def trade_price_benford_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven tests on every symbol's distinct trade prices and sizes."""
    trades = _distinct_trade_values(spark, data_dir, "symbol")
    values = measure_values(trades, ["symbol"], TRADE_MEASURES)
    audit = run_audit(values, ["symbol", "measure"])
    return audit.stats.select("symbol", "measure", "dimension", "n", "k", "df", "chi_stat", "p_value", "mad")


def trade_verdicts_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and sizes per reporting venue: seven grades and a verdict."""
    trades = _distinct_trade_values(spark, data_dir, "venue_code").where(F.col("venue_code").isNotNull())
    values = measure_values(trades, ["venue_code"], TRADE_MEASURES)
    audit = run_audit(values, ["venue_code", "measure"])
    verdicts = series_verdicts(audit.stats, audit.keys)
    venues = broadcast_if_small(read_table(spark, data_dir, "venues").select("venue_code", "venue_name", "kind"))
    return verdicts.join(venues, "venue_code", "left").select(
        "venue_code", "venue_name", "kind", "measure", "n", *CODES, "final_grade"
    )


def monthly_trade_price_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-digit MAD and level of each symbol's distinct trade prices per month."""
    prints = read_table(spark, data_dir, "trade_prints")
    trades = distinct_trade_values(prints, ("symbol",), ("trade_ts", "price")).withColumn("month", F.trunc(utc_date("trade_ts"), "month"))
    values = measure_values(trades, ["symbol", "month"], {"price": "price"})
    mad = first_digit_mad(values, ["symbol", "month"])
    return mad.select("symbol", "month", "n", "mad_1", first_digit_level(F.col("mad_1")).alias("level"))


def daily_bars_from_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol built from distinct trade reports."""
    return daily_bars(read_table(spark, data_dir, "trade_prints")).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "n_trades"
    )


def print_bar_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven grades and a verdict for close and volume of bars built from prints."""
    bars = daily_bars(read_table(spark, data_dir, "trade_prints"))
    values = measure_values(bars, ["symbol"], {"close": "close", "volume": "volume"})
    audit = run_audit(values, ["symbol", "measure"])
    verdicts = with_label(series_verdicts(audit.stats, audit.keys))
    return verdicts.select("label", *CODES, "final_grade")


def sampled_trade_first_digit_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Quick screen from a random sample of distinct trades (sampling is the feature).

    Each trade id enters the sample independently with probability
    ``fraction``, decided by a seeded hash of the id.  All copies of a
    replayed trade share the decision, so the sample is drawn straight after
    the scan and only the sampled prints are deduplicated and shuffled.
    The sample's first-digit shares and MAD estimate the symbol's.
    """
    if seed is None:
        seed = int.from_bytes(os.urandom(4), "little")
    prints = read_table(spark, data_dir, "trade_prints")
    unit = F.xxhash64(F.col("trade_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    sampled_prints = prints.where(unit < fraction)
    sample = distinct_trade_values(sampled_prints, ("symbol",), ("price",)).where(is_positive_finite(F.col("price")))
    values = measure_values(sample, ["symbol"], {"price": "price"})
    d1 = F.substring(F.col("digits"), 1, 1).cast("int")
    counts = values.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("m"), *[F.count_if(d1 == b).alias(f"c{b}") for b in range(1, 10)]
    )
    mad = None
    for b in range(1, 10):
        term = F.abs(F.col(f"c{b}") / F.col("m") - F.log10(F.lit(1 + 1 / b)))
        mad = term if mad is None else mad + term
    per_bin = F.array(*[F.struct(F.lit(b).alias("bin"), (F.col(f"c{b}") / F.col("m")).alias("share")) for b in range(1, 10)])
    return counts.select("symbol", "m", (mad / 9).alias("mad_1"), F.inline(per_bin)).select(
        "symbol", "bin", "m", "share", "mad_1"
    )


def mad_percentiles_by_dimension(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of symbol-month MADs per test, for data-driven cut-offs."""
    prints = read_table(spark, data_dir, "trade_prints")
    trades = distinct_trade_values(prints, ("symbol",), ("trade_ts", "price")).withColumn("month", F.trunc(utc_date("trade_ts"), "month"))
    values = measure_values(trades, ["symbol", "month"], {"price": "price"})
    stats = run_audit(values, ["symbol", "month"]).stats.where(F.col("n") > 0)
    q = F.percentile_approx("mad", [0.5, 0.9, 0.99], accuracy)
    return stats.groupBy("dimension").agg(F.count(F.lit(1)).alias("n_series"), q.alias("q")).select(
        "dimension", "n_series", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def venue_monthly_price_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-digit MAD of distinct trade prices per reporting venue and UTC month.

    A venue whose prints drift away from the law month after month points at
    a feed or rounding problem at that venue.  Prints without a venue are left
    out.
    """
    prints = read_table(spark, data_dir, "trade_prints")
    trades = (
        distinct_trade_values(prints, ("venue_code",), ("trade_ts", "price"))
        .where(F.col("venue_code").isNotNull())
        .withColumn("month", F.trunc(utc_date("trade_ts"), "month"))
    )
    values = measure_values(trades, ["venue_code", "month"], {"price": "price"})
    mad = first_digit_mad(values, ["venue_code", "month"])
    return mad.select("venue_code", "month", "n", "mad_1", first_digit_level(F.col("mad_1")).alias("level"))


def condition_price_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-digit conformity of distinct trade prices per sale-condition code.

    A print counts once under each distinct code it carries; prints without
    codes count under 'none'.  Odd-lot or extended-hours prints that deviate
    while regular prints conform show where a price feed is distorted.
    """
    prints = read_table(spark, data_dir, "trade_prints")
    cols = ("trade_id", "price", "conditions", "ingested_at")
    trades = distinct_prints(prints.select(*cols), cols)
    codes = F.when(F.size("conditions") > 0, F.array_distinct("conditions")).otherwise(F.array(F.lit("none")))
    per_code = trades.select("price", F.explode(codes).alias("condition"))
    values = measure_values(per_code, ["condition"], {"price": "price"})
    mad = first_digit_mad(values, ["condition"])
    return mad.select("condition", "n", "mad_1", first_digit_level(F.col("mad_1")).alias("level"))


def venue_price_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often trade prices end in .00 or .50, per reporting venue and UTC month.

    Traders favour round prices; a venue where far more than two in a hundred prices
    are round rounds its feed.  Prices with fractions of a cent are counted in ``n`` only.
    """
    prints = read_table(spark, data_dir, "trade_prints").where(F.col("venue_code").isNotNull())
    last = last_decimal_digit(F.col("price"))
    ends = (
        distinct_trade_values(prints, ("venue_code",), ("trade_ts", "price"))
        .where(is_positive_finite(F.col("price")))
        .select("venue_code", F.trunc(utc_date("trade_ts"), "month").alias("month"), last.alias("last"))
    )
    place = F.col("last.place")
    counts = ends.groupBy("venue_code", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(place >= -2).alias("n_cents"),
        F.count_if(place >= 0).alias("n_00"),
        F.count_if((place == -1) & (F.col("last.digit") == "5")).alias("n_50"),
    )
    share = F.try_divide((F.col("n_00") + F.col("n_50")).cast("double"), F.col("n_cents").cast("double"))
    return counts.select("*", share.alias("share"), F.lit(0.02).alias("expected_share"))
