"""Audits of general business tables: events, line items, orders, customers, documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.functions.grading import first_digit_level
from digit_audit.operators.fit import first_digit_mad
from digit_audit.operators.series import measure_values
from digit_audit.operators.verdicts import series_verdicts, wide_results
from digit_audit.plans.audit import audit_measures, run_audit
from digit_audit.sources.quotes import QUOTE_COLUMNS, START_DATE, valid_close
from digit_audit.sources.tables import read_table


def events_first_digit_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which event types have values whose first digit follows the law (four-level scale)."""
    events = read_table(spark, data_dir, "events").select("event_type", "value")
    values = measure_values(events, ["event_type"], {"value": "value"})
    mad = first_digit_mad(values, ["event_type"])
    return mad.select("event_type", "n", "mad_1", first_digit_level(F.col("mad_1")).alias("level"))


def events_value_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven digit tests and one verdict per event type."""
    events = read_table(spark, data_dir, "events").select("event_type", "value")
    audit = audit_measures(events, ["event_type"], {"value": "value"})
    verdicts = series_verdicts(audit.stats, audit.keys)
    return verdicts.select("event_type", "n", "d1", "d12", "d123", "d2", "d3", "oct1", "hex1", "final_grade")


def lineitem_measure_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several line-item measures per return flag, seven tests and a verdict each.

    'mixed' multiplies quantity, part and supplier keys and line number into a
    product spanning many orders of magnitude, which should conform.
    """
    li = read_table(spark, data_dir, "lineitem")
    mixed = (
        F.col("l_quantity") * (F.col("l_partkey") + 1) * (F.col("l_suppkey") + 1) * F.col("l_linenumber")
    ).cast("double")
    measures = {
        "l_extendedprice": F.col("l_extendedprice"),
        "l_quantity": F.col("l_quantity"),
        "l_discount": F.col("l_discount"),
        "mixed": mixed,
    }
    audit = audit_measures(li, ["l_returnflag"], measures)
    verdicts = series_verdicts(audit.stats, audit.keys)
    return verdicts.select("l_returnflag", "measure", "n", "mad_1", "final_grade")


def orders_totalprice_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals per order status on all seven tests."""
    orders = read_table(spark, data_dir, "orders").select("o_orderstatus", "o_totalprice")
    audit = audit_measures(orders, ["o_orderstatus"], {"o_totalprice": "o_totalprice"})
    return series_verdicts(audit.stats, audit.keys).select("o_orderstatus", "n", "mad_1", "final_grade")


def _single_series_verdict(df: DataFrame, column: str) -> DataFrame:
    audit = audit_measures(df.select(column), [], {column: column})
    return series_verdicts(audit.stats, audit.keys).select("n", "mad_1", "final_grade")


def customer_balance_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All positive customer balances as one series (negatives dropped, not made absolute)."""
    return _single_series_verdict(read_table(spark, data_dir, "customer"), "c_acctbal")


def document_length_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document lengths, an integer measure read by its plain decimal text."""
    return _single_series_verdict(read_table(spark, data_dir, "documents"), "n_chars")


def stand_in_quotes(orders: DataFrame) -> DataFrame:
    """Daily OHLCV bars from orders: symbol = priority, date = order date.

    open/close are the totals of the lowest/highest order key; high/low the
    extreme totals; volume the sum of customer keys.
    """
    rows = orders.where(F.col("o_orderpriority").isNotNull() & F.col("o_orderdate").isNotNull())
    bars = rows.groupBy(
        F.col("o_orderpriority").alias("symbol"), F.to_date(F.col("o_orderdate")).alias("date")
    ).agg(
        F.min_by("o_totalprice", F.struct("o_orderkey", "o_totalprice")).alias("open"),
        F.max("o_totalprice").alias("high"),
        F.min("o_totalprice").alias("low"),
        F.max_by("o_totalprice", F.struct("o_orderkey", "o_totalprice")).alias("close"),
        F.sum("o_custkey").cast("double").alias("volume"),
    )
    return bars.select(*QUOTE_COLUMNS)


def orders_stand_in_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_quotes(read_table(spark, data_dir, "orders"))


def quote_results(quotes: DataFrame, run_time: str | None = None) -> DataFrame:
    """Wide results per symbol and column ('close', 'volume') of a quote table.

    Bars before 2000-01-01 and bars with a bad close are left out first.
    """
    kept = quotes.where((F.col("date") >= F.lit(START_DATE)) & valid_close(F.col("close")))
    values = measure_values(kept, ["symbol"], {"close": "close", "volume": "volume"})
    audit = run_audit(values.withColumnRenamed("measure", "column"), ["symbol", "column"], ("d1", "d12", "d2", "d3"))
    return wide_results(audit.stats, audit.keys, run_time)


def orders_stand_in_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote analysis on stand-in quotes built from orders."""
    return quote_results(stand_in_quotes(read_table(spark, data_dir, "orders")))


# Numeric measures of the business tables.
SCREENED_MEASURES = {
    "trade_prints": ("price", "size"),
    "quote_landing": ("open", "high", "low", "close", "adjusted", "volume"),
    "lineitem": ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    "orders": ("o_totalprice",),
    "customer": ("c_acctbal",),
    "supplier": ("s_acctbal",),
    "part": ("p_size", "p_retailprice"),
    "events": ("value",),
    "documents": ("n_chars",),
}


def screen_measures(tables: Mapping[str, DataFrame], measures: Mapping[str, Sequence[str]]) -> DataFrame:
    """One verdict per table and column, each column being one series over all rows of its table.

    Every table is scanned once and the values of all are counted together.
    Columns without a usable value are listed with ``n`` 0.
    """
    spark = next(iter(tables.values())).sparkSession
    values = [
        measure_values(tables[name].select(F.lit(name).alias("table_name"), *columns), ["table_name"], {c: c for c in columns})
        for name, columns in measures.items()
    ]
    audit = run_audit(reduce(DataFrame.unionByName, values), ["table_name", "measure"])
    verdicts = series_verdicts(audit.stats, audit.keys).withColumnRenamed("measure", "column_name")
    names = [(name, column) for name, columns in measures.items() for column in columns]
    listed = spark.createDataFrame(names, "table_name string, column_name string")
    return listed.join(verdicts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mad_1", "final_grade"
    )


def table_measure_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digit-law verdict for every numeric measure of the business tables."""
    return screen_measures({t: read_table(spark, data_dir, t) for t in SCREENED_MEASURES}, SCREENED_MEASURES)
