"""Digit audits of daily quote series (close and volume per symbol).

Series come from the landed quote feed: bars dated 2000-01-01 or later with a
valid close, symbol trimmed and upper-cased, every delivered row counted.
Each job below is one output of the same chain, so they share the cached-free
plan shape: one scan, one pre-aggregated count shuffle, one small shuffle per
(series, dimension), and a last small shuffle per series where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digit_audit.functions.digits import digit_string, true_radix_leading
from digit_audit.functions.formatting import chart_subtitle, fixed_text, p_value_text, percent_text, run_stamp
from digit_audit.functions.grading import dimension_sentence, first_digit_level
from digit_audit.functions.laws import expected_share
from digit_audit.operators.discoveries import with_adjusted_p_values
from digit_audit.operators.fit import first_digit_mad, test_statistics, with_statistics
from digit_audit.operators.histogram import dense_histograms
from digit_audit.operators.series import measure_values
from digit_audit.operators.verdicts import series_verdicts, wide_results
from digit_audit.plans.audit import Audit, run_audit, with_label
from digit_audit.sources.quotes import START_DATE, cleaned_quotes, normalize_symbol, valid_close
from digit_audit.sources.store import folder_exists, run_folder
from digit_audit.sources.tables import read_table

KEYS = ["symbol", "measure"]
MEASURES = {"close": "close", "volume": "volume"}
RESULTS_SCHEMA = (
    "symbol string, column string, chi_1 double, p_1 double, chi_12 double, p_12 double, "
    "chi_2 double, p_2 double, chi_3 double, p_3 double, mad_1 double, run_time string"
)


def quote_values(quotes: DataFrame, *, pad: int | None = None) -> DataFrame:
    """``symbol, measure, date, value, digits`` from cleaned quote rows."""
    return measure_values(quotes, ["symbol"], MEASURES, carry=["date"], pad=pad)


def landed_quote_values(spark: SparkSession, data_dir: str, *, pad: int | None = None) -> DataFrame:
    landing = read_table(spark, data_dir, "quote_landing")
    return quote_values(cleaned_quotes(landing, START_DATE), pad=pad)


def quote_audit(spark: SparkSession, data_dir: str) -> Audit:
    return run_audit(landed_quote_values(spark, data_dir), KEYS)


def quote_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes as a long table of labelled close and volume values."""
    values = landed_quote_values(spark, data_dir)
    return values.select(
        F.concat_ws(" ", "symbol", "measure").alias("label"), "symbol", "measure", "date", "value"
    )


def quote_dense_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit counts per series, dimension and bin over the full domain."""
    dense = quote_audit(spark, data_dir).dense
    return with_label(dense).select("label", "dimension", "bin", "bin_label", "observed")


def digit_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed digit share beside the expected share, per series, dimension and bin."""
    dense = quote_audit(spark, data_dir).dense
    return with_label(dense).select(
        "label",
        "dimension",
        "bin",
        F.col("x").cast("int").alias("x"),
        "bin_label",
        "observed",
        "n",
        F.try_divide(F.col("observed").cast("double"), F.col("n").cast("double")).alias("observed_share"),
        "expected_share",
    )


def quote_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long statistics table: n, k, df, chi-square, p-value and MAD per series and test."""
    return with_label(quote_audit(spark, data_dir).stats)


def quote_series_verdicts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = quote_audit(spark, data_dir)
    verdicts = series_verdicts(audit.stats, audit.keys)
    return with_label(verdicts).select("label", "d1", "d12", "d123", "d2", "d3", "oct1", "hex1", "final_grade")


def quote_series_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per series; stores the statistics table and the verdict table.

    The statistics are written once and the verdicts derived from the stored
    copy, so the raw quotes are scanned a single time.
    """
    folder = run_folder(spark, "quote_series_verdicts")
    stats = quote_audit(spark, data_dir).stats
    stats.write.mode("overwrite").parquet(f"{folder}/summary_stats")
    stored = spark.read.parquet(f"{folder}/summary_stats")
    verdicts = with_label(series_verdicts(stored, KEYS)).select(
        "label", "d1", "d12", "d123", "d2", "d3", "oct1", "hex1", "final_grade"
    )
    verdicts.write.mode("overwrite").parquet(f"{folder}/verdicts")
    return spark.read.parquet(f"{folder}/verdicts")


def quote_first_digit_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series on the four-level first-digit scale."""
    mad = first_digit_mad(landed_quote_values(spark, data_dir), KEYS)
    return with_label(mad).select("label", "n", "mad_1", first_digit_level(F.col("mad_1")).alias("level"))


def quote_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report line per series and test, with the first-digit MAD and level."""
    first_digit = F.max(F.when(F.col("dimension") == "d1", F.col("mad"))).over(Window.partitionBy(*KEYS))
    lines = quote_audit(spark, data_dir).stats.withColumn("mad_1", first_digit)
    return with_label(lines).select(
        "label",
        "dimension",
        dimension_sentence(F.col("dimension")).alias("test"),
        fixed_text(F.col("chi_stat"), 2).alias("chi_text"),
        p_value_text(F.col("p_value")).alias("p_text"),
        fixed_text(F.col("mad_1"), 6).alias("mad_1_text"),
        first_digit_level(F.col("mad_1")).alias("level"),
    )


def _chart_rows(audit: Audit, codes: tuple[str, ...]) -> DataFrame:
    rows = with_statistics(audit.dense.where(F.col("dimension").isin(*codes)), KEYS)
    actual = F.try_divide(F.col("observed").cast("double"), F.col("n").cast("double"))
    return with_label(rows).select(
        "label",
        "dimension",
        F.col("x").cast("int").alias("x"),
        F.col("bin_label").alias("xlab"),
        actual.alias("actual"),
        F.col("expected_share").alias("benford"),
        percent_text(actual).alias("actual_pct"),
        chart_subtitle(F.col("chi_stat"), F.col("p_value"), F.col("mad")).alias("subtitle"),
        "bin",
    )


def quote_decimal_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows for the five decimal panels of every series."""
    rows = _chart_rows(quote_audit(spark, data_dir), ("d1", "d12", "d123", "d2", "d3"))
    is_tick = (
        F.when(F.col("dimension") == "d12", F.col("bin") % 10 == 0)
        .when(F.col("dimension") == "d123", F.col("bin") % 100 == 0)
        .otherwise(F.lit(True))
    )
    return rows.select("label", "dimension", "x", "xlab", "actual", "benford", "actual_pct", "subtitle", is_tick.alias("is_tick"))


def quote_base_comparison_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows comparing the leading digit in bases 10, 8 and 16."""
    values = landed_quote_values(spark, data_dir)
    audit = run_audit(values, KEYS, ("d1", "oct1", "hex1"))
    rows = _chart_rows(audit, ("d1", "oct1", "hex1"))
    base = F.when(F.col("dimension") == "d1", 10).when(F.col("dimension") == "oct1", 8).otherwise(16)
    return rows.select("label", base.alias("base"), "x", "xlab", "actual", "benford", "actual_pct", "subtitle")


def quote_results_table(spark: SparkSession, data_dir: str, run_time: str | None = None) -> DataFrame:
    values = landed_quote_values(spark, data_dir).withColumnRenamed("measure", "column")
    audit = run_audit(values, ["symbol", "column"], ("d1", "d12", "d2", "d3"))
    return wide_results(audit.stats, audit.keys, run_time).select(*[f.split()[0] for f in RESULTS_SCHEMA.split(", ")])


def store_results(results: DataFrame, path: str, fmt: str = "json", options: dict | None = None) -> None:
    """Replace the stored results set at ``path`` (errors propagate to the caller)."""
    results.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)


def read_results(spark: SparkSession, path: str, fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Stored results with the declared schema; absent fields read as NULL."""
    return spark.read.format(fmt).options(**(options or {})).schema(RESULTS_SCHEMA).load(path)


def preview_results(results: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest (symbol, column): a repeatable preview."""
    return results.orderBy("symbol", "column").limit(n).select("symbol", "column", "chi_1", "p_1", "mad_1")


def quote_digit_results(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Wide results per series, stamped with one run time and stored as JSON.

    The set stored in ``folder`` (a fresh one by default) is replaced; three rows
    are read back as a check.  Returns the stored results as read back with their schema.
    """
    folder = folder or run_folder(spark, "quote_digit_results")
    results = quote_results_table(spark, data_dir, run_stamp_text(spark))
    store_results(results, f"{folder}/results")
    preview_results(read_results(spark, f"{folder}/results")).collect()
    return read_results(spark, f"{folder}/results")


def run_stamp_text(spark: SparkSession) -> str:
    """The run's time stamp, fixed once on the driver for every row and write."""
    return spark.range(1).select(run_stamp().alias("t")).first()["t"]


def results_readback(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Three stored results rows read back: symbol, column, chi_1, p_1, mad_1.

    Reads what ``quote_digit_results`` stored in ``folder``; without a stored set it stores one first.
    """
    folder = folder or run_folder(spark, "results_readback")
    if not folder_exists(spark, f"{folder}/results/_SUCCESS"):
        quote_digit_results(spark, data_dir, folder)
    return preview_results(read_results(spark, f"{folder}/results"))


def excluded_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every value of a quote series goes before testing."""
    landing = read_table(spark, data_dir, "quote_landing")
    rows = landing.where(F.col("date") >= F.lit(START_DATE)).select(
        normalize_symbol(F.col("symbol")).alias("symbol"),
        valid_close(F.col("close")).alias("row_ok"),
        "close",
        "volume",
    )
    measures = F.array(
        F.struct(F.lit("close").alias("measure"), F.col("close").alias("v")),
        F.struct(F.lit("volume").alias("measure"), F.col("volume").alias("v")),
    )
    long = rows.select("symbol", "row_ok", F.inline(measures))
    v = F.col("v")
    kept = F.col("row_ok") & v.isNotNull() & ~F.isnan(v) & (v > 0) & (v < float("inf"))
    digits = F.when(kept, digit_string(v))
    size = F.length(digits)
    radix_lost = kept & (F.when(size <= 10, digits).try_cast("int").isNull())
    counts = long.groupBy("symbol", "measure").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("row_ok")).alias("n_row_dropped"),
        F.count_if(F.col("row_ok") & v.isNull()).alias("n_null"),
        F.count_if(F.col("row_ok") & F.isnan(v)).alias("n_nan"),
        F.count_if(F.col("row_ok") & v.isNotNull() & ~F.isnan(v) & ((v <= 0) | (v == float("inf")))).alias("n_nonpositive"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(kept & (size == 1)).alias("n_short2"),
        F.count_if(kept & (size < 3)).alias("n_short3"),
        F.count_if(radix_lost).alias("n_radix_lost"),
    )
    return with_label(counts)


def true_radix_first_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading octal and hexadecimal digits of the values themselves, no integer cap."""
    values = landed_quote_values(spark, data_dir)
    cells = values.select(
        *KEYS,
        F.inline(
            F.array(
                F.struct(F.lit("oct1").alias("dimension"), true_radix_leading(F.col("value"), 8).alias("bin")),
                F.struct(F.lit("hex1").alias("dimension"), true_radix_leading(F.col("value"), 16).alias("bin")),
            )
        ),
    )
    counts = cells.groupBy(*KEYS, "dimension", "bin").agg(F.count(F.lit(1)).alias("observed"))
    stats = test_statistics(dense_histograms(counts, KEYS), KEYS)
    return with_label(stats).select("label", "dimension", "n", "chi_stat", "p_value", "mad")


def padded_digit_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two- and three-digit decimal tests with short digit strings zero-filled."""
    values = landed_quote_values(spark, data_dir, pad=3)
    audit = run_audit(values, KEYS, ("d12", "d123", "d2", "d3"))
    return with_label(audit.stats)


def worst_first_digit_series(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` series with the largest first-digit MAD (a top-k report)."""
    mad = with_label(first_digit_mad(landed_quote_values(spark, data_dir), KEYS))
    top = mad.orderBy(F.col("mad_1").desc(), F.col("label").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mad_1").desc(), F.col("label").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "label", "n", "mad_1")


def false_discovery_screen(spark: SparkSession, data_dir: str, rate: float = 0.05) -> DataFrame:
    """Which digit tests still deviate when all series' tests are judged together.

    With thousands of tests some fail by chance.  Of the tests marked significant
    at most the share ``rate`` is expected to be such chance findings.
    """
    p = F.when(F.col("p_value") < 1e-300, 0.0).otherwise(F.col("p_value")).alias("p_value")
    tests = quote_summary_stats(spark, data_dir).where(F.col("p_value").isNotNull()).select("label", "dimension", p)
    folder = run_folder(spark, "false_discovery_screen")
    tests.write.parquet(folder)
    adjusted = with_adjusted_p_values(spark.read.schema(tests.schema).parquet(folder))
    return adjusted.select("label", "dimension", "p_value", "p_adjusted", (F.col("p_adjusted") <= rate).alias("significant"))
