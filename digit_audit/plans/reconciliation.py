"""Comparing one source of figures with another: outside MADs with our own, vendor bars with prints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.functions.digits import is_positive_finite
from digit_audit.functions.grading import mad_grade
from digit_audit.operators.series import measure_values
from digit_audit.plans.audit import run_audit
from digit_audit.sources.quotes import START_DATE, cleaned_quotes, current_bars
from digit_audit.sources.store import run_folder
from digit_audit.sources.summary import graded_summary
from digit_audit.sources.tables import read_table
from digit_audit.sources.trades import daily_bars

OWN_MEASURES = ("open", "close", "adjusted", "volume")


def reconcile_mads(summary: DataFrame, landing: DataFrame) -> DataFrame:
    """An outside tool's MADs beside those of the landed quotes, per series and digit test.

    ``summary`` has ``label, dimension, mad``.  A label may carry a note in
    parentheses after the series name.  Of several MADs for one series and test the
    largest counts.  What only one side has is NULL on the other, and so is ``agrees``.
    """
    mad = F.when(is_positive_finite(F.abs("mad")) | (F.col("mad") == 0), F.col("mad"))
    outside = (
        graded_summary(summary)
        .groupBy(F.substring_index("label", " (", 1).alias("series"), F.col("code").alias("dimension"))
        .agg(F.max(mad).alias("external_mad"))
    )
    values = measure_values(cleaned_quotes(landing, START_DATE), ["symbol"], {m: m for m in OWN_MEASURES})
    own = run_audit(values, ["symbol", "measure"]).stats.select(
        F.concat_ws(" ", "symbol", "measure").alias("series"), "dimension", F.col("mad").alias("own_mad")
    )
    return (
        outside.join(own, ["series", "dimension"], "full_outer")
        .withColumn("external_grade", mad_grade(F.col("external_mad")))
        .withColumn("own_grade", mad_grade(F.col("own_mad")))
        .select(
            "series", "dimension", "external_mad", "own_mad", "external_grade", "own_grade",
            (F.col("external_grade") == F.col("own_grade")).alias("agrees"),
        )
    )


def _ratio(prints: str, vendor: str) -> Column:
    both = is_positive_finite(F.col(prints)) & is_positive_finite(F.col(vendor))
    return F.when(both, F.try_divide(prints, vendor))


def vendor_print_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor's current daily bars beside bars built from trade reports.

    Only the dates that the trade reports span are compared.  The ratios show
    whether prints could stand in for quotes that the vendor lacks.
    """
    folder = run_folder(spark, "vendor_print_reconciliation")
    built = daily_bars(read_table(spark, data_dir, "trade_prints")).where(F.col("date").isNotNull()).select(
        "symbol", "date", F.col("close").alias("print_close"), F.col("volume").alias("print_volume"), F.lit(True).alias("in_prints")
    )
    built.write.parquet(folder)
    prints = spark.read.schema(built.schema).parquet(folder)
    first, last = prints.agg(F.min("date"), F.max("date")).first()
    landing = read_table(spark, data_dir, "quote_landing").where(F.col("date").between(F.lit(first), F.lit(last)))
    vendor = current_bars(landing).select(
        "symbol", "date", F.col("close").alias("vendor_close"), F.col("volume").alias("vendor_volume"), F.lit(True).alias("in_vendor")
    )
    found_in = F.when(F.col("in_prints").isNull(), "vendor").when(F.col("in_vendor").isNull(), "prints").otherwise("both")
    return vendor.join(prints, ["symbol", "date"], "full_outer").select(
        "symbol",
        "date",
        found_in.alias("found_in"),
        "vendor_close",
        "print_close",
        _ratio("print_close", "vendor_close").alias("close_ratio"),
        "vendor_volume",
        "print_volume",
        _ratio("print_volume", "vendor_volume").alias("volume_ratio"),
    )
