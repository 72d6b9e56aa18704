"""Grading externally produced MAD summaries into one verdict per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.functions.dimensions import CODES
from digit_audit.functions.grading import dimension_title, final_verdict, legacy_text_grade, recode_dimension
from digit_audit.sources.store import run_folder
from digit_audit.sources.summary import grade_matrix as _grade_matrix
from digit_audit.sources.summary import graded_summary, parse_mad, validate_summary
from digit_audit.sources.tables import read_table


def mad_grade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every summary row with a known test: English name, parsed MAD and grade."""
    graded = graded_summary(read_table(spark, data_dir, "mad_summary"))
    return graded.select("label", "dimension", "mad", "grade")


def grade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per label with a grade per test and the verdict's nonconformity counts."""
    graded = graded_summary(read_table(spark, data_dir, "mad_summary"))
    return _grade_matrix(graded).select("label", "d1", "oct1", "hex1", "d12", "d2", "d3", "d123", "sec_n", "normal_n", "total_n")


def dimension_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct raw dimension spelling maps to a test; unknown names pass through."""
    raw = read_table(spark, data_dir, "mad_summary").select(F.col("dimension").alias("raw_dimension")).distinct()
    code = recode_dimension(F.col("raw_dimension"))
    return raw.select(
        "raw_dimension",
        code.alias("code"),
        F.coalesce(dimension_title(code), F.col("raw_dimension")).alias("dimension"),
    )


def legacy_text_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades as the original comparison of printed MAD text gives them."""
    graded = graded_summary(read_table(spark, data_dir, "mad_summary"))
    return graded.select("label", "dimension", "mad", legacy_text_grade(F.col("mad")).alias("legacy_grade"))


def mad_summary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary lines grading cannot use, with reasons; passing lines are stored for grading.

    Writes the passing lines and the quarantine under the run folder and
    returns the quarantine as stored.
    """
    summary = read_table(spark, data_dir, "mad_summary")
    folder = run_folder(spark, "mad_summary_validation")
    quarantine = validate_summary(summary)
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    stored = spark.read.parquet(f"{folder}/quarantine")
    failing_lines = stored.where(F.col("reason") != "missing_dimension")
    lines = summary.select("label", "dimension", "mad")
    passing = lines.exceptAll(failing_lines.select("label", "dimension", "mad"))
    passing.write.mode("overwrite").parquet(f"{folder}/grading_input")
    return stored


# With these, labels with outer spaces, quotes, backslashes or line breaks come back unchanged.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def summary_verdicts(summary: DataFrame) -> DataFrame:
    """``label, final_grade`` from a summary with label, dimension, mad."""
    matrix = _grade_matrix(graded_summary(summary))
    return matrix.select("label", final_verdict({c: F.col(c) for c in CODES}).alias("final_grade"))


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The summary CSV with a header as ``label, dimension`` (text) and ``mad`` (double).

    Extra columns are ignored; a MAD that is not a number becomes NULL.
    """
    raw = spark.read.options(**CSV_TEXT, multiLine=True).csv(path)
    return raw.select("label", "dimension", parse_mad(F.col("mad")).alias("mad"))


def grade_summary(
    spark: SparkSession,
    summary: DataFrame,
    csv_out: str,
    input_name: str = "mad_summary",
    result_name: str = "mad_verdicts",
) -> DataFrame:
    """Grade a summary (label, dimension, mad) into a verdict CSV.

    The verdict directory is replaced and written with a header; the input
    and the result are registered as temporary views, replacing earlier ones.
    Returns the verdicts as read back from the CSV.
    """
    summary.createOrReplaceTempView(input_name)
    summary_verdicts(summary).write.mode("overwrite").options(**CSV_TEXT).csv(csv_out)
    result = spark.read.options(**CSV_TEXT, multiLine=True).schema("label string, final_grade string").csv(csv_out)
    result.createOrReplaceTempView(result_name)
    return result


def grade_summary_csv(spark: SparkSession, csv_in: str, csv_out: str) -> DataFrame:
    """Summary CSV (with header) in, verdict CSV out."""
    return grade_summary(spark, read_summary_csv(spark, csv_in), csv_out)
