"""External MAD summaries: parsing, validation and grading inputs.

Summaries arrive as text (``label, dimension, mad`` plus ignored columns).
Dimension names come in several spellings and are recoded to one code; MAD
text is parsed to a double with anything unparsable as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digit_audit.functions.dimensions import CODES
from digit_audit.operators.copies import expand_copies
from digit_audit.functions.grading import (
    dimension_title,
    grade_rank,
    mad_grade,
    nonconformity_count,
    rank_grade,
    recode_dimension,
)
from digit_audit.functions.dimensions import NORMAL_CODES, SECONDARY_CODES


def parse_mad(text: Column) -> Column:
    """A MAD as a double: trimmed text in plain decimal or scientific notation, or a number; else NULL."""
    t = F.trim(text.cast("string"))
    numeric = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(numeric, t.try_cast("double"))


def graded_summary(summary: DataFrame) -> DataFrame:
    """Rows with a known dimension: ``label, code, dimension (title), mad, grade``."""
    coded = summary.select(
        "label",
        recode_dimension(F.col("dimension")).alias("code"),
        parse_mad(F.col("mad")).alias("mad"),
    ).where(F.col("code").isNotNull())
    return coded.select(
        "label",
        "code",
        dimension_title(F.col("code")).alias("dimension"),
        "mad",
        mad_grade(F.col("mad")).alias("grade"),
    )


def grade_matrix(graded: DataFrame) -> DataFrame:
    """One row per label, one grade column per dimension code (worst grade wins).

    Adds ``sec_n`` (oct1, hex1), ``normal_n`` (d12, d2, d3, d123) and
    ``total_n`` (all seven) nonconformity counts, NULL when a counted grade is.
    """
    ranked = graded.withColumn("rank", grade_rank(F.col("grade")))
    wide = ranked.groupBy("label").agg(
        *[F.max(F.when(F.col("code") == c, F.col("rank"))).alias(c) for c in CODES]
    )
    grades = wide.select("label", *[rank_grade(F.col(c)).alias(c) for c in CODES])
    return grades.select(
        "label",
        *CODES,
        nonconformity_count([F.col(c) for c in SECONDARY_CODES]).alias("sec_n"),
        nonconformity_count([F.col(c) for c in NORMAL_CODES]).alias("normal_n"),
        nonconformity_count([F.col(c) for c in CODES]).alias("total_n"),
    )


def validate_summary(summary: DataFrame) -> DataFrame:
    """Summary lines grading cannot use, with a reason, plus missing tests per label.

    Reasons per line, first that applies: 'unknown_dimension', 'bad_mad',
    'conflict' (a label and test with differing MADs), 'repeat' (all copies
    but one of an identical line).  Then 'missing_dimension' rows, one per
    label and absent test.  Columns ``label, dimension, mad, reason``.
    """
    line_cols = summary.columns
    lines = summary.select(
        *line_cols,
        recode_dimension(F.col("dimension")).alias("code"),
        parse_mad(F.col("mad")).alias("value"),
    )
    pair_values = (
        lines.where(F.col("code").isNotNull() & F.col("value").isNotNull())
        .groupBy("label", "code")
        .agg(F.countDistinct("value").alias("n_values"))
    )
    with_conflict = lines.join(pair_values, ["label", "code"], "left")
    reason = (
        F.when(F.col("code").isNull(), "unknown_dimension")
        .when(F.col("value").isNull(), "bad_mad")
        .when(F.col("n_values") > 1, "conflict")
    )
    first_pass = with_conflict.withColumn("reason", reason)
    failed = first_pass.where(F.col("reason").isNotNull()).select("label", "dimension", "mad", "reason")
    repeats = (
        first_pass.where(F.col("reason").isNull())
        .groupBy(*line_cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    repeats = (
        expand_copies(repeats, "copies")
        .where(F.col("copy") > 1)
        .select("label", "dimension", "mad", F.lit("repeat").alias("reason"))
    )
    present = lines.where(F.col("code").isNotNull()).groupBy("label").agg(F.collect_set("code").alias("codes"))
    all_codes = F.array(*[F.lit(c) for c in CODES])
    missing = present.select("label", F.explode(F.array_except(all_codes, F.col("codes"))).alias("code")).select(
        "label",
        dimension_title(F.col("code")).alias("dimension"),
        F.lit(None).cast("string").alias("mad"),
        F.lit("missing_dimension").alias("reason"),
    )
    return failed.unionByName(repeats).unionByName(missing)
