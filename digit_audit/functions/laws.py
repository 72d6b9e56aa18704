"""Expected digit shares under Benford's law, as column expressions.

d1, d12, d123:  P(b) = log10(1 + 1/b)
d2:             P(d) = sum over a in 1..9 of log10(1 + 1/(10a + d))
d3:             P(d) = sum over t in 10..99 of log10(1 + 1/(10t + d))
oct1, hex1:     P(b) = log_B(1 + 1/b) with B = 8 or 16

Each law sums to 1 over its domain.  The shares are computed from these rules
by Spark wherever they are needed, so no table of probabilities is shipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.functions.dimensions import DIMENSIONS


def _log10_share(bin_: Column) -> Column:
    return F.log10(1 + 1 / bin_.cast("double"))


def _later_digit_share(bin_: Column, first: int, last: int) -> Column:
    return F.aggregate(
        F.sequence(F.lit(first), F.lit(last)),
        F.lit(0.0),
        lambda acc, lead: acc + F.log10(1 + 1 / (lead * 10 + bin_).cast("double")),
    )


def expected_share(dimension: Column, bin_: Column) -> Column:
    """Expected share of ``bin_`` in ``dimension`` (a code such as 'd12')."""
    return (
        F.when(dimension.isin("d1", "d12", "d123"), _log10_share(bin_))
        .when(dimension == "d2", _later_digit_share(bin_, 1, 9))
        .when(dimension == "d3", _later_digit_share(bin_, 10, 99))
        .when(dimension == "oct1", F.log(8.0, 1 + 1 / bin_.cast("double")))
        .when(dimension == "hex1", F.log(16.0, 1 + 1 / bin_.cast("double")))
    )


def domain_low(dimension: Column) -> Column:
    expr = None
    for d in DIMENSIONS:
        expr = (F.when if expr is None else expr.when)(dimension == d.code, F.lit(d.lo))
    return expr


def domain_high(dimension: Column) -> Column:
    expr = None
    for d in DIMENSIONS:
        expr = (F.when if expr is None else expr.when)(dimension == d.code, F.lit(d.hi))
    return expr


def bin_label(dimension: Column, bin_: Column) -> Column:
    """Bin as text: decimal, except hexadecimal bins shown as 1-9, a-f."""
    return F.when(dimension == "hex1", F.lower(F.hex(bin_))).otherwise(bin_.cast("string"))


def expected_laws(spark: SparkSession) -> DataFrame:
    """All seven laws as one table ``(dimension, bin, bin_label, expected_share)``.

    1,041 rows whatever the data size; built from the rules by Spark.
    """
    dims = spark.createDataFrame([(d.code, d.lo, d.hi) for d in DIMENSIONS], "dimension string, lo int, hi int")
    return dims.select(
        "dimension", F.explode(F.sequence("lo", "hi")).alias("bin")
    ).select(
        "dimension",
        "bin",
        bin_label(F.col("dimension"), F.col("bin")).alias("bin_label"),
        expected_share(F.col("dimension"), F.col("bin")).alias("expected_share"),
    )
