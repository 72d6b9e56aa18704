"""Pivot per-dimension statistics into one row per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digit_audit.functions.dimensions import CODES
from digit_audit.functions.grading import final_verdict, mad_grade
from digit_audit.functions.formatting import run_stamp


def _pick(stat: str, code: str):
    return F.max(F.when(F.col("dimension") == code, F.col(stat)))


def series_mads(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., n, mad_<code>...)``: the seven MADs side by side."""
    return stats.groupBy(*keys).agg(
        _pick("n", "d1").alias("n"),
        *[_pick("mad", c).alias(f"mad_{c}") for c in CODES],
    )


def series_verdicts(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., n, mad_1, d1..hex1 grades, final_grade)`` per series.

    n is the number of kept values (every kept value has a first digit).
    """
    mads = series_mads(stats, keys)
    graded = mads.select(
        *keys, "n", F.col("mad_d1").alias("mad_1"), *[mad_grade(F.col(f"mad_{c}")).alias(c) for c in CODES]
    )
    return graded.withColumn("final_grade", final_verdict({c: F.col(c) for c in CODES}))


def wide_results(stats: DataFrame, keys: Sequence[str], run_time: str | None = None) -> DataFrame:
    """One wide result row per series: chi/p for d1, d12, d2, d3, the d1 MAD, a run stamp."""
    pairs = (("1", "d1"), ("12", "d12"), ("2", "d2"), ("3", "d3"))
    cols = []
    for suffix, code in pairs:
        cols += [_pick("chi_stat", code).alias(f"chi_{suffix}"), _pick("p_value", code).alias(f"p_{suffix}")]
    return stats.groupBy(*keys).agg(*cols, _pick("mad", "d1").alias("mad_1")).withColumn("run_time", run_stamp(run_time))
