"""Controlling the false discovery rate over any number of tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from digit_audit.sources.listings import broadcast_if_small


def with_adjusted_p_values(tests: DataFrame, p_col: str = "p_value", adjusted_col: str = "p_adjusted") -> DataFrame:
    """``tests`` with Benjamini-Hochberg adjusted p-values; ``p_col`` has no NULL.

    Adjusting needs the rank of every p-value among all tests.  Equal p-values are
    counted first; the distinct ones are cut into ranges, ranked within their range,
    and moved on by the number of tests in the ranges before, so no task sorts them all.
    ``tests`` is read several times and should be a stored table.
    """
    parts = int(tests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = F.col("p")
    distinct = tests.groupBy(F.col(p_col).alias("p")).agg(F.count(F.lit(1)).alias("tests"))
    cuts = sorted(set(distinct.agg(F.percentile_approx("p", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []))
    range_number = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c < p))
    ranged = distinct.withColumn("range", range_number)

    # One row per range, so these two windows are small.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    sizes = ranged.groupBy("range").agg(F.sum("tests").alias("in_range"))
    offsets = sizes.select(
        "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("offset"), F.sum("in_range").over(Window.partitionBy()).alias("m")
    )
    up_to = Window.partitionBy("range").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(F.broadcast(offsets), "range").withColumn("rank", F.col("offset") + F.sum("tests").over(up_to))
    scaled = ranked.withColumn("scaled", F.col("m") * p / F.col("rank"))

    least = scaled.groupBy("range").agg(F.min("scaled").alias("least"))
    later = least.select("range", F.min("least").over(after).alias("least_later"))
    onwards = Window.partitionBy("range").orderBy("p").rowsBetween(0, Window.unboundedFollowing)
    smallest = F.least(F.min("scaled").over(onwards), F.col("least_later"), F.lit(1.0))
    # Rounding must not take an adjusted value below its own p-value.
    adjusted = scaled.join(F.broadcast(later), "range").select("p", F.greatest(smallest, p).alias(adjusted_col))
    return tests.join(broadcast_if_small(adjusted), F.col(p_col) == p).drop("p")
