"""Series whose digits are most alike, as copied or jointly invented data have them.

Honest series differ by chance in each of the 90 shares, so hashing and search trees
cannot tell near from far.  Every series is therefore compared with every other of its
measure, block against block: a task holds two blocks of profiles, and only the nearest
series of each leaves it.  The work grows with the square of the number of instruments,
not with the data: a million of them take some 10^14 additions, minutes on a large cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.operators.histogram import digit_counts
from digit_audit.plans.audit import with_label
from digit_audit.plans.series_tests import SERIES, current_values
from digit_audit.sources.store import run_folder
from digit_audit.sources.tables import read_table

# Series of one block, on average; a profile takes about 700 bytes.
SERIES_PER_BLOCK = 2_000


def first_two_digit_profiles(values: DataFrame) -> DataFrame:
    """``symbol, measure, n, counts``: how often each of the first two digits 10 to 99 occurs, for series that have any."""
    found = digit_counts(values, SERIES, codes=("d12",)).where("bin IS NOT NULL")
    by_bin = F.map_from_entries(F.collect_list(F.struct(F.col("bin").cast("int"), "observed")))
    return found.groupBy(*SERIES).agg(F.sum("observed").alias("n"), by_bin.alias("by_bin")).select(
        *SERIES, "n", F.transform(F.sequence(F.lit(10), F.lit(99)), lambda b: F.coalesce(F.col("by_bin")[b], F.lit(0))).alias("counts")
    )


def nearest_in_block(series: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each of ``series`` the nearest of ``others`` but itself, if there is one."""
    found = series[["symbol", "measure"]].assign(nearest=None, distance=np.nan)
    if series.empty or others.empty:
        return found.iloc[:0]
    others = others.sort_values("symbol")
    shares = np.stack(others["counts"].to_list()) / others["n"].to_numpy()[:, None]
    names = others["symbol"].to_numpy()
    nearest, distances = [], []
    for symbol, n, counts in zip(series["symbol"], series["n"], series["counts"]):
        distance = np.abs(shares - counts / n).sum(axis=1) / 2
        distance[names == symbol] = np.inf
        at = int(distance.argmin())
        nearest.append(names[at])
        distances.append(distance[at])
    found = found.assign(nearest=nearest, distance=distances)
    return found[np.isfinite(found["distance"])]


def nearest_profiles(profiles: DataFrame, series_per_block: int = SERIES_PER_BLOCK) -> DataFrame:
    """``symbol, measure, n, nearest, distance``: the series of the same measure with the most alike digits.

    The distance is half the sum of the differences of all shares, from 0 for equal
    profiles to 1 for disjoint ones.  Of equally near series the first by name is taken;
    a series alone in its measure has none.  ``profiles`` is read several times, so it
    should be a stored table.
    """
    blocks = max(1, profiles.count() // series_per_block)
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).alias("block")
    every = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    series = profiles.select("*", block, every.alias("other_block"))
    others = profiles.select("*", block.alias("other_block"), every.alias("block"))
    pair = ["measure", "block", "other_block"]
    near = (
        series.groupBy(*pair)
        .cogroup(others.groupBy(*pair))
        .applyInPandas(nearest_in_block, "symbol string, measure string, nearest string, distance double")
        .groupBy(*SERIES)
        .agg(F.min(F.struct("distance", "nearest")).alias("near"))
    )
    return profiles.join(near, SERIES, "left").select(*SERIES, "n", "near.nearest", "near.distance")


def alike_digit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current quote series, the other one with the most alike first two digits."""
    folder = run_folder(spark, "digit_profiles")
    first_two_digit_profiles(current_values(read_table(spark, data_dir, "quote_landing"))).write.parquet(folder)
    nearest = nearest_profiles(spark.read.parquet(folder))
    other = F.when(F.col("nearest").isNotNull(), F.concat_ws(" ", "nearest", "measure")).alias("nearest_label")
    return with_label(nearest.select(*SERIES, "n", other, "distance"))
