"""Resampling estimates of first-digit MAD uncertainty.

Resampling a series' values with replacement only changes its nine first
digit counts, and those counts are then multinomial with the observed
shares.  Each round therefore draws nine counts rather than touching raw
values: the raw data is scanned once to count digits, and all rounds of a
series are drawn where its nine counts are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.operators.fit import first_digit_counts, mad_from_counts
from digit_audit.plans.audit import with_label
from digit_audit.plans.quote_audits import KEYS, landed_quote_values

from pyspark import cloudpickle

BENFORD_D1 = np.log10(1 + 1 / np.arange(1, 10))

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_first_digit_mad(
    counts: DataFrame, keys: list[str], rounds: int = 400, confidence: float = 0.95, seed: int = 17
) -> DataFrame:
    """``keys..., n, mad_1, mad_lo, mad_hi, rounds`` from first-digit counts ``n, c1..c9``."""
    tail = (1 - confidence) / 2

    @F.pandas_udf("array<double>")
    def interval(digit_counts: pd.Series, series: pd.Series) -> pd.Series:
        out = []
        for observed, key in zip(digit_counts, series):
            n = int(np.sum(observed))
            rng = np.random.default_rng([seed, int(key) & 0xFFFFFFFFFFFFFFFF])
            draws = rng.multinomial(n, np.asarray(observed, dtype=float) / n, size=rounds)
            out.append(np.quantile(np.abs(draws / n - BENFORD_D1).mean(axis=1), [tail, 1 - tail]))
        return pd.Series(out)

    observed = F.array(*[F.col(f"c{b}") for b in range(1, 10)])
    return counts.select(
        *keys, "n", mad_from_counts().alias("mad_1"), interval(observed, F.xxhash64(*keys)).alias("q")
    ).select(*keys, "n", "mad_1", F.col("q")[0].alias("mad_lo"), F.col("q")[1].alias("mad_hi"), F.lit(rounds).cast("long").alias("rounds"))


def bootstrap_mad_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95% bootstrap interval for every quote series' first-digit MAD."""
    counts = first_digit_counts(landed_quote_values(spark, data_dir), KEYS)
    return with_label(bootstrap_first_digit_mad(counts, KEYS))
