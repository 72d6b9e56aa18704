"""Further tests of current quote series, for data that passes or escapes the seven digit tests.

A series is a symbol's closes or volumes; it has one value a day, so windows and lists over one
series hold some thousand rows at most, however many series there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import factorial
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from digit_audit.functions.digits import decimal_value, plain_digit_string
from digit_audit.operators.fit import first_digit_counts
from digit_audit.operators.histogram import digit_counts
from digit_audit.operators.series import measure_values
from digit_audit.plans.audit import run_audit, with_label
from digit_audit.sources.quotes import START_DATE, current_bars, valid_close
from digit_audit.sources.tables import read_table

SERIES = ["symbol", "measure"]
DIGITS = range(1, 10)
# Smaller shares of invented values are taken as none.
LEAST_SHARE = 1e-4


def current_values(landing: DataFrame) -> DataFrame:
    """``symbol, date, measure, value, digits``: the closes and volumes that audits of current bars keep."""
    bars = current_bars(landing).where((F.col("date") >= F.lit(START_DATE)) & valid_close(F.col("close")))
    return measure_values(bars, ["symbol"], {"close": "close", "volume": "volume"}, carry=["date"])


def second_order_digits(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and first-two-digit statistics of the gaps between each series' sorted distinct values.

    Gaps of natural data follow the law nearly whatever the data are; rounded, copied or
    computed values leave gaps that do not.  Gaps are exact decimal differences of the
    values at 15 significant digits (up to 10^18, to 20 places).
    """
    distinct = values.select(*keys, decimal_value(F.col("value")).alias("exact")).distinct()
    below = F.lag("exact").over(Window.partitionBy(*keys).orderBy("exact"))
    gaps = distinct.select(*keys, (F.col("exact") - below).alias("gap")).where("gap IS NOT NULL")
    return run_audit(gaps.select(*keys, plain_digit_string(F.col("gap")).alias("digits")), keys, codes=("d1", "d12")).stats


def second_order_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit tests of the gaps between a series' sorted values."""
    stats = with_label(second_order_digits(current_values(read_table(spark, data_dir, "quote_landing")), SERIES))
    return stats.withColumn("p_value", F.when(F.col("p_value") < 1e-300, 0.0).otherwise(F.col("p_value")))


def best_split(digits: np.ndarray) -> tuple[int, float, float, float] | None:
    """Number of values before the best split of one series' first digits, its ``g_stat``, and the MAD of either part.

    None if all digits are the same.
    """
    seen = (digits[:, None] == np.arange(1, 10)).cumsum(axis=0)
    every = seen[-1]
    if every.max() == len(digits):
        return None

    def information(counts: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The sum of count * ln(share) over the digits of one part."""
        return (counts * np.log(np.maximum(counts, 1) / n)).sum(axis=1)

    before, after = seen[:-1], every - seen[:-1]
    n = np.arange(1, len(digits))[:, None]
    g = 2 * (information(before, n) + information(after, len(digits) - n) - information(every[None], len(digits)))
    at = int(np.argmax(g >= g.max() * (1 - 1e-9)))
    mads = [float(np.abs(part[at] / part[at].sum() - np.log10(1 + 1 / np.arange(1, 10))).mean()) for part in (before, after)]
    return at + 1, float(g.max()), *mads


SPLIT_SCHEMA = StructType([StructField("n_before", LongType()), *[StructField(c, DoubleType()) for c in ("g_stat", "mad_before", "mad_after")]])


@F.pandas_udf(SPLIT_SCHEMA)
def digit_split(digits: pd.Series) -> pd.DataFrame:
    """``best_split`` of each series' first digits in order of date."""
    rows = [best_split(d) or (None, 0.0, None, None) for d in digits]
    return pd.DataFrame(rows, columns=SPLIT_SCHEMA.names).astype("float64").astype({"n_before": "Int64"})


def change_points(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The date that best splits each series in two parts with different first digits.

    ``g_stat`` is the likelihood-ratio statistic of that split: twice what is gained by
    giving each part its own digit shares.  Dates whose statistic is the same but for
    rounding count as equal; the earliest is taken.  ``values`` has at most one value per
    series and date, so a series is a short list of digits.
    """
    day = F.struct("date", F.substring("digits", 1, 1).cast("byte").alias("first"))
    series = values.groupBy(*keys).agg(F.sort_array(F.collect_list(day)).alias("days")).where(F.size("days") > 1)
    return series.withColumn("split", digit_split(F.col("days.first"))).select(
        *keys,
        F.size("days").cast("long").alias("n"),
        F.get("days.date", F.col("split.n_before").cast("int")).alias("change_date"),
        "split.g_stat",
        "split.n_before",
        "split.mad_before",
        "split.mad_after",
    )


def digit_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date at which each series' first digits changed most."""
    return with_label(change_points(current_values(read_table(spark, data_dir, "quote_landing")), SERIES))


class ExactDigitTest:
    """Exact probabilities of the first-digit chi-square for few values.

    The chi-square of n digits is fixed by the sum of count² / share.  All counts of the
    digits 1-3 and all counts of 4-9 are listed once, by their number of values; a
    probability then joins the two lists instead of going through every outcome.
    """

    def __init__(self, most: int):
        self.shares = np.log10(1 + 1 / np.arange(1, 10))
        self.few, self.many = self._outcomes(self.shares[:3], most), self._outcomes(self.shares[3:], most)
        self.tails = [np.r_[np.cumsum(w[::-1])[::-1], 0.0] for _, w in self.many]

    @staticmethod
    def _outcomes(shares: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each number of values, every outcome's sum in ascending order, and its weight."""
        found = [(np.zeros(int(m == 0)), np.ones(int(m == 0))) for m in range(most + 1)]
        for p in shares:
            steps = [(c * c / p, p**c / factorial(c)) for c in range(most + 1)]
            found = [
                tuple(np.concatenate([f(found[m - c][i], steps[c][i]) for c in range(m + 1)]) for i, f in enumerate((np.add, np.multiply)))
                for m in range(most + 1)
            ]
        order = [np.argsort(sums) for sums, _ in found]
        return [(sums[o], weights[o]) for o, (sums, weights) in zip(order, found)]

    def p_values(self, counts: np.ndarray) -> np.ndarray:
        """For each row of nine counts, the probability of a chi-square at least as large."""
        result = np.empty(len(counts))
        sizes = counts.sum(axis=1)
        for n in np.unique(sizes):
            rows = np.flatnonzero(sizes == n)
            sums = (counts[rows] ** 2 / self.shares).sum(axis=1)
            # Chi-squares that differ by rounding only are equal.
            least = sums - 1e-12 * (sums - n * n)
            total = np.zeros(len(rows))
            for m in range(n + 1):
                few, weights = self.few[m]
                place = np.searchsorted(self.many[n - m][0], least[:, None] - few)
                total += self.tails[n - m][place] @ weights
            result[rows] = total * float(factorial(n))
        return np.minimum(result, 1.0)


@F.pandas_udf(DoubleType())
def exact_p_value(counts: pd.Series) -> pd.Series:
    """The exact p-value of the first-digit chi-square, from an array of nine counts."""
    if counts.empty:
        return pd.Series([], dtype="float64")
    rows = np.stack(counts.to_numpy()).astype(np.int64)
    return pd.Series(ExactDigitTest(int(rows.sum(axis=1).max())).p_values(rows))


def monthly_volume_exact_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first-digit tests of each month's daily volumes."""
    values = current_values(read_table(spark, data_dir, "quote_landing")).where("measure = 'volume'")
    counts = first_digit_counts(values.withColumn("month", F.trunc("date", "month")), ["symbol", "month"])
    n = F.col("n").cast("double")
    terms = [(F.col(f"c{d}") - n * F.log10(F.lit(1 + 1 / d))) ** 2 / (n * F.log10(F.lit(1 + 1 / d))) for d in DIGITS]
    return counts.select("symbol", "month", "n", reduce(add, terms).alias("chi_stat"), exact_p_value(F.array(*[f"c{d}" for d in DIGITS])).alias("p_exact"))


def mixture_share(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest share of evenly spread values for each row of 90 first-two-digit counts, and what it gains.

    The likelihood has a single peak, so its slope is halved in on.
    """
    natural, even = np.log10(1 + 1 / np.arange(10, 100)), 1 / 90

    def slope(w: np.ndarray) -> np.ndarray:
        return (counts * (even - natural) / (natural + w[:, None] * (even - natural))).sum(axis=1)

    low, high = np.zeros(len(counts)), np.ones(len(counts))
    for _ in range(50):
        middle = (low + high) / 2
        rising = slope(middle) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    share = np.where(slope(np.ones(len(counts))) >= 0, 1.0, (low + high) / 2)
    share = np.where(share < LEAST_SHARE, 0.0, share)
    return share, 2 * (counts * np.log1p(share[:, None] * (even / natural - 1))).sum(axis=1)


@F.pandas_udf(StructType([StructField("share", DoubleType()), StructField("gain", DoubleType())]))
def invented_share(counts: pd.Series) -> pd.DataFrame:
    """``mixture_share`` of an array of 90 counts."""
    share, gain = mixture_share(np.stack(counts.to_numpy()).astype(float)) if len(counts) else ([], [])
    return pd.DataFrame({"share": share, "gain": gain}, dtype="float64")


def invented_shares(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., n, invented_share, gain`` per series of ``digit_counts``; values without a second digit are not in ``n``.

    ``gain`` is twice the log-likelihood that the mixture gains over natural values alone.
    """
    bins = counts.where("dimension = 'd12'").groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "observed")))).alias("seen"),
        F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("observed"))), F.lit(0)).cast("long").alias("n"),
    )
    observed = F.transform(F.sequence(F.lit(10), F.lit(99)), lambda b: F.coalesce(F.try_element_at("seen", b), F.lit(0)))
    found, has_digits = bins.withColumn("found", invented_share(observed)), F.col("n") > 0
    return found.select(*keys, "n", F.when(has_digits, F.col("found.share")).alias("invented_share"), F.when(has_digits, F.col("found.gain")).alias("gain"))


def invented_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each series that looks invented: as if all first two digits were equally likely."""
    values = current_values(read_table(spark, data_dir, "quote_landing"))
    return with_label(invented_shares(digit_counts(values, SERIES, codes=("d12",)), SERIES))
