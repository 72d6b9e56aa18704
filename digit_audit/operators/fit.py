"""Goodness of fit per series and dimension: chi-square, p-value and MAD."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chi_square_p_value(chi: Column, df: Column) -> Column:
    """Upper-tail chi-square probability Q(df/2, chi/2).

    Evaluated by the regularized incomplete gamma function that ships with
    Spark (Apache Commons Math); NULL when either input is NULL.
    """
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (df / 2.0).cast("double"),
        (chi / 2.0).cast("double"),
    ).cast("double")
    return F.when(chi.isNotNull() & df.isNotNull() & (df > 0), q)


def _statistics(over: Callable[[Column], Column]) -> dict[str, Column]:
    """n, k, df, chi-square, p-value and MAD of dense histogram rows, each sum taken by ``over``."""
    p = F.col("expected_share")
    o = F.col("observed").cast("double")
    n = F.col("n").cast("double")
    valid = p > 0
    total = over(F.max("n"))
    k = over(F.count_if(valid)).cast("int")
    chi = F.when(total > 0, over(F.sum(F.when(valid, F.try_divide((o - n * p) * (o - n * p), n * p)))))
    mad = F.when(total > 0, over(F.avg(F.abs(F.try_divide(o, n) - p))))
    return {"n": total, "k": k, "df": k - 1, "chi_stat": chi, "p_value": chi_square_p_value(chi, k - 1), "mad": mad}


def test_statistics(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pearson chi-square, p-value and MAD for every series and dimension.

    Input: rows of ``dense_histograms``.  Output: ``keys..., dimension, n, k,
    df, chi_stat, p_value, mad``.  Chi-square runs over bins with a positive
    expected share (k of them, df = k - 1); MAD is the mean over all bins of
    |observed share - expected share|.  n = 0 gives NULL statistics.
    The dense rows are already partitioned by series and dimension, so this
    aggregate adds no shuffle.
    """
    return dense.groupBy(*keys, "dimension").agg(*[c.alias(name) for name, c in _statistics(lambda c: c).items()])


def with_statistics(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``dense_histograms`` with ``chi_stat, p_value, mad`` of their series and dimension."""
    same = Window.partitionBy(*keys, "dimension")
    found = _statistics(lambda c: c.over(same))
    return dense.select("*", *[found[name].alias(name) for name in ("chi_stat", "p_value", "mad")])


def first_digit_counts(values: DataFrame, keys: Sequence[str], digits_col: str = "digits") -> DataFrame:
    """``(keys..., n, c1..c9)``: first-digit counts of each series in one aggregate.

    Nine conditional counts are combined map-side, so this costs a single
    small shuffle however large or skewed the series are.
    """
    d1 = F.substring(F.col(digits_col), 1, 1).cast("int")
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(d1 == b).alias(f"c{b}") for b in range(1, 10)],
    )


def mad_from_counts(n: str = "n", prefix: str = "c") -> Column:
    """First-digit MAD from a count column per digit 1..9 and their total."""
    total = None
    for b in range(1, 10):
        term = F.abs(F.try_divide(F.col(f"{prefix}{b}").cast("double"), F.col(n).cast("double")) - F.log10(F.lit(1 + 1 / b)))
        total = term if total is None else total + term
    return total / 9


def first_digit_mad(values: DataFrame, keys: Sequence[str], digits_col: str = "digits") -> DataFrame:
    """``(keys..., n, mad_1)``: the first-digit MAD of each series."""
    return first_digit_counts(values, keys, digits_col).select(*keys, "n", mad_from_counts().alias("mad_1"))
