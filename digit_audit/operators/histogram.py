"""Digit histograms.

``digit_counts`` is the only step that touches raw values.  It counts each value
once, with those of its series that start with the same three digits and have the
same leading octal and hexadecimal digits.  Spark aggregates each task's values
before the shuffle, and a hot series is spread over many reducers by its digits.
The seven histograms come from that small table: each of its rows yields one cell
per dimension (its bin, or NULL when the values have no such digit).  The rows are
dealt out by series before they yield their cells, so the cells themselves, up to
seven times as many, are never shuffled, and the later steps find each series in one place.

``dense_histograms`` then expands each ``(series, dimension)`` to the full bin
domain, with unseen bins as zero.  The expansion is a generator over the
domain, not a join, and the per-group collection is bounded by the domain size
(at most 900 bins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digit_audit.functions.digits import digit_fields
from digit_audit.functions.dimensions import CODES
from digit_audit.functions.laws import bin_label, domain_high, domain_low, expected_share


def digit_counts(values: DataFrame, keys: Sequence[str], digits_col: str = "digits", codes: Sequence[str] = CODES) -> DataFrame:
    """Sparse counts ``(keys..., dimension, bin, observed)``.

    Rows with a NULL bin count the values lacking that digit; they keep every
    dimension of a non-empty series present even when no value defines it.
    """
    fields = digit_fields(F.col(digits_col))
    radix = [c for c in ("oct1", "hex1") if c in codes]
    alike = values.groupBy(*keys, F.substring(digits_col, 1, 3).alias("leading"), *[fields[c].alias(c) for c in radix]).agg(
        F.count(F.lit(1)).alias("alike")
    )
    bins = digit_fields(F.col("leading")) | {c: F.col(c) for c in radix}
    cells = F.array(*[F.struct(F.lit(c).alias("dimension"), bins[c].alias("bin")) for c in codes])
    return (
        alike.repartition(*keys)
        .select(*keys, "alike", F.inline(cells))
        .groupBy(*keys, "dimension", "bin")
        .agg(F.sum("alike").alias("observed"))
    )


def dense_histograms(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dense histogram rows over each dimension's full domain.

    Output: ``keys..., dimension, bin, x, bin_label, observed, n, expected_share``
    where ``x`` is the 1-based bin position and ``n`` the number of values with
    a defined digit in that dimension.
    """
    per_dimension = counts.groupBy(*keys, "dimension").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "observed")))
        ).alias("seen"),
        F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("observed"))), F.lit(0)).cast("long").alias("n"),
    )
    dim = F.col("dimension")
    lo = domain_low(dim)
    expanded = per_dimension.select(
        *keys, "dimension", "seen", "n", F.explode(F.sequence(lo, domain_high(dim))).alias("bin")
    )
    return expanded.select(
        *keys,
        "dimension",
        "bin",
        (F.col("bin") - lo + 1).alias("x"),
        bin_label(dim, F.col("bin")).alias("bin_label"),
        F.coalesce(F.try_element_at(F.col("seen"), F.col("bin")), F.lit(0)).cast("long").alias("observed"),
        "n",
        expected_share(dim, F.col("bin")).alias("expected_share"),
    )
