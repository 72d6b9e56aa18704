"""Mixing sources to target weights by Poisson replication.

A source that should fill a share of the corpus repeats each of its documents, on
average, by that share over the share it has.  Every document draws its own number
of copies from the Poisson distribution with that mean: its hash, taken as a number
between 0 and 1, is looked up in the distribution's cumulated probabilities.  The
copies are then dealt out and ordered by hash, which shuffles the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digit_audit.llm.shared import stored
from digit_audit.sources.listings import broadcast_if_small


def smoothed_weights(docs: DataFrame, exponent: float = 0.7, source_col: str = "source") -> DataFrame:
    """``source, weight``: each source's characters to a power below 1, so that small sources gain."""
    size = F.sum(F.length(F.coalesce("text", F.lit(""))) + 1)
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(size, F.lit(exponent)).alias("weight"))


def poisson_steps(means: DataFrame) -> DataFrame:
    """``means`` (``mix_source, mean``) to ``mix_source, mix_steps``, the cumulated Poisson probabilities
    of 0, 1, 2, ... copies as far as they differ from 1.

    Probabilities are summed up as logarithms, so that a large mean does not underflow.
    """
    mean, copies = F.col("mean"), F.col("copies")
    so_far = Window.partitionBy("mix_source").orderBy("copies")
    factor = F.when(copies == 0, -mean).otherwise(F.log(mean) - F.log(copies))
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30)
    return (
        means.withColumn("copies", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("log_probability", F.sum(factor).over(so_far))
        .withColumn("up_to", F.sum(F.exp("log_probability")).over(so_far))
        .groupBy("mix_source")
        .agg(F.array_sort(F.collect_list("up_to")).alias("mix_steps"))
    )


def hash_fraction(key: Column) -> Column:
    """A 64-bit hash as a number from 0 to just under 1."""
    return F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame, weights: DataFrame, size_factor: float = 1.0, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """The rows of ``docs`` repeated and shuffled so that sources fill their target shares.

    ``weights`` has ``source`` and ``weight``, each source once; weights need not add
    up to 1, and sources without a positive one are left out.  A missing source is a
    source like others.  Shares are of characters, one more per text so that empty
    texts count too.  The result is about ``size_factor`` times as large as the
    sources with a weight, has the columns of ``docs``, and is the same for the same
    ``seed``.  Rows with equal ``doc_id`` and text draw equal numbers of copies.
    """
    sizes = docs.groupBy(F.col(source_col).alias("mix_source")).agg(
        F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).cast("double").alias("size")
    )
    wanted = weights.where("weight > 0").select(F.col("source").alias("weighted_source"), "weight")
    shares = stored(sizes.join(wanted, F.col("mix_source").eqNullSafe(F.col("weighted_source"))))
    totals = shares.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    mean = F.col("weight") / F.lit(totals["weight"]) * F.lit(totals["size"]) * F.lit(size_factor) / F.col("size")
    steps = stored(poisson_steps(shares.select("mix_source", mean.alias("mean"))))
    own_key = F.xxhash64(F.lit(seed), "row.doc_id", "row.text")
    copies = F.size(F.filter("mix_steps", lambda p: p <= hash_fraction(own_key)))
    # As one column the documents may have columns of any name.
    return (
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
        .join(broadcast_if_small(steps), F.col("row")[source_col].eqNullSafe(F.col("mix_source")))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row", F.xxhash64(F.lit(seed), F.lit("order"), "copy", "row.doc_id", "row.text").alias("key"))
        .repartition("key")
        .sortWithinPartitions("key")
        .select("row.*")
    )
