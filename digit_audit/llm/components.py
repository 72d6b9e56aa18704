"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digit_audit.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``, equal types, no nulls).

    Nodes share a root exactly if a path joins them.  Each turn moves every node two
    steps towards smaller neighbours, in the random order of their hashes, and keeps
    only the links between the nodes reached, so the graph soon has no link left.
    Links and moves stay in Spark.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    moves = []
    while not links.isEmpty():
        ends = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        nearest = F.min(F.struct(F.xxhash64("b").alias("hash"), "b"))["b"]
        step = stored(ends.toDF("a", "b").groupBy(F.col("a").alias("node")).agg(nearest.alias("root")))
        move = stored(_follow(step, step))
        moves.append(move)
        left, right = move.toDF("a", "new_a"), move.toDF("b", "new_b")
        links = stored(
            links.join(left, "a")
            .join(right, "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
    return reduce(_follow, moves) if moves else links.toDF("node", "root")


def _follow(known: DataFrame, later: DataFrame) -> DataFrame:
    """``known`` with its roots moved on to where ``later`` takes them."""
    return known.join(later.toDF("root", "next_root"), "root", "left").select(
        "node", F.coalesce("next_root", "root").alias("root")
    )
