"""Re-expanding counted copies without gathering a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies one task emits for one group before the rest go to other tasks.
COPIES_PER_TASK = 100_000


def expand_copies(counted: DataFrame, count_col: str, copy_col: str = "copy", per_task: int = COPIES_PER_TASK) -> DataFrame:
    """One row per copy (``copy_col`` = 1..count) of each counted row.

    Rows with at most ``per_task`` copies are expanded where they are.  Larger
    counts are first cut into chunks of ``per_task`` copies, the chunks spread
    over tasks by a hash of the row and chunk number, and each chunk expanded
    there, so even a group holding a third of all rows is regenerated in
    parallel.
    """
    cols = [c for c in counted.columns if c != count_col]
    n = F.col(count_col)
    small = counted.where(n <= per_task).select(*cols, F.explode(F.sequence(F.lit(1), n)).alias(copy_col))
    chunks = counted.where(n > per_task).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / per_task).cast("long"))).alias("_chunk")
    )
    spread = chunks.repartition(F.xxhash64(*cols, F.col("_chunk")))
    first = F.col("_chunk") * per_task + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * per_task)
    large = spread.select(*cols, F.explode(F.sequence(first, last)).alias(copy_col))
    return small.unionByName(large)
