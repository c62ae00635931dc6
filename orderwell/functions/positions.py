"""Dense row positions in a total order, computed across all tasks.

A window without a partition (``row_number().over(Window.orderBy(...))``)
moves every row into one task.  Instead the rows are range-partitioned and
sorted, each row is tagged with its task and its index in the task, and the
result is checkpointed so those tags are stable.  A small table of row
counts per task (and per group) gives each task its starting offset, which
is broadcast back: its size is the number of tasks times the number of
groups, not the number of rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.session import checkpoint_root


def with_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    group: list[str] | None = None,
) -> DataFrame:
    """Add 1-based ``name``: the row's place in ``order``, counted within ``group``.

    ``order`` must be a total order (end it with a unique key).  With
    ``group``, positions restart at 1 for every group value; keep groups few.
    """
    checkpoint_root(df.sparkSession)
    group = list(group or [])
    # The sort samples its input in one job and the checkpoint reads it in
    # another; the input is kept only until the checkpoint is written (and
    # left as it was if the caller already keeps it).
    cached_here = not df.is_cached
    if cached_here:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = df.orderBy(*[F.col(g) for g in group], *order).select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        stable = tagged.checkpoint(eager=True)
    finally:
        if cached_here:
            df.unpersist()
    counts = stable.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    keys = ["_pid", *group]
    # One offset row per (task, group): tasks times groups, not rows.
    joined = stable.join(F.broadcast(offsets), keys, "inner")
    return joined.select(
        *df.columns, (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).alias(name)
    )
