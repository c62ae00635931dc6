"""Running aggregates per key in a total order, safe when one key holds most rows.

``Window.partitionBy(key)`` puts every row of a key into one task, so a key
holding a third of all rows would be scanned by a single task.  Here the
rows are range-partitioned by (key, order), which splits a hot key across
many tasks, and checkpointed so that each row's task number is fixed.  Each
task computes its running values per key locally; the totals of each
(task, key) give every key's carry-in from earlier tasks.  Only the first
key of a task can continue from an earlier task, so the carry-in table has
at most one row per task and is broadcast.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.session import checkpoint_root


def keyed_running(
    df: DataFrame,
    key: str,
    order: list[str],
    counts: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
    firsts: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add running values per ``key`` along ``order`` (column names, ascending, a total order per key).

    * ``counts[name]``: a boolean; ``name`` is how many rows of the key up to
      and including this one have it true.
    * ``lasts[name]``: a value; ``name`` is the last non-null value among the
      key's rows strictly before this one (null if none).
    * ``firsts[name]``: a value; ``name`` is the first non-null value among
      the key's rows up to and including this one (null if none).
    * ``maxes[name]``: a value; ``name`` is the largest value among the key's
      rows strictly before this one (null if none).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    counts = counts or {}
    lasts = lasts or {}
    firsts = firsts or {}
    maxes = maxes or {}
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.select(
        "*",
        *[F.when(c, F.lit(1)).otherwise(F.lit(0)).alias(f"_c_{k}") for k, c in counts.items()],
        *[c.alias(f"_l_{k}") for k, c in lasts.items()],
        *[c.alias(f"_f_{k}") for k, c in firsts.items()],
        *[c.alias(f"_m_{k}") for k, c in maxes.items()],
    )
    # Range partitioning samples its input in one job and the checkpoint
    # reads it in another; the input is kept only until the checkpoint is
    # written, so it is computed once.
    base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (
            base.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
            .select("*", F.spark_partition_id().alias("_pid"))
            .checkpoint(eager=True)
        )
    finally:
        base.unpersist()
    ordering = F.struct(*[F.col(c) for c in order])
    local = Window.partitionBy("_pid", key).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.select(
        *base.columns,
        "_pid",
        *[F.sum(f"_c_{k}").over(upto).alias(f"_rc_{k}") for k in counts],
        *[F.last(f"_l_{k}", ignorenulls=True).over(before).alias(f"_rl_{k}") for k in lasts],
        *[F.first(f"_f_{k}", ignorenulls=True).over(upto).alias(f"_rf_{k}") for k in firsts],
        *[F.max(f"_m_{k}").over(before).alias(f"_rm_{k}") for k in maxes],
    )
    per_task = ranged.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(f"_c_{k}").alias(f"_tc_{k}") for k in counts],
        *[F.max_by(f"_l_{k}", F.when(F.col(f"_l_{k}").isNotNull(), ordering)).alias(f"_tl_{k}") for k in lasts],
        *[F.min_by(f"_f_{k}", F.when(F.col(f"_f_{k}").isNotNull(), ordering)).alias(f"_tf_{k}") for k in firsts],
        *[F.max(f"_m_{k}").alias(f"_tm_{k}") for k in maxes],
    )
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_task.select(
        "_pid",
        key,
        F.count(F.lit(1)).over(earlier).alias("_prior_tasks"),
        *[F.sum(f"_tc_{k}").over(earlier).alias(f"_oc_{k}") for k in counts],
        *[F.last(f"_tl_{k}", ignorenulls=True).over(earlier).alias(f"_ol_{k}") for k in lasts],
        *[F.first(f"_tf_{k}", ignorenulls=True).over(earlier).alias(f"_of_{k}") for k in firsts],
        *[F.max(f"_tm_{k}").over(earlier).alias(f"_om_{k}") for k in maxes],
    ).filter(F.col("_prior_tasks") > 0)
    # At most one carry row per task.
    joined = with_local.join(F.broadcast(carry), ["_pid", key], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_rc_{k}") + F.coalesce(F.col(f"_oc_{k}"), F.lit(0))).alias(k) for k in counts],
        *[F.coalesce(F.col(f"_rl_{k}"), F.col(f"_ol_{k}")).alias(k) for k in lasts],
        *[F.coalesce(F.col(f"_of_{k}"), F.col(f"_rf_{k}")).alias(k) for k in firsts],
        *[F.greatest(F.col(f"_rm_{k}"), F.col(f"_om_{k}")).alias(k) for k in maxes],
    )
