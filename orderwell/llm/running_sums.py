"""Running sums in a total order that no single task has to walk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.tables import stored


def running_sums(rows: DataFrame, order: list[str], sums: dict[str, Column], key: str | None = None) -> DataFrame:
    """Add for each name in ``sums`` the sum of its column over the rows up to and including this one.

    ``order`` names the columns to sort by, nulls first.  With ``key`` the sums
    start anew for each of its values.  Rows are dealt to tasks by ranges of
    (key, order), so a key with many rows has several tasks.  Each task sums its
    own rows and adds what earlier tasks hold of its first key, which is one
    row of a broadcast table for each task.
    """
    keys = [key] if key else []
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = {f"_part_{name}": column for name, column in sums.items()}
    dealt = rows.withColumns(parts).repartitionByRange(tasks, *keys, *order)
    dealt = stored(dealt.withColumn("_task", F.spark_partition_id()), "ordered")
    totals = dealt.groupBy("_task", *keys).agg(*[F.sum(p).alias(p) for p in parts])
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_task", *keys, *[F.sum(p).over(earlier).alias(f"_before{p}") for p in parts])
    carried = carried.filter(F.col(f"_before{next(iter(parts))}").isNotNull())
    here = Window.partitionBy("_task", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = dealt.select(*rows.columns, "_task", *[F.sum(p).over(here).alias(p) for p in parts])
    summed = summed.join(F.broadcast(carried), ["_task", *keys], "left")
    return summed.select(
        *rows.columns, *[(F.col(f"_part_{n}") + F.coalesce(F.col(f"_before_part_{n}"), F.lit(0))).alias(n) for n in sums]
    )
