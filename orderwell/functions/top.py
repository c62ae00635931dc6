"""The first rows of every key, where one key may hold most rows and ``k`` may be large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that a key's rows are dealt to before its first k rows are picked.
PARTS = 64


def first_rows(rows: DataFrame, key: str, order: list[Column], k: int, name: str, spread: str = "id") -> DataFrame:
    """The first ``k`` rows of each ``key`` by ``order``, with their 1-based place ``name``.

    Spark cuts a ranking to ``k`` rows per task only while ``k`` is small.
    Beyond that, the rows of a key are first dealt by ``spread``, a column with
    many values, and each part keeps its first ``k``; so no task ranks more than
    ``PARTS`` times ``k`` rows of a key.
    """
    if k > int(rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        part = Window.partitionBy(key, "_part").orderBy(*order)
        dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(PARTS)))
        dealt = dealt.withColumn("_place", F.row_number().over(part)).filter(F.col("_place") <= k)
        rows = dealt.select(*rows.columns)
    whole = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn(name, F.row_number().over(whole)).filter(F.col(name) <= k)
