"""Connected components of a graph kept in a distributed table.

Alternates two steps until nothing changes (Kiveris et al., "Connected
Components in MapReduce and Beyond"): every node passes the smallest of its
neighbours and itself to its larger neighbours, then to its smaller ones.  The
links end as stars around the smallest node of each component.  Each step only
groups and joins by node, and writes its links, so links never meet in one
place and no lineage builds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")


def _large_star(links: DataFrame) -> DataFrame:
    around = _both_ways(links)
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = around.filter("b > a").join(lowest, "a")
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node ``a`` to the smaller ``b``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.filter("a != b").union(lowest.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes but the roots.

    ``links`` has two columns ``a`` and ``b`` of one sortable type; their
    direction, repeats and loops do not matter.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before, now = None, _state(links)
    while now != before and now[0]:
        links = stored(_small_star(_large_star(links)), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
