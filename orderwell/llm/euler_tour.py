"""Subtree sums of a large tree, by an Euler tour.

The tour walks around the tree and passes each node twice, by an arc that
enters it and one that leaves it.  What lies between the two is its subtree, so
once arcs have their places along the tour, any subtree sum is the difference
of two prefix sums.

Places come from ranking the list of arcs.  Nodes lie in blocks; within a block
stretches of the tour are joined in memory.  The stretches, far fewer than arcs
where neighbours in the tree lie near each other, are ranked by pointer jumping:
in each round every stretch learns where the one it points to was pointing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.llm.running_sums import running_sums
from orderwell.llm.tables import stored

NODES_IN_BLOCK = 16_384
# Numbers given by monotonically_increasing_id start anew for each task at multiples of this.
BLOCK = 1 << 33


def numbered(nodes: DataFrame, order: list[str], n_nodes: int) -> DataFrame:
    """Add ``node``, a number by ``order``, in blocks of about ``NODES_IN_BLOCK``; parents should sort near their children."""
    blocks = n_nodes // NODES_IN_BLOCK + 1
    ranged = nodes.repartitionByRange(blocks, *order).sortWithinPartitions(*order)
    return stored(ranged.withColumn("node", F.monotonically_increasing_id()), "numbered-nodes")


def _arcs(nodes: DataFrame) -> DataFrame:
    """``arc`` (twice the node's number, plus one to leave it) and ``before``, the arc that comes before it."""
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    first = F.coalesce(F.col("previous") * 2 + 1, F.col("parent") * 2)
    last = F.coalesce(F.col("last_child") * 2 + 1, enter)
    arcs = F.array(F.struct(enter.alias("arc"), first.alias("before")), F.struct(leave.alias("arc"), last.alias("before")))
    return nodes.select(F.explode(arcs).alias("a")).select("a.*", F.expr(f"a.arc div {2 * BLOCK}").alias("block"))


def _stretches(table: pa.Table) -> pa.Table:
    """Join the arcs of one block into stretches: each arc's first arc, its place after it, and what precedes that."""
    arcs, before = (table.column(c).to_numpy() for c in ("arc", "before_or_none"))
    order = np.argsort(arcs)
    arcs, before = arcs[order], before[order]
    spot = np.minimum(np.searchsorted(arcs, before), len(arcs) - 1)
    inside = arcs[spot] == before
    first = np.where(inside, spot, np.arange(len(arcs)))
    place = inside.astype(np.int64)
    while (place[first] > 0).any():
        place, first = place + place[first], first[first]
    return pa.table({"arc": arcs, "first": arcs[first], "place": place, "before": np.where(inside, -1, before)})


def _ranked(stretches: DataFrame) -> DataFrame:
    """``first`` and ``rank`` of every stretch; rows point to an earlier one (``to``) at a known distance."""
    done = stored(stretches.filter("to is null").select("first", F.col("distance").alias("rank")), "ranked")
    left = stored(stretches.filter("to is not null"), "unranked")
    while not left.isEmpty():
        ends = done.select(F.col("first").alias("to"), F.col("rank").alias("more"), F.lit(None).cast("bigint").alias("next"))
        hops = left.select(F.col("first").alias("to"), F.col("distance").alias("more"), F.col("to").alias("next"))
        jumped = stored(
            left.join(ends.union(hops), "to").select("first", F.col("next").alias("to"), (F.col("distance") + F.col("more")).alias("distance")),
            "jumped",
        )
        done = done.union(jumped.filter("to is null").select("first", F.col("distance").alias("rank")))
        left = jumped.filter("to is not null")
    return done


def places_on_tour(nodes: DataFrame) -> DataFrame:
    """``arc`` and ``rank`` for both arcs of each node, the root's first arc at 0.

    ``nodes`` comes from ``numbered`` and also has the numbers of its
    ``parent``, its ``previous`` sibling and its ``last_child``, null where
    there is none.
    """
    arcs = _arcs(nodes).withColumn("before_or_none", F.coalesce("before", F.lit(-1)))
    placed = stored(
        arcs.groupBy("block").applyInArrow(_stretches, "arc bigint, first bigint, place bigint, before bigint"), "stretches"
    )
    heads = placed.filter("arc = first").select("first", "before")
    entered = placed.select(F.col("arc").alias("before"), F.col("first").alias("to"), (F.col("place") + 1).alias("distance"))
    links = heads.join(entered, "before", "left").select("first", "to", F.coalesce("distance", F.lit(0)).alias("distance"))
    ranks = stored(_ranked(stored(links, "links")), "stretch-ranks")
    return placed.join(sized_broadcast(ranks, ranks), "first").select("arc", (F.col("rank") + F.col("place")).alias("rank"))


def subtree_sums(nodes: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``node`` and for each name in ``values`` the sum of its column over the node's subtree, itself included."""
    weights = nodes.select((F.col("node") * 2).alias("arc"), *[c.cast("bigint").alias(n) for n, c in values.items()])
    tour = places_on_tour(nodes).join(weights, "arc", "left").fillna(0, list(values))
    summed = running_sums(tour, ["rank"], {f"upto_{n}": F.col(n) for n in values})
    leaves = F.col("arc") % 2 == 1
    return summed.groupBy(F.expr("arc div 2").alias("node")).agg(
        *[F.sum(F.when(leaves, F.col(f"upto_{n}")).otherwise(F.col(n) - F.col(f"upto_{n}"))).alias(n) for n in values]
    )
