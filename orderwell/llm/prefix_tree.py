"""What conversations share: the tree of their common beginnings.

Training on many conversations that begin alike repeats the same tokens.  Each
distinct beginning is a node of a tree, so a subtree says how much could be
saved by computing shared beginnings once.

A beginning is known by the sums of its turns' hashes, each hashed with its
place, so running sums give the nodes of even a huge conversation.  Subtree
totals come from an Euler tour (``euler_tour``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.running import keyed_running
from orderwell.llm.euler_tour import numbered, subtree_sums
from orderwell.llm.running_sums import running_sums
from orderwell.llm.tables import joined_by_key, stored

# Four sums of 31-bit hashes tell beginnings apart; they cannot overflow below 2**32 turns.
HASHES = ("hash_1", "hash_2", "hash_3", "hash_4")
# Ids of this many neighbouring numbers are joined into one text before hashing.
IDS_IN_CHUNK_LOG2 = 10


def _key(depth: Column, sums: list[Column]) -> Column:
    return F.md5(F.concat_ws(",", depth, *sums).cast("binary"))


def _beginnings(turns: DataFrame, order: list[str]) -> DataFrame:
    """For every turn the beginning that ends with it: conv_id, depth, key, parent_key, n_chars."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    short = turns.select("conv_id", *order, said.alias("said"), F.length(text).cast("bigint").alias("n_chars"))
    short = stored(short.filter(F.col("conv_id").isNotNull()), "turns")
    placed = running_sums(short, [*order, "said"], {"depth": F.lit(1)}, key="conv_id")
    hashes = [F.pmod(F.xxhash64(F.lit(i), "depth", "said"), F.lit(1 << 31)).alias(h) for i, h in enumerate(HASHES)]
    hashed = placed.select("conv_id", "depth", "n_chars", *hashes)
    summed = running_sums(hashed, ["depth"], {f"sum_{h}": F.col(h) for h in HASHES}, key="conv_id")
    sums = [F.col(f"sum_{h}") for h in HASHES]
    earlier = [s - F.col(h) for s, h in zip(sums, HASHES, strict=True)]
    return summed.select(
        "conv_id", "depth", "n_chars", _key(F.col("depth"), sums).alias("key"), _key(F.col("depth") - 1, earlier).alias("parent_key")
    )


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256``, the hash of the ascending conv_ids of a node joined by commas.

    The ids of a node are joined in many tasks and hashed as a stream, so any number of them fits.
    """
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    chunks = ends.groupBy("key", F.shiftright("conv_id", IDS_IN_CHUNK_LOG2).alias("chunk")).agg(joined.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, state, keys, digests = ["key", "ends_sha256"], None, [None], []
        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key == keys[-1]:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    digests.append(state.hexdigest())
                keys.append(key)
                state = hashlib.sha256(ids.encode())
            if digests:
                yield pa.RecordBatch.from_arrays([pa.array(keys[-len(digests) - 1 : -1]), pa.array(digests)], names=names)
                keys, digests = keys[-1:], []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array(keys[-1:]), pa.array([state.hexdigest()])], names=names)

    return chunks.repartition("key").sortWithinPartitions("key", "chunk").mapInArrow(hashed, "key string, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, order: tuple[str, ...] = ("turn",)) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one on.

    ``turns`` has conv_id (whole numbers), role, text and the columns ``order``
    that turns are sorted by, nulls first.  ``conversations`` may add the
    conv_ids of conversations without turns.

    Returns for each node conv_id (the smallest that begins like this), depth
    (turns), parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes in its subtree), saved_tokens (code points that need not
    be repeated there: those of a node's last turn for all conversations but
    one) and ends_sha256 (of the ascending, comma-joined ids of conversations
    that end here).

    A null role or text counts as empty.  Turns that tie in ``order`` are taken
    in an order that depends on their role and text only; a repeated row is a
    turn of its own.  Turns without a conv_id belong to no conversation.
    Without any conversation there are no rows.
    """
    begun = stored(_beginnings(turns, list(order)), "beginnings")
    ids = begun.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").filter("conv_id is not null"))
    root_key = _key(F.lit(0), [F.lit(0)] * len(HASHES))
    members = ids.distinct().select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("n_chars"), root_key.alias("key"), F.lit(None).cast("string").alias("parent_key")
    )
    begun = stored(begun.unionByName(members), "members")
    nodes = stored(
        begun.groupBy("key").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            *[F.min(c).alias(c) for c in ("depth", "n_chars", "parent_key")],
        ),
        "tree-nodes",
    )
    nodes = numbered(nodes, ["conv_id", "depth"], nodes.count())
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = joined_by_key(nodes, parents, "parent_key")
    nodes = keyed_running(nodes, "parent", ["node"], lasts={"previous": F.col("node")})
    nodes = nodes.withColumn("previous", F.when(F.col("parent").isNotNull(), F.col("previous")))
    children = nodes.filter("parent is not null").groupBy("parent").agg(F.max("node").alias("last_child"), F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children.withColumnRenamed("parent", "node"), "node", "left"), "linked-nodes")
    totals = subtree_sums(
        nodes,
        {
            "n_leaves": F.when(F.col("last_child").isNull(), 1).otherwise(0),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars"),
        },
    )
    ends = begun.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    return (
        nodes.join(totals, "node")
        .join(_hashed_ids(ends), "key", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
