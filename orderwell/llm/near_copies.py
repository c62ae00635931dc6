"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint sets each bit that most of its word shingles
set in their hashes; similar documents differ in few bits.  All pairs within
``MAX_BITS`` differing bits are linked, and linked documents form groups.

Pairs are found by pigeonring filtering.  Cut into five segments placed on a
ring, two fingerprints with at most four differing bits have a segment from
which every chain of 1, 2, ... consecutive segments stays within its share of
the four: 0, 1, 2, 3 and 4 bits.  So they agree in one segment and differ by at
most one bit in the next.  Fingerprints meet under a key of those two segments;
the longer chains are checked next, and the full distance last.

Equal fingerprints are joined beforehand.  A key with few fingerprints has its
pairs compared in blocks and passes on links enough to connect them, not all
pairs.  The fingerprints of a crowded key are linked in another exact way: two
of them differ by at most four bits if and only if some value is within two
bits of both, so they meet at those values without any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.components import components
from orderwell.llm.tables import chosen_rows, joined_by_key, read_table, stored, text_bytes, text_key

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
# Bits of each segment of the ring, from the lowest.
SEGMENTS = (13, 13, 13, 13, 12)
STARTS = (0, 13, 26, 39, 52)
CROWD = 4096
_BLOCK = 1 << 18
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text's word shingles; zero without words."""
    parts = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(parts))
    count = len(parts) - width + 1
    spans = map(slice, starts[:count].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64, count)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of UTF-8 texts, as signed 64-bit numbers."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _segment(values: np.ndarray, i: int) -> np.ndarray:
    return (values >> np.uint64(STARTS[i])) & np.uint64((1 << SEGMENTS[i]) - 1)


def _ring_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, fingerprint): segment i as it is and the next one within a bit, for each i.

    Of two segments that differ in one bit exactly one has an odd number of
    ones.  So only odd ones also go to the keys of their neighbours.
    """
    keys, owners = [], []
    for i in range(5):
        after = (i + 1) % 5
        here, following = _segment(values, i), _segment(values, after)
        prefix = (np.uint64(i) << np.uint64(26)) | (here << np.uint64(13))
        keys.append(prefix | following)
        owners.append(values)
        odd = np.bitwise_count(following) % 2 == 1
        for bit in range(SEGMENTS[after]):
            keys.append(prefix[odd] | (following[odd] ^ np.uint64(1 << bit)))
            owners.append(values[odd])
    return np.concatenate(keys), np.concatenate(owners)


def _near(one: np.ndarray, other: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which pairs pass the chains from segment ``start`` on and then the full distance."""
    differing = one ^ other
    counts = np.stack([np.bitwise_count(_segment(differing, i)) for i in range(5)])
    rows, total, passed = np.arange(len(one)), np.zeros(len(one), np.int64), np.ones(len(one), bool)
    for length in range(1, 5):
        total += counts[(start + length - 1) % 5, rows]
        passed &= total <= length * MAX_BITS // 5
    return passed & (np.bitwise_count(differing) <= MAX_BITS)


def _links_of_small(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Near pairs of rows sorted by key, a row at a time against those after it under the same key."""
    found, step = [np.empty((0, 2), np.uint64)], 1
    at = np.arange(len(keys))
    while True:
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            return np.concatenate(found)
        near = at[_near(values[at], values[at + step], (keys[at] >> np.uint64(26)).astype(np.int64))]
        found.append(np.stack([values[near], values[near + step]], axis=1))
        step += 1


def _links_of_large(key: int, values: np.ndarray) -> np.ndarray:
    """Links that connect the near fingerprints under one key: each is reached once."""
    found, waiting, reached = [], values, values[:0]
    while len(waiting) or len(reached):
        if not len(reached):
            reached, waiting = waiting[:1], waiting[1:]
        one, reached = reached[0], reached[1:]
        near = _near(waiting, np.full(len(waiting), one), np.full(len(waiting), key >> 26))
        found.append(np.stack([np.full(near.sum(), one), waiting[near]], axis=1))
        reached, waiting = np.concatenate([reached, waiting[near]]), waiting[~near]
    return np.concatenate(found)


def _links_under_keys(crowd: int):
    """Reads (key, value) sorted by key; gives links, and the values of crowded keys linked to themselves."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(pairs: np.ndarray) -> pa.RecordBatch:
            pairs = np.unique(pairs, axis=0).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])

        def done(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(first, len(keys)))
            small = np.repeat(sizes <= 64, sizes)
            pairs = [_links_of_small(keys[small], values[small])]
            for start, size in zip(first[sizes > 64], sizes[sizes > 64], strict=True):
                group = values[start : start + size]
                if size > crowd:
                    pairs.append(np.stack([group, group], axis=1))
                else:
                    pairs.append(_links_of_large(int(keys[start]), group))
            yield out(np.concatenate(pairs))

        keys, values, crowded = np.empty(0, np.uint64), np.empty(0, np.uint64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy().view(np.uint64)])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            if crowded is not None:  # the rest of a key that was too large to hold
                rest = keys == crowded
                yield out(np.stack([values[rest], values[rest]], axis=1))
                keys, values = keys[~rest], values[~rest]
            if len(keys) < _BLOCK:
                continue
            last = keys == keys[-1]
            if last.sum() > crowd:
                crowded = keys[-1]
                yield from done(keys, values)
                keys, values = keys[:0], values[:0]
            else:
                yield from done(keys[~last], values[~last])
                keys, values = keys[last], values[last]
        if len(keys):
            yield from done(keys, values)

    return links


def _meeting_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every value within half the allowed bits of each fingerprint."""
    ones = [1 << i for i in range(64)]
    masks = np.array([0, *ones, *[a | b for a, b in combinations(ones, 2)]], np.uint64)
    for batch in batches:
        values = batch.column(0).to_numpy().view(np.uint64)
        for part in np.array_split(values, len(values) // 256 + 1):
            points = (part[:, None] ^ masks).ravel().view(np.int64)
            owners = np.repeat(part, len(masks)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(owners)], names=["point", "value"])


def near_links(values: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct 64-bit ``value``s that connect all within MAX_BITS differing bits.

    Values that are so near are connected, by one link or several; values that
    are linked are so near.  ``crowd`` is how many values one key compares.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = _ring_keys(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64))], names=["key", "value"])

    meetings = values.mapInArrow(keyed, "key bigint, value bigint").repartition("key").sortWithinPartitions("key")
    found = stored(meetings.mapInArrow(_links_under_keys(crowd), "a bigint, b bigint"), "near")
    crowded = found.filter("a = b").select("a").distinct()
    links = found.filter("a != b")
    if crowded.isEmpty():
        return links
    points = crowded.mapInArrow(_meeting_points, "point bigint, value bigint")
    # A point is within two bits of 2,081 values at most.
    met = points.groupBy("point").agg(F.collect_list("value").alias("values"), F.min("value").alias("a")).filter("size(values) > 1")
    return links.union(met.select("a", F.explode("values").alias("b")).filter("a != b").distinct())


def _grouped(docs: DataFrame, words: int = SHINGLE_WORDS, crowd: int = CROWD) -> DataFrame:
    """What ``group_near_copies`` returns, and root: a fingerprint that stands for the row's group and no other."""
    prints = stored(
        docs.select("doc_id", text_key().alias("text_key"), fingerprint_column(text_bytes(), words).alias("value")), "fingerprints"
    )
    values = stored(prints.groupBy("value").agg(F.min("doc_id").alias("first_id")), "values")
    roots = components(near_links(values.select("value"), crowd)).withColumnRenamed("node", "value")
    rooted = values.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(lowest, "root").select(F.col("value").cast("string").alias("key"), "component_id", "root"), "groups")
    return joined_by_key(prints.withColumn("key", F.col("value").cast("string")), groups, "key").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "root"
    )


def group_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row for each row of ``docs``: doc_id, fingerprint (16 hex digits),
    component_id (the smallest doc_id in the group) and text_key.

    A null, empty or blank text has the fingerprint zero and is linked like any
    other.  Rows that repeat, or have no doc_id, are grouped like others;
    component_id is null only where no row of the group has a doc_id.  Groups
    whose smallest doc_id is missing or the same share a component_id.  An empty
    table gives no rows.  Only doc_id and text are read.
    """
    return _grouped(docs, words, crowd).drop("root")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One whole row of ``docs``, all columns, of each group of near copies: that with the smallest doc_id."""
    first = _grouped(docs).groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    return chosen_rows(docs, first.select("first.doc_id", "first.text_key"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate stored documents."""
    return group_near_copies(read_table(spark, data_dir, "documents")).drop("text_key")
