"""Packing of tokenised documents into training sequences of fixed length.

How many sequences are needed depends only on how many pieces there are of
each length, and lengths are bounded by the sequence length.  So the whole
corpus is packed from a histogram of at most ``capacity`` numbers: tasks
tokenise documents and number their pieces within each length, the histogram
is solved, and each piece finds its place from its length and number.

The histogram is solved in two steps.  The first fixes sets of lengths that
dominate every other way to fill a sequence (Martello and Toth): taking them
can never cost a sequence.  What is left is packed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.llm.tables import read_table, stored
from orderwell.llm.word_pieces import loaded, read_tokenizer, whole_tokens

SEQUENCE_TOKENS = 2048
END_OF_TEXT = b"\0\0\0\0"


class Run(NamedTuple):
    """Pieces ``first`` to ``first + count - 1`` of one length, ``each`` to a sequence from ``offset`` on."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


class _Plan:
    """The runs so far, and how many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = [0] * (capacity + 1)
        for length, count in counts.items():
            self.left[length] = count
        self.placed = [0] * (capacity + 1)
        self.sequences = 0
        self.runs: list[Run] = []

    def place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append(Run(length, self.placed[length], count, sequence, each, offset))
        self.placed[length] += count
        self.left[length] -= count

    def fix(self, lengths: list[int]) -> None:
        """Fill as many new sequences with just these lengths as there are pieces for."""
        need = {x: lengths.count(x) for x in lengths}
        times = min(self.left[x] // n for x, n in need.items())
        offset = 0
        for length, each in need.items():
            self.place(length, times * each, self.sequences, each, offset)
            offset += length * each
        self.sequences += times


def _dominating(left: list[int], longest: int, room: int) -> list[int] | None:
    """What to put beside a piece of length ``longest``: a set that dominates all others, if there is one."""
    free = lambda x: left[x] - (x == longest)
    fits = [x for x in range(1, room + 1) if free(x) > 0]
    if not fits:
        return []
    best = fits[-1]
    if best == room:
        return [best]
    few = [x for x in fits[:3] for _ in range(min(3, free(x)))][:3]
    if len(few) < 2 or few[0] + few[1] > room:
        return [best]
    if len(few) == 3 and sum(few) <= room:
        return None
    # At most two pieces fit.  Pairs by their shorter piece, with the longest partner that fits.
    pairs, high = [], len(fits) - 1
    for x in fits:
        while high >= 0 and fits[high] + x > room:
            high -= 1
        if high < 0 or fits[high] < x:
            break
        if fits[high] > x or free(x) > 1:
            pairs.append((x, fits[high]))
    if max(x + y for x, y in pairs) <= best:
        return [best]
    beside = [x for x in fits if x <= room - best and free(x) > (x == best)]
    return [best, beside[-1]] if beside and pairs[-1][0] <= beside[-1] else None


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> tuple[list[Run], int]:
    """Runs that place ``counts[length]`` pieces of each length, and the number of sequences used."""
    plan = _Plan(counts, capacity)
    for length in range(capacity, 0, -1):
        while plan.left[length]:
            beside = _dominating(plan.left, length, capacity - length)
            if beside is None:
                break
            plan.fix([length, *beside])

    open_by_room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, how many)
    for length in range(capacity, 0, -1):
        while plan.left[length]:
            room = min((r for r in open_by_room if r >= length), default=capacity)
            if room in open_by_room:
                first, many = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
            else:
                first, many = plan.sequences, -(-plan.left[length] // (capacity // length))
                plan.sequences += many
            each = min(room // length, plan.left[length])
            used = min(many, plan.left[length] // each)
            plan.place(length, used * each, first, each, capacity - room)
            if used < many:
                open_by_room.setdefault(room, []).append((first + used, many - used))
            if room > each * length:
                open_by_room.setdefault(room - each * length, []).append((first, used))
    return plan.runs, plan.sequences


def _pieces(docs: DataFrame, tokenizer: str | None, capacity: int, keep_ids: bool) -> DataFrame:
    """Every document's pieces; ``nth`` numbers those of one length within one ``lane``, the task that made them."""
    content = read_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((content, whole_tokens(content)))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "lane", "nth"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, lane = loaded(*shared.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            for index, text in enumerate(batch.column(1)):
                ids = coder.ids(text.as_py() or "") + END_OF_TEXT
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    length = len(part) // 4
                    values = (index, piece, start // 4, length, zlib.crc32(part), lane, seen[length], part)
                    for column, value in zip(rows, values, strict=False):
                        column.append(value)
                    seen[length] += 1
            doc_ids = batch.column(0).take(pa.array(rows[0], pa.int64()))
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *[pa.array(r, k) for r, k in zip(rows[1:], kinds, strict=False)]], names=names
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length int, ids_crc32 bigint, lane int, nth bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * keep_ids)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Place every document of ``docs`` in sequences of at most ``capacity`` tokens.

    A document is its token ids and an end-of-text id 0.  Only documents longer
    than a sequence are cut, into full pieces and a rest.  Returns a row for
    each piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    sequence_id and offset (tokens before it in the sequence, without gaps).
    With ``keep_ids`` a column ids holds the tokens themselves, in those bytes.

    A null or empty text is one end-of-text id.  Rows that repeat, or have no
    doc_id, are packed each on their own; an empty table gives no rows.  Only
    doc_id and text are read, so further columns of any name do no harm.
    """
    pieces = stored(_pieces(docs, tokenizer, capacity, keep_ids), "pieces")
    lanes = stored(pieces.groupBy("lane", "length").agg(F.count(F.lit(1)).alias("n")), "lanes")
    # At most one row for each possible length.
    counts = {r["length"]: r["n"] for r in lanes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, _ = plan_sequences(counts, capacity)
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, len(Run._fields))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        at = shared.value
        run = at[np.searchsorted((at[:, 0] << 48) + at[:, 1], (length.astype(np.int64) << 48) + rank, "right") - 1]
        sequence, place = np.divmod(rank - run[:, 1], run[:, 4])
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 3] + sequence), pa.array(run[:, 5] + place * length)], names=["sequence_id", "offset"]
        )

    earlier = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    before = lanes.select("lane", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["lane", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32",
        "place.sequence_id", "place.offset", *["ids"] * keep_ids,
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored documents for training."""
    return pack_documents(read_table(spark, data_dir, "documents"))
