"""Long byte strings that occur earlier in the corpus.

Every string of ``LENGTH`` bytes has an anchor: the smallest hash of the short
grams in it.  Equal strings have equal anchors, so a document is cut into
segments of strings with one anchor, and only segments whose anchor occurs more
than once can hold repeats.  Those are gathered by anchor, each distinct segment
once with its first place in the corpus.

Segments with one anchor may still have no string in common, so only the pieces
of them whose strings have a hash that occurs again go on, each distinct piece
once.  Their suffixes are sorted as one collection, column by column: each round
puts one more byte in front of every piece's suffix, and the new order follows
from the old one and those bytes, as in the construction of a Burrows-Wheeler
transform.  Neighbours that share ``LENGTH`` bytes are the same string, and the
earliest of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.tables import read_table, stored, text_bytes, text_key

LENGTH = 100
GRAM = 16
SEGMENT_STRINGS = 128
FILTER_BITS = 1 << 28
_GRAMS = LENGTH - GRAM + 1
_PART = 1 << 20
# Segments solved together; what is sorted of them fits a processor's cache.
_COLLECTION = 1024
# Bytes of segments that a task holds to find copies among them.
_HELD_BYTES = 1 << 26
_ODD_1, _ODD_2, _ODD_3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _grams(data: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each byte on."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = eight[:-8] * _ODD_1 ^ (eight[8:] + _ODD_3) * _ODD_2
    mixed ^= mixed >> np.uint64(31)
    mixed *= _ODD_3
    return mixed


def _sliding(values: np.ndarray, of: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``_GRAMS`` values in a row."""
    span = 1
    while 2 * span <= _GRAMS:
        values = of(values[:-span], values[span:])
        span *= 2
    rest = _GRAMS - span
    return of(values[:-rest], values[rest:]) if rest else values


def anchors(data: bytes) -> np.ndarray:
    """The anchor of the string that starts at each byte, as far as whole strings reach."""
    return _sliding(_grams(data), np.minimum) if len(data) >= LENGTH else np.empty(0, np.uint64)


def _anchor_places(data: bytes) -> np.ndarray:
    """The anchor at each place that is one for some string: twice if a string repeats within itself."""
    found = [np.empty(0, np.uint64)]
    for part in range(0, max(len(data) - LENGTH + 1, 0), _PART):
        grams = _grams(data[part : part + _PART + LENGTH - 1])
        edge = np.zeros(_GRAMS - 1, np.uint64)
        largest = _sliding(np.concatenate([edge, _sliding(grams, np.minimum), edge]), np.maximum)
        found.append(grams[grams == largest])
    return np.concatenate(found)


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, strings) of runs of strings with the same anchor."""
    found = []
    for part in range(0, max(len(data) - LENGTH + 1, 0), _PART):
        anchor = anchors(data[part : part + _PART + LENGTH - 1])
        starts = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
        lengths = np.diff(np.append(starts, len(anchor)))
        pieces = -(-lengths // SEGMENT_STRINGS)
        if pieces.max() > 1:  # runs of repetitive text have no bound
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts, ends = np.repeat(starts, pieces) + nth * SEGMENT_STRINGS, np.repeat(starts + lengths, pieces)
            lengths = np.minimum(SEGMENT_STRINGS, ends - starts)
        found.append((anchor[starts], starts + part, lengths))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _marked(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    spot = anchor % np.uint64(FILTER_BITS)
    return (bits[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) == 1


def _repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A fixed number of bits with those of all anchors set that occur at more than one place."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                found = [_anchor_places(t.as_py()) for t in batch.column(0)[start : start + 256]]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["anchor"])

    repeated = docs.select(text_bytes()).mapInArrow(listed, "anchor bigint").groupBy("anchor").count().filter("count > 1")
    spot = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = repeated.select(F.shiftright(spot, 6).alias("word"), F.expr("shiftleft(1L, cast(anchor & 63 as int))").alias("bit"))
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return bits


def _transform(collection: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """The byte before each suffix of the collection, in text order of the suffixes.

    Starts from the empty suffixes and inserts one suffix of every segment each
    round.  A suffix's place follows from the bytes before the suffixes so far.
    Before a whole segment stands an end mark that is larger than any byte.
    """
    kind, end = (np.uint16, 256) if any(255 in s for s in collection) else (np.uint8, 255)
    before = np.full((lengths.max() + 1, len(collection)), end, kind)
    for i, data in enumerate(collection):
        before[: len(data), i] = np.frombuffer(data, np.uint8)[::-1]
    transform = before[0]
    segment = at = np.arange(len(collection))
    for size in range(1, len(before)):
        more = lengths[segment] >= size
        segment, at = segment[more], at[more]
        newest = np.zeros(len(transform), bool)
        newest[at] = True
        segment = segment[np.argsort(transform[at], kind="stable")]
        at = np.flatnonzero(newest[np.argsort(transform, kind="stable")]) + len(collection)
        older = np.ones(len(transform) + len(at), bool)
        older[at] = False
        wider = np.empty(len(older), kind)
        wider[older] = transform
        wider[at] = before[size, segment]
        transform = wider
    return transform


def sorted_strings(collection: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(segment, start) of every suffix of the collection of at least ``LENGTH`` bytes, in text order."""
    count = len(collection)
    lengths = np.fromiter(map(len, collection), np.int64, count)
    order = np.argsort(_transform(collection, lengths), kind="stable")
    longer = np.empty(len(order), np.int64)  # the place of the suffix that has one more byte in front
    longer[order] = np.arange(count, count + len(order))
    found, start = np.full(len(order), -1), np.empty(len(order), np.int64)
    segment = at = np.arange(count)
    for size in range(1, int(lengths.max()) + 1):
        more = lengths[segment] >= size
        segment, at = segment[more], longer[at[more]]
        if size >= LENGTH:
            found[at], start[at] = segment, lengths[segment] - size
    long = found >= 0
    return found[long], start[long]


def _first_places(collection: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(segment, start in it) of each distinct string's earliest place; ``doc`` ranks the segments' documents."""
    segment, offset = sorted_strings(collection)
    joined = np.frombuffer(b"".join(collection), np.uint8)
    begins = np.cumsum([0, *map(len, collection)])[:-1]
    windows = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)
    at = begins[segment] + offset
    new = np.ones(len(at), bool)
    for i in range(1, len(at), 1 << 16):
        part = slice(i, i + (1 << 16))
        new[part] = (windows[at[part]] != windows[at[i - 1 : i - 1 + len(at[part])]]).any(axis=1)
    string = np.cumsum(new)
    order = np.lexsort([start[segment] + offset, doc[segment], string])
    first = order[np.concatenate([[True], string[order][1:] != string[order][:-1]])]
    return segment[first], offset[first]


def _repeated_strings(joined: bytes, at: np.ndarray) -> np.ndarray:
    """Which of the strings that start ``at`` these bytes have a hash that another one has too.

    Only these can be equal to another, so only these need sorting.
    """
    strings = np.empty(len(at), np.uint64)
    for i in range(0, len(at), _PART):
        places = at[i : i + _PART]
        begin = int(places[0])
        grams = _grams(joined[begin : int(places[-1]) + LENGTH])
        count = len(grams) - LENGTH + GRAM
        mixed = grams[:count].copy()
        for further in (*range(GRAM, LENGTH - GRAM, GRAM), LENGTH - GRAM):
            mixed *= _ODD_1
            mixed ^= grams[further : further + count]
        strings[i : i + _PART] = mixed[places - begin]
    order = np.argsort(strings)
    strings = strings[order]
    same = strings[1:] == strings[:-1]
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


def _runs(marked: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) of the runs of marked strings that stay in one row."""
    if not len(marked):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge = row[1:] != row[:-1]
    begins = marked & np.concatenate([[True], edge | ~marked[:-1]])
    ends = marked & np.concatenate([edge | ~marked[1:], [True]])
    return np.flatnonzero(begins), np.flatnonzero(ends)


def _document_ranks(rows: pa.Table) -> np.ndarray:
    """Numbers that order the rows' documents; rows of one document share theirs."""
    keys = [rows.column("text_key").to_numpy(), pc.fill_null(rows.column("id"), 0).to_numpy(), rows.column("no_id").to_numpy()]
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _kept_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads distinct segments sorted by anchor; gives the runs of strings that occur there first."""

    def solved(rows: pa.Table) -> pa.RecordBatch:
        start = rows.column("start").to_numpy()
        joined = b"".join(rows.column("data").to_pylist())
        strings = pc.binary_length(rows.column("data")).to_numpy() - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), strings)
        at = np.arange(len(row)) + row * (LENGTH - 1)  # in the joined segments
        place = np.arange(len(row)) + np.repeat(start - np.cumsum(strings) + strings, strings)  # in the document
        repeated = _repeated_strings(joined, at)
        kept = ~repeated
        begin, last = _runs(repeated, row)
        if len(begin):
            ranks = _document_ranks(rows)[row[begin]]
            # The earliest of equal pieces stands for all of them.
            pieces: dict[bytes, int] = {}
            for i in np.lexsort([place[begin], ranks]).tolist():
                pieces.setdefault(joined[at[begin[i]] : at[last[i]] + LENGTH], i)
            chosen = np.fromiter(pieces.values(), np.int64, len(pieces))
            piece, offset = _first_places(list(pieces), ranks[chosen], place[begin[chosen]])
            kept[begin[chosen[piece]] + offset] = True
        first, last = _runs(kept, row)
        docs = rows.select(["id", "text_key"]).take(row[first]).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(c.combine_chunks() for c in docs.columns), pa.array(place[first]), pa.array(place[last] + 1)],
            names=["id", "text_key", "first", "end"],
        )

    held: pa.Table | None = None
    for batch in batches:
        more = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, more]).combine_chunks() if held else more
        if len(held) >= _COLLECTION:
            anchor = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if whole:
                for part in _by_anchor(held.slice(0, whole)):
                    yield solved(part)
                held = held.slice(whole)
    if held is not None and len(held):
        for part in _by_anchor(held):
            yield solved(part)


def _by_anchor(rows: pa.Table) -> Iterator[pa.Table]:
    """Parts of about ``_COLLECTION`` rows that end with an anchor's last row."""
    anchor, start = rows.column("anchor").to_numpy(), 0
    while start < len(rows):
        end = min(start + _COLLECTION, len(rows))
        end = int(np.searchsorted(anchor, anchor[end - 1], "right"))
        yield rows.slice(start, end - start)
        start = end


def _distinct(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Each distinct segment once, with its first place, so that copies do not all cross the shuffle."""
    place = ["id", "text_key", "start"]
    rows = pa.Table.from_batches(parts).sort_by([(name, "ascending") for name in place])
    first = rows.group_by(["anchor", "data"], use_threads=False).aggregate([(name, "first") for name in place])
    return first.select(["anchor", "data", *(f"{name}_first" for name in place)]).rename_columns(["anchor", "data", *place]).to_batches(10_000)


def _without(data: bytes, runs: list[list[int]]) -> tuple[int, int, bytes]:
    """(removed bytes, removed spans, the rest) without the strings that start in the ``runs``, from first to before end."""
    kept, spans, at = [], 0, 0
    for first, end in runs:
        if first > at or not spans:
            spans += 1
            kept.append(data[at:first])
        at = end + LENGTH - 1
    rest = b"".join([*kept, data[at:]])
    return len(data) - len(rest), spans, rest


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each text every byte covered by a ``LENGTH``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same
    one.  Strings overlap, are judged on the texts as they come in and never run
    across documents.  Returns a row for each row of ``docs``: doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept, the remaining bytes.

    doc_id must be an integer.  Rows without one come last, ordered like rows
    that share one by a hash of their texts; rows that repeat both count as one
    document.  A null text is empty; texts shorter than ``LENGTH`` stay whole.
    Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs))
    names = ["anchor", "data", "id", "text_key", "start"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                found: list[tuple] = []
                for row, text in enumerate(part.column(2)):
                    data = text.as_py()
                    anchor, start, strings = segments(data)
                    marked = _marked(shared.value, anchor)
                    ends = (start + strings + LENGTH - 1)[marked].tolist()
                    starts = start[marked].tolist()
                    cut = [data[a:b] for a, b in zip(starts, ends, strict=True)]
                    found.append((anchor[marked].view(np.int64), cut, np.full(len(cut), row), start[marked]))
                anchor, cut, row, start = zip(*found, strict=True)
                row = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(anchor)), pa.array([c for x in cut for c in x], pa.binary()),
                     part.column(0).take(row), part.column(1).take(row), pa.array(np.concatenate(start))], names=names
                )

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for part in listed(batches):
            held.append(part)
            if sum(h.nbytes for h in held) >= _HELD_BYTES:
                yield from _distinct(held)
                held = []
        if held:
            yield from _distinct(held)

    keyed = docs.select(F.col("doc_id").cast("bigint").alias("id"), text_key().alias("text_key"), text_bytes().alias("data"))
    found = keyed.mapInArrow(candidates, "anchor bigint, data binary, id bigint, text_key bigint, start bigint")
    place = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", "start")).alias("place")
    # Dealt out by anchor once; both the grouping and the sort below keep to that.
    distinct = found.repartition("anchor").groupBy("anchor", "data").agg(place).select("anchor", "data", "place.*")
    runs = distinct.sortWithinPartitions("anchor").mapInArrow(
        _kept_runs, "id bigint, text_key bigint, first bigint, end bigint"
    )
    runs = stored(runs, "first-places").groupBy("id", "text_key").agg(F.collect_list(F.struct("first", "end")).alias("runs"))

    @F.arrow_udf("struct<n_removed: bigint, n_spans: bigint, kept: binary>")
    def cut(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for text, first, end in zip(texts, firsts, ends, strict=True):
            data = text.as_py()
            anchor, start, strings = segments(data)
            marked = _marked(shared.value, anchor)
            repeated = np.zeros(len(data) + 1, np.int32)
            np.add.at(repeated, start[marked], 1)
            np.add.at(repeated, (start + strings)[marked], -1)
            if first.is_valid:
                np.add.at(repeated, first.values.to_numpy(), -1)
                np.add.at(repeated, end.values.to_numpy(), 1)
            edges = np.flatnonzero(np.diff(np.cumsum(repeated) > 0, prepend=False))
            rows.append(_without(data, edges.reshape(-1, 2).tolist()))
        removed, spans, kept = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["n_removed", "n_spans", "kept"]
        )

    texts = docs.select("doc_id", text_key().alias("own_key"), text_bytes().alias("data"))
    same = texts["doc_id"].cast("bigint").eqNullSafe(runs["id"]) & (texts["own_key"] == runs["text_key"])
    joined = texts.join(runs, same, "left").withColumn("cut", cut("data", F.col("runs.first"), F.col("runs.end")))
    return joined.select("doc_id", F.octet_length("data").cast("bigint").alias("n_bytes"), "cut.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each stored document without long repeats, as counts and a digest."""
    cut = cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
