"""Hard negatives for training embedding models, by angular triangle filtering.

For an anchor and one of its positives, a hard negative is a row with another
label that scores nearly as high.  Scores are exact integer inner products, but
most of them need not be computed.  Each row is stored with its angles to a few
reference directions.  By the triangle inequality two vectors whose angles to a
direction are s and t enclose an angle between ``|s - t|`` and ``s + t``, so
cosines and norms bound their score.  A task sorts its rows by each angle, and
scores only the window whose bounds overlap the scores looked for.

Anchors are taken in blocks of bounded size against all rows.  Rows stay where
they are; a task returns its few best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.tables import stored

DIRECTIONS = 4
# Anchors searched for in one pass over the rows, and scored in one matrix product.
ANCHORS_AT_ONCE = 32_768
ANCHORS_IN_PRODUCT = 256
ROWS_IN_TASK = 65_536
# Angles are computed to about 1e-7; bounds are widened by more than that.
SLACK = 1e-6
LARGEST_NORM = float(2**31)
LEAST_SCORE, MOST_SCORE = -(2**63), 2**63 - 1
INDEX_SCHEMA = "vec_id bigint, label bigint, anchor boolean, vector binary, norm double, angles array<double>"
FOUND_SCHEMA = "anchor int, place int, score bigint, vec_id bigint"


@dataclass(frozen=True)
class Vectors:
    """Rows of the index as arrays; ``angles`` has a row for each direction."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @staticmethod
    def of(table: pa.Table | pa.RecordBatch) -> Vectors:
        values = np.frombuffer(b"".join(table.column("vector").to_pylist()), dtype="<i4")
        angles = np.array(table.column("angles").to_pylist(), dtype=np.float64).reshape(-1, DIRECTIONS)
        ids, labels, norms = (np.asarray(table.column(c)) for c in ("vec_id", "label", "norm"))
        return Vectors(ids, labels, values.reshape(len(ids), -1), norms, angles.T)

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], self.norms[rows], self.angles[:, rows])


@dataclass(frozen=True)
class Search:
    """What to find for each anchor: the ``count`` best rows in each of its score ranges.

    ``lowest`` and ``highest`` have a row for each anchor and a column for each
    range.  Rows have the anchor's label if ``same_label``, else another one.
    """

    anchors: Vectors
    lowest: np.ndarray
    highest: np.ndarray
    same_label: bool
    count: int


def _scores(left: Vectors, right: Vectors) -> np.ndarray:
    """Exact inner products: no partial sum exceeds the product of the norms, so it fits the type chosen."""
    most = float(left.norms.max(initial=0)) * float(right.norms.max(initial=0)) * (1 + SLACK)
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (left.values.astype(kind) @ right.values.astype(kind).T).astype(np.int64)


def _leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the first ``count`` entries of each group by falling score, then id."""
    order = np.lexsort((ids, -score, group))
    ranked, at = group[order], np.arange(len(order))
    starts = np.r_[True, ranked[1:] != ranked[:-1]][: len(order)]
    return order[at - np.maximum.accumulate(np.where(starts, at, 0)) < count]


def _window(anchors: Vectors, lowest: int, highest: int, rows: Vectors, orders: np.ndarray) -> np.ndarray:
    """The rows whose score bounds with any of the anchors overlap ``lowest`` to ``highest``.

    ``orders`` sorts the rows by each of their angles.  The direction that
    leaves the fewest rows is used.
    """
    best = orders[0]
    most = anchors.norms.max() * rows.norms.max() * (1 + SLACK)
    least = anchors.norms.min() * rows.norms.min() * (1 - SLACK)
    if lowest > most:
        return best[:0]
    reach = np.arccos(lowest / most) if lowest > 0 else np.pi
    near = np.arccos(highest / least) if 0 <= highest < least else 0.0
    for own, angles, order in zip(anchors.angles, rows.angles, orders, strict=True):
        start = max(own.min() - reach, near - own.max()) - SLACK
        first, last = np.searchsorted(angles[order], [start, own.max() + reach + SLACK])
        if last - first < len(best):
            best = order[first:last]
    return best


def _best_rows(search: Search, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows of one task for every anchor and score range."""
    ranges = search.lowest.shape[1]
    groups = np.array_split(np.argsort(search.anchors.angles[0]), -(-len(search.anchors.ids) // ANCHORS_IN_PRODUCT))
    needed = search.lowest.copy()
    best = np.empty((3, 0), dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, found = Vectors.of(batch), [best]
        orders = np.argsort(rows.angles, axis=1)
        for group in groups:
            anchors, low, high = search.anchors.take(group), needed[group], search.highest[group]
            possible = (low <= high).any(axis=1)
            if not possible.any():
                continue
            picked = _window(anchors, low[possible].min(), high[possible].max(), rows, orders)
            if not len(picked):
                continue
            near = rows.take(picked)
            scores = _scores(anchors, near)
            allowed = anchors.labels[:, None] == near.labels
            allowed = allowed & (anchors.ids[:, None] != near.ids) if search.same_label else ~allowed
            for place in range(ranges):
                fits = allowed & (scores >= low[:, place, None]) & (scores <= high[:, place, None])
                if len(picked) > search.count:
                    ranked = np.partition(np.where(fits, scores, LEAST_SCORE), -search.count, axis=1)
                    fits &= scores >= ranked[:, -search.count, None]
                a, r = np.nonzero(fits)
                entry = np.array([group[a] * ranges + place, scores[a, r], near.ids[r]])
                found.append(entry[:, _leading(*entry, search.count)])
        best = np.concatenate(found, axis=1)
        best = best[:, _leading(*best, search.count)]
        # A range that has all it can return needs no lower scores from later rows.
        slot, first, n = np.unique(best[0], return_index=True, return_counts=True)
        full = n == search.count
        needed.reshape(-1)[slot[full]] = best[1, (first + n - 1)[full]]
    columns = [best[0] // ranges, best[0] % ranges, best[1], best[2]]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "place", "score", "vec_id"]
    )


def _found(index: DataFrame, search: Search) -> DataFrame:
    """``anchor``, ``place``, ``score``, ``vec_id`` and ``rank``: the best of all tasks' best rows."""
    shared = index.sparkSession.sparkContext.broadcast(search)

    def best_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _best_rows(shared.value, batches)

    order = Window.partitionBy("anchor", "place").orderBy(F.col("score").desc(), "vec_id")
    found = index.mapInArrow(best_rows, FOUND_SCHEMA)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= search.count)


def index_vectors(rows: DataFrame, anchor: Column, scale: int = 256) -> DataFrame:
    """Whole-numbered vectors with their norms and angles to the reference directions, written once.

    Rows are laid out by their first angle, so that a task's rows lie in a narrow window.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = rows.select("vec_id", "label", "embedding", F.coalesce(anchor, F.lit(False)).alias("anchor")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    )
    n_rows, width = used.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    directions = np.random.default_rng(1).standard_normal((max(width, 1), DIRECTIONS))
    directions /= np.linalg.norm(directions, axis=0)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, len(directions)))
            vectors = batch.column("embedding")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            values[np.arange(len(directions)) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
            values = np.floor(values * scale)
            norms = np.linalg.norm(values, axis=1)
            with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
                cosines = np.where(norms[:, None] > 0, values @ directions / norms[:, None], 0)
            fits = norms < LARGEST_NORM
            angles = np.arccos(np.clip(cosines, -1, 1))[fits]
            packed = [v.tobytes() for v in values[fits].astype("<i4")]
            kept = batch.filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays(
                [
                    kept.column("vec_id").cast(pa.int64()),
                    kept.column("label").cast(pa.int64()),
                    kept.column("anchor"),
                    pa.array(packed, pa.binary()),
                    pa.array(norms[fits]),
                    pa.array(list(angles), pa.list_(pa.float64())),
                ],
                names=["vec_id", "label", "anchor", "vector", "norm", "angles"],
            )

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_IN_TASK + 1)
    return stored(
        used.mapInArrow(indexed, INDEX_SCHEMA).repartitionByRange(tasks, F.col("angles")[0], "vec_id"), "vector-index"
    )


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """For each anchor and positive, the best-scoring rows with another label that do not beat the positive.

    ``rows`` has vec_id, label and embedding; ``anchor`` says which rows are
    anchors.  Components are multiplied by ``scale`` and rounded down; a score
    is the inner product of two such vectors.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  Negatives
    score from ``least_percent`` percent of the positive's score up to all of it.  Ties go
    to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  An anchor without positives, or a positive with a
    negative score, has no rows.

    Rows without a vec_id, label or vector, and rows with a null or non-finite
    component, take no part; neither do vectors of a length of 2**31 or more
    after scaling, whose scores would not fit.  Shorter vectors count as ending
    in zeros.  Rows with an anchor's vec_id are never its positives.  Anchors
    that are stated twice count once, other repeated rows each time.  Further
    columns are not read.
    """
    spark = rows.sparkSession
    index = index_vectors(rows, anchor, scale)
    anchors = index.filter("anchor").drop("anchor").dropDuplicates(["vec_id", "label", "vector"])
    blocks = -(-anchors.count() // anchors_at_once)
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    parts = [spark.createDataFrame([], result)]
    for block in range(blocks):
        # Blocks are dealt by a hash, so they hold about anchors_at_once rows each.
        chosen = Vectors.of(anchors.filter(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).toArrow())
        if not len(chosen.ids):
            continue
        column = np.ones((len(chosen.ids), 1), dtype=np.int64)
        best = _found(index, Search(chosen, column * LEAST_SCORE, column * MOST_SCORE, True, positives)).toArrow()
        spot = (best.column("anchor").to_numpy(), best.column("rank").to_numpy() - 1)
        ids = np.zeros((len(chosen.ids), positives), dtype=np.int64)
        scores = np.full(ids.shape, -1, dtype=np.int64)
        ids[spot], scores[spot] = best.column("vec_id").to_numpy(), best.column("score").to_numpy()
        # The smallest whole number of at least so many percent, in steps that do not overflow.
        lowest = scores // 100 * least_percent - (-(scores % 100) * least_percent // 100)
        highest = np.where(scores < 0, LEAST_SCORE, scores)
        pairs = pa.table(
            {
                "anchor": pa.array(np.repeat(np.arange(len(ids)), positives), pa.int32()),
                "place": pa.array(np.tile(np.arange(positives), len(ids)), pa.int32()),
                "anchor_id": np.repeat(chosen.ids, positives),
                "positive_id": ids.reshape(-1),
                "positive_score": scores.reshape(-1),
            }
        )
        found = _found(index, Search(chosen, lowest, highest, False, negatives)).join(
            spark.createDataFrame(pairs), ["anchor", "place"]
        )
        parts.append(
            stored(
                found.select(
                    "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
                ),
                "hard-negatives",
            )
        )
    whole = parts[0] if len(parts) == 1 else parts[1]
    for part in parts[2:]:
        whole = whole.union(part)
    return whole
