"""Hard negatives against a full scan for every anchor.  All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from orderwell.llm.hard_negatives import mine_hard_negatives

COLUMNS = "vec_id long, label int, embedding array<float>, anchor string, norm int"


def vectors(seed: int, n: int, size: int, spread: float) -> list[tuple]:
    """Vectors around a few centres, with many equal ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, spread) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        noise = 0 if i % 3 == 0 else 0.3 * spread
        rows.append((i, rng.randrange(3), [x + rng.gauss(0, noise) for x in centre]))
    return rows


ODD = [
    (500, None, [1.0] * 6),
    (501, 1, None),
    (502, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
    (503, 1, [1.0, math.nan, 1.0, 1.0, 1.0, 1.0]),
    (504, 1, [math.inf] * 6),
    (None, 1, [1.0] * 6),
    (510, 1, []),
    (511, 2, [0.0] * 6),
    (520, 2, [0.5, 0.5]),
    (530, 0, [-1.0] * 6),
]


def full_scan(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    usable = []
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, label, vector in usable:
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, k) for i, k, v in usable if i != anchor)
        for positive, positive_id, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive]
            found |= {(anchor, positive_id, n + 1, i, -positive, -score) for n, (score, i, _) in enumerate(fits[:5])}
    return found


@pytest.mark.parametrize(("spread", "at_once"), [(0.2, 1000), (40.0, 7), (1_000_000.0, 1000)])
def test_equals_a_full_scan(spark, spread, at_once):
    """Small, larger and huge components use different number types; few anchors at once make several blocks."""
    rows = vectors(1, 300, 6, spread) + ODD
    # Floats as stored.
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS).repartition(3)
    stored = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    anchors = {i for i, _, _ in rows if i is not None and i % 10 == 0}
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    assert {tuple(r) for r in got.collect()} == full_scan(stored, anchors)


def test_without_rows_or_anchors(spark):
    rows = spark.createDataFrame([(*r, "x", 1) for r in ODD], COLUMNS)
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(rows, F.lit(False)).count() == 0
