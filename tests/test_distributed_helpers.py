"""The running-aggregate and position helpers against brute force, with a hot key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderwell.functions.positions import with_positions
from orderwell.functions.running import keyed_running
from orderwell.functions.top import first_rows


def test_keyed_running_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    # One key holds most rows, so it spans many range partitions.
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(30)}", i, rng.random() < 0.3,
             rng.choice([None, "a", "b"])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, seq long, flag boolean, v string")
    out = keyed_running(df, "k", ["seq"], counts={"n": F.col("flag")}, lasts={"prev": F.col("v")},
                        firsts={"first": F.col("v")}, partitions=16)
    got = {r.seq: (r.n, r.prev, r.first) for r in out.collect()}
    state = {}
    for k, seq, flag, v in rows:
        n, last, first = state.get(k, (0, None, None))
        n += int(flag)
        first = first if first is not None else v
        assert got[seq] == (n, last, first)
        state[k] = (n, v if v is not None else last, first)


def test_positions_are_dense_and_follow_the_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y", "z"]), rng.randrange(50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, v int").repartition(7)
    out = with_positions(df, [F.col("v").desc(), F.col("id").asc()], group=["g"]).collect()
    for g in "xyz":
        mine = sorted((r for r in out if r.g == g), key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        assert [(r.v, r.id) for r in mine] == sorted(((r.v, r.id) for r in mine), key=lambda t: (-t[0], t[1]))


def test_running_max_over_one_key_spread_over_tasks(spark):
    rng = random.Random(11)
    rows = [("all", i, rng.randrange(1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    got = {r.seq: r.m for r in keyed_running(df, "k", ["seq"], maxes={"m": F.col("v")}, partitions=8).collect()}
    best = None
    for _, seq, v in rows:
        assert got[seq] == best
        best = v if best is None or v > best else best


@pytest.mark.parametrize("k", [3, 5000])
def test_first_rows_of_a_hot_key(spark, k):
    """5,000 is beyond the size to which Spark itself cuts rankings."""
    rng = random.Random(3)
    rows = [("hot" if i % 10 else f"k{i % 70}", rng.randrange(2000), i) for i in range(12_000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(6)
    first = first_rows(df, "k", [F.desc("v"), F.asc("id")], k, "place")
    by_key = {}
    for key, v, i in rows:
        by_key.setdefault(key, []).append((-v, i))
    want = {(key, i, n + 1) for key, found in by_key.items() for n, (_, i) in enumerate(sorted(found)[:k])}
    assert {(r.k, r.id, r.place) for r in first.collect()} == want
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert ("_part" in plan) == (k > 1000)
