"""The tree of shared beginnings against a plain walk over all of them.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from orderwell.llm import euler_tour, prefix_tree

COLUMNS = "conv_id long, turn int, role string, text string, depth string, key int"


def conversations(seed: int, n: int) -> list[tuple]:
    """Short conversations of few different turns, many equal, and one long one."""
    rng, rows = random.Random(seed), []
    for conv_id in rng.sample(range(-50, 5000), n):
        for turn in range(rng.randrange(5)):
            rows.append((conv_id, turn, rng.choice(["user", None]), rng.choice(["hello", "ü", "", None, "what now"])))
    rows += [(7, None, "user", "first of all"), (7, 3, "user", "twice"), (7, 3, "user", "twice")]
    rows += [(6000, turn, "user", "again") for turn in range(400)]
    rows += [(i, 0, "user", "the same") for i in range(7000, 9500)]
    return rows


def plain_tree(rows: list[tuple], more_ids: list[int]) -> Counter:
    whole = defaultdict(list, {i: [] for i in more_ids})
    for conv_id, turn, role, text in rows:
        whole[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id in sorted(whole):
        turns = tuple(t[2:] for t in sorted(whole[conv_id]))
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return Counter(
        (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children[node]),
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node in members
    )


@pytest.mark.parametrize("nodes_in_block", [20, 16_384])
def test_equals_a_plain_walk(spark, monkeypatch, nodes_in_block):
    """With small blocks the tour falls into many stretches."""
    monkeypatch.setattr(euler_tour, "NODES_IN_BLOCK", nodes_in_block)
    rows = conversations(1, 200)
    turns = spark.createDataFrame([(*r, "x", 1) for r in [*rows, (None, 1, "user", "nobody's")]], COLUMNS).repartition(3)
    ids = spark.createDataFrame([(9990,), (9991,), (None,)], "conv_id long")
    got = Counter(tuple(r) for r in prefix_tree.prefix_tree(turns, ids).collect())
    assert got == plain_tree(rows, [9990, 9991])


def test_without_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], COLUMNS)).count() == 0
