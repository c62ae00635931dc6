"""Generated command sequences with a hot order, against the sequential model."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from orderwell.operators import changes as C
from tests.sequential_model import apply_bulk_in_order, apply_patches_in_order, replay_in_time_order

START = dt.datetime(2025, 1, 1)
STATUSES = ["pending", "approved", "rejected", "shipped", "delivered", "cancelled"]
# Requested statuses include other letter case and invalid values on purpose.
REQUESTED = STATUSES + ["Cancelled", "PENDING", "archived", "", " approved", None, None, None]


def _scenario(seed: int):
    rng = random.Random(seed)
    ids = [f"o{i:02d}" for i in range(12)]
    orders = {
        i: dict(status=rng.choice(STATUSES[:3] * 3 + STATUSES), notes=None, version=0,
                updated_at=START, supplier_id=f"s{rng.randrange(3)}", flagged=False)
        for i in ids
    }

    def target():
        r = rng.random()
        return "o00" if r < 0.4 else ("missing" if r < 0.45 else rng.choice(ids))

    patches = [
        dict(seq=s, ts=START + dt.timedelta(minutes=rng.randrange(5000)), order_id=target(),
             status=rng.choice(REQUESTED), notes=rng.choice([None, None, "n1", "n2"]))
        for s in range(400)
    ]
    commands = []
    for job in range(30):
        action = rng.choice(["approve", "reject", "flag"])
        ts = START + dt.timedelta(minutes=rng.randrange(5000))
        for pos in range(rng.randrange(1, 15)):
            commands.append(dict(job_id=f"j{job}", seq=job, ts=ts, action=action, pos=pos, order_id=target()))
    return orders, patches, commands


def _frames(spark, orders, patches, commands):
    o = spark.createDataFrame(
        [(k, v["supplier_id"], v["status"], v["notes"], v["updated_at"], v["version"], v["flagged"]) for k, v in orders.items()],
        "id string, supplier_id string, status string, notes string, updated_at timestamp, version int, flagged boolean",
    )
    p = spark.createDataFrame([(x["seq"], x["ts"], x["order_id"], x["status"], x["notes"]) for x in patches],
                              "seq long, ts timestamp, order_id string, status string, notes string")
    c = spark.createDataFrame([(x["job_id"], x["seq"], x["ts"], x["action"], x["pos"], x["order_id"]) for x in commands],
                              "job_id string, seq long, ts timestamp, action string, pos int, order_id string")
    return o, p, c


@pytest.mark.parametrize("seed", [1, 2])
def test_generated_sequences(spark, seed):
    orders, patches, commands = _scenario(seed)
    o, p, c = _frames(spark, orders, patches, commands)

    got = {r.seq: r for r in C.patch_outcomes(o, p).collect()}
    _, want = apply_patches_in_order(orders, patches)
    for w in want:
        g = got[w["seq"]]
        assert (g.outcome, g.old_status, g.new_status, g.version) == (
            w["outcome"], w["old_status"], w["new_status"], w["version"]), w

    got = {(r.job_id, r.pos): r for r in C.bulk_outcomes(o, c).collect()}
    _, want = apply_bulk_in_order(orders, sorted(commands, key=lambda x: (x["seq"], x["pos"])))
    for w in want:
        g = got[(w["job_id"], w["pos"])]
        assert (g.outcome, g.status, g.version, g.flagged) == (w["outcome"], w["status"], w["version"], w["flagged"]), w

    got = {(r.src, r.seq, r.pos): r for r in C.replay_outcomes(o, p, c).collect()}
    final, want = replay_in_time_order(orders, patches, commands)
    for w in want:
        g = got[(w["src"], w["seq"], w["pos"])]
        assert (g.outcome, g.version, g.status_after) == (w["outcome"], w["version"], w["status_after"]), w
    after = {r.id: r for r in C.replayed_orders(o, C.replay_outcomes(o, p, c)).collect()}
    for k, v in final.items():
        assert (after[k].status, after[k].notes, after[k].version, after[k].flagged, after[k].updated_at) == (
            v["status"], v["notes"], v["version"], v["flagged"], v["updated_at"]), k
