"""Edits, bulk jobs and replay against a plain sequential model, plus hand-made cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderwell.operators import changes as C
from orderwell.plans import command_jobs as CJ
from orderwell.session import BROADCAST_ROW_LIMIT_KEY
from tests.oracle import rows_of_spark
from tests.sequential_model import apply_bulk_in_order, apply_patches_in_order, replay_in_time_order


def _state(orders):
    return {
        r.id: dict(status=r.status, notes=r.notes, version=r.version, updated_at=r.updated_at,
                   supplier_id=r.supplier_id, flagged=r.flagged)
        for r in orders.collect()
    }


def _data_dirs(small_dir):
    odd = os.path.join(os.path.dirname(small_dir), "odd")
    return [small_dir, odd] if os.path.isdir(odd) else [small_dir]


def test_patches_match_sequential_model(spark, small_dir, scratch_dir):
    for d in _data_dirs(small_dir):
        orders = CJ.typed_orders(spark, d)
        res = CJ.run_patches(spark, d, f"{scratch_dir}/{os.path.basename(d)}")
        got = {r.seq: r.asDict() for r in res["outcomes"].collect()}
        final, want = apply_patches_in_order(_state(orders), sorted(
            [r.asDict() for r in CJ.patches(spark, d).collect()], key=lambda p: p["seq"]))
        assert len(got) == len(want)
        for w in want:
            g = got[w["seq"]]
            assert {k: g[k] for k in w if k != "seq"} == {k: w[k] for k in w if k != "seq"}
        after = {r.id: r.asDict() for r in res["orders"].collect()}
        for k, v in final.items():
            assert (after[k]["status"], after[k]["notes"], after[k]["version"], after[k]["updated_at"]) == (
                v["status"], v["notes"], v["version"], v["updated_at"])


def test_bulk_jobs_match_sequential_model(spark, small_dir, scratch_dir):
    for d in _data_dirs(small_dir):
        orders = CJ.typed_orders(spark, d)
        res = CJ.run_bulk_jobs(spark, d, f"{scratch_dir}/{os.path.basename(d)}")
        got = {(r.job_id, r.pos): r.asDict() for r in res["outcomes"].collect()}
        accepted = C.accepted_jobs(CJ.parsed_jobs(spark, d))
        cmds = sorted([r.asDict() for r in C.bulk_commands(accepted).collect()], key=lambda c: (c["seq"], c["pos"]))
        final, want = apply_bulk_in_order(_state(orders), cmds)
        assert len(got) == len(want)
        for w in want:
            g = got[(w["job_id"], w["pos"])]
            assert (g["outcome"], g["status"], g["version"]) == (w["outcome"], w["status"], w["version"])
        after = {r.id: r.asDict() for r in res["orders"].collect()}
        for k, v in final.items():
            assert (after[k]["status"], after[k]["flagged"], after[k]["version"], after[k]["updated_at"]) == (
                v["status"], v["flagged"], v["version"], v["updated_at"])
        progress = {r.job_id: r for r in res["progress"].collect()}
        assert all(p.completed + p.failed == p.total and p.status != "processing" for p in progress.values())


def test_replay_matches_sequential_model(spark, small_dir, scratch_dir):
    d = small_dir
    orders = CJ.typed_orders(spark, d)
    final_df = CJ.replay_command_history(spark, d, scratch_dir)
    got = {(r.src, r.seq, r.pos): r for r in spark.read.parquet(f"{scratch_dir}/outcomes").collect()}
    cmds = [r.asDict() for r in C.bulk_commands(C.accepted_jobs(CJ.parsed_jobs(spark, d))).collect()]
    final, want = replay_in_time_order(_state(orders), [r.asDict() for r in CJ.patches(spark, d).collect()], cmds)
    for w in want:
        g = got[(w["src"], w["seq"], w["pos"])]
        assert (g.outcome, g.version, g.status_after) == (w["outcome"], w["version"], w["status_after"])
    after = {r.id: r for r in final_df.collect()}
    for k, v in final.items():
        assert (after[k].status, after[k].version, after[k].flagged) == (v["status"], v["version"], v["flagged"])


# ---- hand-made cases -------------------------------------------------------------------

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(i, s, st, None, T0, 0, False) for i, s, st in rows],
        "id string, supplier_id string, status string, notes string, updated_at timestamp, version int, flagged boolean",
    )


def _patches(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(hours=seq), oid, st, nt) for seq, oid, st, nt in rows],
        "seq long, ts timestamp, order_id string, status string, notes string",
    )


def test_cancelled_order_edits(spark):
    orders = _orders(spark, [("c", "s1", "cancelled"), ("p", "s1", "pending")])
    patches = _patches(spark, [
        (1, "c", "archived", None),   # invalid status: bad request even when locked
        (2, "c", None, "note"),       # notes only on a cancelled order: conflict
        (3, "p", "Cancelled", None),  # other case: stored as sent, does not lock
        (4, "p", "approved", None),
        (5, "p", "cancelled", None),  # locks
        (6, "p", "pending", None),    # conflict
        (7, "p", "approved", None),   # same status as stored, still an event
        (8, "x", "approved", None),   # unknown order
    ])
    out = {r.seq: r for r in C.patch_outcomes(orders, patches).collect()}
    assert [out[i].outcome for i in range(1, 9)] == [
        "bad_request", "conflict", "ok", "ok", "ok", "conflict", "conflict", "not_found"]
    assert out[4].old_status == "Cancelled" and out[6].old_status == "cancelled"
    assert out[5].version == 3 and out[6].version == 3 and out[8].version is None


def test_events_for_status_edits_only(spark):
    orders = _orders(spark, [("a", "s1", "pending")])
    patches = _patches(spark, [(1, "a", "pending", None), (2, "a", None, "n"), (3, "a", None, None)])
    events = C.order_updated_events(C.patch_outcomes(orders, patches)).collect()
    assert [e.seq for e in events] == [1]
    assert events[0].payload == (
        '{"type":"order_updated","data":{"id":"a","old_status":"pending","new_status":"pending",'
        '"updated_at":"2024-01-01T10:00:00.000000Z"}}'
    )


def test_one_winner_per_version(spark):
    orders = _orders(spark, [("a", "s1", "pending"), ("b", "s1", "pending")])
    patches = spark.createDataFrame(
        [(1, "a", "approved", None, 0), (2, "a", "rejected", None, 0), (3, "b", "approved", None, 1),
         (4, "b", None, None, 0), (5, "a", "shipped", None, None)],
        "seq long, order_id string, status string, notes string, expected_version int",
    )
    out = {r.seq: r.outcome for r in C.resolve_patch_conflicts(orders, patches).collect()}
    assert out == {1: "ok", 2: "conflict", 3: "conflict", 4: "ok"}


def _jobs(spark, rows):
    return spark.createDataFrame(rows, "job_id string, seq long, ts timestamp, body string")


def test_parse_and_validate_requests(spark):
    # Made-up request bodies for the test.
    many = ",".join(f'"o{i}"' for i in range(10_001))
    jobs = C.parse_bulk_requests(_jobs(spark, [
        ("j1", 1, T0, '{"order_ids": [], "orderIds": ["a"], "action": "approve"}'),
        ("j2", 2, T0, '{"order_ids": [' + many + '], "action": "approve"}'),
        ("j3", 3, T0, '{"orderIds": ["a", null, 7, "a"], "action": "Approve"}'),
        ("j4", 4, T0, '{"order_ids": ["a"], "action": "flag", "reason": "check"}'),
        ("j5", 5, T0, '{"order_ids": ["a"'),
        ("j4", 4, T0, '{"order_ids": ["a"], "action": "flag", "reason": "check"}'),
    ]))
    parsed = {r.job_id: r for r in jobs.collect()}
    assert len(parsed) == 5
    assert parsed["j1"].order_ids == [] and parsed["j3"].order_ids == ["a", "a"]
    assert parsed["j4"].reason == "check" and parsed["j5"].order_ids is None and parsed["j5"].action is None
    errors = {r.job_id: (r.n_ids, r.error) for r in C.validate_bulk_requests(jobs).collect()}
    assert errors == {"j1": (0, "no_ids"), "j2": (10_001, "too_many_ids"), "j3": (2, "invalid_action"),
                      "j4": (1, None), "j5": (0, "no_ids")}


def _commands(spark, rows):
    return spark.createDataFrame(
        [(job, seq, T0 + dt.timedelta(days=seq), action, pos, oid) for job, seq, action, pos, oid in rows],
        "job_id string, seq long, ts timestamp, action string, pos int, order_id string",
    )


def test_bulk_rules(spark):
    orders = _orders(spark, [("p", "s1", "pending"), ("c", "s1", "cancelled"), ("q", "s1", "pending")])
    cmds = _commands(spark, [
        ("j1", 1, "approve", 0, "p"), ("j1", 1, "approve", 1, "p"),
        ("j2", 2, "flag", 0, "c"), ("j2", 2, "flag", 1, "c"), ("j2", 2, "flag", 2, "zz"),
        ("j3", 3, "approve", 0, "q"), ("j4", 4, "reject", 0, "q"),
    ])
    out = {(r.job_id, r.pos): r for r in C.bulk_outcomes(orders, cmds).collect()}
    assert [(out[("j1", i)].outcome, out[("j1", i)].version) for i in (0, 1)] == [("completed", 1), ("completed", 1)]
    assert [(out[("j2", i)].outcome, out[("j2", i)].version) for i in (0, 1)] == [("completed", 1), ("completed", 2)]
    assert out[("j2", 2)].outcome == "failed" and out[("j2", 2)].status is None
    assert out[("j3", 0)].outcome == "completed" and out[("j4", 0)].outcome == "failed"
    jobs = spark.createDataFrame(
        [("j3", ["q"]), ("j4", ["q"])], "job_id string, order_ids array<string>")
    progress = {r.job_id: r.status for r in C.job_progress(jobs, C.bulk_outcomes(orders, cmds)).collect()}
    assert progress == {"j3": "completed", "j4": "failed"}
    after = {r.id: r for r in C.bulk_changed_orders(orders, C.bulk_outcomes(orders, cmds)).collect()}
    assert after["c"].flagged and after["c"].version == 2 and after["c"].updated_at == T0 + dt.timedelta(days=2)


def test_deliveries_of_few_events_are_spread_over_tasks(spark):
    subs = spark.range(50).select(F.col("id").cast("string").alias("subscriber_id"), F.lit(None).cast("string").alias("supplier_id"))
    order_events = spark.createDataFrame([], "seq long, supplier_id string, payload string")
    bulk_events = spark.range(40).select(F.col("id").cast("string").alias("job_id"), F.lit("{}").alias("payload")).coalesce(1)
    tasks = C.route_events(order_events, bulk_events, subs).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 2000


def test_routing(spark):
    subs = spark.createDataFrame(
        [("all", None), ("mine", "s1"), ("other", "s9")], "subscriber_id string, supplier_id string")
    order_events = spark.createDataFrame([(1, "s1", "{}")], "seq long, supplier_id string, payload string")
    bulk_events = spark.createDataFrame([("j1", "{}")], "job_id string, payload string")
    got = sorted((r.event_type, r.event_ref, r.subscriber_id) for r in C.route_events(order_events, bulk_events, subs).collect())
    assert got == [
        ("bulk_completed", "j1", "all"), ("bulk_completed", "j1", "mine"), ("bulk_completed", "j1", "other"),
        ("order_updated", "1", "all"), ("order_updated", "1", "mine"),
    ]


def test_route_plan_is_an_equi_join(spark, small_dir):
    plan = CJ.route_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stale_edit_report_matches_sequential_model(spark, small_dir):
    orders = CJ.typed_orders(spark, small_dir)
    edits = sorted([r.asDict() for r in CJ.patches(spark, small_dir).collect()], key=lambda p: p["seq"])
    state = _state(orders)
    want = {}
    for p in edits:
        o = state.get(p["order_id"])
        before = o["version"] if o else None
        state, _ = apply_patches_in_order(state, [p])
        if o is None or p["expected_version"] is None:
            continue
        key = (o["supplier_id"], p["ts"].strftime("%Y-%m"))
        lag = before - p["expected_version"]
        n, cur, stale, ahead, mx = want.get(key, (0, 0, 0, 0, 0))
        want[key] = (n + 1, cur + (lag == 0), stale + (lag > 0), ahead + (lag < 0), max(mx, lag))
    got = {(r.supplier_id, r.month): (r.versioned_edits, r.current_edits, r.stale_edits, r.ahead_edits, r.max_lag)
           for r in CJ.stale_edit_report(spark, small_dir).collect()}
    assert got == want and got


def test_status_funnel_after_replay(spark, small_dir, scratch_dir):
    orders = CJ.typed_orders(spark, small_dir)
    cmds = [r.asDict() for r in C.bulk_commands(C.accepted_jobs(CJ.parsed_jobs(spark, small_dir))).collect()]
    final, _ = replay_in_time_order(_state(orders), [r.asDict() for r in CJ.patches(spark, small_dir).collect()], cmds)
    counts, totals = {}, {}
    for o in final.values():
        counts[(o["supplier_id"], o["status"])] = counts.get((o["supplier_id"], o["status"]), 0) + 1
        totals[o["supplier_id"]] = totals.get(o["supplier_id"], 0) + 1
    got = {(r.supplier_id, r.status): (r.order_count, r.share)
           for r in CJ.supplier_status_funnel(spark, small_dir, scratch_dir).collect()}
    assert got == {k: (n, n / totals[k[0]]) for k, n in counts.items()}


def test_late_edit_report_matches_a_scan_in_arrival_order(spark, mid_dir):
    edits = sorted(CJ.patches(spark, mid_dir).select("seq", "ts").collect(), key=lambda r: r.seq)
    want, latest = {}, None
    for r in edits:
        day = r.ts.date()
        n, late, mx = want.get(day, (0, 0, 0.0))
        delay = (latest - r.ts).total_seconds() if latest is not None and latest > r.ts else None
        want[day] = (n + 1, late + (delay is not None), max(mx, delay or 0.0))
        latest = r.ts if latest is None or r.ts > latest else latest
    got = {r.day: (r.edits, r.late_edits, r.max_delay_seconds) for r in CJ.late_edit_report(spark, mid_dir).collect()}
    assert got.keys() == want.keys()
    for day, (n, late, mx) in want.items():
        assert got[day][:2] == (n, late) and got[day][2] == pytest.approx(mx)
    assert any(v[1] for v in got.values())


def test_supplier_edit_activity_matches_the_models(spark, small_dir):
    orders = CJ.typed_orders(spark, small_dir)
    state = _state(orders)
    edits = sorted([r.asDict() for r in CJ.patches(spark, small_dir).collect()], key=lambda p: p["seq"])
    _, patch_rows = apply_patches_in_order(state, edits)
    cmds = sorted([r.asDict() for r in C.bulk_commands(C.accepted_jobs(CJ.parsed_jobs(spark, small_dir))).collect()],
                  key=lambda c: (c["seq"], c["pos"]))
    _, bulk_rows = apply_bulk_in_order(state, cmds)
    want = {}
    for p, r in zip(edits, patch_rows):
        if r["supplier_id"] is None:
            continue
        k = (r["supplier_id"], p["ts"].strftime("%Y-%m"))
        e, eo, b, bo = want.get(k, (0, 0, 0, 0))
        want[k] = (e + 1, eo + (r["outcome"] == "ok"), b, bo)
    for c, r in zip(cmds, bulk_rows):
        o = state.get(c["order_id"])
        if o is None:
            continue
        k = (o["supplier_id"], c["ts"].strftime("%Y-%m"))
        e, eo, b, bo = want.get(k, (0, 0, 0, 0))
        want[k] = (e, eo, b + 1, bo + (r["outcome"] == "completed"))
    got = {(r.supplier_id, r.month): (r.edits, r.edits_ok, r.bulk_commands, r.bulk_completed, r.success_rate)
           for r in CJ.supplier_edit_activity(spark, small_dir).collect()}
    assert got == {k: (*v, (v[1] + v[3]) / (v[0] + v[2])) for k, v in want.items()}


def test_routing_without_broadcast(spark, small_dir):
    """Many subscribers are dealt to parts, and each still gets its events once."""
    usual = rows_of_spark(CJ.route_events(spark, small_dir))
    spark.conf.set(BROADCAST_ROW_LIMIT_KEY, "1")
    try:
        assert rows_of_spark(CJ.route_events(spark, small_dir)) == usual
    finally:
        spark.conf.unset(BROADCAST_ROW_LIMIT_KEY)
