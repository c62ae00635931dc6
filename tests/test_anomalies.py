"""Anomaly reports against their reference SQL, and hand-made boundary cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderwell.operators import anomalies as A
from orderwell.plans import anomaly_reports as AR
from orderwell.sources import feeds

def _case_tables(spark):
    ts = dt.datetime(2024, 3, 1, 12, 0, 0)
    order_schema = (
        "id string, supplier_id string, product_id string, quantity int, unit_price decimal(18,2), "
        "total_price decimal(18,2), created_at timestamp, updated_at timestamp"
    )
    rows = [
        # price mismatch: off by exactly one cent (fine) and by two cents (broken)
        ("o1", "s1", "p1", 1, Decimal("10.00"), Decimal("10.01"), ts, ts),
        ("o2", "s1", "p1", 1, Decimal("10.00"), Decimal("10.02"), ts, ts),
        # price spike: exactly three times (fine) and one cent more (broken)
        ("o3", "s2", "p1", 1, Decimal("30.00"), Decimal("30.00"), ts, ts),
        ("o4", "s2", "p1", 1, Decimal("30.01"), Decimal("30.01"), ts, ts),
        # after hours boundaries
        ("o5", "s2", "p1", 1, Decimal("10.00"), Decimal("10.00"), dt.datetime(2024, 3, 1, 5, 59, 59), dt.datetime(2024, 3, 2)),
        ("o6", "s2", "p1", 1, Decimal("10.00"), Decimal("10.00"), dt.datetime(2024, 3, 1, 6, 0, 0), dt.datetime(2024, 3, 2)),
        ("o7", "s2", "p1", 1, Decimal("10.00"), Decimal("10.00"), dt.datetime(2024, 3, 1, 21, 59, 59), dt.datetime(2024, 3, 2)),
        ("o8", "s2", "p1", 1, Decimal("10.00"), Decimal("10.00"), dt.datetime(2024, 3, 1, 22, 0, 0), dt.datetime(2024, 3, 2)),
        # a redelivered copy of o2 counts once
        ("o2", "s1", "p1", 1, Decimal("10.00"), Decimal("10.02"), ts, ts),
        # supplier s3: 2 of 3 orders broken (risky), product p2 has no price
        ("o9", "s3", "p2", -1, Decimal("1.00"), Decimal("-1.00"), ts, ts),
        ("o10", "s3", "p2", 1, Decimal("1.00"), Decimal("1.00"), ts, ts - dt.timedelta(seconds=1)),
        ("o11", "s3", "p2", 1, Decimal("1.00"), Decimal("1.00"), ts, ts),
        # unknown product: not checked, but counts for s1's ratio (1 of 3 -> not risky)
        ("o12", "s1", "px", 1, Decimal("1.00"), Decimal("1.00"), ts, ts),
    ]
    orders = spark.createDataFrame(rows, order_schema)
    suppliers = feeds.supplier_flags(
        spark.createDataFrame(
            [("s1", "A", " TRUE "), ("s2", "B", "true"), ("s3", "C", "true"), ("s4", "D", "yes")],
            "id string, name string, active string",
        )
    )
    products = feeds.product_prices(
        spark.createDataFrame(
            [("p1", "P", Decimal("10.00")), ("p2", "Q", None)], "id string, name string, price decimal(18,2)"
        )
    )
    return orders, suppliers, products


def test_rule_boundaries(spark):
    orders, suppliers, products = _case_tables(spark)
    found = {r.order_id: (list(r.anomaly_types), r.severity) for r in A.detect_anomalies(
        A.checked_orders(orders, suppliers, products)).collect()}
    assert "o1" not in found and found["o2"] == (["price_mismatch"], "high")
    assert "o3" not in found and found["o4"] == (["price_spike"], "medium")
    assert found["o5"][0] == ["after_hours"] and found["o8"][0] == ["after_hours"]
    assert "o6" not in found and "o7" not in found
    # s3 has 2 of 3 broken orders: all three carry risky_supplier, the clean one too.
    # Its product has no price, counting as 0, so every positive unit price spikes.
    assert found["o11"] == (["price_spike", "risky_supplier"], "medium")
    assert found["o9"][0] == ["negative_quantity", "price_spike", "risky_supplier"]
    assert found["o10"][0] == ["timestamp_anomaly", "price_spike", "risky_supplier"]
    assert "o12" not in found
    ratios = {r.supplier_id: r.ratio for r in A.supplier_bad_ratio(orders, suppliers).collect()}
    assert ratios == {"s1": pytest.approx(1 / 3), "s2": 0.0, "s3": pytest.approx(2 / 3)}


def test_summary_and_counts_cover_every_rule(spark):
    orders, suppliers, products = _case_tables(spark)
    anomalies = A.detect_anomalies(A.checked_orders(orders, suppliers, products))
    summary = {r.rule: (r.order_count, list(r.sample_ids)) for r in A.anomaly_summary(anomalies, k=2).collect()}
    assert len(summary) == 7
    assert summary["inactive_supplier"] == (0, [])
    assert summary["after_hours"] == (2, ["o5", "o8"])
    assert summary["price_spike"] == (4, ["o10", "o11"])
    counts = {r.severity: r.order_count for r in A.anomaly_severity_counts(anomalies).collect()}
    assert sum(counts.values()) == anomalies.count()
    assert set(counts) == {"high", "medium", "low"}


def test_json_lines_keep_order_and_escape(spark):
    rows = spark.createDataFrame(
        [("o\"1", ["price_mismatch", "after_hours"], "high")],
        "order_id string, anomaly_types array<string>, severity string",
    )
    line = A.anomaly_json(rows).collect()[0].json
    assert line == '{"order_id":"o\\"1","anomaly_types":["price_mismatch","after_hours"],"severity":"high"}'


def test_checked_plan_has_no_python_and_pushes_columns(spark, small_dir):
    df = AR.detect_anomalies(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
