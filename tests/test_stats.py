"""Statistics and scorecards: zeros for empty input, month ranges, warehouses, ratios."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderwell.operators import stats as S
from orderwell.operators import suppliers as SP
from orderwell.sources import feeds

COLS = ("id string, supplier_id string, product_id string, status string, created_at timestamp, "
        "updated_at timestamp, total_price decimal(18,2), unit_price decimal(18,2), warehouse string")


def _orders(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_empty_input_gives_zeros(spark):
    empty = _orders(spark, [])
    t = S.order_totals(empty).first()
    assert (t.total_orders, t.total_revenue, t.avg_order_value) == (0, Decimal("0.00"), 0.0)
    dash = {(r.section, r.item): r for r in S.dashboard_stats(empty, feeds.supplier_flags(
        spark.createDataFrame([], "id string, name string, active string")), "2024-01", "2024-02").collect()}
    assert dash[("total", "all")].order_count == 0 and dash[("month", "2024-02")].total_value == Decimal("0.00")


def test_months_out_of_range_and_warehouses(spark):
    t = dt.datetime(2024, 1, 15)
    rows = [("a", "s", "p", "pending", t, t, Decimal("1.00"), Decimal("1.00"), None),
            ("b", "s", "p", "pending", dt.datetime(2022, 5, 1), t, Decimal("2.00"), Decimal("1.00"), ""),
            ("c", "s", "p", "pending", t, t, Decimal("3.00"), Decimal("1.00"), " "),
            ("d", "s", "p", "pending", t, t, Decimal("4.00"), Decimal("1.00"), " wh_a ")]
    orders = _orders(spark, rows)
    months = {r.month: (r.order_count, r.revenue) for r in S.stats_by_month(orders, "2024-01", "2024-03").collect()}
    assert months == {"2024-01": (3, Decimal("8.00")), "2024-02": (0, Decimal("0.00")), "2024-03": (0, Decimal("0.00"))}
    assert S.stats_by_month(orders, "2024-03", "2024-01").count() == 0
    wh = {r["warehouse"]: r["count"] for r in S.stats_by_warehouse(orders).collect()}
    assert wh == {"unassigned": 3, "wh_a": 1}


def test_supplier_metrics(spark):
    c = dt.datetime(2024, 1, 1)
    rows = [("a", "s1", "p1", "delivered", c, c + dt.timedelta(hours=36), Decimal("10.00"), Decimal("79.99"), None),
            ("b", "s1", "p1", "delivered", c, c - dt.timedelta(hours=12), Decimal("10.00"), Decimal("80.00"), None),
            ("c", "s1", "p1", "rejected", c, c, Decimal("10.00"), Decimal("120.00"), None),
            ("d", "s1", "p1", "pending", c, c, Decimal("10.00"), Decimal("120.01"), None)]
    orders = _orders(spark, rows)
    suppliers = feeds.supplier_flags(spark.createDataFrame([("s1", "A", "true"), ("s2", "B", "true")],
                                                           "id string, name string, active string"))
    products = feeds.product_prices(spark.createDataFrame([("p1", "P", Decimal("100.00"))],
                                                          "id string, name string, price decimal(18,2)"))
    perf = {r.supplier_id: r for r in SP.supplier_performance(orders, products, suppliers, "2024-01", "2024-02").collect()}
    s1, s2 = perf["s1"], perf["s2"]
    assert s1.avg_delivery_days == pytest.approx(0.5) and s1.rejection_rate == 0.25
    assert s1.price_consistency == 0.5 and s1.avg_order_value == 10.0
    assert [tuple(m) for m in s1.monthly_trend] == [("2024-01", 4), ("2024-02", 0)]
    assert (s2.total_orders, s2.avg_delivery_days, s2.price_consistency) == (0, 0.0, 0.0)
    q = {r.supplier_id: r for r in SP.delivery_days_quantiles(orders, suppliers).collect()}
    assert set(q) == {"s1"} and q["s1"].n_delivered == 2


def test_similar_names_group_by_letters_and_digits(spark):
    raw = spark.createDataFrame([("1", "Acme Ltd."), ("2", "ACME  ltd"), ("3", "Acme Limited"), ("4", None), ("5", "--")],
                                "id string, name string")
    got = {r.supplier_id: r.group_size for r in SP.similar_supplier_names(raw).collect()}
    assert got == {"1": 2, "2": 2}
