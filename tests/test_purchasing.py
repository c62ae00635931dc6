"""Purchasing reviews against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderwell.operators import purchasing as P
from orderwell.operators.forecast import forecast_demand
from orderwell.plans import purchasing as J
from tests.oracle import assert_same, duck, rows_of_spark

DAY = dt.datetime(2024, 3, 1)
ORDER = "id string, supplier_id string, product_id string, quantity int, unit_price decimal(18,2), status string, created_at timestamp, total_price decimal(18,2)"


def order(i, supplier="S1", product="P1", quantity=1, price="1.00", status="pending", at=DAY):
    return (f"O{i:05d}", supplier, product, quantity, Decimal(price), status, at, Decimal(price) * quantity)


def test_repeated_orders_match_sql(spark, small_dir, mid_dir):
    assert_same(J.repeated_orders(spark, small_dir), duck(small_dir), J.REPEATED_ORDERS_SQL)
    assert assert_same(J.repeated_orders(spark, mid_dir), duck(mid_dir), J.REPEATED_ORDERS_SQL) > 0


def test_repeated_orders_of_one_very_common_purchase(spark):
    """Nearly all orders are for the same goods; the bound of seven days is met and missed by a microsecond."""
    rng, at, rows = random.Random(5), DAY, []
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    for i in range(2000):
        at += rng.choice([dt.timedelta(0), dt.timedelta(hours=3), week, week + tick])
        rows.append(order(i, status=rng.choice(["pending", "shipped", "Cancelled", "cancelled", "rejected"]), at=at))
    rows.append(order(9999, quantity=2))
    live = sorted((r[6], r[0]) for r in rows[:-1] if r[5] not in ("cancelled", "rejected"))
    want = {(b[1], a[1]) for a, b in zip(live, live[1:], strict=False) if b[0] - a[0] <= week}
    got = P.repeated_orders(spark.createDataFrame(rows, ORDER).repartition(4)).collect()
    assert {(r.order_id, r.previous_order_id) for r in got} == want
    assert max(r.hours_between for r in got) == 168.0


def test_merge_duplicate_suppliers(spark, mid_dir, scratch_dir):
    once = J.merge_duplicate_suppliers(spark, mid_dir, f"{scratch_dir}/once")
    assert_same(once, duck(mid_dir), J.MERGE_DUPLICATE_SUPPLIERS_SQL)
    assert not once.filter(F.size("merged_ids") > 0).isEmpty()
    twice = J.merge_duplicate_suppliers(spark, f"{scratch_dir}/once", f"{scratch_dir}/twice")
    assert twice.filter(F.size("merged_ids") > 0).isEmpty()
    assert rows_of_spark(twice.drop("merged_ids")) == rows_of_spark(once.drop("merged_ids"))
    for name in ("supplier_records", "purchase_orders"):
        first, second = (spark.read.parquet(f"{scratch_dir}/{run}/{name}.parquet") for run in ("once", "twice"))
        assert rows_of_spark(first) == rows_of_spark(second)


@pytest.mark.parametrize("job", ["supplier_switch_savings", "supplier_dropout_impact"])
def test_sources_match_sql(spark, mid_dir, job):
    got = sorted(tuple(r) for r in getattr(J, job)(spark, mid_dir).collect())
    want = sorted(duck(mid_dir).execute(getattr(J, f"{job.upper()}_SQL")).fetchall())
    assert len(got) == len(want) > 0
    for row, expected in zip(got, want, strict=True):
        assert [v for v in row if not isinstance(v, float)] == [v for v in expected if not isinstance(v, float)]
        assert [v for v in row if isinstance(v, float)] == pytest.approx([v for v in expected if isinstance(v, float)], rel=1e-12)


def test_prices_that_doubles_cannot_tell_apart(spark):
    """Supplier S2 is cheaper by about one part in 10**17."""
    spends = {"S1": (Decimal("333333333.34"), 1_000_000_007), "S2": (Decimal("333333333.33"), 999_999_977 + 3)}
    rows = [(s, spend, units) for s, (spend, units) in spends.items()] + [("S0", Decimal("1.00"), 3), ("S3", Decimal("2.00"), 6)]
    table = spark.createDataFrame(rows, "s string, spend decimal(28,2), units bigint")
    ranked = table.orderBy(P._exact_price(F.col("spend"), F.col("units")), "s").collect()
    assert [r.s for r in ranked] == [r[0] for r in sorted(rows, key=lambda r: (Fraction(r[1]) / r[2], r[0]))]


def test_only_inactive_sources(spark):
    rows = [order(1, "S1"), order(2, "S2"), order(3, "S3", "P2"), order(4, "S1", "P2", price="0.50"), order(5, "S1", "P3", quantity=-1)]
    suppliers = spark.createDataFrame([("S1", False), ("S3", True)], "supplier_id string, active boolean")
    sources = P.source_prices(spark.createDataFrame(rows, ORDER), suppliers)
    assert [tuple(r) for r in P.supplier_switch_savings(sources).collect()] == [("P2", 2, 2, Decimal("1.50"), "S3", 1.0, 2.0)]
    assert [tuple(r) for r in P.supplier_dropout_impact(sources).collect()] == [("S3", 1, Decimal("1.00"), 1, Decimal("1.00"), 0.0)]


def test_forecast_beats_simple_ones(spark, mid_dir):
    """The error is at most nine tenths of last year's month and of the mean month."""
    demand = {}
    for product, month, units in duck(mid_dir).execute(
        "SELECT product_id, strftime(created_at, '%Y-%m'), sum(quantity) FROM (SELECT DISTINCT id, product_id, created_at, quantity"
        " FROM purchase_orders WHERE quantity > 0) GROUP BY ALL"
    ).fetchall():
        demand.setdefault(product, {})[month] = float(units)
    rows = J.forecast_demand(spark, mid_dir).collect()
    learned = {p for p, months in demand.items() if min(months) < "2024-10"}
    assert Counter((r.product_id, r.month) for r in rows) == Counter((p, m) for p in learned for m in ("2024-10", "2024-11", "2024-12"))
    year = [f"2023-{m}" for m in (10, 11, 12)] + [f"2024-0{m}" for m in range(1, 10)]

    def error(forecast):
        return sum((forecast(r) - demand[r.product_id].get(r.month, 0)) ** 2 for r in rows) ** 0.5

    own = error(lambda r: r.units)
    assert own <= 0.9 * error(lambda r: demand[r.product_id].get(f"2023{r.month[4:]}", 0))
    assert own <= 0.9 * error(lambda r: sum(demand[r.product_id].get(m, 0) for m in year) / 12)


def test_forecast_of_a_month_never_seen(spark):
    rows = [order(1, quantity=6, at=dt.datetime(2024, 1, 5)), order(2, product="P2", quantity=2, at=dt.datetime(2024, 2, 5))]
    orders = spark.createDataFrame([*rows, order(3, quantity=99, at=dt.datetime(2024, 12, 1))], ORDER)
    got = {(r.product_id, r.month): r.units for r in forecast_demand(orders, "2024-12", 2).collect()}
    assert got == {("P1", "2024-12"): 3.0, ("P2", "2024-12"): 1.0, ("P1", "2025-01"): 4.5, ("P2", "2025-01"): 1.5}
