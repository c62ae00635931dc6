"""Order search boundary cases: date bounds, wildcards, clamps, interleaving and sorting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderwell.functions.text import like_contains_pattern
from orderwell.operators import search as Q
from orderwell.plans import inputs
from orderwell.plans import order_search as J
from tests.oracle import rows_of_spark


def _rows(spark, rows):
    base = []
    for i, (created, status, name, wh) in enumerate(rows):
        base.append((f"o{i}", "s1", f"p{i}", 1, Decimal("1.00"), Decimal("1.00"), status, "high",
                     created, created, wh, None, name))
    return spark.createDataFrame(
        base,
        "id string, supplier_id string, product_id string, quantity int, unit_price decimal(18,2), "
        "total_price decimal(18,2), status string, priority string, created_at timestamp, updated_at timestamp, "
        "warehouse string, notes string, product_name string",
    )


def test_date_range_covers_whole_end_day(spark):
    rows = _rows(spark, [
        (dt.datetime(2024, 1, 31, 23, 59, 59, 999999), "pending", "a", None),
        (dt.datetime(2024, 2, 1, 0, 0, 0), "pending", "a", None),
        (dt.datetime(2024, 1, 10, 11, 59, 59), "pending", "a", None),
        (dt.datetime(2024, 1, 10, 12, 0, 0), "pending", "a", None),
    ])
    f = Q.OrderFilters(date_from="2024-01-10T12:00:00", date_to="2024-01-31")
    assert sorted(r.id for r in Q.apply_filters(rows, f).collect()) == ["o0", "o3"]
    assert Q.filter_date_range("not a date", "") is None


def test_search_wildcards_and_escapes(spark):
    assert like_contains_pattern("A_B") == "%A_B%"
    assert like_contains_pattern(r"50\%") == r"%50\%%"
    assert like_contains_pattern(r"a\b") == "%ab%"
    rows = _rows(spark, [(dt.datetime(2024, 1, 1), "pending", n, None) for n in ["aXb", "AB", "50% off", "500 off"]])
    hits = lambda text: sorted(r.product_name for r in Q.apply_filters(rows, Q.OrderFilters(search=text)).collect())
    assert hits("A_B") == ["aXb"]
    assert hits(r"50\%") == ["50% off"]
    assert hits("50%") == ["50% off", "500 off"]


def test_limits_and_offsets_are_clamped():
    assert [Q.clamp_limit(x) for x in (-1, 0, 20, 20_000, "abc", None, " 7 ")] == [100, 1, 20, 10_000, 20, 20, 7]
    assert [Q.clamp_offset(x) for x in (-5, "x", 3)] == [0, 0, 3]
    assert Q.filter_date_range("2024-01-01", "9999-12-31") is not None


def test_interleaving_alternates_statuses(spark):
    rows = _rows(spark, [
        (dt.datetime(2024, 1, 5), "pending", "a", None),
        (dt.datetime(2024, 1, 4), "pending", "a", None),
        (dt.datetime(2024, 1, 3), "pending", "a", None),
        (dt.datetime(2023, 1, 1), "approved", "a", None),
    ])
    ordered = [r.id for r in sorted(Q.interleave_by_status(rows, "pending,approved").collect(), key=lambda r: r.position)]
    assert ordered[:2] == ["o0", "o3"]
    page = Q.page(Q.status_rank(rows, 2), [F.col("_rank").asc(), *Q.sort_order()], 2, 0).collect()
    assert [r.id for r in sorted(page, key=lambda r: r.position)] == ["o0", "o3"]


def test_sort_keys_nulls_and_ties(spark):
    rows = _rows(spark, [
        (dt.datetime(2024, 1, 1), "pending", "a", "wh_b"),
        (dt.datetime(2024, 1, 1), "pending", "a", None),
        (dt.datetime(2024, 1, 1), "pending", "a", "wh_a"),
    ])
    asc = [r.id for r in sorted(Q.sort_orders(rows, "warehouse", "ASC").collect(), key=lambda r: r.position)]
    desc = [r.id for r in sorted(Q.sort_orders(rows, "warehouse", "desc").collect(), key=lambda r: r.position)]
    assert asc == ["o2", "o0", "o1"] and desc == ["o1", "o0", "o2"]
    # An unknown key, or one in other case, sorts by created_at then id.
    other = [r.id for r in sorted(Q.sort_orders(rows, "TOTAL_PRICE").collect(), key=lambda r: r.position)]
    assert other == ["o0", "o1", "o2"]


def test_list_page_past_the_end_keeps_total(spark):
    rows = _rows(spark, [(dt.datetime(2024, 1, d), "pending", "a", None) for d in range(1, 4)])
    products = rows.select("product_id", "product_name")
    raw = rows.drop("product_name")
    page = Q.list_orders(raw, products, Q.OrderFilters(), limit=5, offset=10).collect()
    assert page == []
    beyond = Q.order_page(raw, products, Q.OrderFilters(), limit=5, offset=10)
    assert beyond.data.count() == 0 and beyond.total.first().total == 3
    count = Q.count_orders(raw, products, Q.OrderFilters(statuses="pending")).first().total
    assert count == 3


def test_filters_push_to_the_scan(spark, small_dir):
    from orderwell.plans import order_search

    df = order_search.filter_priority(spark, small_dir, "high")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(priority), EqualTo(priority,high)" in plan


def test_interleaved_page_matches_brute_force(spark, small_dir):
    from orderwell.plans import order_search

    rows = order_search.order_rows(spark, small_dir).collect()
    kept = [r for r in rows if r.status in ("pending", "approved")]
    rank = {}
    for status in ("pending", "approved"):
        mine = sorted((r for r in kept if r.status == status), key=lambda r: (-r.created_at.timestamp(), r.id))
        rank.update({r.id: i + 1 for i, r in enumerate(mine)})
    ordered = sorted(kept, key=lambda r: (rank[r.id], r.total_price, r.id))
    want = [(i + 4, r.id) for i, r in enumerate(ordered[3:10])]
    page = order_search.list_orders(
        spark, small_dir, Q.OrderFilters(statuses="pending, approved"), sort="total_price", order="ASC", limit=7, offset=3
    ).collect()
    assert sorted((r.position, r.id) for r in page) == want
    assert {r.total for r in page} == {len(kept)}


def test_deep_interleaved_page_ranks_across_tasks(spark):
    start = dt.datetime(2024, 1, 1)
    made = [(start + dt.timedelta(minutes=i // 2), "approved" if i % 13 == 0 else "pending", "a", None) for i in range(1300)]
    rows = _rows(spark, made)
    found = Q.order_page(
        rows.drop("product_name"), rows.select("product_id", "product_name").distinct(),
        Q.OrderFilters(statuses="pending,approved"), limit=20, offset=1100,
    )
    newest = sorted(range(len(made)), key=lambda i: (start - made[i][0], f"o{i}"))
    rank, seen = {}, {"pending": 0, "approved": 0}
    for i in newest:
        seen[made[i][1]] += 1
        rank[i] = seen[made[i][1]]
    want = [f"o{i}" for i in sorted(newest, key=rank.get)[1100:1120]]
    assert [r.id for r in sorted(found.data.collect(), key=lambda r: r.position)] == want
    plan = found.data._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number() windowspecdefinition(status" not in plan


def test_min_total_amounts_of_any_size(spark):
    rows = spark.createDataFrame([(Decimal("999.99"),), (Decimal("1000.00"),), (Decimal("-5.00"),)],
                                 "total_price decimal(18,2)")
    hits = lambda amount: sorted(r.total_price for r in rows.filter(Q.filter_min_total(amount)).collect())
    assert hits("1e3") == [Decimal("1000.00")]
    assert hits("999.981") == [Decimal("999.99"), Decimal("1000.00")]
    assert hits("1E+40") == []
    assert hits("-1E+40") == [Decimal("-5.00"), Decimal("999.99"), Decimal("1000.00")]
    assert Q.filter_min_total("NaN") is None and Q.filter_min_total(" ") is None


def _contains_regex(text: str) -> str:
    """The search semantics as a Python regex: % any run, _ any one, backslash escapes % _ and itself."""
    import re

    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            nxt = text[i + 1] if i + 1 < len(text) else None
            if nxt in ("%", "_", "\\"):
                out.append(re.escape(nxt))
                i += 2
            else:
                i += 1
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return "".join(out)


def test_search_semantics_on_random_texts(spark):
    import random
    import re

    rng = random.Random(5)
    alphabet = ["a", "A", "b", "%", "_", "\\", " ", "é", "É"]
    pairs = []
    for _ in range(400):
        name = "".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 8)))
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 5)))
        pairs.append((name, text))
    rows = [(name, text, like_contains_pattern(text)) for name, text in pairs]
    df = spark.createDataFrame(rows, "product_name string, text string, pattern string")
    got = {(r.product_name, r.text): r.hit for r in df.select(
        "product_name", "text", F.expr("product_name ILIKE pattern").alias("hit")).collect()}
    for name, text in pairs:
        want = re.search(_contains_regex(text.lower()), name.lower(), re.DOTALL) is not None
        assert got[(name, text)] == want, (name, text)


def test_count_without_search_includes_unknown_products(spark, small_dir):
    from orderwell.plans import inputs

    raw = inputs.feed(spark, small_dir, "purchase_orders")
    filters = Q.OrderFilters(statuses="pending,approved", warehouse="wh_north", min_total="50")
    got = Q.count_orders(raw, inputs.products(spark, small_dir), filters).first().total
    rows = {r.id: r for r in raw.collect()}
    want = sum(1 for r in rows.values() if r.status in ("pending", "approved")
               and (r.warehouse or "").strip() == "wh_north" and r.total_price >= Decimal("50"))
    assert got == want and got > 0


@pytest.mark.parametrize("settings", [["NEWEST_ROWS"], ["NEWEST_ROWS", "DEEP_PAGE"]])
def test_other_ways_to_a_page_agree(spark, small_dir, monkeypatch, settings):
    """Pages placed by task offsets, and newest pages without the quick way, are the same pages."""
    for offset in (0, 35, 10**6):
        usual = rows_of_spark(J.newest_orders_page(spark, small_dir, 25, offset))
        with monkeypatch.context() as patched:
            for setting in settings:
                patched.setattr(Q, setting, 10)
            assert rows_of_spark(J.newest_orders_page(spark, small_dir, 25, offset)) == usual
        assert sum(usual.values()) == (25 if offset < 10**6 else 0)


def test_newest_page_of_an_order_delivered_very_often(spark, small_dir):
    """One order fills the newest rows of the feed, so its copies are collapsed first."""
    feed = inputs.feed(spark, small_dir, "purchase_orders")
    products = inputs.products(spark, small_dir)
    newest = Q.newest_orders_page(feed, products, 5)
    copies = feed.join(newest.filter("position = 1").select("id"), "id", "left_semi").limit(1)
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(400)))).select(*feed.columns)
    flooded = feed.unionByName(copies)
    assert rows_of_spark(Q.newest_orders_page(flooded, products, 5)) == rows_of_spark(newest)
