"""Category walks on trees with faults: cycles, self-parents, dangling parents."""

from __future__ import annotations

from decimal import Decimal

from orderwell.operators import hierarchy as H
from orderwell.plans import category_reports, inputs
from orderwell.sources.ingest import ingest_categories


def _cats(spark):
    rows = [
        ("r", None), ("a", "r"), ("b", "a"), ("leaf", "b"),
        ("x", "z"), ("y", "x"), ("z", "y"), ("below", "z"),
        ("self", "self"), ("lost", "nowhere"),
    ]
    return spark.createDataFrame([(i, i.upper(), p) for i, p in rows], "id string, name string, parent_id string")


def test_descendants_and_cycles(spark):
    cats = _cats(spark)
    d = lambda root: sorted(r.category_id for r in H.category_descendants(cats, [root]).collect())
    assert d("leaf") == ["leaf"]
    assert d("unknown") == []
    assert d("x") == ["below", "x", "y", "z"]
    assert d("r") == ["a", "b", "leaf", "r"]
    assert d("self") == ["self"]


def test_closure_depths(spark):
    got = {(r.ancestor_id, r.category_id): r.depth for r in H.category_closure(_cats(spark)).collect()}
    assert got[("r", "leaf")] == 3 and got[("leaf", "leaf")] == 0
    assert got[("x", "z")] == 2 and got[("z", "x")] == 1
    assert ("self", "self") in got and got[("self", "self")] == 0
    assert len(got) == len(set(got))


def test_cycle_report_and_ancestry(spark):
    cats = _cats(spark)
    cycles = {r.category_id: (r.cycle_size, r.cycle_id) for r in H.category_cycles(cats).collect()}
    assert cycles == {"x": (3, "x"), "y": (3, "x"), "z": (3, "x"), "self": (1, "self")}
    anc = {r.category_id: (list(r.path), r.top_id, r.depth, r.ends) for r in H.category_ancestry(cats).collect()}
    assert anc["leaf"] == (["leaf", "b", "a", "r"], "r", 3, "root")
    assert anc["lost"] == (["lost"], "lost", 0, "dangling")
    assert anc["below"] == (["below", "z", "y", "x"], "x", 3, "cycle")
    assert anc["self"][3] == "cycle"


def test_spend_rollup_counts_each_order_once_per_ancestor(spark):
    cats = _cats(spark)
    products = spark.createDataFrame([("p1", "leaf"), ("p2", "x"), ("p3", None)], "product_id string, category_id string")
    orders = spark.createDataFrame(
        [("o1", "p1", Decimal("2.00")), ("o2", "p2", Decimal("3.00")), ("o3", "p3", Decimal("4.00"))],
        "id string, product_id string, total_price decimal(18,2)",
    )
    got = {r.category_id: (r.product_count, r.order_count, r.revenue) for r in H.category_spend_rollup(orders, products, cats).collect()}
    assert got["r"] == (1, 1, Decimal("2.00"))
    assert got["y"] == (1, 1, Decimal("3.00")) and got["x"] == (1, 1, Decimal("3.00"))
    assert got["self"] == (0, 0, Decimal("0.00"))


def test_upsert_and_backfill(spark):
    cur = spark.createDataFrame([("a", "A", None), ("b", "B", "a")], "id string, name string, parent_id string")
    inc = spark.createDataFrame([("b", "B2", None), ("c", "C", "b")], "id string, name string, parent_id string")
    up = sorted(tuple(r) for r in H.upsert_categories(cur, inc).collect())
    assert up == [("a", "A", None), ("b", "B2", None), ("c", "C", "b")]
    assert sorted(tuple(r) for r in H.upsert_categories(H.upsert_categories(cur, inc), inc).collect()) == up
    used = spark.createDataFrame([("a",), ("zz",), ("zz",)], "id string")
    filled = sorted(tuple(r) for r in H.backfill_categories(cur, used).collect())
    assert filled == [("a", "A", None, False), ("b", "B", "a", False), ("zz", "zz", None, True)]
    again = H.backfill_categories(H.backfill_categories(cur, used).drop("added"), used)
    assert again.filter("added").count() == 0


def test_a_thousand_levels_and_a_long_cycle(spark):
    """A chain of 1,000 categories, and one of 50 that leads into a loop of 300."""
    chain = [(f"c{i:04d}", f"c{i - 1:04d}" if i else None) for i in range(1000)]
    loop = [(f"l{i:03d}", f"l{(i + 1) % 300:03d}") for i in range(300)]
    tail = [(f"t{i:02d}", f"t{i + 1:02d}" if i < 49 else "l007") for i in range(50)]
    cats = spark.createDataFrame([(i, i, p) for i, p in chain + loop + tail], "id string, name string, parent_id string").coalesce(2)
    closure = H.category_closure(cats)
    assert closure.count() == 1000 * 1001 // 2 + 300 * 300 + sum(300 + i + 1 for i in range(50))
    ends = {r.category_id: r for r in H.category_ancestry(cats).collect()}
    assert ends["c0999"].path == [i for i, _ in reversed(chain)]
    assert (ends["t00"].depth, ends["t00"].top_id, ends["t00"].ends) == (349, "l006", "cycle")
    cycles = H.category_cycles(cats).collect()
    assert {(r.category_id, r.cycle_size, r.cycle_id) for r in cycles} == {(i, 300, "l000") for i, _ in loop}


def test_change_impact_counts_products_of_both_trees(spark, small_dir):
    """Against sets of products gathered by walking up from each one in either tree."""
    read = lambda name: inputs.feed(spark, small_dir, name)
    old = {r.id: r.parent_id for r in ingest_categories(read("product_categories")).collect()}
    new = old | {r.id: r.parent_id for r in ingest_categories(read("category_updates")).collect()}

    def members(tree):
        found = {c: set() for c in new}
        for product, category in read("catalog_products").select("id", "category_id").collect():
            seen = set()
            while category in tree and category not in seen:
                seen.add(category)
                found[category].add(product)
                category = tree[category]
        return found

    spend = {}
    for _, product, total in inputs.orders(spark, small_dir, ["id", "product_id", "total_price"]).collect():
        spend[product] = spend.get(product, Decimal(0)) + total
    before, after = members(old), members(new)
    want = {
        (c, len(b), len(a), len(a - b), len(b - a), sum((spend.get(p, 0) for p in b), Decimal(0)), sum((spend.get(p, 0) for p in a), Decimal(0)))
        for c, b, a in ((c, before[c], after[c]) for c in new)
    }
    got = {tuple(r) for r in category_reports.category_change_impact(spark, small_dir).collect()}
    assert got == want
    assert any(gained or lost for _, _, _, gained, lost, _, _ in want)
