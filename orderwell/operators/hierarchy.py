"""The category tree: ancestor walks, closure, cycles, subtrees and spend roll-ups.

Categories form a single-parent adjacency list that may contain faults: a
category that is its own parent, loops of parent links, and parents that
name no category.  Because each category has one parent, the walk up from a
category is a single chain, which ends at the top or comes back to a category
it has visited.

Walks grow by doubling: once every category knows its ancestors up to a
distance, those of the ancestor at that distance give the next ones.  So a tree
of a thousand levels takes ten rounds of joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.functions.money import money_sum, zero_money
from orderwell.session import checkpoint_root


def upward_walk(categories: DataFrame) -> DataFrame:
    """``category_id``, ``ancestor_id``, ``depth``: every category reached walking up, at its first visit.

    ``categories`` has ``id`` and ``parent_id``.  Depth 0 is the category
    itself.  Each round is checkpointed, so plans do not grow.
    """
    checkpoint_root(categories.sparkSession)
    cats = categories.select(F.col("id").alias("category_id"), F.col("parent_id").alias("ancestor_id")).checkpoint(eager=True)
    known = cats.select(F.col("category_id").alias("ancestor_id"))
    walk = cats.select("category_id", F.col("category_id").alias("ancestor_id"), F.lit(0).alias("depth"))
    found = cats.join(known, "ancestor_id", "left_semi").filter("category_id != ancestor_id")
    found = found.select("category_id", "ancestor_id", F.lit(1).alias("depth"))
    span = 1
    while True:
        walk = walk.union(found)
        # Walks that have not ended or come back yet go on from the ancestor at distance ``span``.
        ends = found.filter(F.col("depth") == span).select("category_id", F.col("ancestor_id").alias("step"))
        beyond = walk.filter("depth > 0").select(
            F.col("category_id").alias("step"), "ancestor_id", (F.col("depth") + span).alias("depth")
        )
        further = ends.join(beyond, "step").select("category_id", "ancestor_id", "depth")
        found = further.join(walk, ["category_id", "ancestor_id"], "left_anti").checkpoint(eager=True)
        if found.isEmpty():
            return walk
        span *= 2


def category_closure(categories: DataFrame) -> DataFrame:
    """``ancestor_id``, ``category_id``, ``depth``: the full ancestor-descendant relation."""
    return upward_walk(categories).select(
        "ancestor_id", "category_id", F.col("depth").cast("int").alias("depth")
    )


def category_descendants(categories: DataFrame, roots=None) -> DataFrame:
    """``root_id``, ``category_id``: each root and everything below it, cycles included."""
    pairs = upward_walk(categories).select(F.col("ancestor_id").alias("root_id"), "category_id")
    if roots is not None:
        pairs = pairs.filter(F.col("root_id").isin(list(roots)))
    return pairs


def category_ancestry(categories: DataFrame) -> DataFrame:
    """``category_id``, ``path``, ``top_id``, ``depth``, ``ends``: how the upward walk ends.

    ``ends`` is 'root' at a null parent, 'dangling' at a parent that names no
    category, and 'cycle' when the next step would revisit a category.
    """
    walk = upward_walk(categories)
    steps = F.array_sort(F.collect_list(F.struct("depth", "ancestor_id")))
    last = walk.groupBy("category_id").agg(steps["ancestor_id"].alias("path"))
    last = last.select("category_id", "path", F.element_at("path", -1).alias("top_id"))
    parents = categories.select(F.col("id").alias("_top"), F.col("parent_id").alias("_parent"))
    known = categories.select(F.col("id").alias("_known"))
    tops = last.join(parents, F.col("top_id") == F.col("_top"), "left").join(
        known, F.col("_parent") == F.col("_known"), "left"
    )
    ends = (
        F.when(F.col("_parent").isNull(), F.lit("root"))
        .when(F.col("_known").isNull(), F.lit("dangling"))
        .otherwise(F.lit("cycle"))
    )
    return tops.select(
        "category_id",
        "path",
        "top_id",
        (F.size("path") - 1).alias("depth"),
        ends.alias("ends"),
    )


def category_cycles(categories: DataFrame) -> DataFrame:
    """``category_id``, ``cycle_size``, ``cycle_id`` for categories whose parent links loop back to them.

    Walking up from a category on a loop visits exactly the loop's members
    and stops because the next parent is the start; categories that merely
    lead into a loop stop at another member and are not listed.
    """
    walk = upward_walk(categories)
    last = walk.groupBy("category_id").agg(
        F.max_by("ancestor_id", "depth").alias("last_id"),
        F.count(F.lit(1)).cast("int").alias("cycle_size"),
        F.min("ancestor_id").alias("cycle_id"),
    )
    parents = categories.select(F.col("id").alias("_top"), F.col("parent_id").alias("_parent"))
    on_loop = last.join(parents, F.col("last_id") == F.col("_top"), "inner").filter(
        F.col("_parent") == F.col("category_id")
    )
    return on_loop.select("category_id", "cycle_size", "cycle_id")


def products_in_category(products: DataFrame, categories: DataFrame, root: str) -> DataFrame:
    """Products whose ``category_id`` lies in the subtree of ``root``, each once."""
    subtree = category_descendants(categories, [root]).select(F.col("category_id"))
    subtree = sized_broadcast(subtree, categories)
    return products.join(subtree, "category_id", "left_semi").select(*products.columns)


def _category_figures(orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per category named by products: its number of products ``p``; its orders ``n`` and their revenue ``rev``."""
    prod = products.select("product_id", "category_id")
    by_product = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("rev")
    )
    direct_orders = (
        by_product.join(sized_broadcast(prod, products), "product_id", "inner")
        .filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev"))
    )
    direct_products = (
        prod.filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.count_distinct("product_id").alias("p"))
    )
    return direct_products, direct_orders


def category_spend_rollup(orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: products, orders and revenue of everything at or below it.

    Orders are first aggregated by their product's category (a partial
    aggregate, so popular categories collapse map-side), then the
    per-category figures are summed over the closure, which is
    category-sized.  ``orders`` has one row per order; ``products`` has
    ``product_id`` and ``category_id`` as delivered.
    """
    direct_products, direct_orders = _category_figures(orders, products)
    closure = category_closure(categories).select("ancestor_id", "category_id")
    # Per-category figures have at most one row per product category.
    rolled = (
        closure.join(sized_broadcast(direct_products, products), "category_id", "left")
        .join(sized_broadcast(direct_orders, products), "category_id", "left")
        .groupBy("ancestor_id")
        .agg(
            F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("product_count"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("order_count"),
            money_sum("rev").alias("revenue"),
        )
    )
    return rolled.select(
        F.col("ancestor_id").alias("category_id"),
        "product_count",
        "order_count",
        F.coalesce("revenue", zero_money()).alias("revenue"),
    )


def category_change_impact(orders: DataFrame, products: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Per category of the ``new`` tree, its products and revenue in the ``old`` tree and the new one.

    ``category_id``, ``products_before``, ``products_after``,
    ``products_gained`` (in the new tree only), ``products_lost`` (in the old
    one only), ``revenue_before``, ``revenue_after``.  A product belongs to its
    category and to every one above.  Orders are summed up per category once,
    and only category-sized tables meet the trees.
    """
    pairs = category_closure(old).select("ancestor_id", "category_id", F.lit(True).alias("was")).join(
        category_closure(new).select("ancestor_id", "category_id", F.lit(True).alias("is")), ["ancestor_id", "category_id"], "full"
    )
    was, now = F.coalesce("was", F.lit(False)), F.coalesce("is", F.lit(False))
    direct_products, direct_orders = _category_figures(orders, products)
    figures = pairs.join(sized_broadcast(direct_products, products), "category_id", "left").join(
        sized_broadcast(direct_orders, products), "category_id", "left"
    )

    def products_in(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("p"))), F.lit(0)).cast("bigint")

    def revenue_in(condition: Column) -> Column:
        return F.coalesce(money_sum(F.when(condition, F.col("rev"))), zero_money())

    impact = figures.groupBy(F.col("ancestor_id").alias("category_id")).agg(
        products_in(was).alias("products_before"),
        products_in(now).alias("products_after"),
        products_in(now & ~was).alias("products_gained"),
        products_in(was & ~now).alias("products_lost"),
        revenue_in(was).alias("revenue_before"),
        revenue_in(now).alias("revenue_after"),
    )
    return impact.join(new.select(F.col("id").alias("category_id")), "category_id", "left_semi")


def upsert_categories(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """New ids inserted; known ids take the incoming name and parent, even a null parent."""
    cols = ["id", "name", "parent_id"]
    kept = current.select(*cols).join(incoming.select("id"), "id", "left_anti")
    return kept.unionByName(incoming.select(*cols))


def backfill_categories(categories: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Categories with ``added`` false, plus a root named after each used but missing id.

    ``used_ids`` has one column ``id``: category ids that products use.
    """
    base = categories.select("id", "name", "parent_id", F.lit(False).alias("added"))
    missing = used_ids.distinct().join(categories.select("id"), "id", "left_anti")
    extra = missing.select(
        "id", F.col("id").alias("name"), F.lit(None).cast("string").alias("parent_id"), F.lit(True).alias("added")
    )
    return base.unionByName(extra)
