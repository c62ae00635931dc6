"""Category tree jobs from the category feed: closure, walks, faults, subtrees and roll-ups.

Categories are the delivered rows reduced to the latest row per trimmed id,
with trimmed parents and blank parents as null (no backfill).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.text import blank_to_null
from orderwell.operators import hierarchy as H
from orderwell.operators.search import clamp_offset, clamp_page_size, page
from orderwell.plans import inputs
from orderwell.session import work_dir
from orderwell.sources import ingest
from orderwell.sources.feeds import orders_once


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_categories(inputs.feed(spark, data_dir, "product_categories"))


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (ancestor, category) pair of the tree with its shortest distance; terminates on cycles."""
    return H.category_closure(_categories(spark, data_dir))


def category_descendants(spark: SparkSession, data_dir: str, roots=None) -> DataFrame:
    """Each root (all categories by default) with itself and everything below it."""
    return H.category_descendants(_categories(spark, data_dir), roots)


def category_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's path up the tree, its top, depth and how the walk ended."""
    return H.category_ancestry(_categories(spark, data_dir))


def category_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose parent links loop back to them, with the loop's size and smallest id."""
    return H.category_cycles(_categories(spark, data_dir))


def products_in_category(spark: SparkSession, data_dir: str, root: str = "CT-0001") -> DataFrame:
    """Typed products whose category lies under ``root``."""
    products = ingest.ingest_products(inputs.feed(spark, data_dir, "catalog_products"))
    return H.products_in_category(products, _categories(spark, data_dir), root)


def list_products(
    spark: SparkSession, data_dir: str, limit: int = 20, offset: int = 0, category: str | None = None
) -> DataFrame:
    """One page of products by id, optionally under a category subtree, with the total count."""
    products = ingest.ingest_products(inputs.feed(spark, data_dir, "catalog_products"))
    if category is not None:
        products = H.products_in_category(products, _categories(spark, data_dir), category)
    n = clamp_page_size(limit)
    o = clamp_offset(offset)
    rows = page(products, [F.col("id").asc()], n, o)
    return rows.withColumn("total", products.select(F.count(F.lit(1))).scalar().cast("bigint"))


def category_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, orders and revenue at or below every category."""
    orders = orders_once(inputs.feed(spark, data_dir, "purchase_orders"), ("product_id", "total_price"))
    products = inputs.feed(spark, data_dir, "catalog_products").select(
        F.col("id").alias("product_id"), "category_id"
    )
    return H.category_spend_rollup(orders, products, _categories(spark, data_dir))


def ingest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered row per category id, parents cleaned."""
    return _categories(spark, data_dir)


def upsert_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the incoming changes into the current categories, write the table and return it as stored."""
    incoming = ingest.ingest_categories(inputs.feed(spark, data_dir, "category_updates"))
    path = out_dir or f"{work_dir(spark, 'upsert')}/categories"
    H.upsert_categories(_categories(spark, data_dir), incoming).write.parquet(path)
    return spark.read.parquet(path)


def category_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the incoming category changes would do to each category's products and revenue; nothing is written."""
    old = _categories(spark, data_dir)
    incoming = ingest.ingest_categories(inputs.feed(spark, data_dir, "category_updates"))
    orders = orders_once(inputs.feed(spark, data_dir, "purchase_orders"), ("product_id", "total_price"))
    products = inputs.feed(spark, data_dir, "catalog_products").select(F.col("id").alias("product_id"), "category_id")
    return H.category_change_impact(orders, products, old, H.upsert_categories(old, incoming))


def backfill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories plus a root placeholder for every used but missing category id."""
    return H.backfill_categories(_categories(spark, data_dir), used_category_ids(spark, data_dir))


def used_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed category ids that products use, without null or empty ones."""
    return (
        inputs.feed(spark, data_dir, "catalog_products")
        .select(blank_to_null("category_id").alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


# Reference SQL (DuckDB): categories reduced to the latest row per trimmed id (cat),
# and the upward walk with a visited-path guard (walk).
CATEGORIES_SQL = r"""
WITH RECURSIVE cat AS (
  SELECT id, arg_max(name, row_no) AS name,
         nullif(regexp_replace(arg_max(parent_id, row_no), '^\s+|\s+$', '', 'g'), '') AS parent_id
  FROM (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, name, parent_id, row_no FROM product_categories)
  WHERE id <> '' GROUP BY id),
walk(category_id, ancestor_id, depth, path) AS (
  SELECT id, id, 0, [id] FROM cat
  UNION ALL
  SELECT w.category_id, c.parent_id, w.depth + 1, list_append(w.path, c.parent_id)
  FROM walk w JOIN cat c ON c.id = w.ancestor_id JOIN cat p ON p.id = c.parent_id
  WHERE NOT list_contains(w.path, c.parent_id))
"""

INGEST_CATEGORIES_SQL = CATEGORIES_SQL + "SELECT id, name, parent_id FROM cat"

CATEGORY_CLOSURE_SQL = CATEGORIES_SQL + (
    "SELECT ancestor_id, category_id, CAST(depth AS INTEGER) AS depth FROM walk"
)

CATEGORY_DESCENDANTS_SQL = CATEGORIES_SQL + "SELECT ancestor_id AS root_id, category_id FROM walk"

CATEGORY_ANCESTRY_SQL = CATEGORIES_SQL + """,
last AS (SELECT category_id, arg_max(ancestor_id, depth) AS top_id, arg_max(path, depth) AS path,
                max(depth) AS depth FROM walk GROUP BY category_id)
SELECT l.category_id, l.path, l.top_id, CAST(l.depth AS INTEGER) AS depth,
       CASE WHEN t.parent_id IS NULL THEN 'root'
            WHEN k.id IS NULL THEN 'dangling' ELSE 'cycle' END AS ends
FROM last l JOIN cat t ON t.id = l.top_id LEFT JOIN cat k ON k.id = t.parent_id"""

CATEGORY_CYCLES_SQL = CATEGORIES_SQL + """,
last AS (SELECT category_id, arg_max(ancestor_id, depth) AS top_id, arg_max(path, depth) AS path
         FROM walk GROUP BY category_id)
SELECT l.category_id, CAST(len(l.path) AS INTEGER) AS cycle_size, list_min(l.path) AS cycle_id
FROM last l JOIN cat t ON t.id = l.top_id WHERE t.parent_id = l.category_id"""

CATEGORY_SPEND_ROLLUP_SQL = CATEGORIES_SQL + """,
o AS (SELECT DISTINCT ON (id) * FROM purchase_orders),
dp AS (SELECT category_id, count(DISTINCT id) AS p FROM catalog_products WHERE category_id IS NOT NULL GROUP BY 1),
dord AS (SELECT p.category_id, count(*) AS n, sum(o.total_price) AS rev
       FROM o JOIN catalog_products p ON p.id = o.product_id WHERE p.category_id IS NOT NULL GROUP BY 1)
SELECT w.ancestor_id AS category_id, CAST(coalesce(sum(dp.p), 0) AS BIGINT) AS product_count,
       CAST(coalesce(sum(dord.n), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(dord.rev), 0) AS DECIMAL(28,2)) AS revenue
FROM walk w LEFT JOIN dp ON dp.category_id = w.category_id LEFT JOIN dord ON dord.category_id = w.category_id
GROUP BY w.ancestor_id"""

UPSERT_CATEGORIES_SQL = CATEGORIES_SQL + r""",
inc AS (
  SELECT id, arg_max(name, row_no) AS name,
         nullif(regexp_replace(arg_max(parent_id, row_no), '^\s+|\s+$', '', 'g'), '') AS parent_id
  FROM (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, name, parent_id, row_no FROM category_updates)
  WHERE id <> '' GROUP BY id)
SELECT id, name, parent_id FROM cat WHERE id NOT IN (SELECT id FROM inc)
UNION ALL SELECT id, name, parent_id FROM inc"""

BACKFILL_CATEGORIES_SQL = CATEGORIES_SQL + r""",
used AS (SELECT DISTINCT nullif(regexp_replace(category_id, '^\s+|\s+$', '', 'g'), '') AS id FROM catalog_products)
SELECT id, name, parent_id, false AS added FROM cat
UNION ALL
SELECT id, id, NULL, true FROM used WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM cat)"""

PRODUCTS_IN_CATEGORY_SQL = CATEGORIES_SQL + r"""
SELECT regexp_replace(p.id, '^\s+|\s+$', '', 'g') AS id, coalesce(p.name, '') AS name,
       nullif(p.category_id, '') AS category_id, nullif(p.sku, '') AS sku,
       CAST(coalesce(p.price, 0) AS DECIMAL(18,2)) AS price
FROM catalog_products p
WHERE p.category_id IN (SELECT category_id FROM walk WHERE ancestor_id = 'CT-0001')"""

LIST_PRODUCTS_SQL = r"""
WITH p AS (
  SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, coalesce(name, '') AS name,
         nullif(category_id, '') AS category_id, nullif(sku, '') AS sku,
         CAST(coalesce(price, 0) AS DECIMAL(18,2)) AS price
  FROM catalog_products WHERE regexp_replace(id, '^\s+|\s+$', '', 'g') <> '')
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position, p.*,
         CAST(count(*) OVER () AS BIGINT) AS total FROM p)
WHERE position <= 20"""
