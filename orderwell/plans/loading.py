"""Loading the feeds into typed, stored tables, and checking the stored schema's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.functions.text import blank_to_null, strip_ws
from orderwell.operators import hierarchy as H
from orderwell.plans import inputs
from orderwell.plans.spend_reports import TYPED_SUPPLIERS_SQL
from orderwell.session import work_dir
from orderwell.sources import ingest, storage
from orderwell.sources.csv_feeds import read_csv_feed

TABLES = ("categories", "suppliers", "products", "orders")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed orders table and return it as stored."""
    typed = ingest.ingest_orders(inputs.feed(spark, data_dir, "purchase_orders"))
    return _write_and_read(typed, out_dir or f"{work_dir(spark, 'ingest')}/orders")


def ingest_suppliers(
    spark: SparkSession, data_dir: str, load_ts=ingest.DEFAULT_LOAD_TS, out_dir: str | None = None
) -> DataFrame:
    """Write the typed suppliers table and return it as stored."""
    typed = ingest.ingest_suppliers(inputs.feed(spark, data_dir, "supplier_records"), load_ts)
    return _write_and_read(typed, out_dir or f"{work_dir(spark, 'ingest')}/suppliers")


def ingest_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed products table and return it as stored."""
    typed = ingest.ingest_products(inputs.feed(spark, data_dir, "catalog_products"))
    return _write_and_read(typed, out_dir or f"{work_dir(spark, 'ingest')}/products")


def build_tables(
    spark: SparkSession, data_dir: str, load_ts=ingest.DEFAULT_LOAD_TS, read=None
) -> dict[str, DataFrame]:
    """The four stored tables as lazy DataFrames, in write order.

    ``read(name)`` gives a feed; by default the Parquet feed in ``data_dir``.
    """
    read = read or (lambda name: inputs.feed(spark, data_dir, name))
    categories = ingest.ingest_categories(read("product_categories"))
    products = read("catalog_products")
    used = (
        products.select(blank_to_null("category_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    )
    return {
        "categories": H.backfill_categories(categories, used).drop("added"),
        "suppliers": ingest.ingest_suppliers(read("supplier_records"), load_ts),
        "products": ingest.ingest_products(products),
        "orders": ingest.ingest_orders(read("purchase_orders")),
    }


def load_into(
    spark: SparkSession,
    data_dir: str,
    root: str,
    force: bool = False,
    load_ts=ingest.DEFAULT_LOAD_TS,
    read=None,
) -> DataFrame:
    """Load the feeds under ``root`` unless orders are already stored there; return row counts.

    A forced or first load writes a new version folder, orders last; it
    becomes the stored version only once orders commit, so a failed load
    leaves the previous tables as they were.
    """
    version = None if force else storage.current_version(spark, root)
    if version is None:
        target = storage.new_version(root)
        for name, df in build_tables(spark, data_dir, load_ts, read).items():
            df.write.mode("errorifexists").parquet(f"{target}/{name}")
        version = target
    counts = None
    for name in TABLES:
        part = spark.read.parquet(f"{version}/{name}").select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def load_csv_dataset(
    spark: SparkSession,
    csv_dir: str,
    root: str,
    force: bool = False,
    load_ts=ingest.DEFAULT_LOAD_TS,
    multi_line: bool = False,
) -> DataFrame:
    """As ``load_dataset``, from ``<feed>.csv`` files bound by position."""
    def read(name: str) -> DataFrame:
        return read_csv_feed(spark, csv_dir, name, multi_line)

    return load_into(spark, csv_dir, root, force, load_ts, read)


def load_dataset(
    spark: SparkSession, data_dir: str, root: str | None = None, force: bool = False, load_ts=ingest.DEFAULT_LOAD_TS
) -> DataFrame:
    """Load the four feeds into a dataset folder (a new one under the shared root by default)."""
    return load_into(spark, data_dir, root or work_dir(spark, "dataset"), force, load_ts)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw feeds (ids trimmed) breaking a primary key, not-null rule or foreign key."""
    orders = inputs.feed(spark, data_dir, "purchase_orders").withColumn("id", strip_ws("id"))
    suppliers = inputs.feed(spark, data_dir, "supplier_records").withColumn("id", strip_ws("id"))
    products = inputs.feed(spark, data_dir, "catalog_products").withColumn("id", strip_ws("id"))
    categories = inputs.feed(spark, data_dir, "product_categories").withColumn("id", strip_ws("id"))
    return constraint_violations(orders, suppliers, products, categories)


ORDER_REQUIRED = (
    "id",
    "supplier_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_price",
    "status",
    "priority",
    "created_at",
    "updated_at",
)


def constraint_violations(
    orders: DataFrame, suppliers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """``table_name``, ``constraint_name``, ``row_id`` for every broken rule, each once.

    Each table is read twice: once for repeated ids (an aggregate on the id,
    combined map-side) and once for the row rules, where every not-null and
    foreign-key rule is a flag on the same row (referenced ids are joined
    on, broadcast when their count allows) and the broken ones are exploded
    into report rows.
    """

    def referenced(ref: DataFrame, name: str) -> DataFrame:
        ids = ref.select(F.col("id").alias(name)).filter(F.col(name).isNotNull()).distinct()
        return sized_broadcast(ids.withColumn(f"{name}_known", F.lit(True)), ref)

    def dangling(value: Column, name: str) -> Column:
        present = value.isNotNull() & (value != "")
        return present & F.col(f"{name}_known").isNull()

    def row_rules(df: DataFrame, table: str, required, refs) -> DataFrame:
        rows = df
        rules = {f"not_null_{c}": F.col(c).isNull() for c in required}
        for constraint, value, ref in refs:
            key = f"_{constraint}"
            rows = rows.withColumn(key, value).join(referenced(ref, key), key, "left")
            rules[constraint] = dangling(F.col(key), key)
        names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
        return rows.select(
            F.lit(table).alias("table_name"),
            F.explode(names).alias("constraint_name"),
            F.col("id").alias("row_id"),
        )

    def repeated(df: DataFrame, table: str) -> DataFrame:
        dup = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        return dup.select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"), F.col("id").alias("row_id")
        )

    parts = [
        repeated(orders, "orders"),
        repeated(suppliers, "suppliers"),
        repeated(products, "products"),
        repeated(categories, "categories"),
        row_rules(
            orders,
            "orders",
            ORDER_REQUIRED,
            [("fk_supplier_id", F.col("supplier_id"), suppliers), ("fk_product_id", F.col("product_id"), products)],
        ),
        row_rules(suppliers, "suppliers", ("name",), []),
        row_rules(products, "products", ("name", "price"), [("fk_category_id", F.col("category_id"), categories)]),
        row_rules(categories, "categories", ("name",), [("fk_parent_id", strip_ws("parent_id"), categories)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# Reference SQL (DuckDB).
CHECK_CONSTRAINTS_SQL = (
    r"""
WITH o AS (SELECT * REPLACE (regexp_replace(id, '^\s+|\s+$', '', 'g') AS id) FROM purchase_orders),
s AS (SELECT * REPLACE (regexp_replace(id, '^\s+|\s+$', '', 'g') AS id) FROM supplier_records),
p AS (SELECT * REPLACE (regexp_replace(id, '^\s+|\s+$', '', 'g') AS id) FROM catalog_products),
c AS (SELECT * REPLACE (regexp_replace(id, '^\s+|\s+$', '', 'g') AS id) FROM product_categories),
v AS (
  SELECT 'orders' AS t, 'primary_key' AS k, id FROM o GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'suppliers', 'primary_key', id FROM s GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'products', 'primary_key', id FROM p GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'categories', 'primary_key', id FROM c GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'suppliers', 'not_null_name', id FROM s WHERE name IS NULL
  UNION ALL SELECT 'products', 'not_null_name', id FROM p WHERE name IS NULL
  UNION ALL SELECT 'products', 'not_null_price', id FROM p WHERE price IS NULL
  UNION ALL SELECT 'categories', 'not_null_name', id FROM c WHERE name IS NULL
"""
    + "".join(
        f"  UNION ALL SELECT 'orders', 'not_null_{c}', id FROM o WHERE {c} IS NULL\n" for c in ORDER_REQUIRED
    )
    + r"""  UNION ALL SELECT 'categories', 'fk_parent_id', id FROM c
            WHERE nullif(regexp_replace(parent_id, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
              AND regexp_replace(parent_id, '^\s+|\s+$', '', 'g') NOT IN (SELECT id FROM c WHERE id IS NOT NULL)
  UNION ALL SELECT 'products', 'fk_category_id', id FROM p
            WHERE nullif(category_id, '') IS NOT NULL AND category_id NOT IN (SELECT id FROM c WHERE id IS NOT NULL)
  UNION ALL SELECT 'orders', 'fk_supplier_id', id FROM o
            WHERE nullif(supplier_id, '') IS NOT NULL AND supplier_id NOT IN (SELECT id FROM s WHERE id IS NOT NULL)
  UNION ALL SELECT 'orders', 'fk_product_id', id FROM o
            WHERE nullif(product_id, '') IS NOT NULL AND product_id NOT IN (SELECT id FROM p WHERE id IS NOT NULL))
SELECT DISTINCT t AS table_name, k AS constraint_name, id AS row_id FROM v"""
)

INGEST_PRODUCTS_SQL = r"""
SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, coalesce(name, '') AS name,
       nullif(category_id, '') AS category_id, nullif(sku, '') AS sku,
       CAST(coalesce(price, 0) AS DECIMAL(18,2)) AS price
FROM catalog_products WHERE regexp_replace(id, '^\s+|\s+$', '', 'g') <> ''"""

INGEST_ORDERS_SQL = r"""
SELECT DISTINCT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, supplier_id, product_id, quantity, unit_price,
       total_price, status, priority, created_at, updated_at,
       nullif(regexp_replace(warehouse, '^\s+|\s+$', '', 'g'), '') AS warehouse, notes,
       0 AS version, false AS flagged
FROM purchase_orders WHERE regexp_replace(id, '^\s+|\s+$', '', 'g') <> ''"""

INGEST_SUPPLIERS_SQL = TYPED_SUPPLIERS_SQL + "SELECT * FROM ts"
