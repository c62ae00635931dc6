"""Purchasing reviews over the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwell.operators import forecast
from orderwell.operators import purchasing as P
from orderwell.plans import inputs
from orderwell.session import work_dir


def repeated_orders(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Orders likely placed twice: the same goods from the same supplier within ``days``."""
    columns = ("supplier_id", "product_id", "quantity", "status", "created_at", "total_price")
    return P.repeated_orders(inputs.orders(spark, data_dir, columns), days)


def merge_duplicate_suppliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge supplier records that name the same company; one row per company with its combined spend.

    Written under ``out_dir``, in the form of the feeds: ``supplier_records``
    (survivors), ``purchase_orders`` (once each, with the surviving ids), and
    ``supplier_mapping`` from every old to its surviving id.
    """
    target = out_dir or work_dir(spark, "merged-suppliers")
    records = inputs.feed(spark, data_dir, "supplier_records")
    P.surviving_suppliers(records).write.parquet(f"{target}/supplier_mapping.parquet")
    survivors = spark.read.parquet(f"{target}/supplier_mapping.parquet")
    kept = records.join(survivors.filter("id = survivor_id").select("id"), "id", "left_semi")
    kept.write.parquet(f"{target}/supplier_records.parquet")
    P.merged_orders(inputs.orders(spark, data_dir), survivors).write.parquet(f"{target}/purchase_orders.parquet")
    written = inputs.feed(spark, target, "purchase_orders")
    return P.company_spend(inputs.feed(spark, target, "supplier_records"), survivors, written)


def _sources(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = inputs.orders(spark, data_dir, ("supplier_id", "product_id", "quantity", "unit_price"))
    return P.source_prices(orders, inputs.suppliers(spark, data_dir))


def supplier_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with several suppliers, what buying from the cheapest active one would have cost."""
    return P.supplier_switch_savings(_sources(spark, data_dir))


def supplier_dropout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active supplier, the purchases that no other active supplier could serve, and the cost of the rest elsewhere."""
    return P.supplier_dropout_impact(_sources(spark, data_dir))


def forecast_demand(spark: SparkSession, data_dir: str, start: str = "2024-10", months: int = 3) -> DataFrame:
    """Units of each product likely to be ordered in each of ``months`` months from ``start`` on."""
    return forecast.forecast_demand(inputs.orders(spark, data_dir, ("product_id", "quantity", "created_at")), start, months)


# Reference SQL (DuckDB).
REPEATED_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT id, supplier_id, product_id, quantity, created_at, total_price FROM purchase_orders
           WHERE status NOT IN ('rejected', 'cancelled')),
w AS (SELECT *, lag(id) OVER k AS previous, lag(created_at) OVER k AS earlier
      FROM o WINDOW k AS (PARTITION BY supplier_id, product_id, quantity ORDER BY created_at, id))
SELECT id AS order_id, previous AS previous_order_id, (epoch_us(created_at) - epoch_us(earlier)) / 3.6e9 AS hours_between, total_price
FROM w WHERE created_at - earlier <= INTERVAL 168 HOURS"""

MERGE_DUPLICATE_SUPPLIERS_SQL = r"""
WITH k AS (SELECT id, name, nullif(regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS key FROM supplier_records),
m AS (SELECT id, name, CASE WHEN key IS NULL THEN id ELSE min(id) OVER (PARTITION BY key) END AS survivor FROM k),
o AS (SELECT DISTINCT id, supplier_id, total_price FROM purchase_orders),
s AS (SELECT survivor, count(*) AS n, sum(total_price) AS r FROM o JOIN m ON m.id = o.supplier_id GROUP BY 1),
g AS (SELECT survivor, coalesce(list(id ORDER BY id) FILTER (WHERE id <> survivor), []) AS others FROM m GROUP BY 1)
SELECT m.id AS supplier_id, m.name, g.others AS merged_ids, coalesce(s.n, 0) AS order_count,
       CAST(coalesce(s.r, 0) AS DECIMAL(28,2)) AS total_revenue
FROM m JOIN g ON g.survivor = m.id LEFT JOIN s ON s.survivor = m.id"""

_SOURCES_SQL = r"""
WITH o AS (SELECT DISTINCT id, supplier_id, product_id, quantity, unit_price FROM purchase_orders WHERE quantity > 0),
p AS (SELECT product_id, o.supplier_id, sum(quantity) AS units, sum(quantity * unit_price) AS spend,
             coalesce(any_value(lower(regexp_replace(active, '^\s+|\s+$', '', 'g')) = 'true'), false) AS active
      FROM o LEFT JOIN supplier_records r ON r.id = o.supplier_id GROUP BY ALL),
"""

# Doubles order these prices well enough for a check, as close ones are rare.
SUPPLIER_SWITCH_SAVINGS_SQL = _SOURCES_SQL + """
b AS (SELECT product_id, supplier_id, CAST(spend AS DOUBLE) / units AS price FROM p WHERE active
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY CAST(spend AS DOUBLE) / units, supplier_id) = 1)
SELECT product_id, count(*) AS supplier_count, CAST(sum(p.units) AS BIGINT) AS units, CAST(sum(p.spend) AS DECIMAL(28,2)) AS spend,
       any_value(b.supplier_id) AS best_supplier_id, any_value(b.price) AS best_price,
       CAST(sum(p.units) AS DOUBLE) * any_value(b.price) AS cost_at_best
FROM p JOIN b USING (product_id) GROUP BY product_id HAVING count(*) > 1"""

SUPPLIER_DROPOUT_IMPACT_SQL = _SOURCES_SQL + """
a AS (SELECT product_id, supplier_id, units, spend, CAST(spend AS DOUBLE) / units AS price FROM p WHERE active),
c AS (SELECT a.supplier_id, a.product_id, a.units, a.spend, min(b.price) AS other
      FROM a LEFT JOIN a b ON b.product_id = a.product_id AND b.supplier_id <> a.supplier_id GROUP BY ALL)
SELECT supplier_id, count(*) AS product_count, CAST(sum(spend) AS DECIMAL(28,2)) AS spend, count(*) FILTER (WHERE other IS NULL) AS sole_products,
       CAST(coalesce(sum(spend) FILTER (WHERE other IS NULL), 0) AS DECIMAL(28,2)) AS sole_spend,
       CAST(coalesce(sum(units * other), 0) AS DOUBLE) AS replacement_cost
FROM c GROUP BY supplier_id"""
