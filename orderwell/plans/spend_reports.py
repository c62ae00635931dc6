"""Spend statistics, the dashboard and supplier scorecards, from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators import stats as S
from orderwell.operators import suppliers as SP
from orderwell.operators.search import clamp_offset, clamp_page_size, listing_rows, page
from orderwell.plans import inputs
from orderwell.sources import ingest

def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.orders(spark, data_dir, columns)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, revenue over all statuses and average order value."""
    return S.order_totals(_orders(spark, data_dir, "total_price"))


def stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total value per status as stored."""
    return S.stats_by_status(_orders(spark, data_dir, "status", "total_price"))


def stats_by_month(spark: SparkSession, data_dir: str, start: str = "2023-01", end: str = "2024-12") -> DataFrame:
    """Order count and revenue per UTC month of the range, zeros included."""
    return S.stats_by_month(_orders(spark, data_dir, "created_at", "total_price"), start, end)


def stats_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total value per warehouse, blanks as unassigned."""
    return S.stats_by_warehouse(_orders(spark, data_dir, "warehouse", "total_price"))


def dashboard_stats(
    spark: SparkSession, data_dir: str, start: str = "2023-01", end: str = "2024-12", k: int = 10
) -> DataFrame:
    """Every dashboard figure in one flat result, from one aggregation."""
    orders = _orders(spark, data_dir, "status", "created_at", "supplier_id", "warehouse", "total_price")
    return S.dashboard_stats(orders, inputs.suppliers(spark, data_dir), start, end, k)


def top_suppliers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the highest revenue."""
    orders = _orders(spark, data_dir, "supplier_id", "total_price")
    return S.top_suppliers(orders, inputs.suppliers(spark, data_dir), k)


def supplier_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from order to delivery per supplier."""
    orders = _orders(spark, data_dir, "supplier_id", "status", "created_at", "updated_at")
    return SP.supplier_delivery_days(orders, inputs.suppliers(spark, data_dir))


def supplier_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rejected orders per supplier."""
    orders = _orders(spark, data_dir, "supplier_id", "status")
    return SP.supplier_rejection_rate(orders, inputs.suppliers(spark, data_dir))


def supplier_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order total per supplier."""
    orders = _orders(spark, data_dir, "supplier_id", "total_price")
    return SP.supplier_avg_order_value(orders, inputs.suppliers(spark, data_dir))


def supplier_price_consistency(spark: SparkSession, data_dir: str, band=0.2) -> DataFrame:
    """Share of each supplier's orders priced within ``band`` of the catalogue price."""
    orders = _orders(spark, data_dir, "supplier_id", "product_id", "unit_price")
    return SP.supplier_price_consistency(
        orders, inputs.products(spark, data_dir), inputs.suppliers(spark, data_dir), band
    )


def supplier_monthly_trend(
    spark: SparkSession, data_dir: str, start: str = "2023-01", end: str = "2024-12"
) -> DataFrame:
    """Order count per supplier and month of the range, zeros included."""
    orders = _orders(spark, data_dir, "supplier_id", "created_at")
    return SP.supplier_monthly_trend(orders, inputs.suppliers(spark, data_dir), start, end)


def supplier_performance(
    spark: SparkSession,
    data_dir: str,
    start: str = "2023-01",
    end: str = "2024-12",
    ids=None,
    band=0.2,
) -> DataFrame:
    """The supplier scorecard, one row per supplier."""
    orders = _orders(
        spark, data_dir, "supplier_id", "product_id", "status", "created_at", "updated_at", "total_price", "unit_price"
    )
    suppliers = inputs.suppliers(spark, data_dir)
    if ids is not None:
        orders = orders.filter(F.col("supplier_id").isin(list(ids)))
        suppliers = suppliers.filter(F.col("supplier_id").isin(list(ids)))
    return SP.supplier_performance(orders, inputs.products(spark, data_dir), suppliers, start, end, band)


def supplier_summary(
    spark: SparkSession, data_dir: str, ids=None, load_ts=ingest.DEFAULT_LOAD_TS
) -> DataFrame:
    """Typed suppliers with their order count and revenue."""
    typed = ingest.ingest_suppliers(inputs.feed(spark, data_dir, "supplier_records"), load_ts)
    orders = _orders(spark, data_dir, "supplier_id", "total_price")
    return SP.supplier_summary(typed, orders, ids)


def delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per supplier."""
    orders = _orders(spark, data_dir, "supplier_id", "status", "created_at", "updated_at")
    return SP.delivery_days_quantiles(orders, inputs.suppliers(spark, data_dir))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers whose names match once case, spaces and punctuation are removed."""
    return SP.similar_supplier_names(inputs.feed(spark, data_dir, "supplier_records"))


def supplier_recent_orders(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Each supplier's ``k`` newest listing rows."""
    rows = listing_rows(inputs.feed(spark, data_dir, "purchase_orders"), inputs.products(spark, data_dir))
    return SP.supplier_recent_orders(rows, k)


# Reference SQL (DuckDB).  One row per order id.
ORDERS_ONCE_SQL = "WITH o AS (SELECT DISTINCT ON (id) * FROM purchase_orders)\n"

ORDER_TOTALS_SQL = ORDERS_ONCE_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS total_revenue,
       coalesce(CAST(sum(total_price) AS DOUBLE) / nullif(count(*), 0), 0) AS avg_order_value
FROM o"""

STATS_BY_STATUS_SQL = ORDERS_ONCE_SQL + """
SELECT status, CAST(count(*) AS BIGINT) AS count, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_value
FROM o GROUP BY status"""

STATS_BY_MONTH_SQL = ORDERS_ONCE_SQL + """,
m AS (SELECT strftime(d, '%Y-%m') AS month
      FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)),
a AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n, sum(total_price) AS rev
      FROM o GROUP BY 1)
SELECT m.month, CAST(coalesce(a.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(a.rev, 0) AS DECIMAL(28,2)) AS revenue
FROM m LEFT JOIN a USING (month)"""

STATS_BY_WAREHOUSE_SQL = ORDERS_ONCE_SQL + r"""
SELECT coalesce(nullif(regexp_replace(warehouse, '^\s+|\s+$', '', 'g'), ''), 'unassigned') AS warehouse,
       CAST(count(*) AS BIGINT) AS count, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_value
FROM o GROUP BY 1"""

TOP_SUPPLIERS_SQL = ORDERS_ONCE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY rev DESC, supplier_id) AS INTEGER) AS rank, supplier_id,
       coalesce(s.name, '') AS supplier_name, CAST(rev AS DECIMAL(28,2)) AS total_revenue
FROM (SELECT supplier_id, sum(total_price) AS rev FROM o GROUP BY supplier_id) a
JOIN supplier_records s ON s.id = a.supplier_id
ORDER BY rev DESC, supplier_id LIMIT 10"""

DASHBOARD_STATS_SQL = ORDERS_ONCE_SQL + r""",
m AS (SELECT strftime(d, '%Y-%m') AS month
      FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)),
mo AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n, sum(total_price) AS rev
       FROM o GROUP BY 1),
sup AS (SELECT a.supplier_id, s.name, a.n, a.rev
        FROM (SELECT supplier_id, count(*) AS n, sum(total_price) AS rev FROM o GROUP BY 1) a
        JOIN supplier_records s ON s.id = a.supplier_id
        ORDER BY a.rev DESC, a.supplier_id LIMIT 10),
u AS (
  SELECT 'total' AS section, 'all' AS item, NULL AS label, count(*) AS n, coalesce(sum(total_price), 0) AS rev FROM o
  UNION ALL SELECT 'status', status, NULL, count(*), sum(total_price) FROM o GROUP BY status
  UNION ALL SELECT 'month', m.month, NULL, coalesce(mo.n, 0), coalesce(mo.rev, 0) FROM m LEFT JOIN mo USING (month)
  UNION ALL SELECT 'supplier', supplier_id, coalesce(name, ''), n, rev FROM sup
  UNION ALL SELECT 'warehouse', coalesce(nullif(regexp_replace(warehouse, '^\s+|\s+$', '', 'g'), ''), 'unassigned'),
                   NULL, count(*), sum(total_price) FROM o GROUP BY 2)
SELECT section, item, label, CAST(n AS BIGINT) AS order_count, CAST(rev AS DECIMAL(28,2)) AS total_value,
       coalesce(CAST(rev AS DOUBLE) / nullif(n, 0), 0) AS avg_order_value
FROM u"""

SUPPLIER_METRICS_SQL = ORDERS_ONCE_SQL + """,
a AS (
  SELECT supplier_id, count(*) AS n,
         count(*) FILTER (WHERE status = 'delivered') AS n_del,
         sum(CASE WHEN status = 'delivered' THEN epoch_us(updated_at) - epoch_us(created_at) END) AS span,
         count(*) FILTER (WHERE status = 'rejected') AS n_rej,
         sum(total_price) AS rev
  FROM o GROUP BY supplier_id),
pc AS (
  SELECT supplier_id, count(*) AS n_priced,
         count(*) FILTER (WHERE unit_price BETWEEN 0.8 * coalesce(p.price, 0) AND 1.2 * coalesce(p.price, 0)) AS n_ok
  FROM o JOIN catalog_products p ON p.id = o.product_id GROUP BY supplier_id),
s AS (
  SELECT sr.id AS supplier_id, coalesce(a.n, 0) AS n,
         coalesce(CAST(a.span AS DOUBLE) / nullif(a.n_del, 0), 0) / 86400000000.0 AS avg_delivery_days,
         coalesce(CAST(a.n_rej AS DOUBLE) / nullif(a.n, 0), 0) AS rejection_rate,
         coalesce(CAST(a.rev AS DOUBLE) / nullif(a.n, 0), 0) AS avg_order_value,
         coalesce(CAST(pc.n_ok AS DOUBLE) / nullif(pc.n_priced, 0), 0) AS price_consistency
  FROM supplier_records sr LEFT JOIN a ON a.supplier_id = sr.id LEFT JOIN pc ON pc.supplier_id = sr.id)
"""

SUPPLIER_DELIVERY_DAYS_SQL = SUPPLIER_METRICS_SQL + "SELECT supplier_id, avg_delivery_days FROM s"
SUPPLIER_REJECTION_RATE_SQL = SUPPLIER_METRICS_SQL + "SELECT supplier_id, rejection_rate FROM s"
SUPPLIER_AVG_ORDER_VALUE_SQL = SUPPLIER_METRICS_SQL + "SELECT supplier_id, avg_order_value FROM s"
SUPPLIER_PRICE_CONSISTENCY_SQL = SUPPLIER_METRICS_SQL + "SELECT supplier_id, price_consistency FROM s"

SUPPLIER_MONTHLY_TREND_SQL = ORDERS_ONCE_SQL + """,
m AS (SELECT strftime(d, '%Y-%m') AS month
      FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)),
c AS (SELECT supplier_id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n FROM o GROUP BY 1, 2)
SELECT s.id AS supplier_id, m.month, CAST(coalesce(c.n, 0) AS BIGINT) AS order_count
FROM supplier_records s CROSS JOIN m LEFT JOIN c ON c.supplier_id = s.id AND c.month = m.month"""

SUPPLIER_PERFORMANCE_SQL = SUPPLIER_METRICS_SQL + """,
m AS (SELECT strftime(d, '%Y-%m') AS month
      FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)),
c AS (SELECT supplier_id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n FROM o GROUP BY 1, 2),
t AS (SELECT sr.id AS supplier_id,
             list({'month': m.month, 'order_count': CAST(coalesce(c.n, 0) AS BIGINT)} ORDER BY m.month) AS monthly_trend
      FROM supplier_records sr CROSS JOIN m LEFT JOIN c ON c.supplier_id = sr.id AND c.month = m.month
      GROUP BY sr.id)
SELECT s.supplier_id, CAST(s.n AS BIGINT) AS total_orders, avg_delivery_days, rejection_rate, avg_order_value,
       price_consistency, t.monthly_trend
FROM s JOIN t USING (supplier_id)"""

SIMILAR_SUPPLIER_NAMES_SQL = r"""
WITH k AS (SELECT id AS supplier_id, name, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key
           FROM supplier_records),
g AS (SELECT name_key, count(DISTINCT supplier_id) AS n FROM k WHERE name_key <> '' GROUP BY 1 HAVING count(DISTINCT supplier_id) > 1)
SELECT supplier_id, name, name_key, CAST(n AS BIGINT) AS group_size FROM k JOIN g USING (name_key)"""


def list_suppliers(
    spark: SparkSession, data_dir: str, limit: int = 20, offset: int = 0, load_ts=ingest.DEFAULT_LOAD_TS
) -> DataFrame:
    """One page of typed suppliers in id order, with the total supplier count."""
    typed = ingest.ingest_suppliers(inputs.feed(spark, data_dir, "supplier_records"), load_ts)
    n = clamp_page_size(limit)
    o = clamp_offset(offset)
    rows = page(typed, [F.col("id").asc()], n, o)
    return rows.withColumn("total", typed.select(F.count(F.lit(1))).scalar().cast("bigint"))


# Typed suppliers as the ingest rules read them (load time 2025-01-01 00:00:00 UTC).
TYPED_SUPPLIERS_SQL = r"""
WITH ts AS (
  SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, coalesce(name, '') AS name, email,
         CASE WHEN regexp_matches(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DECIMAL(9,4)) END AS rating,
         country,
         coalesce(lower(regexp_replace(active, '^\s+|\s+$', '', 'g')) = 'true', false) AS active,
         coalesce(CASE WHEN regexp_matches(regexp_replace(created_at, '^\s+|\s+$', '', 'g'),
                    '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
                  THEN TRY_CAST(regexp_replace(created_at, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) END,
                  TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_at
  FROM supplier_records WHERE regexp_replace(id, '^\s+|\s+$', '', 'g') <> '')
"""

LIST_SUPPLIERS_SQL = TYPED_SUPPLIERS_SQL + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position, ts.*,
                      CAST(count(*) OVER () AS BIGINT) AS total FROM ts)
WHERE position <= 20"""

SUPPLIER_SUMMARY_SQL = TYPED_SUPPLIERS_SQL + """,
o AS (SELECT DISTINCT ON (id) * FROM purchase_orders),
a AS (SELECT supplier_id, count(*) AS n, sum(total_price) AS rev FROM o GROUP BY 1)
SELECT ts.*, CAST(coalesce(a.n, 0) AS BIGINT) AS order_count, CAST(coalesce(a.rev, 0) AS DECIMAL(28,2)) AS total_revenue
FROM ts LEFT JOIN a ON a.supplier_id = ts.id"""
