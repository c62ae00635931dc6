"""The order list: filters, counts, sorting, paging and the single-order view, from the feeds.

Parameter defaults of the filter jobs are example arguments in the feeds'
id and value formats; callers pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwell.operators import search as Q
from orderwell.plans import inputs


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.feed(spark, data_dir, "purchase_orders")


def _filtered(spark: SparkSession, data_dir: str, filters: Q.OrderFilters) -> DataFrame:
    rows = Q.listing_base(_raw(spark, data_dir), inputs.products(spark, data_dir))
    return Q.display(Q.apply_filters(rows, filters))


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed order with its product name, as the order list shows it."""
    return Q.listing_rows(_raw(spark, data_dir), inputs.products(spark, data_dir))


def filter_status(spark: SparkSession, data_dir: str, statuses="pending, approved,,Cancelled") -> DataFrame:
    """Listing rows whose status is one of a comma-separated list."""
    return _filtered(spark, data_dir, Q.OrderFilters(statuses=statuses))


def filter_priority(spark: SparkSession, data_dir: str, priority="high") -> DataFrame:
    """Listing rows with one priority."""
    return _filtered(spark, data_dir, Q.OrderFilters(priority=priority))


def filter_supplier(spark: SparkSession, data_dir: str, supplier_id="SP-00-000007") -> DataFrame:
    """Listing rows of one supplier."""
    return _filtered(spark, data_dir, Q.OrderFilters(supplier_id=supplier_id))


def filter_warehouse(spark: SparkSession, data_dir: str, warehouse="wh_north") -> DataFrame:
    """Listing rows stored under one warehouse."""
    return _filtered(spark, data_dir, Q.OrderFilters(warehouse=warehouse))


def filter_date_range(
    spark: SparkSession, data_dir: str, date_from="2024-03-01T12:00:00", date_to="2024-06-30"
) -> DataFrame:
    """Listing rows created within a date range whose end covers its whole UTC day."""
    return _filtered(spark, data_dir, Q.OrderFilters(date_from=date_from, date_to=date_to))


def filter_min_total(spark: SparkSession, data_dir: str, amount="1000.00") -> DataFrame:
    """Listing rows with a total of at least ``amount``."""
    return _filtered(spark, data_dir, Q.OrderFilters(min_total=amount))


def search_product_name(spark: SparkSession, data_dir: str, text="valve") -> DataFrame:
    """Listing rows whose product name contains ``text`` (``%`` and ``_`` as wildcards)."""
    return _filtered(spark, data_dir, Q.OrderFilters(search=text))


EXAMPLE_FILTERS = Q.OrderFilters(
    statuses="pending,approved",
    date_from="2023-06-01",
    date_to="2024-06-30",
    min_total="100",
    search="valve",
)


def filter_orders(spark: SparkSession, data_dir: str, filters: Q.OrderFilters = EXAMPLE_FILTERS) -> DataFrame:
    """Listing rows passing every given filter."""
    return _filtered(spark, data_dir, filters)


def count_orders(spark: SparkSession, data_dir: str, filters: Q.OrderFilters = EXAMPLE_FILTERS) -> DataFrame:
    """Number of orders passing every given filter."""
    return Q.count_orders(_raw(spark, data_dir), inputs.products(spark, data_dir), filters)


def list_orders(
    spark: SparkSession,
    data_dir: str,
    filters: Q.OrderFilters = Q.OrderFilters(),
    sort: str = "created_at",
    order: str = "desc",
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """One page of the filtered, sorted list with the number of matches."""
    return Q.list_orders(
        _raw(spark, data_dir), inputs.products(spark, data_dir), filters, sort, order, limit, offset
    )


def sort_orders(spark: SparkSession, data_dir: str, sort: str = "created_at", order: str = "desc") -> DataFrame:
    """Every listing row with its position in the list's order."""
    rows = Q.listing_base(_raw(spark, data_dir), inputs.products(spark, data_dir))
    return Q.display(Q.sort_orders(rows, sort, order))


def newest_orders_page(spark: SparkSession, data_dir: str, limit: int = 20, offset: int = 0) -> DataFrame:
    """The default page: newest orders first."""
    return Q.newest_orders_page(_raw(spark, data_dir), inputs.products(spark, data_dir), limit, offset)


def interleave_by_status(
    spark: SparkSession, data_dir: str, statuses="pending,approved", sort: str = "created_at", order: str = "desc"
) -> DataFrame:
    """Rows of several statuses, pages alternating between the statuses."""
    rows = Q.listing_base(_raw(spark, data_dir), inputs.products(spark, data_dir))
    return Q.display(Q.interleave_by_status(rows, statuses, sort, order))


def order_detail(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Orders with product and supplier names (all, or those in ``ids``)."""
    return Q.order_detail(
        _raw(spark, data_dir), inputs.products(spark, data_dir), inputs.suppliers(spark, data_dir), ids
    )


# Reference SQL (DuckDB): listing rows as stored (w) and as shown (l).
LISTING_SQL = r"""
WITH o AS (SELECT DISTINCT ON (id) * FROM purchase_orders),
w AS (
  SELECT o.id, o.supplier_id, o.product_id, o.quantity, o.unit_price, o.total_price, o.status, o.priority,
         o.created_at, o.updated_at, nullif(regexp_replace(o.warehouse, '^\s+|\s+$', '', 'g'), '') AS warehouse,
         o.notes, p.name AS product_name
  FROM o JOIN catalog_products p ON p.id = o.product_id),
l AS (
  SELECT id, supplier_id, product_id, quantity, unit_price, total_price, status, priority, created_at, updated_at,
         coalesce(warehouse, '') AS warehouse, notes, coalesce(product_name, '') AS product_name
  FROM w)
"""

_L = "SELECT * FROM l"

ORDER_ROWS_SQL = LISTING_SQL + _L
FILTER_STATUS_SQL = LISTING_SQL + _L + " WHERE status IN ('pending', 'approved', 'Cancelled')"
FILTER_PRIORITY_SQL = LISTING_SQL + _L + " WHERE priority = 'high'"
FILTER_SUPPLIER_SQL = LISTING_SQL + _L + " WHERE supplier_id = 'SP-00-000007'"
FILTER_WAREHOUSE_SQL = LISTING_SQL + _L + " WHERE warehouse = 'wh_north'"
FILTER_DATE_RANGE_SQL = LISTING_SQL + _L + (
    " WHERE created_at >= TIMESTAMPTZ '2024-03-01 12:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'"
)
FILTER_MIN_TOTAL_SQL = LISTING_SQL + _L + " WHERE total_price >= 1000.00"
SEARCH_PRODUCT_NAME_SQL = LISTING_SQL + _L + " WHERE lower(product_name) LIKE '%valve%'"
FILTER_ORDERS_SQL = LISTING_SQL + _L + (
    " WHERE status IN ('pending', 'approved')"
    " AND created_at >= TIMESTAMPTZ '2023-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'"
    " AND total_price >= 100 AND lower(product_name) LIKE '%valve%'"
)
COUNT_ORDERS_SQL = LISTING_SQL + (
    "SELECT CAST(count(*) AS BIGINT) AS total FROM l WHERE status IN ('pending', 'approved')"
    " AND created_at >= TIMESTAMPTZ '2023-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'"
    " AND total_price >= 100 AND lower(product_name) LIKE '%valve%'"
)
SORT_ORDERS_SQL = LISTING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY w.created_at DESC NULLS FIRST, w.id) AS BIGINT) AS position, l.*
FROM w JOIN l USING (id)"""
NEWEST_ORDERS_PAGE_SQL = LISTING_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS BIGINT) AS position, l.* FROM l)
WHERE position <= 20"""
LIST_ORDERS_SQL = LISTING_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS BIGINT) AS position, l.*,
         CAST(count(*) OVER () AS BIGINT) AS total FROM l)
WHERE position <= 20"""
INTERLEAVE_BY_STATUS_SQL = LISTING_SQL + """,
k AS (SELECT l.*, row_number() OVER (PARTITION BY status ORDER BY created_at DESC, id) AS rk
      FROM l WHERE status IN ('pending', 'approved'))
SELECT CAST(row_number() OVER (ORDER BY rk, created_at DESC NULLS FIRST, id) AS BIGINT) AS position,
       id, supplier_id, product_id, quantity, unit_price, total_price, status, priority, created_at, updated_at,
       warehouse, notes, product_name
FROM k"""
ORDER_DETAIL_SQL = LISTING_SQL + """
SELECT l.*, coalesce(s.name, '') AS supplier_name FROM l JOIN supplier_records s ON s.id = l.supplier_id"""
