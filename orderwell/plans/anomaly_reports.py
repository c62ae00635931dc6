"""Anomaly reports over the order feed.

Checked orders are those whose supplier and product are both known.  The
supplier ratio behind ``risky_supplier`` counts every order with a known
supplier, product or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators import anomalies as A
from orderwell.operators.hierarchy import category_closure
from orderwell.plans.category_reports import CATEGORIES_SQL
from orderwell.plans import inputs
from orderwell.session import work_dir
from orderwell.sources.ingest import ingest_categories
from orderwell.sources.export import write_json_lines


def _checked(spark: SparkSession, data_dir: str, **rule_params) -> DataFrame:
    orders = inputs.feed(spark, data_dir, "purchase_orders")
    return A.checked_orders(
        orders, inputs.suppliers(spark, data_dir), inputs.products(spark, data_dir), **rule_params
    )


def detect_anomalies(spark: SparkSession, data_dir: str, **rule_params) -> DataFrame:
    """Orders breaking any rule, with the rules broken and a severity grade."""
    return A.detect_anomalies(_checked(spark, data_dir, **rule_params))


def supplier_bad_ratio(spark: SparkSession, data_dir: str, tolerance="0.01") -> DataFrame:
    """Share of each known supplier's orders that break an integrity rule (the risky-supplier basis)."""
    orders = inputs.feed(spark, data_dir, "purchase_orders")
    return A.supplier_bad_ratio(orders, inputs.suppliers(spark, data_dir), tolerance)


def price_mismatch_orders(spark: SparkSession, data_dir: str, tolerance="0.01") -> DataFrame:
    """Checked orders whose total differs from quantity x unit price by more than the tolerance."""
    return A.price_mismatch_orders(_checked(spark, data_dir, tolerance=tolerance, ratios=False))


def inactive_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked orders of suppliers that are inactive now, with the active flag as delivered."""
    return A.inactive_supplier_orders(_checked(spark, data_dir, ratios=False))


def negative_quantity_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked orders with a negative quantity (returns)."""
    return A.negative_quantity_orders(_checked(spark, data_dir, ratios=False))


def timestamp_anomaly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked orders last updated before they were created."""
    return A.timestamp_anomaly_orders(_checked(spark, data_dir, ratios=False))


def price_spike_orders(spark: SparkSession, data_dir: str, multiple=3) -> DataFrame:
    """Checked orders priced above ``multiple`` times the catalogue price."""
    return A.price_spike_orders(_checked(spark, data_dir, multiple=multiple, ratios=False))


def after_hours_orders(
    spark: SparkSession, data_dir: str, start_hour: int = 22, end_hour: int = 6
) -> DataFrame:
    """Checked orders created between ``start_hour`` and ``end_hour`` UTC, across midnight."""
    return A.after_hours_orders(_checked(spark, data_dir, start_hour=start_hour, end_hour=end_hour, ratios=False))


def risky_supplier_orders(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """All checked orders of suppliers whose bad-order ratio is above ``threshold``."""
    return A.risky_supplier_orders(_checked(spark, data_dir, threshold=threshold))


def anomaly_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of anomalous orders graded high, medium and low (zeros included)."""
    return A.anomaly_severity_counts(detect_anomalies(spark, data_dir))


def anomaly_summary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per rule, the orders breaking it and the ``k`` smallest of their ids."""
    return A.anomaly_summary(detect_anomalies(spark, data_dir), k)


def supplier_anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, its checked orders and how many break each rule."""
    return A.supplier_anomaly_profile(_checked(spark, data_dir))


def category_anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and anomalous orders per category subtree, by severity grade."""
    categories = ingest_categories(inputs.feed(spark, data_dir, "product_categories"))
    product_categories = inputs.feed(spark, data_dir, "catalog_products").select(
        F.col("id").alias("product_id"), "category_id"
    )
    return A.category_anomaly_rollup(_checked(spark, data_dir), product_categories, category_closure(categories))


def export_anomaly_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the anomaly report as JSON lines into ``out_dir`` and return the lines.

    ``out_dir`` must not exist yet; without it a fresh folder under the
    shared checkpoint root is used.  The returned rows are read back from
    the written files, so they are exactly what was exported.
    """
    lines = A.anomaly_json(detect_anomalies(spark, data_dir))
    target = out_dir or f"{work_dir(spark, 'anomaly-json')}/lines"
    write_json_lines(lines, "json", target)
    return spark.read.text(target).select(
        F.get_json_object("value", "$.order_id").alias("order_id"), F.col("value").alias("json")
    )


# Reference SQL (DuckDB) over the raw feeds: checked orders with one flag per rule.
CHECKED_ORDERS_SQL = r"""
WITH o AS (SELECT DISTINCT ON (id) * FROM purchase_orders),
s AS (
  SELECT id AS supplier_id, active AS active_text,
         coalesce(lower(regexp_replace(active, '^\s+|\s+$', '', 'g')) = 'true', false) AS active
  FROM supplier_records),
p AS (SELECT id AS product_id, coalesce(price, 0) AS price FROM catalog_products),
os AS (SELECT o.*, s.active, s.active_text FROM o JOIN s USING (supplier_id)),
r AS (
  SELECT supplier_id,
         CASE WHEN NOT bool_and(active) THEN 1.0
              ELSE count(*) FILTER (WHERE abs(total_price - quantity * unit_price) > 0.01
                                       OR quantity < 0 OR updated_at < created_at)::DOUBLE / count(*)
         END AS ratio
  FROM os GROUP BY supplier_id),
c AS (
  SELECT os.*, p.price, r.ratio,
         abs(total_price - quantity * unit_price) > 0.01 AS price_mismatch,
         NOT active AS inactive_supplier,
         quantity < 0 AS negative_quantity,
         updated_at < created_at AS timestamp_anomaly,
         unit_price > 3 * p.price AS price_spike,
         hour(created_at AT TIME ZONE 'UTC') >= 22 OR hour(created_at AT TIME ZONE 'UTC') < 6 AS after_hours,
         r.ratio > 0.5 AS risky_supplier
  FROM os JOIN p USING (product_id) JOIN r USING (supplier_id)),
a AS (
  SELECT id AS order_id, supplier_id,
         list_filter([
           CASE WHEN price_mismatch THEN 'price_mismatch' END,
           CASE WHEN inactive_supplier THEN 'inactive_supplier' END,
           CASE WHEN negative_quantity THEN 'negative_quantity' END,
           CASE WHEN timestamp_anomaly THEN 'timestamp_anomaly' END,
           CASE WHEN price_spike THEN 'price_spike' END,
           CASE WHEN after_hours THEN 'after_hours' END,
           CASE WHEN risky_supplier THEN 'risky_supplier' END], lambda x: x IS NOT NULL) AS anomaly_types
  FROM c),
d AS (
  SELECT order_id, anomaly_types,
         CASE WHEN list_has_any(anomaly_types, ['price_mismatch', 'negative_quantity', 'timestamp_anomaly']) THEN 'high'
              WHEN list_has_any(anomaly_types, ['inactive_supplier', 'price_spike']) THEN 'medium'
              ELSE 'low' END AS severity
  FROM a WHERE len(anomaly_types) > 0)
"""

DETECT_ANOMALIES_SQL = CHECKED_ORDERS_SQL + "SELECT order_id, anomaly_types, severity FROM d"

SUPPLIER_BAD_RATIO_SQL = CHECKED_ORDERS_SQL + "SELECT supplier_id, ratio FROM r"

PRICE_MISMATCH_ORDERS_SQL = CHECKED_ORDERS_SQL + """
SELECT id AS order_id, CAST(quantity * unit_price AS DECIMAL(28,2)) AS expected_total, total_price,
       CAST(total_price - quantity * unit_price AS DECIMAL(28,2)) AS difference
FROM c WHERE price_mismatch"""

INACTIVE_SUPPLIER_ORDERS_SQL = CHECKED_ORDERS_SQL + """
SELECT id AS order_id, supplier_id, active_text FROM c WHERE inactive_supplier"""

NEGATIVE_QUANTITY_ORDERS_SQL = CHECKED_ORDERS_SQL + """
SELECT id AS order_id, quantity FROM c WHERE negative_quantity"""

TIMESTAMP_ANOMALY_ORDERS_SQL = CHECKED_ORDERS_SQL + """
SELECT id AS order_id, created_at, updated_at FROM c WHERE timestamp_anomaly"""

PRICE_SPIKE_ORDERS_SQL = CHECKED_ORDERS_SQL + """
SELECT id AS order_id, unit_price, CAST(price AS DECIMAL(18,2)) AS catalogue_price FROM c WHERE price_spike"""

AFTER_HOURS_ORDERS_SQL = CHECKED_ORDERS_SQL + """
SELECT id AS order_id, created_at FROM c WHERE after_hours"""

RISKY_SUPPLIER_ORDERS_SQL = CHECKED_ORDERS_SQL + """
SELECT id AS order_id, supplier_id, ratio FROM c WHERE risky_supplier"""

ANOMALY_SEVERITY_COUNTS_SQL = CHECKED_ORDERS_SQL + """
SELECT g.severity, CAST(count(d.order_id) AS BIGINT) AS order_count
FROM (VALUES ('high'), ('medium'), ('low')) g(severity) LEFT JOIN d USING (severity)
GROUP BY g.severity"""

ANOMALY_SUMMARY_SQL = CHECKED_ORDERS_SQL + """,
h AS (SELECT unnest(anomaly_types) AS rule, order_id FROM d),
k AS (SELECT rule, order_id, row_number() OVER (PARTITION BY rule ORDER BY order_id) AS rn FROM h)
SELECT g.rule,
       CAST((SELECT count(*) FROM h WHERE h.rule = g.rule) AS BIGINT) AS order_count,
       coalesce((SELECT list(order_id ORDER BY order_id) FROM k WHERE k.rule = g.rule AND rn <= 10),
                []::VARCHAR[]) AS sample_ids
FROM (VALUES ('price_mismatch'), ('inactive_supplier'), ('negative_quantity'), ('timestamp_anomaly'),
             ('price_spike'), ('after_hours'), ('risky_supplier')) g(rule)"""

SUPPLIER_ANOMALY_PROFILE_SQL = CHECKED_ORDERS_SQL + """
SELECT supplier_id,
       CAST(count(*) AS BIGINT) AS checked_orders,
       CAST(count(*) FILTER (WHERE price_mismatch OR inactive_supplier OR negative_quantity OR timestamp_anomaly
                                OR price_spike OR after_hours OR risky_supplier) AS BIGINT) AS anomalous_orders,
       CAST(count(*) FILTER (WHERE price_mismatch) AS BIGINT) AS price_mismatch,
       CAST(count(*) FILTER (WHERE inactive_supplier) AS BIGINT) AS inactive_supplier,
       CAST(count(*) FILTER (WHERE negative_quantity) AS BIGINT) AS negative_quantity,
       CAST(count(*) FILTER (WHERE timestamp_anomaly) AS BIGINT) AS timestamp_anomaly,
       CAST(count(*) FILTER (WHERE price_spike) AS BIGINT) AS price_spike,
       CAST(count(*) FILTER (WHERE after_hours) AS BIGINT) AS after_hours,
       CAST(count(*) FILTER (WHERE risky_supplier) AS BIGINT) AS risky_supplier
FROM c GROUP BY supplier_id"""

# The category walk of the category reports, then the checked orders above.
CATEGORY_ANOMALY_ROLLUP_SQL = (
    CATEGORIES_SQL.rstrip()
    + ","
    + CHECKED_ORDERS_SQL.replace("\nWITH o AS", "\no AS", 1)
    + """,
g AS (SELECT a.order_id, d.severity, pc.category_id
      FROM a JOIN c ON c.id = a.order_id LEFT JOIN d USING (order_id)
      JOIN catalog_products pc ON pc.id = c.product_id WHERE pc.category_id IS NOT NULL),
dir AS (SELECT category_id, count(*) AS n, count(severity) AS bad,
               count(*) FILTER (WHERE severity = 'high') AS hi,
               count(*) FILTER (WHERE severity = 'medium') AS me,
               count(*) FILTER (WHERE severity = 'low') AS lo
        FROM g GROUP BY 1)
SELECT w.ancestor_id AS category_id,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS checked_orders, CAST(coalesce(sum(bad), 0) AS BIGINT) AS anomalous_orders,
       CAST(coalesce(sum(hi), 0) AS BIGINT) AS high_orders, CAST(coalesce(sum(me), 0) AS BIGINT) AS medium_orders,
       CAST(coalesce(sum(lo), 0) AS BIGINT) AS low_orders
FROM walk w LEFT JOIN dir USING (category_id) GROUP BY w.ancestor_id"""
)
