"""Reports that read stored tables only: one report-ready row per order.

The feeds are loaded once.  Everything after that reads the loaded tables, so
it works when the feeds have changed or gone, and needs no de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions import rules as R
from orderwell.functions.joins import sized_broadcast
from orderwell.functions.money import money_sum
from orderwell.functions.months import month_of
from orderwell.operators import anomalies as A
from orderwell.operators import hierarchy as H
from orderwell.operators.suppliers import MICROS_PER_DAY, delivery_span_micros
from orderwell.plans.loading import TABLES, load_into
from orderwell.session import configure, work_dir
from orderwell.sources import storage
from orderwell.sources.ingest import DEFAULT_LOAD_TS
from orderwell.streaming.ledger import BatchLedger

FACT_COLUMNS = {
    "order_id": "string",
    "month": "string",
    "supplier_id": "string",
    "supplier_name": "string",
    "product_id": "string",
    "product_name": "string",
    "category_id": "string",
    "top_category_id": "string",
    "status": "string",
    "warehouse": "string",
    "quantity": "int",
    "total_price": "decimal(18,2)",
    "delivery_days": "double",
    "anomaly_types": "array<string>",
    "severity": "string",
}


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The loaded tables under ``root`` by name."""
    version = storage.current_version(spark, root)
    if version is None:
        raise ValueError(f"no loaded tables under {root}")
    return {name: spark.read.parquet(f"{version}/{name}") for name in TABLES}


def order_facts(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The facts, and the stored orders left out because their supplier or product is unknown.

    Suppliers, products and categories are joined to the orders by broadcast
    where their size allows, so orders cross no shuffle.
    """
    orders, suppliers, products = tables["orders"], tables["suppliers"], tables["products"]
    active = suppliers.select(F.col("id").alias("supplier_id"), "active", F.col("active").cast("string").alias("active_text"))
    risk = A.supplier_risk(orders, active).select("supplier_id", "active", "ratio")
    names = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    tops = H.category_ancestry(tables["categories"]).select("category_id", F.col("top_id").alias("top_category_id"))
    goods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_id", "price")
    goods = goods.join(sized_broadcast(tops, tables["categories"]), "category_id", "left")
    sources = sized_broadcast(names.join(risk, "supplier_id", "left"), suppliers)
    joined = orders.join(sources, "supplier_id", "left").join(sized_broadcast(goods, products), "product_id", "left")
    known = F.col("supplier_name").isNotNull() & F.col("product_name").isNotNull()
    types = R.anomaly_types(R.rule_columns())
    facts = joined.filter(known).select(
        F.col("id").alias("order_id"),
        month_of("created_at").alias("month"),
        "supplier_id",
        "supplier_name",
        "product_id",
        "product_name",
        "category_id",
        "top_category_id",
        "status",
        F.coalesce("warehouse", F.lit("unassigned")).alias("warehouse"),
        "quantity",
        "total_price",
        (delivery_span_micros() / F.lit(MICROS_PER_DAY)).alias("delivery_days"),
        types.alias("anomaly_types"),
        F.when(F.size(types) > 0, R.severity(types)).alias("severity"),
    )
    return facts, joined.filter(~known).select(*orders.columns)


def build_order_facts(
    spark: SparkSession, data_dir: str, root: str | None = None, force: bool = False, load_ts=DEFAULT_LOAD_TS
) -> DataFrame:
    """Load the feeds under ``root`` unless that was done, and build the facts from the loaded tables once.

    The facts lie beside the tables they come from, a folder for each month.
    Orders of an unknown supplier or product are written to ``quarantine``.
    """
    configure(spark)
    root = root or work_dir(spark, "order-facts")
    load_into(spark, data_dir, root, force, load_ts)
    ledger = BatchLedger(spark, f"{storage.current_version(spark, root)}/facts")
    if not ledger.is_committed(0):
        attempt = ledger.begin(0)
        facts, unknown = order_facts(stored_tables(spark, root))
        # Ranges of (month, id) give each task one or two months, and busy months several tasks.
        facts.repartitionByRange("month", "order_id").write.partitionBy("month").parquet(f"{attempt}/orders")
        unknown.write.parquet(f"{attempt}/quarantine")
        ledger.commit(0, attempt)
    return read_order_facts(spark, root)


def read_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts built last; a filter on ``month`` reads the folders of these months only."""
    ledger = BatchLedger(spark, f"{storage.current_version(spark, root)}/facts")
    schema = ", ".join(f"{name} {kind}" for name, kind in FACT_COLUMNS.items())
    return spark.read.schema(schema).parquet(f"{ledger.committed()[0]}/orders").select(*FACT_COLUMNS)


def category_month_spend(facts: DataFrame, start: str, end: str) -> DataFrame:
    """Per month and top category: ``order_count``, ``revenue`` and ``flagged_orders``, those breaking a rule."""
    rows = facts.filter(F.col("month").between(start, end))
    return rows.groupBy("month", "top_category_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("total_price").alias("revenue"),
        F.count("severity").alias("flagged_orders"),
    )
