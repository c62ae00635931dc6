"""The raw feeds as delivered, and the light views the analytics read.

Feeds are Parquet tables in one folder, one file or folder per feed:

* ``purchase_orders``: the order fact table; a redelivered order repeats
  its id with identical values, so analytics count each id once.
* ``supplier_records``: supplier master data, every field as text.
* ``catalog_products``: the product catalogue.
* ``product_categories`` and ``category_updates``: the category tree and
  changes to it, with a ``row_no`` giving file order.
* ``order_patches``, ``bulk_requests``: commands; ``event_subscriptions``.

Column selection happens before de-duplication so that only the columns a
job needs are read from Parquet and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.text import is_true_text

FEEDS = (
    "purchase_orders",
    "supplier_records",
    "catalog_products",
    "product_categories",
    "category_updates",
    "order_patches",
    "bulk_requests",
    "event_subscriptions",
)

ORDER_COLUMNS = (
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
    "warehouse",
    "notes",
)


# Column types of each feed as delivered.  Reading with a declared schema
# skips inferring it from file footers on every read.
FEED_SCHEMAS = {
    "purchase_orders": (
        "id string, supplier_id string, product_id string, quantity int, unit_price decimal(18,2), "
        "total_price decimal(18,2), status string, priority string, created_at timestamp, "
        "updated_at timestamp, warehouse string, notes string"
    ),
    "supplier_records": (
        "id string, name string, email string, rating string, country string, active string, created_at string"
    ),
    "catalog_products": "id string, name string, category_id string, sku string, price decimal(18,2)",
    "product_categories": "id string, name string, parent_id string, row_no bigint",
    "category_updates": "id string, name string, parent_id string, row_no bigint",
    "order_patches": (
        "seq bigint, ts timestamp, order_id string, status string, notes string, expected_version int"
    ),
    "bulk_requests": "job_id string, seq bigint, ts timestamp, body string",
    "event_subscriptions": "subscriber_id string, supplier_id string",
}


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in FEED_SCHEMAS:
        reader = reader.schema(FEED_SCHEMAS[name])
    return reader.parquet(feed_path(data_dir, name))


def orders_once(raw_orders: DataFrame, columns=ORDER_COLUMNS) -> DataFrame:
    """One row per order id, with the requested columns.

    A redelivered order repeats its id with identical values, so distinct
    rows are distinct orders.  ``distinct`` is a hash aggregate with
    map-side combining: a heavily redelivered order collapses before the
    shuffle, and only the selected columns are read and shuffled.
    """
    cols = list(dict.fromkeys(["id", *columns]))
    return raw_orders.select(*cols).distinct()


def supplier_flags(raw_suppliers: DataFrame) -> DataFrame:
    """``supplier_id``, ``supplier_name``, boolean ``active`` and the raw ``active_text``."""
    return raw_suppliers.select(
        F.col("id").alias("supplier_id"),
        F.col("name").alias("supplier_name"),
        is_true_text("active").alias("active"),
        F.col("active").alias("active_text"),
    )


def product_prices(raw_products: DataFrame) -> DataFrame:
    """``product_id``, ``product_name`` and ``price`` (a missing price counts as 0)."""
    return raw_products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.coalesce(F.col("price"), F.lit(0).cast("decimal(18,2)")).alias("price"),
    )
