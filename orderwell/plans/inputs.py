"""Feed loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwell.session import configure
from orderwell.sources import feeds


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A feed of ``data_dir`` by name, with the session configured for the jobs."""
    configure(spark)
    return feeds.read_feed(spark, data_dir, name)


def orders(spark: SparkSession, data_dir: str, columns=feeds.ORDER_COLUMNS) -> DataFrame:
    """One row per order id with the given columns."""
    return feeds.orders_once(feed(spark, data_dir, "purchase_orders"), columns)


def suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier ids, names and active flags from the supplier feed."""
    return feeds.supplier_flags(feed(spark, data_dir, "supplier_records"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids, names and prices (missing as 0) from the catalogue."""
    return feeds.product_prices(feed(spark, data_dir, "catalog_products"))
