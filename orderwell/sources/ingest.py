"""Typing and repairing the raw feeds into the stored tables.

* orders: one row per trimmed id; redelivered copies collapse, two
  differing rows with one id fail the job; warehouse trimmed, blank as null;
  ``version`` 0 and ``flagged`` false added.
* suppliers: lenient parsing of text fields (rating, active flag, creation
  time) with defaults for bad values.
* products: missing name and price defaulted, empty optional text as null.
* categories: the latest delivered row per id wins; parents trimmed.

Failures are raised inside the plan (``raise_error``), so a bad feed fails
the job that reads it and nothing is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.text import blank_to_null, empty_to_null, is_true_text, strip_ws

# Timestamp stamped on supplier rows whose creation time cannot be read,
# when the caller gives no load time.  Fixed so that reloads are reproducible.
DEFAULT_LOAD_TS = "2025-01-01 00:00:00"

_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(str(value)))


def _one_row_per_id(df: DataFrame, what: str, copies_allowed: bool) -> DataFrame:
    """Collapse rows by ``id``; fail the job when an id has rows that may not share it.

    With ``copies_allowed`` identical rows collapse and only differing rows
    fail; otherwise any second row fails.  Copies collapse map-side, so a
    heavily repeated id shrinks before the shuffle.  The check counts ids on
    what that shuffle wrote, so the feed is read once.
    """
    once = df.distinct() if copies_allowed else df
    clash = once.groupBy("id").count().filter("count > 1").agg(F.min("id").alias("id"))
    clashing = clash.select("id").scalar()
    message = F.concat(F.lit(f"{what}: conflicting rows for id "), clashing)
    return once.filter(F.when(clashing.isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def _trimmed_ids(raw: DataFrame) -> DataFrame:
    return raw.withColumn("id", strip_ws("id")).filter(F.col("id").isNotNull() & (F.col("id") != ""))


def typed_order_rows(raw: DataFrame) -> DataFrame:
    """The rows of the order feed with their stored types and values, copies included."""
    return _trimmed_ids(raw).select(
        "id",
        "supplier_id",
        "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        F.col("total_price").cast("decimal(18,2)").alias("total_price"),
        "status",
        "priority",
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
        blank_to_null("warehouse").alias("warehouse"),
        "notes",
        F.lit(0).alias("version"),
        F.lit(False).alias("flagged"),
    )


def ingest_orders(raw: DataFrame) -> DataFrame:
    """The typed orders table from the order feed."""
    return _one_row_per_id(typed_order_rows(raw), "orders", copies_allowed=True)


def with_other_columns_hashed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id``, some ``columns`` and a hash of the others, from the rows of ``typed_order_rows``.

    The hash still tells copies from conflicting rows, without shuffling what
    a job does not read.
    """
    others = [F.col(c) for c in rows.columns if c not in ("id", "version", "flagged", *columns)]
    # Hashing passes over nulls, so where they are is hashed too.
    return rows.select("id", *columns, F.xxhash64(*others, *[c.isNull() for c in others]).alias("_others"))


def orders_from_hashed(rows: DataFrame) -> DataFrame:
    """The typed orders with the columns that ``with_other_columns_hashed`` kept."""
    once = _one_row_per_id(rows, "orders", copies_allowed=True).drop("_others")
    return once.select("*", F.lit(0).alias("version"), F.lit(False).alias("flagged"))


def parse_rating(c: Column | str) -> Column:
    """Plain decimal text (optional sign, digits, optional fraction) as decimal(9,4), else null."""
    text = strip_ws(c)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("decimal(9,4)"))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 date and time ('T' or space, optional fraction and zone, UTC default), else null."""
    text = strip_ws(c)
    return F.when(text.rlike(_ISO_DATETIME), text.try_cast("timestamp"))


def ingest_suppliers(raw: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """The typed suppliers table; ``load_ts`` stands in for unreadable creation times."""
    typed = _trimmed_ids(raw).select(
        "id",
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        "email",
        parse_rating("rating").alias("rating"),
        "country",
        is_true_text("active").alias("active"),
        F.coalesce(parse_instant("created_at"), _ts(load_ts)).alias("created_at"),
    )
    return _one_row_per_id(typed, "suppliers", copies_allowed=False)


def ingest_products(raw: DataFrame) -> DataFrame:
    """The typed products table."""
    typed = _trimmed_ids(raw).select(
        "id",
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        empty_to_null("category_id").alias("category_id"),
        empty_to_null("sku").alias("sku"),
        F.coalesce(F.col("price"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("price"),
    )
    return _one_row_per_id(typed, "products", copies_allowed=False)


def ingest_categories(raw: DataFrame) -> DataFrame:
    """``id``, ``name``, ``parent_id``: the row with the largest ``row_no`` per trimmed id."""
    latest = (
        _trimmed_ids(raw)
        .groupBy("id")
        .agg(F.max_by(F.struct("name", "parent_id"), F.col("row_no")).alias("_row"))
    )
    return latest.select("id", F.col("_row.name").alias("name"), blank_to_null("_row.parent_id").alias("parent_id"))
