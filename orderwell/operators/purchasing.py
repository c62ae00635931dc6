"""Purchasing reviews: orders placed twice, duplicate suppliers, cheaper and missing sources.

``orders`` has one row per order id.  Prices are compared exactly, as fractions
of summed money over summed units, never as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.functions.money import MONEY_SUM, money_sum, zero_money
from orderwell.functions.running import keyed_running
from orderwell.functions.text import name_key

# Orders with these statuses, matched exactly, will not be paid.
UNPAID = ("rejected", "cancelled")
MICROS_PER_HOUR = 3_600_000_000


def repeated_orders(orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders that repeat one for the same goods from the same supplier within ``days``.

    ``order_id``, ``previous_order_id``, ``hours_between`` and the repeat's
    ``total_price``.  Orders match on supplier, product and quantity, and are
    ranked by creation time, then id; the previous order is the match ranked
    just before.  Rejected and cancelled orders take no part.

    The previous match comes from a running value over all matching orders,
    which spreads goods that are ordered very often over many tasks.
    """
    goods = F.struct("supplier_id", "product_id", "quantity")
    live = orders.filter(~F.col("status").isin(*UNPAID)).select(goods.alias("_goods"), "created_at", "id", "total_price")
    run = keyed_running(live, "_goods", ["created_at", "id"], lasts={"_previous": F.struct("id", "created_at")})
    gap = F.unix_micros("created_at") - F.unix_micros("_previous.created_at")
    return run.filter(gap <= days * 24 * MICROS_PER_HOUR).select(
        F.col("id").alias("order_id"),
        F.col("_previous.id").alias("previous_order_id"),
        (gap / F.lit(float(MICROS_PER_HOUR))).alias("hours_between"),
        "total_price",
    )


# ---- duplicate suppliers ------------------------------------------------------------


def surviving_suppliers(suppliers: DataFrame) -> DataFrame:
    """``id`` and ``survivor_id`` of every supplier record.

    Records whose names match but for case, spaces and punctuation are one
    company, and its smallest id survives.  A record without a usable name is a
    company of its own.
    """
    keyed = suppliers.select("id", F.nullif(name_key("name"), F.lit("")).alias("_key"))
    survivors = keyed.filter(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("id").alias("survivor_id"))
    return keyed.join(sized_broadcast(survivors, suppliers), "_key", "left").select(
        "id", F.coalesce("survivor_id", "id").alias("survivor_id")
    )


def merged_orders(orders: DataFrame, survivors: DataFrame) -> DataFrame:
    """The orders with the surviving supplier's id; ids of no supplier record stay."""
    moved = survivors.filter(F.col("id") != F.col("survivor_id")).select(F.col("id").alias("supplier_id"), "survivor_id")
    joined = orders.join(sized_broadcast(moved, survivors), "supplier_id", "left")
    return joined.withColumn("supplier_id", F.coalesce("survivor_id", "supplier_id")).select(*orders.columns)


def company_spend(suppliers: DataFrame, survivors: DataFrame, orders: DataFrame) -> DataFrame:
    """Per company: ``supplier_id`` and ``name`` of the survivor, ``merged_ids``, ``order_count``, ``total_revenue``.

    ``orders`` are those of ``merged_orders``.
    """
    others = F.array_sort(F.collect_list(F.when(F.col("id") != F.col("survivor_id"), F.col("id"))))
    companies = survivors.groupBy(F.col("survivor_id").alias("id")).agg(others.alias("merged_ids"))
    spend = orders.groupBy(F.col("supplier_id").alias("id")).agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("total_price").alias("total_revenue")
    )
    return suppliers.select("id", "name").join(companies, "id").join(spend, "id", "left").select(
        F.col("id").alias("supplier_id"),
        "name",
        "merged_ids",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_revenue", zero_money()).alias("total_revenue"),
    )


# ---- prices of several sources --------------------------------------------------------

_WHOLE = "decimal(38,0)"
# Decimal digits by which prices are told apart, in two steps; enough to order
# any two prices exactly while units stay below 10**12.
_DIGITS = 10**12


def _exact_price(spend: Column, units: Column) -> Column:
    """A sortable form of ``spend / units``: cents, then two runs of twelve further digits."""
    cents, whole_units = (spend * 100).cast(_WHOLE), units.cast(_WHOLE)
    first = (cents % whole_units).cast(_WHOLE) * F.lit(_DIGITS)
    second = (first % whole_units).cast(_WHOLE) * F.lit(_DIGITS)

    def whole(part: Column) -> Column:
        return F.call_function("div", part, whole_units)

    return F.struct(whole(cents).alias("cents"), whole(first).alias("next"), whole(second).alias("last"))


def source_prices(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per product and supplier: ``units``, ``spend``, ``price`` (sortable, exact) and whether it is ``active``.

    Only orders of at least one unit count.  ``suppliers`` has ``supplier_id``
    and ``active``; a supplier it lacks is not active.
    """
    per = (
        orders.filter(F.col("quantity") > 0)
        .groupBy("product_id", "supplier_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM).alias("spend"),
        )
    )
    known = sized_broadcast(suppliers.select("supplier_id", "active"), suppliers)
    return per.join(known, "supplier_id", "left").select(
        "product_id",
        "supplier_id",
        "units",
        "spend",
        _exact_price(F.col("spend"), F.col("units")).alias("price"),
        F.coalesce("active", F.lit(False)).alias("active"),
    )


def supplier_switch_savings(sources: DataFrame) -> DataFrame:
    """For products of several suppliers, what was paid and what the cheapest active one would have charged.

    ``sources`` comes from ``source_prices``.  Columns: product_id,
    supplier_count, units, spend, best_supplier_id, best_price, cost_at_best.
    """
    offer = F.struct("price", "supplier_id", "spend", "units")
    per = sources.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("supplier_count"),
        F.sum("units").alias("units"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.min(F.when(F.col("active"), offer)).alias("best"),
    )
    best_units = F.col("best.units").cast("double")
    return per.filter((F.col("supplier_count") > 1) & F.col("best").isNotNull()).select(
        "product_id",
        "supplier_count",
        "units",
        "spend",
        F.col("best.supplier_id").alias("best_supplier_id"),
        (F.col("best.spend").cast("double") / best_units).alias("best_price"),
        (F.col("best.spend").cast("double") * F.col("units") / best_units).alias("cost_at_best"),
    )


def supplier_dropout_impact(sources: DataFrame) -> DataFrame:
    """Per active supplier, its purchases without another active source, and what the others would cost elsewhere.

    ``sources`` comes from ``source_prices``.  Columns: supplier_id,
    product_count, spend, sole_products, sole_spend, replacement_cost.
    """
    active = sources.filter("active").select("product_id", "supplier_id", "units", "spend", "price")
    offer = F.struct("price", "supplier_id", (F.col("spend").cast("double") / F.col("units")).alias("value"))
    cheapest = active.groupBy("product_id").agg(F.min(offer).alias("first"))
    rows = active.join(cheapest, "product_id")
    # For the cheapest supplier of a product the next one counts.
    second = rows.filter("supplier_id != first.supplier_id").groupBy("product_id").agg(F.min(offer).alias("second"))
    own = F.col("supplier_id") == F.col("first.supplier_id")
    other = F.when(own, F.col("second.value")).otherwise(F.col("first.value"))
    rows = rows.join(second, "product_id", "left").withColumn("_other", other)
    sole = F.col("_other").isNull()
    return rows.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.count_if(sole).alias("sole_products"),
        F.coalesce(F.sum(F.when(sole, F.col("spend"))).cast(MONEY_SUM), zero_money()).alias("sole_spend"),
        F.coalesce(F.sum(F.col("units") * F.col("_other")), F.lit(0.0)).alias("replacement_cost"),
    )
