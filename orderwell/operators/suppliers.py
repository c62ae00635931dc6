"""Supplier scorecards and supplier-level reports.

All per-supplier figures are aggregates over orders keyed by supplier and
then joined to the supplier table, never windows over a supplier: one
supplier may hold a large share of the orders, and a partial aggregate
collapses it map-side.  The scorecard aggregates once by (supplier, month)
and rolls that up, so a single shuffle feeds every metric and the trend.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.functions.money import money_lit, money_sum, safe_ratio
from orderwell.functions.months import created_in_months, month_labels, month_of
from orderwell.functions.text import name_key
from orderwell.functions.top import first_rows

MICROS_PER_DAY = 86_400_000_000.0


def delivery_span_micros() -> Column:
    """updated_at - created_at in microseconds, for delivered orders only (else null)."""
    span = F.unix_micros("updated_at") - F.unix_micros("created_at")
    return F.when(F.col("status") == "delivered", span)


def within_band(band) -> Column:
    """(1 - band) x price <= unit_price <= (1 + band) x price, exact decimals."""
    b = Decimal(str(band))
    lo = money_lit(Decimal(1) - b) * F.col("price")
    hi = money_lit(Decimal(1) + b) * F.col("price")
    return (F.col("unit_price") >= lo) & (F.col("unit_price") <= hi)


def _with_prices(orders: DataFrame, products: DataFrame) -> DataFrame:
    prices = sized_broadcast(
        products.select("product_id", "price", F.lit(True).alias("_known")), products
    )
    return orders.join(prices, "product_id", "left")


def supplier_month_facts(orders: DataFrame, products: DataFrame | None = None, band=0.2) -> DataFrame:
    """Sums and counts per (supplier_id, month): the one shuffle behind the scorecard."""
    src = _with_prices(orders, products) if products is not None else orders
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count(delivery_span_micros()).alias("n_delivered"),
        F.sum(delivery_span_micros().cast("decimal(38,0)")).alias("span_micros"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
        F.sum("total_price").alias("revenue"),
    ]
    if products is not None:
        aggs += [
            F.count_if(F.col("_known")).alias("n_priced"),
            F.count_if(F.col("_known") & within_band(band)).alias("n_consistent"),
        ]
    return src.groupBy("supplier_id", month_of("created_at").alias("month")).agg(*aggs)


def _rollup(facts: DataFrame, months: list[str], with_prices: bool) -> DataFrame:
    in_range = F.col("month").isin(months) if months else F.lit(False)
    aggs = [
        F.sum("n").alias("n"),
        F.sum("n_delivered").alias("n_delivered"),
        F.sum("span_micros").alias("span_micros"),
        F.sum("n_rejected").alias("n_rejected"),
        F.sum("revenue").alias("revenue"),
        F.map_from_entries(
            F.collect_list(F.when(in_range, F.struct("month", F.col("n").alias("order_count"))))
        ).alias("month_counts"),
    ]
    if with_prices:
        aggs += [F.sum("n_priced").alias("n_priced"), F.sum("n_consistent").alias("n_consistent")]
    return facts.groupBy("supplier_id").agg(*aggs)


def supplier_performance(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    start: str = "2023-01",
    end: str = "2024-12",
    band=0.2,
) -> DataFrame:
    """The scorecard: one row per supplier, also without orders.

    ``total_orders``, ``avg_delivery_days``, ``rejection_rate``,
    ``avg_order_value``, ``price_consistency`` and ``monthly_trend``, an
    array of (month, order_count) over the range with zeros.  The per-month
    map collected per supplier holds at most one entry per month of the
    range, whatever the number of orders.
    """
    months = month_labels(start, end)
    per = _rollup(supplier_month_facts(orders, products, band), months, True)
    ids = suppliers.select("supplier_id")
    joined = ids.join(sized_broadcast(per, suppliers), "supplier_id", "left")
    month_array = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")
    trend = F.transform(
        month_array,
        lambda m: F.struct(
            m.alias("month"),
            F.coalesce(F.element_at(F.col("month_counts"), m), F.lit(0).cast("bigint")).alias("order_count"),
        ),
    )
    if not months:
        trend = F.array().cast("array<struct<month:string,order_count:bigint>>")
    return joined.select(
        "supplier_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_orders"),
        (safe_ratio(F.col("span_micros"), F.col("n_delivered")) / F.lit(MICROS_PER_DAY)).alias("avg_delivery_days"),
        safe_ratio(F.col("n_rejected"), F.col("n")).alias("rejection_rate"),
        safe_ratio(F.col("revenue"), F.col("n")).alias("avg_order_value"),
        safe_ratio(F.col("n_consistent"), F.col("n_priced")).alias("price_consistency"),
        trend.alias("monthly_trend"),
    )


def _per_supplier(orders: DataFrame, suppliers: DataFrame, aggs: list[Column]) -> DataFrame:
    per = orders.groupBy("supplier_id").agg(*aggs)
    return suppliers.select("supplier_id").join(sized_broadcast(per, suppliers), "supplier_id", "left")


def supplier_delivery_days(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``supplier_id``, ``avg_delivery_days`` (fractional, 0 without delivered orders)."""
    j = _per_supplier(
        orders,
        suppliers,
        [
            F.count(delivery_span_micros()).alias("n"),
            F.sum(delivery_span_micros().cast("decimal(38,0)")).alias("micros"),
        ],
    )
    return j.select(
        "supplier_id", (safe_ratio(F.col("micros"), F.col("n")) / F.lit(MICROS_PER_DAY)).alias("avg_delivery_days")
    )


def supplier_rejection_rate(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``supplier_id``, ``rejection_rate`` (0 without orders)."""
    j = _per_supplier(
        orders,
        suppliers,
        [F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "rejected").alias("r")],
    )
    return j.select("supplier_id", safe_ratio(F.col("r"), F.col("n")).alias("rejection_rate"))


def supplier_avg_order_value(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``supplier_id``, ``avg_order_value`` (0 without orders)."""
    j = _per_supplier(
        orders, suppliers, [F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("rev")]
    )
    return j.select("supplier_id", safe_ratio(F.col("rev"), F.col("n")).alias("avg_order_value"))


def supplier_price_consistency(
    orders: DataFrame, products: DataFrame, suppliers: DataFrame, band=0.2
) -> DataFrame:
    """``supplier_id``, ``price_consistency`` among orders of known products (0 without)."""
    priced = orders.join(
        sized_broadcast(products.select("product_id", "price"), products), "product_id", "inner"
    )
    j = _per_supplier(
        priced,
        suppliers,
        [F.count(F.lit(1)).alias("n"), F.count_if(within_band(band)).alias("ok")],
    )
    return j.select("supplier_id", safe_ratio(F.col("ok"), F.col("n")).alias("price_consistency"))


def supplier_monthly_trend(
    orders: DataFrame, suppliers: DataFrame, start: str = "2023-01", end: str = "2024-12"
) -> DataFrame:
    """``supplier_id``, ``month``, ``order_count`` for every supplier and month of the range.

    Months are generated per supplier from the fixed range (no join with a
    spine), then the (supplier, month) counts are joined on both keys.
    """
    months = month_labels(start, end)
    counts = (
        orders.filter(created_in_months(start, end))
        .select("supplier_id", month_of("created_at").alias("month"))
        .filter(F.col("month").isin(months) if months else F.lit(False))
        .groupBy("supplier_id", "month")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    grid = suppliers.select(
        "supplier_id",
        F.explode(F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")).alias("month"),
    )
    return grid.join(counts, ["supplier_id", "month"], "left").select(
        "supplier_id", "month", F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count")
    )


def supplier_summary(typed_suppliers: DataFrame, orders: DataFrame, ids=None) -> DataFrame:
    """Each typed supplier with ``order_count`` and ``total_revenue`` (zeros without orders)."""
    sup = typed_suppliers
    if ids is not None:
        sup = sup.filter(F.col("id").isin(list(ids)))
        orders = orders.filter(F.col("supplier_id").isin(list(ids)))
    per = orders.groupBy(F.col("supplier_id").alias("id")).agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("total_price").alias("total_revenue")
    )
    return sup.join(sized_broadcast(per, typed_suppliers), "id", "left").select(
        *typed_suppliers.columns,
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce("total_revenue", F.lit(Decimal("0.00")).cast("decimal(28,2)")).alias("total_revenue"),
    )


def delivery_days_quantiles(orders: DataFrame, suppliers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``supplier_id``, ``n_delivered``, approximate ``p50_days`` and ``p90_days``.

    ``percentile_approx`` keeps a bounded sketch per supplier (its size set
    by ``accuracy``, rank error about 1/accuracy), merged map-side, so a
    supplier with most of the deliveries costs no more memory than any other.
    """
    spans = orders.select(
        "supplier_id", (delivery_span_micros() / F.lit(MICROS_PER_DAY)).alias("days")
    ).filter(F.col("days").isNotNull())
    per = spans.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"),
    )
    known = sized_broadcast(suppliers.select("supplier_id"), suppliers)
    return per.join(known, "supplier_id", "inner").select(
        "supplier_id", "n_delivered", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days")
    )


def similar_supplier_names(raw_suppliers: DataFrame) -> DataFrame:
    """Suppliers whose names match once case, spaces and punctuation are removed.

    ``supplier_id``, ``name``, ``name_key``, ``group_size``.  Group sizes are
    an aggregate joined back by key, so a very common key is counted
    map-side rather than gathered in one task.
    """
    keyed = raw_suppliers.select(
        F.col("id").alias("supplier_id"), "name", name_key("name").alias("name_key")
    ).filter(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    sizes = (
        keyed.groupBy("name_key")
        .agg(F.count_distinct("supplier_id").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    sizes = sized_broadcast(sizes, raw_suppliers)
    return keyed.join(sizes, "name_key", "inner").select("supplier_id", "name", "name_key", "group_size")


def supplier_recent_orders(rows: DataFrame, k: int = 50) -> DataFrame:
    """For every supplier, its k newest listing rows with their ``rank`` (1 is newest).

    No task ranks all orders of a supplier that has most of them.
    """
    ranked = first_rows(rows, "supplier_id", [F.desc("created_at"), F.asc("id")], k, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *rows.columns)
