"""Anomaly detection: which orders look wrong, why, and how badly.

An order is *checked* when both its supplier and its product are known.
Seven rules apply (see ``orderwell.functions.rules``); the last one,
``risky_supplier``, marks every order of a supplier more than half of whose
orders (with a known supplier) break an integrity rule.

The supplier ratio is an aggregate joined back, never a window over the
supplier: one supplier can hold a large share of all orders, and a partial
aggregate collapses it before the shuffle.  Everything joined onto the
orders is supplier- or product-sized and broadcast only when its row count
fits the session limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions import rules as R
from orderwell.functions.joins import sized_broadcast
from orderwell.functions.money import MONEY_SUM, expected_total, safe_ratio
from orderwell.functions.top import first_rows
from orderwell.sources.feeds import orders_once

ORDER_RULE_COLUMNS = (
    "id",
    "supplier_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_price",
    "created_at",
    "updated_at",
)


def supplier_risk(orders: DataFrame, suppliers: DataFrame, tolerance="0.01") -> DataFrame:
    """Per supplier with at least one order: ``supplier_id``, ``active``, ``orders``, ``ratio``.

    ``ratio`` is the share of the supplier's orders that break any integrity
    rule: a price mismatch, a negative quantity, a timestamp anomaly, or an
    inactive supplier (which makes it 1.0).  ``orders`` may hold redelivered
    copies; each order id counts once.  Only three narrow columns are
    de-duplicated and shuffled, and the per-supplier count is a partial
    aggregate, so a supplier holding most orders costs one row per task.
    ``suppliers`` has ``supplier_id``, ``active`` and ``active_text``.
    """
    per = (
        orders.select("supplier_id", "id", R.integrity_breach(tolerance).alias("bad"))
        .distinct()
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("bad").alias("bad_orders"))
    )
    dims = sized_broadcast(suppliers.select("supplier_id", "active", "active_text"), suppliers)
    return per.join(dims, "supplier_id", "inner").select(
        "supplier_id",
        "active",
        "active_text",
        "orders",
        F.when(~F.col("active"), F.lit(1.0))
        .otherwise(safe_ratio(F.col("bad_orders"), F.col("orders")))
        .alias("ratio"),
    )


def supplier_bad_ratio(orders: DataFrame, suppliers: DataFrame, tolerance="0.01") -> DataFrame:
    """``supplier_id``, ``ratio`` for each known supplier with orders."""
    return supplier_risk(orders, suppliers, tolerance).select("supplier_id", "ratio")


def checked_orders(
    orders: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    tolerance="0.01",
    multiple=3,
    start_hour: int = 22,
    end_hour: int = 6,
    threshold: float = 0.5,
    ratios: bool = True,
) -> DataFrame:
    """Orders with a known supplier and product, one boolean column per rule.

    ``orders`` may hold redelivered copies (same id, same values); each order
    appears once in the result.  ``products`` has ``product_id`` and ``price``
    (missing price as 0).  Without ``ratios`` the rule on risky suppliers is
    left out, which needs a pass of its own over all orders.
    """
    known = supplier_risk(orders, suppliers, tolerance) if ratios else suppliers.select("supplier_id", "active", "active_text")
    risk = sized_broadcast(known, suppliers)
    prices = sized_broadcast(products.select("product_id", "price"), products)
    once = orders_once(orders, ORDER_RULE_COLUMNS)
    joined = once.join(risk, "supplier_id", "inner").join(prices, "product_id", "inner")
    flags = R.rule_columns(tolerance, multiple, start_hour, end_hour, threshold)
    if not ratios:
        del flags["risky_supplier"]
    return joined.select("*", *[cond.alias(name) for name, cond in flags.items()])


def detect_anomalies(checked: DataFrame) -> DataFrame:
    """``order_id``, ``anomaly_types`` (rule order), ``severity`` for orders breaking a rule."""
    types = R.anomaly_types({name: F.col(name) for name in R.RULES})
    return (
        checked.select(F.col("id").alias("order_id"), types.alias("anomaly_types"))
        .filter(F.size("anomaly_types") > 0)
        .select("order_id", "anomaly_types", R.severity(F.col("anomaly_types")).alias("severity"))
    )


def price_mismatch_orders(checked: DataFrame) -> DataFrame:
    """``order_id``, ``expected_total``, ``total_price``, ``difference`` of price mismatches."""
    expected = expected_total().cast(MONEY_SUM)
    return checked.filter(F.col("price_mismatch")).select(
        F.col("id").alias("order_id"),
        expected.alias("expected_total"),
        "total_price",
        (F.col("total_price") - expected).cast(MONEY_SUM).alias("difference"),
    )


def inactive_supplier_orders(checked: DataFrame) -> DataFrame:
    """``order_id``, ``supplier_id``, ``active_text`` of orders of inactive suppliers."""
    return checked.filter(F.col("inactive_supplier")).select(
        F.col("id").alias("order_id"), "supplier_id", "active_text"
    )


def negative_quantity_orders(checked: DataFrame) -> DataFrame:
    """``order_id``, ``quantity`` of returns."""
    return checked.filter(F.col("negative_quantity")).select(F.col("id").alias("order_id"), "quantity")


def timestamp_anomaly_orders(checked: DataFrame) -> DataFrame:
    """``order_id``, ``created_at``, ``updated_at`` of orders updated before creation."""
    return checked.filter(F.col("timestamp_anomaly")).select(
        F.col("id").alias("order_id"), "created_at", "updated_at"
    )


def price_spike_orders(checked: DataFrame) -> DataFrame:
    """``order_id``, ``unit_price``, ``catalogue_price`` of price spikes."""
    return checked.filter(F.col("price_spike")).select(
        F.col("id").alias("order_id"), "unit_price", F.col("price").alias("catalogue_price")
    )


def after_hours_orders(checked: DataFrame) -> DataFrame:
    """``order_id``, ``created_at`` of orders created after hours."""
    return checked.filter(F.col("after_hours")).select(F.col("id").alias("order_id"), "created_at")


def risky_supplier_orders(checked: DataFrame) -> DataFrame:
    """``order_id``, ``supplier_id``, ``ratio`` of orders of risky suppliers."""
    return checked.filter(F.col("risky_supplier")).select(
        F.col("id").alias("order_id"), "supplier_id", "ratio"
    )


def anomaly_severity_counts(anomalies: DataFrame) -> DataFrame:
    """``severity``, ``order_count`` for high, medium and low, zeros included."""
    spark = anomalies.sparkSession
    grades = spark.createDataFrame([(s, i) for i, s in enumerate(R.SEVERITIES)], "severity string, ord int")
    counts = anomalies.groupBy("severity").agg(F.count(F.lit(1)).alias("order_count"))
    # One count per grade, at most three rows.
    return (
        grades.join(F.broadcast(counts), "severity", "left")
        .select("severity", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
    )


def anomaly_summary(anomalies: DataFrame, k: int = 10) -> DataFrame:
    """Per rule: ``rule``, ``order_count`` and ``sample_ids``, the k smallest order ids.

    No task ranks all orders of a rule that most of them break.
    """
    spark = anomalies.sparkSession
    hits = anomalies.select(F.explode("anomaly_types").alias("rule"), "order_id")
    counts = hits.groupBy("rule").agg(F.count(F.lit(1)).alias("order_count"))
    ranked = first_rows(hits, "rule", [F.asc("order_id")], k, "rn", spread="order_id")
    samples = ranked.groupBy("rule").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rn", "order_id"))), lambda s: s["order_id"]
        ).alias("sample_ids")
    )
    names = spark.createDataFrame([(r, i) for i, r in enumerate(R.RULES)], "rule string, ord int")
    # One count and one sample per rule, at most seven rows each.
    return (
        names.join(F.broadcast(counts), "rule", "left")
        .join(F.broadcast(samples), "rule", "left")
        .select(
            "rule",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce("sample_ids", F.array().cast("array<string>")).alias("sample_ids"),
        )
    )


def supplier_anomaly_profile(checked: DataFrame) -> DataFrame:
    """Per supplier with checked orders: how many break each rule."""
    any_rule = None
    for name in R.RULES:
        any_rule = F.col(name) if any_rule is None else (any_rule | F.col(name))
    return checked.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("checked_orders"),
        F.count_if(any_rule).alias("anomalous_orders"),
        *[F.count_if(F.col(name)).alias(name) for name in R.RULES],
    )


def anomaly_json(anomalies: DataFrame) -> DataFrame:
    """``order_id``, ``json``: one compact JSON object per anomalous order."""
    return anomalies.select(
        "order_id",
        F.to_json(
            F.struct("order_id", "anomaly_types", "severity"), {"ignoreNullFields": "false"}
        ).alias("json"),
    )


def category_anomaly_rollup(checked: DataFrame, product_categories: DataFrame, closure: DataFrame) -> DataFrame:
    """Per category: checked and anomalous orders at or below it, by severity.

    ``product_categories`` has ``product_id`` and ``category_id`` as
    delivered; ``closure`` has ``ancestor_id`` and ``category_id``.  Orders
    are counted by their product's category first (a partial aggregate), so
    only category-sized rows meet the closure.  Each order counts once per
    category above it.
    """
    types = R.anomaly_types({name: F.col(name) for name in R.RULES})
    graded = checked.select("product_id", types.alias("t")).select(
        "product_id",
        F.when(F.size("t") > 0, R.severity(F.col("t"))).alias("severity"),
    )
    cats = sized_broadcast(product_categories.select("product_id", "category_id"), product_categories)
    direct = (
        graded.join(cats, "product_id", "inner")
        .filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("checked"),
            F.count("severity").alias("anomalous"),
            *[F.count_if(F.col("severity") == s).alias(s) for s in R.SEVERITIES],
        )
    )
    # At most one row per product category, bounded by the product count.
    direct = sized_broadcast(direct, product_categories)
    rolled = closure.join(direct, "category_id", "left").groupBy("ancestor_id").agg(
        F.coalesce(F.sum("checked"), F.lit(0)).cast("bigint").alias("checked_orders"),
        F.coalesce(F.sum("anomalous"), F.lit(0)).cast("bigint").alias("anomalous_orders"),
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(f"{s}_orders") for s in R.SEVERITIES],
    )
    return rolled.withColumnRenamed("ancestor_id", "category_id")
