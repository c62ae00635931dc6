"""Spend statistics over orders: totals, by status, by month, by warehouse, dashboard.

Revenue is the stored ``total_price`` summed over every status, returns and
cancelled orders included.  Sums are exact decimals; averages divide an
exact sum once, as a double.  Inputs hold one row per order (see
``orderwell.sources.feeds.orders_once``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.functions.money import MONEY_SUM, money_sum, safe_ratio, zero_money
from orderwell.functions.months import created_in_months, month_labels, month_of
from orderwell.functions.text import blank_to_null
from orderwell.session import checkpoint_root

UNASSIGNED = "unassigned"


def warehouse_group(c: Column | str = "warehouse") -> Column:
    """The trimmed warehouse, with null, empty or blank as 'unassigned'."""
    return F.coalesce(blank_to_null(c), F.lit(UNASSIGNED))


def month_range_filter(month: Column, start: str, end: str) -> Column:
    """A 'YYYY-MM' label within start..end."""
    return (month >= F.lit(start)) & (month <= F.lit(end))


def month_spine(df_like: DataFrame, start: str, end: str) -> DataFrame:
    """One row per month label of the range; its size depends only on the range."""
    labels = month_labels(start, end)
    return df_like.sparkSession.createDataFrame([(m,) for m in labels], "month string")


def order_totals(orders: DataFrame) -> DataFrame:
    """One row: ``total_orders``, ``total_revenue``, ``avg_order_value`` (zeros when empty)."""
    agg = orders.agg(F.count(F.lit(1)).alias("n"), money_sum("total_price").alias("rev"))
    return agg.select(
        F.col("n").alias("total_orders"),
        F.col("rev").alias("total_revenue"),
        safe_ratio(F.col("rev"), F.col("n")).alias("avg_order_value"),
    )


def stats_by_status(orders: DataFrame) -> DataFrame:
    """``status``, ``count``, ``total_value`` per stored status (case-sensitive)."""
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"), money_sum("total_price").alias("total_value")
    )


def stats_by_month(orders: DataFrame, start: str = "2023-01", end: str = "2024-12") -> DataFrame:
    """``month``, ``order_count``, ``revenue`` for every month of the range, zeros included."""
    per = (
        orders.filter(created_in_months(start, end))
        .select(month_of("created_at").alias("month"), "total_price")
        .filter(month_range_filter(F.col("month"), start, end))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("order_count"), money_sum("total_price").alias("revenue"))
    )
    # One row per month of the requested range, whatever the data size.
    spine = F.broadcast(month_spine(orders, start, end))
    return spine.join(per, "month", "left").select(
        "month",
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce("revenue", zero_money()).alias("revenue"),
    )


def stats_by_warehouse(orders: DataFrame) -> DataFrame:
    """``warehouse``, ``count``, ``total_value`` per trimmed warehouse, blanks as 'unassigned'."""
    return orders.groupBy(warehouse_group().alias("warehouse")).agg(
        F.count(F.lit(1)).alias("count"), money_sum("total_price").alias("total_value")
    )


def supplier_revenue(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``supplier_id``, ``supplier_name``, ``order_count``, ``total_revenue`` for known suppliers with orders.

    Aggregates before joining, so the join is supplier-sized.
    """
    per = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("total_price").alias("total_revenue")
    )
    names = sized_broadcast(suppliers.select("supplier_id", "supplier_name"), suppliers)
    return per.join(names, "supplier_id", "inner")


def top_suppliers(orders: DataFrame, suppliers: DataFrame, k: int = 10) -> DataFrame:
    """``rank``, ``supplier_id``, ``supplier_name``, ``total_revenue``: the k highest-revenue suppliers.

    Grouped by id, so suppliers with near-identical names stay apart.  The
    top-k is taken per partition and merged once.
    """
    top = (
        supplier_revenue(orders, suppliers)
        .orderBy(F.desc("total_revenue"), F.asc("supplier_id"))
        .limit(k)
    )
    return ranked_small(top, [F.desc("total_revenue"), F.asc("supplier_id")], "rank").select(
        F.col("rank").cast("int").alias("rank"),
        "supplier_id",
        F.coalesce("supplier_name", F.lit("")).alias("supplier_name"),
        "total_revenue",
    )


def ranked_small(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number the rows of an already limited result (at most a page) from 1."""
    from pyspark.sql import Window

    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def dashboard_stats(
    orders: DataFrame,
    suppliers: DataFrame,
    start: str = "2023-01",
    end: str = "2024-12",
    k: int = 10,
) -> DataFrame:
    """All dashboard figures as rows of (section, item, label, order_count, total_value, avg_order_value).

    One scan and one aggregation: grouping sets over status, month, supplier
    and warehouse, each set tagged by ``grouping_id``.  The total row is a
    global aggregate over the status rows, so it exists even with no orders.
    Runs the aggregation when called (it is checkpointed under
    ``spark.checkpoint.dir``).
    """
    checkpoint_root(orders.sparkSession)
    keyed = orders.select(
        "status",
        month_of("created_at").alias("month"),
        "supplier_id",
        warehouse_group().alias("warehouse"),
        "total_price",
    )
    sets = keyed.groupingSets(
        [["status"], ["month"], ["supplier_id"], ["warehouse"]],
        "status",
        "month",
        "supplier_id",
        "warehouse",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("order_count"),
        money_sum("total_price").alias("total_value"),
    )
    # The grouped result holds one row per status, month, supplier and
    # warehouse.  It is materialized once so that the five sections below
    # read it instead of each re-running the aggregation.
    sets = sets.checkpoint(eager=True)
    # grouping_id bits follow the key order: status, month, supplier_id, warehouse.
    gid = {"status": 0b0111, "month": 0b1011, "supplier": 0b1101, "warehouse": 0b1110}

    def section(name: str, item: Column, label: Column | None = None, df: DataFrame | None = None):
        src = df if df is not None else sets.filter(F.col("gid") == gid[name])
        return src.select(
            F.lit(name).alias("section"),
            item.alias("item"),
            (label if label is not None else F.lit(None).cast("string")).alias("label"),
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("total_value").cast(MONEY_SUM).alias("total_value"),
        )

    status_rows = sets.filter(F.col("gid") == gid["status"])
    total = status_rows.agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        money_sum("total_value").alias("total_value"),
    )
    months = sets.filter(F.col("gid") == gid["month"]).filter(
        month_range_filter(F.col("month"), start, end)
    )
    # The month spine has one row per month of the requested range.
    month_rows = F.broadcast(month_spine(orders, start, end)).join(months.drop("gid"), "month", "left").select(
        "month",
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce("total_value", zero_money()).alias("total_value"),
    )
    names = sized_broadcast(suppliers.select("supplier_id", "supplier_name"), suppliers)
    top = (
        sets.filter(F.col("gid") == gid["supplier"])
        .join(names, "supplier_id", "inner")
        .orderBy(F.desc("total_value"), F.asc("supplier_id"))
        .limit(k)
    )
    parts = [
        section("total", F.lit("all"), df=total),
        section("status", F.col("status")),
        section("month", F.col("month"), df=month_rows),
        section("supplier", F.col("supplier_id"), F.coalesce("supplier_name", F.lit("")), df=top),
        section("warehouse", F.col("warehouse")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "avg_order_value", safe_ratio(F.col("total_value"), F.col("order_count"))
    )


def status_mix(orders: DataFrame) -> DataFrame:
    """Per supplier and status as stored: ``order_count`` and its ``share`` of the supplier's orders.

    The per-supplier totals are an aggregate joined back (supplier-sized),
    not a window over the supplier, so a supplier holding most orders is
    counted map-side.
    """
    per = orders.groupBy("supplier_id", "status").agg(F.count(F.lit(1)).alias("order_count"))
    totals = orders.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "supplier_id", "inner").select(
        "supplier_id",
        "status",
        "order_count",
        safe_ratio(F.col("order_count"), F.col("_total")).alias("share"),
    )
