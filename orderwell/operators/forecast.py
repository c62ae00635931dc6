"""Demand of the coming months, per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions.months import month_labels, month_of


def forecast_demand(orders: DataFrame, start: str, months: int = 3) -> DataFrame:
    """``product_id``, ``month``, ``units``: a forecast for every product ordered before ``start``.

    Single products are ordered too rarely for a season of their own.  So each
    gets its share of all units ordered so far, of what was ordered in total in
    the latest such calendar month (a mean month where there was none).
    ``orders`` has one row per order; only those created before the month
    ``start``, with a quantity above 0, are used.
    """
    year, month = map(int, start.split("-"))
    last = year * 12 + month - 1 + months - 1
    coming = month_labels(start, f"{last // 12:04d}-{last % 12 + 1:02d}")
    past = orders.filter((F.col("quantity") > 0) & (F.col("created_at") < F.to_timestamp(F.lit(f"{start}-01"))))
    per = past.groupBy("product_id", month_of("created_at").alias("past_month")).agg(F.sum("quantity").alias("units"))
    totals = per.groupBy("past_month").agg(F.sum("units").alias("units"))
    seasons = totals.groupBy(F.substring("past_month", 6, 2).alias("season")).agg(F.max_by("units", "past_month").alias("season_units"))
    overall = totals.agg(F.sum("units").alias("all_units"), F.avg("units").alias("mean_units"))
    # Twelve calendar months at most, and one row.
    seasons = F.broadcast(seasons)
    products = per.groupBy("product_id").agg(F.sum("units").alias("own_units"))
    rows = products.select("*", F.explode(F.array(*[F.lit(m) for m in coming])).alias("month"))
    rows = rows.withColumn("season", F.substring("month", 6, 2)).join(seasons, "season", "left")
    share = F.col("own_units") / overall.select("all_units").scalar()
    likely = F.coalesce(F.col("season_units").cast("double"), overall.select("mean_units").scalar())
    return rows.select("product_id", "month", (share * likely).alias("units"))
