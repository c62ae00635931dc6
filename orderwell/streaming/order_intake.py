"""The order feed taken in as a stream: each order stored once, with running figures.

A redelivered order may come at any time after the first copy, so Spark's
de-duplication state keeps every order id, without a watermark.  The state is
partitioned by id, lies on the executors' disks and is saved with the
checkpoint; a micro-batch costs as much as its own rows.  What passes it is new
and goes into the stored orders and the figures.

After a stop, Spark replays the unfinished micro-batch from the same input and
the same state, so it holds the same orders, and the ledger publishes it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.money import money_sum
from orderwell.session import configure
from orderwell.sources import ingest
from orderwell.streaming.ledger import BatchLedger

FIGURE_KEYS = ("month", "status", "warehouse")
FIGURES_SCHEMA = "month string, status string, warehouse string, order_count bigint, revenue decimal(28,2)"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold streaming state in RocksDB, as the ids of all orders outgrow executor memory."""
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)


def new_orders(feed: DataFrame) -> DataFrame:
    """Typed orders of a streamed order feed, each id once, however far apart its copies are."""
    return ingest.typed_order_rows(feed).dropDuplicates(["id"])


def order_figures(orders: DataFrame) -> DataFrame:
    """Order count and revenue per UTC month, status and warehouse; no warehouse counts as 'unassigned'."""
    keyed = orders.select(
        F.date_format("created_at", "yyyy-MM").alias("month"),
        "status",
        F.coalesce("warehouse", F.lit("unassigned")).alias("warehouse"),
        "total_price",
    )
    return keyed.groupBy(*FIGURE_KEYS).agg(F.count(F.lit(1)).alias("order_count"), money_sum("total_price").alias("revenue"))


class OrderIntakeBatches:
    """``foreachBatch`` handler that stores new orders and brings the figures up to date.

    Every batch writes the figures whole, as they have a row for each month,
    status and warehouse only.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def ledger(self, spark: SparkSession) -> BatchLedger:
        return BatchLedger(spark, f"{self.out_dir}/intake")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure(spark)
        ledger = self.ledger(spark)
        if ledger.is_committed(batch_id):
            # The rows are stored, but Spark only keeps state that was computed.
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = ledger.begin(batch_id)
        batch.write.parquet(f"{attempt}/orders")
        figures = order_figures(spark.read.schema(batch.schema).parquet(f"{attempt}/orders"))
        so_far = ledger.state_paths("figures", batch_id)
        if so_far:
            both = spark.read.parquet(*so_far).unionByName(figures)
            figures = both.groupBy(*FIGURE_KEYS).agg(
                F.sum("order_count").alias("order_count"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
            )
        figures.coalesce(1).write.parquet(f"{attempt}/figures_all")
        ledger.commit(batch_id, attempt, complete=True)


def current_figures(ledger: BatchLedger) -> DataFrame:
    """The figures after the last published batch."""
    done = ledger.committed()
    if not done:
        return ledger.spark.createDataFrame([], FIGURES_SCHEMA)
    return ledger.spark.read.schema(FIGURES_SCHEMA).parquet(f"{done[max(done)]}/figures_all")
