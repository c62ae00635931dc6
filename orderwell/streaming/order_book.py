"""The current order book while edits and bulk jobs stream in side by side, late ones included.

Commands take effect by their own time, not by arrival.  So each micro-batch
stores its commands, replays all commands so far of the orders it names, and
publishes these orders anew.  A late command thereby finds its place among
those already applied, and whatever depended on it is corrected.

Both feeds are one stream, whose de-duplication state remembers every command,
as in ``order_intake``.  Micro-batches are published through a ``BatchLedger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators import changes as C
from orderwell.session import configure
from orderwell.streaming.command_stream import compacted, compacts, record
from orderwell.streaming.ledger import BatchLedger

BOOK_COLUMNS = ("order_id", "status", "notes", "flagged", "version", "updated_at")


def commands_once(edits: DataFrame, requests: DataFrame) -> DataFrame:
    """Streamed edits and bulk requests as one stream, each ``seq`` and each ``job_id`` once."""
    text = F.lit(None).cast("string")
    edit_rows = edits.select(
        F.lit("edit").alias("kind"), F.col("seq").cast("string").alias("ref"), "seq", "ts", "order_id", "status", "notes", text.alias("body")
    )
    job_rows = requests.select(
        F.lit("bulk").alias("kind"), F.col("job_id").alias("ref"), "seq", "ts", text.alias("order_id"), text.alias("status"), text.alias("notes"), "body"
    )
    return edit_rows.unionByName(job_rows).dropDuplicates(["kind", "ref"])


def _single_commands(batch: DataFrame, max_ids: int) -> DataFrame:
    """One row per edit and per listed id of an accepted job."""
    jobs = C.parse_bulk_requests(batch.filter("kind = 'bulk'").withColumnRenamed("ref", "job_id"))
    listed = C.bulk_commands(C.accepted_jobs(jobs, max_ids)).withColumn("kind", F.lit("bulk"))
    edits = batch.filter("kind = 'edit'").select("kind", "seq", "ts", "order_id", "status", "notes")
    return edits.unionByName(listed, allowMissingColumns=True)


def _latest(rows: DataFrame) -> DataFrame:
    """One row per order: that of the latest micro-batch, as a correction may lower an order's version."""
    columns = F.struct(*rows.columns)
    return rows.groupBy("id").agg(F.max_by(columns, "batch_id").alias("_row")).select("_row.*")


class OrderBookBatches:
    """``foreachBatch`` handler that republishes the orders named by each micro-batch."""

    def __init__(self, base_path: str, out_dir: str, max_ids: int = C.MAX_IDS):
        self.base_path = base_path
        self.out_dir = out_dir.rstrip("/")
        self.max_ids = max_ids

    def ledger(self, spark: SparkSession) -> BatchLedger:
        return BatchLedger(spark, f"{self.out_dir}/book")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure(spark)
        ledger = self.ledger(spark)
        if ledger.is_committed(batch_id):
            # The rows are stored, but Spark only keeps state that was computed.
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = ledger.begin(batch_id)
        # The stream is read once; its rows are split and parsed from what was written.
        batch.write.parquet(f"{attempt}/arrived")
        arrived = spark.read.schema(batch.schema).parquet(f"{attempt}/arrived")
        earlier = compacted(ledger, "commands", batch_id)
        new = record(_single_commands(arrived, self.max_ids), earlier, attempt, "commands", batch_id, lambda df: df)
        named = C.named_orders(new)
        history = new if earlier is None else earlier.unionByName(new)
        history = history.join(named.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
        orders = spark.read.parquet(self.base_path).join(named, "id", "left_semi")
        outcomes = C.replay_outcomes(orders, history.filter("kind = 'edit'"), history.filter("kind = 'bulk'"))
        changed = C.replayed_orders(orders, outcomes).withColumn("batch_id", F.lit(batch_id))
        record(changed, compacted(ledger, "orders", batch_id), attempt, "orders", batch_id, _latest)
        ledger.commit(batch_id, attempt, complete=compacts(batch_id))

    def book(self, spark: SparkSession) -> DataFrame:
        """Every order as the published micro-batches left it."""
        orders, ledger = spark.read.parquet(self.base_path), self.ledger(spark)
        done = ledger.committed()
        if done:
            latest = _latest(compacted(ledger, "orders", max(done) + 1)).drop("batch_id")
            orders = C.replace_rows(orders, latest)
        return orders.withColumnRenamed("id", "order_id").select(*BOOK_COLUMNS)
