"""Batch command jobs: order edits, bulk jobs, job progress, change events and their routing.

Orders are the typed orders table built from the order feed (trimmed ids,
copies once, version 0, not flagged).  Patches are the edit feed with
redelivered copies (same ``seq``) once; bulk requests are the posted bodies
with redelivered copies (same ``job_id``) once.

Jobs that change orders write their results into a new folder (under the
shared checkpoint root unless given): the updated orders table, the
per-command outcomes and the events.  Later steps read the written
outcomes back, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.text import strip_ws
from orderwell.operators import anomalies as A
from orderwell.operators import changes as C
from orderwell.operators import stats as S
from orderwell.plans import inputs
from orderwell.session import work_dir
from orderwell.sources import ingest

BULK_OUTCOME_COLUMNS = ("job_id", "pos", "order_id", "action", "outcome", "status", "version")
PATCH_OUTCOME_COLUMNS = ("seq", "ts", "order_id", "supplier_id", "outcome", "old_status", "new_status", "version")


def order_columns(spark: SparkSession, data_dir: str, columns: Sequence[str], named: DataFrame | None = None) -> DataFrame:
    """``id``, ``version``, ``flagged`` and the given ``columns`` of the typed orders; with ``named``, only of orders whose ``id`` it has."""
    rows = ingest.typed_order_rows(inputs.feed(spark, data_dir, "purchase_orders"))
    narrow = ingest.with_other_columns_hashed(rows, columns)
    if named is not None:
        narrow = narrow.join(named, "id", "left_semi")
    return ingest.orders_from_hashed(narrow)


def typed_orders(spark: SparkSession, data_dir: str, named: DataFrame | None = None) -> DataFrame:
    """The typed orders table built from the order feed.

    With ``named``, only orders whose ``id`` it has; the others are left out
    before copies are collapsed, so they are not shuffled.
    """
    feed = inputs.feed(spark, data_dir, "purchase_orders")
    if named is not None:
        wanted = named.select(F.col("id").alias("_named"))
        feed = feed.join(wanted, strip_ws("id") == F.col("_named"), "left_semi")
    return ingest.ingest_orders(feed)


@contextmanager
def kept(df: DataFrame):
    """Keep ``df`` in executor memory and disk while a job reads it several times.

    A lost executor's blocks are recomputed from the lineage; the data is
    released when the job is done, unless the caller already kept it.
    """
    cached_here = not df.is_cached
    if cached_here:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        if cached_here:
            df.unpersist()


def patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edit feed with redelivered copies once."""
    return inputs.feed(spark, data_dir, "order_patches").distinct()


def parsed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk request feed parsed into jobs."""
    return C.parse_bulk_requests(inputs.feed(spark, data_dir, "bulk_requests"))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- patches -------------------------------------------------------------------


def run_patches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Apply every patch; write ``outcomes``, ``changed`` and all ``orders``, and ``events`` under ``out_dir``."""
    target = out_dir or work_dir(spark, "patches")
    edits = patches(spark, data_dir)
    with kept(typed_orders(spark, data_dir, C.named_orders(edits))) as named:
        outcomes = _write(C.patch_outcomes(named, edits), f"{target}/outcomes")
        changed = _write(C.patched_rows(named, outcomes), f"{target}/changed")
    updated = _write(C.replace_rows(typed_orders(spark, data_dir), changed), f"{target}/orders")
    events = _write(C.order_updated_events(outcomes), f"{target}/events")
    return {"outcomes": outcomes, "orders": updated, "events": events}


def apply_patches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply edits in arrival order; one outcome row per edit."""
    return run_patches(spark, data_dir, out_dir)["outcomes"].select(*PATCH_OUTCOME_COLUMNS)


def order_updated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order_updated event per successful edit with a status."""
    edits = patches(spark, data_dir)
    orders = order_columns(spark, data_dir, ["supplier_id", "status"], C.named_orders(edits))
    return C.order_updated_events(C.patch_outcomes(orders, edits))


def stale_edit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and month, versioned edits made against current, stale or future versions."""
    edits = patches(spark, data_dir)
    orders = order_columns(spark, data_dir, ["supplier_id", "status"], C.named_orders(edits))
    outcomes = C.patch_outcomes(orders, edits)
    return C.stale_edit_report(outcomes, edits)


def supplier_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and month, edits and bulk commands on its orders and their success rate.

    Edits and bulk jobs are each applied to the stored orders, as the edit
    and bulk jobs do.
    """
    with kept(typed_orders(spark, data_dir)) as orders:
        edits = C.patch_outcomes(orders, patches(spark, data_dir))
        bulk = C.bulk_outcomes(orders, C.bulk_commands(C.accepted_jobs(parsed_jobs(spark, data_dir))))
        target = work_dir(spark, "edit-activity")
        return _write(C.supplier_edit_activity(edits, bulk), f"{target}/activity")


def late_edit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, edits that arrived after edits stamped later than them, and the largest delay."""
    return C.late_edit_report(patches(spark, data_dir))


def resolve_patch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned edits judged against the stored orders: one winner per order and version."""
    edits = patches(spark, data_dir)
    return C.resolve_patch_conflicts(order_columns(spark, data_dir, ["status"], C.named_orders(edits)), edits)


# ---- bulk jobs -------------------------------------------------------------------


def parse_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk request bodies parsed into job id, action, id list and reason."""
    return parsed_jobs(spark, data_dir)


def validate_bulk_requests(spark: SparkSession, data_dir: str, max_ids: int = C.MAX_IDS) -> DataFrame:
    """Each parsed request with its id count and first error (null when accepted)."""
    return C.validate_bulk_requests(parsed_jobs(spark, data_dir), max_ids)


def run_bulk_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Apply every accepted job in queue order and write all of its results under ``out_dir``.

    Written: ``outcomes`` (one row per listed id), ``changed`` orders and all
    ``orders`` (updated), ``progress``, ``events`` (bulk_completed) and ``rejected`` (requests
    refused, with their error).
    """
    target = out_dir or work_dir(spark, "bulk")
    with kept(parsed_jobs(spark, data_dir)) as jobs:
        accepted = C.accepted_jobs(jobs)
        commands = C.bulk_commands(accepted)
        with kept(typed_orders(spark, data_dir, C.named_orders(commands))) as named:
            outcomes = _write(C.bulk_outcomes(named, commands), f"{target}/outcomes")
            changed = _write(C.bulk_changed_rows(named, outcomes), f"{target}/changed")
        updated = _write(C.replace_rows(typed_orders(spark, data_dir), changed), f"{target}/orders")
        progress = _write(C.job_progress(accepted, outcomes), f"{target}/progress")
        rejected = _write(
            C.validate_bulk_requests(jobs).filter(F.col("error").isNotNull()), f"{target}/rejected"
        )
    events = _write(C.bulk_completed_events(progress), f"{target}/events")
    return {"outcomes": outcomes, "orders": updated, "progress": progress, "events": events, "rejected": rejected}


def apply_bulk_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply queued bulk jobs; one outcome row per listed id of every accepted job."""
    return run_bulk_jobs(spark, data_dir, out_dir)["outcomes"].select(*BULK_OUTCOME_COLUMNS)


def _bulk_outcomes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    accepted = C.accepted_jobs(parsed_jobs(spark, data_dir))
    commands = C.bulk_commands(accepted)
    orders = order_columns(spark, data_dir, ["supplier_id", "status"], C.named_orders(commands))
    return accepted, C.bulk_outcomes(orders, commands)


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, completed and failed commands and the final status of every accepted job."""
    accepted, outcomes = _bulk_outcomes(spark, data_dir)
    return C.job_progress(accepted, outcomes)


def bulk_completed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bulk_completed event per finished job."""
    return C.bulk_completed_events(job_progress(spark, data_dir))


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver order_updated and bulk_completed events to their subscribers."""
    subs = inputs.feed(spark, data_dir, "event_subscriptions")
    return C.route_events(
        order_updated_events(spark, data_dir), bulk_completed_events(spark, data_dir), subs
    )


def anomalies_after_bulk_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Anomalies recomputed on the orders as the bulk jobs left them."""
    orders = run_bulk_jobs(spark, data_dir, out_dir)["orders"]
    checked = A.checked_orders(orders, inputs.suppliers(spark, data_dir), inputs.products(spark, data_dir))
    return A.detect_anomalies(checked)


# Reference SQL (DuckDB) for the request parsing and validation.
PARSED_REQUESTS_SQL = r"""
WITH r AS (SELECT DISTINCT job_id, seq, ts, body FROM bulk_requests),
j AS (SELECT job_id, seq, ts, try(CAST(body AS JSON)) AS b FROM r),
k AS (
  SELECT job_id, seq, ts,
         CASE WHEN json_type(b) = 'OBJECT' AND json_type(b, '$.action') = 'VARCHAR' THEN b ->> '$.action' END AS action,
         CASE WHEN json_type(b) = 'OBJECT' AND json_type(b, '$.reason') = 'VARCHAR' THEN b ->> '$.reason' END AS reason,
         CASE WHEN json_type(b) <> 'OBJECT' THEN NULL
              WHEN json_type(b, '$.order_ids') = 'ARRAY' THEN b -> '$.order_ids'
              WHEN json_type(b, '$.orderIds') = 'ARRAY' THEN b -> '$.orderIds' END AS arr
  FROM j),
p AS (
  SELECT job_id, seq, ts, action, reason,
         CASE WHEN arr IS NULL THEN NULL
              ELSE list_filter(
                     list_transform(CAST(arr AS JSON[]), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' END),
                     lambda x: x IS NOT NULL) END AS order_ids
  FROM k)
"""

PARSE_BULK_REQUESTS_SQL = PARSED_REQUESTS_SQL + "SELECT job_id, seq, ts, action, order_ids, reason FROM p"

VALIDATE_BULK_REQUESTS_SQL = PARSED_REQUESTS_SQL + """
SELECT job_id, CAST(coalesce(len(order_ids), 0) AS INTEGER) AS n_ids,
       CASE WHEN len(order_ids) > 10000 THEN 'too_many_ids'
            WHEN order_ids IS NULL OR len(order_ids) = 0 THEN 'no_ids'
            WHEN action IS NULL OR action NOT IN ('approve', 'reject', 'flag') THEN 'invalid_action' END AS error
FROM p"""


def run_bulk_action(
    spark: SparkSession, orders: DataFrame, ids: DataFrame, action: str, ts, out_dir: str | None = None
) -> DataFrame:
    """Apply ``action`` to the list ``ids`` (``pos``, ``order_id``) in list order.

    Writes the per-position outcomes and the updated orders; returns
    ``pos``, ``order_id``, ``outcome`` and the order's ``status``,
    ``flagged`` and ``version`` right after each position.
    """
    if action not in C.ACTIONS:
        raise ValueError(f"unknown bulk action: {action!r}")
    target = out_dir or work_dir(spark, f"bulk-{action}")
    with kept(orders):
        full = _write(C.bulk_outcomes(orders, C.list_commands(ids, action, ts)), f"{target}/commands")
        _write(C.bulk_changed_orders(orders, full), f"{target}/orders")
    return full.select("pos", "order_id", "outcome", "status", "flagged", "version")


def replayed_commands(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Replay all edits and accepted bulk jobs together in time order; write and return the ``outcomes``."""
    edits = patches(spark, data_dir)
    commands = C.bulk_commands(C.accepted_jobs(parsed_jobs(spark, data_dir)))
    named = C.named_orders(edits.select("order_id").unionByName(commands.select("order_id")))
    orders = order_columns(spark, data_dir, ["status", "notes"], named)
    return _write(C.replay_outcomes(orders, edits, commands), f"{target}/outcomes")


def replay_command_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all edits and accepted bulk jobs together in time order; return the final orders.

    The per-command outcomes are written beside the final orders table.
    """
    target = out_dir or work_dir(spark, "replay")
    outcomes = replayed_commands(spark, data_dir, target)
    with kept(typed_orders(spark, data_dir)) as orders:
        return _write(C.replayed_orders(orders, outcomes), f"{target}/orders")


def supplier_status_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per supplier, how its orders are spread over statuses once all edits and bulk jobs are applied."""
    return S.status_mix(replay_command_history(spark, data_dir, out_dir))
