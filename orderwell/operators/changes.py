"""State changes as joins: single-order edits (patches) and bulk approve/reject/flag jobs.

Commands are rows, not calls.  Each command sees the effect of the earlier
commands on its order, which would normally need a sequential loop.  Here
the effect has a closed form per order, evaluated with running counts over
the order's commands in command order (``orderwell.functions.running``):

* Patches: an order is locked once its status is exactly 'cancelled', and
  only a patch can set that.  A valid patch is 'ok' unless the order
  started cancelled or an earlier valid patch set 'cancelled'; its old
  status is the last status set by an earlier ok patch, else the stored one.
* Bulk jobs: an order leaves 'pending' at most once (the first approve or
  reject on a pending order), so its status after any command is the
  stored status, 'pending' before that first change, or its target after.
  Approve and reject succeed exactly when the status after them is their
  target; flag succeeds on any existing order.

Every write adds 1 to the order's version and sets ``updated_at`` to the
command's time.  Orders are the typed orders table (one row per id, with
``version`` and ``flagged``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.joins import rows_bound
from orderwell.functions.money import safe_ratio
from orderwell.functions.running import keyed_running
from orderwell.session import broadcast_row_limit

# Order statuses an edit may request (in any letter case).
STATUSES = ("pending", "approved", "rejected", "shipped", "delivered", "cancelled")
# Bulk actions, matched exactly.
ACTIONS = ("approve", "reject", "flag")
# Most ids one bulk request may list.
MAX_IDS = 10_000


_STATE = {"supplier_id": "_supplier", "status": "_s0", "notes": "_n0", "version": "_v0", "flagged": "_f0"}


def _state(orders: DataFrame, *columns: str) -> DataFrame:
    """The stored values that commands are judged by, to join them on ``order_id``."""
    stored = [F.col(c).alias(_STATE[c]) for c in columns]
    return orders.select(F.col("id").alias("order_id"), *stored, F.lit(True).alias("_found"))


def replace_rows(orders: DataFrame, changed: DataFrame) -> DataFrame:
    """Orders with every row whose id is in ``changed`` (full rows of these orders) replaced by it."""
    others = [c for c in orders.columns if c != "id"]
    joined = orders.join(changed.select("id", F.struct(*others).alias("_new")), "id", "left")
    new = F.col("_new")
    return joined.select("id", *[F.when(new.isNotNull(), new[c]).otherwise(F.col(c)).alias(c) for c in others]).select(*orders.columns)


def _changed_full_rows(orders: DataFrame, changed: DataFrame) -> DataFrame:
    """Full order rows for ``changed`` (``id`` plus the columns that changed)."""
    set_cols = [c for c in changed.columns if c != "id"]
    return orders.join(changed, "id", "inner").select(
        *[(changed[c] if c in set_cols else orders[c]).alias(c) for c in orders.columns]
    )


def named_orders(commands: DataFrame) -> DataFrame:
    """``id``: the orders that commands (with ``order_id``) name, each once."""
    return commands.select(F.col("order_id").alias("id")).distinct()


# ---- patches -----------------------------------------------------------------


def valid_status(c: Column) -> Column:
    """Null, or one of the six statuses in any letter case (no trimming)."""
    return c.isNull() | F.lower(c).isin(list(STATUSES))


def patch_outcomes(orders: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply patches in ``seq`` order; one row per patch.

    ``patches`` has ``seq`` (unique), ``ts``, ``order_id``, ``status``,
    ``notes``.  Columns: seq, ts, order_id, supplier_id, outcome,
    old_status, new_status, version, plus ``status``/``notes`` as requested
    and ``writes`` (whether the patch changed the order).
    """
    p = patches.select("seq", "ts", "order_id", "status", "notes").join(_state(orders, "supplier_id", "status", "version"), "order_id", "left")
    found = F.col("_found").isNotNull()
    valid = found & valid_status(F.col("status"))
    sets_cancel = valid & (F.col("status") == "cancelled")
    first_cancel = p.filter(sets_cancel).groupBy("order_id").agg(F.min("seq").alias("_first_cancel"))
    p = p.join(first_cancel, "order_id", "left")
    ok = (
        valid
        & (F.col("_s0") != "cancelled")
        & (F.col("_first_cancel").isNull() | (F.col("seq") <= F.col("_first_cancel")))
    )
    writes = ok & (F.col("status").isNotNull() | F.col("notes").isNotNull())
    flagged = p.select("*", ok.alias("_ok"), writes.alias("writes"))
    run = keyed_running(
        flagged,
        "order_id",
        ["seq"],
        counts={"_writes_upto": F.col("writes")},
        lasts={"_prev_status": F.when(F.col("_ok"), F.col("status"))},
    )
    old_status = F.when(found, F.coalesce(F.col("_prev_status"), F.col("_s0")))
    outcome = (
        F.when(~found, F.lit("not_found"))
        .when(~valid_status(F.col("status")), F.lit("bad_request"))
        .when(~F.col("_ok"), F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return run.select(
        "seq",
        "ts",
        "order_id",
        F.when(found, F.col("_supplier")).alias("supplier_id"),
        outcome.alias("outcome"),
        old_status.alias("old_status"),
        F.when(F.col("_ok"), F.coalesce(F.col("status"), old_status)).alias("new_status"),
        F.when(found, F.col("_v0") + F.col("_writes_upto")).cast("int").alias("version"),
        "status",
        "notes",
        "writes",
    )


def patched_rows(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Full rows of the orders that patches changed: last set status and notes, last write time, version."""
    w = outcomes.filter(F.col("writes"))
    changed = w.groupBy(F.col("order_id").alias("id")).agg(
        F.max_by("status", F.when(F.col("status").isNotNull(), F.col("seq"))).alias("_st"),
        F.max_by("notes", F.when(F.col("notes").isNotNull(), F.col("seq"))).alias("_nt"),
        F.max_by("ts", F.col("seq")).alias("updated_at"),
        F.max("version").alias("version"),
    )
    base = orders.select("id", F.col("status").alias("_s0"), F.col("notes").alias("_n0"))
    rows = changed.join(base, "id", "inner").select(
        "id",
        F.coalesce("_st", "_s0").alias("status"),
        F.coalesce("_nt", "_n0").alias("notes"),
        "updated_at",
        "version",
    )
    return _changed_full_rows(orders, rows)


def patched_orders(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The orders after all patches."""
    return replace_rows(orders, patched_rows(orders, outcomes))


def resolve_patch_conflicts(orders: DataFrame, patches: DataFrame) -> DataFrame:
    """Judge each versioned patch against the stored order; one winner per order and version.

    ``patches`` has ``seq``, ``order_id``, ``status``, ``notes`` and
    ``expected_version`` (rows without one are ignored).
    """
    p = (
        patches.filter(F.col("expected_version").isNotNull())
        .select("seq", "order_id", "status", "notes", "expected_version")
        .join(_state(orders, "status", "version"), "order_id", "left")
    )
    found = F.col("_found").isNotNull()
    writer = F.col("status").isNotNull() | F.col("notes").isNotNull()
    eligible = found & valid_status(F.col("status")) & (F.col("_s0") != "cancelled") & writer
    winners = (
        p.filter(eligible & (F.col("expected_version") == F.col("_v0")))
        .groupBy("order_id")
        .agg(F.min("seq").alias("_winner"))
    )
    j = p.join(winners, "order_id", "left")
    outcome = (
        F.when(~found, F.lit("not_found"))
        .when(~valid_status(F.col("status")), F.lit("bad_request"))
        .when(F.col("_s0") == "cancelled", F.lit("conflict"))
        .when(~writer, F.lit("ok"))
        .when(F.col("seq") == F.col("_winner"), F.lit("ok"))
        .otherwise(F.lit("conflict"))
    )
    return j.select("seq", "order_id", "expected_version", outcome.alias("outcome"))


# ---- bulk jobs -----------------------------------------------------------------


def _json_string(v: Column, path: str) -> Column:
    item = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(item) == "STRING", F.variant_get(item, "$", "string"))


def _json_string_array(v: Column, path: str) -> Column:
    items = F.try_variant_get(v, path, "array<variant>")
    as_text = F.transform(
        items, lambda e: F.when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string"))
    )
    return F.when(items.isNotNull(), F.array_compact(as_text))


def parse_bulk_requests(requests: DataFrame) -> DataFrame:
    """Posted bodies to jobs: ``job_id``, ``seq``, ``ts``, ``action``, ``order_ids``, ``reason``.

    ``order_ids`` is the body's ``order_ids`` array (even empty), else its
    ``orderIds`` array, else null; non-string and null elements are dropped,
    repeats and order kept.  A body that is not a JSON object gives nulls.
    Redelivered requests (same ``job_id``) count once.
    """
    once = requests.select("job_id", "seq", "ts", "body").distinct()
    v = F.try_parse_json("body")
    snake = _json_string_array(v, "$.order_ids")
    camel = _json_string_array(v, "$.orderIds")
    return once.select(
        "job_id",
        "seq",
        "ts",
        _json_string(v, "$.action").alias("action"),
        F.coalesce(snake, camel).alias("order_ids"),
        _json_string(v, "$.reason").alias("reason"),
    )


def request_error(max_ids: int = MAX_IDS) -> Column:
    """The first problem of a parsed request, or null: too many ids, no ids, unknown action."""
    return (
        F.when(F.size("order_ids") > max_ids, F.lit("too_many_ids"))
        .when(F.col("order_ids").isNull() | (F.size("order_ids") == 0), F.lit("no_ids"))
        .when(~F.coalesce(F.col("action").isin(list(ACTIONS)), F.lit(False)), F.lit("invalid_action"))
        .otherwise(F.lit(None).cast("string"))
    )


def validate_bulk_requests(jobs: DataFrame, max_ids: int = MAX_IDS) -> DataFrame:
    """``job_id``, ``n_ids``, ``error`` (null when accepted): the first problem found."""
    return jobs.select(
        "job_id",
        F.coalesce(F.size("order_ids"), F.lit(0)).cast("int").alias("n_ids"),
        request_error(max_ids).alias("error"),
    )


def accepted_jobs(jobs: DataFrame, max_ids: int = MAX_IDS) -> DataFrame:
    """Parsed jobs without an error."""
    return jobs.filter(request_error(max_ids).isNull())


def bulk_commands(jobs: DataFrame) -> DataFrame:
    """One command per listed id: ``job_id``, ``seq``, ``ts``, ``action``, ``pos`` (0-based), ``order_id``."""
    return jobs.select("job_id", "seq", "ts", "action", F.posexplode("order_ids").alias("pos", "order_id"))


def bulk_outcomes(orders: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply commands in (seq, pos) order; one row per command.

    Columns: job_id, seq, ts, pos, order_id, supplier_id, action, outcome
    ('completed' or 'failed'), and the order's status, flagged and version
    right after the command (null for an unknown id), plus ``writes``.
    """
    c = commands.join(_state(orders, "supplier_id", "status", "version", "flagged"), "order_id", "left")
    found = F.col("_found").isNotNull()
    is_flag = found & (F.col("action") == "flag")
    is_change = found & F.col("action").isin("approve", "reject") & (F.col("_s0") == "pending")
    run = keyed_running(
        c,
        "order_id",
        ["seq", "pos"],
        counts={"_flags": is_flag, "_changes": is_change},
        firsts={"_first_change": F.when(is_change, F.col("action"))},
    )
    target = F.when(F.col("_first_change") == "approve", F.lit("approved")).otherwise(F.lit("rejected"))
    status_after = (
        F.when(~found, F.lit(None).cast("string"))
        .when(F.col("_s0") != "pending", F.col("_s0"))
        .when(F.col("_changes") >= 1, target)
        .otherwise(F.lit("pending"))
    )
    outcome = (
        F.when(~found, F.lit("failed"))
        .when(F.col("action") == "flag", F.lit("completed"))
        .when((F.col("action") == "approve") & (status_after == "approved"), F.lit("completed"))
        .when((F.col("action") == "reject") & (status_after == "rejected"), F.lit("completed"))
        .otherwise(F.lit("failed"))
    )
    changed = F.when(F.col("_changes") >= 1, F.lit(1)).otherwise(F.lit(0))
    writes = is_flag | (is_change & (F.col("_changes") == 1))
    return run.select(
        "job_id",
        "seq",
        "ts",
        "pos",
        "order_id",
        F.when(found, F.col("_supplier")).alias("supplier_id"),
        "action",
        outcome.alias("outcome"),
        status_after.alias("status"),
        F.when(found, F.col("_f0") | (F.col("_flags") >= 1)).alias("flagged"),
        F.when(found, F.col("_v0") + F.col("_flags") + changed).cast("int").alias("version"),
        writes.alias("writes"),
    )


def bulk_changed_rows(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Full rows of the orders that commands wrote: status, flag, version, last write time."""
    last = F.struct("seq", "pos")
    changed = (
        outcomes.filter(F.col("writes"))
        .groupBy(F.col("order_id").alias("id"))
        .agg(
            F.max_by("status", last).alias("status"),
            F.max_by("flagged", last).alias("flagged"),
            F.max_by("version", last).alias("version"),
            F.max_by("ts", last).alias("updated_at"),
        )
    )
    return _changed_full_rows(orders, changed)


def bulk_changed_orders(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The orders after the commands."""
    return replace_rows(orders, bulk_changed_rows(orders, outcomes))


def job_progress(jobs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per accepted job: ``status``, ``total``, ``completed``, ``failed``.

    'processing' while fewer outcomes than listed ids exist, then 'failed'
    when every item failed, else 'completed'.
    """
    counts = outcomes.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_done"),
        F.count_if(F.col("outcome") == "completed").alias("completed"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    j = jobs.select("job_id", F.size("order_ids").cast("bigint").alias("total")).join(counts, "job_id", "left")
    done = F.coalesce(F.col("_done"), F.lit(0))
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    status = (
        F.when(done < F.col("total"), F.lit("processing"))
        .when(failed == F.col("total"), F.lit("failed"))
        .otherwise(F.lit("completed"))
    )
    return j.select(
        "job_id",
        status.alias("status"),
        "total",
        F.coalesce(F.col("completed"), F.lit(0)).cast("bigint").alias("completed"),
        failed.alias("failed"),
    )


# ---- events ----------------------------------------------------------------------

# Event times: ISO-8601 in UTC with microseconds.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def order_updated_events(outcomes: DataFrame) -> DataFrame:
    """``seq``, ``supplier_id``, ``payload`` for each ok patch that carries a status."""
    ok = outcomes.filter((F.col("outcome") == "ok") & F.col("status").isNotNull())
    data = F.struct(
        F.col("order_id").alias("id"),
        F.col("old_status").alias("old_status"),
        F.col("status").alias("new_status"),
        F.date_format("ts", ISO_MICROS).alias("updated_at"),
    )
    payload = F.to_json(F.struct(F.lit("order_updated").alias("type"), data.alias("data")), {"ignoreNullFields": "false"})
    return ok.select("seq", "supplier_id", payload.alias("payload"))


def bulk_completed_events(progress: DataFrame) -> DataFrame:
    """``job_id``, ``payload`` for each finished job, all-failed ones included."""
    done = progress.filter(F.col("status") != "processing")
    data = F.struct(F.col("job_id").alias("jobId"), F.col("job_id").alias("job_id"))
    payload = F.to_json(F.struct(F.lit("bulk_completed").alias("type"), data.alias("data")))
    return done.select("job_id", payload.alias("payload"))


# Routing keys: one per supplier, one for subscribers of every supplier's
# order events, one for events that go to everyone.
SUPPLIER_KEY_PREFIX = "supplier:"
ALL_SUPPLIERS = "all-suppliers"
EVERYONE = "everyone"
# Parts of events, and of subscribers, where both are too many to broadcast.
SPREAD = 8


def route_events(order_events: DataFrame, bulk_events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per delivery: ``event_type``, ``event_ref``, ``subscriber_id``, ``payload``.

    Each subscriber listens on routing keys: its supplier (or every supplier
    when unfiltered) and the everyone key.  Order events carry their
    supplier's key and the every-supplier key; bulk events the everyone key.
    Delivery is an equi-join on the key; the output size is the number of
    deliveries.  The subscriber side is broadcast when its size allows.  Beyond
    that, events and subscribers are dealt to ``SPREAD`` parts each, and every
    part of the one meets every part of the other in its own task, so events
    that go to everyone do not meet all subscribers in one.
    """
    listens = subscriptions.select(
        "subscriber_id",
        F.explode(
            F.array(
                F.coalesce(F.concat(F.lit(SUPPLIER_KEY_PREFIX), F.col("supplier_id")), F.lit(ALL_SUPPLIERS)),
                F.lit(EVERYONE),
            )
        ).alias("_key"),
    )
    few = rows_bound(subscriptions) <= broadcast_row_limit(subscriptions.sparkSession)
    orders_ev = order_events.select(
        F.lit("order_updated").alias("event_type"),
        F.col("seq").cast("string").alias("event_ref"),
        "payload",
        F.explode(
            F.array(F.concat(F.lit(SUPPLIER_KEY_PREFIX), F.col("supplier_id")), F.lit(ALL_SUPPLIERS))
        ).alias("_key"),
    ).filter(F.col("_key").isNotNull())
    bulk_ev = bulk_events.select(
        F.lit("bulk_completed").alias("event_type"),
        F.col("job_id").alias("event_ref"),
        "payload",
        F.lit(EVERYONE).alias("_key"),
    )
    events = orders_ev.unionByName(bulk_ev)
    keys = ["_key"]
    if few:
        listens = F.broadcast(listens)
        # Few events make very many deliveries, so the events are dealt out to all tasks first.
        tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        events = events.repartition(tasks, "event_type", "event_ref")
    else:
        every = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
        events = events.withColumn("_event_part", F.pmod(F.hash("event_ref"), F.lit(SPREAD)).cast("int")).withColumn("_listener_part", every)
        listens = listens.withColumn("_listener_part", F.pmod(F.hash("subscriber_id"), F.lit(SPREAD)).cast("int")).withColumn("_event_part", every)
        keys += ["_event_part", "_listener_part"]
    return events.join(listens, keys, "inner").select("event_type", "event_ref", "subscriber_id", "payload")


def list_commands(ids: DataFrame, action: str, ts) -> DataFrame:
    """One list of ids (``pos``, ``order_id``) as commands of a single job with one action and time."""
    when = ts if isinstance(ts, Column) else F.to_timestamp(F.lit(str(ts)))
    return ids.select(
        F.lit("list").alias("job_id"),
        F.lit(0).cast("bigint").alias("seq"),
        when.alias("ts"),
        F.lit(action).alias("action"),
        F.col("pos").cast("int").alias("pos"),
        "order_id",
    )


# ---- edits and bulk commands together ----------------------------------------------

TIME_ORDER = ["ts", "src", "seq", "pos"]


def replay_outcomes(orders: DataFrame, patches: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply edits and bulk commands together in time order; one row per command.

    Order of application: ``ts``, then edits before bulk commands, then
    ``seq`` and list position.  Only edits can lock an order (status exactly
    'cancelled'), so edit outcomes do not depend on bulk commands.  A
    successful edit that sets a status starts a new segment of the order's
    history; inside a segment, bulk approve/reject change the status only
    if the segment started exactly 'pending', and only the first of them
    does.  Three running passes per order give the segment, the bulk
    effect inside it, and the running version and status.

    Columns: kind ('patch' or 'bulk'), job_id, seq, pos, ts, order_id,
    action, requested status and notes, outcome, old_status, status and notes
    after, flagged, version, writes.
    """
    edits = patches.select(
        F.lit(0).alias("src"), "seq", F.lit(0).alias("pos"), "ts", "order_id",
        F.lit("patch").alias("kind"), F.lit(None).cast("string").alias("job_id"),
        F.lit(None).cast("string").alias("action"), "status", "notes",
    )
    bulk = commands.select(
        F.lit(1).alias("src"), "seq", F.col("pos").cast("int").alias("pos"), "ts", "order_id",
        F.lit("bulk").alias("kind"), "job_id", "action",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("notes"),
    )
    cmds = edits.unionByName(bulk).join(_state(orders, "status", "notes", "version", "flagged"), "order_id", "left")
    found = F.col("_found").isNotNull()
    is_patch = F.col("src") == 0
    when_key = F.struct(*[F.col(c) for c in TIME_ORDER])
    valid_patch = is_patch & found & valid_status(F.col("status"))
    first_cancel = (
        cmds.filter(valid_patch & (F.col("status") == "cancelled"))
        .groupBy("order_id")
        .agg(F.min(when_key).alias("_first_cancel"))
    )
    cmds = cmds.join(first_cancel, "order_id", "left")
    ok_patch = (
        valid_patch
        & (F.col("_s0") != "cancelled")
        & (F.col("_first_cancel").isNull() | (when_key <= F.col("_first_cancel")))
    )
    opens = ok_patch & F.col("status").isNotNull()
    cmds = cmds.select("*", ok_patch.alias("_ok"), opens.alias("_opens"))
    one = keyed_running(
        cmds, "order_id", TIME_ORDER,
        counts={"_segment": F.col("_opens")},
        lasts={"_prev_set": F.when(F.col("_opens"), F.col("status"))},
    )
    seg_start = F.when(F.col("_opens"), F.col("status")).otherwise(F.coalesce(F.col("_prev_set"), F.col("_s0")))
    is_bulk_change = (
        found & (F.col("src") == 1) & F.col("action").isin("approve", "reject") & (F.col("_seg_start") == "pending")
    )
    one = one.select(
        "*",
        seg_start.alias("_seg_start"),
        F.concat_ws("/", F.col("order_id"), F.col("_segment").cast("string")).alias("_segkey"),
    )
    two = keyed_running(
        one.select("*", is_bulk_change.alias("_change")), "_segkey", TIME_ORDER,
        counts={"_changes": F.col("_change")},
        firsts={"_first_change": F.when(F.col("_change"), F.col("action"))},
    )
    target = F.when(F.col("_first_change") == "approve", F.lit("approved")).otherwise(F.lit("rejected"))
    status_after = (
        F.when(~found, F.lit(None).cast("string"))
        .when(F.col("_seg_start") != "pending", F.col("_seg_start"))
        .when(F.col("_changes") >= 1, target)
        .otherwise(F.lit("pending"))
    )
    is_flag = found & (F.col("src") == 1) & (F.col("action") == "flag")
    writes = (
        (F.col("_ok") & (F.col("status").isNotNull() | F.col("notes").isNotNull()))
        | is_flag
        | (F.col("_change") & (F.col("_changes") == 1))
    )
    two = two.select("*", status_after.alias("_after"), writes.alias("writes"), is_flag.alias("_flag"))
    three = keyed_running(
        two, "order_id", TIME_ORDER,
        counts={"_writes": F.col("writes"), "_flags": F.col("_flag")},
        lasts={"_before": F.col("_after"), "_noted": F.when(F.col("_ok"), F.col("notes"))},
    )
    old_status = F.when(found, F.coalesce(F.col("_before"), F.col("_s0")))
    patch_outcome = (
        F.when(~found, F.lit("not_found"))
        .when(~valid_status(F.col("status")), F.lit("bad_request"))
        .when(~F.col("_ok"), F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    bulk_outcome = (
        F.when(~found, F.lit("failed"))
        .when(F.col("action") == "flag", F.lit("completed"))
        .when((F.col("action") == "approve") & (F.col("_after") == "approved"), F.lit("completed"))
        .when((F.col("action") == "reject") & (F.col("_after") == "rejected"), F.lit("completed"))
        .otherwise(F.lit("failed"))
    )
    return three.select(
        "kind", "job_id", "seq", "pos", "ts", "src", "order_id", "action", "status", "notes",
        F.when(is_patch, patch_outcome).otherwise(bulk_outcome).alias("outcome"),
        old_status.alias("old_status"),
        F.col("_after").alias("status_after"),
        F.coalesce(F.when(F.col("_ok"), F.col("notes")), F.col("_noted"), F.col("_n0")).alias("notes_after"),
        F.when(found, F.col("_f0") | (F.col("_flags") >= 1)).alias("flagged"),
        F.when(found, F.col("_v0") + F.col("_writes")).cast("int").alias("version"),
        "writes",
    )


def replayed_orders(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The orders after a replay: last status, notes set by edits, flag, version, last write time."""
    last = F.struct(*[F.col(c) for c in TIME_ORDER])
    w = outcomes.filter(F.col("writes"))
    changed = w.groupBy(F.col("order_id").alias("id")).agg(
        F.max_by("status_after", last).alias("status"),
        F.max_by("notes", F.when(F.col("notes").isNotNull(), last)).alias("_nt"),
        F.max_by("flagged", last).alias("flagged"),
        F.max_by("version", last).alias("version"),
        F.max_by("ts", last).alias("updated_at"),
    )
    base = orders.select("id", F.col("notes").alias("_n0"))
    rows = changed.join(base, "id", "inner").select(
        "id", "status", F.coalesce("_nt", "_n0").alias("notes"), "flagged", "version", "updated_at"
    )
    return replace_rows(orders, _changed_full_rows(orders, rows))


def stale_edit_report(outcomes: DataFrame, patches: DataFrame) -> DataFrame:
    """Per supplier and UTC month of the edit: how far versioned edits were behind.

    ``outcomes`` are the rows of ``patch_outcomes``; ``patches`` supplies
    ``seq`` and ``expected_version``.  For each edit of a known order that
    carries an expected version, the order's version just before the edit
    is compared with it: equal is current, lower expected is stale (the
    sender saw an older version), higher is ahead.  Columns: supplier_id,
    month, versioned_edits, current_edits, stale_edits, ahead_edits,
    max_lag (versions behind, 0 when none is stale).
    """
    expected = patches.filter(F.col("expected_version").isNotNull()).select("seq", "expected_version")
    before = F.col("version") - F.when(F.col("writes"), F.lit(1)).otherwise(F.lit(0))
    rows = (
        outcomes.filter(F.col("outcome") != "not_found")
        .join(expected, "seq", "inner")
        .select(
            "supplier_id",
            F.date_format("ts", "yyyy-MM").alias("month"),
            (before - F.col("expected_version")).alias("lag"),
        )
    )
    return rows.groupBy("supplier_id", "month").agg(
        F.count(F.lit(1)).alias("versioned_edits"),
        F.count_if(F.col("lag") == 0).alias("current_edits"),
        F.count_if(F.col("lag") > 0).alias("stale_edits"),
        F.count_if(F.col("lag") < 0).alias("ahead_edits"),
        F.greatest(F.coalesce(F.max("lag"), F.lit(0)), F.lit(0)).cast("int").alias("max_lag"),
    )


def late_edit_report(patches: DataFrame) -> DataFrame:
    """Per UTC day of the edit's time: edits, late edits and the largest delay in seconds.

    An edit is late when an edit that arrived before it (lower ``seq``)
    carries a later time; its delay is the difference.  The running latest
    time runs over the whole feed in arrival order, one key holding every
    row, which the running-aggregate helper spreads over all tasks.
    """
    rows = patches.select("seq", "ts", F.lit(0).alias("_feed"))
    run = keyed_running(rows, "_feed", ["seq"], maxes={"_latest_before": F.col("ts")})
    delay = F.unix_micros("_latest_before") - F.unix_micros("ts")
    flagged = run.select(
        F.to_date("ts").alias("day"),
        F.when(delay > 0, delay / F.lit(1_000_000.0)).alias("delay_s"),
    )
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count("delay_s").alias("late_edits"),
        F.coalesce(F.max("delay_s"), F.lit(0.0)).alias("max_delay_seconds"),
    )


def supplier_edit_activity(patch_rows: DataFrame, bulk_rows: DataFrame) -> DataFrame:
    """Per supplier and UTC month: edits and bulk commands on its orders, and how many succeeded.

    ``patch_rows`` are rows of ``patch_outcomes`` and ``bulk_rows`` rows of
    ``bulk_outcomes``; commands on unknown orders have no supplier and are
    left out.  Columns: supplier_id, month, edits, edits_ok, bulk_commands,
    bulk_completed, success_rate (successes over all commands).
    """
    edits = patch_rows.filter(F.col("supplier_id").isNotNull()).select(
        "supplier_id", F.date_format("ts", "yyyy-MM").alias("month"),
        F.lit(1).alias("e"), (F.col("outcome") == "ok").cast("int").alias("e_ok"),
        F.lit(0).alias("b"), F.lit(0).alias("b_ok"),
    )
    bulk = bulk_rows.filter(F.col("supplier_id").isNotNull()).select(
        "supplier_id", F.date_format("ts", "yyyy-MM").alias("month"),
        F.lit(0).alias("e"), F.lit(0).alias("e_ok"),
        F.lit(1).alias("b"), (F.col("outcome") == "completed").cast("int").alias("b_ok"),
    )
    per = edits.unionByName(bulk).groupBy("supplier_id", "month").agg(
        F.sum("e").cast("bigint").alias("edits"),
        F.sum("e_ok").cast("bigint").alias("edits_ok"),
        F.sum("b").cast("bigint").alias("bulk_commands"),
        F.sum("b_ok").cast("bigint").alias("bulk_completed"),
    )
    return per.withColumn(
        "success_rate",
        safe_ratio(F.col("edits_ok") + F.col("bulk_completed"), F.col("edits") + F.col("bulk_commands")),
    )
