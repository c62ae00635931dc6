"""Session settings every job relies on, and the shared work folder.

All month buckets, hours of day and ISO timestamps in this library are UTC,
so the session time zone is pinned to UTC.  Adaptive execution stays on so
that Spark can coalesce small shuffles, turn a join into a broadcast once it
has measured a side, and split skewed join partitions (one supplier holds a
large share of all orders).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest dimension, in rows, that a join may broadcast.  Dimension sizes
# are checked against it before a broadcast hint is given; beyond it the
# join shuffles and adaptive execution handles skew.
BROADCAST_ROW_LIMIT_KEY = "spark.orderwell.broadcastRowLimit"
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000

_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    for key, value in _RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def broadcast_row_limit(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_ROW_LIMIT_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_ROW_LIMIT


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the operator and must be on storage every
    executor can reach; without it the jobs that checkpoint or write
    intermediate tables refuse to run.  Only a local session without the
    setting (as in tests) gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="orderwell-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint root for one run; writing to it makes the folder."""
    root = checkpoint_root(spark)
    return f"{root}/orderwell/{name}-{uuid.uuid4().hex[:12]}"
