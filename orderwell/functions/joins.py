"""Size-checked broadcast of dimension tables.

A dimension is broadcast only when a row count bounds it below the session
limit (``spark.orderwell.broadcastRowLimit``).  Beyond that the join
shuffles on its key; adaptive execution then splits partitions skewed by a
hot key (one supplier may hold a large share of all orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.session import broadcast_row_limit


_COUNTS: dict[tuple, int] = {}


def rows_bound(df: DataFrame) -> int:
    """Row count of a table, used as an upper bound for what is derived from it.

    On a Parquet scan without filters this reads only file footers and row
    group metadata.  Counts are remembered per plan and input files for the
    life of the process, so repeated jobs over the same feeds count once.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())))
    if key not in _COUNTS:
        _COUNTS[key] = df.count()
    return _COUNTS[key]


def sized_broadcast(df: DataFrame, bound: int | DataFrame) -> DataFrame:
    """``broadcast(df)`` when ``bound`` rows fit the limit, else ``df`` unchanged.

    ``bound`` is a row count, or a source table whose row count bounds ``df``
    (for example the supplier feed bounds any per-supplier aggregate).
    """
    n = bound if isinstance(bound, int) else rows_bound(bound)
    if n <= broadcast_row_limit(df.sparkSession):
        return F.broadcast(df)
    return df
