"""UTC calendar-month buckets and month ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_START = "2023-01"
DEFAULT_END = "2024-12"


def month_of(c: Column | str) -> Column:
    """'YYYY-MM' of a timestamp in the session time zone (UTC)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM")


def _first_day(month: str) -> date:
    year, mon = month.split("-")
    return date(int(year), int(mon), 1)


def month_labels(start: str, end: str) -> list[str]:
    """Months from start to end inclusive as 'YYYY-MM'; empty when end < start."""
    lo, hi = _first_day(start), _first_day(end)
    out = []
    y, m = lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def created_in_months(start: str, end: str, column: str = "created_at") -> Column:
    """``column`` falls in the UTC months start..end, as a range Parquet can prune row groups with."""
    import datetime as dt

    lo = _first_day(start)
    hi = _first_day(end)
    after = date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1)
    utc = dt.timezone.utc
    return (F.col(column) >= F.lit(dt.datetime(lo.year, lo.month, 1, tzinfo=utc))) & (
        F.col(column) < F.lit(dt.datetime(after.year, after.month, 1, tzinfo=utc))
    )
