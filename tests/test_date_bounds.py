"""Date bounds at the edges of the calendar."""

from __future__ import annotations

import datetime as dt

from orderwell.operators import search


def test_an_offset_past_the_last_year_leaves_the_range_open():
    assert search.parse_instant("9999-12-31T23:00:00-05:00").date() == dt.date.max
    assert search.filter_date_range(None, "9999-12-31T23:00:00-05:00") is None
    assert search.parse_instant("0001-01-01T00:00:00+05:00").date() == dt.date.min
