"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same, duck

MODULES = ("anomaly_reports", "spend_reports", "order_search", "category_reports", "loading", "command_jobs")


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"orderwell.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper() and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(mod, attr[:-4].lower(), getattr(mod, attr), id=attr[:-4].lower())


@pytest.mark.parametrize("mod,name,sql", list(_cases()))
def test_job_matches_reference_sql(spark, mid_dir, mod, name, sql):
    assert_same(getattr(mod, name)(spark, mid_dir), duck(mid_dir), sql)
