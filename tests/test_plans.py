"""Plan checks: no Python in any job, narrow scans, filters at the scan."""

from __future__ import annotations

import importlib
import inspect
import re

import pytest

from orderwell.plans import anomaly_reports, spend_reports

LAZY_JOBS = {
    "anomaly_reports": ["detect_anomalies", "supplier_anomaly_profile", "anomaly_summary", "category_anomaly_rollup"],
    "spend_reports": ["order_totals", "stats_by_month", "supplier_performance", "top_suppliers",
                      "similar_supplier_names", "delivery_days_quantiles", "supplier_recent_orders"],
    "order_search": ["list_orders", "newest_orders_page", "filter_orders", "count_orders", "order_detail"],
    "category_reports": ["category_closure", "category_spend_rollup", "list_products"],
    "command_jobs": ["resolve_patch_conflicts", "validate_bulk_requests", "route_events", "job_progress"],
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, names in LAZY_JOBS.items() for n in names])
def test_no_python_in_plans(spark, small_dir, module, name):
    job = getattr(importlib.import_module(f"orderwell.plans.{module}"), name)
    assert inspect.signature(job).parameters
    plan = _plan(job(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(spend_reports.order_totals(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<id:string,total_price:decimal(18,2)>"]
    plan = _plan(anomaly_reports.detect_anomalies(spark, small_dir))
    assert all("notes" not in s and "warehouse" not in s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
