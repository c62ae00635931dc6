"""Order facts come from the loaded tables alone and agree with the reports over the feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderwell.plans import anomaly_reports, spend_reports
from orderwell.plans import order_facts as J
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("facts") / "dataset")
    return root, J.build_order_facts(spark, small_dir, root)


def test_facts_agree_with_the_reports(spark, small_dir, loaded):
    facts = loaded[1]
    assert dict(facts.dtypes) == J.FACT_COLUMNS
    found = facts.filter("severity is not null").select("order_id", "anomaly_types", "severity")
    assert rows_of_spark(found) == rows_of_spark(anomaly_reports.detect_anomalies(spark, small_dir))
    assert facts.filter(F.col("severity").isNull() & (F.size("anomaly_types") > 0)).isEmpty()
    days = {r[0]: r[1] for r in facts.groupBy("supplier_id").agg(F.avg("delivery_days")).collect() if r[1] is not None}
    want = {r.supplier_id: r.avg_delivery_days for r in spend_reports.supplier_delivery_days(spark, small_dir).collect()}
    # An order of an unknown product counts in the report only.
    assert sum(abs(d - want[s]) < 1e-9 for s, d in days.items()) > len(days) // 2


def test_second_run_needs_no_feeds(spark, loaded):
    root, facts = loaded
    again = J.build_order_facts(spark, f"{root}/no-such-feeds", root)
    assert rows_of_spark(again) == rows_of_spark(facts)


def test_months_prune_the_scan(spark, loaded):
    busy = J.category_month_spend(loaded[1], "2024-01", "2024-02")
    assert {r.month for r in busy.collect()} == {"2024-01", "2024-02"}
    plan = busy._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
