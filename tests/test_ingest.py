"""Typing the feeds, constraint reports and the versioned dataset load."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from orderwell.plans import loading
from orderwell.sources import ingest

LOAD_TS = dt.datetime(2025, 1, 1)


def test_lenient_supplier_parsing(spark):
    raw = spark.createDataFrame(
        [(" s1 ", None, None, "4.25", None, " TRUE ", "2020-01-02T03:04:05Z"),
         ("s2", "B", None, "n/a", None, "yes", "02/01/2020"),
         ("s3", "C", None, "", None, "", "2020-01-02 03:04:05"),
         ("  ", "D", None, "1", None, "true", None)],
        "id string, name string, email string, rating string, country string, active string, created_at string",
    )
    got = {r.id: r for r in ingest.ingest_suppliers(raw, "2025-01-01 00:00:00").collect()}
    assert set(got) == {"s1", "s2", "s3"}
    assert got["s1"].name == "" and got["s1"].rating == Decimal("4.2500") and got["s1"].active
    assert got["s2"].rating is None and not got["s2"].active and got["s2"].created_at == LOAD_TS
    assert not got["s3"].active and got["s3"].created_at == dt.datetime(2020, 1, 2, 3, 4, 5)


def test_duplicate_ids_fail_the_job(spark):
    raw = spark.createDataFrame([("p1", "A", None, None, None), (" p1", "B", None, None, None)],
                                "id string, name string, category_id string, sku string, price decimal(18,2)")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.ingest_products(raw).collect()


def test_orders_collapse_copies_and_fail_on_conflicts(spark):
    cols = ("id string, supplier_id string, product_id string, quantity int, unit_price decimal(18,2), "
            "total_price decimal(18,2), status string, priority string, created_at timestamp, "
            "updated_at timestamp, warehouse string, notes string")
    row = ("o1", "s", "p", 1, Decimal("1.00"), Decimal("1.00"), "Pending", "low", LOAD_TS, LOAD_TS, "  wh_a ", None)
    typed = ingest.ingest_orders(spark.createDataFrame([row, row, (" ",) + row[1:]], cols)).collect()
    assert len(typed) == 1 and typed[0].warehouse == "wh_a" and typed[0].version == 0 and not typed[0].flagged
    assert typed[0].status == "Pending"
    clash = row[:5] + (Decimal("2.00"),) + row[6:]
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.ingest_orders(spark.createDataFrame([row, clash], cols)).collect()


def test_latest_category_row_wins(spark):
    raw = spark.createDataFrame([(" c1", "Old", "p", 1), ("c1", "New", "  ", 2), ("c2", "X", " c1", 3)],
                                "id string, name string, parent_id string, row_no long")
    got = sorted(tuple(r) for r in ingest.ingest_categories(raw).collect())
    assert got == [("c1", "New", None), ("c2", "X", "c1")]


def test_load_skips_when_stored_and_replaces_when_forced(spark, small_dir, scratch_dir):
    first = {r.table_name: r.row_count for r in loading.load_into(spark, small_dir, scratch_dir).collect()}
    assert set(first) == {"categories", "suppliers", "products", "orders"} and all(first.values())
    second = {r.table_name: r.row_count for r in loading.load_into(spark, small_dir, scratch_dir).collect()}
    assert second == first
    forced = {r.table_name: r.row_count for r in loading.load_into(spark, small_dir, scratch_dir, force=True).collect()}
    assert forced == first


def test_constraint_report_finds_redelivered_orders(spark, small_dir):
    rows = loading.check_constraints(spark, small_dir)
    kinds = {(r.table_name, r.constraint_name) for r in rows.collect()}
    assert ("orders", "primary_key") in kinds


# Made-up CSV feeds for the test: quoted commas, doubled quotes, a line break
# inside a quoted field, a short row and a blank id.
ORDERS_CSV = (
    "id,supplier_id,product_id,quantity,unit_price,total_price,status,priority,created_at,updated_at,warehouse,notes\n"
    'o1,s1,p1,2,1.50,3.00,pending,high,2024-01-01T10:00:00Z,2024-01-02 10:00:00, wh_a ,"says ""hi"", then\nleaves"\n'
    "  ,s1,p1,1,1.00,1.00,pending,low,2024-01-01T10:00:00Z,2024-01-01T10:00:00Z,,\n"
    "o2,s1,p1,1,1.00,1.00,approved,low,2024-01-01T10:00:00,2024-01-01T10:00:00\n"
)


def _write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w") as fh:
        fh.write(text)


def test_csv_orders_bound_by_position(spark, scratch_dir):
    from orderwell.sources.csv_feeds import read_csv_feed

    _write_csv(scratch_dir, "purchase_orders", ORDERS_CSV)
    rows = {r.id: r for r in ingest.ingest_orders(read_csv_feed(spark, scratch_dir, "purchase_orders", True)).collect()}
    assert set(rows) == {"o1", "o2"}
    assert rows["o1"].notes == 'says "hi", then\nleaves' and rows["o1"].warehouse == "wh_a"
    assert rows["o1"].total_price == Decimal("3.00") and rows["o1"].created_at == dt.datetime(2024, 1, 1, 10)
    assert rows["o2"].warehouse is None and rows["o2"].notes is None


def test_csv_bad_quantity_fails_the_load(spark, scratch_dir):
    from orderwell.sources.csv_feeds import read_csv_feed

    bad = ORDERS_CSV.replace("o2,s1,p1,1,", "o2,s1,p1,x,")
    _write_csv(scratch_dir, "purchase_orders", bad)
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.ingest_orders(read_csv_feed(spark, scratch_dir, "purchase_orders", True)).collect()


def test_csv_categories_keep_file_order(spark, scratch_dir):
    from orderwell.sources.csv_feeds import read_csv_feed

    _write_csv(scratch_dir, "product_categories", "id,name,parent_id\nc1,Old,\nc2,Two,c1\nc1,New, c2 \n")
    got = sorted(tuple(r) for r in ingest.ingest_categories(read_csv_feed(spark, scratch_dir, "product_categories")).collect())
    assert got == [("c1", "New", "c2"), ("c2", "Two", "c1")]


def test_csv_dataset_loads_like_parquet(spark, small_dir, scratch_dir):
    from orderwell.sources.csv_feeds import FEED_COLUMNS

    for name, cols in FEED_COLUMNS.items():
        feed = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "product_categories":
            feed = feed.orderBy("row_no")
        (feed.select(*[F.col(c).cast("string") for c in cols]).coalesce(1)
         .write.option("header", True).option("escape", '"').csv(f"{scratch_dir}/parts/{name}"))
        part = [f for f in os.listdir(f"{scratch_dir}/parts/{name}") if f.endswith(".csv")][0]
        os.makedirs(f"{scratch_dir}/csv", exist_ok=True)
        os.rename(f"{scratch_dir}/parts/{name}/{part}", f"{scratch_dir}/csv/{name}.csv")
    from_csv = {r.table_name: r.row_count for r in loading.load_csv_dataset(
        spark, f"{scratch_dir}/csv", f"{scratch_dir}/csv-out", multi_line=True).collect()}
    from_parquet = {r.table_name: r.row_count for r in loading.load_into(spark, small_dir, f"{scratch_dir}/pq-out").collect()}
    assert from_csv == from_parquet


def test_orders_read_in_part_shuffle_only_that_part(spark):
    schema = "id string, supplier_id string, status string, warehouse string, notes string, version int, flagged boolean"
    row = ("a", "s1", "pending", "w", None, 0, False)
    copies = spark.createDataFrame([row, row, ("b", "s2", "shipped", None, None, 0, False)], schema)
    narrow = ingest.with_other_columns_hashed(copies, ["status"])
    assert narrow.columns == ["id", "status", "_others"]
    got = sorted(tuple(r) for r in ingest.orders_from_hashed(narrow).collect())
    assert got == [("a", "pending", 0, False), ("b", "shipped", 0, False)]
    # The same value in another of the unread columns is a conflict, not a copy.
    moved = copies.unionByName(spark.createDataFrame([("a", "s1", "pending", None, "w", 0, False)], schema))
    with pytest.raises((PySparkException, Py4JJavaError), match="conflicting rows for id a"):
        ingest.orders_from_hashed(ingest.with_other_columns_hashed(moved, ["status"])).collect()
