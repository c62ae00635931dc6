"""The web archive against a plain reading of its records.  All pages are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderwell.llm import archive, tables

COLUMNS = "page_id long, url string, html string, digest string, payload int"
LONG, SHORT = "<p>ä</p>" * 200, "<p>short</p>"
PAGES = [
    (1, "https://a.example/1", LONG),
    (2, "https://a.example/2\r\nX: y", LONG),
    (3, None, LONG),
    (3, None, LONG),
    (4, "https://a.example/4", SHORT),
    (5, "https://a.example/5", SHORT),
    (6, "https://a.example/6", None),
    (7, "https://a.example/7", ""),
    (None, "https://a.example/none", LONG),
    (None, "https://a.example/none", "x" * 3000),
    (8, "https://a.example/8", "y" * 3_000_000),
]


@pytest.fixture(scope="module")
def make_pages(spark):
    return lambda rows: spark.createDataFrame([(*r, "z", 1) for r in rows], COLUMNS)


def read_warc(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of the only record in ``data``."""
    head, rest = data.split(b"\r\n\r\n", 1)
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    assert rest[length:] == b"\r\n\r\n"
    return fields, rest[:length]


def test_records_come_back_whole(spark, make_pages, scratch_dir):
    folder = f"{scratch_dir}/archive"
    archive.write_archive(make_pages(PAGES), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({h or "" for _, _, h in PAGES})

    largest = defaultdict(int)
    for page_id, _, html in PAGES:
        largest[html or ""] = max(largest[html or ""], page_id or 0)
    want = Counter()
    for page_id, _, html in PAGES:
        data, first = (html or "").encode(), largest[html or ""] or None
        revisits = len(data) >= 1000 and page_id != first
        want[page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisits else "response", first if revisits else None] += 1
    assert Counter(tuple(r) for r in archive.read_archive(spark, folder).collect()) == want

    restored = Counter()
    for row in archive.restore_records(spark, folder).collect():
        fields, block = read_warc(bytes(row.record))
        http, payload = block.split(b"\r\n\r\n", 1)
        assert http.startswith(b"HTTP/1.1 200 OK\r\n")
        assert payload == (b"" if fields["WARC-Type"] == "revisit" else bytes(row.payload))
        assert "X" not in fields
        restored[row.page_id, bytes(row.payload)] += 1
    assert restored == Counter((i, (h or "").encode()) for i, _, h in PAGES)


def test_changed_payload_is_noticed(spark, make_pages, scratch_dir):
    archive.write_archive(make_pages(PAGES[:5]), f"{scratch_dir}/sound")
    spark.read.parquet(f"{scratch_dir}/sound/records").write.parquet(f"{scratch_dir}/spoilt/records")
    # Deliberately corrupted for the test.
    spoilt = spark.read.parquet(f"{scratch_dir}/sound/payloads").withColumn("payload", F.concat("payload", F.lit(b"!")))
    spoilt.write.parquet(f"{scratch_dir}/spoilt/payloads")
    with pytest.raises(PySparkException, match="payload missing or changed"):
        archive.read_archive(spark, f"{scratch_dir}/spoilt").collect()


def test_no_pages(spark, make_pages, scratch_dir):
    archive.write_archive(make_pages([]), f"{scratch_dir}/none")
    assert archive.read_archive(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("hot_keys", [1, 3, 10_000])
def test_hot_keys_join_like_others(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(tables, "HOT_KEYS", hot_keys)
    keys = ["a"] * 50 + ["b"] * 30 + ["c", "d", None, None]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, i int")
    groups = spark.createDataFrame([("a", 1, None), ("c", 3, "x"), ("e", 5, "y")], "key string, n int, t string")
    known = {"a": (1, None), "c": (3, "x")}
    want = {(k, i, *known.get(k, (None, None))) for i, k in enumerate(keys)}
    assert {tuple(r) for r in tables.joined_by_key(rows, groups, "key").collect()} == want
