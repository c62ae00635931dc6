"""A web archive that stores each payload once, under its digest.

Pages become WARC records.  The exact header of every record, with the head of
its HTTP response, is a row of the table ``records``.  The payload bytes are
rows of the table ``payloads``, one for each SHA-256 digest, however many pages
share them.  Joining the two by digest gives back the original records, and
every payload is hashed again when it is read.

Large payloads that repeat become ``revisit`` records, which refer to the one
``response`` with these bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.llm.tables import joined_by_key, read_table, stored, text_bytes
from orderwell.session import work_dir

# A page with a smaller payload is a response of its own, even where others have the same bytes.
SMALLEST_REVISIT = 1000
CAPTURE_TIME = "2025-01-01T00:00:00Z"
LINE_END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_name(page_id: str | Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    """A header line; none where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE_END)), F.lit(""))


def _header(capture_time: str) -> Column:
    """The WARC header of a record and the head of its HTTP response, as bytes."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE_END}"),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.col("n_bytes").cast("string")),
        F.lit(LINE_END),
    )
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    # A line break inside an address would end its header line.
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE_END}"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", _record_name("page_id")),
        _line("WARC-Target-URI", address),
        _line("WARC-Date", F.lit(capture_time)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, _record_name("refers_to"))),
        _line("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", length.cast("string")),
        F.lit(LINE_END),
        http,
    ).cast("binary")


def _field(name: str) -> Column:
    """A field of the WARC header, null where it is missing."""
    head = F.substring_index(F.col("header").cast("string"), LINE_END * 2, 1)
    return F.nullif(F.regexp_extract(head, f"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def write_archive(
    pages: DataFrame, folder: str, smallest_revisit: int = SMALLEST_REVISIT, capture_time: str = CAPTURE_TIME
) -> None:
    """Write a WARC record for each row of ``pages`` into the new ``folder``, its payload the html in UTF-8.

    Of records with equal payloads of at least ``smallest_revisit`` bytes, that
    with the largest page_id is the response and the others revisit it.

    A null html counts as empty, and a null url has no header line.  Pages
    without an id rank last; rows that share both the largest id and the
    payload are all responses.  Only page_id, url and html are read.
    """
    payload = text_bytes("html")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    facts = hashed.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("n_bytes"))
    facts = stored(facts, "payload-digests")
    shared = facts.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = stored(joined_by_key(facts, stored(shared, "shared-payloads"), "digest"), "archive-records")

    first = F.col("page_id").eqNullSafe(F.col("first_id"))
    revisit = F.col("n").isNotNull() & ~first
    large = F.col("n_bytes") >= smallest_revisit
    rows.withColumn("refers_to", F.when(revisit & large, F.col("first_id"))).select(
        "page_id", "digest", _header(capture_time).alias("header")
    ).write.parquet(f"{folder}/records")

    # Payloads are written where they are read; only the names of rows that another one stands for are moved.
    name = F.concat_ws(" ", "digest", "page_id").alias("name")
    copies = stored(rows.filter(revisit).select(name), "copied-payloads")
    payloads = hashed.select("digest", "payload", name).join(sized_broadcast(copies, copies), "name", "left_anti").drop("name")
    repeated = stored(rows.filter(F.col("n").isNotNull() & first).groupBy("digest").count().filter("count > 1").select("digest"), "repeated-pages")
    if not repeated.isEmpty():
        once = payloads.join(repeated, "digest", "left_semi").dropDuplicates(["digest"])
        payloads = payloads.join(repeated, "digest", "left_anti").unionByName(once)
    payloads.write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the records of an archive say, checked against the payloads.

    Returns for each record page_id, payload_bytes and payload_digest (SHA-1 in
    lower-case hex) of the full payload, record_type and refers_to, which is null
    for responses.  Fails if a payload is missing or has changed.
    """
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest",
        (F.sha2("payload", 256) == F.col("digest")).alias("sound"),
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    rows = joined_by_key(
        records.select(
            "page_id",
            "digest",
            _field("WARC-Type").alias("record_type"),
            _field("WARC-Payload-Digest").alias("stated"),
            F.regexp_extract(F.coalesce(_field("WARC-Refers-To"), F.lit("")), "^<urn:page:(.+)>$", 1).alias("target"),
        ),
        stored(payloads, "checked-payloads"),
        "digest",
    )
    sound = F.col("sound") & (F.concat(F.lit("sha1:"), F.col("sha1")) == F.col("stated"))
    fault = F.raise_error(F.concat(F.lit("archive: payload missing or changed: "), F.col("digest")))
    return rows.select(
        "page_id",
        "payload_bytes",
        F.when(F.coalesce(sound, F.lit(False)), F.col("sha1")).otherwise(fault).alias("payload_digest"),
        "record_type",
        F.nullif("target", F.lit("")).cast(records.schema["page_id"].dataType).alias("refers_to"),
    )


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``record`` and ``payload``: every original record as bytes, and its full payload.

    The records one after another are a WARC file.  A revisit record ends after
    the head of its HTTP response, as its payload is that of another record.
    """
    rows = spark.read.parquet(f"{folder}/records").join(spark.read.parquet(f"{folder}/payloads"), "digest")
    body = F.when(_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat("header", body, F.lit((LINE_END * 2).encode()))
    return rows.select("page_id", record.alias("record"), "payload")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages, and list the records as read back from the archive."""
    folder = work_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder)
