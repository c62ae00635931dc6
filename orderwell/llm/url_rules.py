"""Allow and block rules on page addresses, matched by a sorted sweep.

A rule names a host and a path.  It fits the host and all its subdomains, where
the address's path starts with the rule's.  Host and path form one key, with the
host written from the top level down (``com.example.www//en/``).  All keys that
start with a rule's key are one interval of the sorted keys, and the intervals of
a host nest like its paths.

An address has a key for its host and one for each domain above it.  These keys
and the ends of all intervals are sorted together.  Where an interval begins, its
rule goes on top of the stack of open rules; where it ends, the rule below comes
back.  A key takes the top of the stack at its place, and an address the longest
rule of its keys.  A rule thus costs two rows, however many hosts it reaches.  The
sweep is cut into ranges of (key, row), so a host with a third of all pages is
spread over tasks, and each range takes over what those before it left open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.running import keyed_running
from orderwell.llm.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without one."""
    url = F.col(url) if isinstance(url, str) else url
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _labels(host: str) -> Column:
    return F.reverse(F.split(host, "\\.", -1))


def _key(labels: Column, path: str | Column) -> Column:
    # No host has a slash, so the first one ends the host.
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def _places(rules: DataFrame, lengths: list[int]) -> DataFrame:
    """The keys where an interval begins or ends, and the rule on top of the stack from there on.

    ``lengths`` are those of the rules' paths.
    """
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("own", rule)
    shorter = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n < F.length("path"))
    starts = F.transform(shorter, lambda n: F.substring(F.col("path"), F.lit(1), n))
    around = rules.select("host", F.col("path").alias("inner"), F.explode(starts).alias("path")).join(rules, ["host", "path"])
    below = around.groupBy("host", F.col("inner").alias("path")).agg(F.max("own").alias("below"))
    key = _key(_labels("host"), "path")
    # No text has the byte 255, so every key of the interval is before its end.
    ends = F.array(
        F.struct(key.alias("key"), F.struct(F.col("own").alias("rule")).alias("top")),
        F.struct(F.concat(key, F.lit(b"\xff")).alias("key"), F.struct(F.col("below").alias("rule")).alias("top")),
    )
    return rules.join(below, ["host", "path"], "left").select(F.explode(ends).alias("place")).select("place.*")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """For every row of ``pages``: page_id, host, path, rule and verdict.

    ``rules`` has host, path (from its ``/`` on) and verdict.  Of the rules that
    fit, the longest wins, then the one with the longer host; of rules that differ
    only in their verdict, the later one in text order.  Where none fits, rule is
    null and the verdict is ``otherwise``.

    A null url, or one without ``://``, has an empty host and path and fits no
    rule.  A rule without a host or path is ignored.  Rows that repeat, or have no
    page_id, are judged each on their own.  Only page_id and url are read from
    ``pages``.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").dropna(subset=["host", "path"])
    # One row; there are no more lengths than characters in the longest path.
    reach = rules.agg(F.max(F.size(_labels("host"))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()
    lengths = sorted(reach["lengths"])

    addresses = pages.select(
        F.monotonically_increasing_id().alias("row"), F.struct("page_id", host_of("url").alias("host"), path_of("url").alias("path")).alias("page")
    )
    # Labels and characters beyond those of any rule decide nothing.
    labels = F.slice(_labels("page.host"), 1, reach["labels"] or 1)
    start = F.substring("page.path", 1, max(lengths, default=0))
    keys = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, 1, n), start))
    keyed = addresses.select("row", "page", F.posexplode(keys).alias("nth", "key"))
    keyed = keyed.select("row", "key", F.when(F.col("nth") == 0, F.col("page")).alias("page"), F.lit(True).alias("is_page"))
    line = keyed.unionByName(_places(rules, lengths).withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    swept = keyed_running(line.withColumn("line", F.lit(0)), "line", ["key", "is_page", "row"], lasts={"open": F.col("top")})
    judged = swept.filter("is_page").groupBy("row").agg(F.max("page").alias("page"), F.max("open.rule").alias("best"))
    return judged.select("page.*", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every stored page by the crawl rules."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
