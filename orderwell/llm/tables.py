"""Intermediate tables of the corpus operators, and reading their inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return it as a scan.

    Later steps read the written rows instead of computing them again, and a
    lost executor costs no more than a new read.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(text: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(text).cast("string").cast("binary"), F.lit(b""))


def text_key(text: str = "text") -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(F.lit("text"), F.col(text))


def chosen_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One whole row of ``docs`` for each (doc_id, text_key) in ``chosen``, null ids included.

    A row that ``docs`` repeats comes back once.
    """
    key, number = "_chosen_key", "_chosen_number"
    wanted = chosen.select(F.col("doc_id").alias("_chosen_id"), F.col("text_key").alias("_chosen_text"))
    keyed = docs.withColumn(key, text_key())
    kept = keyed.join(
        wanted,
        keyed["doc_id"].eqNullSafe(wanted["_chosen_id"]) & (keyed[key] == wanted["_chosen_text"]),
        "left_semi",
    )
    same = Window.partitionBy("doc_id", key).orderBy(F.lit(0))
    return kept.withColumn(number, F.row_number().over(same)).filter(F.col(number) == 1).select(*_names(docs))


def _names(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


# Fewer keys than this can each hold more than one part in this many of all rows.
HOT_KEYS = 10_000


def joined_by_key(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of the one row that ``groups`` has for their ``key``, or nulls.

    Rows of keys that hold more than a ten-thousandth of all rows get theirs
    from a broadcast table, which has fewer than ``HOT_KEYS`` rows at any size,
    and are spread over all tasks.  The others are shuffled by key.  ``key`` is
    text.
    """
    added = [c for c in groups.columns if c != key]
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    hot = counts.filter(F.col("_rows") * HOT_KEYS > rows.count()).join(groups, key)
    marked = rows.join(F.broadcast(hot.select(key, F.struct(*added).alias("_hot"))), key, "left")
    # A key of its own for each row that has been served; no group has it.
    spread = F.concat(F.lit("#"), F.xxhash64(*rows.columns).cast("string"))
    marked = marked.withColumn("_key", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(spread))
    others = groups.select(F.col(key).alias("_key"), F.struct(*added).alias("_other"))
    row = F.coalesce("_hot", "_other")
    return marked.join(others, "_key", "left").select(*rows.columns, *[row[c].alias(c) for c in added])
