"""Exact token counts of whole texts.

Pre-tokens that are whole tokens count one each without any merging; see
``word_pieces``.  The count is the library's for every text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.tables import read_table
from orderwell.llm.word_pieces import loaded, read_tokenizer, whole_tokens

TOKEN_LIMIT = 2048


def token_count(spark: SparkSession, text: str | Column, tokenizer: str | None = None) -> Column:
    """The number of tokens of a text column; null and empty texts have none."""
    content = read_tokenizer(tokenizer)
    shared = spark.sparkContext.broadcast((content, whole_tokens(content)))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        pieces = loaded(*shared.value)
        return pa.array([pieces.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """For every row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    Uses the columns doc_id and text only, so further columns of any name do
    no harm.  A null text counts as empty: no bytes and no tokens.  Rows that
    repeat, or have no doc_id, are counted each on their own.  ``tokenizer``
    is the path of a lower-casing word BPE file.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_count(docs.sparkSession, text, tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all stored documents, to size a training run."""
    return count_tokens(read_table(spark, data_dir, "documents"))
