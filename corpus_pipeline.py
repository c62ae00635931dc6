"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and what it returns
is written and read again before the next.  All stages but the last return
whole rows of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderwell.llm import contamination, exact_copies, language, near_copies, packing
from orderwell.llm.tables import read_table, stored

# Languages the corpus is built for.
LANGUAGES = ["de", "en", "es", "fr"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_wanted_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is identified as one of ``LANGUAGES``; texts without a letter are in none.

    Where no document has a lang to learn from, all texts with a letter stay.
    """
    return language.keep_identified(docs, LANGUAGES, unlabelled_stay=True)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language identification", in_wanted_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
