"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams they share: the kernel counts the
n-grams of one to four bytes present in both, over the geometric mean of how
many each has.  A ridge regression in this kernel, one for each language
against the rest, is fitted on a bounded sample.  It is kept small by the
Nystroem method: texts are described by their kernel values with a fixed number
of landmark texts.

Kernel values with the landmarks and the regression are both matrix products,
so they are multiplied out once; a batch of texts is then scored by one product
of its n-gram table and the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.llm.tables import read_table, text_bytes

LONGEST_GRAM = 4
GRAM_BITS = 15
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3
UNDETERMINED = "und"
_BLOCK = 128
_PART = 1 << 20


def grams(text: bytes) -> np.ndarray:
    """Which n-grams are present, each hashed to one of 2**GRAM_BITS places."""
    present = np.zeros(1 << GRAM_BITS, dtype=bool)
    text = text.lower()
    for start in range(0, len(text), _PART):
        letters = np.frombuffer(text[start : start + _PART + LONGEST_GRAM - 1], dtype=np.uint8).astype(np.uint32)
        code = np.zeros(len(letters) + 1, dtype=np.uint32)
        for size in range(1, min(LONGEST_GRAM, len(letters)) + 1):
            code = (code[:-1] + letters[size - 1 :] + np.uint32(1)) * np.uint32(0x9E3779B1)
            present[code >> np.uint32(32 - GRAM_BITS)] = True
    return present


def _scaled(present: np.ndarray) -> np.ndarray:
    """Rows whose products are kernel values."""
    present = present.astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # of each n-gram place for each language

    def scores(self, present: np.ndarray) -> np.ndarray:
        """For each row and language, 1 for a sure yes and -1 for a sure no."""
        return _scaled(present) @ self.weights


def fit(present: np.ndarray, languages: list[str]) -> Model:
    """Fit on packed n-gram rows and their languages."""
    names = sorted(set(languages))
    # Landmarks: rows of every language in turn.
    order = np.argsort([languages[:i].count(x) for i, x in enumerate(languages)], kind="stable")
    landmarks = _scaled(np.unpackbits(present[order[:LANDMARKS]], axis=1))
    among = landmarks @ landmarks.T
    values, vectors = np.linalg.eigh(among.astype(np.float64))
    large = values > 1e-6 * values.max()
    root = vectors[:, large] / np.sqrt(values[large])
    near = np.concatenate(
        [_scaled(np.unpackbits(present[i : i + _BLOCK], axis=1)) @ landmarks.T for i in range(0, len(present), _BLOCK)]
    )
    features = near @ root
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Every language weighs the same, however many rows it has.
    share = np.array([1 / languages.count(x) for x in languages])[:, None]
    left = features.T @ (features * share) + RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(left, features.T @ (target * share))
    return Model(names, (landmarks.T @ (root @ solved)).astype(np.float32))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Fit on at most ``per_language`` rows of each ``lang``; None without labelled rows.

    Rows are drawn by a hash of doc_id.  Only their n-grams, 4 KB for each row,
    come to the driver.
    """
    labelled = labelled.filter("lang is not null and doc_id is not null")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Bounded by per_language rows for each language.
    sample = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(drawn)).filter(F.col("n") <= per_language)
    ids = sample.select("doc_id").distinct()

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(grams(t.as_py())).tobytes() for t in texts], pa.binary())

    rows = (
        labelled.join(F.broadcast(ids), "doc_id", "left_semi")
        .select("lang", "doc_id", packed(text_bytes()).alias("grams"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("grams", "ascending")])
    )
    if not rows.num_rows:
        return None
    present = np.stack([np.frombuffer(g, np.uint8) for g in rows.column("grams").to_pylist()])
    return fit(present, [str(x) for x in rows.column("lang").to_pylist()])


def language_column(spark: SparkSession, model: Model, text: str | Column) -> Column:
    """A struct of the likeliest language of UTF-8 texts and its score from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(texts), _BLOCK):
            block = shared.value.scores(np.stack([grams(t.as_py()) for t in texts[start : start + _BLOCK]]))
            names += [shared.value.languages[i] for i in block.argmax(axis=1)]
            scores += np.clip((block.max(axis=1) + 1) / 2, 0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return of(text)


def held_out() -> Column:
    """Every fifth document, by a checksum of its id; these are never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))


def _predicted(docs: DataFrame, model: Model | None) -> Column:
    """The prediction for each row; null where the text has no letter or nothing could be learned."""
    if model is None:
        return F.lit(None).cast("struct<lang: string, score: double>")
    return F.when(_has_letter(), language_column(docs.sparkSession, model, text_bytes()))


def identify_languages(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, held_out, lang_pred and score (0 to 1).

    Learns from the text and lang of rows that are not held out, then predicts
    from the text alone.  A text that is null or has no letter is ``und`` with
    score 0, and so is every text if no row has a lang.  A row without a
    doc_id is held out.  Rows that repeat are predicted each on their own.
    Only doc_id, text and lang are read.
    """
    found = _predicted(docs, train(docs.filter(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.coalesce("found.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce("found.score", F.lit(0.0)).alias("score"),
    )


def keep_identified(docs: DataFrame, languages: list[str] | None = None, unlabelled_stay: bool = False) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in one of ``languages``, or in any that was learned.

    Texts that are ``und`` go.  Where nothing could be learned, for want of rows
    with a lang, every text with a letter stays; if ``languages`` are asked for,
    that is an error, as no text can be told to be in one, unless ``unlabelled_stay``.
    A null or empty text goes.  Rows that repeat, or have no doc_id, are judged each
    on their own.

    The score does not decide: some texts in a learned language score as low as
    texts in others, so a least score would lose them.
    """
    model = train(docs.filter(~held_out()))
    if model is None:
        if languages is not None and not unlabelled_stay and not docs.isEmpty():
            raise ValueError("no document with a lang to learn languages from")
        return docs.filter(_has_letter())
    found = _predicted(docs, model)["lang"]
    return docs.filter(found.isNotNull() if languages is None else found.isin(languages))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
