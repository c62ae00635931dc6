"""Benchmark passages in documents, found by winnowing.

A passage is a run of consecutive words of a benchmark item.  Of the hashes of
``GRAM`` words in a row, every window of as many as fit into a passage keeps its
smallest.  Wherever a document repeats a passage, both keep the same hash for
it, so joining the few kept hashes misses no passage.

A hit says where in the document the hash was kept.  From there it is extended to
whole passages: only the runs of words whose window kept that hash are compared,
as text, with those of the benchmark.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.llm.tables import read_table, stored, text_key

PASSAGE_WORDS = 10
GRAM = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_ANY_WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def words_of(text: str = "text") -> Column:
    """The words of a text, A-Z in lower case: runs of ASCII letters, digits and anything beyond ASCII."""
    text = F.coalesce(F.col(text), F.lit(""))
    # lower() would also change letters beyond ASCII; where there are none it is faster.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(lowered, _BETWEEN_WORDS), lambda w: w != "")


def _at_each(array: str, size: int, value) -> Column:
    """``value(position)`` for every run of ``size`` elements."""
    values = F.transform(array, lambda _, i: value(i))
    # Runs that would pass the end are cut off.
    return F.slice(values, 1, F.greatest(F.size(array) - (size - 1), F.lit(0)))


def _kept_hashes(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``words`` by the hashes kept for passages of each length: ``kept``, ``length`` and ``start``.

    ``start`` is the first window that keeps the hash.  The next ones may keep it
    too, up to as many as a passage has grams; then it is listed again.
    """
    others = [c for c in texts.columns if c != "words"]
    texts = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    found = []
    for length in lengths:
        gram = min(GRAM, length)
        window = length - gram + 1
        grams, least = f"grams_{length}", f"least_{length}"
        texts = texts.withColumn(grams, _at_each("hashes", gram, lambda i, n=gram: F.xxhash64(*[F.get("hashes", i + j) for j in range(n)])))
        smallest = F.col(grams)
        if window > 1:
            smallest = _at_each(grams, window, lambda i, n=window, g=grams: F.least(*[F.get(g, i + j) for j in range(n)]))
        texts = texts.withColumn(least, smallest)
        marked = _at_each(
            least, 1, lambda i, n=window, v=least: F.when(
                (i % n == 0) | (F.get(v, i) != F.get(v, i - 1)), F.struct(F.get(v, i).alias("kept"), F.lit(length).alias("length"), i.alias("start"))
            ),
        )
        found.append(F.filter(marked, lambda m: m.isNotNull()))
    texts = texts.select(*others, F.concat(*found).alias("found"))
    return _exploded(texts, F.col("found"), "hit").select(*others, "hit.*")


def _passages(words: str, length: Column | int) -> Column:
    """Every run of ``length`` words as text."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))
    return F.when(F.size(words) >= length, runs)


def _extended(words: str, spans: str) -> Column:
    """Every run of words that may have led to a hit, with its start, length and text."""

    def around(hit: Column) -> Column:
        length = hit["length"]
        last = F.least(hit["start"] + length - F.least(length, F.lit(GRAM)), F.size(words) - length)
        return F.transform(
            F.sequence(hit["start"], last),
            lambda i: F.struct(i.alias("start"), length.alias("length"), F.array_join(F.slice(words, i + 1, length), " ").alias("passage")),
        )

    return F.flatten(F.transform(spans, around))


def _exploded(texts: DataFrame, array: Column, name: str) -> DataFrame:
    """A row for each element, with its position as ``start``.

    An inner explode would filter on the array's size first, and the optimizer
    would then compute the array again, inside out, for every single word.
    """
    others = [c for c in texts.columns if c not in ("found", "spans", "words")]
    return texts.select(*others, F.posexplode_outer(array).alias("start", name)).filter(F.col(name).isNotNull())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat passages of ``benchmark``: doc_id, text_key, n_hit and items.

    A passage is ``PASSAGE_WORDS`` consecutive words of an item, or all words of
    a shorter one.  ``n_hit`` counts the document's words inside any passage,
    ``items`` lists the item_ids whose passages occur.  Each distinct pair of
    doc_id and text comes once, and only with hits.
    """
    items = benchmark.select("item_id", words_of().alias("words")).filter(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(PASSAGE_WORDS)))
    items = stored(items, "benchmark-words")
    # At most PASSAGE_WORDS lengths.
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    if not lengths:
        return docs.select("doc_id", text_key().alias("text_key"), F.lit(0).alias("n_hit"), F.array("doc_id").alias("items")).limit(0)

    wanted = stored(_kept_hashes(items.select("words"), lengths).select("kept", "length").distinct(), "benchmark-hashes")
    texts = docs.select("doc_id", text_key().alias("text_key"), words_of().alias("words"))
    hits = _kept_hashes(texts, lengths).join(sized_broadcast(wanted, wanted.count()), ["kept", "length"], "left_semi")
    spans = stored(hits.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "length")).alias("spans")), "hits")

    suspects = sized_broadcast(spans.toDF("suspect", "suspect_text", "spans"), spans.count())
    searched = docs.select("doc_id", text_key().alias("text_key"), "text").join(
        suspects, F.col("doc_id").eqNullSafe(F.col("suspect")) & (F.col("text_key") == F.col("suspect_text"))
    )
    searched = searched.select("doc_id", "text_key", words_of().alias("words"), "spans")
    runs = _exploded(searched, _extended("words", "spans"), "run").select("doc_id", "text_key", "run.*")
    known = _exploded(items, _passages("words", F.col("length")), "passage")
    known = stored(known.groupBy("passage").agg(F.collect_set("item_id").alias("item_ids")), "benchmark-passages")
    repeated = runs.join(sized_broadcast(known, known.count()), "passage")
    spans = repeated.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda done, s: F.struct(
            (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["until"]), F.lit(0))).alias("words"),
            F.greatest(done["until"], s["end"]).alias("until"),
        ),
        lambda done: done["words"],
    )
    return spans.select("doc_id", "text_key", covered.alias("n_hit"), "items")


def check_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, n_hit, items (sorted as text) and contaminated.

    A null or empty text has no words and no hits.  Rows that repeat, or have
    no doc_id, are judged each on their own.  Items without words are never
    found; one without an item_id is, but is not listed.  An empty benchmark
    leaves all documents clean.  Only doc_id, item_id and text are read.
    """
    found = find_passages(docs, benchmark).toDF("found_id", "found_text", "n_hit", "items")
    counted = docs.select(
        "doc_id", text_key().alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(_ANY_WORD)), F.lit(0)).alias("n_words")
    )
    joined = counted.join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_text")), "left"
    )
    listed = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return joined.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(listed, F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that repeat no passage of ``benchmark``."""
    found = find_passages(docs, benchmark).select(F.col("doc_id").alias("_found_id"), F.col("text_key").alias("_found_text"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_found_id"]) & (text_key() == found["_found_text"]), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each stored document is benchmark text, with a digest of the items found."""
    checked = check_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return checked.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
