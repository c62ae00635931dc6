"""Documents that are equal but for white space.

Each text is hashed in chunks by a polynomial over its bytes.  Chunk hashes
compose: that of two parts together is the first, shifted by the length of the
second, plus the second.  So all chunks of a huge document are hashed at once
and combined afterwards.

Equal fingerprints are only a claim.  The texts behind each claim are compared
chunk by chunk as they stream through an aggregate: within a claim, every
chunk's smallest and largest text must be the same.  Tasks reduce their own
rows first, so a text with a million copies sends one row from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.tables import chosen_rows, joined_by_key, read_table, stored, text_bytes, text_key

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PRIMES = (2_147_483_647, 2_147_483_629)  # the two largest below 2**31
BASES = (1_103_515_245, 1_664_525)
CHUNK_BYTES = 4096
COMPARED_BYTES = 1 << 16
# Bits of the filter that picks the texts to compare.  Where it fills up, more
# texts than need be are compared; results stay the same.
FILTER_BITS = 1 << 26


class Fingerprint:
    """Polynomial hashes of bytes modulo two primes."""

    def __init__(self, primes: tuple[int, int] = PRIMES) -> None:
        self.primes = primes
        powers = [[pow(b, CHUNK_BYTES - 1 - i, p) for b, p in zip(BASES, primes, strict=True)] for i in range(CHUNK_BYTES)]
        # Sums stay exact: bytes below 2**8 times powers below 2**31, 2**12 of them, are below 2**53.
        self._powers = np.array(powers, dtype=np.float64)

    def joined(self, first: tuple[int, int], second: tuple[int, int], length: int) -> tuple[int, int]:
        """The hashes of two parts together; ``length`` is the number of bytes of the second."""
        (a, b), (c, d), (p, q) = first, second, self.primes
        return (a * pow(BASES[0], length, p) + c) % p, (b * pow(BASES[1], length, q) + d) % q

    def of(self, data: bytes) -> tuple[int, int]:
        values = np.frombuffer(data, dtype=np.uint8).astype(np.float64)
        head = len(values) % CHUNK_BYTES
        total = tuple(int(x) % p for x, p in zip(values[:head] @ self._powers[CHUNK_BYTES - head :], self.primes, strict=True))
        for chunk in values[head:].reshape(-1, CHUNK_BYTES) @ self._powers:
            total = self.joined(total, (int(chunk[0]), int(chunk[1])), CHUNK_BYTES)
        return total


def _fingerprints(docs: DataFrame, primes: tuple[int, int]) -> DataFrame:
    @F.arrow_udf("struct<n_bytes: bigint, hash_1: bigint, hash_2: bigint, sha256: binary>")
    def hashed(texts: pa.Array) -> pa.Array:
        fingerprint, rows = Fingerprint(primes), []
        for text in texts:
            data = text.as_py().translate(None, WHITE_SPACE)
            rows.append((len(data), *fingerprint.of(data), hashlib.sha256(data).digest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["n_bytes", "hash_1", "hash_2", "sha256"]
        )

    return docs.select(
        "doc_id",
        text_key().alias("text_key"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_points"),
        F.monotonically_increasing_id().alias("row"),
        hashed(text_bytes()).alias("print"),
    ).select("doc_id", "text_key", "n_points", "row", "print.*")


def _filter_of(repeated: DataFrame) -> np.ndarray:
    """A fixed number of bits, with those of all repeated fingerprints set."""
    spot = F.col("hash_1").bitwiseXOR(F.shiftleft("hash_2", 13)) % FILTER_BITS
    words = repeated.select(spot.alias("spot")).groupBy((F.col("spot") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("bits")
    )
    table = words.toArrow()  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return bits


def _has_false_claims(docs: DataFrame, repeated: DataFrame, primes: tuple[int, int]) -> bool:
    """Whether any two texts with the same fingerprint differ."""
    shared = docs.sparkSession.sparkContext.broadcast(_filter_of(repeated))
    names = ["n_bytes", "hash_1", "hash_2", "chunk", "data"]

    def claimed_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, fingerprint = shared.value, Fingerprint(primes)
        for batch in batches:
            rows: list[tuple] = []
            for text in batch.column(0):
                data = text.as_py().translate(None, WHITE_SPACE)
                one, two = fingerprint.of(data)
                spot = (one ^ two << 13) % FILTER_BITS
                if int(bits[spot >> 6]) >> (spot & 63) & 1:
                    starts = range(0, len(data), COMPARED_BYTES)
                    rows += [(len(data), one, two, s, data[s : s + COMPARED_BYTES]) for s in starts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    chunks = docs.select(text_bytes()).mapInArrow(
        claimed_chunks, "n_bytes bigint, hash_1 bigint, hash_2 bigint, chunk bigint, data binary"
    )
    compared = chunks.groupBy(*names[:4]).agg(F.min("data").alias("low"), F.max("data").alias("high"))
    return not compared.filter(F.col("low") != F.col("high")).isEmpty()


def find_copies(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns a row for each row of ``docs``: doc_id, keep_id (the doc_id of the
    row that stays), group_size, kept, text_sha256 (of the text without white
    space) and text_key.  Of a group the longest original text stays, by code
    points, then the smallest doc_id; of rows that repeat both, one.

    A null text counts as empty, and all empty texts are one group.  A row
    without a doc_id stays only if no row as long has one; keep_id is then
    null.  An empty table gives no rows.  Only doc_id and text are read.
    """
    prints = stored(_fingerprints(docs, primes), "fingerprints")
    claim = ["n_bytes", "hash_1", "hash_2"]
    repeated = prints.groupBy(*claim).count().filter("count > 1")
    if _has_false_claims(docs, repeated, primes):
        claim = [*claim, "sha256"]
    best = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row").alias("first")))
    prints = prints.withColumn("claim", F.concat_ws(" ", *[F.hex(c) for c in claim]))
    groups = prints.groupBy("claim").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    alone = F.col("group_size").isNull()
    return joined_by_key(prints, groups, "claim").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("best.first"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "text_key",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without copies: one whole row, all columns, of each group of equal texts."""
    return chosen_rows(docs, find_copies(docs).filter("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored documents are copies, and which of each group stays."""
    return find_copies(read_table(spark, data_dir, "documents"))
