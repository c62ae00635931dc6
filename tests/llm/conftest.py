"""Small document tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, value long, row long, old string, size int, kept string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang): nulls, empty and long texts, ties, repeated ids and repeated rows."""
    shared = prose(1, 60)
    return [
        (1, shared, "en"),
        (2, shared.replace(" ", "  "), "en"),
        (3, shared + " and a few words more", "en"),
        (4, None, None),
        (5, "", "en"),
        (6, " \t\n", "de"),
        (7, "Ä\u2003É ☃ 12 <|endoftext|> don't", "de"),
        (8, prose(2, 9000), "de"),
        (8, "the same id with another text", "de"),
        (9, "repeated row", "fr"),
        (9, "repeated row", "fr"),
        (None, "no id", None),
        (None, shared, "en"),
        (10, "ab" * 400, "fr"),
        (11, prose(3, 30) + " " + shared[:150], "fr"),
        (12, "...", "fr"),
        (15, prose(4, 200), "en"),
    ]


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents whose further columns have names that operators use themselves."""

    def make(rows: list[tuple]):
        full = [(i, t, lang, None, None, 7, None, "x", 1, None) for i, t, lang in rows]
        return spark.createDataFrame(full, COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs, odd_rows):
    return make_docs(odd_rows).coalesce(2)
