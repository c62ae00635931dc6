"""Credentials left in texts.

All rules are compiled into one deterministic automaton, so a text is read once,
byte by byte, whatever the number of rules.  The automaton tells where a rule's
match ends; the rule read backwards from there gives the match's start.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.automaton import Automaton, backwards, compile_patterns, parse
from orderwell.llm.tables import read_table, text_bytes


@dataclass(frozen=True)
class Rule:
    """Matches are leftmost, longest and do not overlap; then those are dropped
    whose last group, or else whole match, has fewer than ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0


ASSIGNED = Rule(
    "assign",
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    6,
)
ACCESS_KEY = Rule("access", "AKIA[A-Z0-9]+", 20)
HEX_KEY = Rule("hex", "[0-9a-f]{24,}")  # a run of hex digits is one match, so its least length can be in the pattern
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_KEY)
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", "gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 20),
)


class Scanner:
    """Finds the matches of all rules in one pass over a text."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        parsed = [parse(r.pattern) for r in rules]
        self._rules = rules
        self._all = compile_patterns(parsed)
        self._forwards: list[Automaton] = [compile_patterns([p], anywhere=False) for p in parsed]
        self._backwards: list[Automaton] = [compile_patterns([backwards(p)], anywhere=False) for p in parsed]
        self._least = [re.compile(r.pattern.encode()) if r.least else None for r in rules]

    def _counts(self, rule: int, match: bytes) -> bool:
        if not (pattern := self._least[rule]):
            return True
        return len(pattern.fullmatch(match)[pattern.groups]) >= self._rules[rule].least

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in bytes, sorted."""
        done, found = [0] * len(self._rules), []
        for end, state in self._all.ends(data):
            for rule in self._all.found[state]:
                if end <= done[rule]:
                    continue
                back = self._backwards[rule].longest(data[done[rule] : end][::-1])
                if back < 0:
                    continue
                start = end - back
                done[rule] = start + self._forwards[rule].longest(data[start:])
                if self._counts(rule, data[start : done[rule]]):
                    found.append((start, rule, done[rule]))
        return sorted(found)


def _in_characters(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Byte positions as code points; matches themselves are ASCII."""
    at = points = 0
    out = []
    for start, rule, end in spans:
        points += len(data[at:start].decode())
        at = start
        out.append((points, rule, points + end - start))
    return out


def secret_spans(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Matches in UTF-8 texts: an array of (kind, start, end), by start and then in the order of the rules."""
    scanner = Scanner(rules)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            data = text.as_py()
            spans = scanner.spans(data)
            rows.append([{"kind": rules[r].kind, "start": s, "end": e} for s, r, e in _in_characters(data, spans)])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return of(text)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For every row of ``docs``: doc_id and found, the array of secrets (kind, start, end) in its text.

    Positions count code points, ends exclusive.  A null or empty text has
    none.  Rows that repeat, or have no doc_id, are searched each on their own.
    Only doc_id and text are read, so further columns of any name do no harm.
    """
    return docs.select("doc_id", secret_spans(text_bytes(), rules).alias("found"))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all stored documents: counts by kind, a digest of the basic kinds, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kind(r.kind)).cast("bigint").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_listed(of_kind(*[r.kind for r in BASE_RULES])).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
