"""Regular expressions compiled to one deterministic automaton over bytes.

Understands literals, escapes, ``[...]`` classes of ASCII characters, groups
(``(?i:...)`` for either case), ``|``, ``?``, ``*``, ``+`` and ``{m}``, ``{m,}``,
``{m,n}``.  Patterns are joined by subset construction, then states that
behave alike are merged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_TOKEN = re.compile(r"\\x[0-9a-fA-F]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\((?:\?i?:)?|\{\d+(?:,\d*)?\}|.", re.DOTALL)
_ONE = re.compile(r"\\x([0-9a-fA-F]{2})|\\(.)|(.)", re.DOTALL)

# A parsed pattern: ("set", bytes), ("then", parts), ("or", parts) or ("repeat", part, least, most or None).
Node = tuple


def _character(match: re.Match) -> int:
    return int(match[1], 16) if match[1] else ord(match[2] or match[3])


def _members(token: str, either_case: bool) -> frozenset[int]:
    if token[0] == "[":
        codes = [(_character(m), m[3] == "-") for m in _ONE.finditer(token[1:-1])]
        found, i = set(), 0
        while i < len(codes):
            if i + 2 < len(codes) and codes[i + 1][1]:
                found |= set(range(codes[i][0], codes[i + 2][0] + 1))
                i += 3
            else:
                found.add(codes[i][0])
                i += 1
    else:
        found = {_character(_ONE.match(token))}
    if either_case:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


def parse(pattern: str) -> Node:
    tokens = _TOKEN.findall(pattern)[::-1]

    def choice(either_case: bool) -> Node:
        options: list[list[Node]] = [[]]
        while tokens and tokens[-1] != ")":
            token = tokens.pop()
            if token == "|":
                options.append([])
            elif token in ("?", "*", "+") or len(token) > 1 and token[0] == "{":
                least, _, most = {"?": "0,1", "*": "0,", "+": "1,"}.get(token, token.strip("{}")).partition(",")
                exact = "," not in token and token[0] == "{"
                options[-1].append(("repeat", options[-1].pop(), int(least), int(least) if exact else int(most) if most else None))
            elif token[0] == "(":
                options[-1].append(choice(either_case or "i" in token))
                tokens.pop()
            else:
                options[-1].append(("set", _members(token, either_case)))
        return ("or", [("then", parts) for parts in options])

    return choice(False)


def backwards(node: Node) -> Node:
    """The pattern that matches the same strings read from their ends."""
    kind, what, *rest = node
    if kind == "set":
        return node
    if kind == "repeat":
        return (kind, backwards(what), *rest)
    return (kind, [backwards(x) for x in (reversed(what) if kind == "then" else what)])


class _States:
    """States with free moves and moves by byte, built from parsed patterns."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def new(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, node: Node, start: int) -> int:
        """Attach a pattern after ``start``; returns the state after it."""
        kind, what = node[:2]
        if kind == "set":
            end = self.new()
            step = self.new()
            self.moves[step] = (what, end)
            self.free[start].append(step)
            return end
        if kind == "then":
            for part in what:
                start = self.add(part, start)
            return start
        end = self.new()
        if kind == "or":
            for part in what:
                self.free[self.add(part, start)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop = self.new()
            self.free[start].append(loop)
            self.free[self.add(part, loop)].append(loop)
            self.free[loop].append(end)
        else:
            self.free[start].append(end)
            for _ in range(most - least):
                start = self.add(part, start)
                self.free[start].append(end)
        return end


@dataclass(frozen=True)
class Automaton:
    """``table[state + classes[byte]]`` is the next state; states from ``accepting`` on end a match.

    States are offsets into the table.  ``found[state]`` lists the patterns that end there.
    """

    classes: bytes
    table: list[int]
    start: int
    accepting: int
    found: dict[int, tuple[int, ...]]

    def ends(self, data: bytes) -> list[tuple[int, int]]:
        """(position after the last byte, state) wherever a pattern ends."""
        table, accepting, state = self.table, self.accepting, self.start
        ends = []
        for position, kind in enumerate(data.translate(self.classes), 1):
            state = table[state + kind]
            if state >= accepting:
                ends.append((position, state))
        return ends

    def longest(self, data: bytes) -> int:
        """The length of the longest match at the start of ``data``, or -1."""
        best, state, dead = -1, self.start, self.table[0]
        for position, byte in enumerate(data, 1):
            state = self.table[state + self.classes[byte]]
            if state >= self.accepting:
                best = position
            elif state == dead == 0:
                break
        return best


def compile_patterns(patterns: list[Node], anywhere: bool = True) -> Automaton:
    """One minimal automaton for all patterns; with ``anywhere`` a match may start at any byte."""
    states = _States()
    begin = states.new()
    ends = {states.add(p, begin): i for i, p in enumerate(patterns)}

    sets = sorted({m[0] for m in states.moves if m}, key=sorted)
    signatures = [tuple(b in s for s in sets) for b in range(256)]
    kinds = {s: i for i, s in enumerate(dict.fromkeys(signatures))}
    classes = bytes(kinds[s] for s in signatures)
    example = {kind: byte for byte, kind in enumerate(classes)}

    def closed(some: set[int]) -> frozenset[int]:
        waiting, seen = list(some), set(some)
        while waiting:
            for x in states.free[waiting.pop()]:
                if x not in seen:
                    seen.add(x)
                    waiting.append(x)
        return frozenset(x for x in seen if states.moves[x] or x in ends)

    first = closed({begin})
    numbers, order, rows = {frozenset(): 0, first: 1}, [frozenset(), first], []
    for current in order:  # grows meanwhile
        row = []
        for kind in range(len(kinds)):
            byte = example[kind]
            after = closed({m[1] for x in current if (m := states.moves[x]) and byte in m[0]})
            after = after | first if anywhere else after
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        rows.append(row)

    # Merge states that end the same patterns and lead to merged states alike.
    found = [tuple(sorted(ends[x] for x in s if x in ends)) for s in order]
    table = np.array(rows)
    labels = {f: i for i, f in enumerate(sorted(set(found), key=lambda f: (bool(f), f)))}
    block = np.array([labels[f] for f in found])
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    # The dead state first, accepting states last.
    blocks = list(dict.fromkeys(block.tolist()))
    member = {b: int(np.flatnonzero(block == b)[0]) for b in blocks}
    blocks.sort(key=lambda b: bool(found[member[b]]))
    offset = {b: i * len(kinds) for i, b in enumerate(blocks)}
    return Automaton(
        classes=classes,
        table=[offset[b] for x in blocks for b in block[table[member[x]]].tolist()],
        start=offset[int(block[1])],
        accepting=min((offset[b] for b in blocks if found[member[b]]), default=len(blocks) * len(kinds)),
        found={offset[b]: found[member[b]] for b in blocks if found[member[b]]},
    )
