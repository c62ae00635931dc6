"""Fast, exact encoding with a lower-casing, word-end BPE tokenizer file.

The tokenizers library spends most of its time on normalising and splitting.
For texts of common letters both steps are one regular expression, after which
every pre-token is looked up in two places:

* the whole tokens: vocabulary strings shown beforehand, by encoding each of
  them with the library, to encode alone as exactly one token;
* a bounded memo of pre-tokens that were merged before.

Only what is in neither is merged, by the library's own BPE model.  White
space always ends a pre-token, so a stretch between white space that holds any
other character, or text like a special token, is encoded by the library.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable

from tokenizers import Tokenizer

TOKENIZER_NAME = "word_bpe_49k.json"
WORD_END = "</w>"
MEMO_ENTRIES = 800_000

# Characters whose normal form, lower case and letter class are known: ASCII
# without rare controls, and the letters of Latin-1.
_COMMON = bytes([*range(9, 14), *range(32, 127), *set(range(0xC0, 0x100)) - {0xD7, 0xF7}])
_PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-z0-9ß-öø-ÿ]+")
_STRETCH = re.compile(r"[^\t-\r ]+")
# What the fast path stands in for; other tokenizer files are refused.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content; by default the word BPE file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME), encoding="utf-8") as file:
        return file.read()


def _is_common(text: str) -> bool:
    try:
        return not text.encode("latin-1").translate(None, _COMMON) and "<|" not in text
    except UnicodeEncodeError:
        return False


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as a letter: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


_BYTE_LETTERS = _byte_letters()


def whole_tokens(content: str) -> dict[str, int]:
    """Vocabulary strings that the library encodes alone as exactly one token, with that token's id."""
    config = json.loads(content)
    steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
    splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if steps != ["NFC", "Replace", "Lowercase"] or splits[0].get("pattern", {}).get("Regex") != _SPLIT:
        raise ValueError("the tokenizer file must be a lower-casing word BPE that drops white space")
    letters = {letter: byte for byte, letter in _BYTE_LETTERS.items()}
    words = {}
    for piece, number in config["model"]["vocab"].items():
        if piece.endswith(WORD_END) and piece != WORD_END:
            try:
                word = bytes(letters[c] for c in piece.removesuffix(WORD_END)).decode()
            except (KeyError, UnicodeDecodeError):
                continue
            if _is_common(word) and _PRE_TOKEN.fullmatch(word):
                words[word] = number
    encoded = Tokenizer.from_str(content).encode_batch(list(words), add_special_tokens=False)
    return {w: i for (w, i), e in zip(words.items(), encoded, strict=True) if e.ids == [i]}


class _Memo(dict):
    """Computes what it lacks, and starts afresh when full."""

    def __init__(self, compute: Callable[[str], bytes], first: dict[str, bytes]) -> None:
        super().__init__(first)
        self._compute, self._first = compute, first

    def __missing__(self, key: str) -> bytes:
        if len(self) >= MEMO_ENTRIES + len(self._first):
            self.clear()
            self.update(self._first)
        value = self[key] = self._compute(key)
        return value


class WordPieces:
    """Encodes texts to ids, as little-endian unsigned 32-bit numbers in one bytes object."""

    def __init__(self, content: str, whole: dict[str, int]) -> None:
        self._tokenizer = Tokenizer.from_str(content)
        self._merge = self._tokenizer.model.tokenize
        self._pre_tokens = _Memo(self._merged, {w: struct.pack("<I", i) for w, i in whole.items()})

    def _merged(self, pre_token: str) -> bytes:
        pieces = self._merge(pre_token.encode().decode("latin-1").translate(_BYTE_LETTERS))
        return struct.pack(f"<{len(pieces)}I", *[p.id for p in pieces])

    def _by_lookup(self, text: str) -> bytes:
        return b"".join(map(self._pre_tokens.__getitem__, _PRE_TOKEN.findall(text.lower())))

    def _by_library(self, stretch: str) -> bytes:
        ids = self._tokenizer.encode(stretch, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        if _is_common(text):
            return self._by_lookup(text)
        return b"".join(
            self._by_lookup(s) if _is_common(s) else self._by_library(s) for s in _STRETCH.findall(text)
        )

    def count(self, text: str) -> int:
        return len(self.ids(text)) // 4


_LOADED: dict[int, WordPieces] = {}


def loaded(content: str, whole: dict[str, int]) -> WordPieces:
    """One encoder for each worker process, so that its memo serves all of the worker's tasks."""
    key = hash(content)
    if key not in _LOADED:
        _LOADED[key] = WordPieces(content, whole)
    return _LOADED[key]
