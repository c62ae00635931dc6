"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: space, tab, line breaks, form feed.
_WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Trim surrounding white space of every kind, not only spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(_WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or null when nothing remains."""
    return F.nullif(strip_ws(c), F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    """The text as delivered, except that the empty string becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def is_true_text(c: Column | str) -> Column:
    """True exactly when the trimmed text equals 'true' in any letter case."""
    return F.lower(strip_ws(c)).eqNullSafe(F.lit("true"))


def name_key(c: Column | str) -> Column:
    """Lower-case letters and digits of a name; case, spaces and punctuation dropped."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(col), r"[^\p{L}\p{Nd}]", "")


def like_contains_pattern(text: str) -> str:
    """A LIKE pattern matching names that contain ``text``.

    ``%`` and ``_`` in the text stay wildcards.  A backslash before ``%``,
    ``_`` or another backslash escapes it; a backslash before any other
    character is dropped, as is a trailing one.
    """
    out = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            nxt = text[i + 1] if i + 1 < len(text) else None
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"
