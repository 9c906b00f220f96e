"""Full-text helpers for the user-agent field.

An agent is searched like an analysed text field: its words are the maximal
runs of Unicode letters and decimal digits, lower-cased.  ``Firefox/123.0``
gives ``firefox``, ``123`` and ``0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(col: Column) -> Column:
    """Array of the lower-cased words of a text; NULL for NULL text.

    Words are found first and lower-cased after (lower-casing can produce
    combining marks, which are not word characters).  The words are
    lower-cased together, joined by spaces, which keeps the work in
    generated code instead of a per-element lambda.
    """
    raw = F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)
    return F.when(F.size(raw) == 0, raw).otherwise(F.split(F.lower(F.array_join(raw, " ")), " "))


def normalise_words(terms: list[str]) -> list[str]:
    """Query words lower-cased, as the field's words are."""
    return sorted({t.lower() for t in terms if t})


def has_any_word(col: Column, terms: list[str]) -> Column:
    """True when the text shares at least one word with ``terms``."""
    wanted = normalise_words(terms)
    if not wanted:
        return F.lit(False)
    return F.coalesce(
        F.arrays_overlap(words(col), F.array(*[F.lit(t) for t in wanted])), F.lit(False)
    )
