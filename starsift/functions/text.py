"""Text decoding, cleaning and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    try_validate_utf8,
    when,
)

# Possessive quantifiers prevent regex stack overflows on arbitrarily long texts.
TAG_PATTERN = r"<[^>]++>"
WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]++(?:['’.][\p{L}\p{M}\p{N}_]++)*+"
PLAIN_WORD_PATTERN = r"[a-z']++"


def validate_text(raw: Column | str) -> Column:
    """Return a binary or string column as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(raw)


def strip_tags(text: Column | str, replacement: str = "") -> Column:
    """Remove HTML tags. Pass a space as ``replacement`` to keep adjacent words separate."""
    return regexp_replace(text, TAG_PATTERN, replacement)


def words(text: Column | str) -> Column:
    """Split text in any script into lowercase words; ``don't`` and ``3.5oz`` are one word each."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def plain_words(text: Column | str) -> Column:
    """Extract lowercase runs of ``a-z`` and apostrophes, the format used by emotion lexicons."""
    return regexp_extract_all(lower(text), lit(PLAIN_WORD_PATTERN), 0)


def has_letter(word: Column | str) -> Column:
    """Check whether a word contains a letter in ``a-z``: true for ``12oz``, false for ``42``."""
    word = col(word) if isinstance(word, str) else word
    # Fast path: most words start with a-z, and two comparisons are much cheaper than a regex.
    return ((word >= "a") & (word < chr(ord("z") + 1))) | word.rlike("[a-z]")


def parse_unsigned_int(
    text: Column, data_type: str, max_digits: int | None = None
) -> Column:
    """Cast a string of ASCII digits to ``data_type``. Return null if invalid or out of range."""
    pattern = rf"\A[0-9]{{1,{max_digits or ''}}}\z"
    return when(text.rlike(pattern), text.try_cast(data_type))
