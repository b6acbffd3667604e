"""Text features for names. Nulls propagate, and no Unicode normalization is applied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Matches a run of characters other than Unicode separators and whitespace control characters.
TOKEN_PATTERN = r"[^\p{Z}\t-\r\x1c-\x1f\x85]+"


def tokenize(text: Column | str) -> Column:
    """Split text on whitespace, preserving token order, case, punctuation and duplicates."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of tokens, or 0 for blank text."""
    return array_size(tokenize(text))


def capitals(text: Column | str) -> Column:
    """Build an acronym from the uppercase ASCII letters, e.g. 'McVarn Corp.' becomes 'MVC'."""
    return regexp_replace(text, "[^A-Z]+", "")


def lowercase(text: Column | str) -> Column:
    """Lowercase text using Unicode's default case mapping. The collation makes the result locale-independent."""
    return lower(collate(text, "UNICODE")).cast("string")


def alphanumeric(text: Column | str) -> Column:
    """Remove all characters except Unicode letters and numbers."""
    return regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def normal_form(text: Column | str) -> Column:
    """Normalize text for matching that ignores case, whitespace and punctuation."""
    return lowercase(alphanumeric(text))


def word_set(text: Column | str) -> Column:
    """Return the distinct lowercased tokens."""
    return array_distinct(tokenize(lowercase(text)))


def trigram_set(text: Column | str) -> Column:
    """Return the distinct code point trigrams of the lowercased text, without padding."""
    return array_distinct(regexp_extract_all(lowercase(text), lit("(?s)(?=(...))."), 1))
