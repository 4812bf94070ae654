"""Text tokenization, normalization and length expressions.

Text can be split in two ways. *Tokens* are delimited by ASCII whitespace and retain punctuation;
plain dictionary matching uses tokens. *Words* are runs of letters and numbers, with any trailing
``+`` and ``#`` (``C++``, ``F#``); phrase matching and curation use words.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    collate,
    encode,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    shiftright,
    split,
)

# In Java regexes, this matches only the space character and U+0009 to U+000D.
SEPARATOR = r"\s"
WORD = r"[\p{L}\p{N}]+[+#]*"
GAP = r"[^\p{L}\p{N}]*+"


def lower(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on each executor's locale."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def trim(text: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends. Spark's ``trim`` strips only spaces."""
    return btrim(text, lit("".join(map(chr, range(0x21)))))


def has_content(text: Column | str) -> Column:
    """Check whether the text is non-empty after ``trim``."""
    return regexp_like(text, lit(r"[^\x00-\x20]"))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1).cast("long")


def tokens(text: Column | str) -> Column:
    """Split text into tokens, preserving order, case and duplicates."""
    return array_remove(split(text, SEPARATOR), "")


def token_set(text: Column | str) -> Column:
    """Return the distinct lowercase tokens in the text."""
    return array_except(split(lower(text), SEPARATOR), array(lit("")))


def is_token(text: Column) -> Column:
    """Check whether the text is exactly one token. Token matching requires single-token names."""
    return (text != "") & ~text.rlike(SEPARATOR)


def words(text: Column | str) -> Column:
    """Extract words from text, preserving order, case and duplicates."""
    return regexp_extract_all(text, lit(WORD), 0)


def words_with_gaps(text: Column | str) -> Column:
    """Extract words with their leading separators. Concatenating them gives a prefix of the text."""
    return regexp_extract_all(text, lit(rf"\G{GAP}{WORD}"), 0)


def strip_leading_gap(text: Column) -> Column:
    """Strip any characters before the first word."""
    return regexp_replace(text, rf"\A{GAP}", "")


def phrase(text: Column | str) -> Column:
    """Normalize text to lowercase words joined by single spaces.

    Words are extracted first because lowercasing can produce combining marks, which are not letters.
    """
    return lower(array_join(words(text), " "))


def is_capitalized(word: Column) -> Column:
    """Check whether the first character is an uppercase letter."""
    return word.rlike(r"\A\p{Lu}")
