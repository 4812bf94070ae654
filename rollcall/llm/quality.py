"""Line-level quality filtering: remove non-prose lines, then evaluate the document.

A good article with a menu or boilerplate notice loses only those lines, while a page made up mostly
of such lines is rejected. Filtering takes a single pass over the text and needs no shuffle.
"""

from collections import Counter
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from rollcall.functions.evaluation import evaluate_once
from rollcall.llm.rows import unwrap, wrap
from rollcall.llm.text import apply_text_udf, strip

# Predicate on a stripped, non-empty line; true if the line should be removed.
LineRule = Callable[[Column], Column]

# Common phrases in website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "accept cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_MAX_NOTICE_LENGTH = 200
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_PUNCTUATION_RUN = r"[!?#*$%&<>=~^]{2,}"
_MENU_SEPARATOR = r"[|•·›→]| [>/] "
# Equivalent to roughly one match every four or five words.
_DENSE_CHARS_PER_MATCH = 30

_SYMBOLS = b"#*$%&|<>"
_MEASURE_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def is_boilerplate(line: Column) -> Column:
    """Match short lines that contain one of the ``BOILERPLATE_PHRASES``."""
    pattern = f"(?i)\\b(?:{'|'.join(BOILERPLATE_PHRASES)})\\b"
    return (octet_length(line) <= _MAX_NOTICE_LENGTH) & line.rlike(pattern)


def is_navigation(line: Column) -> Column:
    """Match lines of short, delimited items, such as menus and breadcrumbs."""
    return _has_high_match_density(line, _MENU_SEPARATOR)


def is_badly_punctuated(line: Column) -> Column:
    """Match lines with no sentence terminator or with frequent runs like ``!!`` and ``###``."""
    return ~line.rlike(_SENTENCE_END) | _has_high_match_density(line, _PUNCTUATION_RUN)


LINE_RULES: Mapping[str, LineRule] = {
    "boilerplate": is_boilerplate,
    "navigation": is_navigation,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    documents: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that match a rule, and flag documents that lose more than ``max_loss``.

    All rows and columns are preserved. Adds ``cleaned_text``, ``removed_lines`` (each line's
    zero-based index and first matching rule), ``lost_share`` (the fraction of characters removed)
    and ``kept``. Text is split on ``\\n``; blank lines are retained but not counted. Null or blank
    text is unchanged, with ``lost_share`` 0 and ``kept`` false. Duplicate rows get the same result.
    """

    def evaluate_line(line: Column, index: Column) -> Column:
        matched_rule = when(strip(line) == "", lit(None).cast("string"))
        for name, rule in rules.items():
            matched_rule = matched_rule.when(rule(strip(line)), name)
        size = length(strip(line)).alias("size")
        return struct(
            line.alias("text"), index.alias("line"), matched_rule.alias("rule"), size
        )

    def sum_sizes(lines: Column) -> Column:
        return aggregate(lines["size"], lit(0), lambda acc, size: acc + size)

    evaluated = wrap(
        documents,
        lines=evaluate_once(transform(split(text_column, "\n"), evaluate_line)),
    )
    valid_lines = F.filter("lines", lambda line: line["rule"].isNull())
    removed_lines = F.filter("lines", lambda line: line["rule"].isNotNull())
    violations = transform(removed_lines, lambda line: line.dropFields("text", "size"))
    removed_fraction = try_divide(sum_sizes(removed_lines), sum_sizes(col("lines")))
    return unwrap(
        evaluated,
        {
            "cleaned_text": array_join(valid_lines["text"], "\n"),
            "removed_lines": coalesce(violations, array()),
            "lost_share": zeroifnull(removed_fraction),
            "kept": coalesce(removed_fraction <= max_loss, lit(False)),
        },
    )


def text_measures(text: Column | str) -> Column:
    """Return a struct of document-level text metrics, all 0 for null input.

    The fields count words (``n_words``), code points in words (``word_chars``), characters from
    ``#*$%&|<>`` (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``)
    and words that belong to a repeated trigram (``n_repeat_words``).
    """
    return apply_text_udf(
        _compute_measures, ", ".join(f"{name} long" for name in _MEASURE_NAMES), text
    )


def _has_high_match_density(line: Column, pattern: str) -> Column:
    return regexp_count(line, lit(pattern)) >= greatest(
        length(line) / _DENSE_CHARS_PER_MATCH, lit(2)
    )


def _compute_measures(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), int) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
