"""Deobfuscate words written as ``1d10t``, ``i d i o t`` or ``idiooot``.

Obfuscation is modelled as a noisy channel. Each observed character may decode to itself, to a
letter that it resembles, or to nothing if it repeats the previous one or separates single letters.
The candidates form a lattice, and the Viterbi algorithm finds the most likely path under the
channel model and a character language model. Words with no sign of obfuscation have one candidate.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from rollcall.llm.text import (
    MemoCache,
    split_batches,
    code_points,
    apply_text_udf,
    encode_utf8,
)

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}

# Channel costs, as negative natural log probabilities.
_LOOKALIKE_COST = 3.0
_REPEAT_COST = 2.5
_SPACING_COST = 1.0

# Four UTF-16 code units pack into one 64-bit integer.
_NGRAM_ORDER = 4
_PRIOR_WEIGHT = 5.0
_ALPHABET_SIZE = 1000
_TEXT_BYTES_PER_CHUNK = 3 << 20

_LETTER = r"[^\W\d_]"
_LOOKALIKE_CHAR = f"[{re.escape(''.join(LOOKALIKES))}]"
_GLYPH = r"(?:[^\W_]|[@$!])"
_SPACER = r"[ ._*-]"
# A trailing "!" or "|" does not count as obfuscation, nor does a four-digit number.
_LOOKALIKE_NEXT_TO_LETTER = re.compile(
    rf"{_LOOKALIKE_CHAR}(?:(?={_LETTER})(?<!\d{{4}})|(?<={_LETTER}[^!|])(?!\d{{3}}))"
)
# Three or more single glyphs. The match starts at the first separator, which is faster to find.
_SPACED_OUT = re.compile(
    rf"{_SPACER}(?=.{_SPACER})(?<={_GLYPH}.)(?<!{_GLYPH}..)"
    rf"{_GLYPH}(?:{_SPACER}{_GLYPH}(?!{_GLYPH}))+"
)
_SPACER_BETWEEN_GLYPHS = re.compile(
    rf"(?<={_GLYPH})(?<!{_GLYPH}.){_SPACER}{_GLYPH}(?!{_GLYPH})"
)
_REPEATED_CHAR = re.compile(r"(.)\1+")
_OBFUSCATED_NGRAM = re.compile(
    rf"{_LETTER}{_LOOKALIKE_CHAR}+{_LETTER}|({_LETTER})\1\1|({_SPACER}{_GLYPH}){{2}}"
)
_SPACE = re.compile(r"\s|\Z")
_IS_SPACER = np.array(
    [bool(re.match(_SPACER, chr(code_point))) for code_point in range(128)]
)


class Deobfuscator:
    """A Viterbi decoder backed by a character 4-gram model with Dirichlet smoothing."""

    def __init__(self, ngram_counts: dict[str, int]):
        # Drop obfuscated n-grams, or the model would learn them as normal text and not correct them.
        self._grams = {
            ngram: n
            for ngram, n in ngram_counts.items()
            if not _OBFUSCATED_NGRAM.search(ngram)
        }

    @classmethod
    def fit(
        cls, documents: DataFrame, max_ngrams: int = 100_000, text_column: str = "text"
    ) -> Self:
        """Fit the model on the ``max_ngrams`` most frequent character 4-grams in the corpus."""
        top_ngrams = (
            documents.select(encode_utf8(text_column).alias("text"))
            .mapInArrow(_count_ngrams, "gram long, n long")
            .groupBy("gram")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"), "gram")
            .limit(max_ngrams)
            .toArrow()
        )
        code_units = (
            top_ngrams["gram"]
            .to_numpy()
            .view(np.uint16)
            .reshape(-1, _NGRAM_ORDER)
            .tolist()
        )
        ngrams = ("".join(map(chr, ngram)) for ngram in code_units)
        return cls(dict(zip(ngrams, top_ngrams["n"].to_pylist())))

    def restored(self, text: Column | str) -> Column:
        """Lowercase and deobfuscate a text column. Nulls become empty strings."""
        return apply_text_udf(
            lambda raw: self.restore(raw.decode(errors="replace")), "string", text
        )

    def restore(self, text: str) -> str:
        """Lowercase and deobfuscate a string in linear time."""
        text = f" {text.lower()} "
        parts, prev_end = [], 1
        for start, end in self._suspect_stretches(text):
            parts += text[prev_end:start], self._readings[text[start:end]]
            prev_end = end
        return "".join(parts) + text[prev_end:-1]

    def decode(self, observed: str) -> str:
        """Return the most likely decoding of a whitespace-delimited span."""
        # A state is the last few decoded characters; a path is a linked list of (previous, output).
        states = {" ": (0.0, None)}
        for arcs in build_lattice(observed + " "):
            next_states = {}
            for state, (cost, path) in states.items():
                for output, channel_cost in arcs:
                    ngram = state + output
                    total_cost = (
                        cost + channel_cost + (self._costs[ngram] if output else 0)
                    )
                    next_state = ngram[1 - _NGRAM_ORDER :]
                    if (
                        next_state not in next_states
                        or total_cost < next_states[next_state][0]
                    ):
                        next_states[next_state] = total_cost, (path, output)
            states = next_states
        _, path = min(states.values(), key=lambda candidate: candidate[0])
        outputs = []
        while path:
            path, output = path
            outputs.append(output)
        return "".join(reversed(outputs))[:-1]

    def chance(self, ngram: str) -> float:
        """Return P(last character | preceding characters) for an n-gram of length up to four."""
        if not ngram:
            return 1 / _ALPHABET_SIZE
        counts, context_counts = self._counts
        prior = _PRIOR_WEIGHT * self.chance(ngram[1:])
        return (counts[ngram] + prior) / (context_counts[ngram[:-1]] + _PRIOR_WEIGHT)

    def __getstate__(self) -> dict:
        return {"_grams": self._grams}

    def _suspect_stretches(self, text: str) -> list[list[int]]:
        """Expand possibly obfuscated spans to the surrounding whitespace and merge overlaps."""
        reversed_text, spans = text[::-1], []
        for start, end in sorted(self._signs_of_disguise(text)):
            if not spans or start >= spans[-1][1]:
                span_start = (
                    len(text) - _SPACE.search(reversed_text, len(text) - start).start()
                )
                spans.append([span_start, span_start])
            if end > spans[-1][1]:
                spans[-1][1] = _SPACE.search(text, end).start()
        return spans

    def _signs_of_disguise(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield possibly obfuscated spans, prefiltering spacing and repeat offsets with NumPy."""
        codes = code_points(text)
        is_spacer = _IS_SPACER.take(codes, mode="clip")
        equals_next = codes[:-1] == codes[1:]
        spacing_starts = np.flatnonzero(is_spacer[:-2] & is_spacer[2:]).tolist()
        before_repeats = np.flatnonzero(~equals_next[:-1] & equals_next[1:]).tolist()
        repeat_starts = [
            i + 1
            for i in before_repeats
            if self._odd_repeats[text[i : i + _NGRAM_ORDER]]
        ]
        yield from (match.span() for match in _LOOKALIKE_NEXT_TO_LETTER.finditer(text))
        yield from (
            (start - 1, end)
            for start, end in _find_match_spans(_SPACED_OUT, text, spacing_starts)
        )
        yield from _find_match_spans(_REPEATED_CHAR, text, repeat_starts)

    def _is_odd_repeat(self, window: str) -> bool:
        """Return whether a letter is tripled, or doubled in a context where that is rare."""
        counts, _ = self._counts
        if not window[1:3].isalpha():
            return False
        return (
            window[2] == window[3]
            or 20 * counts[window] < counts[window[:2] + window[3]]
        )

    @cached_property
    def _counts(self) -> tuple[Counter[str], Counter[str]]:
        counts = Counter()
        context_counts = Counter()
        current_order = self._grams
        for _ in range(_NGRAM_ORDER):
            lower_order: Counter[str] = Counter()
            for ngram, n in current_order.items():
                counts[ngram] = n
                context_counts[ngram[:-1]] += n
                lower_order[ngram[1:]] += n
            current_order = lower_order
        return counts, context_counts

    @cached_property
    def _costs(self) -> MemoCache:
        return MemoCache(lambda ngram: -math.log(self.chance(ngram)), 200_000)

    @cached_property
    def _readings(self) -> MemoCache:
        return MemoCache(self.decode, 50_000)

    @cached_property
    def _odd_repeats(self) -> MemoCache:
        return MemoCache(self._is_odd_repeat, 50_000)


def build_lattice(observed: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate (output, channel cost) arcs for each observed character."""
    for i, char in enumerate(observed):
        arcs = [(char, 0.0), *((x, _LOOKALIKE_COST) for x in LOOKALIKES.get(char, ""))]
        if i and char == observed[i - 1] and (char.isalpha() or len(arcs) > 1):
            # Apply the repeat cost once per run, regardless of its length.
            arcs.append(
                ("", 0.0 if i > 1 and char == observed[i - 2] else _REPEAT_COST)
            )
        elif _SPACER_BETWEEN_GLYPHS.match(observed, i):
            arcs.append(("", _SPACING_COST))
        yield arcs


def _find_match_spans(
    pattern: re.Pattern, text: str, starts: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping match spans anchored at ``starts``, which must be sorted ascending."""
    end = 0
    for start in starts:
        if start >= end and (match := pattern.match(text, start)):
            end = match.end()
            yield start, end


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _TEXT_BYTES_PER_CHUNK):
        # Padding keeps n-grams from spanning documents, so counts don't depend on row order.
        padding = b" " * (_NGRAM_ORDER - 1)
        text = padding.join([b"", *chunk["text"].to_pylist(), b""]).decode(
            errors="replace"
        )
        code_units = np.frombuffer(text.lower().encode("utf-16-le"), "<u2").clip(
            ord(" ")
        )
        windows = np.ndarray(
            len(code_units) - _NGRAM_ORDER + 1,
            np.int64,
            code_units,
            strides=code_units.strides,
        )
        ngrams, counts = np.unique(windows, return_counts=True)
        yield pa.record_batch({"gram": ngrams, "n": counts})
