"""Find the words in a text that match a set of stems.

A word is a run of letters and digits. A *stem* is either a whole word followed by ``WORD_END``, or
a proper prefix whose length is in ``STEM_LENGTHS``.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np

from rollcall.llm.text import code_points

STEM_LENGTHS = range(4, 10)
WORD_END = " "

_WORD = re.compile(r"[^\W_]+")
# A word shares its prefix, up to this many characters, with all of its stems.
_PREFIX_LENGTH = STEM_LENGTHS[0]
_N_HASH_BUCKETS = 1 << 20
_HASH_BASE = 131


class Lexicon:
    """A set of stems. Words are prefiltered by prefix before the full stem lookup."""

    def __init__(self, stems: Iterable[str]):
        self.stems = frozenset(stems)
        self._heads = {
            stem[:_PREFIX_LENGTH].removesuffix(WORD_END) for stem in self.stems
        }

    def pick(self, words: Iterable[str]) -> list[str]:
        """Return the words that match a stem, preserving order and duplicates."""
        candidates = (word for word in words if word[:_PREFIX_LENGTH] in self._heads)
        return [
            word for word in candidates if not self.stems.isdisjoint(_get_stems(word))
        ]

    def longest_stem(self, word: str) -> str | None:
        """Return the word's longest stem in the lexicon, or None if there is no match."""
        return next((stem for stem in _get_stems(word) if stem in self.stems), None)

    def scan(self, text: str) -> tuple[list[str], int]:
        """Return the text's matching words (see ``pick``) and its total word count.

        Most words are filtered out by prefix hash without being materialized as strings.
        """
        spans, buckets = _locate_words(text)
        candidate_spans = spans[self._used_slots[buckets]].tolist()
        return self.pick(text[start:end] for start, end in candidate_spans), len(spans)

    @cached_property
    def _used_slots(self) -> np.ndarray:
        is_used = np.zeros(_N_HASH_BUCKETS, bool)
        _, buckets = _locate_words(" ".join(self._heads))
        is_used[buckets] = True
        return is_used


def extract_words(text: str) -> list[str]:
    """Tokenize text into runs of letters and digits."""
    return _WORD.findall(text)


def _get_stems(word: str) -> list[str]:
    """Return a word's stems, longest first."""
    return [word + WORD_END] + [
        word[:n] for n in reversed(STEM_LENGTHS) if n < len(word)
    ]


def _locate_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's (start, end) span and the hash bucket of its prefix."""
    padded = code_points(f" {text} ")
    is_word_char = _word_character_mask().take(padded)
    spans = np.flatnonzero(is_word_char[:-1] != is_word_char[1:]).reshape(-1, 2)
    starts, ends = spans.T
    hashes = np.zeros(len(spans), np.int64)
    for offset in range(1, _PREFIX_LENGTH + 1):
        # Pad short words by repeating their last character.
        hashes = hashes * _HASH_BASE + padded.take(np.minimum(starts + offset, ends))
    return spans, hashes & (_N_HASH_BUCKETS - 1)


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean lookup table of the alphanumeric code points."""
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
