"""Tests for lexicon stem matching, checked against a brute-force search."""

import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.lexicon import WORD_END, Lexicon, extract_words

STEMS = {"a ", "aa ", "ab ", "bab ", "abab ", "bbbb", "abbaa", "éa ", "\U00010428b1a"}
PARTS = [*(stem.strip() for stem in sorted(STEMS)), *"ab1 _.\n\x00\U0001f600"]


def has_stem(word: str) -> bool:
    return word + WORD_END in STEMS or any(word[:-1].startswith(stem) for stem in STEMS)


def test_scan_matches_whole_words_and_proper_prefixes():
    lexicon = Lexicon({"ox ", "grub"})
    assert lexicon.scan("ox, oxen_ox grub grubs shrub-ox") == (
        ["ox", "ox", "grubs", "ox"],
        7,
    )
    assert lexicon.scan("") == lexicon.scan(" _ ") == ([], 0)
    assert Lexicon([]).scan("two words") == ([], 2)


def test_longest_stem_is_preferred():
    lexicon = Lexicon({"grub", "grubs", "grubs "})
    matches = [
        lexicon.longest_stem(word) for word in ("grubs", "grubster", "grubby", "grub")
    ]
    assert matches == ["grubs ", "grubs", "grub", None]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(PARTS)).map("".join))
def test_scan_matches_brute_force(text):
    words = extract_words(text)
    assert Lexicon(STEMS).scan(text) == (list(filter(has_stem, words)), len(words))


def test_scan_and_extract_words_agree_on_all_unicode_code_points():
    text = " ".join(map(chr, range(sys.maxunicode + 1)))
    words = extract_words(text)
    assert Lexicon(word + WORD_END for word in words).scan(text) == (words, len(words))
