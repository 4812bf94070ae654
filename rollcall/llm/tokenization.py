"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import struct
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollcall.llm.text import WHITE_SPACE, MemoCache

BYTES_PER_ID = 4

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts as packed token ids using a JSON tokenizer, without adding special tokens.

    If a probe text shows that the tokenizer lowercases and drops whitespace, each distinct word is
    encoded only once. This produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.goes_by_word = False
        if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
            self._spelling = {
                ord(letter): self._prepared(letter) for letter in _LETTERS
            }
            self._split_up = tokenizer.model.tokenize
            self._of_letters, self._of_others = MemoCache(
                self._encode_letters
            ), MemoCache(self._encode_text)
            words = [
                _LETTERS,
                _LETTERS[::-1],
                *(f"Word{mark} {mark}and" for mark in _PUNCTUATION),
            ]
            probe = "".join(
                word + sep for word in words for sep in (*WHITE_SPACE, WHITE_SPACE)
            )
            [per_word_ids] = self._encode_by_word(pa.array([probe])).to_pylist()
            self.goes_by_word = per_word_ids == self._encode_text(probe)

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids for each text."""
        if self.goes_by_word:
            return self._encode_by_word(texts)
        return _encode_distinct(self._encode_text, texts)

    def _encode_by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        ids = pc.binary_join_element_wise(
            _encode_distinct(
                self._of_letters.__getitem__, pc.utf8_lower(letters).fill_null("")
            ),
            _encode_distinct(
                self._of_others.__getitem__, pc.coalesce(punctuation, words.dictionary)
            ),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    def _encode_text(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_letters(self, letters: str) -> bytes:
        """Encode an alphabetic word directly with the model, bypassing costlier preprocessing."""
        normalized = letters if letters.isascii() else letters.translate(self._spelling)
        return pack_ids([token.id for token in self._split_up(normalized)])

    def _prepared(self, letter: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return "".join(piece for piece, _ in pieces)


def _encode_distinct(
    encode: Callable[[str], bytes], texts: pa.StringArray
) -> pa.BinaryArray:
    distinct = texts.dictionary_encode()
    encoded = pa.array(
        list(map(encode, distinct.dictionary.to_numpy(False))), pa.binary()
    )
    return encoded.take(distinct.indices)
