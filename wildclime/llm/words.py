"""Tokenize texts into arrays of word hashes without creating a Python object per word.

A word is a lowercased sequence of Unicode letters, marks and digits. Chinese and Japanese are
written without spaces, so each character is treated as a word.
"""

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wildclime.llm.arrays import Ragged, SpanHasher, lengths_to_offsets

# Inclusive code point range of the blocks from Hiragana through CJK Unified Ideographs.
_CJK_RANGE = (0x3040, 0x9FFF)
_UNSEEN_CODE_POINT = 0x110000
# Hashing uses about 40 bytes per character, so long texts are split into chunks. Splits fall
# before a separator or a CJK character to keep words intact.
_SLICE_CHARS = 1 << 18
_WORD_BOUNDARY = re.compile(
    rf"[\s!-/:-@\[-`{{-~{chr(_CJK_RANGE[0])}-{chr(_CJK_RANGE[1])}]"
)


class WordHasher:
    """Hashes the words in batches of texts. Caches character lookups, so reuse one per task."""

    def __init__(self) -> None:
        self._folded = np.full(_UNSEEN_CODE_POINT, _UNSEEN_CODE_POINT, np.uint32)
        self._hash_spans = SpanHasher()

    def __call__(self, texts: pa.Array, stem_chars: int | None = None) -> Ragged:
        """Return the word hashes of each text.

        A word longer than ``stem_chars`` produces two hashes: its stem and its suffix.
        """
        strings = texts.to_pylist()
        if max(map(len, strings), default=0) <= _SLICE_CHARS:
            return self._hash(strings, stem_chars)
        hashed_texts = (
            [self._hash([chunk], stem_chars) for chunk in _iter_text_chunks(text)]
            for text in strings
        )
        return Ragged.stack(
            [Ragged.stack(chunks).joined([0, len(chunks)]) for chunks in hashed_texts]
        )

    def _hash(self, strings: list[str], stem_chars: int | None) -> Ragged:
        chars = self._fold(" ".join(["", *strings, ""]))
        in_word = chars != 0
        is_cjk = (chars >= _CJK_RANGE[0]) & (chars <= _CJK_RANGE[1])
        boundaries = (
            np.flatnonzero((in_word[1:] != in_word[:-1]) | is_cjk[1:] | is_cjk[:-1]) + 1
        )
        starts, ends = (
            boundaries[in_word[boundaries]],
            boundaries[in_word[boundaries - 1]],
        )
        if stem_chars:
            stem_ends = (starts + stem_chars)[ends - starts > stem_chars]
            starts, ends = (
                np.sort(np.append(offsets, stem_ends), kind="stable")
                for offsets in (starts, ends)
            )
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
        return Ragged(
            self._hash_spans(chars, starts, ends), np.searchsorted(starts, text_starts)
        )

    def _fold(self, text: str) -> np.ndarray:
        """Return lowercased code points, with non-word characters mapped to zero."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        chars = self._folded.take(code_points)
        if chars.max() < _UNSEEN_CODE_POINT:
            return chars
        for code_point in np.flatnonzero(
            np.bincount(code_points[chars == _UNSEEN_CODE_POINT])
        ):
            char = chr(code_point)
            in_word = unicodedata.category(char)[0] in "LMN"
            self._folded[code_point] = ord(char.lower()[0]) if in_word else 0
        return self._folded.take(code_points)


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while boundary := _WORD_BOUNDARY.search(text, start + _SLICE_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
