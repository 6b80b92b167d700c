"""Vectorized word splitting for a block of texts, without creating a Python object per word."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from farehouse.llm.batches import to_binary_array, to_byte_buffer

SPACE = ord(" ")


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if lower_case else table)


# Byte translation tables that map separators to spaces. Lowercasing affects only A-Z.
PRESERVE_CASE_TABLE = _build_translation_table(rb"[\x09-\x0D]", lower_case=False)
LOWERCASE_TABLE = _build_translation_table(rb"[\x09-\x0D]", lower_case=True)
STRIP_PUNCTUATION_TABLE = _build_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower_case=True
)


@dataclass(frozen=True)
class Words:
    """The words of several texts, concatenated in ``data`` with one space after each word.

    Word ``w`` starts at byte ``starts[w]``, and text ``t`` at word ``first[t]``. Both arrays include an end offset.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        raw, offsets = to_byte_buffer(texts)
        normalized = np.insert(
            np.frombuffer(raw.tobytes().translate(translation_table), np.uint8),
            offsets[1:],
            SPACE,
        )
        is_word_byte = normalized != SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        data = normalized[is_word_byte | is_word_end]
        first_word = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        return cls(
            data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]), first_word
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_idx, "right") - 1

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words, including their trailing spaces, and each word's index into that list."""
        encoded = to_binary_array(self.data, self.starts).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def vocabulary(self) -> dict[bytes, int]:
        """Map each distinct word to an id, starting from 1."""
        return {word: word_id for word_id, word in enumerate(self.distinct()[0], 1)}

    def numbered(self, vocabulary: Mapping[bytes, int]) -> np.ndarray:
        """Return each word's id in ``vocabulary``, or 0 for out-of-vocabulary words."""
        distinct_words, inverse = self.distinct()
        return np.array([vocabulary.get(word, 0) for word in distinct_words], np.int32)[
            inverse
        ]
