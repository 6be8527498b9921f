"""Encode a batch of texts as a flat array of lowercase code points for hashing words and character n-grams."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from lendmart.llm import arrays

# Characters per span (about five words). Texts are padded to a multiple of this length.
SPAN_LENGTH = 32
NGRAM_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 3
_STEM_LENGTH = 5
# Fibonacci hashing constant (an odd number near 2^32 / golden ratio), which spreads small values over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Letters:
    """``codes`` holds one code point per character, or 0 for non-letters. Text ``i`` starts at ``offsets[i]``."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Letters":
        # Padding prevents words and n-grams from crossing text boundaries.
        padded = [
            text
            + " " * (-(len(text) + _MAX_NGRAM_LENGTH) % SPAN_LENGTH + _MAX_NGRAM_LENGTH)
            for text in texts.to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        return cls(
            _build_case_fold_table().take(code_points),
            arrays.lengths_to_offsets([len(text) for text in padded]),
        )

    def grams(self) -> list[np.ndarray]:
        """For each n, return the hash bucket of the n-gram ending at each character, or 0 if it has no letters."""
        hashes = np.zeros(len(self.codes), np.uint32)
        buckets = []
        for _ in range(_MAX_NGRAM_LENGTH):
            hashes = (np.roll(hashes, 1) ^ self.codes) * _HASH_MULTIPLIER
            buckets.append(
                np.maximum(hashes >> np.uint32(32 - NGRAM_HASH_BITS), hashes != 0)
            )
        return buckets

    def words(self, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of each word (a run of letters) and its stem, and each text's word offsets."""
        boundaries = np.flatnonzero(np.diff(self.codes != 0, prepend=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = arrays.lengths_to_offsets(lengths)
        positions = np.arange(offsets[-1], dtype=np.uint32) - np.repeat(
            offsets[:-1].astype(np.uint32), lengths
        )
        char_hashes = (
            self.codes[self.codes != 0] + (positions << np.uint32(21))
        ) * _HASH_MULTIPLIER
        for _ in range(2):
            char_hashes ^= char_hashes >> np.uint32(15)
            char_hashes *= _HASH_MULTIPLIER
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint32), np.cumsum(char_hashes, dtype=np.uint32)]
        )
        word_hashes = prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]
        stem_hashes = (
            prefix_sums[offsets[:-1] + np.minimum(lengths, _STEM_LENGTH)]
            - prefix_sums[offsets[:-1]]
        )
        hashes = np.column_stack([word_hashes, stem_hashes * _HASH_MULTIPLIER])
        return (hashes >> np.uint32(32 - hash_bits)).astype(np.int32), np.searchsorted(
            starts, self.offsets
        )


@cache
def _build_case_fold_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(unicodedata.normalize("NFC", letter.lower())[0])
    return table
