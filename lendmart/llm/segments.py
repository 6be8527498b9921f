"""Cached tokenization: frequent words are tokenized about once per worker instead of once per occurrence."""

import os
from collections.abc import Callable
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa

from lendmart.llm import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker has a 64 MB direct-mapped cache. A slot holds the last segment that hashed to it: the key is a length
# and up to 23 bytes, and the value is a count and up to 9 token ids.
_SLOT_BITS, _KEY_BYTES, _SLOT_IDS = 20, 24, 10
# Limit the batch size, because a tokenizer needs several hundred bytes per segment while encoding.
_SEGMENTS_PER_CALL = 2048


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, falling back to ``default_name`` in ``TOKENIZER_DIR``.

    The file is read on the driver and broadcast, so executors don't need a local copy.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {default_name}."
        )
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb"
    ) as file:
        return file.read()


class SegmentEncoder:
    """Splits texts at boundaries that no token can span, and calls ``encode`` only for uncached segments.

    ``safe_boundaries[a, b]`` is true if a text can be split between bytes ``a`` and ``b``.
    """

    def __init__(
        self, safe_boundaries: np.ndarray, encode: Callable[[list[str]], list[bytes]]
    ):
        self._may_cut = safe_boundaries.ravel()
        self._encode = encode
        self._keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((1 << _SLOT_BITS, _SLOT_IDS), TOKEN_ID_DTYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        text_bytes, text_offsets = arrays.unpack(texts)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = self._may_cut[
            (text_bytes[:-1].astype(np.uint16) << 8) | text_bytes[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = (
            arrays.pack(text_bytes, boundaries).view(pa.string()).dictionary_encode()
        )
        ids, segment_offsets = arrays.unpack(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return arrays.pack(
            ids, segment_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        keys, key_fits = _to_length_prefixed_matrix(
            *arrays.unpack(segments), _KEY_BYTES
        )
        keys = keys.view(np.uint64)
        slots = reduce(lambda acc, x: arrays.mix64(acc ^ x), keys.T, 0) % np.uint64(
            len(self._keys)
        )
        is_miss = ~key_fits | (self._keys[slots] != keys).any(axis=1)

        counts, ids = np.hsplit(self._ids[slots[~is_miss]], [1])
        cached = arrays.pack(
            ids[np.arange(_SLOT_IDS - 1) < counts],
            arrays.lengths_to_offsets(counts.ravel()),
        )
        misses = segments.filter(is_miss).to_numpy(zero_copy_only=False).tolist()
        batches = batched(misses, _SEGMENTS_PER_CALL)
        encoded = pa.array(
            [packed for batch in batches for packed in self._encode(list(batch))],
            pa.binary(),
        )

        id_rows, ids_fit = _to_length_prefixed_matrix(
            *arrays.unpack(encoded, TOKEN_ID_DTYPE), _SLOT_IDS
        )
        cacheable = np.flatnonzero(key_fits[is_miss] & ids_fit)
        write_slots, first = np.unique(slots[is_miss][cacheable], return_index=True)
        self._keys[write_slots], self._ids[write_slots] = (
            keys[is_miss][cacheable[first]],
            id_rows[cacheable[first]],
        )
        indices = (
            np.where(is_miss, len(cached) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        )
        return pa.concat_arrays([cached, encoded]).take(indices)


def _to_length_prefixed_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ragged rows as a length-prefixed matrix, and a mask of the rows that fit. Oversized rows are all zeros."""
    lengths = np.diff(offsets)
    fits = lengths < width
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[:, 0] = lengths * fits
    matrix[:, 1:][np.arange(width - 1) < matrix[:, :1]] = values[
        np.repeat(fits, lengths)
    ]
    return matrix, fits
