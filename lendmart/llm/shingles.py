"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lendmart.llm import arrays


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width`` words
    yields one shingle, and a text with no words yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that a short text still forms one full shingle.
    starts = arrays.lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], lengths)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    factors = arrays.mix64(np.arange(1, width + 1)) | np.uint64(1)
    hashes = sum(
        padded[shift : shift + starts[-1]] * factor
        for shift, factor in enumerate(factors)
    ).view(np.int64)

    counts = np.maximum(lengths - width + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    return [
        arrays.distinct(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
