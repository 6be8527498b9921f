"""Tokenize text with a vocabulary from the Hugging Face ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lendmart.llm import arrays
from lendmart.llm.segments import TOKEN_ID_DTYPE, SegmentEncoder, read_tokenizer_file
from lendmart.llm.workers import kept_while_used, slice_by_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"

Tokenize = Callable[[pa.Array], Iterable[bytes]]


def make_tokenizer(
    spark: SparkSession, eos_id: int, vocabulary_path: str | None = None
) -> Tokenize:
    """Return an executor-side function that encodes each text as packed token ids, without truncation.

    ``eos_id`` is appended to each text; no other special tokens are added.
    """
    vocabulary = spark.sparkContext.broadcast(
        read_tokenizer_file(vocabulary_path, DEFAULT_VOCABULARY)
    )
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize(texts: pa.Array) -> Iterator[bytes]:
        encode = _get_encoder(vocabulary.value)
        return (
            ids + eos_bytes
            for batch in slice_by_bytes(texts, 1 << 20)
            for ids in encode(batch).to_pylist()
        )

    return tokenize


@kept_while_used
def _get_encoder(vocabulary: bytes) -> SegmentEncoder:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
        return (
            arrays.pack(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    return SegmentEncoder(_find_safe_boundaries(tokenizer), encode)


def _find_safe_boundaries(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte pairs between which a text can safely be split.

    Word ends are safe if the pre-tokenizer drops whitespace and separates words from punctuation. For any other
    tokenizer, texts are not split.
    """
    safe_boundaries = np.zeros((256, 256), bool)
    words = (
        tokenizer.pre_tokenizer.pre_tokenize_str(" a,  b.\nc")
        if tokenizer.pre_tokenizer
        else []
    )
    if [word for word, _ in words] == ["a", ",", "b", ".", "c"]:
        safe_boundaries[:, list(b" \n")] = True
        safe_boundaries[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        safe_boundaries[token_bytes[:-1], token_bytes[1:]] = False
    return safe_boundaries
