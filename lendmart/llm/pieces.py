"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Adjacent symbols are merged using a priority queue, highest-scoring merge first. The sentencepiece library loads the
model, normalizes text and acts as the reference implementation: in each Arrow batch, the first full text and every
segment that is new to the worker are validated against it. A mismatch fails the job.
"""

from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from lendmart.llm import arrays
from lendmart.llm.segments import TOKEN_ID_DTYPE, SegmentEncoder, read_tokenizer_file
from lendmart.llm.workers import kept_while_used, text_or_empty, with_computed_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Each invalid UTF-8 byte decodes to one replacement character.
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(
    docs: DataFrame, model_path: str | None = None, check_every_text: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of the full ``text``, wrapped in the BOS and EOS ids.

    Null or empty text produces only those two ids. Rows are processed independently, so duplicates are preserved and
    empty input stays empty. Other columns pass through, but an existing output column is overwritten. Set
    ``check_every_text`` to validate every text against the library, not just new segments and each batch's first text.
    """
    return _apply_codec(
        docs, text_or_empty(), "ids binary", model_path, check_every_text, _encode_batch
    )


def decode(
    df: DataFrame, model_path: str | None = None, check_every_text: bool = False
) -> DataFrame:
    """Add a ``decoded`` column with the text of the packed ``ids`` (empty if null). Otherwise like ``encode``."""
    return _apply_codec(
        df,
        coalesce("ids", lit(b"")),
        "decoded string",
        model_path,
        check_every_text,
        _decode_batch,
    )


def round_trip(
    docs: DataFrame, model_path: str | None = None, check_every_text: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to show each text as a model would see it."""
    return _apply_codec(
        docs,
        text_or_empty(),
        "ids binary, decoded string",
        model_path,
        check_every_text,
        _round_trip_batch,
    )


def merge_symbols(segment: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges until no adjacent pair forms a piece, lowest cost first and leftmost on ties.

    Each heap entry stores the boundaries of its two symbols, and is skipped as stale if either has since been merged.
    """
    size, get_cost = len(segment), costs.get
    heap = [
        (cost, start, start + 1, start + 2)
        for start in range(size - 1)
        if (cost := get_cost(segment[start : start + 2])) is not None
    ]
    heapify(heap)
    end = list(range(1, size + 1))
    previous = list(range(-1, size))
    while heap:
        _, start, middle, stop = heappop(heap)
        if end[start] != middle or end[middle] != stop:
            continue
        end[start], end[middle], previous[stop] = stop, 0, start
        if start and (cost := get_cost(segment[previous[start] : stop])) is not None:
            heappush(heap, (cost, previous[start], start, stop))
        if stop < size and (cost := get_cost(segment[start : end[stop]])) is not None:
            heappush(heap, (cost, start, stop, end[stop]))
    return [segment[start:stop] for start, stop in enumerate(end) if stop]


class PieceCodec:
    """Per-worker encoder and decoder holding the lookup tables for one model."""

    def __init__(self, model: bytes, check_every_text: bool = False):
        self._library = processor = SentencePieceProcessor(
            model_proto=model, num_threads=1
        )
        self._checked = slice(None if check_every_text else 1)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("The SentencePiece model must have byte fallback.")

        vocab_ids = range(processor.get_piece_size())
        surfaces = {
            i: processor.decode([i]).encode()
            for i in vocab_ids
            if processor.is_control(i) or processor.is_unknown(i)
        }
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        self._ids = {
            processor.id_to_piece(i): i for i in vocab_ids if i not in surfaces
        }
        self._costs = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        surfaces |= {
            i: piece.replace(_SPACE_MARKER, " ").encode()
            for piece, i in self._ids.items()
        }
        self._surfaces = pa.array([surfaces[i] for i in vocab_ids], pa.large_binary())
        self._loses_space = {
            i
            for i in self._ids.values()
            if processor.decode([i]).encode() != surfaces[i]
        }

        can_split = np.ones((256, 256), bool)
        can_split[:, _CONTINUATION_BYTES] = False
        for first, second in {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }:
            can_split[first, second] = False
        self._segments = SegmentEncoder(can_split, self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        normalized = pa.array(
            [self._library.normalize(text) for text in raw_texts], pa.large_string()
        )
        bos, eos = (
            array("I", [token_id]).tobytes()
            for token_id in (self._library.bos_id(), self._library.eos_id())
        )
        encoded = self._segments(normalized).to_pylist()
        for text, ids in zip(raw_texts[self._checked], encoded):
            _require_equal(
                np.frombuffer(ids, TOKEN_ID_DTYPE).tolist(), self._library.encode(text)
            )
        return pa.array([bos + ids + eos for ids in encoded], pa.binary())

    def decode(self, packed: pa.Array) -> pa.Array:
        ids, offsets = arrays.unpack(packed, TOKEN_ID_DTYPE)
        content, piece_offsets = arrays.unpack(self._surfaces.take(ids))
        starts = piece_offsets[offsets[:-1]]
        stops = piece_offsets[offsets[1:]]
        first_pieces = np.searchsorted(piece_offsets, starts, "right") - 1
        texts = [
            (
                _decode_utf8(
                    content[start + (ids[first] in self._loses_space) : stop].tobytes()
                )
                if start < stop
                else ""
            )
            for start, stop, first in zip(
                starts.tolist(), stops.tolist(), first_pieces.tolist()
            )
        ]
        for text, start, stop in zip(texts[self._checked], offsets, offsets[1:]):
            _require_equal(text, self._library.decode(ids[start:stop].tolist()) or "")
        return pa.array(texts, pa.string())

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        encoded = [self._encode_segment(segment) for segment in segments]
        # No piece contains a newline, so the library encodes each line independently.
        expected = self._library.encode("\n" + "\n".join(segments))[
            len(self._library.encode("\n")) :
        ]
        _require_equal(
            self._encode_segment("\n").join(encoded), array("I", expected).tobytes()
        )
        return encoded

    def _encode_segment(self, segment: str) -> bytes:
        ids = array("I")
        for symbol in merge_symbols(segment, self._costs):
            if (token_id := self._ids.get(symbol)) is not None:
                ids.append(token_id)
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids.tobytes()


@kept_while_used
def _get_codec(model: bytes, check_every_text: bool) -> PieceCodec:
    return PieceCodec(model, check_every_text)


def _apply_codec(
    df: DataFrame,
    values: Column,
    schema: str,
    model_path: str | None,
    check_every_text: bool,
    batch_fn: Callable[[PieceCodec, pa.Array], list[pa.Array]],
) -> DataFrame:
    model = df.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(model_path, DEFAULT_MODEL)
    )
    return with_computed_columns(
        df,
        values,
        lambda batch: batch_fn(_get_codec(model.value, check_every_text), batch),
        schema,
        2 << 20,
    )


def _encode_batch(codec: PieceCodec, texts: pa.Array) -> list[pa.Array]:
    return [codec.encode(texts)]


def _decode_batch(codec: PieceCodec, ids: pa.Array) -> list[pa.Array]:
    return [codec.decode(ids)]


def _round_trip_batch(codec: PieceCodec, texts: pa.Array) -> list[pa.Array]:
    ids = codec.encode(texts)
    return [ids, codec.decode(ids)]


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)


def _require_equal(actual: object, expected: object) -> None:
    if actual != expected:
        raise ValueError(
            "The result differs from the sentencepiece library's. "
            "The model must be of type BPE, keep line breaks, and have no user-defined or unused pieces."
        )
