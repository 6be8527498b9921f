"""Pack documents into training sequences with online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open and places each document in the best-fitting one. If none
fits and the limit has been reached, the fullest window is emitted. Windows still open at the end are merged across
partitions; only their tokens are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from lendmart.llm.segments import TOKEN_ID_DTYPE
from lendmart.llm.steps import store
from lendmart.llm.tokens import Tokenize
from lendmart.llm.workers import (
    prepare_text_workers,
    release_freed_memory,
    text_or_empty,
)

_ID_BYTES = TOKEN_ID_DTYPE.itemsize
# A sequence id is the partition id followed by this many bits, the highest of which flags a merged sequence.
_SEQUENCE_BITS = 36
# One task merges the partial windows of this many partitions, leaving at most one partial sequence.
_PARTITIONS_PER_MERGE = 16


def pack_documents(
    docs: DataFrame,
    tokenize: Tokenize,
    capacity: int = 4096,
    open_windows: int = 32,
    max_padding_ratio: float = 0.01,
) -> DataFrame:
    """Tokenize the ``text`` of each ``doc_id`` and pack it into sequences of ``capacity`` tokens in a single pass.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` within the document, ``length``, ``ids``,
    ``sequence_id`` and ``offset`` within the sequence (contiguous from 0). Every token belongs to exactly one piece.
    A document is split only if it is longer than a sequence, if a window would otherwise be emitted with more than
    ``max_padding_ratio`` of its capacity unused, or when partial windows are merged.

    Null text is treated as empty, and empty input produces no pieces. Every row is packed, even if its ``doc_id`` is
    null or duplicated. Ties between equally full windows go to the oldest. Other columns are ignored.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError(
            "The capacity and the number of open windows must be at least 1."
        )
    prepare_text_workers(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        windows = OpenWindows(
            capacity, open_windows, int(capacity * max_padding_ratio), first_id
        )
        id_type = None
        for batch in batches:
            id_type = batch["doc_id"].type
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), tokenize(batch["text"]), strict=True
            ):
                windows.place(doc_id, ids)
                if len(windows.emitted) >= 1024:
                    yield _flush_pieces(windows.emitted, id_type)
        windows.finish()
        if windows.emitted:
            yield _flush_pieces(windows.emitted, id_type)
        release_freed_memory()

    schema = f"""doc_id {dict(docs.dtypes)["doc_id"]}, doc_tokens long, start long, ids binary,
        sequence_id long, offset long, is_leftover boolean"""
    pieces = store(
        docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
            pack_partition, schema
        ),
        "pieces",
    )
    packed = pieces.filter("NOT is_leftover").unionByName(
        _merge_partial_windows(pieces.filter("is_leftover"), capacity)
    )
    return packed.selectExpr(
        "doc_id",
        "doc_tokens",
        "start",
        f"length(ids) DIV {_ID_BYTES} AS length",
        "ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, packed ``ids``, and the piece ``lengths`` used for masking.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0)
        .otherwise(capacity - col("tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    lengths = col("pieces.length").alias("lengths")
    return sequences.select(
        "sequence_id", concat(token_ids, padding).alias("ids"), lengths
    )


class OpenWindows:
    """Track one partition's open sequences as (free space, id, pieces) tuples, sorted fullest first."""

    def __init__(
        self, capacity: int, limit: int, tolerated_room: int, first_id: int = 0
    ):
        self._capacity = capacity
        self._limit = limit
        self._tolerated_room = tolerated_room
        self._new_ids = count(first_id)
        self._open: list[tuple[int, int, list[tuple]]] = []
        self.emitted: list[tuple] = []

    def place(self, doc_id: Any, ids: bytes) -> None:
        num_tokens, start = len(ids) // _ID_BYTES, 0
        while start < num_tokens:
            free_space, window_id, pieces = self._take_window(num_tokens - start)
            length = min(free_space, num_tokens - start)
            pieces.append(
                (
                    doc_id,
                    num_tokens,
                    start,
                    ids[start * _ID_BYTES : (start + length) * _ID_BYTES],
                )
            )
            start += length
            if length == free_space:
                self._emit(0, window_id, pieces)
            else:
                insort(self._open, (free_space - length, window_id, pieces))

    def finish(self) -> None:
        while self._open:
            self._emit(*self._open.pop())

    def _take_window(self, num_tokens: int) -> tuple[int, int, list[tuple]]:
        best_fit = bisect_left(self._open, (num_tokens,))
        if best_fit < len(self._open):
            return self._open.pop(best_fit)
        if len(self._open) == self._limit and num_tokens < self._capacity:
            fullest = self._open.pop(0)
            if fullest[0] > self._tolerated_room:
                return fullest
            self._emit(*fullest)
        return self._capacity, next(self._new_ids), []

    def _emit(self, free_space: int, window_id: int, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.emitted.append(
                (*piece, window_id, offset, free_space > self._tolerated_room)
            )
            offset += len(piece[-1]) // _ID_BYTES


def _flush_pieces(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = {
        "doc_id": id_type,
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
    }
    types |= {
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
    columns = [
        pa.array(values, dtype)
        for values, dtype in zip(zip(*pieces), types.values(), strict=True)
    ]
    pieces.clear()
    return pa.record_batch(columns, names=list(types))


def _merge_partial_windows(pieces: DataFrame, capacity: int) -> DataFrame:
    """Concatenate the partial windows of adjacent partitions and split them into full sequences."""
    ids_per_group = _PARTITIONS_PER_MERGE << _SEQUENCE_BITS
    window_spec = Window.partitionBy("first_id").orderBy("sequence_id", "offset")
    positioned = (
        pieces.withColumn(
            "first_id",
            expr(
                f"sequence_id - sequence_id % {ids_per_group} + {1 << _SEQUENCE_BITS - 1}"
            ),
        )
        .withColumn("length", expr(f"length(ids) DIV {_ID_BYTES}"))
        .withColumn("position", F.sum("length").over(window_spec) - col("length"))
        .selectExpr(
            "*",
            f"explode(sequence(position DIV {capacity}, (position + length - 1) DIV {capacity})) number",
        )
    )
    shift = col("position") - col("number") * capacity
    offset = greatest(shift, lit(0))
    skipped = greatest(-shift, lit(0))
    sliced_ids = substring(
        "ids",
        (skipped * _ID_BYTES + 1).cast("int"),
        ((capacity - offset) * _ID_BYTES).cast("int"),
    )
    updates = dict(
        start=col("start") + skipped,
        ids=sliced_ids,
        sequence_id=expr("first_id + number"),
        offset=offset,
    )
    return positioned.withColumns(updates).select(*pieces.columns)
