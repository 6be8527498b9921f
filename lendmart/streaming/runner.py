"""Helpers for running ``foreachBatch`` queries over document streams."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start_batches(
    documents: DataFrame,
    stream_dir: str,
    process_batch: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, checkpointing under ``stream_dir``.

    Without an ``interval``, the query processes the available data and stops. With one, such as ``5 minutes``,
    it runs continuously. An interrupted batch is replayed with the same batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = documents.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{stream_dir}/checkpoint"
    )
    return writer.trigger(**trigger).start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or can't be started, stop the others."""
    with ExitStack() as stack:
        active_queries = []
        for query in queries:
            stack.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def run_batches(
    documents: DataFrame,
    stream_dir: str,
    process_batch: BatchHandler,
    interval: str | None,
) -> None:
    await_all([start_batches(documents, stream_dir, process_batch, interval)])
