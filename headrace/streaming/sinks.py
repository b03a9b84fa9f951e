"""Exactly-once sinks that write a stream to a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from headrace.session import scratch_space
from headrace.streaming.flows import DEFAULT_INTERVAL, StreamingFlow, StreamingStep
from headrace.streaming.upserts import UpsertTable


class AppendOnlyTable(StreamingFlow):
    """An append-only table at ``path``, written by Spark's built-in exactly-once Parquet sink."""

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        checkpoint: str,
        interval: str = DEFAULT_INTERVAL,
    ) -> None:
        super().__init__(
            StreamingStep(
                stream,
                lambda writer: writer.format("parquet").option("path", path),
                checkpoint,
                interval,
            )
        )
        self.spark = stream.sparkSession
        self.path = path
        self.schema = stream.schema

    def read(self) -> DataFrame:
        """Return the rows committed so far."""
        return self.spark.read.schema(self.schema).parquet(self.path)


class IncrementalAggregateTable(StreamingFlow):
    """Maintains the result of ``agg_fn`` over a whole stream, including late data, in the table at ``path``.

    ``agg_fn`` groups rows by ``keys`` and must be able to re-aggregate its own output (e.g. sum, max, latest row).
    """

    def __init__(
        self,
        stream: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        path: str,
        checkpoint: str,
    ) -> None:
        self.table = table = UpsertTable(
            stream.sparkSession, path, agg_fn(stream).schema, keys
        )
        super().__init__(
            foreach_batch(
                stream,
                lambda df, batch_id: table.accumulate(agg_fn(df), agg_fn, batch_id),
                checkpoint,
            )
        )

    def read(self) -> DataFrame:
        """Return the current aggregate."""
        return self.table.read()


def foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingStep:
    """Call ``handler`` with the new or updated rows of each micro-batch and its batch ID.

    Spark replays a batch after a failure. A handler is idempotent if it passes the batch ID to every
    write and, when it both reads and writes a table, writes that table last. Batch IDs are stored in the
    checkpoint, so keep it with the tables. Data that a handler materializes is released when it returns.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space():
            handler(batch_df, batch_id)

    return StreamingStep(
        stream,
        lambda writer: writer.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        interval,
    )
