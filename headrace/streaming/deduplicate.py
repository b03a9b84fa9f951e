"""Deduplicate redelivered stream records, regardless of how late they arrive.

Map-side partial aggregation reduces duplicates before the shuffle, so a burst of them does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.operators.joins import skew_safe_join, materialize_lookup
from headrace.sources.tables import LoadTable
from headrace.streaming.flows import StreamingStep
from headrace.streaming.sinks import foreach_batch
from headrace.streaming.upserts import UpsertTable

BLOCK_KEYS = ["partition_id", "block"]


class SeenOffsets:
    """Tracks a topic's delivered offsets, using one bitmap per block of 64 offsets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(
            spark, path, "partition_id bigint, block bigint, bits bigint", BLOCK_KEYS
        )

    def unseen(self, records: DataFrame) -> DataFrame:
        """Deduplicate a batch by ``partition_id`` and ``record_offset``, and drop offsets already recorded."""
        deduplicated = records.dropDuplicates(["partition_id", "record_offset"])
        if self.table.last() < 0:
            return deduplicated
        seen = materialize_lookup(
            self.table.matching(self.table.read(), _to_offset_bitmaps(records))
        ).withColumnRenamed("bits", "seen")
        joined = skew_safe_join(_to_offset_bitmaps(deduplicated), seen, BLOCK_KEYS)
        return joined.where(
            F.col("bits").bitwiseAND(F.coalesce("seen", F.lit(0))) == 0
        ).select(*records.columns)

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Record the offsets of a batch as seen."""
        self.table.accumulate(
            _merge_bitmaps(_to_offset_bitmaps(records)), _merge_bitmaps, batch_id
        )


def _to_offset_bitmaps(records: DataFrame) -> DataFrame:
    bitmask = F.expr("shiftleft(1L, int(record_offset & 63))")
    return records.withColumns(
        {"block": F.shiftright("record_offset", 6), "bits": bitmask}
    )


def _merge_bitmaps(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(*BLOCK_KEYS).agg(F.bit_or("bits").alias("bits"))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once. The sink must support update output mode.

    Spark's built-in streaming deduplication would shuffle every duplicate. This aggregation instead tracks the
    timestamp of the first micro-batch containing each row, which is constant within a batch and across retries.
    """
    timestamped = stream.withColumn("_seen", F.current_timestamp())
    first_seen = timestamped.groupBy(*stream.columns).agg(F.min("_seen").alias("_seen"))
    return first_seen.where(F.col("_seen") == F.current_timestamp()).drop("_seen")


def append_distinct(
    stream: DataFrame, table: LoadTable, checkpoint: str
) -> StreamingStep:
    """Append each distinct row of a stream to ``table``, one load per micro-batch."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last():
            table.append(batch_df, batch_id)
        else:
            # A retried batch must still be consumed, or Spark will not commit its state.
            batch_df.write.format("noop").mode("append").save()

    return foreach_batch(deduplicate_stream(stream), append_batch, checkpoint)
