"""Read-only backlog and row count metrics for an append-only landing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headrace.functions.times import seconds_before


def backlog(landing: DataFrame, committed_loads: DataFrame) -> DataFrame:
    """Return a one-row summary of the ``landing`` rows whose ``load_id`` the consumer has not committed.

    Rows are aggregated per load first, so even a large load contributes only one row to the join.
    """
    load_stats = landing.groupBy("load_id").agg(
        F.count("*").alias("rows"), F.min("ingested_at").alias("oldest")
    )
    committed = (
        committed_loads.select("load_id")
        .distinct()
        .withColumn("committed", F.lit(True))
    )
    is_pending = F.col("committed").isNull()
    return load_stats.join(committed, "load_id", "left").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("table_count"),
        F.coalesce(F.sum(F.when(is_pending, F.col("rows"))), F.lit(0)).alias(
            "stream_count"
        ),
        F.count_if(is_pending).alias("pending_loads"),
        F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending"),
        (F.count_if(is_pending) > 0).alias("has_data"),
    )


def landed_by(now: Column, seconds_ago: int) -> Column:
    """Return whether a row was ingested at least ``seconds_ago`` seconds before ``now``."""
    return F.col("ingested_at") <= seconds_before(now, seconds_ago)


def get_historical_sizes(
    landing: DataFrame, now: Column, offsets: Sequence[int]
) -> DataFrame:
    """Return the table's row count as of each offset (in seconds before ``now``), using a single scan."""
    sizes = [
        F.struct(
            F.lit(offset).alias("offset_seconds"),
            seconds_before(now, offset).alias("as_of"),
            F.count_if(landed_by(now, offset)).alias("row_count"),
            (F.count("*") - F.count_if(landed_by(now, offset))).alias("added_since"),
        )
        for offset in offsets
    ]
    return landing.agg(F.array(*sizes).alias("sizes")).select(F.inline("sizes"))
