"""Latency, throughput and completeness metrics for the ad feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.numbers import rounded_mean
from headrace.functions.times import resolve_now, minute_start, parse_epoch, to_epoch
from headrace.operators.gaps import find_gaps
from headrace.plans.ads.landing import with_metadata
from headrace.plans.inputs import AD_LANDING, EXPORT_TIME
from headrace.session import resolve_output_folder
from headrace.streaming.backlog import landed_by, get_historical_sizes
from headrace.streaming.sinks import IncrementalAggregateTable

# Broker latency is reported in tenths of a second.
LATENCY_UNIT_MS = 100
CLICK_TABLE_LAG_SECONDS = 15
PAST_OFFSETS = (30, 60, 120, 300, 3600, 86400)
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Limits the rank error of an approximate percentile to 1/10,000 of the rows.
PERCENTILE_ACCURACY = 10_000


def _with_broker_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_metadata(AD_LANDING.read(spark, data_dir), "CreateTime bigint")


def _broker_gap_ms(event_ms: Column) -> Column:
    return F.abs(F.col("metadata.CreateTime").cast("decimal(20,0)") - event_ms)


def broker_latency(unit_ms: int = LATENCY_UNIT_MS) -> Column:
    """Return an aggregate for mean event-to-broker latency, with event times rounded to the nearest second."""
    event_seconds = F.round(parse_epoch(F.col("event_epoch"))).cast("bigint")
    return rounded_mean(_broker_gap_ms(event_seconds * 1000), unit_ms)


def load_latency() -> Column:
    """Return event-to-load latency as the number of second boundaries crossed, or null for an invalid epoch."""
    load_seconds = F.floor(to_epoch(F.col("ingested_at"))).cast("bigint")
    return load_seconds - parse_epoch(F.col("event_epoch")).cast("bigint")


def ingest_latency(
    spark: SparkSession, data_dir: str, *, unit_ms: int = LATENCY_UNIT_MS
) -> DataFrame:
    """Count ingested rows and compute mean event-to-broker latency, in tenths of a second by default."""
    landing_df = _with_broker_time(spark, data_dir)
    return landing_df.agg(
        F.count("*").alias("cnt"), broker_latency(unit_ms).alias("lat")
    )


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean event-to-load latency in seconds."""
    return AD_LANDING.read(spark, data_dir).agg(F.avg(load_latency()).alias("e2elat"))


def ingest_health(
    spark: SparkSession, data_dir: str, *, now: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Return one status row of table sizes, latencies and recent growth, computed in a single scan.

    ``mins_ago`` is the landing table's row count a minute ago, and ``min_ago`` is its growth since then.
    The click table is assumed to lag the landing table by one trigger interval.
    """
    as_of = resolve_now(now)
    in_click_table = landed_by(as_of, CLICK_TABLE_LAG_SECONDS)

    def count_rows_at(seconds_ago: int) -> Column:
        return F.count_if(landed_by(as_of, seconds_ago))

    return _with_broker_time(spark, data_dir).agg(
        F.count("*").alias("current_table"),
        F.count_if(in_click_table).alias("model_table"),
        broker_latency().alias("k2s_lat"),
        F.avg(F.when(in_click_table, load_latency())).alias("end2end_lat"),
        count_rows_at(30).alias("sec30_ago"),
        count_rows_at(60).alias("mins_ago"),
        (F.count("*") - count_rows_at(60)).alias("min_ago"),
        count_rows_at(120).alias("two_mins_ago"),
        count_rows_at(300).alias("five_mins_ago"),
    )


def landing_as_of_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    offsets: Sequence[int] = PAST_OFFSETS,
    now: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Return the landing table's row count as of each offset, given in seconds before ``now``."""
    return get_historical_sizes(
        AD_LANDING.read(spark, data_dir), resolve_now(now), offsets
    )


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 event-to-broker latency in milliseconds for each channel."""
    latency_ms = _broker_gap_ms(
        (parse_epoch(F.col("event_epoch")) * 1000).cast("bigint")
    ).try_cast("bigint")
    percentiles = F.percentile_approx(
        "latency", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        _with_broker_time(spark, data_dir)
        .select("channel", latency_ms.alias("latency"))
        .groupBy("channel")
        .agg(F.count("latency").alias("row_count"), percentiles.alias("at"))
        .where(F.col("row_count") > 0)
        .select(
            "channel",
            "row_count",
            *[F.col("at")[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing and redelivered records per topic partition from the ingested offsets."""
    landing_df = with_metadata(
        AD_LANDING.read(spark, data_dir),
        "topic string, partition bigint, offset bigint",
    )
    offsets_df = (
        landing_df.select("metadata.*")
        .withColumnRenamed("partition", "partition_id")
        .dropna()
    )
    return find_gaps(offsets_df, ["topic", "partition_id"], "offset").select(
        "topic",
        "partition_id",
        "row_count",
        F.col("first_value").alias("first_offset"),
        F.col("last_value").alias("last_offset"),
        (F.col("row_count") - F.col("distinct_values")).alias("repeated_rows"),
        F.col("missing_values").alias("missing_offsets"),
        "largest_gap",
    )


def _aggregate_per_minute(figures: DataFrame) -> DataFrame:
    """Merge partial aggregates by minute. The latency sum is retained so that means can be merged exactly."""
    latency_count = F.sum("row_count") - F.sum("untimed_rows")
    return figures.groupBy("minute_start").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("untimed_rows").alias("untimed_rows"),
        F.sum("latency_sum").alias("latency_sum"),
        F.try_divide(F.sum("latency_sum"), latency_count).alias("mean_latency_s"),
        F.max("max_latency_s").alias("max_latency_s"),
    )


def throughput_table(landing_df: DataFrame, store: str) -> IncrementalAggregateTable:
    """Build a table of per-minute row counts and latency, updated incrementally from a landing stream."""
    row_metrics_df = landing_df.select(
        "ingested_at", load_latency().alias("latency")
    ).select(
        minute_start(F.col("ingested_at")).alias("minute_start"),
        F.lit(1).alias("row_count"),
        F.col("latency").isNull().cast("int").alias("untimed_rows"),
        F.col("latency").alias("latency_sum"),
        F.col("latency").alias("max_latency_s"),
    )
    path = f"{store}/throughput"
    checkpoint_path = f"{store}/checkpoints/throughput"
    return IncrementalAggregateTable(
        row_metrics_df, _aggregate_per_minute, ["minute_start"], path, checkpoint_path
    )


def ingest_throughput_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Track ingestion throughput and latency per minute."""
    throughput = throughput_table(
        AD_LANDING.stream(spark, data_dir), resolve_output_folder(spark, store)
    )
    throughput.run(continuous=continuous)
    return throughput.read().drop("latency_sum")
