"""Batch and streaming loads of the typed click table.

Timestamps use the reporting time zone, a fixed offset of UTC-8. The offset applies to both the
event time and the load time, so it does not affect the latency between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import add_hours, from_epoch, parse_epoch
from headrace.plans.inputs import AD_LANDING
from headrace.session import resolve_output_folder
from headrace.sources.tables import ReplacedTable
from headrace.streaming.sinks import AppendOnlyTable

REPORTING_OFFSET_HOURS = -8
CLICK_SCHEMA = """record_metadata string, ad_id bigint, cost double, channel string, click bigint,
    orig_ts timestamp_ntz, last_ts timestamp_ntz"""
PASSTHROUGH_COLUMNS = ["record_metadata", "ad_id", "cost", "channel", "click"]


def event_time(offset_hours: int = REPORTING_OFFSET_HOURS) -> Column:
    """Return the time the ad was served in the reporting time zone, or null for an invalid epoch."""
    return add_hours(from_epoch(parse_epoch(F.col("event_epoch"))), offset_hours)


def to_clicks(
    landing_df: DataFrame, offset_hours: int = REPORTING_OFFSET_HOURS
) -> DataFrame:
    """Convert a batch or streaming landing DataFrame to the click schema."""
    load_ts = add_hours(F.col("ingested_at"), offset_hours)
    return landing_df.select(
        *PASSTHROUGH_COLUMNS,
        event_time(offset_hours).alias("orig_ts"),
        load_ts.alias("last_ts"),
    )


def backfill_clicks(
    landing_df: DataFrame,
    path: str,
    load_time: Column,
    offset_hours: int = REPORTING_OFFSET_HOURS,
) -> DataFrame:
    """Rebuild the click table from ``landing_df``, overwriting existing rows.

    ``load_time`` is the UTC timestamp used for ``last_ts``: a landing column, or ``resolve_now()``.
    """
    clicks_df = landing_df.select(
        *PASSTHROUGH_COLUMNS,
        event_time(offset_hours),
        add_hours(load_time, offset_hours),
    )
    return ReplacedTable(landing_df.sparkSession, path, CLICK_SCHEMA).insert_overwrite(
        clicks_df
    )


def adclick_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    load_time: str = "ingested_at",
    offset_hours: int = REPORTING_OFFSET_HOURS,
) -> DataFrame:
    """Backfill the click table from the full landing table. ``load_time`` is a SQL expression."""
    path = f"{resolve_output_folder(spark, store)}/clicks"
    return backfill_clicks(
        AD_LANDING.read(spark, data_dir), path, F.expr(load_time), offset_hours
    )


def adclick_stream_append(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Append new landing records to the click table with exactly-once semantics."""
    store = resolve_output_folder(spark, store)
    new_clicks_df = to_clicks(AD_LANDING.stream(spark, data_dir))
    click_table = AppendOnlyTable(
        new_clicks_df, f"{store}/click_stream", f"{store}/checkpoints/click_stream"
    )
    click_table.run(continuous=continuous)
    return click_table.read()
