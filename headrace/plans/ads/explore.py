"""Exploratory queries on the ad tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.json_values import parse_tagged_json, object_keys
from headrace.functions.times import from_epoch, parse_epoch
from headrace.operators.evaluation import repartition_if_small
from headrace.operators.joins import skew_safe_join
from headrace.plans.ads.landing import with_metadata
from headrace.plans.inputs import AD_CAMPAIGN_MAP, AD_LANDING, AD_TOPIC, EXPORT_TIME
from headrace.session import resolve_output_folder
from headrace.sources.datasets import create_literal_df
from headrace.sources.tables import register_external_table, insert

CHANNEL_GROUPS = (
    ("search", "intent"),
    ("affiliate", "intent"),
    ("display", "awareness"),
    ("social", "awareness"),
    ("video", "awareness"),
    ("email", "retention"),
)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the ad tables as a single row."""
    tables = {
        "topic_rows": AD_TOPIC,
        "landing_rows": AD_LANDING,
        "map_rows": AD_CAMPAIGN_MAP,
    }
    counts = [
        table.read(spark, data_dir).agg(F.count("*")).scalar().alias(name)
        for name, table in tables.items()
    ]
    return spark.range(1, numPartitions=1).select(*counts)


def cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total clicks, total cost and mean cost across all ingested ads."""
    return AD_LANDING.read(spark, data_dir).agg(
        F.sum("click").alias("total_clicks"),
        F.sum("cost").alias("total_cost"),
        F.avg("cost").alias("mean_cost"),
    )


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, cost and ads served per channel, including ads without a campaign."""
    by_channel = AD_LANDING.read(spark, data_dir).groupBy("channel")
    return by_channel.agg(
        F.sum("click").alias("total_clicks"),
        F.sum("cost").alias("total_cost"),
        F.count("*").alias("ads_served"),
    )


def channel_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads served per marketing goal. Unmapped channels are grouped under a null goal."""
    goals_df = create_literal_df(spark, CHANNEL_GROUPS, "channel string, goal string")
    by_goal = (
        channel_totals(spark, data_dir)
        .join(F.broadcast(goals_df), "channel", "left")
        .groupBy("goal")
    )
    return by_goal.agg(F.sum("ads_served").alias("ads_served"))


def cost_per_thousand(
    spark: SparkSession, data_dir: str, *, budget: int = 100
) -> DataFrame:
    """Compute each ad's rounded cost per thousand impressions (CPM) and its absolute difference from ``budget``."""
    cpm = F.round(
        F.sum(F.col("cost").try_cast("decimal(18,6)")) * 1000 / F.count("*")
    ).cast("bigint")
    by_ad = AD_LANDING.read(spark, data_dir).groupBy("ad_id")
    return by_ad.agg(cpm.alias("per_thousand"), F.abs(cpm - budget).alias("off_budget"))


def ads_with_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join landing records to the campaign map, returning one row per match."""
    joined_df = skew_safe_join(
        AD_LANDING.read(spark, data_dir),
        AD_CAMPAIGN_MAP.read(spark, data_dir),
        ["ad_id"],
        "inner",
    )
    return joined_df.select("ad_id", "campaign", "channel", "click", "cost")


def metadata_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per set of metadata keys to detect producer schema drift."""
    keys = F.expr(object_keys(parse_tagged_json("record_metadata")))
    key_set = F.array_join(F.sort_array(keys), ",").alias("metadata_keys")
    return (
        repartition_if_small(AD_LANDING.read(spark, data_dir))
        .groupBy(key_set)
        .agg(F.count("*").alias("row_count"))
    )


def record_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's topic, offset, viewer and trace header from its metadata."""
    schema = "topic string, offset bigint, key string, headers struct<trace:string>"
    metadata_df = with_metadata(AD_LANDING.read(spark, data_dir), schema).select(
        "metadata.*"
    )
    origins_df = metadata_df.select("topic", "offset", "key", "headers.trace")
    return origins_df.withColumnsRenamed({"offset": "record_offset", "key": "viewer"})


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw epoch string and its parsed UTC timestamp."""
    event_ts = from_epoch(parse_epoch(F.col("event_epoch"))).alias("happened_at")
    return AD_LANDING.read(spark, data_dir).select("load_id", "event_epoch", event_ts)


def stamped_campaign_map(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Append a campaign map snapshot to an archive table, where ``archived_at`` defaults to the insert time."""
    archived_at = now or datetime.now(timezone.utc)
    archived_at = (
        archived_at.astimezone(timezone.utc).replace(tzinfo=None)
        if archived_at.tzinfo
        else archived_at
    )
    schema = f"{AD_CAMPAIGN_MAP.schema}, archived_at timestamp_ntz DEFAULT TIMESTAMP_NTZ '{archived_at.isoformat()}'"
    table_name = register_external_table(
        spark, f"{resolve_output_folder(spark, store)}/campaign_map_archive", schema
    )
    insert(AD_CAMPAIGN_MAP.read(spark, data_dir), table_name, ["ad_id", "campaign"])
    return spark.table(table_name)
