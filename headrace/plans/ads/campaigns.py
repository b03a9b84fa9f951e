"""Campaign reports over all ingested ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.operators.profile import distinct_sketch
from headrace.plans.ads.clicks import to_clicks
from headrace.plans.ads.landing import with_metadata
from headrace.plans.ads.spend import ad_totals, campaign_totals
from headrace.plans.inputs import AD_CAMPAIGN_MAP, AD_LANDING


def campaign_cost_per_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per click and click-through rate for each campaign and channel."""
    totals_df = ad_totals(to_clicks(AD_LANDING.read(spark, data_dir)), ["channel"])
    return campaign_totals(
        totals_df, AD_CAMPAIGN_MAP.read(spark, data_dir), ["channel"]
    ).withColumns(
        {
            "cost_per_click": F.try_divide("total_cost", "total_clicks"),
            "click_rate": F.col("total_clicks") / F.col("ads_served"),
        }
    )


def campaign_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the spend table's totals against the landing table in a single summary row.

    Rows with no ad ID or no matching campaign are excluded from spend, and an ad with multiple
    campaign map rows is counted once per row.
    """
    totals_df = ad_totals(to_clicks(AD_LANDING.read(spark, data_dir)), [])
    map_counts_df = (
        AD_CAMPAIGN_MAP.read(spark, data_dir)
        .groupBy("ad_id")
        .agg(F.count("*").alias("map_rows"))
    )
    ads_served = F.col("ads_served")
    cost = F.col("total_cost")
    map_rows = F.col("map_rows")
    is_unmapped = F.col("ad_id").isNotNull() & map_rows.isNull()

    def sum_or_zero(row_count: Column) -> Column:
        return F.coalesce(F.sum(row_count), F.lit(0))

    return totals_df.join(map_counts_df, "ad_id", "left").agg(
        sum_or_zero(ads_served).alias("landed_rows"),
        sum_or_zero(F.when(F.col("ad_id").isNull(), ads_served)).alias("no_id_rows"),
        sum_or_zero(F.when(is_unmapped, ads_served)).alias("unmapped_rows"),
        sum_or_zero(F.when(map_rows.isNotNull(), ads_served)).alias("mapped_rows"),
        sum_or_zero(ads_served * map_rows).alias("ads_served"),
        F.sum(cost).alias("landed_cost"),
        F.sum(F.when(is_unmapped, cost)).alias("unmapped_cost"),
        F.sum(cost * map_rows).alias("reported_cost"),
    )


def campaign_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers per campaign.

    Builds one HyperLogLog sketch of viewers per ad, then merges the sketches by campaign. Only
    sketches are shuffled, not individual viewer IDs.
    """
    return (
        with_metadata(AD_LANDING.read(spark, data_dir), "key string")
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("rows"),
            distinct_sketch(F.col("metadata.key")).alias("sketch"),
        )
        .join(AD_CAMPAIGN_MAP.read(spark, data_dir), "ad_id")
        .groupBy("campaign")
        .agg(
            F.sum("rows").alias("ads_served"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers"),
        )
    )
