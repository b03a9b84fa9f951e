"""Click probability model, fitted per ad and channel.

The model is ``channel rate * ad lift``. A channel's rate is shrunk towards the overall rate. An
ad's lift is the ratio of its observed clicks to those expected from its channel mix, shrunk towards 1
by a gamma prior. The prior's strength is estimated from the variance between ads (empirical Bayes,
by the method of moments). Fitting needs only counts, so it takes a single pass over traffic of any size.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import resolve_now
from headrace.plans.inputs import AD_LANDING
from headrace.session import materialize, resolve_output_folder
from headrace.sources.tables import open_table, save_table

log = logging.getLogger(__name__)

TEST_START_TIME = datetime(2024, 3, 24)
# Smooth each channel's rate with this many pseudo-observations at the overall rate.
CHANNEL_PRIOR_ROWS = 20
MIN_LIFT_VARIANCE = 1e-6
MIN_CHANCE, MAX_CHANCE = 1e-9, 0.99


def count_traffic(landing_df: DataFrame, *group_cols: Column) -> DataFrame:
    """Count ``rows`` with a known outcome, and how many were ``clicked``, per ad and channel."""
    return (
        landing_df.where(F.col("click").isNotNull())
        .groupBy("ad_id", "channel", *group_cols)
        .agg(
            F.count("*").alias("rows"), F.count_if(F.col("click") > 0).alias("clicked")
        )
    )


@dataclass(frozen=True)
class ClickModel:
    """A persisted click model: the overall rate, a ``rate`` per channel and a ``lift`` per ad."""

    overall_rate: float
    channels: DataFrame
    ads: DataFrame

    @classmethod
    def train(cls, traffic_df: DataFrame, path: str) -> ClickModel:
        """Fit the model to the output of ``count_traffic`` and save it under ``path``."""
        impressions = F.sum("rows")
        clicks = F.sum("clicked")
        overall = traffic_df.agg(
            F.coalesce((clicks + 1) / (impressions + 2), F.lit(0.5)).alias("rate")
        )
        overall = save_table(overall, f"{path}/overall").first().rate
        smoothed_rate = (clicks + CHANNEL_PRIOR_ROWS * overall) / (
            impressions + CHANNEL_PRIOR_ROWS
        )
        channels_df = save_table(
            traffic_df.groupBy("channel").agg(smoothed_rate.alias("rate")),
            f"{path}/channels",
        )
        return cls(
            overall,
            channels_df,
            save_table(
                _fit_lifts(_null_safe_left_join(traffic_df, channels_df, "channel")),
                f"{path}/ads",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickModel:
        """Load a saved model from ``path``."""
        overall_df, channels_df, ads_df = (
            open_table(spark, f"{path}/{name}")
            for name in ("overall", "channels", "ads")
        )
        return cls(overall_df.first().rate, channels_df, ads_df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_click`` based on ``ad_id`` and ``channel``, including values not seen in training."""
        probability = F.coalesce("rate", F.lit(self.overall_rate)) * F.coalesce(
            "lift", F.lit(1.0)
        )
        joined_df = _null_safe_left_join(
            _null_safe_left_join(df, self.channels, "channel"), self.ads, "ad_id"
        )
        clipped_probability = F.greatest(
            F.least(probability, F.lit(MAX_CHANCE)), F.lit(MIN_CHANCE)
        )
        return joined_df.select(*df.columns, clipped_probability.alias("p_click"))


def _null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join on ``join_key``, treating null keys as equal."""
    lookup_df = lookup_df.withColumnRenamed(join_key, "_category")
    return df.join(
        lookup_df, F.col(join_key).eqNullSafe(F.col("_category")), "left"
    ).drop("_category")


def _fit_lifts(traffic_df: DataFrame) -> DataFrame:
    rate = F.col("rate")
    ads_df = traffic_df.groupBy("ad_id").agg(
        F.sum("clicked").alias("observed"),
        F.sum(F.col("rows") * rate).alias("expected"),
        F.sum(F.col("rows") * rate * rate).alias("squares"),
    )
    observed = F.col("observed")
    expected = F.col("expected")
    sum_squares = F.col("squares")
    # Normalize by expected clicks so that one high-volume ad cannot dominate the variance estimate.
    excess_variance = ((observed - expected) ** 2 - (expected - sum_squares)) / expected
    variance = ads_df.agg(
        F.try_divide(F.sum(excess_variance), F.sum(expected - sum_squares / expected))
    ).first()[0]
    prior_strength = 1 / min(max(variance or 0.0, MIN_LIFT_VARIANCE), 1.0)
    return ads_df.select(
        "ad_id",
        ((observed + prior_strength) / (expected + prior_strength)).alias("lift"),
    )


def log_loss(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the mean log loss of scored traffic counts."""
    non_clicks = F.col("rows") - F.col("clicked")
    loss = -(
        F.col("clicked") * F.log("p_click") + non_clicks * F.log1p(-F.col("p_click"))
    )
    return scored_df.agg(
        F.sum("rows").alias("rows"), (F.sum(loss) / F.sum("rows")).alias("log_loss")
    )


def click_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = TEST_START_TIME,
    store: str | None = None,
) -> DataFrame:
    """Train on traffic ingested before ``test_from``, then score and evaluate the held-out traffic."""
    store = resolve_output_folder(spark, store)
    is_held_out = (F.col("ingested_at") >= resolve_now(test_from)).alias("held_out")
    traffic_df = materialize(
        count_traffic(AD_LANDING.read(spark, data_dir), is_held_out), "traffic"
    )
    model = ClickModel.train(
        traffic_df.where(~F.col("held_out")), f"{store}/click_model"
    )
    scored_df = save_table(
        model.score(traffic_df.where("held_out").drop("held_out")),
        f"{store}/click_scores",
    )
    log.info("Click model: %s held-out rows, log loss %s", *log_loss(scored_df).first())
    return scored_df.withColumnsRenamed(
        {"rows": "test_rows", "clicked": "test_clicked"}
    )
