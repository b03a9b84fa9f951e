"""Clicks, cost and ads served per campaign, channel and day.

Clicks are pre-aggregated per ad before the join with the campaign map. This reduces a hot ad to a few
rows and avoids join skew, whether or not the map is small enough to broadcast. It also lets map
changes be applied to the aggregates without rescanning the clicks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.plans.ads.clicks import CLICK_SCHEMA, to_clicks
from headrace.plans.ads.landing import TopicLanding
from headrace.plans.inputs import (
    AD_CAMPAIGN_MAP,
    AD_LANDING,
    AD_TOPIC,
    EXPORT_TIME,
    resolve_run_time,
)
from headrace.session import resolve_output_folder
from headrace.sources.datasets import create_literal_df
from headrace.sources.tables import LoadTable, ReplacedTable, save_table
from headrace.streaming.backlog import backlog
from headrace.streaming.flows import StreamingFlow, Poll
from headrace.streaming.sinks import foreach_batch
from headrace.streaming.upserts import UpsertTable

DAILY_KEYS = ("channel", "ad_date")
MEASURES = ("total_clicks", "total_cost", "ads_served")
DAILY_SCHEMA = "channel string, ad_date date, total_clicks bigint, total_cost double, ads_served bigint"

# Manually booked ads, which never appear in the exported campaign map.
MANUALLY_BOOKED_ADS = ((9001, "house_ads"), (9002, "house_ads"), (9003, "open_day"))


def ad_totals(
    clicks_df: DataFrame, group_cols: Sequence[str] = DAILY_KEYS
) -> DataFrame:
    """Aggregate click rows by ad and ``group_cols``, where ``ad_date`` is the date of ``orig_ts``."""
    return (
        clicks_df.withColumn("ad_date", F.col("orig_ts").cast("date"))
        .groupBy("ad_id", *group_cols)
        .agg(
            F.sum("click").alias("total_clicks"),
            F.sum("cost").alias("total_cost"),
            F.count("*").alias("ads_served"),
        )
    )


def campaign_totals(
    totals_df: DataFrame,
    campaign_map_df: DataFrame,
    group_cols: Sequence[str] = DAILY_KEYS,
) -> DataFrame:
    """Roll up ad totals by campaign, counting an ad once per matching map row. Unmapped ads are excluded."""
    return _sum_measures(
        totals_df.join(campaign_map_df, "ad_id"), "campaign", *group_cols
    )


def daily_spend(clicks_df: DataFrame, campaign_map_df: DataFrame) -> DataFrame:
    """Aggregate spend to one row per campaign, channel and day."""
    return campaign_totals(ad_totals(clicks_df), campaign_map_df)


def _sum_measures(totals_df: DataFrame, *group_cols: str) -> DataFrame:
    return totals_df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )


class SpendTable:
    """Materialized daily spend, kept in sync with both the clicks and the campaign map.

    Per-ad ``totals`` are stored alongside it. New clicks upsert only the affected totals, and spend is
    derived from those totals, so a refresh does not depend on click volume.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.totals = UpsertTable(
            spark,
            f"{store}/ad_totals",
            f"ad_id bigint, {DAILY_SCHEMA}",
            ["ad_id", *DAILY_KEYS],
        )
        self._spend = ReplacedTable(
            spark, f"{store}/daily_spend", f"campaign string, {DAILY_SCHEMA}"
        )
        self._reflects: tuple[int, str] | None = None

    def read(self) -> DataFrame:
        """Return the daily spend as of the last refresh."""
        return self._spend.read()

    def add(self, clicks_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge new clicks into the totals, however late they arrive. They appear after the next refresh."""
        self.totals.accumulate(
            ad_totals(clicks_df),
            lambda df: _sum_measures(df, "ad_id", *DAILY_KEYS),
            batch_id,
        )

    def refresh(self, campaign_map_df: DataFrame) -> bool:
        """Recompute spend, or return False if the totals and map are unchanged since this instance's last refresh."""
        source_version = self.totals.last(), _fingerprint(campaign_map_df)
        if source_version == self._reflects:
            return False
        self._spend.replace(campaign_totals(self.totals.read(), campaign_map_df))
        self._reflects = source_version
        return True


def _fingerprint(campaign_map_df: DataFrame) -> str:
    """Compute a checksum of the campaign map that ignores row order but is sensitive to duplicates."""
    row_hash = F.xxhash64(F.to_json(F.struct("ad_id", "campaign")))
    return str(campaign_map_df.agg(F.sum(row_hash.cast("decimal(20,0)"))).first()[0])


class MaintainedSpend(StreamingFlow):
    """Incrementally updates ``spend`` from a landing stream, calling ``read_map`` on every trigger."""

    def __init__(
        self, landing_df: DataFrame, read_map: Callable[[], DataFrame], store: str
    ) -> None:
        self.spend = SpendTable(landing_df.sparkSession, store)
        clicks_df = to_clicks(landing_df).drop("record_metadata", "last_ts")
        super().__init__(
            foreach_batch(
                clicks_df,
                lambda df, batch_id: self.spend.add(df, batch_id),
                f"{store}/checkpoints/spend",
            ),
            Poll(landing_df.sparkSession, lambda: self.spend.refresh(read_map())),
        )


class AdSpendPipeline(StreamingFlow):
    """Streams topic records through the ``landing``, ``clicks`` and ``spend`` tables.

    Records are ingested within 15 seconds. Every 15 seconds, new loads are propagated downstream and
    ``read_map`` is called, so spend lags both the topic and the campaign map by at most a minute.
    """

    def __init__(
        self,
        records_df: DataFrame,
        read_map: Callable[[], DataFrame],
        store: str,
        now: datetime | None = None,
    ) -> None:
        self.landing = TopicLanding(records_df, store, now=now)
        self.clicks = LoadTable(
            records_df.sparkSession,
            f"{store}/clicks",
            f"{CLICK_SCHEMA}, load_id bigint",
        )
        self.spend = SpendTable(records_df.sparkSession, store)
        self._read_map = read_map
        super().__init__(
            self.landing.step, Poll(records_df.sparkSession, self._carry_on)
        )

    def backlog(self) -> DataFrame:
        """Report the landing data not yet loaded into the click table, without consuming it."""
        return backlog(
            self.landing.table.read(),
            self.landing.table.read(through=self.clicks.last()),
        )

    def _carry_on(self) -> None:
        """Propagate pending loads to each downstream table as one batch, using the latest load ID."""
        landing_table = self.landing.table
        totals_table = self.spend.totals
        if load_ids := landing_table.loads(after=self.clicks.last()):
            self.clicks.append(
                to_clicks(landing_table.read(load_ids[0] - 1, load_ids[-1])),
                load_ids[-1],
            )
        if load_ids := self.clicks.loads(after=totals_table.last()):
            self.spend.add(
                self.clicks.read(load_ids[0] - 1, load_ids[-1]), load_ids[-1]
            )
        self.spend.refresh(self._read_map())


def campaign_spend_daily(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Fully recompute and overwrite the daily spend table, then return it sorted by date descending."""
    spend_df = daily_spend(
        to_clicks(AD_LANDING.read(spark, data_dir)),
        AD_CAMPAIGN_MAP.read(spark, data_dir),
    )
    saved_df = save_table(
        spend_df, f"{resolve_output_folder(spark, store)}/campaign_spend_daily"
    )
    return saved_df.orderBy(F.desc_nulls_last("ad_date"))


def campaign_spend_maintained(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Incrementally update daily spend from new landing rows, restating past days if the campaign map changed."""
    landing_df = AD_LANDING.stream(spark, data_dir)
    flow = MaintainedSpend(
        landing_df,
        lambda: AD_CAMPAIGN_MAP.read(spark, data_dir),
        resolve_output_folder(spark, store),
    )
    flow.run(continuous=continuous)
    return flow.spend.read()


def ad_spend_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
    continuous: bool = False,
) -> DataFrame:
    """Run the full pipeline from the ad topic through the landing and click tables to daily spend."""
    records_df = AD_TOPIC.stream(spark, data_dir)
    store = resolve_output_folder(spark, store)
    flow = AdSpendPipeline(
        records_df,
        lambda: AD_CAMPAIGN_MAP.read(spark, data_dir),
        store,
        resolve_run_time(now, continuous),
    )
    flow.run(continuous=continuous)
    return flow.spend.read()


def campaign_map_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Rebuild the campaign map from its export and the manually booked ads in a single write."""
    manual_ads_df = create_literal_df(
        spark, MANUALLY_BOOKED_ADS, AD_CAMPAIGN_MAP.schema
    )
    campaign_map_df = AD_CAMPAIGN_MAP.read(spark, data_dir).unionByName(manual_ads_df)
    return save_table(
        campaign_map_df, f"{resolve_output_folder(spark, store)}/campaign_map"
    )
