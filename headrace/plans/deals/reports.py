"""Change history, deduplication and forecasts for deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.operators.joins import skew_safe_join
from headrace.operators.latest import latest_per_key
from headrace.operators.merge import changed_from
from headrace.operators.profile import profile_columns
from headrace.operators.sequences import sequences_by_key
from headrace.plans.deals.merging import DEAL_MERGE_SPEC, TRACKED_COLUMNS
from headrace.plans.inputs import DEAL_SCHEMA, OPPORTUNITY, OPPS_RAWDATA
from headrace.session import resolve_output_folder
from headrace.sources.tables import save_table


def build_change_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per deal version, valid until a tracked value changes."""
    rows = raw.where(DEAL_MERGE_SPEC.has_key()).select(
        "opp_id", *DEAL_MERGE_SPEC.order, *TRACKED_COLUMNS, "loaded_at"
    )
    versions = (
        sequences_by_key(rows, ["opp_id"], DEAL_MERGE_SPEC.order)
        .with_previous("before", *TRACKED_COLUMNS)
        .where(changed_from("before", TRACKED_COLUMNS))
        .with_number("version_no")
        .with_next("after", "loaded_at")
    )
    validity_columns = [
        F.col("loaded_at").alias("valid_from"),
        F.col("after.loaded_at").alias("valid_to"),
    ]
    return versions.rows().select(
        "opp_id", "version_no", "raw_id", *TRACKED_COLUMNS, *validity_columns
    )


def opportunity_change_history(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Save the history of tracked changes that merging and purging would discard."""
    history = build_change_history(OPPS_RAWDATA.read(spark, data_dir))
    return save_table(history, f"{resolve_output_folder(spark, store)}/deal_history")


def get_rows_removed_by_repair(deals: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the distinct rows dropped by deduplication, each with the number of ``copies`` removed."""
    duplicated = deduplicated.where(F.col("copies") > 1)
    candidates = skew_safe_join(
        deals, duplicated.select("opp_id"), ["opp_id"], "left_semi"
    )
    candidates = candidates.unionByName(deals.where(~DEAL_MERGE_SPEC.has_key()))
    count_deltas = candidates.withColumn("copies", F.lit(1)).unionByName(
        duplicated.withColumn("copies", F.lit(-1))
    )
    return (
        count_deltas.groupBy(*deals.columns)
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") > 0)
    )


def opportunity_duplicate_repair(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Deduplicate the opportunity table, keeping the latest row per deal and writing the rest to ``removed``.

    The remaining columns break ties, so the result is deterministic.
    """
    store = resolve_output_folder(spark, store)
    deals = OPPORTUNITY.read(spark, data_dir)
    order_by = [
        "last_updated",
        *[name for name in deals.columns if name not in ("opp_id", "last_updated")],
    ]
    latest = latest_per_key(
        deals.where(DEAL_MERGE_SPEC.has_key()), ["opp_id"], order_by, count_as="copies"
    )
    deduplicated = save_table(latest, f"{store}/repaired")
    save_table(get_rows_removed_by_repair(deals, deduplicated), f"{store}/removed")
    return deduplicated


def opportunity_weighted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest exported deal amounts by close month and stage, weighted by probability."""
    raw = OPPS_RAWDATA.read(spark, data_dir).where(DEAL_MERGE_SPEC.has_key())
    latest = latest_per_key(
        raw.select("opp_id", *DEAL_MERGE_SPEC.order, *TRACKED_COLUMNS),
        ["opp_id"],
        DEAL_MERGE_SPEC.order,
    )
    weighted_amount = F.try_multiply(
        F.try_sum(F.try_multiply("opp_amount", "prob")), F.expr("0.01BD")
    )
    return latest.groupBy(
        F.trunc("close_date", "month").alias("close_month"), "opp_stage"
    ).agg(
        F.count("*").alias("deal_count"),
        F.try_sum("opp_amount").alias("total_amount"),
        weighted_amount.cast("decimal(38,2)").alias("weighted_amount"),
    )


def opps_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and distinct values per load, to detect a bad export before it is merged."""
    return profile_columns(
        OPPS_RAWDATA.read(spark, data_dir),
        ["load_id"],
        StructType.fromDDL(DEAL_SCHEMA).names,
    )
