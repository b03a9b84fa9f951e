"""Exploratory queries on the deal tables, and small tables derived from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.operators.joins import skew_safe_join
from headrace.operators.latest import latest_per_key
from headrace.operators.merge import changed_from, differs_ignoring_nulls
from headrace.plans.deals.merging import (
    DEAL_MERGE_SPEC,
    TRACKED_COLUMNS,
    opportunity_merge_keyed,
)
from headrace.plans.inputs import OPPORTUNITY, OPPS_RAWDATA
from headrace.session import resolve_output_folder
from headrace.sources.routines import create_view, parquet_relation
from headrace.sources.tables import (
    ReplacedTable,
    create_work_table,
    register_external_table,
    insert,
    save_table,
)


def all_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the opportunity table."""
    return OPPORTUNITY.read(spark, data_dir)


def deal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the opportunity table."""
    return all_deals(spark, data_dir).agg(F.count("*").alias("deals"))


def deal_amounts(
    spark: SparkSession, data_dir: str, *, currency: str = "USD"
) -> DataFrame:
    """List each deal's customer and amount, labelled with the reporting currency."""
    columns = [
        F.col("company_name").alias("customer"),
        F.col("opp_amount").alias("amount"),
    ]
    return all_deals(spark, data_dir).select(
        "opp_id", *columns, F.lit(currency).alias("currency")
    )


def long_shots(
    spark: SparkSession, data_dir: str, *, below_percent: int = 25
) -> DataFrame:
    """Return the deals whose probability of closing is less than ``below_percent``."""
    return all_deals(spark, data_dir).where(F.col("prob") < below_percent)


def deals_by_stage_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all deals by stage, then by amount descending."""
    sort_order = [
        F.asc_nulls_last("opp_stage"),
        F.desc_nulls_last("opp_amount"),
        F.asc_nulls_last("opp_id"),
    ]
    return (
        all_deals(spark, data_dir)
        .select("opp_stage", "opp_amount", "opp_id")
        .orderBy(*sort_order)
    )


def deals_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deals that close in each month."""
    by_month = all_deals(spark, data_dir).groupBy(
        F.trunc("close_date", "month").alias("close_month")
    )
    return by_month.agg(F.count("*").alias("deals"))


def deals_per_chance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deal amounts by probability, in buckets of ten percentage points."""
    bucket = (F.floor(F.col("prob") / 10) * 10).cast("int").alias("from_percent")
    return (
        all_deals(spark, data_dir)
        .groupBy(bucket)
        .agg(F.sum("opp_amount").alias("total_amount"))
    )


def follow_up_dates(
    spark: SparkSession, data_dir: str, *, months_before: int = 1
) -> DataFrame:
    """Compute each deal's follow-up date, ``months_before`` calendar months before its close date."""
    follow_up = F.add_months("close_date", -months_before).alias("follow_up")
    return all_deals(spark, data_dir).select("opp_id", "close_date", follow_up)


def expected_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each deal's amount into its probability-weighted value and the remainder at risk."""
    return all_deals(spark, data_dir).selectExpr(
        "opp_id",
        "cast(opp_amount * prob * 0.01 AS decimal(38,2)) AS expected",
        "cast(opp_amount - expected AS decimal(38,2)) AS at_risk",
    )


def deals_for_spreadsheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast deal columns to spreadsheet-safe types. Long IDs would lose precision as numbers."""
    column_types = {
        "opp_id": "string",
        "close_date": "string",
        "opp_amount": "double",
        "prob": "int",
    }
    return all_deals(spark, data_dir).select(
        *[F.col(name).cast(dtype) for name, dtype in column_types.items()]
    )


def _read_latest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = OPPS_RAWDATA.read(spark, data_dir).where(DEAL_MERGE_SPEC.has_key())
    versions = raw.select(
        "opp_id", *DEAL_MERGE_SPEC.order, F.struct(*TRACKED_COLUMNS).alias("exported")
    )
    return latest_per_key(versions, ["opp_id"], DEAL_MERGE_SPEC.order).select(
        "opp_id", "exported"
    )


def change_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both merges' change predicates per re-exported deal. The literal one is null if nulls mask a change."""
    deals = skew_safe_join(
        all_deals(spark, data_dir),
        _read_latest_exports(spark, data_dir),
        ["opp_id"],
        "inner",
    )
    return deals.select(
        "opp_id",
        differs_ignoring_nulls(F.col("exported"), TRACKED_COLUMNS).alias(
            "literal_test"
        ),
        changed_from("exported", TRACKED_COLUMNS).alias("keyed_test"),
    )


def merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed merge's action (keep, update or insert) for each existing row and each new deal."""
    deals = all_deals(spark, data_dir)
    exports = _read_latest_exports(spark, data_dir)
    is_update = F.col("exported").isNotNull() & changed_from(
        "exported", TRACKED_COLUMNS
    )
    existing_deals = skew_safe_join(deals, exports, ["opp_id"])
    new_deals = exports.join(deals.select("opp_id").distinct(), "opp_id", "left_anti")
    return existing_deals.select(
        "opp_id", F.when(is_update, "update").otherwise("keep").alias("action")
    ).union(new_deals.select("opp_id", F.lit("insert")))


def merge_tracking_descriptions(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Run the keyed merge with the description column included in change detection."""
    spec = replace(DEAL_MERGE_SPEC, compared=DEAL_MERGE_SPEC.updated)
    return opportunity_merge_keyed(spark, data_dir, spec=spec, store=store)


def stage_totals_table(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Create or replace a table with the deal count and total amount per stage."""
    by_stage = all_deals(spark, data_dir).groupBy("opp_stage")
    totals = by_stage.agg(
        F.count("*").alias("deals"), F.sum("opp_amount").alias("total_amount")
    )
    return save_table(totals, f"{resolve_output_folder(spark, store)}/stage_totals")


def won_deals_table(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Overwrite the bookings table, which has its own column names and types, with the won deals."""
    schema = "booking_id bigint, customer string, booked_on date, revenue decimal(38,2)"
    bookings = ReplacedTable(
        spark, f"{resolve_output_folder(spark, store)}/bookings", schema
    )
    won_deals = all_deals(spark, data_dir).where(F.col("opp_stage") == "Won")
    return bookings.insert_overwrite(
        won_deals.select("opp_id", "company_name", "close_date", "opp_amount")
    )


def amount_ledger(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Append every existing and exported amount to a ledger. ``noted_by`` is null for exported rows."""
    schema = (
        "deal bigint, amount decimal(38,0), noted_at timestamp_ntz, noted_by string"
    )
    ledger = register_external_table(
        spark, f"{resolve_output_folder(spark, store)}/amount_ledger", schema
    )
    existing_amounts = all_deals(spark, data_dir).select(
        "opp_id", "opp_amount", "last_updated", "last_updated_by"
    )
    existing_amounts.write.insertInto(ledger)
    exported_amounts = OPPS_RAWDATA.read(spark, data_dir).select(
        "loaded_at", "opp_id", "opp_amount"
    )
    insert(exported_amounts, ledger, ["noted_at", "deal", "amount"])
    return spark.table(ledger)


def reloaded_work_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the existing deals to a work table, truncate it, and reload it from the raw table."""
    deals = all_deals(spark, data_dir).drop("last_updated", "last_updated_by")
    table = create_work_table(deals, "deals")
    spark.sql(f"TRUNCATE TABLE {table}")
    OPPS_RAWDATA.read(spark, data_dir).select(*deals.columns).write.insertInto(table)
    return spark.table(table)


def company_totals_view(
    spark: SparkSession, data_dir: str, *, view: str = "company_totals"
) -> DataFrame:
    """Create and read a view over the opportunity table with the total amount per company."""
    deals = parquet_relation(OPPORTUNITY.path(data_dir))
    create_view(
        spark,
        view,
        f"SELECT company_name, sum(opp_amount) AS total_amount FROM {deals} GROUP BY ALL",
    )
    return spark.table(view)
