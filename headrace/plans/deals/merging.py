"""Merge raw deal rows into the opportunity table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.times import resolve_now
from headrace.operators.merge import (
    MergeSpec,
    merge_keyed,
    merge_literal,
    preview_literal,
)
from headrace.plans.inputs import (
    EXPORT_TIME,
    OPPORTUNITY,
    OPPS_RAWDATA,
    resolve_run_time,
)
from headrace.session import resolve_output_folder
from headrace.sources.tables import save_table
from headrace.streaming.flows import StreamingFlow
from headrace.streaming.merging import MergeTarget
from headrace.streaming.sinks import foreach_batch

TRACKED_COLUMNS = ("opp_stage", "opp_amount", "prob", "close_date")

# Both audit labels have a trailing space to match the existing values in the table.
DEAL_MERGE_SPEC = MergeSpec(
    key=("opp_id",),
    compared=TRACKED_COLUMNS,
    updated=(*TRACKED_COLUMNS, "opp_desc"),
    order=("load_id", "raw_id"),
    insert_label="TASK Insert:update_opp_task ",
    update_label="TASK Update:update_opp_task ",
)


def opportunity_merge_keyed(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: MergeSpec = DEAL_MERGE_SPEC,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Upsert each deal's latest raw row where a tracked value changed. Rows with a null key go to ``keyless``."""
    store = resolve_output_folder(spark, store)
    raw = OPPS_RAWDATA.read(spark, data_dir)
    save_table(raw.where(~spec.has_key()), f"{store}/keyless")
    merged = merge_keyed(OPPORTUNITY.read(spark, data_dir), raw, spec, resolve_now(now))
    return save_table(merged, f"{store}/opportunity")


def opportunity_merge_literal(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: MergeSpec = DEAL_MERGE_SPEC,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Merge with the change predicate in the match condition, which inserts unchanged deals as duplicates.

    Target rows matched by multiple raw rows are also written to the ``ambiguous`` table.
    """
    store = resolve_output_folder(spark, store)
    raw = OPPS_RAWDATA.read(spark, data_dir)
    merge_result = merge_literal(
        OPPORTUNITY.read(spark, data_dir), raw, spec, resolve_now(now)
    )
    save_table(merge_result.ambiguous, f"{store}/ambiguous")
    return save_table(merge_result.rows, f"{store}/opportunity")


def opportunity_merge_preview(
    spark: SparkSession, data_dir: str, *, spec: MergeSpec = DEAL_MERGE_SPEC
) -> DataFrame:
    """Dry-run the literal merge, counting the unchanged, updated, inserted and ambiguous rows per deal."""
    return preview_literal(
        OPPORTUNITY.read(spark, data_dir), OPPS_RAWDATA.read(spark, data_dir), spec
    )


def opportunity_stream_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    literal: bool = False,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
    continuous: bool = False,
) -> DataFrame:
    """Merge each new load of raw deals as it arrives.

    A load may span micro-batches, arrive late or be redelivered. Rows of an already merged load are recorded
    in ``late``, and the merges for their deals are replayed in load order.
    """
    store = resolve_output_folder(spark, store)
    now = resolve_run_time(now, continuous)
    initial = OPPORTUNITY.read(spark, data_dir)
    loads = OPPS_RAWDATA.stream(spark, data_dir)
    target = MergeTarget(
        initial,
        loads.schema,
        store,
        DEAL_MERGE_SPEC,
        "load_id",
        literal=literal,
        now=now,
    )
    merge_step = foreach_batch(
        loads,
        lambda df, batch_id: target.merge(df, batch_id + 1),
        f"{store}/checkpoints/merge",
    )
    StreamingFlow(merge_step).run(continuous=continuous)
    return target.table.read()


def opportunity_stream_merge_literal(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
    continuous: bool = False,
) -> DataFrame:
    """Merge each new load with the change predicate in the match condition, duplicating unchanged deals."""
    return opportunity_stream_merge(
        spark, data_dir, literal=True, store=store, now=now, continuous=continuous
    )
