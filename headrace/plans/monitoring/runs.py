"""Queries on task run history and event logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import (
    resolve_now,
    elapsed_seconds,
    millis_between,
    seconds_before,
    seconds_between,
)
from headrace.operators.chains import trace_roots
from headrace.plans.inputs import EVENT_LOGS, EXPORT_TIME, TASK_HISTORY

SCHEDULED = "SCHEDULED"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


def upcoming_runs(
    spark: SparkSession, data_dir: str, *, now: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Return scheduled runs with ``next_run``, the seconds until each is due (negative if overdue)."""
    reference_time = resolve_now(now)
    next_run = seconds_between(reference_time, F.col("scheduled_time")).alias(
        "next_run"
    )
    return (
        TASK_HISTORY.read(spark, data_dir)
        .where(F.col("run_state") == SCHEDULED)
        # completed_time is null for nearly all scheduled runs. Without run_id, the sort would skew to one partition.
        .orderBy(F.desc_nulls_last("completed_time"), "run_id")
        .select(
            "run_id",
            next_run,
            "scheduled_time",
            reference_time.alias("checked_at"),
            "task_name",
            "run_state",
        )
    )


def recent_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_seconds: int = 3600,
    limit: int = 10,
    now: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Return the latest runs scheduled since the start of the lookback window, including future runs."""
    return (
        TASK_HISTORY.read(spark, data_dir)
        .where(
            F.col("scheduled_time")
            >= seconds_before(resolve_now(now), lookback_seconds)
        )
        .orderBy(F.desc("scheduled_time"), F.desc("run_id"))
        .limit(limit)
    )


def recent_logs(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the most recent log records."""
    log_columns = ["log_scope", "record_type", "log_value", "resource_attributes"]
    logs_df = EVENT_LOGS.read(spark, data_dir).select(*log_columns, "logged_at")
    return logs_df.orderBy(
        F.desc("logged_at"), *map(F.asc_nulls_last, log_columns)
    ).limit(limit)


def log_search(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "%pdf%",
    record_type: str = "LOG",
) -> DataFrame:
    """Return records of ``record_type`` whose message matches a case-insensitive ``LIKE`` pattern."""
    is_match = (F.col("record_type") == record_type) & F.col("log_value").ilike(pattern)
    return (
        EVENT_LOGS.read(spark, data_dir)
        .where(is_match)
        .select("logged_at", "run_id", "severity", "log_value")
    )


def task_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run outcomes and the durations of successful runs per task and day."""
    state = F.col("run_state")
    duration_seconds = F.when(
        state == SUCCEEDED,
        elapsed_seconds(F.col("started_time"), F.col("completed_time")),
    )
    return (
        TASK_HISTORY.read(spark, data_dir)
        .where(state != SCHEDULED)
        .withColumn("seconds", duration_seconds.cast("double"))
        .groupBy("task_name", F.col("scheduled_time").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(state == SUCCEEDED).alias("succeeded"),
            F.count_if(state == FAILED).alias("failed"),
            F.count_if(state == SKIPPED).alias("skipped"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def failed_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed run to its log counts and latest logged error.

    Logs are aggregated per run before the join, so even a run with a very high log volume contributes one row.
    """
    is_error = F.col("severity") == "ERROR"
    logs_by_run = EVENT_LOGS.read(spark, data_dir).groupBy("run_id")
    log_summary_df = logs_by_run.agg(
        F.count("*").alias("log_rows"),
        F.count_if(is_error).alias("error_rows"),
        F.max(F.when(is_error, F.struct("logged_at", "log_value"))).alias("last"),
    )
    last_error_columns = [
        F.col("last.logged_at").alias("last_error_at"),
        F.col("last.log_value").alias("last_error"),
    ]
    return (
        TASK_HISTORY.read(spark, data_dir)
        .where(F.col("run_state") == FAILED)
        .join(log_summary_df, "run_id", "left")
        .select(
            "run_id",
            "task_name",
            "error_message",
            "log_rows",
            "error_rows",
            *last_error_columns,
        )
        .fillna(0, ["log_rows", "error_rows"])
    )


def task_run_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run back to the root of its dependency chain.

    A chain is ``broken`` if its earliest known run references a parent that is no longer in the history.
    """
    runs_df = TASK_HISTORY.read(spark, data_dir).select(
        "run_id", "after_run_id", "scheduled_time", "completed_time"
    )
    return trace_roots(runs_df, "run_id", "after_run_id", ["scheduled_time"]).select(
        "run_id",
        F.col("root.run_id").alias("root_run_id"),
        F.col("depth").cast("int").alias("depth"),
        F.when(F.col("root").isNotNull(), F.col("root.after_run_id").isNotNull()).alias(
            "broken"
        ),
        millis_between(F.col("root.scheduled_time"), F.col("completed_time")).alias(
            "elapsed_ms"
        ),
    )
