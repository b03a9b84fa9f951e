"""Exploratory queries on task runs and logs, and tables updated incrementally from the event log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import (
    add_hours,
    resolve_now,
    millis_between,
    seconds_between,
)
from headrace.plans.inputs import EVENT_LOGS, TASK_HISTORY
from headrace.plans.monitoring.runs import FAILED, SCHEDULED
from headrace.session import resolve_output_folder
from headrace.streaming.sinks import AppendOnlyTable, IncrementalAggregateTable


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed runs."""
    return TASK_HISTORY.read(spark, data_dir).where(F.col("run_state") == FAILED)


def failed_runs_of_tasks(
    spark: SparkSession, data_dir: str, *, pattern: str = "%MERGE%"
) -> DataFrame:
    """Return failed runs whose task name matches a case-insensitive ``LIKE`` pattern."""
    return failed_runs(spark, data_dir).where(F.col("task_name").ilike(pattern))


def overdue_runs(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Return scheduled runs that should have started before ``now``, which defaults to the current time."""
    is_overdue = (F.col("run_state") == SCHEDULED) & (
        F.col("scheduled_time") < resolve_now(now)
    )
    return (
        TASK_HISTORY.read(spark, data_dir)
        .where(is_overdue)
        .select("run_id", "task_name", "scheduled_time")
    )


def run_deadlines(spark: SparkSession, data_dir: str, *, hours: int = 1) -> DataFrame:
    """Return each run's deadline (its scheduled time plus ``hours``) and whether it was met."""
    deadline = add_hours(F.col("scheduled_time"), hours)
    met_deadline = (F.col("completed_time") <= deadline).alias("met")
    return TASK_HISTORY.read(spark, data_dir).select(
        "run_id", deadline.alias("deadline"), met_deadline
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's wait time in milliseconds and duration in seconds."""
    return TASK_HISTORY.read(spark, data_dir).select(
        "run_id",
        "task_name",
        millis_between(F.col("scheduled_time"), F.col("started_time")).alias(
            "waited_ms"
        ),
        seconds_between(F.col("started_time"), F.col("completed_time")).alias(
            "ran_seconds"
        ),
    )


def slowest_runs(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the runs with the longest durations."""
    return (
        run_durations(spark, data_dir)
        .orderBy(F.desc_nulls_last("ran_seconds"), "run_id")
        .limit(limit)
    )


def log_preview(spark: SparkSession, data_dir: str, *, limit: int = 100) -> DataFrame:
    """Return up to ``limit`` arbitrary log records."""
    return EVENT_LOGS.read(spark, data_dir).limit(limit)


def error_log_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Append errors logged since the last run to an archive that is kept beyond the log's retention period."""
    store = resolve_output_folder(spark, store)
    error_stream = EVENT_LOGS.stream(spark, data_dir).where(
        F.col("severity") == "ERROR"
    )
    archive_table = AppendOnlyTable(
        error_stream, f"{store}/error_archive", f"{store}/checkpoints/error_archive"
    )
    archive_table.run(continuous=continuous)
    return archive_table.read()


def log_volume_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Incrementally count log records per day and severity. Late-arriving records count toward their event date."""
    store = resolve_output_folder(spark, store)
    log_date = F.col("logged_at").cast("date").alias("log_date")
    record_count = F.lit(1).alias("records")
    volume_table = IncrementalAggregateTable(
        EVENT_LOGS.stream(spark, data_dir).select(log_date, "severity", record_count),
        lambda df: df.groupBy("log_date", "severity").agg(
            F.sum("records").alias("records")
        ),
        ["log_date", "severity"],
        f"{store}/log_volume",
        f"{store}/checkpoints/log_volume",
    )
    volume_table.run(continuous=continuous)
    return volume_table.read()
