from __future__ import annotations

from datetime import timedelta

from headrace.plans.inputs import EVENT_LOGS, EXPORT_TIME, TASK_HISTORY
from headrace.plans.monitoring import runs, sql
from tests.support import (
    assert_matches_sql,
    parametrize_jobs,
    get_final_plan,
    collect_rows,
    fetch_sql_rows,
)

ORDERED_JOBS = [
    (runs.upcoming_runs, sql.UPCOMING_RUNS),
    (runs.recent_runs, sql.RECENT_RUNS),
    (runs.recent_logs, sql.RECENT_LOGS),
]
JOBS = [
    *ORDERED_JOBS,
    (runs.log_search, sql.PDF_LOGS),
    (runs.task_reliability_daily, sql.DAILY_RELIABILITY),
    (runs.failed_run_logs, sql.FAILED_RUN_LOGS),
    (runs.task_run_chains, sql.RUN_CHAINS),
]


def run(run_id, offset_seconds=0, **overrides):
    scheduled = EXPORT_TIME + timedelta(seconds=offset_seconds)
    return {
        "run_id": run_id,
        "task_name": "t",
        "run_state": "SCHEDULED",
        "scheduled_time": scheduled,
    } | overrides


@parametrize_jobs(JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@parametrize_jobs(JOBS)
def test_empty_input(spark, inbox, job, statement):
    inbox.add(TASK_HISTORY, [])
    inbox.add(EVENT_LOGS, [])
    assert_matches_sql(job(spark, inbox.path), statement, inbox.path)


@parametrize_jobs(ORDERED_JOBS)
def test_job_matches_sql_sort_order(spark, sample_dir, job, statement):
    assert collect_rows(job(spark, sample_dir)) == fetch_sql_rows(statement, sample_dir)


def test_scheduled_time_and_lookback_boundaries(spark, inbox):
    inbox.add(
        TASK_HISTORY, [run(1, -1.5), run(2, 0.9), run(3, -3600), run(4, -3600.000001)]
    )
    assert [
        row.next_run for row in runs.upcoming_runs(spark, inbox.path).collect()
    ] == [-2, 0, -3600, -3601]
    assert [row.run_id for row in runs.recent_runs(spark, inbox.path).collect()] == [
        2,
        1,
        3,
    ]


def test_recent_runs_pushes_down_filter_and_avoids_full_sort(spark, sample_dir):
    plan = get_final_plan(runs.recent_runs(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(scheduled_time" in plan


def test_handles_long_broken_and_cyclic_run_chains(spark, inbox):
    parents = {n: n - 1 for n in range(1, 1200)} | {
        -1: -1,
        -2: -3,
        -3: -2,
        -4: -3,
        -5: None,
        -6: -5,
    }
    end_time = EXPORT_TIME + timedelta(microseconds=1100)
    inbox.add(
        TASK_HISTORY,
        [
            run(n, 0.0009, after_run_id=parent, completed_time=end_time)
            for n, parent in parents.items()
        ],
    )
    chains_df = runs.task_run_chains(spark, inbox.path)
    assert_matches_sql(chains_df, sql.RUN_CHAINS, inbox.path)
    assert collect_rows(
        chains_df.where("run_id IN (-6, -4, 1199)").orderBy("run_id")
    ) == [
        (-6, -5, 1, False, 1),
        (-4, None, None, None, None),
        (1199, 1, 1198, True, 1),
    ]
