from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from headrace.plans import inputs
from headrace.plans.ads import explore as ads
from headrace.plans.ads import sql as ads_sql
from headrace.plans.deals import explore as deals
from headrace.plans.deals import sql as deals_sql
from headrace.plans.files import explore as files
from headrace.plans.files import sql as files_sql
from headrace.plans.invoices import explore as invoices
from headrace.plans.invoices import sql as invoices_sql
from headrace.plans.monitoring import explore as monitoring
from headrace.plans.monitoring import sql as monitoring_sql
from tests.support import (
    InputDirectory,
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    get_final_plan,
    collect_rows,
    fetch_sql_rows,
)

JOBS = [
    (ads.table_sizes, ads_sql.TABLE_SIZES),
    (ads.cost_totals, ads_sql.COST_TOTALS),
    (ads.channel_totals, ads_sql.CHANNEL_TOTALS),
    (ads.channel_group_totals, ads_sql.CHANNEL_GROUP_TOTALS),
    (ads.cost_per_thousand, ads_sql.COST_PER_THOUSAND),
    (ads.ads_with_campaign, ads_sql.ADS_WITH_CAMPAIGN),
    (ads.metadata_shapes, ads_sql.METADATA_SHAPES),
    (ads.record_origins, ads_sql.RECORD_LINEAGE),
    (ads.event_times, ads_sql.EVENT_TIMES),
    (ads.stamped_campaign_map, ads_sql.CAMPAIGN_MAP_WITH_ARCHIVED_AT),
    (deals.all_deals, deals_sql.ALL_DEALS),
    (deals.deal_count, deals_sql.DEAL_COUNT),
    (deals.deal_amounts, deals_sql.DEAL_AMOUNTS),
    (deals.long_shots, deals_sql.LOW_PROBABILITY_DEALS),
    (deals.deals_by_stage_and_size, deals_sql.DEALS_BY_STAGE_AND_SIZE),
    (deals.deals_per_month, deals_sql.DEALS_PER_MONTH),
    (deals.deals_per_chance_band, deals_sql.DEALS_PER_PROBABILITY_BUCKET),
    (deals.follow_up_dates, deals_sql.FOLLOW_UP_DATES),
    (deals.expected_amounts, deals_sql.EXPECTED_AMOUNTS),
    (deals.deals_for_spreadsheets, deals_sql.DEALS_FOR_SPREADSHEETS),
    (deals.change_tests, deals_sql.CHANGE_DETECTION_COMPARISON),
    (deals.merge_actions, deals_sql.MERGE_ACTIONS),
    (deals.merge_tracking_descriptions, deals_sql.MERGE_TRACKING_DESCRIPTIONS),
    (deals.stage_totals_table, deals_sql.STAGE_TOTALS),
    (deals.won_deals_table, deals_sql.WON_DEALS),
    (deals.amount_ledger, deals_sql.AMOUNT_LEDGER),
    (deals.reloaded_work_table, deals_sql.RAW_DEALS),
    (deals.company_totals_view, deals_sql.COMPANY_TOTALS),
    (files.pattern_check, files_sql.PATTERN_CHECK),
    (files.remote_file_urls, files_sql.REMOTE_FILE_URLS),
    (files.invoice_arrival_hours, files_sql.INVOICE_ARRIVAL_HOURS),
    (files.invoice_folder_dates, files_sql.INVOICE_FOLDER_DATES),
    (files.fetch_workbooks, files_sql.WORKBOOK_MANIFEST),
    (invoices.text_lines, invoices_sql.TEXT_LINES),
    (invoices.text_outlines, invoices_sql.TEXT_OUTLINES),
    (invoices.text_bodies, invoices_sql.TEXT_BODIES),
    (invoices.printed_amounts, invoices_sql.PRINTED_AMOUNTS),
    (invoices.first_amounts, invoices_sql.FIRST_AMOUNTS),
    (invoices.number_labels, invoices_sql.NUMBER_LABELS),
    (invoices.texts_without_prices, invoices_sql.TEXTS_WITHOUT_PRICES),
    (invoices.large_senders, invoices_sql.LARGE_SENDERS),
    (monitoring.failed_runs, monitoring_sql.FAILED_RUNS),
    (monitoring.failed_runs_of_tasks, monitoring_sql.FAILED_MERGE_RUNS),
    (monitoring.overdue_runs, monitoring_sql.OVERDUE_RUNS),
    (monitoring.run_deadlines, monitoring_sql.RUN_DEADLINES),
    (monitoring.run_durations, monitoring_sql.RUN_DURATIONS),
    (monitoring.slowest_runs, monitoring_sql.SLOWEST_RUNS),
    (monitoring.error_log_archive, monitoring_sql.ERROR_LOGS),
    (monitoring.log_volume_daily, monitoring_sql.LOG_VOLUME_DAILY),
]


def at(hour, minute=0, second=0, microsecond=0):
    return datetime(2024, 3, 31, hour, minute, second, microsecond)


SMALL_TABLES = {
    inputs.INVOICE_TEXTS: (
        "text_id parsed_text",
        [(1, "Pay $12.50."), (2, "BILL\n# 7 \n$1,200, or $-3.5")],
    ),
    inputs.AD_LANDING: (
        "ad_id channel click cost event_epoch record_metadata",
        [
            (1, "email", 1, 0.25, "60.5", '{"topic":"t","offset":3}'),
            (1, "radio", 0, None, "soon", "[]"),
        ],
    ),
    inputs.AD_CAMPAIGN_MAP: ("ad_id campaign", [(1, "a"), (1, "b"), (2, "c")]),
    inputs.OPPORTUNITY: (
        "opp_id opp_stage close_date opp_amount prob",
        [
            (1, "Won", date(2024, 3, 31), Decimal(200), Decimal(25)),
            (2, "Open", date(2024, 3, 1), None, Decimal(24)),
        ],
    ),
    inputs.OPPS_RAWDATA: (
        "opp_id opp_stage close_date opp_amount prob opp_desc raw_id load_id loaded_at",
        [
            (
                1,
                "Won",
                date(2024, 3, 31),
                Decimal(200),
                Decimal(25),
                "signed",
                1,
                1,
                at(8),
            ),
            (2, "Open", date(2024, 3, 1), Decimal(50), Decimal(24), None, 2, 1, at(8)),
            (3, "New", None, None, None, None, 3, 1, at(8)),
        ],
    ),
    inputs.TASK_HISTORY: (
        "run_id run_state scheduled_time started_time completed_time task_name",
        [
            (1, "FAILED", at(9), at(9, 0, 0, 900_000), at(9, 0, 1, 100_000), "merge"),
            (2, "SCHEDULED", at(11)),
        ],
    ),
    inputs.EVENT_LOGS: (
        "logged_at severity",
        [(at(0), "ERROR"), (at(1), "INFO"), (at(23), "INFO"), (None, None)],
    ),
    inputs.AD_TOPIC: ("partition_id record_offset", [(0, 1)]),
    inputs.SFTP_FILES: (
        "file_id remote_dir file_name",
        [(1, "/in", "opp.csv"), (2, "/in/", "old_opp.csv.gz"), (3, "/", "notes.txt")],
    ),
    inputs.INVOICE_FILES: (
        "relative_path last_modified",
        [
            ("2024-03-01/a.pdf", "Sun, 31 Mar 2024 23:59:00 GMT"),
            ("x/02-Mar-2024/b.pdf", "soon"),
            ("c.pdf", None),
        ],
    ),
}
WON = (1, None, date(2024, 3, 31), "Won", None)
OPEN = (2, None, date(2024, 3, 1), "Open", None)
EXPORTED_ROWS = [
    (*WON, "signed", 200, 25),
    (*OPEN, None, 50, 24),
    (3, None, None, "New", None, None, None, None),
]
AUDIT_VALUES = [
    (at(12), f"TASK {action}:update_opp_task ")
    for action in ("Update", "Update", "Insert")
]
EXPECTED_RESULTS = [
    (
        invoices.text_lines,
        [
            (1, 1, "Pay $12.50."),
            (2, 1, "BILL"),
            (2, 2, "# 7 "),
            (2, 3, "$1,200, or $-3.5"),
        ],
    ),
    (invoices.text_outlines, [(1, "Pay $12.50.", 1), (2, "BILL", 3)]),
    (invoices.text_bodies, [(1, "", 11), (2, "# 7 \n$1,200, or $-3.5", 26)]),
    (invoices.printed_amounts, [(1, "$12.50", None), (2, "$1,200", "$-3.5")]),
    (
        invoices.first_amounts,
        [(1, Decimal("12.50"), 13), (2, Decimal("1200.00"), 1200)],
    ),
    (invoices.number_labels, [(1, None), (2, "7")]),
    (
        invoices.texts_without_prices,
        [(1, "Pay <amount>."), (2, "BILL\n# 7 \n<amount>, or <amount>")],
    ),
    (ads.table_sizes, [(1, 2, 3)]),
    (ads.cost_totals, [(1, 0.25, 0.25)]),
    (ads.channel_totals, [("email", 1, 0.25, 1), ("radio", 0, None, 1)]),
    (ads.channel_group_totals, [("retention", 1), (None, 1)]),
    (ads.cost_per_thousand, [(1, 125, 25)]),
    (
        ads.ads_with_campaign,
        [
            (1, campaign, *ad)
            for campaign in "ab"
            for ad in [("email", 1, 0.25), ("radio", 0, None)]
        ],
    ),
    (ads.metadata_shapes, [("offset,topic", 1), (None, 1)]),
    (ads.record_origins, [("t", 3, None, None), (None, None, None, None)]),
    (
        ads.event_times,
        [(None, "60.5", datetime(1970, 1, 1, 0, 1, 0, 500_000)), (None, "soon", None)],
    ),
    (ads.stamped_campaign_map, [(1, "a", at(12)), (1, "b", at(12)), (2, "c", at(12))]),
    (deals.deal_count, [(2,)]),
    (deals.deals_per_month, [(date(2024, 3, 1), 2)]),
    (deals.stage_totals_table, [("Won", 1, 200), ("Open", 1, None)]),
    (deals.won_deals_table, [(1, None, date(2024, 3, 31), 200)]),
    (deals.company_totals_view, [(None, 200)]),
    (
        deals.all_deals,
        [(*WON, None, 200, 25, None, None), (*OPEN, None, None, 24, None, None)],
    ),
    (deals.deal_amounts, [(1, None, 200, "USD"), (2, None, None, "USD")]),
    (deals.deals_by_stage_and_size, [("Open", None, 2), ("Won", 200, 1)]),
    (deals.deals_per_chance_band, [(20, 200)]),
    (
        deals.follow_up_dates,
        [
            (1, date(2024, 3, 31), date(2024, 2, 29)),
            (2, date(2024, 3, 1), date(2024, 2, 1)),
        ],
    ),
    (deals.expected_amounts, [(1, 50, 150), (2, None, None)]),
    (
        deals.deals_for_spreadsheets,
        [("1", "2024-03-31", 200.0, 25), ("2", "2024-03-01", None, 24)],
    ),
    (deals.change_tests, [(1, False, False), (2, None, True)]),
    (deals.merge_actions, [(1, "keep"), (2, "update"), (3, "insert")]),
    (
        deals.merge_tracking_descriptions,
        [deal + audit for deal, audit in zip(EXPORTED_ROWS, AUDIT_VALUES)],
    ),
    (deals.reloaded_work_table, EXPORTED_ROWS),
    (
        deals.amount_ledger,
        [(1, 200, None, None), (2, None, None, None)]
        + [(1, 200, at(8), None), (2, 50, at(8), None), (3, None, at(8), None)],
    ),
    (files.pattern_check, [("opp.csv", True), ("old_opp.csv.gz", False)]),
    (
        files.remote_file_urls,
        [
            (1, "sftp://files.example/in/opp.csv"),
            (2, "sftp://files.example/in/old_opp.csv.gz"),
            (3, "sftp://files.example/notes.txt"),
        ],
    ),
    (files.invoice_arrival_hours, [(23, 1), (None, 2)]),
    (
        files.invoice_folder_dates,
        [
            ("2024-03-01/a.pdf", date(2024, 3, 1), date(2024, 3, 31)),
            ("x/02-Mar-2024/b.pdf", date(2024, 3, 2), None),
            ("c.pdf", None, None),
        ],
    ),
    (monitoring.run_durations, [(1, "merge", 900, 1), (2, None, None, None)]),
    (monitoring.run_deadlines, [(1, at(10), True), (2, at(12), None)]),
    (monitoring.error_log_archive, [(at(0), None, None, "ERROR", None, None, None)]),
    (
        monitoring.log_volume_daily,
        [
            (date(2024, 3, 31), "ERROR", 1),
            (date(2024, 3, 31), "INFO", 2),
            (None, None, 1),
        ],
    ),
]


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    input_dir = InputDirectory(tmp_path_factory.mktemp("small"))
    for table, (column_names, rows) in SMALL_TABLES.items():
        input_dir.add(table, [dict(zip(column_names.split(), row)) for row in rows])
    return input_dir.path


@pytest.mark.parametrize(
    ("job", "expected"),
    EXPECTED_RESULTS,
    ids=[job.__name__ for job, _ in EXPECTED_RESULTS],
)
def test_job_returns_expected_rows(spark, small_dir, job, expected):
    assert_same_rows(job(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("job", "key"),
    [(deals.long_shots, 2), (monitoring.failed_runs, 1), (monitoring.overdue_runs, 2)],
)
def test_filter_returns_expected_row(spark, small_dir, job, key):
    assert [row[0] for row in job(spark, small_dir).collect()] == [key]


def test_pattern_and_limit_options_filter_runs(spark, small_dir):
    assert [
        row.run_id
        for row in monitoring.failed_runs_of_tasks(spark, small_dir).collect()
    ] == [1]
    assert (
        monitoring.failed_runs_of_tasks(spark, small_dir, pattern="load%").collect()
        == []
    )
    assert collect_rows(monitoring.slowest_runs(spark, small_dir, limit=1)) == [
        (1, "merge", 900, 1)
    ]


@parametrize_jobs(JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert fetch_sql_rows(statement, data_dir)
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_deals_are_sorted_by_stage_and_size(spark, sample_dir):
    sorted_rows = collect_rows(deals.deals_by_stage_and_size(spark, sample_dir))
    assert sorted_rows == fetch_sql_rows(deals_sql.DEALS_BY_STAGE_AND_SIZE, sample_dir)


def test_log_preview_returns_subset_of_event_logs(spark, sample_dir):
    preview = collect_rows(monitoring.log_preview(spark, sample_dir))
    assert len(preview) == 100
    assert set(preview) <= set(fetch_sql_rows("SELECT * FROM event_logs", sample_dir))


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(run_state,FAILED)" in get_final_plan(
        monitoring.failed_runs(spark, sample_dir)
    )
    assert "LessThan(prob,25)" in get_final_plan(deals.long_shots(spark, sample_dir))
