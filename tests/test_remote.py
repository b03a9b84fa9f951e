from __future__ import annotations

import json
import uuid
from contextlib import nullcontext
from datetime import datetime
from types import SimpleNamespace

from headrace.plans.inputs import REMOTE_REPLIES
from headrace.plans.remote import rowsets, sql
from headrace.sources.statements import LiveAccounts
from headrace.sources.tables import open_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    collect_rows,
)

JOBS = [
    (rowsets.remote_statement_results, sql.STATEMENT_RESULTS),
    (rowsets.remote_customers_import, sql.CUSTOMERS),
    (rowsets.remote_rowset_cells, sql.ROWSET_CELLS),
    (rowsets.remote_customer_snapshot, sql.CUSTOMER_SNAPSHOT),
    (rowsets.account_outcomes, sql.ACCOUNT_OUTCOMES),
    (rowsets.rowset_widths, sql.ROWSET_WIDTHS),
    (rowsets.rowset_column, sql.BALANCE_CELLS),
    (rowsets.customers_with_cents, sql.CUSTOMERS_WITH_CENTS),
]


def statement(statement_id, body=None, status=200, account="north"):
    metadata = {
        "statement_id": statement_id,
        "account_name": account,
        "sent_at": datetime(2024, 3, 1),
    }
    request = {"sql_text": 'select "é"\n', "wh_name": "mini_wh", "role_name": "Reader"}
    return metadata | request | {"http_status": status, "reply_body": body}


# The malformed responses are synthetic test data.
EDGE_CASE_ROWS = [
    ["7", "", 'a "b"', "007", 5, "711.56", None, " x ", "extra"],
    [6.5, True, {"a": 1}, [2], None, "-0.50"],
    ["9" * 19, None, None, None, None, "n/a"],
    [],
    None,
    "text",
]
EDGE_CASE_RESPONSES = [
    statement(1, json.dumps({"numRows": 6, "data": EDGE_CASE_ROWS})),
    statement(2, '{"numRows":0,"data":[]}'),
    statement(3, '{"numRows":2,"data":[["1"]]}'),
    statement(4, '{"numrows":1,"data":[["1"]]}'),
    statement(5, '{"numRows":1,"data":[["1"]]'),
    statement(6, '{"numRows":1,"Data":[["1"]]}'),
    statement(7, '{"numRows":1,"data":[["1"]]}', status=202),
    statement(8, status=None),
]


@parametrize_jobs(JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@parametrize_jobs(JOBS)
def test_job_matches_sql_on_edge_case_responses(spark, inbox, job, statement):
    inbox.add(REMOTE_REPLIES, EDGE_CASE_RESPONSES)
    assert_matches_sql(job(spark, inbox.path), statement, inbox.path)


def test_import_casts_complete_responses_and_records_failures(spark, inbox, store):
    inbox.add(REMOTE_REPLIES, EDGE_CASE_RESPONSES)
    customers_df = rowsets.remote_customers_import(spark, inbox.path, store=store)
    typed_df = customers_df.where("row_no < 3").select(
        "c_custkey", "c_nationkey", "c_acctbal"
    )
    assert collect_rows(typed_df) == [
        (7, "007", 712),
        (7, "[2]", -1),
        (None, None, None),
    ]
    failures_df = open_table(spark, f"{store}/statement_failures").orderBy(
        "statement_id"
    )
    assert [row.outcome for row in failures_df.collect()] == ["partial"] * 2 + [
        "malformed"
    ] * 2 + ["failed"] * 2


def test_live_statements_retry_only_failures_and_do_not_leak_token(
    spark, inbox, tmp_path, store
):
    # Dummy token, not a real credential.
    token = "made-up-token"
    call_log_path = tmp_path / "calls"

    def fake_post(url, data, headers, timeout):
        with call_log_path.open("a") as log:
            log.write(
                f"{url} {headers['Authorization']} {json.loads(data)['warehouse']}\n"
            )
        if "south" in url:
            raise TimeoutError
        return SimpleNamespace(status_code=200, text='{"numRows":1,"data":[["1"]]}')

    account_names = ["north", "south", "elsewhere.example/"]
    inbox.add(
        REMOTE_REPLIES,
        [statement(n, account=name) for n, name in enumerate(account_names)],
    )
    accounts = LiveAccounts(
        "https://{account}.sql.example/run",
        lambda _: token,
        lambda: nullcontext(SimpleNamespace(post=fake_post)),
        2,
    )
    for _ in range(2):
        results_df = rowsets.remote_statement_results(
            spark, inbox.path, accounts=accounts, store=store
        )
    assert_same_rows(
        results_df.select("statement_id", "outcome"),
        [(0, "complete"), (1, "failed"), (2, "failed")],
    )
    expected_calls = [
        f"https://{name}.sql.example/run Bearer {token} MINI_WH"
        for name in ("north", "south", "south")
    ]
    assert sorted(call_log_path.read_text().splitlines()) == expected_calls
    assert token not in repr(accounts) + str(collect_rows(results_df))
