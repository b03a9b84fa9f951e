from __future__ import annotations

import json
import random
from contextlib import nullcontext
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import groupby
from types import SimpleNamespace

import pytest

from headrace.plans.inputs import WEB_REPLIES
from headrace.plans.standings import history, sql, tables
from headrace.plans.standings.replies import explode_team_rows, with_outcomes
from headrace.sources.routines import call_table_function
from headrace.sources.tables import open_table
from headrace.sources.web import LiveWeb
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    get_final_plan,
    read_input_rows,
    make_fake_web_client,
    collect_rows,
    measure_shuffle_bytes,
)

JOBS = [
    (tables.standings_flatten, sql.ALL_TEAM_ROWS),
    (tables.standings_as_of, sql.STANDINGS_ON_REPORT_DATES),
    (tables.standings_by_function, sql.STANDINGS_FUNCTION_TODAY),
    (tables.standings_table_refresh, sql.STANDINGS_TODAY),
    (tables.standings_dashboard_feed, sql.DASHBOARD_FEED),
    (tables.standings_month_change, sql.MONTH_CHANGE),
    (tables.standings_reply_audit, sql.RESPONSE_AUDIT),
    (tables.standings_stream_latest, sql.CURRENT_STANDINGS),
    (tables.standings_requests, sql.STANDINGS_REQUESTS),
    (tables.standings_keys, sql.STANDINGS_KEYS),
    (tables.wins_chart, sql.WINS_CHART),
    (history.standings_backfill, sql.SEASON_HISTORY),
]


def body(*entries):
    return json.dumps({"standings": list(entries)}, separators=(",", ":"))


def team(abbrev, **fields):
    return {"teamAbbrev": {"default": abbrev}, "conferenceName": "Eastern"} | fields


def make_response(reply_id, site, day, text, status=200):
    request = {
        "site": site,
        "url": f"https://{site}/v1/standings/{day}",
        "fetched_at": datetime(2024, 3, 31),
    }
    return request | {"reply_id": reply_id, "http_status": status, "reply_body": text}


# The malformed responses are synthetic test data.
EDGE_CASE_TEAMS = body(
    team(
        "O'X",
        wins="2.5",
        losses=-2.5,
        otLosses=True,
        points=1e30,
        pointPctg=0.5,
        gamesPlayed=" 1",
    ),
    team("O'X", wins="n/a", losses=[1], pointPctg=1.0, divisionName=4, teamName="flat"),
    None,
    "text",
    [1],
)
EDGE_CASE_RESPONSES = [
    make_response(1, "a", "2024-03-31", EDGE_CASE_TEAMS),
    make_response(2, "a", "2024-02-29", EDGE_CASE_TEAMS),
    make_response(3, "a", "2024-02-30", EDGE_CASE_TEAMS),
    make_response(4, "a", "2024-03-31", EDGE_CASE_TEAMS, status=500),
    make_response(5, "b", "2024-03-31", EDGE_CASE_TEAMS),
    make_response(6, "b", "2024-03-31", EDGE_CASE_TEAMS + "}"),
    *[
        make_response(7 + n, "c", "2024-03-15", text)
        for n, text in enumerate(
            [None, "", "null", "[]", '{"standings":{}}', '{"standings":"[1]"}', body()]
        )
    ],
]


@parametrize_jobs(JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@parametrize_jobs(JOBS)
def test_job_matches_sql_on_edge_case_responses(spark, inbox, job, statement):
    inbox.add(WEB_REPLIES, EDGE_CASE_RESPONSES)
    assert_matches_sql(job(spark, inbox.path), statement, inbox.path)


@pytest.mark.parametrize(
    ("scale", "expected"), [(0, ["0", "1"]), (3, ["0.499", "0.5"])]
)
def test_percentage_is_rounded_to_configured_scale(spark, inbox, scale, expected):
    inbox.add(
        WEB_REPLIES,
        [
            make_response(
                1, "a", "2024-03-31", body({"pointPctg": 0.499}, {"pointPctg": "0.5"})
            )
        ],
    )
    flattened_df = tables.standings_flatten(spark, inbox.path, percentage_scale=scale)
    assert [row.pts_pct for row in flattened_df.collect()] == list(
        map(Decimal, expected)
    )


def test_rows_are_grouped_by_response_in_standings_order(spark, sample_dir):
    def sort_key(row):
        return (
            row.conference is None,
            row.conference,
            row.pts is None,
            -(row.pts or 0),
            row.gp is None,
            row.gp,
        )

    rows = tables.standings_flatten(spark, sample_dir).collect()
    groups = [list(group) for _, group in groupby(rows, lambda row: row.reply_id)]
    assert len(groups) == len({row.reply_id for row in rows})
    assert all(group == sorted(group, key=sort_key) for group in groups)


def test_date_argument_is_safe_from_sql_injection(spark, sample_dir):
    tables.create_standings_function(spark, WEB_REPLIES.path(sample_dir))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        call_table_function(spark, "standings", "2024-03-31') OR ('a' = 'a").collect()


def test_table_function_reads_responses_added_after_creation(spark, inbox):
    inbox.add(WEB_REPLIES, [make_response(1, "a", "2024-03-31", body(team("OLD")))])
    tables.create_standings_function(spark, WEB_REPLIES.path(inbox.path))
    inbox.add(WEB_REPLIES, [make_response(2, "a", "2024-03-31", body(team("NEW")))])
    assert collect_rows(
        call_table_function(spark, "standings", date(2024, 3, 31)).select("team_abbv")
    ) == [("NEW",)]


def test_missing_dates_are_fetched_until_successfully_stored(
    spark, inbox, tmp_path, store
):
    inbox.add(WEB_REPLIES, EDGE_CASE_RESPONSES[:1])
    days = [date(2024, 4, day) for day in (1, 2, 3)]
    call_log = tmp_path / "calls"
    pages = {f"https://a/v1/standings/{day}": body(team(f"T{day.day}")) for day in days}
    partial_client = make_fake_web_client(dict(list(pages.items())[:1]), call_log)
    full_client = make_fake_web_client(pages, call_log)
    for client, outcome in ((partial_client, "failed"), (full_client, "ok")):
        history_df = history.standings_backfill(
            spark,
            inbox.path,
            first_day=days[0],
            last_day=days[1],
            web=client,
            store=store,
        )
        assert_same_rows(
            history_df.select("as_of", "outcome"), [(days[0], "ok"), (days[1], outcome)]
        )
    on_demand_df = history.StandingsHistory(
        history_df, full_client, f"{store}/standings_history"
    ).dashboard(days[2])
    assert sorted(url[-1] for url in call_log.read_text().split()) == [
        "1",
        "2",
        "2",
        "3",
    ]
    assert {row.team_abbv for row in on_demand_df.collect()} == {"T3"}
    assert_same_rows(
        tables.standings_dashboard_feed(
            spark, inbox.path, day=days[2], web=full_client
        ),
        on_demand_df,
    )


def test_json_is_not_reparsed_after_explode(spark, inbox):
    inbox.add(WEB_REPLIES, EDGE_CASE_RESPONSES)
    parsed_df = with_outcomes(WEB_REPLIES.read(spark, inbox.path))
    per_team_plan, _, per_response_plan = get_final_plan(
        explode_team_rows(parsed_df)
    ).partition("Generate posexplode")
    assert "from_json" in per_response_plan
    assert "json" not in per_team_plan.lower()


def test_history_handles_null_sites_duplicate_responses_and_schema_mismatches(
    spark, inbox
):
    # The malformed responses are synthetic test data.
    day = date(2024, 3, 31)
    valid_team = team("A", teamName={"default": "Ants"}, wins=1)
    bodies_by_site = {
        "fit": body(valid_team, None, valid_team, team(5, teamName=None, wins="2")),
        "unfit": body(
            "text", [valid_team], team("B", teamName="flat", wins=3), valid_team
        ),
        "empty": body(),
        "silent": None,
    }
    responses = [
        make_response(1, site, day, text) for site, text in bodies_by_site.items()
    ]
    inbox.add(
        WEB_REPLIES,
        [
            *responses,
            *responses,
            responses[0] | {"site": None},
            responses[0] | {"url": None},
        ],
    )
    history_df = history.standings_backfill(
        spark, inbox.path, first_day=day, last_day=day
    )
    valid_row = ("Ants", "A", 1)
    null_row = (None, None, None)
    assert_same_rows(
        history_df.select("site", "entry_no", "outcome", "team", "team_abbv", "w"),
        [
            *[
                ("fit", n, "ok", *row)
                for n, row in enumerate(
                    [valid_row, null_row, valid_row, (None, None, 2)]
                )
            ],
            *[
                ("unfit", n, "ok", *row)
                for n, row in enumerate([null_row, null_row, (None, "B", 3), valid_row])
            ],
            ("empty", -1, "empty", *null_row),
            ("silent", -1, "invalid_json", *null_row),
            (None, -1, "failed", *null_row),
        ],
    )


@pytest.mark.parametrize("sites", [(), ("a",)])
def test_responses_for_other_dates_and_urls_are_not_shuffled(
    spark, inbox, store, sites
):
    # The synthetic padding is random so that shuffle compression cannot hide it.
    days = [date(2024, 3, 10), date(2024, 3, 11)]
    padding = random.Random(1).randbytes(100_000).hex()
    out_of_range = [
        make_response(0, "a", day, padding) for day in ("2024-03-09", "2024-03-12")
    ]
    other_page = out_of_range[0] | {"url": "https://a/clients/versions"}
    inbox.add(
        WEB_REPLIES,
        [
            *out_of_range,
            other_page,
            *[make_response(day.day, "a", day, body(team("A"))) for day in days],
        ],
    )
    backfill = partial(
        history.standings_backfill, spark, inbox.path, sites=sites, store=store
    )
    for day in days:
        assert (
            measure_shuffle_bytes(spark, partial(backfill, first_day=day, last_day=day))
            < len(padding) / 2
        )
    history_df = backfill(first_day=days[0], last_day=days[0])
    assert_same_rows(
        history_df.select("as_of", "outcome"), [(day, "ok") for day in days]
    )


@pytest.mark.parametrize(("first", "last"), [(10, 12), (12, 10)])
def test_backfill_range_is_inclusive_in_either_order(spark, inbox, first, last):
    inbox.add(
        WEB_REPLIES,
        [
            make_response(n, "a", date(2024, 3, n), body(team("A")))
            for n in (9, 10, 12, 13)
        ],
    )
    history_df = history.standings_backfill(
        spark, inbox.path, first_day=date(2024, 3, first), last_day=date(2024, 3, last)
    )
    assert_same_rows(
        history_df.selectExpr("day(as_of)", "outcome"),
        [(10, "ok"), (11, "failed"), (12, "ok")],
    )


def test_refresh_fetches_each_site_overwrites_table_and_reports_failed_sites(
    spark, inbox, store
):
    response_body = body(team("NEW"))

    def fake_get(url, timeout):
        status = 200 if url == "https://a/v1/standings/2024-04-01" else 503
        return SimpleNamespace(status_code=status, headers={}, text=response_body)

    inbox.add(WEB_REPLIES, EDGE_CASE_RESPONSES)
    recorded_df = tables.standings_table_refresh(spark, inbox.path, store=store)
    client = LiveWeb(lambda: nullcontext(SimpleNamespace(get=fake_get)), connections=2)
    live_df = tables.standings_table_refresh(
        spark, inbox.path, day=date(2024, 4, 1), web=client, store=store
    )
    assert (recorded_df.count(), live_df.schema) == (5, recorded_df.schema)
    assert collect_rows(live_df.select("site", "team_abbv")) == [("a", "NEW")]
    assert_same_rows(open_table(spark, f"{store}/silent_sites"), [("b",), ("c",)])


def test_current_standings_do_not_depend_on_arrival_order(
    spark, sample_dir, inbox, store
):
    responses = sorted(
        read_input_rows(sample_dir, WEB_REPLIES), key=lambda row: row["url"][-10:]
    )
    for batch in (responses[2::3], responses[::3], responses[1::3], responses[:30]):
        inbox.add(WEB_REPLIES, batch)
        standings = tables.current_standings(
            WEB_REPLIES.stream(spark, inbox.path), store
        )
        standings.refresh()
    assert_matches_sql(
        standings.read().select(*tables.CURRENT_COLUMNS),
        sql.CURRENT_STANDINGS,
        sample_dir,
    )
