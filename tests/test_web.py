from __future__ import annotations

import html
from contextlib import nullcontext
from datetime import datetime
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from headrace.operators.skew import HOT_KEY_SETTING
from headrace.plans.inputs import WEB_REPLIES
from headrace.plans.web import pages, sql
from headrace.sources.html_tables import parse_tables
from headrace.sources.tables import open_table
from headrace.sources.web import LiveWeb, fetch_missing
from tests.brute_force import HtmlTableParser
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_input_rows,
    make_fake_web_client,
    settings,
)


def parse_table_cells(page):
    return [cells for *_, cells in parse_tables(page)]


def load_sample_pages(data_dir):
    responses = sorted(
        read_input_rows(data_dir, WEB_REPLIES),
        key=lambda row: (row["fetched_at"], row["reply_id"]),
    )
    return [
        row
        for row in responses
        if row["http_status"] == 200
        and (row["content_type"] or "").startswith("text/html")
    ]


def iter_body_rows(page, table_index, num_columns):
    for _, _, row_no, cells in parse_tables(page["reply_body"], table_index):
        if row_no:
            yield row_no, *[
                text or None for text in (cells + [None] * num_columns)[:num_columns]
            ]


# The malformed HTML is synthetic test data.
@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (None, []),
        ("<p>1 < 2 <td>no table</td>", []),
        ("<TABLE><TD>a<td>b<TR><th>c</table><td>d", [["a", "b"], ["c"]]),
        (
            "<table><caption>x</caption>stray<tr><td>a</td>stray<td></tr><tr></tr>",
            [["a", ""], []],
        ),
        ("<table><td> a&nbsp;\n<b>b</b><br>c &amp;lt; &#48;07 ", [["a b c &lt; 007"]]),
        (
            '<table><td><a title="a > b colspan=3" href=x\'y>link</a><td title="colspan=2">z',
            [["link", "z"]],
        ),
        (
            "<script>'<table><td>x'</script><!-- <table><td>y --><table><td>a<!-- <td> --><style>b</style>",
            [["a"]],
        ),
        (
            "<table><td rowspan=2 colspan='2'>a<td>b<tr><td>c<tr><td>d",
            [["a", "a", "b"], ["a", "a", "c"], ["d"]],
        ),
        (
            "<table><td>a<td>b<td rowspan=9>c<tr><td colspan=0>d",
            [["a", "b", "c"], ["d", None, "c"]],
        ),
        (
            "<table><thead><td rowspan=0>a<tr><td>b<tbody><td>c",
            [["a"], ["a", "b"], ["c"]],
        ),
        ("<table><td>a <table><td>b</table> c<td>d</table>", [["a b c", "d"], ["b"]]),
        ("<table><td>cut off <a href='", [["cut off"]]),
    ],
)
def test_html_parsing_matches_browser_behavior(page, expected):
    assert parse_table_cells(page) == expected


@pytest.mark.parametrize(
    ("page", "body_row_numbers"),
    [
        ("<table><tr><th>a<tr><th>b<tr><th>c<td>d<tr><th>e", [None, None, 1, 2]),
        ("<table><thead><tr><td>a<tbody><tr><th>b", [None, 1]),
    ],
)
def test_header_rows(page, body_row_numbers):
    assert [row[2] for row in parse_tables(page)] == body_row_numbers


@examples(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("ab<>&\"'/é;#0", max_size=8), max_size=4), max_size=4),
    st.booleans(),
)
def test_cells_round_trip_through_html(rows, end_tags):
    cell_fmt, row_fmt = (
        ("<td>{}</td>", "<tr>{}</tr>") if end_tags else ("<TD>{}", "<TR>{}")
    )
    body = "".join(
        row_fmt.format("".join(cell_fmt.format(html.escape(text)) for text in row))
        for row in rows
    )
    assert parse_table_cells(f"<table>{body}</table>") == rows


def test_fetch_matches_sql(spark, data_dir):
    assert_matches_sql(pages.http_fetch(spark, data_dir), sql.FETCHED_URLS, data_dir)


def test_live_fetch_retries_only_failed_requests(spark, tmp_path, store):
    call_log = tmp_path / "calls"

    def fake_get(url, timeout):
        with call_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        if "down" in url:
            raise ConnectionError
        return SimpleNamespace(status_code=int(url[-3:]), headers={}, text="body")

    client = LiveWeb(lambda: nullcontext(SimpleNamespace(get=fake_get)), connections=2)
    urls = ["https://a.example/200", "https://a.example/404", "https://down.example/"]
    for batch in (urls[:2] * 2, urls, urls):
        responses_df = fetch_missing(
            create_df(spark, [(url,) for url in batch], "url string"),
            client,
            store,
            max_attempts=2,
        )
    assert_same_rows(
        responses_df.select("site", "reply_body", "error"),
        [
            ("a.example", "body", None),
            ("a.example", "body", "http_404"),
            ("down.example", None, "no_answer"),
        ],
    )
    assert sorted(call_log.read_text().split()) == sorted(urls + urls[1:])


def test_sample_page_cells_match_reference_parser(spark, data_dir):
    expected = [
        (page["reply_id"], *position, position[1] == 1, text)
        for page in load_sample_pages(data_dir)
        for position, text in HtmlTableParser(page["reply_body"] or "").cells.items()
    ]
    assert_same_rows(pages.html_table_cells(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "index", "width"),
    [(pages.version_table_scrape, 0, 7), (pages.supported_systems, 1, 2)],
)
def test_scrape_reads_latest_page_per_url(spark, data_dir, job, index, width):
    latest_pages = {page["url"]: page for page in load_sample_pages(data_dir)}
    expected = [
        (url, *row)
        for url, page in latest_pages.items()
        for row in iter_body_rows(page, index, width)
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_scrape_registers_view_and_reports_errors(spark, inbox, store):
    responses = [
        ("good", 200, "text/html", "<table><td>a"),
        ("bare", 200, "text/html", "<p>"),
        ("gone", 404, "text/html", "<table><td>a"),
        ("plain", 200, "text/plain", "<table><td>a"),
    ]
    columns = [
        "reply_id",
        "fetched_at",
        "url",
        "http_status",
        "content_type",
        "reply_body",
    ]
    inbox.add(
        WEB_REPLIES,
        [
            dict(zip(columns, (n, datetime(2024, 1, 1), *row)))
            for n, row in enumerate(responses)
        ],
    )
    pages.version_table_scrape(spark, inbox.path, store=store)
    assert_same_rows(
        spark.sql(f"SELECT url, type, client FROM {pages.VERSION_VIEW}"),
        [("good", "a", None)],
    )
    errors_df = open_table(spark, f"{store}/scrape_problems")
    assert_same_rows(
        errors_df, [("bare", "no_table"), ("gone", "no_page"), ("plain", "no_page")]
    )


def test_scrape_fetches_pages_and_failed_refresh_keeps_existing_rows(
    spark, inbox, tmp_path, store
):
    inbox.add(WEB_REPLIES, [])
    urls = [f"https://{name}.example/" for name in "abc"]
    first_client = make_fake_web_client(
        {urls[0]: "<table><td>1<tr><td>2", urls[1]: "<table><td>3"}, tmp_path / "calls"
    )
    second_client = make_fake_web_client(
        {urls[0]: "<table><td>4", urls[2]: "<p>"}, tmp_path / "calls"
    )
    assert_same_rows(
        pages.version_table_scrape(
            spark, inbox.path, urls=urls, web=first_client
        ).select("type"),
        "123",
    )
    for client in (first_client, second_client):
        versions_df = pages.refresh_versions(
            spark, inbox.path, urls=urls, web=client, store=store
        )
    expected = [
        (urls[0], 1, "ok", "4"),
        (urls[1], 1, "failed", "3"),
        (urls[2], 0, "no_rows", None),
    ]
    assert_same_rows(versions_df.select("url", "row_no", "outcome", "type"), expected)
    assert sorted((tmp_path / "calls").read_text().split()) == sorted(urls * 3)


def test_colspan_and_rowspan_are_capped_at_browser_limits():
    assert [len(cells) for cells in parse_table_cells("<table><td colspan=5000>a")] == [
        1000
    ]
    assert (
        parse_table_cells("<table><td rowspan=70000>a" + "<tr>" * 66_000).count(["a"])
        == 65_534
    )


@pytest.mark.parametrize("task_rows", ["1", "100000"])
def test_version_changes_match_sequential_replay(spark, data_dir, task_rows):
    last_versions, expected = {}, []
    for page in load_sample_pages(data_dir):
        versions = {
            client: version
            for _, _, client, version in reversed(list(iter_body_rows(page, 0, 3)))
            if client
        }
        for client, version in versions.items():
            previous_version = last_versions.get((page["url"], client), version)
            if previous_version != version:
                expected.append(
                    (
                        page["reply_id"],
                        client,
                        page["url"],
                        page["fetched_at"],
                        previous_version,
                        version,
                    )
                )
            last_versions[page["url"], client] = version
    assert expected
    with settings(
        spark,
        {
            HOT_KEY_SETTING: task_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert_same_rows(pages.client_version_changes(spark, data_dir), expected)
