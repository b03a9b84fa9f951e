from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from headrace.functions import numbers, text, times
from headrace.sources.json_text import with_json
from tests.support import create_df, collect_rows

# This local time falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5, 900001)


def assert_function_results(spark, function, cases, data_type="string"):
    df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(collect_rows(df.select("value", function(F.col("value"))))) == cases


def test_integer_parsing(spark):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "1e3", ".5", "1,000", "٣", "9" * 19, None]
    )
    assert_function_results(
        spark,
        numbers.to_whole,
        {"0.5": 1, "-0.5": -1, "+007.49": 7, "711.56": 712} | invalid_cases,
    )


def test_to_decimal_returns_null_on_overflow(spark):
    assert_function_results(
        spark,
        lambda v: numbers.to_decimal(v, 4, 2),
        {"99.994": Decimal("99.99"), "99.995": None},
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([149, 151], 2),
        ([149, 150, None], 1),
        ([2**63 - 1] * 3, 2**63 // 100),
        ([], None),
    ],
)
def test_rounded_mean_is_exact(spark, values, mean):
    df = create_df(spark, [(value,) for value in values], "value bigint")
    assert collect_rows(df.agg(numbers.rounded_mean(F.col("value"), 100))) == [(mean,)]


def test_regex_matching_and_splitting(spark):
    assert_function_results(
        spark,
        lambda v: text.is_full_match(v, "a.|b"),
        {"a\r": True, "b\n": False, "axb": False, None: None},
    )
    assert_function_results(
        spark, lambda v: text.nth_match(v, r"\$(\d)", 2), {"$1 $2 $3": "$2", "$1": None}
    )
    assert_function_results(
        spark, lambda v: text.split_on(v, "."), {"a..b.": ["a", "", "b", ""]}
    )


def test_path_functions(spark):
    assert_function_results(
        spark, text.base_name, {"a/b c.PDF": "b c.PDF", "a": "a", "a/": ""}
    )
    assert_function_results(
        spark, lambda v: text.join_path(v, F.lit("x")), {"/": "/x", "/a": "/a/x"}
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    epoch_seconds = Decimal("1710037805.900001")
    assert_function_results(
        spark,
        lambda v: times.from_epoch(times.parse_epoch(v)),
        {str(epoch_seconds): DST_GAP_TIMESTAMP, "1.": None, "-1": None},
    )
    for function, expected in [
        (times.to_epoch, epoch_seconds),
        (times.epoch_millis, 1710037805900),
        (times.minute_start, datetime(2024, 3, 10, 2, 30)),
        (times.format_http_date, "Sun, 10 Mar 2024 02:30:05 GMT"),
        (lambda v: times.add_hours(v, -8), DST_GAP_TIMESTAMP - timedelta(hours=8)),
        (
            lambda v: times.seconds_between(
                v, times.resolve_now(DST_GAP_TIMESTAMP + timedelta(seconds=0.2))
            ),
            1,
        ),
    ]:
        assert_function_results(
            spark, function, {DST_GAP_TIMESTAMP: expected, None: None}, "timestamp_ntz"
        )


def test_resolve_now_returns_utc(spark):
    tz_aware_time = datetime(2024, 1, 1, 5, tzinfo=timezone(timedelta(hours=2)))
    explicit_now, default_now = (
        spark.range(1)
        .select(times.resolve_now(tz_aware_time), times.resolve_now())
        .first()
    )
    assert explicit_now == datetime(2024, 1, 1, 3)
    assert abs(
        default_now.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=1)


def test_http_date_parsing(spark):
    invalid_inputs = [
        "Fri, 30 Feb 2024 10:11:12 GMT",
        "Tue, 5 Mar 2024 10:11:60 GMT",
        "Tue, 5 Mar 2024 10:11:12 CET",
        "",
        None,
    ]
    valid_cases = {
        "Mon, 10 Mar 2024 02:30:05 GMT": DST_GAP_TIMESTAMP.replace(microsecond=0)
    }
    assert_function_results(
        spark, times.parse_http_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_date_requires_valid_date_and_full_format_match(spark):
    invalid_cases = dict.fromkeys(
        [
            "March 5, 2024",
            "Mar 005, 2024",
            "2024-3-5",
            "2023-02-29",
            "0000-01-01",
            "2024-03-05 ",
        ]
    )
    valid_cases = dict.fromkeys(
        ["mar 5, 2024", "MAR 05, 2024", "2024-03-05"], date(2024, 3, 5)
    )
    assert_function_results(
        spark,
        lambda v: times.parse_date(v, "MMM d, yyyy", "yyyy-MM-dd"),
        valid_cases | invalid_cases,
    )
    with pytest.raises(ValueError, match="unknown fields"):
        times.date_pattern("yy-MM-dd")


def test_json_parsing_enforces_schema_types(spark):
    # The invalid values and malformed documents are synthetic test data.
    cases = {
        '{"s":"é","i":-3,"d":1e2,"n":{"x":"2.5"}}': ("é", -3, 100.0, (3,)),
        '{"s":5,"i":"4","d":"0.5","n":"flat"}': (None, 4, 0.5, None),
        '{"S":"a","i":1.0,"d":"NaN","n":{}}': (None, None, None, (None,)),
        '{"s":["a"],"i":true,"d":1e999}': (None, None, None, None),
        '{"s":"","i":2147483648,"d":false}': ("", None, None, None),
    } | dict.fromkeys(["[{}]", "{} {}", "{'s':'a'}", '{"s":"a"', "null", "", None])
    df = create_df(spark, [(case,) for case in cases], "text string")
    parsed_df = with_json(
        df,
        "value",
        F.col("text"),
        "s string, i int, d double, n struct<x:decimal(9,0)>",
    )
    assert dict(collect_rows(parsed_df)) == cases
