"""Tests for JSON validation and value preservation. All documents are synthetic, most intentionally malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from headrace.functions.json_values import (
    as_json,
    extract_element_fields,
    elements,
    json_object,
    parse_tagged_json,
    extract_nested_fields,
)
from headrace.plans.ads import health, landing
from headrace.plans.inputs import AD_LANDING, AD_TOPIC, REMOTE_REPLIES, WEB_REPLIES
from headrace.plans.remote import rowsets
from headrace.plans.standings import tables as standings
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_rows,
    settings,
)

NOON = datetime(2024, 3, 31, 12)


def make_json_variants(members):
    """Return three valid variants of a JSON object (the last with a huge string) and five with trailing garbage."""
    valid = [
        f"{{{members}}}",
        f'{{"x":1,{members},"x":2}}',
        f'{{"x":"{"y" * 21_000_000}",{members}}}',
    ]
    return valid + [
        valid[0] + suffix
        for suffix in ("}] junk", ',"x":2', ",{}", f'],"v":[{{}},{valid[0]}', " x")
    ]


def try_parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [
            json.loads(
                text, parse_constant=reject_constant, parse_float=str, parse_int=str
            )
        ]
    except ValueError:
        return None


def test_validity_and_content_match_stdlib_parser_on_fuzzed_json(spark):
    rng = random.Random(1)
    texts = {"null", '"a"', '"a', "1.50", "", " ", "NaN", "{1:2}", "[01]", "{'a':1}"}
    for _ in range(4000):
        text = list(
            r'{"a":[1,-2.50e3,{"b":"x\"y\\","c":null}],"d":"[1]/é","e":true,"a2":0}'
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text[pos : pos + rng.randint(0, 1)] = rng.choices(
                '{}[]",:\\/ 0.e-x\n', k=rng.randint(0, 2)
            )
        texts.add("".join(text))
    df = create_df(spark, [(text,) for text in texts], "text string")
    parsed_df = df.selectExpr(
        "text",
        f"explode(array({parse_tagged_json('text')})) AS v",
        f"{json_object('text', 'ad')} AS o",
    )
    results_df = parsed_df.selectExpr(
        "text", f"if(v IS NULL, v, {as_json('v')})", "o IS NOT NULL"
    )
    for text, serialized, is_object in collect_rows(results_df):
        assert (serialized and try_parse_json(serialized)) == try_parse_json(text), text
        assert is_object == isinstance((try_parse_json(text) or [None])[0], dict), text


@pytest.mark.parametrize("partial_results", ["true", "false"])
def test_whole_array_parsing_matches_per_element_parsing(spark, partial_results):
    rng = random.Random(1)
    schema = StructType.fromDDL("a string, b struct<a: string>")
    scalars = [
        "null",
        "true",
        "1.50",
        '"5"',
        '""',
        '"é"',
        r'"\ud800"',
        r'"{\"a\":1}"',
        '"[{}]"',
    ]

    def generate_json(depth):
        kind = rng.choice("{{{{[s") if depth else "s"
        if kind == "s":
            return rng.choice(scalars)
        values = [generate_json(depth - 1) for _ in range(rng.randint(0, 3))]
        if kind == "[":
            return f"[{','.join(values)}]"
        return (
            "{"
            + ",".join(
                f'"{rng.choice(["a", "b", "A", "_error"])}":{member}'
                for member in values
            )
            + "}"
        )

    arrays = [
        f"[{','.join(generate_json(3) for _ in range(rng.randint(0, 3)))}]"
        for _ in range(2000)
    ]
    df = create_df(
        spark, [(text,) for text in [None, "{}", *scalars, *arrays]], "text string"
    )
    tagged_df = df.selectExpr(
        "text", f"explode(array({parse_tagged_json('text')})) AS v"
    )
    per_element_expr = (
        f"transform({elements('v')}, item -> {extract_nested_fields('item', schema)})"
    )
    with settings(spark, {"spark.sql.json.enablePartialResults": partial_results}):
        for text, actual, expected in collect_rows(
            tagged_df.selectExpr(
                "text", extract_element_fields("v", schema), per_element_expr
            )
        ):
            assert actual == expected, text


def test_topic_and_metadata_parsing_accept_only_valid_objects(spark, inbox):
    texts = make_json_variants('"ad_id":1,"CreateTime":100')
    record = {"partition_id": 0, "create_time": NOON}
    inbox.add(
        AD_TOPIC,
        [
            record | {"record_offset": n, "payload": text.encode()}
            for n, text in enumerate(texts)
        ],
    )
    landing_df = landing.topic_landing(spark, inbox.path).select(
        "record_offset", "outcome", "ad_id"
    )
    assert_same_rows(
        landing_df,
        [(n, "landed", 1) if n < 3 else (n, "malformed", None) for n in range(8)],
    )

    inbox.add(
        AD_LANDING,
        [
            {"record_metadata": text, "event_epoch": str(2**n)}
            for n, text in enumerate(texts)
        ],
    )
    latency_df = health.ingest_latency(spark, inbox.path, unit_ms=1)
    assert collect_rows(latency_df) == [(8, round((900 + 1900 + 3900) / 3))]
    assert "Python" not in get_final_plan(latency_df)


def test_standings_accept_only_valid_json_responses(spark, inbox):
    request = {
        "site": "a",
        "url": "https://a/v1/standings/2024-03-31",
        "fetched_at": NOON,
        "http_status": 200,
    }
    texts = make_json_variants('"standings":[{"wins":1,"wins":2.49999999999999999999}]')
    inbox.add(
        WEB_REPLIES,
        [request | {"reply_id": n, "reply_body": text} for n, text in enumerate(texts)],
    )
    assert_same_rows(
        standings.standings_flatten(spark, inbox.path).select("reply_id", "w"),
        [(0, 2), (1, 2), (2, 2)],
    )
    audit_df = standings.standings_reply_audit(spark, inbox.path).select(
        "reply_id", "outcome"
    )
    assert_same_rows(
        audit_df, [(n, "ok" if n < 3 else "invalid_json") for n in range(8)]
    )


def test_rowsets_preserve_original_cell_text(spark, inbox):
    cells = ["711.50", "12.0", "1e3", "-0", '{"b":1.0,"a":["/",true]}', "1" * 1200]
    texts = make_json_variants(f'"numRows":1,"data":[[{",".join(cells)},"/5"]]')
    responses = [
        {"statement_id": n, "http_status": 200, "reply_body": text}
        for n, text in enumerate(texts)
    ]
    inbox.add(REMOTE_REPLIES, responses)
    expected = [
        (n, 0, pos, cell) for n in range(3) for pos, cell in enumerate([*cells, "/5"])
    ]
    assert_same_rows(rowsets.remote_rowset_cells(spark, inbox.path), expected)
    customers_df = rowsets.remote_customers_import(spark, inbox.path).select(
        "c_custkey", "c_name", "c_address"
    )
    assert_same_rows(customers_df, [(712, "12.0", "1e3")] * 3)
