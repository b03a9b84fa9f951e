"""Tests that extra columns pass through unchanged, regardless of name or type."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from headrace.llm.decontamination import find_leaks
from headrace.llm.main_text import extract_main_text
from headrace.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import DOC_SCHEMA, generate_prose
from tests.support import assert_same_rows, create_df

EXTRA_COLUMNS = {
    "meta.url": "'https://pages.example'",
    "back`tick": "1",
    "two words": "map('key', array(1, NULL))",
    "ROW": "named_struct('text', 'inner', 'doc_id', 7)",
    "_salt": "timestamp'2024-03-10 09:30:00Z'",
    "others": "cast(NULL AS decimal(38, 2))",
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    df = create_df(
        spark,
        [(n, generate_prose(rng, 9), "north") for n in (1, 2, None)],
        f"{DOC_SCHEMA}, lang string",
    )
    return df.select(
        "*", *[F.expr(expr).alias(name) for name, expr in EXTRA_COLUMNS.items()]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_returns_clean_documents_unchanged(spark, docs, tmp_path, name, stage):
    create_df(spark, [(1, "Who is Mio?")], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    actual = stage(spark, docs, str(tmp_path))
    assert actual.dtypes == docs.dtypes
    assert_same_rows(actual, docs)


def test_passage_deduplication_works_without_extra_columns(spark):
    docs = create_df(spark, [(1, "Ka ku."), (2, None)], DOC_SCHEMA)
    assert_same_rows(corpus_pipeline.cut_repeated_passages(spark, docs, ""), docs)


def test_operators_preserve_extra_columns_in_order(spark, docs):
    items = create_df(
        spark,
        [(n, f"Who is Mio {n}?") for n in range(4)],
        "item_id long, question string",
    )
    results = [
        extract_main_text(docs.withColumn("html", F.col("text"))),
        remove_duplicate_substrings(docs.union(docs.where("doc_id = 1"))),
        find_leaks(docs, items, answer_col=None, shard_bytes=100),
    ]
    for result in results:
        assert_same_rows([row[: len(docs.columns)] for row in result.collect()], docs)
