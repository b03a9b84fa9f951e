from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headrace import llm
from headrace.cli import find_jobs
from headrace.llm import records
from headrace.llm.components import connected_components
from headrace.llm.frames import map_groups, slices
from headrace.llm.jaccard import (
    POSTING_DTYPE,
    _postings_to_columns,
    _mark_shared_postings,
)
from headrace.llm.records import new_records, reduce_records
from headrace.llm.sampling import labelled_sample
from headrace.llm.words import tokenize_normalized, tokenize_whitespace
from tests import support
from tests.llm.corpus import LARGE_DATA_CONF, find_connected_components
from tests.support import assert_same_rows, create_df


@settings(deadline=None, max_examples=60)
@given(st.lists(st.none() | st.text("ab\0é字 \t\n\v\x1c\xa0", max_size=40), max_size=8))
def test_whitespace_tokens_and_hashes_match_regex_split(texts):
    tokens = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    flat = sum(expected, [])
    hashes = tokens.hashes().tolist()
    assert (
        tokens.counts.tolist(),
        tokens.texts.strings(tokens.starts, tokens.ends),
    ) == (list(map(len, expected)), flat)
    assert len(set(hashes)) == len(set(flat)) == len(set(zip(flat, hashes)))


def test_normalization_lowercases_and_strips_punctuation_in_any_script():
    tokens = tokenize_normalized(pa.array(["«Été»—No.5, ДА! हिन्दी😀"]))
    assert tokens.texts.strings(tokens.starts, tokens.ends) == [
        "été",
        "no",
        "5",
        "да",
        "हिन्दी",
    ]


def test_slices_split_on_row_boundaries_and_cover_all_rows():
    column = pa.array(["x" * 100, None, "x" * 5000, "", "x" * 100])
    assert list(slices(column, 1000)) == [slice(0, 3), slice(3, 5)]


def test_groups_are_not_split_across_arrow_batches(spark):
    df = spark.range(500).selectExpr("id % 7 AS key", "'x' AS text")

    def count_rows(batch, bounds):
        return {"key": batch["key"].take(bounds[:-1]), "rows": np.diff(bounds)}

    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert_same_rows(
            map_groups(df, ["key"], "text", count_rows, "key long, rows long"),
            df.groupBy("key").count(),
        )


def test_hot_key_spanning_many_slices_is_reduced_in_chunks(spark, monkeypatch):
    def emit_postings(batch):
        doc_ids = batch["doc"].to_numpy()
        return new_records(
            POSTING_DTYPE, key=np.where(doc_ids % 3, doc_ids, 0), doc=doc_ids
        )

    def reduce_postings(postings):
        if np.count_nonzero(postings["key"] == 0) > 11:
            raise MemoryError("More than a portion and a marker of the hot key.")
        return _mark_shared_postings(postings)

    docs = spark.range(300).selectExpr("id AS doc", "'x' AS text")
    monkeypatch.setattr(records, "PORTION_RECORDS", 10)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = reduce_records(
            docs,
            emit_postings,
            reduce_postings,
            _postings_to_columns,
            POSTING_DTYPE,
            300,
            "key long, node long",
        )
        assert_same_rows(actual, [(0, doc_id) for doc_id in range(0, 300, 3)])


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_connected_components_on_shuffled_chain_and_star_graphs(spark, options):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 400)],
        (500, 500),
    ]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with support.settings(spark, options):
        actual = connected_components(edges_df)
    assert_same_rows(
        actual, [(node, root) for node, (_, root) in expected.items() if node != root]
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id", "repeat(string(id % 4000), 20) AS text", "int(id % 10 = 0) AS label"
    )
    kwargs = {
        "id_col": "id",
        "text_col": "text",
        "label_col": "label",
        "max_rows": 200,
        "max_bytes": 12_000,
    }
    first, second = (
        labelled_sample(docs.repartition(n_partitions), None, **kwargs)
        for n_partitions in (1, 3)
    )
    texts = first.texts.to_pylist()
    assert texts == second.texts.to_pylist() and len(set(texts)) == len(texts) <= 200
    assert sum(map(len, texts)) <= 12_000 and 0.4 < first.labels.mean() < 0.6
    assert round(first.weights.sum()) == 4000


def test_cli_discovers_one_job_per_operator():
    assert len(find_jobs(llm)) == 10
