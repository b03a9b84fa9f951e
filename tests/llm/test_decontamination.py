from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from headrace.llm import jobs, wand
from headrace.llm.arrays import (
    RaggedArray,
    find_in_sorted,
    sizes_to_offsets,
    parent_indices,
)
from headrace.llm.decontamination import find_leaks
from tests.llm.corpus import documents, generate_prose, words
from tests.support import assert_same_rows, get_final_plan, create_df, fetch_sql_rows

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.75, 1])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(5)
    items = [rng.zipf(1.3, rng.integers(0, 25)) % 150 for _ in range(400)]
    queries = [
        np.append(rng.zipf(1.3, rng.integers(0, 60)) % 200, items[n][: n % 30])
        for n in range(120)
    ]
    doc_freq = Counter(term for item in items for term in set(item))
    avg_length = np.mean(list(map(len, items)))
    expected = {}
    query_term_sets = list(map(set, queries))
    for item_id, item in enumerate(items):
        length_norm = wand.K1 * (1 - wand.B + wand.B * len(item) / avg_length)
        weights = {
            term: math.log(401 / (doc_freq[term] + 0.5)) * tf / (tf + length_norm)
            for term, tf in Counter(item).items()
        }
        for query, terms in enumerate(query_term_sets if weights else ()):
            score = sum(weights[term] for term in terms & weights.keys()) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                expected[query, item_id] = pytest.approx(score, abs=1e-5)

    index = wand.Bm25Index(
        RaggedArray(np.concatenate(items), sizes_to_offsets(list(map(len, items)))),
        threshold,
    )
    terms = find_in_sorted(index.vocabulary, np.concatenate(queries))
    query, item, score = index.search(
        parent_indices(list(map(len, queries)))[terms >= 0], terms[terms >= 0]
    )
    assert (
        len(score) == len(expected) and dict(zip(zip(query, item), score)) == expected
    )


@pytest.mark.parametrize("shard_bytes", [3000, 10**6])
def test_detects_leaks_at_any_offset_without_false_positives(spark, shard_bytes):
    rng = random.Random(6)
    items = [(n, " ".join(words(rng, 25)), " ".join(words(rng, 10))) for n in range(20)]
    filler, (_, question, answer) = words(rng, 400), items[0]
    contaminated = [
        " ".join([*filler[:offset], question, answer, *filler[offset:]])
        for offset in range(0, 401, 7)
    ]
    contaminated += [
        f"Q: {question.upper()}?\nA: {answer}!",
        f"{generate_prose(rng, 8000)} {question} {answer}",
    ]
    clean = [
        None,
        "",
        "Ka.",
        generate_prose(rng, 200),
        " ".join(sorted(question.split() + answer.split())),
    ]
    rows = (
        [(1, text) for text in contaminated]
        + [(2, text) for text in clean]
        + [(None, question), (3, "Who is Tok?")]
    )

    edge_case_items = [
        items[0],
        (50, None, None),
        (51, "?", ""),
        (None, "who is tok", None),
    ]
    result = find_leaks(
        documents(spark, rows),
        create_df(spark, items + edge_case_items, ITEM_SCHEMA),
        shard_bytes=shard_bytes,
    )
    actual = result.select(
        "doc_id",
        "contaminated",
        "leaks.item_id",
        "leaks.question_overlap",
        "leaks.answer_overlap",
    )
    expected = [(1, True, [0], [1.0], [1.0])] * len(contaminated) + [
        (2, False, [], [], [])
    ] * len(clean)
    assert_same_rows(
        actual,
        [*expected, (None, True, [0], [1.0], [0.0]), (3, True, [None], [1.0], [0.0])],
    )


def test_merges_leaks_across_shards_without_retaining_an_index(spark):
    rng = random.Random(7)
    items = [(n, generate_prose(rng, 3), generate_prose(rng, 1)) for n in range(12)]
    contaminated_text = " ".join(
        f"{question} {answer}" for _, question, answer in items
    )
    docs = documents(
        spark,
        [(1, contaminated_text), (2, contaminated_text), (3, generate_prose(rng, 9))],
    )
    actual = find_leaks(
        docs, create_df(spark, items, ITEM_SCHEMA), shard_bytes=1000
    ).select("doc_id", "leaks.item_id")
    assert_same_rows(actual, [(1, list(range(12))), (2, list(range(12))), (3, [])])
    assert "Python" not in get_final_plan(actual)


def test_handles_empty_items_or_documents(spark):
    items = create_df(spark, [(1, "ka", "ku")], ITEM_SCHEMA)
    docs = documents(spark, [(1, "ka ku")])
    assert_same_rows(
        find_leaks(docs, items.limit(0)).select("contaminated", "result"),
        [(False, "extra")],
    )
    assert find_leaks(docs.limit(0), items).collect() == []


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    expected_sql = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) FROM documents d"
    actual = jobs.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated")
    assert_same_rows(actual, fetch_sql_rows(expected_sql, data_dir))
