from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from headrace.llm import jobs, sql
from headrace.llm.jaccard import jaccard_join
from tests.llm.corpus import (
    LARGE_DATA_CONF,
    find_connected_components,
    documents,
    apply_random_edits,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, settings


def brute_force(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        shingles[doc_id] = {
            tuple(tokens[n : n + shingle_size])
            for n in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return [
        (node, len(shingles[node]), degree, root, node == root)
        for node, (degree, root) in find_connected_components(shingles, edges).items()
    ]


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.near_duplicate_classes(spark, data_dir),
        sql.NEAR_DUPLICATE_CLASSES,
        data_dir,
    )


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 55)])
def test_finds_each_pair_once_with_dense_tiles_and_edge_cases(spark, size, percent):
    rng = random.Random(size)
    template = words(rng, 90)
    prefix = words(rng, 12)
    long_doc = words(rng, 30_000)
    window_source = words(rng, 120)
    token_lists = [
        apply_random_edits(rng, template[: rng.randint(60, 90)], rng.randint(0, 3))
        for _ in range(120)
    ] + [template] * 30
    token_lists += [prefix + words(rng, rng.randint(0, 30)) for _ in range(60)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    token_lists += [
        apply_random_edits(rng, template, rng.randint(1, 3)) for _ in range(200)
    ]
    token_lists += [window_source[start : start + 60] for start in range(0, 60, 4)]
    texts = [" ".join(tokens) for tokens in token_lists] + [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a " * 50,
    ]
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    duplicates = [
        (doc_id, text)
        for doc_id, text in list(texts.items())[::9]
        for text in (text, "")
    ]
    rows = [*texts.items(), *duplicates, (None, "One two")]
    actual = jaccard_join(
        documents(spark, rows),
        shingle_words=size,
        threshold=percent / 100,
        block_sets=16,
    )
    assert_same_rows(
        actual, [*brute_force(texts, size, percent), (None, 1, 0, None, True)]
    )


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    text = " ".join(words(random.Random(1), 100))
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", f"concat('{text} ', id) AS text"
    )
    assert_same_rows(
        jaccard_join(docs).groupBy("n_links", "component_id").count(),
        [(39_999, 0, 40_000)],
    )


def test_salting_hot_shingle_preserves_all_pairs(spark):
    rng = random.Random(3)
    template = words(rng, 100)
    texts = {
        n: " ".join(words(rng, 100) if n % 3 else apply_random_edits(rng, template, 2))
        for n in range(450)
    }
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            jaccard_join(documents(spark, texts.items())), brute_force(texts, 5, 80)
        )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
