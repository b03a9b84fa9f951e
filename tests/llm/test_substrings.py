from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from headrace.llm import jobs, records, sql, substrings
from headrace.llm.arrays import RangeHasher, hash64
from headrace.llm.recompression import find_anchors
from headrace.llm.records import MARKER
from headrace.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import documents, apply_random_edits, words
from tests.support import assert_matches_sql, assert_same_rows, get_final_plan, settings


def brute_force(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        doc_words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(doc_words) - window + 1):
            if (passage := tuple(doc_words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, [
            word for i, word in enumerate(doc_words) if i not in removed
        ], len(doc_words), sorted(removed)


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, data_dir), sql.REPEATED_PASSAGES, data_dir
    )


@pytest.mark.parametrize("window", [1, 8, 20, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 5, 1000])
def test_anchor_depends_only_on_its_window(window, alphabet):
    rng = np.random.default_rng(window)
    hashes = hash64(rng.integers(alphabet, size=300))
    starts = np.arange(len(hashes) - window + 1)
    in_context = (
        np.stack(find_anchors(RangeHasher(hashes), len(hashes), starts, window))
        - starts
    )
    isolated = [
        np.concatenate(
            find_anchors(
                RangeHasher(hashes[n : n + window]), window, starts[:1], window
            )
        )
        for n in starts
    ]
    assert (in_context.T == isolated).all()


@pytest.mark.parametrize("window", [6, 20])
def test_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = words(rng, 200)
    long_doc = words(rng, 30_000)
    word_lists = [
        apply_random_edits(rng, passage, rng.randint(0, 6)) for _ in range(40)
    ] + [long_doc + long_doc[5000:9000]]
    for _ in range(200):
        start = rng.randrange(150)
        excerpt = passage[start : start + window + rng.randint(-2, 2)]
        word_lists.append(words(rng, rng.randint(0, 25)) + excerpt + words(rng, 9))
    word_lists += [words(rng, period) * 30 for period in range(1, 25)] + [
        rng.choices("ab", k=400) for _ in range(10)
    ]
    texts = [" ".join(doc_words) for doc_words in word_lists] + [None, "", " \n"]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    result = remove_duplicate_substrings(
        documents(spark, texts.items()), window=window
    ).collect()
    actual = [
        (
            row.doc_id,
            row.text.split(),
            row.n_words,
            [n for span in row.removed for n in range(*span)],
        )
        for row in result
    ]
    assert sorted(actual) == list(brute_force(texts, window))
    assert [row.n_removed for row in result] == [len(row[-1]) for row in actual]


def test_preserves_whitespace_and_extra_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, None),
        (2, " X\ta  b\nc  Y\n"),
        (3, "A b c"),
    ]
    rows += [(None, "a b c"), (4, "é a b c")]
    result_df = remove_duplicate_substrings(documents(spark, rows), window=3).select(
        "doc_id", "text", "n_removed", "spans"
    )
    expected = [
        (1, "a b c", 0),
        (2, " X\tY\n", 3),
        (3, "A b c", 0),
        (None, "a b c", 0),
        (4, "é ", 3),
    ]
    assert_same_rows(result_df, [(*row, "extra") for row in expected])
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_hot_passage_emits_one_record_per_key_per_batch():
    rng = random.Random(1)
    passage = words(rng, 15)
    texts = [" ".join(words(rng, 10) + passage + words(rng, 10)) for _ in range(500)]
    spans = substrings._anchored_spans(
        20, pa.record_batch({"doc": np.arange(500), "text": texts})
    )
    keys = spans["key"][spans["state"] <= MARKER]
    assert len(set(keys)) == len(keys) < len(spans)


def test_bucket_resolved_incrementally_finds_all_duplicates(spark, monkeypatch):
    rng = random.Random(2)
    passage = words(rng, 60)
    word_lists = [
        words(rng, 5) + passage[rng.randrange(20) : rng.randint(40, 60)] + words(rng, 5)
        for _ in range(12)
    ]
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in enumerate(word_lists)}
    monkeypatch.setattr(records, "PORTION_RECORDS", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = [
            (row.doc_id, row.text.split())
            for row in remove_duplicate_substrings(
                documents(spark, texts.items())
            ).collect()
        ]
    assert sorted(actual) == [row[:2] for row in brute_force(texts, 20)]


def test_merged_markers_still_flag_later_span_as_possible_duplicate():
    markers = records.new_records(
        substrings.SPAN_DTYPE, key=7, doc=np.zeros(2), state=MARKER
    )
    later_span = records.new_records(
        substrings.SPAN_DTYPE, key=7, words=1, doc=np.ones(1)
    )
    states = substrings._resolve_span_states(
        np.concatenate([substrings._resolve_span_states(markers), later_span])
    )["state"]
    assert sorted(states) == [MARKER, substrings.DOUBT]


def test_texts_are_shuffled_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.search(
            r"ReusedExchange \[doc#\w+, text",
            get_final_plan(jobs.repeated_passages(spark, sample_dir)),
        )
