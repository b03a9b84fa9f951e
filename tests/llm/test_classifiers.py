from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from headrace.llm import jobs
from headrace.llm.crf import forward_backward
from headrace.llm.language import fit_language_model, identify_languages
from headrace.llm.quality import fit_quality, score_quality
from headrace.llm.toxicity import fit_toxicity, score_toxicity
from headrace.sources.datasets import read_table
from tests.llm.corpus import DOC_SCHEMA, SYLLABLES, documents, generate_prose, words
from tests.support import assert_same_rows, create_df, fetch_sql_rows

# These insults are made up for the tests.
INSULTS = ["blorf", "snivelwump", "grubnick"]


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_toxicity_model_locates_toxic_sentences_from_document_labels(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_prose(rng, 5)} {'Ka ' + rng.choice(INSULTS) + ' ku.' if n % 5 == 0 else ''} {generate_prose(rng, 3)}",
            n % 5 == 0,
        )
        for n in range(400)
    ]
    rows += [(400, None, False), (None, "Ka.", True), (401, "Ku.", None)]
    labelled = documents(spark, rows, f"{DOC_SCHEMA}, toxic boolean")
    model = fit_toxicity(labelled, labelled)

    long_text = generate_prose(rng, 8000)
    texts = [
        None,
        "",
        long_text,
        f"{long_text}\nKa SNIVELWUMPS ku!",
        "İİ ku. Tok, Blorf?  Rak ki.\nGrubnick",
    ]
    scored = score_toxicity(
        documents(spark, [*enumerate(texts), (4, texts[4])]), model
    ).collect()
    assert sorted((row.doc_id, row.score >= 0.5) for row in scored) == [
        (n, n >= 3) for n in (0, 1, 2, 3, 4, 4)
    ]
    flagged = {
        row.doc_id: [(span.sentence, span.text) for span in row.offending]
        for row in scored
        if row.offending
    }
    assert flagged == {
        3: [(8000, "Ka SNIVELWUMPS ku!")],
        4: [(1, "Tok, Blorf?"), (3, "Grubnick")],
    }


def test_quality_model_generalizes_to_unseen_texts(spark):
    rng = random.Random(2)

    def generate_text(n):
        tokens = words(rng, rng.randint(20, 60), "north" if n < 400 else "south")
        low_quality = [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:1] * 40),
        ]
        return (
            low_quality[n % 10]
            if n % 10 < 3
            else generate_prose(rng, rng.randint(1, 9) if n < 599 else 8000)
        )

    docs = documents(
        spark,
        [
            *[(n, generate_text(n)) for n in range(600)],
            (600, None),
            (601, ""),
            (None, "Ka ku."),
        ],
    )
    labels = [(n, int(n % 10 >= 3)) for n in range(400)] * 2 + [
        (None, 1),
        (400, None),
        (401, 7),
    ]
    scored = collect_by_doc_id(
        score_quality(
            docs,
            fit_quality(docs, create_df(spark, labels, "doc_id long, quality int")),
        )
    )
    assert (
        sum((scored[n].score >= 0.7) == (n % 10 >= 3) for n in range(400, 600)) >= 196
    )
    assert len(scored) == 603 and 0 < scored[600].score == scored[601].score < 1


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_score_is_constant_with_single_class_or_empty_labels(spark, fit, score):
    docs = documents(spark, [(1, "Ka ku.", 0), (2, None, 0)], f"{DOC_SCHEMA}, mark int")
    for labels in (docs, docs.limit(0)):
        model = fit(docs, labels, label_col="mark")
        (constant_score,) = {row.score for row in score(docs, model).collect()}
        assert 0 < constant_score <= 0.5
    assert score(docs.limit(0), model).collect() == []


def test_forward_backward_equals_summing_over_all_paths():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 0, 5, 1, 3])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    counts = np.zeros_like(transitions)
    start = 0
    for length in lengths[lengths > 0]:
        paths = np.array(list(product(range(3), repeat=length)))
        positions = np.arange(start, start + length)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)
        start += length
    for actual, expected in zip(
        forward_backward(scores, lengths, transitions), (marginals, counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_mixed_language_text_is_segmented_by_language(spark):
    rng = random.Random(4)
    rows = [
        (generate_prose(rng, 10, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    rows += [(None, "west"), ("42", "west"), ("Ka.", None)]
    model = fit_language_model(documents(spark, rows, "text string, lang string"))
    assert (
        model.languages == sorted(SYLLABLES)
        and (model.transitions.argmax(axis=1) == [0, 1, 2]).all()
    )

    mixed_text = " ".join(
        words(rng, 30) + words(rng, 12, "south") + words(rng, 8, "east")
    )
    texts = [mixed_text, generate_prose(rng, 2000, "south"), None, "", "12 ... 😀"]
    actual = collect_by_doc_id(
        identify_languages(
            documents(spark, [*enumerate(texts), (None, "Ka kurak.")]), model
        )
    )
    assert actual[0].segments == [("north", 0, 30), ("south", 30, 42), ("east", 42, 50)]
    predictions = [
        (actual[n].lang_pred, round(actual[n].score, 1)) for n in (0, 1, 2, 3, 4, None)
    ]
    assert predictions == [
        ("north", 0.6),
        ("south", 1),
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("north", 1),
    ]


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0)), ("north", ("north", 1.0))]
)
def test_language_model_handles_zero_or_one_language(spark, label, expected):
    docs = documents(spark, [("Ka ku.", label)] * 2, "text string, lang string")
    model = fit_language_model(docs)
    assert_same_rows(
        identify_languages(docs, model).select("lang_pred", "score"), [expected] * 2
    )
    assert identify_languages(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("job", "table", "label", "fold", "folds", "least"),
    [
        (jobs.toxicity_scores, "labels", "toxic", 0, 5, 0.93),
        (jobs.quality_scores, "labels", "quality", 2, 4, 0.95),
        (jobs.document_languages, "documents", "lang", 1, 3, 0.98),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_job_meets_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, job, table, label, fold, folds, least
):
    true_labels = dict(
        fetch_sql_rows(f"SELECT doc_id, {label} FROM {table}", sample_dir)
    )
    scored = job(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in scored
    )
    assert all(0 <= row.score <= 1 for row in scored)
    prediction_col = "lang_pred" if label == "lang" else "predicted"
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean(
            [row[prediction_col] == true_labels[row.doc_id] for row in held_out_rows]
        )
        >= least
    )

    for name in ("documents", "labels"):
        df = read_table(spark, sample_dir, name)
        if name == table:
            is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
            df = df.withColumn(
                label,
                F.when(is_held_out, "xx" if label == "lang" else 1).otherwise(
                    F.col(label)
                ),
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    rescored = collect_by_doc_id(job(spark, str(tmp_path)))
    assert all(
        row.score == pytest.approx(rescored[row.doc_id].score, abs=1e-5)
        for row in scored
    )
