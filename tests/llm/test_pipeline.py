from __future__ import annotations

import random

import corpus_pipeline
from headrace.llm.jobs import PACKING_TOKENIZER
from tests.llm.corpus import (
    DOC_SCHEMA,
    SYLLABLES,
    documents,
    get_reference_token_ids,
    generate_prose,
)
from tests.support import assert_same_rows, create_df

DOC_WITH_METADATA_SCHEMA = f"{DOC_SCHEMA}, lang string, source string, n_chars bigint"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(10)
    languages = dict(enumerate(list(SYLLABLES) * 15))
    texts = {
        n: generate_prose(rng, 30 if n else 3000, language)
        for n, language in languages.items()
    }
    benchmark_text = generate_prose(rng, 4)
    unique_prefix = generate_prose(rng, 20)
    passage = " ".join(texts[3].split()[:60])
    texts |= {
        100: None,
        101: "",
        102: "12 34 !",
        None: generate_prose(rng, 5),
        200: texts[1],
        201: f"{texts[2]} Да.",
    }
    texts |= {
        300: f"{unique_prefix} {passage}",
        301: passage,
        400: f"{generate_prose(rng, 9)} {benchmark_text} {generate_prose(rng, 9)}",
    }
    rows = [
        (n, text, languages.get(n), None, text and len(text) or None)
        for n, text in texts.items()
    ]
    create_df(spark, [(1, benchmark_text), (2, None)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs_df = input_df = documents(spark, rows + rows[5:6], DOC_WITH_METADATA_SCHEMA)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [(100, 101, 102), (200, 201), (301,), (400,)]
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        texts = {n: text for n, text in texts.items() if n not in removed_ids}
        texts |= {300: f"{unique_prefix} "} if 301 in removed_ids else {}
        expected = [(n, text, len(text), "extra", "extra") for n, text in texts.items()]
        expected += expected[5:6] if 100 in removed_ids else []
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars", "score", "n_words"), expected
        )

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    token_counts = zip(
        texts, map(len, get_reference_token_ids(PACKING_TOKENIZER, texts.values()))
    )
    assert_same_rows(chunks_df.groupBy("doc_id").sum("length"), token_counts)


def test_language_filter_keeps_texts_when_corpus_is_unlabeled(spark):
    docs_df = documents(
        spark,
        [(1, "Ka.", None, None, 3), (2, None, None, None, None)],
        DOC_WITH_METADATA_SCHEMA,
    )
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, "").select("doc_id"),
        [(1,)],
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in (
        ("documents", DOC_WITH_METADATA_SCHEMA),
        ("benchmark", BENCHMARK_SCHEMA),
    ):
        create_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
