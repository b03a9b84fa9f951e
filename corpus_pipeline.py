"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the input table directory. Every stage except the last preserves the columns of ``docs``, including extra
columns with arbitrary names. All stages accept nulls in any column and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.llm.decontamination import find_leaks
from headrace.llm.jaccard import drop_near_duplicates
from headrace.llm.jobs import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    split_questions_and_answers,
)
from headrace.llm.language import UNDETERMINED, fit_language_model, identify_languages
from headrace.llm.packing import pack_sequences
from headrace.llm.substrings import remove_duplicate_substrings
from headrace.session import new_shared_path, scratch_space
from headrace.sources.datasets import read_table

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where at least half of the text is in a single language labelled in the corpus.

    Documents whose text is null or contains no letters are dropped. If the corpus has no labels, this is
    the only filter applied. Rows are not dropped for having a null ``lang`` or for being duplicates.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        _wrap_rows_as_struct(docs), model, text_col="row.text"
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return predictions.where(is_known).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Duplicate ids resolve to the row with the maximum text value. Rows with no id or no words are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of at least 20 words and update ``n_chars``.

    A document is dropped if all its words are removed. Documents with nothing removed, including those with
    null or empty text or no id, are unchanged. Duplicate ids resolve to the row with the maximum text value.
    """
    metadata = (
        F.struct("*")
        .withField("text", F.when(F.col("text").isNotNull(), F.lit("")))
        .alias("row")
    )
    deduped = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata)
    ).where("n_removed = 0 OR n_removed < n_words")
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), F.col("text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return deduped.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Uncontaminated rows are kept, including null, empty and duplicate ones.
    """
    items = split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(_wrap_rows_as_struct(docs), items, text_col="row.text")
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 2,048-token sequences and return the segments. Null text yields only the EOS token."""
    return pack_sequences(docs, PACKING_TOKENIZER, end_id=EOS_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read by the next stage,
    so losing an executor only reruns its tasks for one stage. Scratch tables are deleted after each stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = new_shared_path(spark, name)
        with scratch_space():
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs


def _wrap_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that columns added later cannot overwrite the original ones."""
    return docs.select(F.struct("*").alias("row"))
