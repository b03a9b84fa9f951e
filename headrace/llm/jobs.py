"""Jobs that run each operator on its full input table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.llm.decontamination import find_leaks
from headrace.llm.jaccard import jaccard_join
from headrace.llm.language import fit_language_model, identify_languages
from headrace.llm.main_text import extract_main_text
from headrace.llm.multi_index import find_embedding_duplicates
from headrace.llm.packing import pack_sequences
from headrace.llm.quality import fit_quality, score_quality
from headrace.llm.substrings import remove_duplicate_substrings
from headrace.llm.token_files import read_token_files, write_token_files
from headrace.llm.toxicity import fit_toxicity, score_toxicity
from headrace.session import resolve_output_folder
from headrace.sources.datasets import read_table

EOS_TOKEN_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
FILE_TOKENIZER = "word_bpe_49k.json"


def embedding_classes(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and mark the first in each cluster as kept."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"),
        group_col="label",
        threshold=threshold,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles and mark the first in each cluster as kept."""
    components_df = jaccard_join(
        read_table(spark, data_dir, "documents"), threshold=threshold
    )
    return components_df.select(
        "doc_id", "n_shingles", "component_id", "n_links", "kept"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 20
) -> DataFrame:
    """Remove duplicate passages and return each document's removed word count and the SHA-256 of the remaining words."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=window
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Score each document for toxicity, holding out one fifth of the labels from training."""
    held_out = _in_fold(0, of=5)
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    )
    return scored_df.select(
        "doc_id",
        held_out,
        "score",
        _predicted_label(threshold),
        F.size("offending").alias("n_offending"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out one third of the labels from training."""
    held_out = _in_fold(1, of=3)
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", F.size("segments").alias("n_segments")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report each document's maximum score and overlaps."""
    items = split_questions_and_answers(read_table(spark, data_dir, "benchmark"))
    checked_df = find_leaks(read_table(spark, data_dir, "documents"), items)
    metrics = ("score", "question_overlap", "answer_overlap")
    max_metrics = [
        F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
        for name in metrics
    ]
    return checked_df.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_items"), *max_metrics
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    sequence_tokens: int = 2048,
) -> DataFrame:
    """Pack documents into sequences and return one row per chunk, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = pack_sequences(
        docs, tokenizer, end_id=EOS_TOKEN_ID, sequence_tokens=sequence_tokens
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document for quality, holding out one quarter of the labels from training."""
    held_out = _in_fold(2, of=4)
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    )
    return scored_df.select("doc_id", held_out, "score", _predicted_label(threshold))


def token_file_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = FILE_TOKENIZER,
    store: str | None = None,
) -> DataFrame:
    """Write token ids to Arrow files in ``store``, then read them back and return one row per document."""
    output_dir = resolve_output_folder(spark, store)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer,
        end_id=EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item into a question and an answer (its last sentence). Single-sentence items get an empty answer."""
    pattern = r"(?s)\A(.*[.!?\n])\s+(\S.*)\z"
    has_answer = F.col("text").rlike(pattern)
    question = F.when(has_answer, F.regexp_extract("text", pattern, 1)).otherwise(
        F.col("text")
    )
    return benchmark.select(
        "item_id",
        question.alias("question"),
        F.regexp_extract("text", pattern, 2).alias("answer"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
