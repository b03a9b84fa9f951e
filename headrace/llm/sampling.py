"""Size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.llm.frames import slices, sanitize_text
from headrace.session import materialize

SAMPLING_HASH_RANGE = 2**40
SLICE_BYTES = 512 * 1024


class Sample(NamedTuple):
    """Distinct texts in random order. ``weights`` holds the number of labelled rows each text represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def parts(self, mask: np.ndarray | None = None) -> Iterator[pa.Array]:
        """Iterate over the texts in small batches, optionally filtered by ``mask``."""
        texts = self.texts if mask is None else self.texts.filter(mask)
        return (texts[row_slice] for row_slice in slices(texts, SLICE_BYTES))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame | None,
    *,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> Sample:
    """Draw a stratified sample of whole texts, splitting the ``max_rows`` and ``max_bytes`` limits equally by label.

    Labels come from ``labels``, joined on id, or from ``docs`` if ``labels`` is None. Texts are selected
    by hash, so the sample is independent of partitioning and duplicates are sampled only once.
    Only sampled texts are shuffled. Null labels are ignored, and null texts are treated as empty.
    """
    text = sanitize_text(text_col)
    metadata_cols = [
        F.xxhash64(text).alias("digest"),
        F.octet_length(text).alias("size"),
    ]
    if labels is None:
        candidates = docs.select(*metadata_cols, F.col(label_col).alias("label"))
    else:
        distinct_labels = (
            labels.select(id_col, label_col).toDF("id", "label").distinct()
        )
        candidates = (
            docs.select(*metadata_cols, F.col(id_col).alias("id"))
            .join(distinct_labels, "id")
            .drop("id")
        )
    candidates = materialize(
        candidates.where(F.col("label").isNotNull()).distinct(), "labelled"
    )
    label_counts = dict(
        candidates.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(max_rows)
    )
    if not label_counts:
        return Sample(pa.array([], pa.string()), np.zeros(0, int), np.zeros(0))

    rows_per_label = max_rows // len(label_counts)
    bytes_per_label = max_bytes // len(label_counts)
    label_count = F.create_map(
        *[F.lit(value) for item in label_counts.items() for value in item]
    )[F.col("label")]
    # Approximate rank of the text within its label, in hash order.
    approx_rank = (
        F.pmod("digest", F.lit(SAMPLING_HASH_RANGE)) / SAMPLING_HASH_RANGE * label_count
    )
    sampled = []
    row_counts = Counter()
    byte_counts = Counter()
    for digest, size, label in (
        candidates.where(approx_rank < rows_per_label)
        .orderBy(approx_rank, "digest", "label")
        .take(max_rows)
    ):
        if byte_counts[label] + size <= bytes_per_label:
            sampled.append((digest, label))
            row_counts[label] += 1
            byte_counts[label] += size
    sampled.sort()

    digests = pa.table(
        {"digest": pa.array([digest for digest, _ in sampled], pa.int64())}
    )
    digests_df = F.broadcast(docs.sparkSession.createDataFrame(digests))
    matched = (
        docs.select(metadata_cols[0], text.alias("text"))
        .join(digests_df, "digest", "left_semi")
        .distinct()
        .toArrow()
    )
    row_by_digest = {
        digest: row for row, digest in enumerate(matched["digest"].to_pylist())
    }
    texts = (
        matched["text"]
        .take(pa.array([row_by_digest[digest] for digest, _ in sampled], pa.int64()))
        .combine_chunks()
    )
    sampled_labels = [label for _, label in sampled]
    return Sample(
        texts,
        np.array(sampled_labels),
        np.array([label_counts[label] / row_counts[label] for label in sampled_labels]),
    )


def filter_binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return the rows of ``labels`` with a binary label (0/1 or false/true)."""
    return labels.select(id_col, F.col(label_col).try_cast("int")).where(
        F.col(label_col).isin(0, 1)
    )
