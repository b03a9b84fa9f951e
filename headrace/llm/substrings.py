"""Exact substring deduplication: remove every long passage that occurs earlier anywhere in the corpus.

Recompression assigns each window of words an anchor: a high-level symbol shared by equal windows.
Consecutive windows with the same anchor form a *span*. Only spans are shuffled, about one per six words.

- A span whose anchor occurs only once is unique.
- A span with the same anchor and the same words as an earlier one is a duplicate.
- Spans that share an anchor but have different words, such as at the edges of a duplicate passage, are
  ambiguous. Their windows are verified individually in a second, much smaller shuffle.

Spans and windows are considered equal if two 64-bit hashes both match.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.llm.arrays import (
    RaggedArray,
    RangeHasher,
    coverage_mask,
    list_sizes,
    hash64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    duplicate_mask,
    run_start_mask,
    run_offsets,
)
from headrace.llm.frames import Columns, map_slices, deduplicate_by_id, sanitize_text
from headrace.llm.recompression import find_anchors
from headrace.llm.records import MARKER, OPEN, new_records, reduce_records
from headrace.llm.words import tokenize_whitespace
from headrace.operators.evaluation import repartition_if_small

SPAN_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("words", "u8"),
        ("start", "i4"),
        ("doc", "i8"),
        ("state", "u1"),
        ("windows", "u2"),
    ]
)
REPEAT, DOUBT = MARKER + 1, MARKER + 2
SPAN_STATE_SCHEMA = "doc long, start int, windows int, state int"
REMOVAL_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)
BYTES_PER_SPAN = 25


def remove_duplicate_substrings(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts at an earlier position.

    Positions are ordered by integer document id, then by offset within the document. Words are split on
    ASCII whitespace and compared verbatim. Windows are matched against the input, not the remaining text.

    Returns:
        The rows with the deduplicated text in ``text_col``, plus ``n_words``, ``n_removed`` and the word index
        ranges in ``removed``. Each word is removed with its trailing whitespace; all other text is unchanged.

    A null text has no words and becomes empty. Rows that share an id are deduplicated, keeping the greatest
    text. Rows with a null id are excluded from matching: they stay intact and cause no removals elsewhere.
    Added columns overwrite those of the same name, and other columns pass through. Empty input gives empty output.
    """
    if not 1 <= window < 2**16:
        raise ValueError("A window has 1 to 65,535 words.")
    row_struct = F.struct("*").withField(text_col, F.lit("")).alias("row")
    rows = deduplicate_by_id(docs, id_col, text_col)
    rows = rows.select(
        F.col(id_col).cast("long").alias("doc"),
        sanitize_text(text_col).alias("text"),
        row_struct,
    )
    rows_with_id = rows.where(F.col("doc").isNotNull())
    estimated_spans = (
        rows_with_id.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_SPAN

    def classify_spans(
        texts: DataFrame, map_fn: Callable[[int, pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        span_states = reduce_records(
            texts,
            partial(map_fn, window),
            _resolve_span_states,
            _spans_to_columns,
            SPAN_DTYPE,
            estimated_spans,
            SPAN_STATE_SCHEMA,
        )
        return span_states.groupBy("doc").agg(
            F.collect_list(F.struct("start", "windows", "state")).alias("spans")
        )

    # Both joins pass all columns of the same rows to Python, so Spark reuses a single shuffle of the texts.
    anchor_matches = classify_spans(
        repartition_if_small(rows_with_id.drop("row")), _anchored_spans
    )
    window_matches = classify_spans(
        rows_with_id.join(anchor_matches, "doc"), _expand_unresolved_spans
    )
    all_rows = rows_with_id.join(window_matches, "doc", "left").unionByName(
        rows.where("doc IS NULL"), allowMissingColumns=True
    )
    deduplicated = map_slices(
        all_rows,
        "text",
        partial(_remove_spans, window),
        f"{rows.drop('doc').schema.toDDL()}, {REMOVAL_SCHEMA}",
    )

    output_row = F.col("row").withField(text_col, F.col("text"))
    for name in StructType.fromDDL(REMOVAL_SCHEMA).names:
        output_row = output_row.withField(name, F.col(name))
    return deduplicated.select(output_row.alias("row")).select("row.*")


def _resolve_span_states(spans: np.ndarray) -> np.ndarray:
    """Classify the open spans that share a key. Runs map-side on each slice, then reduce-side on each bucket."""
    has_shared_key = (spans["state"] <= MARKER) & duplicate_mask(spans["key"])
    candidates = spans[has_shared_key]
    candidates = candidates[
        np.lexsort(
            (
                candidates["start"],
                candidates["doc"],
                candidates["words"],
                candidates["key"],
            )
        )
    ]
    is_new_key = run_start_mask(candidates["key"])
    is_new_variant = run_start_mask(candidates["key"], candidates["words"])
    key_idx = is_new_key.cumsum() - 1
    # A marker represents at least two distinct word sequences for its key.
    is_ambiguous = (
        np.bincount(
            key_idx, np.where(candidates["state"] == MARKER, 2, is_new_variant)
        )[key_idx]
        > 1
    )
    ambiguous_keys = candidates["key"][is_new_key & is_ambiguous]
    markers = new_records(
        SPAN_DTYPE, key=ambiguous_keys, doc=np.zeros_like(ambiguous_keys), state=MARKER
    )
    is_span = candidates["state"] == OPEN
    candidates["state"] = np.select(
        [~is_new_variant, is_ambiguous], [REPEAT, DOUBT], OPEN
    )
    # Classified spans no longer need their hashes, and zeroing them improves compression.
    candidates["key"][candidates["state"] != OPEN] = candidates["words"][
        candidates["state"] != OPEN
    ] = 0
    return np.concatenate([spans[~has_shared_key], candidates[is_span], markers])


def _spans_to_columns(spans: np.ndarray) -> Columns:
    return {
        name: spans[name].astype(np.int64)
        for name in ("doc", "start", "windows", "state")
    }


def _anchored_spans(window: int, batch: pa.RecordBatch) -> np.ndarray:
    words = tokenize_whitespace(batch["text"])
    hash_range = RangeHasher(words.hashes())
    windows_per_text = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], windows_per_text)
    text_idx = parent_indices(windows_per_text)
    anchor_starts, anchor_ends = find_anchors(
        hash_range, len(words.starts), starts, window
    )
    bounds = run_offsets(anchor_starts, anchor_ends)
    first_window_idx = bounds[:-1]
    n_windows = np.diff(bounds)
    starts = starts[first_window_idx]
    text_idx = text_idx[first_window_idx]
    spans = new_records(
        SPAN_DTYPE,
        key=hash_range(anchor_starts[first_window_idx], anchor_ends[first_window_idx]),
        words=hash_range(starts, starts + n_windows + window - 1),
        doc=batch["doc"].to_numpy()[text_idx],
        start=starts - words.offsets[text_idx],
        windows=n_windows,
    )
    return _resolve_span_states(spans)


def _unpack(span_lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a column of span lists into arrays of row index, start, window count and state."""
    return parent_indices(list_sizes(span_lists)), *[
        field.to_numpy() for field in span_lists.flatten().flatten()
    ]


def _expand_unresolved_spans(window: int, batch: pa.RecordBatch) -> np.ndarray:
    """Expand ambiguous spans into one span per window, and pass confirmed duplicates through."""
    doc_ids = batch["doc"].to_numpy()
    row_idx, starts, n_windows, states = _unpack(batch["spans"])
    is_duplicate = states == REPEAT
    is_ambiguous = states == DOUBT
    duplicates = new_records(
        SPAN_DTYPE,
        doc=doc_ids[row_idx[is_duplicate]],
        start=starts[is_duplicate],
        windows=n_windows[is_duplicate],
        state=REPEAT,
    )

    ambiguous_rows, text_idx = np.unique(row_idx[is_ambiguous], return_inverse=True)
    words = tokenize_whitespace(batch["text"].take(ambiguous_rows))
    hashes = words.hashes()
    text_idx = np.repeat(text_idx, n_windows[is_ambiguous])
    starts = concat_ranges(starts[is_ambiguous], n_windows[is_ambiguous])
    positions = words.offsets[text_idx] + starts
    keys, checksums = (
        RangeHasher(values)(positions, positions + window)
        for values in (hashes, hash64(hashes))
    )
    window_spans = new_records(
        SPAN_DTYPE,
        key=keys,
        words=checksums,
        doc=doc_ids[ambiguous_rows[text_idx]],
        start=starts,
        windows=1,
    )
    return np.concatenate([duplicates, _resolve_span_states(window_spans)])


def _remove_spans(window: int, batch: pa.RecordBatch) -> Columns:
    words = tokenize_whitespace(batch["text"])
    row_idx, starts, n_windows, states = _unpack(batch["spans"])
    duplicate_starts = (words.offsets[row_idx] + starts)[states == REPEAT]
    removed_idx = np.flatnonzero(
        coverage_mask(
            duplicate_starts,
            duplicate_starts + n_windows[states == REPEAT] + window - 1,
            len(words.starts),
        )
    )

    text_idx = words.offsets.searchsorted(removed_idx, "right") - 1
    bounds = run_offsets(removed_idx - np.arange(len(removed_idx)), text_idx)
    range_starts = removed_idx[bounds[:-1]]
    range_ends = removed_idx[bounds[1:] - 1] + 1
    text_idx = text_idx[bounds[:-1]]
    removed_ranges = pa.StructArray.from_arrays(
        [range_starts - words.offsets[text_idx], range_ends - words.offsets[text_idx]],
        ["start", "end"],
    )
    range_offsets = text_idx.searchsorted(np.arange(len(batch) + 1))

    data = words.texts.data
    offsets = words.texts.offsets
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(data))[range_ends], offsets[text_idx + 1]
        )
        - words.starts[range_starts]
    )
    deduplicated = RaggedArray(
        np.delete(data, concat_ranges(words.starts[range_starts], byte_lengths)),
        offsets - sizes_to_offsets(byte_lengths)[range_offsets],
    )
    return {
        "row": batch["row"],
        "text": deduplicated.to_bytes().view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(
            sizes_to_offsets(range_ends - range_starts)[range_offsets]
        ),
        "removed": RaggedArray(removed_ranges, range_offsets).to_arrow(),
    }
