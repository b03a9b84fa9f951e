"""Group large numbers of small records by key, shuffling them as packed binary blocks rather than row by row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.llm.arrays import RaggedArray, hash64, run_offsets
from headrace.llm.frames import Columns, make_batch_builder, map_slices

MIN_BUCKET_RECORDS = 50_000
MAX_BUCKET_RECORDS = 400_000
# Spark hash-partitions the buckets, so each partition needs several of them to avoid skew.
BUCKETS_PER_PARTITION = 8
# Buckets are read in chunks of this size, so that a hot key cannot exhaust a task's memory.
PORTION_RECORDS = 2 * MAX_BUCKET_RECORDS

# An open record has yet to be combined with the others that share its key. A marker represents all records
# of a key that were resolved within one slice. Any higher state is resolved.
OPEN, MARKER = 0, 1


def new_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Create a structured array with one record per value of ``doc``. Unspecified fields default to 0."""
    records = np.zeros(len(fields["doc"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def reduce_records(
    texts: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    combine_fn: Callable[[np.ndarray], np.ndarray],
    report: Callable[[np.ndarray], Columns],
    dtype: np.dtype,
    estimated_records: int,
    ddl: str,
) -> DataFrame:
    """Map each slice of ``texts`` to records and reduce them by key, one hash bucket at a time.

    Records have the fields ``key``, ``doc`` and ``state``. Those resolved map-side are bucketed by
    document instead of by key. Even a hot key found in a third of all documents therefore sends only
    one record per slice to its bucket, and the bucket is processed one chunk at a time.

    Args:
        map_fn: Builds the records for a slice and applies ``combine_fn`` to them.
        combine_fn: The combiner. It leaves one open record or marker per key, and may be applied in any grouping.
        report: Converts resolved records to the columns of ``ddl``. Records that remain open are omitted.
        estimated_records: Approximate record count, used to choose the number of buckets.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_balanced_buckets = min(
        BUCKETS_PER_PARTITION * n_partitions, estimated_records // MIN_BUCKET_RECORDS
    )
    n_buckets = max(
        n_partitions, n_balanced_buckets, estimated_records // MAX_BUCKET_RECORDS
    )
    build_batch = make_batch_builder(ddl)

    def pack_by_bucket(batch: pa.RecordBatch) -> Columns:
        records = map_fn(batch)
        bucket_ids = (
            hash64(
                np.where(
                    records["state"] <= MARKER,
                    records["key"],
                    records["doc"].view(np.uint64),
                )
            )
            % n_buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
        offsets = run_offsets(bucket_ids[order])
        return {
            "bucket": bucket_ids[order[offsets[:-1]]],
            "pack": RaggedArray(records.take(order), offsets).to_bytes(),
        }

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_arrays = (
            np.frombuffer(b"".join(batch["pack"].to_pylist()), dtype)
            for batch in batches
        )
        pending = np.zeros(0, dtype)
        for chunk in _chunk_record_batches(record_arrays):
            records = combine_fn(np.concatenate([pending, *chunk]))
            pending = records[records["state"] <= MARKER]
            yield build_batch(report(records[records["state"] > MARKER]))

    return (
        map_slices(texts, "text", pack_by_bucket, "bucket long, pack binary")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, ddl)
    )


def _chunk_record_batches(batches: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    chunk, n_records = [], 0
    for batch in batches:
        if n_records >= PORTION_RECORDS:
            yield chunk
            chunk, n_records = [], 0
        chunk.append(batch)
        n_records += len(batch)
    yield chunk
