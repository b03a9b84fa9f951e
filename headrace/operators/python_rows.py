"""Adapters for running Python decoding and network helpers on Spark executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import headrace

BATCH_ROWS, BATCH_BYTES = 20_000, 2 * 1024 * 1024

# Pickle the helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(headrace)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Call ``mapInArrow`` with a function from this package, which is serialized with the task."""
    return rows.mapInArrow(func, schema)


def expand_rows(
    rows: DataFrame,
    expand: Callable[..., Iterable[tuple]],
    inputs: Sequence[str],
    outputs: str,
    *,
    keep: Sequence[str] | None = None,
    connect: Callable[[], AbstractContextManager] | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Flat-map each row to the tuples that ``expand`` returns for its ``inputs`` columns.

    Args:
        outputs: DDL schema of the output tuples.
        keep: Passthrough columns repeated on each output row. Defaults to all non-input columns.
            They stay in Arrow memory.
        connect: Opens one connection per task, which is passed to ``expand`` as its first argument.
        batch_rows: Maximum rows per output batch. A batch is flushed early if it reaches ``BATCH_BYTES``.
    """
    passthrough_columns = (
        [name for name in rows.columns if name not in inputs]
        if keep is None
        else list(keep)
    )
    result_schema = StructType.fromDDL(outputs)
    schema = StructType(
        [rows.schema[name] for name in passthrough_columns] + result_schema.fields
    )
    names = schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = batch.select(passthrough_columns).take(row_indices).columns
        result_arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), arrow_types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(passthrough_arrays + result_arrays, names)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            expand_func = None
            for batch in batches:
                if expand_func is None:
                    expand_func = (
                        partial(expand, stack.enter_context(connect()))
                        if connect
                        else expand
                    )
                row_indices, results, buffered_bytes = [], [], 0
                for row_idx, values in enumerate(
                    zip(*[batch[name] for name in inputs])
                ):
                    for result in expand_func(*[value.as_py() for value in values]):
                        row_indices.append(row_idx)
                        results.append(result)
                        buffered_bytes += sum(map(sys.getsizeof, result))
                        if len(results) == batch_rows or buffered_bytes >= BATCH_BYTES:
                            yield build_batch(batch, row_indices, results)
                            row_indices, results, buffered_bytes = [], [], 0
                if results:
                    yield build_batch(batch, row_indices, results)

    return map_batches(
        rows.select(*dict.fromkeys([*passthrough_columns, *inputs])),
        expand_batches,
        schema,
    )
