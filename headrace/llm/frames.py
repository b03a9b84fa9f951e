"""Helpers for processing DataFrames with NumPy in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headrace.llm.arrays import list_sizes, sizes_to_offsets, run_offsets
from headrace.operators.python_rows import map_batches
from headrace.session import materialize

SLICE_BYTES = 2 * 1024**2
ROW_BYTES = 64
MAX_BROADCAST_IDS = 1_000_000

Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def slices(column: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or vector column into row ranges of roughly ``target_bytes`` each."""
    is_list = pa.types.is_list(column.type)
    row_sizes = (
        8 * list_sizes(column)
        if is_list
        else pc.binary_length(column).fill_null(0).to_numpy()
    )
    bounds = run_offsets(
        sizes_to_offsets(row_sizes + ROW_BYTES)[:-1] // target_bytes
    ).tolist()
    return map(slice, bounds, bounds[1:])


def make_batch_builder(ddl: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a record batch with schema ``ddl`` from named arrays."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(columns[field.name], field.type) for field in schema], schema
        )

    return build_batch


def add_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    ddl: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``inputs`` and add the resulting columns, whose schema is ``ddl``.

    The first input must be a text column. Only the inputs are transferred out of the JVM. Output columns
    overwrite existing columns of the same name.
    """
    build_batch = make_batch_builder(ddl)

    def apply(*columns: pa.Array) -> pa.Array:
        batches = [
            build_batch(func(*[column[row_slice] for column in columns]))
            for row_slice in slices(columns[0], target_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    result = F.arrow_udf(apply, StructType.fromDDL(ddl)).asNondeterministic()(*inputs)
    output_cols = StructType.fromDDL(ddl).names
    temp_col = unique_column_name(df, *output_cols)
    return (
        df.withColumn(temp_col, result)
        .withColumns({name: F.col(temp_col)[name] for name in output_cols})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a column name that does not collide with ``df.columns`` or ``reserved``."""
    return "result".rjust(max(map(len, [*df.columns, *reserved, "result"])) + 1, "_")


def map_slices(
    df: DataFrame,
    sizing_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over slices of rows, each containing roughly ``target_bytes`` of ``sizing_col`` data."""
    build_batch = make_batch_builder(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch[sizing_col], target_bytes):
                yield build_batch(func(batch[row_slice]))

    return map_batches(df, apply, StructType.fromDDL(ddl))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sizing_col: str,
    func: Callable[[pa.RecordBatch, list[int]], Columns],
    ddl: str,
) -> DataFrame:
    """Like ``map_slices``, but groups are never split across slices and ``func`` also receives their offsets.

    This batches many small groups into one call. The caller must ensure that every group is small.
    """
    build_batch = make_batch_builder(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for row_slice in slices(batch[sizing_col]):
                buffered = pa.concat_batches([*pending, batch[row_slice]])
                bounds = run_offsets(
                    *[buffered[key].to_numpy() for key in keys]
                ).tolist()[:-1]
                if bounds[-1]:
                    yield build_batch(func(buffered[: bounds[-1]], bounds))
                pending = [buffered[bounds[-1] :]]
        for buffered in pending:
            yield build_batch(func(buffered, [0, len(buffered)]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys),
        apply,
        StructType.fromDDL(ddl),
    )


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each id. All rows with a null id are kept.

    If there are no duplicate ids, only the id column is shuffled.
    """
    non_null_df = df.where(F.col(id_col).isNotNull())
    if (
        non_null_df.groupBy(F.col(id_col).alias("id"))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return df
    sort_key = F.struct(F.col(order_col), F.to_json(F.struct("*")))
    deduplicated_df = non_null_df.groupBy(F.col(id_col).alias("id")).agg(
        F.max_by(F.struct("*"), sort_key).alias("row")
    )
    return deduplicated_df.select("row.*").union(df.where(F.col(id_col).isNull()))


def exclude_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` with the single-column ``ids``, broadcasting it if it has at most ``MAX_BROADCAST_IDS`` rows."""
    excluded_ids = materialize(ids.toDF(id_col), "unwanted")
    if excluded_ids.count() <= MAX_BROADCAST_IDS:
        excluded_ids = F.broadcast(excluded_ids)
    return df.join(excluded_ids, df[id_col] == excluded_ids[id_col], "left_anti")
