"""Readers for input tables, each stored in the data directory as a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from headrace.operators.evaluation import is_underpartitioned

BATCH_BYTES_PER_CORE = 1024**3
# By default, a file stream silently skips new files with timestamps over a week older than the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table. Passing ``schema`` avoids a Spark job for schema inference."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, table_name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str,
    *,
    all_cores: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Stream an input table, reading existing files first and then new files as they arrive.

    Args:
        all_cores: Repartition across all cores if the table has only a few small files. Useful when
            rows are expensive to parse.
        ordered: Read all pending files in one micro-batch, for consumers that apply their own row
            ordering. Otherwise, a backlog is processed in size-limited micro-batches.
    """
    reader = spark.readStream.schema(schema).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if not ordered:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source requires a folder or a glob. A single-alternative glob also matches a plain file.
    stream = reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
    if all_cores and is_underpartitioned(
        read_table(spark, data_dir, table_name, schema)
    ):
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, so Spark can estimate its size."""
    row_structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(row_structs.cast(ArrayType(StructType.fromDDL(schema))))
    )
