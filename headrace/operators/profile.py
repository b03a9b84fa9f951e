"""Column profiling with null counts and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    # Hash the values first, because the sketch supports few data types and skips empty strings.
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS)


def profile_columns(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group and column with exact row and null counts and an approximate distinct count."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                "distinct_values"
            ),
        )
        for name in columns
    ]
    return (
        df.groupBy(*group_by)
        .agg(F.array(*profiles).alias("_profiles"))
        .select(*group_by, F.inline("_profiles"))
    )
