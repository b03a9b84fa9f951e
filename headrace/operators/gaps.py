"""Gap and duplicate detection for integer sequences that should be consecutive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Spans are merged within blocks of 2**24 values, then 2**44, then per key. This caps each window
# partition at 2**20 rows, regardless of a key's row count or value distribution.
BLOCK_BITS = (24, 44, None)


def find_gaps(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute per-key gap statistics for the non-null 64-bit integers in ``value_column``.

    Returns ``row_count``, ``distinct_values``, ``first_value``, ``last_value``,
    ``missing_values`` and ``largest_gap``, the longest run of missing values.
    """
    spans_df = _word_spans(
        df.where(F.col(value_column).isNotNull()), keys, value_column
    )
    for block_bits in BLOCK_BITS:
        spans_df = _merge_spans(spans_df, keys, block_bits)
    missing_count = F.try_subtract("last_value", "first_value") - (
        F.col("distinct_values") - 1
    )
    return spans_df.withColumn("missing_values", missing_count)


def _word_spans(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Pack each range of 64 values into a bitmap before the shuffle, then compute statistics per bitmap."""
    bitmaps_df = (
        df.select(*keys, F.col(value_column).cast("bigint").alias("_value"))
        .groupBy(*keys, F.expr("_value & -64L").alias("_base"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr("bit_or(shiftleft(1L, int(_value & 63)))").alias("_bits"),
        )
    )
    bit_string = F.bin("_bits")
    trimmed_bits = F.rtrim(bit_string, F.lit("0"))
    return bitmaps_df.select(
        *keys,
        "row_count",
        F.bit_count("_bits").alias("distinct_values"),
        (F.col("_base") + (F.length(bit_string) - F.length(trimmed_bits))).alias(
            "first_value"
        ),
        (F.col("_base") + (F.length(bit_string) - 1)).alias("last_value"),
        F.length(F.array_max(F.split(trimmed_bits, "1"))).alias("largest_gap"),
    )


def _merge_spans(
    spans_df: DataFrame, keys: Sequence[str], block_bits: int | None
) -> DataFrame:
    if block_bits is not None:
        spans_df = spans_df.withColumn(
            "_block", F.shiftright("first_value", block_bits)
        )
        keys = [*keys, "_block"]
    previous_end = F.lag("last_value").over(
        Window.partitionBy(*keys).orderBy("first_value")
    )
    merged_df = (
        spans_df.withColumn(
            "_gap_before", F.try_subtract("first_value", previous_end) - 1
        )
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_values").alias("distinct_values"),
            F.min("first_value").alias("first_value"),
            F.max("last_value").alias("last_value"),
            F.max(F.greatest("largest_gap", "_gap_before")).alias("largest_gap"),
        )
    )
    return merged_df.drop("_block")
