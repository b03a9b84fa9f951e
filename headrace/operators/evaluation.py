"""Helpers to parallelize expensive per-row expressions and avoid re-evaluating them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_BYTES = 128 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether ``rows`` has too few input files and bytes to give every core a split."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        estimated_bytes(rows) < cores * SPLIT_BYTES and len(rows.inputFiles()) < cores
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, round-robin or by ``keys``. Large inputs are not shuffled."""
    if is_underpartitioned(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *keys
        )
    return rows


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters will not re-evaluate.

    Predicate pushdown inlines a projected expression into the filter once per reference, which is
    very expensive for operations like JSON parsing. Spark does not push these filters through a
    generator, so the columns are added with a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))
