"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Nulls sort lowest.

    Uses an aggregation rather than a ranking window, so each task shuffles only one row per key.
    If ``count_as`` is set, adds a column of that name with each key's input row count.
    """
    values = F.struct(*[name for name in df.columns if name not in keys])
    aggregates = [F.max_by(values, F.struct(*order_by)).alias("_latest")]
    columns = [
        name if name in keys else F.col("_latest")[name].alias(name)
        for name in df.columns
    ]
    if count_as:
        aggregates.append(F.count("*").alias(count_as))
        columns.append(count_as)
    return df.groupBy(*keys).agg(*aggregates).select(*columns)
