"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.headrace.hotKeyRows"
HOT_KEY_ROWS = 20_000
# A key with a smaller fraction of all rows cannot dominate a task, regardless of cluster size.
MIN_FRACTION = 1e-6
# Expected sample count for a key at the threshold, which estimates its size to within about 7%.
SAMPLES_AT_THRESHOLD = 200


def key_hash(keys: Sequence[str | Column]) -> Column:
    """Return the hash that ``hot_keys`` uses to identify a row's key."""
    return F.xxhash64(F.lit(0), *keys)


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """The ``_hash`` of each key with over ``spark.headrace.hotKeyRows`` rows and the ``_salts`` it needs; None if none.

    Each holds over a millionth of the rows, so they are always few enough to broadcast. The sizes are
    estimates from one scan of the key columns. They choose a plan and never change a result.
    """
    threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    sample_threshold = min(threshold, SAMPLES_AT_THRESHOLD)
    key_count = F.col("count")
    sample_df = df.select(key_hash(keys).alias("_hash")).sample(
        sample_threshold / threshold, seed=0
    )
    candidates_df = (
        sample_df.groupBy("_hash").count().where(key_count > sample_threshold)
    )
    salts = (F.floor(key_count / sample_threshold) + 1).cast("int").alias("_salts")
    max_keys = round(1 / MIN_FRACTION)
    hot_table = candidates_df.select("_hash", salts).limit(max_keys).toArrow()
    if len(hot_table) == max_keys:
        hot_table = (
            candidates_df.where(key_count > MIN_FRACTION * sample_df.count())
            .select("_hash", salts)
            .toArrow()
        )
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_table))
        if len(hot_table)
        else None
    )
