"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headrace.operators.evaluation import estimated_bytes
from headrace.operators.skew import hot_keys, key_hash
from headrace.session import materialize
from headrace.sources.routines import quoted


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup estimated to be too large to broadcast, so joins are planned on its actual size."""
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df, "lookup")


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join without letting a hot key in ``df`` overload a task.

    A small lookup is broadcast. Otherwise each hot key is salted into as many buckets as it needs, and
    its lookup rows are replicated once per salt. The salt is a hash of the row, so partitioning is
    deterministic across task retries. Exact duplicates share a salt; adaptive query execution splits those.
    """
    left_df, right_df, join_keys = _prepare_join_sides(df, lookup_df, keys)
    return left_df.join(right_df, join_keys, how).drop("_salt")


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match the distinct keys in ``keys_df`` and rows that do not."""
    left_df, right_df, join_keys = _prepare_join_sides(df, keys_df, keys_df.columns)
    matched_df, unmatched_df = (
        left_df.join(right_df, join_keys, how).select(*df.columns)
        for how in ("left_semi", "left_anti")
    )
    return matched_df, unmatched_df


def split_duplicates(
    df: DataFrame, key: str, also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that have a duplicate ``key`` or satisfy ``also``, and the remaining rows.

    Only the columns needed for this check are aggregated, which avoids shuffling wide rows with unique keys.
    """
    is_flagged = (F.count("*") > 1) | (
        F.lit(False) if also is None else F.bool_or(also)
    )
    return split_by_keys(
        df,
        materialize_lookup(
            df.groupBy(key)
            .agg(is_flagged.alias("_special"))
            .where("_special")
            .select(key)
        ),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key``. Only rows with duplicate keys are shuffled."""
    duplicates_df, unique_df = split_duplicates(df, key)
    return unique_df.union(duplicates_df.dropDuplicates([key]))


def _prepare_join_sides(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    if fits_broadcast(lookup_df):
        return df, F.broadcast(lookup_df), list(keys)
    hot_keys_df = hot_keys(df, keys)
    if hot_keys_df is None:
        return df, lookup_df, list(keys)
    # Equal keys produce the same hash only if their data types match.
    join_key_hash = key_hash(
        [F.col(name).try_cast(df.schema[name].dataType) for name in keys]
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn("_hash", join_key_hash).join(
            hot_keys_df, "_hash", "left"
        )
        return joined_df.select(*map(quoted, side_df.columns), salt.alias("_salt"))

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(df, F.pmod(_row_hash(df), num_salts)),
        add_salt(lookup_df, all_salts),
        [*keys, "_salt"],
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so columns containing them are cast to string."""
    columns = [
        (F.col(quoted(name)), "map<" in dtype or "variant" in dtype)
        for name, dtype in df.dtypes
    ]
    return F.hash(
        *[
            column.cast("string") if needs_cast else column
            for column, needs_cast in columns
        ]
    )
