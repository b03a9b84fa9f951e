"""Merges of source rows into a target with change detection. Neither strategy deletes rows.

``merge_keyed`` is a standard upsert. ``merge_literal`` reproduces a ``MERGE`` with the change condition
in its ``ON`` clause: an unchanged row matches nothing, so it is inserted again.

Keys need not be unique on either side. Each side is joined to a summary of the other with one
bounded-size row per key, so the cost stays linear even when a key is hot on both sides.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from headrace.operators.evaluation import repartition_if_small
from headrace.operators.joins import skew_safe_join, materialize_lookup, split_by_keys
from headrace.operators.latest import latest_per_key
from headrace.operators.sequences import sequences_by_key
from headrace.operators.skew import hot_keys, key_hash
from headrace.session import materialize

# Maximum number of steps chained in one query plan before its lineage is truncated.
STEPS_PER_PLAN = 10


@dataclass(frozen=True)
class MergeSpec:
    """Key, change detection, update and audit column settings for a merge.

    Attributes:
        key: Columns that identify an entity. A key containing a null never matches.
        compared: Columns used for change detection.
        updated: Columns set by an update. Must include all compared columns.
        order: Columns that uniquely order the source rows. The greatest value is the latest.
    """

    key: Sequence[str]
    compared: Sequence[str]
    updated: Sequence[str]
    order: Sequence[str]
    insert_label: str = "insert"
    update_label: str = "update"
    time_column: str = "last_updated"
    label_column: str = "last_updated_by"

    def __post_init__(self) -> None:
        if not (self.key and self.compared and self.order):
            raise ValueError("A merge needs a key, compared columns and an order.")
        if not set(self.compared) <= set(self.updated):
            raise ValueError(
                "Every compared column must be updated, or its rows would differ for ever."
            )

    def has_key(self) -> Column:
        """Return a condition that is true when all key columns are non-null."""
        return ~_any_of(F.col(name).isNull() for name in self.key)

    def fixed_columns(self, target: DataFrame) -> list[str]:
        """Return the target columns that are never updated, including the key."""
        mutable_columns = {*self.updated, self.time_column, self.label_column}
        return [name for name in target.columns if name not in mutable_columns]


class LiteralMergeResult(NamedTuple):
    """The merged ``rows``, plus an ``ambiguous`` row for each time multiple source rows matched a target row.

    Each ambiguous row holds the target row's immutable columns and the applied source row's order columns.
    """

    rows: DataFrame
    ambiguous: DataFrame


def merge_keyed(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    now: Column,
    *,
    step: str | None = None,
) -> DataFrame:
    """Upsert the latest source row per key. Change detection is null-safe; null-key source rows are ignored.

    If ``step`` names a column, such as a load ID, the result is equivalent to merging each step in
    ascending order. This takes a single pass regardless of the number of steps.
    """
    value_columns = [
        name
        for name in [*spec.fixed_columns(target), *spec.updated]
        if name not in spec.key
    ]
    changes_df = materialize(
        _net_changes(source.where(spec.has_key()), spec, value_columns, step), "changes"
    )
    new_values = F.col("_new")
    has_changed = _any_of(
        ~F.col(name).eqNullSafe(new_values[name]) for name in spec.compared
    )
    updates_df = changes_df.select(
        *spec.key, F.struct(*spec.updated, "_revised").alias("_new")
    )
    existing_df = skew_safe_join(target, updates_df, spec.key).select(
        *_update_projection(
            target,
            spec,
            new_values,
            new_values.isNotNull() & (new_values["_revised"] | has_changed),
            now,
        )
    )
    target_keys_df = target.select(*spec.key).distinct()
    label = F.when(F.col("_revised"), spec.update_label).otherwise(spec.insert_label)
    inserts_df = changes_df.join(target_keys_df, list(spec.key), "left_anti").select(
        *_insert_projection(target, spec, label, now)
    )
    return existing_df.unionByName(inserts_df)


def _net_changes(
    source: DataFrame, spec: MergeSpec, value_columns: Sequence[str], step: str | None
) -> DataFrame:
    """Collapse all steps into one net change per key.

    After its first step, a key has that step's compared values regardless of the target's state. A later
    step therefore takes effect only if it differs from the previous one, which ``_revised`` records.
    Updated columns come from the last effective step, and all other columns from the first.
    """
    if step is None:
        latest_df = latest_per_key(source, spec.key, spec.order)
        return latest_df.select(
            *spec.key, *value_columns, F.lit(False).alias("_revised")
        )
    projected_df = source.select(
        *dict.fromkeys([*spec.key, step, *spec.order, *value_columns])
    )
    steps = sequences_by_key(
        latest_per_key(projected_df, [*spec.key, step], spec.order), spec.key, [step]
    )
    changes_df = (
        steps.with_previous("_before", *spec.compared)
        .rows()
        .where(changed_from("_before", spec.compared))
    )
    return changes_df.groupBy(*spec.key).agg(
        *[
            (F.max_by if name in spec.updated else F.min_by)(name, step).alias(name)
            for name in value_columns
        ],
        (F.count("*") > 1).alias("_revised"),
    )


def changed_from(previous_column: str, columns: Sequence[str]) -> Column:
    """Return a condition that is true when ``columns`` differ from the ``previous_column`` struct or it is null."""
    return ~F.col(previous_column).eqNullSafe(F.struct(*columns))


def differs_ignoring_nulls(other: Column, columns: Sequence[str]) -> Column:
    """Build SQL's ``a <> other.a OR ...``, which is true only if a column is non-null on both sides and differs."""
    return _any_of(F.col(name) != other[name] for name in columns)


def merge_literal(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    now: Column,
    *,
    step: str | None = None,
) -> LiteralMergeResult:
    """Merge on key equality and ``differs_ignoring_nulls``, inserting every unmatched source row.

    If multiple source rows match a target row, the latest is applied. With ``step``, the steps are
    merged sequentially in ascending order. Only target rows whose key appears in the source are
    processed. They are shuffled once, then evaluated with one window per step. Hot keys that are
    too large for a window use one skew-safe join per step instead.
    """
    source = source.withColumn("_step", F.col(step) if step else F.lit(0))
    steps = (
        sorted(row[0] for row in source.select("_step").distinct().collect())
        if step
        else [0]
    )
    candidates_df = materialize(
        _shortlists(source, spec, [*spec.key, "_step"], spec.updated), "shortlists"
    )
    affected_df, unaffected_df = split_by_keys(
        target, candidates_df.select(*spec.key).distinct()
    )

    # Stage source rows alongside the target rows as pending inserts; ``_step`` is set to null on insert.
    pending_df = source.select(
        *_insert_projection(target, spec, F.lit(spec.insert_label), now), "_step"
    )
    df = affected_df.unionByName(
        pending_df.where(spec.has_key()), allowMissingColumns=True
    )
    df = df.withColumn(
        "_winners", F.array().cast(ArrayType(source.select(*spec.order).schema))
    )
    step_merge = _StepMerge(target, candidates_df, spec, now)
    if len(steps) <= 1:
        df = step_merge.all_by_join(df, steps)
    elif (hot_keys_df := hot_keys(df, spec.key)) is None:
        df = step_merge.all_by_window(df, steps)
    else:
        is_hot = key_hash(spec.key) == F.col("_hash")
        hot_df = materialize(df.join(hot_keys_df, is_hot, "left_semi"), "hot-keys")
        hot_candidates_df = skew_safe_join(
            candidates_df,
            materialize_lookup(hot_df.select(*spec.key).distinct()),
            spec.key,
            "left_semi",
        )
        hot_df = _StepMerge(
            target, materialize(hot_candidates_df, "shortlists"), spec, now
        ).all_by_join(hot_df, steps)
        df = step_merge.all_by_window(
            df.join(hot_keys_df, is_hot, "left_anti"), steps
        ).unionByName(hot_df)

    null_key_df = pending_df.where(~spec.has_key()).drop("_step")
    merged_df = (
        df.select(*target.columns).unionByName(unaffected_df).unionByName(null_key_df)
    )
    return LiteralMergeResult(
        merged_df, df.select(*spec.fixed_columns(target), F.inline("_winners"))
    )


class _StepMerge:
    """Applies literal merge steps. The window and join strategies differ only in how they attach per-key summaries."""

    def __init__(
        self, target: DataFrame, candidates_df: DataFrame, spec: MergeSpec, now: Column
    ) -> None:
        self._shortlists = candidates_df
        self._key = list(spec.key)
        is_target_row = F.isnull("_step")
        is_current_step = F.col("_due")
        latest_match = F.array_max("_matches")
        winners = F.col("_winners")
        self._grouped_extremes = _min_max_aggregates(spec, is_target_row)
        self._window_extremes = _min_max_aggregates(
            spec, is_target_row, Window.partitionBy(*spec.key)
        )
        self._matches = F.when(is_target_row, _matches(spec)).alias("_matches")
        self._stays = ~(is_current_step & _is_matched(spec))
        updated_winners = F.array_append(
            winners, F.struct(*[latest_match[name].alias(name) for name in spec.order])
        )
        self._columns = [
            *_update_projection(
                target, spec, latest_match, F.array_size("_matches") > 0, now
            ),
            F.when(~is_current_step, F.col("_step")).alias("_step"),
            F.when(F.array_size("_matches") > 1, updated_winners)
            .otherwise(winners)
            .alias("_winners"),
        ]

    def all_by_window(self, df: DataFrame, steps: Sequence[object]) -> DataFrame:
        for start in range(0, len(steps), STEPS_PER_PLAN):
            merged_df = reduce(
                self.by_window,
                steps[start : start + STEPS_PER_PLAN],
                repartition_if_small(df, *self._key),
            )
            df = materialize(merged_df, "merge-steps")
        return df

    def all_by_join(self, df: DataFrame, steps: Sequence[object]) -> DataFrame:
        for step in steps:
            df = materialize(self.by_join(df, step), "merge-step")
        return df

    def by_window(self, df: DataFrame, step: object) -> DataFrame:
        enriched_df = df.select("*", *self._window_extremes).join(
            self._shortlists_of(step), self._key, "left"
        )
        return self._apply(enriched_df, step)

    def by_join(self, df: DataFrame, step: object) -> DataFrame:
        grouped = df.unionByName(
            self._shortlists_of(step), allowMissingColumns=True
        ).groupBy(*self._key)
        summaries_df = grouped.agg(
            *self._grouped_extremes,
            F.first("_shortlist", ignorenulls=True).alias("_shortlist"),
        )
        return self._apply(skew_safe_join(df, summaries_df, self._key), step)

    def _shortlists_of(self, step: object) -> DataFrame:
        return self._shortlists.where(F.col("_step") == step).drop("_step")

    def _apply(self, enriched_df: DataFrame, step: object) -> DataFrame:
        is_current_step = F.col("_step").eqNullSafe(step).alias("_due")
        return (
            enriched_df.select("*", is_current_step, self._matches)
            .where(self._stays)
            .select(*self._columns)
        )


def preview_literal(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return per-key counts of the rows ``merge_literal`` would keep, update, flag as ambiguous and insert."""
    candidates_df = _shortlists(source, spec, spec.key, spec.compared)
    min_max_df = target.groupBy(*spec.key).agg(*_min_max_aggregates(spec, F.lit(True)))
    match_count_expr = F.coalesce(F.array_size(_matches(spec)), F.lit(0)).alias(
        "_count"
    )
    target_matches_df = skew_safe_join(target, candidates_df, spec.key).select(
        *spec.key, match_count_expr
    )
    source_matches_df = skew_safe_join(source, min_max_df, spec.key).select(
        *spec.key, _is_matched(spec).alias("_matched")
    )
    match_count = F.col("_count")
    return (
        target_matches_df.unionByName(source_matches_df, allowMissingColumns=True)
        .groupBy(*spec.key)
        .agg(
            F.count(match_count).alias("target_rows"),
            F.count("_matched").alias("source_rows"),
            F.count_if(match_count == 0).alias("kept_rows"),
            F.count_if(match_count > 0).alias("updated_rows"),
            F.count_if(match_count > 1).alias("ambiguous_rows"),
            F.count_if(~F.col("_matched")).alias("inserted_rows"),
        )
    )


def _shortlists(
    source: DataFrame,
    spec: MergeSpec,
    group_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Collect a bounded set of candidate source rows per group that includes any target row's two latest matches.

    For each compared column, keep the two latest rows per value, then the four latest of those.
    A target row's own value excludes at most two of the four, and the remainder starts with its
    two latest matches on that column. Four rows per column are therefore enough, and groups
    already within that limit are not pruned.
    """
    df = source.where(spec.has_key()).select(
        *group_by, F.struct(*spec.order, *value_columns).alias("_row")
    )
    large_group_keys_df = (
        df.groupBy(*group_by)
        .count()
        .where(F.col("count") > 4 * len(spec.compared))
        .drop("count")
    )
    large_groups_df, small_groups_df = split_by_keys(
        df, materialize(large_group_keys_df, "crowded")
    )
    values = F.array(*[F.col("_row")[name].cast("string") for name in spec.compared])
    exploded_df = large_groups_df.select(
        "*", F.posexplode(values).alias("_column", "_value")
    ).where(F.isnotnull("_value"))
    for partition_by, limit in (
        ([*group_by, "_column", "_value"], 2),
        ([*group_by, "_column"], 4),
    ):
        # Spark pushes the rank limit down into each task, before the shuffle.
        latest_first = Window.partitionBy(*partition_by).orderBy(F.desc("_row"))
        exploded_df = exploded_df.withColumn(
            "_rank", F.row_number().over(latest_first)
        ).where(F.col("_rank") <= limit)
    candidates_df = small_groups_df.unionByName(exploded_df.select(*group_by, "_row"))
    return candidates_df.groupBy(*group_by).agg(
        F.collect_set("_row").alias("_shortlist")
    )


def _matches(spec: MergeSpec) -> Column:
    """Filter a target row's candidate source rows to those that match it."""
    return F.filter(
        "_shortlist", lambda row: differs_ignoring_nulls(row, spec.compared)
    )


def _min_max_aggregates(
    spec: MergeSpec, condition: Column, window: WindowSpec | None = None
) -> list[Column]:
    """Build structs of each compared column's per-key min and max over the rows satisfying ``condition``."""

    def aggregate_column(agg_func: Callable[[Column], Column], name: str) -> Column:
        value = agg_func(F.when(condition, F.col(name)))
        return (value.over(window) if window else value).alias(name)

    agg_funcs = {"_least": F.min, "_greatest": F.max}
    return [
        F.struct(*[aggregate_column(agg_func, name) for name in spec.compared]).alias(
            bound
        )
        for bound, agg_func in agg_funcs.items()
    ]


def _is_matched(spec: MergeSpec) -> Column:
    """Flag matched source rows. A value differs from some target value iff it differs from their min or max."""
    return _any_of(
        differs_ignoring_nulls(F.col(bound), spec.compared)
        for bound in ("_least", "_greatest")
    ).eqNullSafe(True)


def _update_projection(
    target: DataFrame,
    spec: MergeSpec,
    new_values: Column,
    should_update: Column,
    now: Column,
) -> list[Column]:
    assignments = {name: new_values[name] for name in spec.updated}
    assignments |= {spec.time_column: now, spec.label_column: F.lit(spec.update_label)}
    return [
        (
            F.when(should_update, assignments[name]).otherwise(F.col(name)).alias(name)
            if name in assignments
            else F.col(name)
        )
        for name in target.columns
    ]


def _insert_projection(
    target: DataFrame, spec: MergeSpec, label: Column, now: Column
) -> list[Column]:
    audit_columns = {spec.time_column: now, spec.label_column: label}
    return [
        audit_columns[name].alias(name) if name in audit_columns else F.col(name)
        for name in target.columns
    ]


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
