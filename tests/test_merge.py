from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest

from headrace.functions.times import resolve_now
from headrace.operators.merge import (
    MergeSpec,
    merge_keyed,
    merge_literal,
    preview_literal,
)
from headrace.operators.skew import HOT_KEY_SETTING
from headrace.sources.tables import LoadTable
from headrace.streaming.merging import MergeTarget, merge_then_purge
from tests import brute_force
from tests.support import (
    assert_same_rows,
    failing,
    get_final_plan,
    create_df,
    collect_rows,
    settings,
)

NOW = datetime(2024, 3, 10, 2, 30)
SPEC = MergeSpec(
    key=["k"], compared=["a", "b"], updated=["a", "b", "note"], order=["load", "seq"]
)
TARGET_SCHEMA = "name string, k int, a int, b string, note string, last_updated timestamp_ntz, last_updated_by string"
SOURCE_SCHEMA = "name string, k int, a int, b string, note string, load int, seq int"


def generate_random_tables(seed, loads=3):
    """Generate target and source rows, one small case per key, with many nulls, duplicates and near-constant columns."""
    rng = random.Random(seed)
    target, source = [], []
    for key in [None, *range(400)]:
        weights = [[rng.choice([0.02, 0.1, 1, 20]) for _ in range(5)] for _ in range(2)]

        def make_row():
            a, b = (
                rng.choices([None, 1, 2, 3, 4], column_weights)[0]
                for column_weights in weights
            )
            return {
                "name": str(rng.random()),
                "k": key,
                "a": a,
                "b": b and str(b),
                "note": str(rng.random()),
            }

        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            target += [
                make_row() | {"last_updated": None, "last_updated_by": "old"}
            ] * rng.choice([1, 1, 2])
        for _ in range(rng.choice([0, 1, 3, 12, 60])):
            source.append(
                make_row() | {"load": rng.randint(1, loads), "seq": len(source)}
            )
    return target, source


@pytest.mark.parametrize("step", [None, "load"])
@pytest.mark.parametrize("seed", [1, 2])
def test_keyed_merge_matches_row_by_row_merge(spark, seed, step):
    target, source = generate_random_tables(seed)
    merged_df = merge_keyed(
        create_df(spark, target, TARGET_SCHEMA),
        create_df(spark, source, SOURCE_SCHEMA),
        SPEC,
        resolve_now(NOW),
        step=step,
    )
    expected, _ = brute_force.merge(target, source, SPEC, NOW, literal=False, step=step)
    assert merged_df.columns == list(target[0])
    assert_same_rows(merged_df, brute_force.project(expected, merged_df.columns))


@pytest.mark.parametrize(
    ("seed", "step", "loads", "hot_rows"),
    [
        (3, None, 3, 1000),
        (4, None, 3, 1000),
        (3, "load", 3, 1000),
        (4, "load", 3, 10),
        (5, "load", 12, 1000),
    ],
)
def test_literal_merge_matches_pairwise_comparison(spark, seed, step, loads, hot_rows):
    target, source = generate_random_tables(seed, loads)
    input_dfs = create_df(spark, target, TARGET_SCHEMA), create_df(
        spark, source, SOURCE_SCHEMA
    )
    with settings(spark, {HOT_KEY_SETTING: str(hot_rows)}):
        result = merge_literal(*input_dfs, SPEC, resolve_now(NOW), step=step)
    expected, ambiguous = brute_force.merge(
        target, source, SPEC, NOW, literal=True, step=step
    )
    assert_same_rows(result.rows, brute_force.project(expected, list(target[0])))
    assert_same_rows(
        result.ambiguous, brute_force.project(ambiguous, ["name", "k", "load", "seq"])
    )


def test_preview_counts_match_literal_merge(spark):
    target, source = generate_random_tables(5)
    merged, ambiguous = brute_force.merge(
        target, source, SPEC, NOW, literal=True, step=None
    )
    action_counts = Counter((row["k"], row["last_updated_by"]) for row in merged)
    ambiguous_counts = Counter(row["k"] for row in ambiguous)
    preview_df = preview_literal(
        create_df(spark, target, TARGET_SCHEMA),
        create_df(spark, source, SOURCE_SCHEMA),
        SPEC,
    )
    assert_same_rows(
        preview_df.drop("target_rows", "source_rows"),
        [
            (
                key,
                action_counts[key, "old"],
                action_counts[key, "update"],
                ambiguous_counts[key],
                action_counts[key, "insert"],
            )
            for key in {row["k"] for row in target + source}
        ],
    )


def test_hot_key_on_both_sides_avoids_join_explosion(spark):
    df = spark.range(200_000).selectExpr(
        "1 AS k", "int(id) AS a", "'x' AS b", "1 AS load", "id AS seq"
    )
    preview_df = preview_literal(df, df, SPEC)
    assert "Partial" in get_final_plan(preview_df).partition("WindowGroupLimit")[2]
    assert collect_rows(preview_df) == [(1, 200_000, 200_000, 0, 200_000, 200_000, 0)]


def test_keyed_merge_is_idempotent(spark):
    target, source = generate_random_tables(6)
    source = create_df(spark, source, SOURCE_SCHEMA)
    merged_df = merge_keyed(
        create_df(spark, target, TARGET_SCHEMA), source, SPEC, resolve_now(NOW)
    )
    assert_same_rows(merge_keyed(merged_df, source, SPEC, resolve_now()), merged_df)


def test_compared_columns_must_be_updated():
    with pytest.raises(ValueError, match="must be updated"):
        MergeSpec(key=["k"], compared=["a"], updated=["b"], order=["seq"])


def make_merge_target(spark, target, store, **options):
    source_schema = create_df(spark, [], SOURCE_SCHEMA).schema
    return MergeTarget(
        create_df(spark, target, TARGET_SCHEMA),
        source_schema,
        store,
        SPEC,
        "load",
        now=NOW,
        **options,
    )


@pytest.mark.parametrize("literal", [False, True])
def test_split_late_and_redelivered_loads_match_single_batch(spark, store, literal):
    target, source = generate_random_tables(7)
    load_1, load_2, load_3 = (
        [row for row in source if row["load"] == load] for load in (1, 2, 3)
    )
    batches = {
        1: load_1[5:],
        2: load_2,
        3: load_3[::2],
        4: load_3[1::2],
        5: load_1 + load_2[:9],
    }
    for batch_id in (1, 1, 2, 3, 2, 4, 5):
        merge_target = make_merge_target(
            spark, target, store, literal=literal, fold_batches=2
        )
        merge_target.merge(create_df(spark, batches[batch_id], SOURCE_SCHEMA), batch_id)
    expected, _ = brute_force.merge(
        target, source, SPEC, NOW, literal=literal, step="load"
    )
    assert_same_rows(
        merge_target.table.read(), brute_force.project(expected, list(target[0]))
    )
    assert_same_rows(
        merge_target.late.read().select("seq"),
        brute_force.project(load_3[1::2] + load_1[:5], ["seq"]),
    )
    assert merge_target.keyless.read().count() == (
        0 if literal else sum(row["k"] is None for row in source)
    )


def test_late_rows_are_quarantined_when_replay_is_disabled(spark, store):
    target, source = generate_random_tables(8, loads=2)
    merge_target = make_merge_target(spark, target, store, literal=True, replay=False)
    load_1, load_2 = ([row for row in source if row["load"] == load] for load in (1, 2))
    for rows in (load_2, load_1):
        merge_target.merge(create_df(spark, rows, SOURCE_SCHEMA))
    expected, ambiguous = brute_force.merge(
        target, load_2, SPEC, NOW, literal=True, step="load"
    )
    assert_same_rows(
        merge_target.table.read(), brute_force.project(expected, list(target[0]))
    )
    ambiguous_df = merge_target.ambiguous.read().drop("merge_no")
    assert_same_rows(
        ambiguous_df, brute_force.project(ambiguous, ["name", "k", "load", "seq"])
    )
    assert merge_target.late.read().count() == len(load_1)


def test_small_batch_writes_only_rows_for_affected_keys(spark, store):
    source_df = create_df(
        spark,
        [{"k": 97 * n, "a": 1, "load": 1, "seq": n} for n in range(1000)],
        SOURCE_SCHEMA,
    )
    target_df = (
        spark.range(100_000)
        .selectExpr("int(id) AS k")
        .to(create_df(spark, [], TARGET_SCHEMA).schema)
    )
    merge_target = MergeTarget(target_df, source_df.schema, store, SPEC, "load")
    merge_target.merge(source_df)
    assert (
        merge_target.table.base.version(),
        merge_target.table.changes.read().count(),
    ) == (0, 1000)
    assert_same_rows(
        merge_target.table.read().groupBy("a").count(), [(1, 1000), (None, 99_000)]
    )


def test_purge_runs_only_after_merge_commits(spark, store):
    raw = LoadTable(spark, f"{store}/raw", SOURCE_SCHEMA, "load")
    target = make_merge_target(spark, [], store, literal=True)
    step = merge_then_purge(raw, target)
    raw.append(create_df(spark, [{"k": 1, "seq": 1}], SOURCE_SCHEMA), 1)

    with failing(target.table, "put"):
        step.run_once()
    assert (raw.read().count(), target.table.read().count()) == (1, 0)

    with failing(target.steps, "append"):
        step.run_once()
    raw.append(create_df(spark, [{"k": 2, "seq": 2}], SOURCE_SCHEMA), 2)
    with failing(raw, "truncate"):
        step.run_once()
    assert (raw.read().count(), target.table.read().count()) == (2, 2)

    for _ in range(2):
        step.run_once()
    assert (
        raw.read().count(),
        target.table.read().count(),
        target.history.read().count(),
    ) == (0, 2, 2)
    assert raw.read().schema == raw.schema


def test_load_that_arrives_during_a_merge_is_not_purged(spark, store):
    raw = LoadTable(spark, f"{store}/raw", SOURCE_SCHEMA, "load")
    target = make_merge_target(spark, [], store)
    raw.append(create_df(spark, [{"k": 1, "seq": 1}], SOURCE_SCHEMA), 1)
    late_df = create_df(spark, [{"k": 2, "seq": 2}], SOURCE_SCHEMA)
    merge_then_purge(raw, target, lambda _: raw.append(late_df, 2)).run_once()
    assert collect_rows(raw.read().select("load")) == [(2,)]
    merge_then_purge(raw, target).run_once()
    assert_same_rows(target.table.read().select("k"), [(1,), (2,)])
