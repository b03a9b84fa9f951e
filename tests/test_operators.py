from __future__ import annotations

import random
import sys
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from headrace.operators.chains import trace_roots
from headrace.operators.evaluation import with_columns_no_pushdown, repartition_if_small
from headrace.operators.gaps import find_gaps
from headrace.operators.joins import skew_safe_join
from headrace.operators.latest import latest_per_key
from headrace.operators.python_rows import expand_rows
from headrace.operators.sequences import SlicedSequences, sequences_by_key
from headrace.operators.skew import HOT_KEY_SETTING, hot_keys
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_rows,
    settings,
)

# Simulate a large dataset on small inputs by disabling broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    HOT_KEY_SETTING: "20",
}


def get_largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def skewed_df(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_without_partition_skew(spark, how):
    lookup_df = spark.range(0, 6000, 7).selectExpr("int(id) AS k", "-id AS found")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = skew_safe_join(skewed_df(spark), lookup_df, ["k"], how)
        assert "SortMergeJoin" in get_final_plan(joined_df)
        assert get_largest_partition_fraction(joined_df) < 0.15
        assert_same_rows(joined_df, skewed_df(spark).join(lookup_df, "k", how))


def test_salted_join_supports_dotted_column_names_and_map_types(spark):
    df = skewed_df(spark).selectExpr("k", "struct(map('id', id)) AS `meta.data`")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = skew_safe_join(df, spark.range(9).toDF("k"), ["k"])
        assert get_largest_partition_fraction(joined_df) < 0.15
        assert_same_rows(joined_df, df)


def test_salt_count_scales_with_hot_key_frequency(spark):
    df = spark.range(135_000).selectExpr("if(id < 90000, -1, id % 1500) AS k")
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            hot_keys(df, ["k"]).groupBy("_salts").count(), [(2, 1500), (4501, 1)]
        )


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_final_plan(
        skew_safe_join(skewed_df(spark), spark.range(9).toDF("k"), ["k"])
    )


def test_aqe_splits_partitions_skewed_by_duplicate_rows(spark):
    duplicates_df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, id, 7) AS k"
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, LARGE_DATA_CONF | low_threshold_conf):
        joined_df = skew_safe_join(
            duplicates_df, duplicates_df.groupBy("k").count(), ["k"]
        )
        assert "skew=true" in get_final_plan(joined_df.groupBy("k").agg(F.sum("count")))


@pytest.mark.parametrize("keys", [["k"], []])
def test_sliced_sequences_match_regular_window_functions(spark, keys):
    def apply_window_ops(sequences):
        filtered = sequences.with_previous("before", "id").where(F.hash("id") % 5 > 0)
        return filtered.with_number("number").with_next("after", "id", "k").rows()

    unsliced = sequences_by_key(skewed_df(spark), keys, [F.desc("id")])
    with settings(spark, LARGE_DATA_CONF):
        sliced = sequences_by_key(skewed_df(spark), keys, [F.desc("id")])
        assert isinstance(sliced, SlicedSequences) and not isinstance(
            unsliced, SlicedSequences
        )
        assert (
            sliced.frame.groupBy("_slice").count().agg(F.max("count")).first()[0] < 600
        )
        assert_same_rows(apply_window_ops(sliced), apply_window_ops(unsliced))


def test_sequences_continue_across_slices_emptied_by_filter(spark):
    with settings(spark, LARGE_DATA_CONF):
        filtered = sequences_by_key(spark.range(1000), [], ["id"]).where(
            F.col("id").isin(0, 999)
        )
        df = filtered.with_number("number").with_previous("before", "id").rows()
        assert_same_rows(
            df.select("id", "number", "before.id"), [(0, 1, None), (999, 2, 0)]
        )


def test_find_gaps_matches_sorted_list_reference(spark):
    rng = random.Random(1)
    starts = [-(2**44) - 70, -70, 2**24 - 70, 2**44 - 70, 2**62]
    values_by_key = {
        key: [
            rng.choice(starts[: key % 5 + 1]) + rng.randrange(140)
            for _ in range(rng.choice([1, 5, 400]))
        ]
        for key in range(60)
    } | {-1: list(range(-64, 128)), -2: [63], -3: [2**63 - 1, 2**63 - 3]}
    expected = []
    for key, values in values_by_key.items():
        distinct = sorted(set(values))
        gaps = [high - low - 1 for low, high in pairwise(distinct)]
        expected.append(
            (
                key,
                len(values),
                len(distinct),
                distinct[0],
                distinct[-1],
                max(gaps, default=0),
                sum(gaps),
            )
        )
    df = create_df(
        spark,
        [
            (key, value)
            for key in values_by_key
            for value in [*values_by_key[key], None]
        ],
        "k int, v bigint",
    )
    assert_same_rows(find_gaps(df, ["k"], "v"), expected)


@pytest.mark.parametrize("scale", [{}, LARGE_DATA_CONF])
def test_trace_roots_matches_iterative_traversal(spark, scale):
    rng = random.Random(2)
    parents = {
        n: rng.choices([n - 1, 5, rng.randrange(330), None], [12, 6, 2, 1])[0]
        for n in range(300)
    }
    parents |= {5: 4, 4: None, 298: 299, 299: 298}
    expected = []
    for start in parents:
        path = [start]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        expected.append(
            (start, path[-1], len(path) - 1)
            if len(path) <= len(parents)
            else (start, None, None)
        )
    with settings(spark, scale):
        roots_df = trace_roots(
            create_df(spark, parents.items(), "id int, parent int"), "id", "parent"
        )
        assert_same_rows(roots_df.select("id", "root.id", "depth"), expected)


def test_latest_per_key_uses_partial_aggregation(spark):
    df = create_df(
        spark,
        [(1, None, "a"), (1, 2, None), (None, 1, "b"), (2, None, "c")],
        "k int, at int, v string",
    )
    latest_df = latest_per_key(df, ["k"], ["at"], count_as="n")
    assert "partial_max_by" in get_final_plan(latest_df)
    assert_same_rows(latest_df, [(1, 2, None, 2), (None, 1, "b", 1), (2, None, "c", 1)])


def test_filters_do_not_recompute_no_pushdown_columns(spark):
    hashed_df = with_columns_no_pushdown(
        spark.range(9), digest=F.md5(F.col("id").cast("string"))
    )
    assert (
        get_final_plan(hashed_df.where("digest > '3' AND digest < 'c'")).count("md5(")
        == 1
    )


def test_only_small_inputs_are_repartitioned(spark):
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df) is large_df
    assert (
        repartition_if_small(spark.range(0, 99, 1, 1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_expand_rows_preserves_passthrough_columns_across_batches(spark):
    df = create_df(
        spark, [("a", 3), (None, 2), ("c", 0)], "name string, n int"
    ).coalesce(1)
    expanded_df = expand_rows(
        df, lambda n: [(i,) for i in range(n)], ["n"], "i int", batch_rows=2
    )
    assert collect_rows(expanded_df) == [
        ("a", 0),
        ("a", 1),
        ("a", 2),
        (None, 0),
        (None, 1),
    ]


def test_expand_rows_emits_large_rows_in_small_batches(spark):
    def generate_chunks(count):
        chunk = bytes(1024 * 1024)
        for index in range(count):
            yield index, chunk, sys.getrefcount(chunk)

    expanded_df = expand_rows(
        create_df(spark, [(40,)], "n int"),
        generate_chunks,
        ["n"],
        "i int, piece binary, held int",
    )
    indices, sizes, ref_counts = zip(
        *collect_rows(expanded_df.select("i", F.length("piece"), "held"))
    )
    assert (indices, set(sizes)) == (tuple(range(40)), {1024 * 1024})
    assert max(ref_counts) < 10
