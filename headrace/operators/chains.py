"""Root resolution for parent-child hierarchies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.operators.joins import fits_broadcast, skew_safe_join
from headrace.session import materialize

# A broadcast jump needs no shuffle and is cheaper than another iteration, so small tables do several per iteration.
BROADCAST_JUMPS = 3


def trace_roots(
    df: DataFrame, key: str, parent: str, root_columns: Sequence[str] = ()
) -> DataFrame:
    """Follow ``parent`` from each unique ``key`` to its root, a row whose parent is null or missing.

    Adds ``depth`` and a ``root`` struct containing the root's key, parent and ``root_columns``. Both
    are null for rows whose parent chain leads into a cycle.

    Uses pointer jumping: each row tracks its furthest known ancestor and then follows that ancestor's
    pointer. Each iteration doubles the distance covered, so a chain of a billion rows takes 30.
    Every iteration is materialized to shared storage and processes only unresolved rows.
    """
    ancestor = F.struct(key, parent, *root_columns).alias("top")
    initial_state = F.struct(
        ancestor,
        F.lit(0).cast("bigint").alias("depth"),
        F.col(parent).isNotNull().alias("climbing"),
    )
    is_unresolved = F.col("_reach.climbing")
    active_df = df.withColumn("_reach", initial_state)
    resolved_df = active_df.limit(0)
    unresolved_count = None
    while True:
        pointers_df = resolved_df.unionByName(active_df).select(
            F.col(key).alias("_to"), F.col("_reach").alias("_next")
        )
        resolved_df = resolved_df.unionByName(active_df.where(~is_unresolved))
        active_df = active_df.where(is_unresolved)
        for _ in range(BROADCAST_JUMPS if fits_broadcast(pointers_df) else 1):
            active_df = _jump_pointers(active_df, pointers_df, key, parent)
        active_df = materialize(active_df, "chains")
        # Each iteration resolves at least the shallowest acyclic row, so no progress means only cycles remain.
        previous_count = unresolved_count
        unresolved_count = active_df.where(is_unresolved).count()
        if unresolved_count in (0, previous_count):
            break
    result_columns = {
        "root": F.when(~is_unresolved, F.col("_reach.top")),
        "depth": F.when(~is_unresolved, F.col("_reach.depth")),
    }
    return resolved_df.unionByName(active_df).withColumns(result_columns).drop("_reach")


def _jump_pointers(
    df: DataFrame, pointers_df: DataFrame, key: str, parent: str
) -> DataFrame:
    state = F.col("_reach")
    ancestor_state = F.col("_next")
    # Resolved rows join on their own key to avoid skew; the joined value is ignored.
    join_key = F.when(state["climbing"], state["top"][parent]).otherwise(F.col(key))
    new_state = (
        F.when(~state["climbing"], state)
        .when(ancestor_state.isNull(), state.withField("climbing", F.lit(False)))
        .otherwise(
            ancestor_state.withField(
                "depth", state["depth"] + 1 + ancestor_state["depth"]
            )
        )
    )
    joined_df = skew_safe_join(df.withColumn("_to", join_key), pointers_df, ["_to"])
    return joined_df.withColumn("_reach", new_state).select(*df.columns)
