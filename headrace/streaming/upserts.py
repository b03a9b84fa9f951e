"""Merge-on-read upserts on plain Parquet: append each batch's changed rows and compact periodically."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.operators.evaluation import estimated_bytes
from headrace.operators.joins import skew_safe_join, materialize_lookup
from headrace.sources.tables import LoadTable, ReplacedTable, table_name

FOLD_BATCHES, FOLD_SHARE = 64, 0.25


class UpsertTable:
    """A table in which each batch replaces all existing rows with matching keys. Key matching is null-safe.

    A batch writes only its own rows, as a partition of ``changes``. Changes are compacted into a new version
    of ``base`` once they reach ``fold_share`` of its size or ``fold_batches`` partitions, so the first
    write does not lock in the file layout. The view ``table_name(path)`` exposes the current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        fold_batches: int = FOLD_BATCHES,
        fold_share: float = FOLD_SHARE,
    ) -> None:
        self.path = path
        self.keys = list(keys)
        self._fold_batches = fold_batches
        self._fold_share = fold_share
        self.base = ReplacedTable(spark, f"{path}/base", schema)
        self.schema = self.base.schema
        self.changes = LoadTable(
            spark, f"{path}/changes", self.schema[:].add("batch", "long"), "batch"
        )
        if self.last() >= 0:
            self.read().createOrReplaceTempView(table_name(path))

    def last(self) -> int:
        """Return the ID of the last non-empty batch, or -1 if there is none."""
        return max(self.base.version(), self.changes.last())

    def read(self) -> DataFrame:
        """Return the current rows, merging uncompacted changes with the base table."""
        base_version = self.base.version()
        base_df = self.base.read(base_version)
        batch_ids = self.changes.loads(after=base_version)
        if not batch_ids:
            return base_df
        changes_df = self._keyed(self.changes.read(base_version, batch_ids[-1]))
        latest_df = changes_df.groupBy("_key").agg(F.max("batch").alias("batch"))
        upserts_df = (
            skew_safe_join(changes_df, latest_df, ["_key", "batch"], "left_semi")
            if batch_ids[1:]
            else changes_df
        )
        unchanged_df = skew_safe_join(
            self._keyed(base_df), latest_df.drop("batch"), ["_key"], "left_anti"
        )
        return unchanged_df.select(*self.schema.names).union(
            upserts_df.select(*self.schema.names)
        )

    def matching(
        self, df: DataFrame, other_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is in ``other_df``, or the unmatched rows with ``left_anti``."""
        keys_df = materialize_lookup(
            self._keyed(other_df.to(self.schema)).select("_key").distinct()
        )
        return skew_safe_join(self._keyed(df), keys_df, ["_key"], how).select(
            *df.columns
        )

    def put(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, replacing all rows with matching keys. An already committed batch ID is skipped."""
        last_batch_id = self.last()
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if last_batch_id < 0:
            self.base.replace(df, batch_id)
        elif batch_id > last_batch_id:
            self.changes.append(df, batch_id)
            self._fold_if_due()
        self.read().createOrReplaceTempView(table_name(self.path))

    def accumulate(
        self,
        partial_df: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None,
    ) -> None:
        """Merge a batch's partial aggregate into the stored aggregate; ``agg_fn`` combines rows with the same key.

        The table is the only state. Nothing is evicted, so late data is never dropped.
        """
        if self.last() < 0:
            self.put(partial_df, batch_id)
        elif batch_id is None or batch_id > self.last():
            partial_df = materialize_lookup(partial_df)
            self.put(
                agg_fn(self.matching(self.read(), partial_df).unionByName(partial_df)),
                batch_id,
            )

    def _keyed(self, df: DataFrame) -> DataFrame:
        key_cols = [
            F.col(name).cast(self.schema[name].dataType).alias(name)
            for name in self.keys
        ]
        return df.withColumn("_key", F.struct(*key_cols))

    def _fold_if_due(self) -> None:
        base_version = self.base.version()
        batch_ids = self.changes.loads(after=base_version)
        is_large = estimated_bytes(
            self.changes.read(base_version)
        ) > self._fold_share * estimated_bytes(self.base.read())
        if len(batch_ids) >= self._fold_batches or batch_ids[1:] and is_large:
            self.base.replace(self.read(), batch_ids[-1])
            self.base.expire(self.changes.release(batch_ids[-1]))
