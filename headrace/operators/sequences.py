"""Skew-safe ``lag``, ``lead`` and ``row_number`` for keys that are too large for one task.

A window sends all rows of a key to one task. When there is a hot key, the table is instead
range-partitioned into sorted slices of similar size, and the window runs per slice. Only the key at a
slice boundary can continue into the next slice, so one row per slice is enough to propagate values and
counts across boundaries. Each slice is a shuffle partition, which bounds the broadcast size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from headrace.operators.skew import hot_keys
from headrace.session import materialize


def sequences_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> Sequences:
    """Wrap ``df`` as one ordered sequence per key.

    ``order_by`` must not have ties within a key. The input is scanned for hot keys first, so
    materialize it if it is expensive to compute.
    """
    if hot_keys(df, keys) is None:
        return Sequences(df, keys, Window.partitionBy(*keys).orderBy(*order_by))
    window = Window.partitionBy("_slice", *keys).orderBy("_place")
    return SlicedSequences(_sorted_slices(df, [*keys, *order_by]), keys, window)


def numbered(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Add a global 1-based row number: the position within the slice plus the row count of earlier slices."""
    sliced_df = _sorted_slices(df, order_by)
    sizes_df = sliced_df.groupBy("_slice").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offset = F.sum("_rows").over(Window.orderBy("_slice")) - F.col("_last")
    joined_df = sliced_df.join(
        F.broadcast(sizes_df.select("_slice", offset.alias("_shift"))), "_slice"
    )
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(name)
    )


def _sorted_slices(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    # Spark picks range boundaries by sampling, so materialize to give every consumer the same slices.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    return materialize(indexed_df, "slices")


@dataclass(frozen=True)
class Sequences:
    """Ordered rows per key, where every key is small enough for a standard window."""

    frame: DataFrame
    keys: Sequence[str]
    window: WindowSpec

    def with_previous(self, name: str, *columns: str) -> Sequences:
        """Add a struct of ``columns`` from the previous row; null for a key's first row."""
        return self._with_neighbour(name, F.struct(*columns), 1)

    def with_next(self, name: str, *columns: str) -> Sequences:
        """Add a struct of ``columns`` from the next row; null for a key's last row."""
        return self._with_neighbour(name, F.struct(*columns), -1)

    def with_number(self, name: str) -> Sequences:
        """Add a 1-based row number within each key."""
        return replace(
            self,
            frame=self.frame.withColumn(
                name, F.row_number().over(self.window).cast("bigint")
            ),
        )

    def where(self, condition: Column) -> Sequences:
        """Filter by ``condition``. Subsequent operations see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.frame

    def _with_neighbour(self, name: str, value: Column, lag_offset: int) -> Sequences:
        return replace(
            self,
            frame=self.frame.withColumn(
                name, F.lag(value, lag_offset).over(self.window)
            ),
        )


class SlicedSequences(Sequences):
    """Ordered rows per key, where a key may span multiple slices."""

    def with_number(self, name: str) -> Sequences:
        last_keys_df = self.frame.groupBy("_slice").agg(
            F.max_by(self._key(), "_place").alias("_key")
        )
        last_key_rows_df = self.frame.join(F.broadcast(last_keys_df), "_slice").where(
            self._key() == F.col("_key")
        )
        running_count = F.sum("count").over(
            Window.partitionBy("_key").orderBy("_slice")
        )
        boundaries_df = (
            last_key_rows_df.groupBy("_slice", "_key")
            .count()
            .select("_slice", "_key", running_count.alias("_value"))
        )
        row_number = F.row_number().over(self.window) + F.coalesce(
            self._carried(), F.lit(0)
        )
        return replace(
            self,
            frame=self._with_carry(boundaries_df, 1)
            .withColumn(name, row_number)
            .drop("_carry"),
        )

    def where(self, condition: Column) -> Sequences:
        return replace(self, frame=materialize(self.frame.where(condition), "slices"))

    def rows(self) -> DataFrame:
        return self.frame.drop("_slice", "_place")

    def _with_neighbour(self, name: str, value: Column, lag_offset: int) -> Sequences:
        boundary_order = F.col("_place") * lag_offset
        boundaries_df = self.frame.groupBy("_slice").agg(
            F.max_by(self._key(), boundary_order).alias("_key"),
            F.max_by(value, boundary_order).alias("_value"),
        )
        adjacent_value = F.coalesce(
            F.lag(value, lag_offset).over(self.window), self._carried()
        )
        return replace(
            self,
            frame=self._with_carry(boundaries_df, lag_offset)
            .withColumn(name, adjacent_value)
            .drop("_carry"),
        )

    def _key(self) -> Column:
        return F.struct(F.lit(0), *self.keys)

    def _with_carry(self, boundaries_df: DataFrame, lag_offset: int) -> DataFrame:
        """Join each row to the adjacent slice's boundary key and value. ``boundaries_df`` has one row per slice."""
        adjacent_boundary = F.lag(F.struct("_key", "_value"), lag_offset).over(
            Window.orderBy("_slice")
        )
        return self.frame.join(
            F.broadcast(
                boundaries_df.select("_slice", adjacent_boundary.alias("_carry"))
            ),
            "_slice",
        )

    def _carried(self) -> Column:
        return F.when(F.col("_carry._key") == self._key(), F.col("_carry._value"))
