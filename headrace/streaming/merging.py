"""Incrementally merge batches of source rows into a stored target table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from headrace.functions.times import resolve_now
from headrace.operators.merge import MergeSpec, merge_keyed, merge_literal
from headrace.session import materialize
from headrace.sources.tables import LoadTable
from headrace.streaming.flows import Poll
from headrace.streaming.upserts import UpsertTable

log = logging.getLogger(__name__)


class MergeTarget:
    """Manages the merge target ``table``, seeded from ``initial`` unless it already exists in ``store``.

    Source rows are applied in order of the ``step`` column, and ``steps`` records the values already
    applied. Each batch only writes rows for the keys it contains.

    A source row whose step is at or before the latest applied step is recorded in ``late``. With ``replay``,
    merged source rows are kept in ``history``: redelivered rows are ignored, and keys with late rows are
    merged again in the correct order, so the result is independent of batching and arrival order. Without
    ``replay``, late rows are not applied to the target.

    A keyed merge quarantines source rows with a missing key in ``keyless``. A literal merge records target
    rows matched by multiple source rows of one step in ``ambiguous``, and records them again on replay.
    """

    def __init__(
        self,
        initial: DataFrame,
        source_schema: StructType,
        store: str,
        spec: MergeSpec,
        step: str,
        *,
        literal: bool = False,
        replay: bool = True,
        now: datetime | None = None,
        **compaction_options: float,
    ) -> None:
        spark = initial.sparkSession
        self._spec = spec
        self._step = step
        self._literal = literal
        self._replay = replay
        self._now = now
        self.table = UpsertTable(
            spark, f"{store}/merged", initial.schema, spec.key, **compaction_options
        )

        def create_log_table(name: str, fields: list[StructField]) -> LoadTable:
            return LoadTable(
                spark,
                f"{store}/{name}",
                StructType(fields[:]).add("merge_no", "long"),
                "merge_no",
            )

        self.keyless, self.late, self.history = (
            create_log_table(name, source_schema.fields)
            for name in ("keyless", "late", "merge_history")
        )
        fixed_fields = initial.select(*spec.fixed_columns(initial)).schema.fields
        self.ambiguous = create_log_table(
            "ambiguous", fixed_fields + [source_schema[name] for name in spec.order]
        )
        self.steps = create_log_table("merged_steps", [source_schema[step]])
        if self.table.last() < 0:
            self.table.put(initial, 0)

    def last(self) -> int:
        """Return the ID of the last merged batch. The initial rows are batch 0."""
        return max(self.steps.last(), 0)

    def merge(self, source: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch atomically and idempotently. Batch IDs start at 1."""
        batch_id = self.last() + 1 if batch_id is None else batch_id
        if batch_id <= self.last():
            return
        if batch_id > self.table.last():
            self._apply(source, batch_id)
        self.steps.append(
            source.select(self._step).distinct(), batch_id, keep_empty=True
        )

    def merge_appended(self, raw_table: LoadTable, max_loads: int = 64) -> None:
        """Merge the pending loads of ``raw_table``, up to ``max_loads`` per batch."""
        while pending_loads := raw_table.loads(after=self.last()):
            # Recover an interrupted batch's ID from its partial writes so it is retried with the same loads.
            last_started = max(
                table.last()
                for table in (
                    self.table,
                    self.late,
                    self.history,
                    self.keyless,
                    self.ambiguous,
                )
            )
            batch_id = (
                last_started
                if last_started > self.last()
                else pending_loads[:max_loads][-1]
            )
            self.merge(raw_table.read(self.last(), batch_id), batch_id)

    def purge_merged(self, raw_table: LoadTable) -> list[str]:
        """Purge merged loads from ``raw_table`` and return the paths of partitions retained on disk.

        Purging is idempotent. Loads that failed to merge or arrived in the meantime are kept.
        """
        return raw_table.truncate(through=self.last())

    def _apply(self, source: DataFrame, batch_id: int) -> None:
        spec = self._spec
        table = self.table
        now = resolve_now(self._now)
        target = table.read()
        replay_rows = source.limit(0)
        latest_step = (
            self.steps.read().agg(F.max(self._step)).first()[0] if self.last() else None
        )
        is_late = F.col(self._step) <= F.lit(latest_step)
        if latest_step is not None and not source.where(is_late).isEmpty():
            late_rows = source.where(is_late)
            source = source.where(~is_late)
            late_rows = materialize(
                late_rows.join(
                    self.history.read(through=batch_id - 1),
                    list(spec.order),
                    "left_anti",
                ),
                "late",
            )
            self.late.append(late_rows, batch_id)
            log.warning(
                "Batch %d has rows of steps that were merged before; see %s.",
                batch_id,
                self.late.path,
            )
            if self._replay:
                base_version = self._replay_start(late_rows)
                source = source.unionByName(late_rows)
                target = table.matching(target, late_rows, "left_anti")
                target = target.union(
                    table.matching(table.base.read(base_version), late_rows)
                )
                replay_rows = table.matching(
                    self.history.read(base_version, batch_id - 1), late_rows
                ).select(*source.columns)
        if self._replay:
            self.history.append(source, batch_id)

        affected_rows = table.matching(target, source)
        changes = source.union(replay_rows)
        if self._literal:
            merged, ambiguous = merge_literal(
                affected_rows, changes, spec, now, step=self._step
            )
            self.ambiguous.append(ambiguous, batch_id)
        else:
            self.keyless.append(source.where(~spec.has_key()), batch_id)
            merged = merge_keyed(
                affected_rows.where(spec.has_key()), changes, spec, now, step=self._step
            )
        table.put(merged, batch_id)

    def _replay_start(self, late_rows: DataFrame) -> int:
        """Return the latest compacted version if all its steps precede those to replay, else the initial version."""
        compacted_version = self.table.base.version()
        replay_steps = (
            self.steps.read(after=compacted_version)
            .select(self._step)
            .union(late_rows.select(self._step))
        )
        min_step = replay_steps.agg(F.min(self._step)).scalar()
        return (
            compacted_version
            if compacted_version
            and self.steps.read(through=compacted_version)
            .where(F.col(self._step) >= min_step)
            .isEmpty()
            else 0
        )


def merge_then_purge(
    raw_table: LoadTable,
    target: MergeTarget,
    purge_source_files: Callable[[int], object] | None = None,
) -> Poll:
    """Return a polling step that merges new loads from ``raw_table`` and then purges them.

    After a restart between merge and purge, the loads are purged without being merged again.
    ``purge_source_files`` is called with the last merged load ID to clean up the files those rows came from.
    """

    def run() -> None:
        if raw_table.loads():
            target.merge_appended(raw_table)
            if purge_source_files:
                purge_source_files(target.last())
            target.purge_merged(raw_table)

    return Poll(raw_table.spark, run)
