"""Idempotent CSV loading: no file version is loaded more than once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import resolve_now
from headrace.operators.joins import skew_safe_join
from headrace.session import materialize, scratch_space
from headrace.sources.delimited import (
    CsvLayout,
    get_accepted_rows,
    summarize_file_outcomes,
    read_csv,
    get_rejected_rows,
)
from headrace.sources.tables import LoadTable

LOAD_COLUMNS = "load_id bigint, loaded_at timestamp_ntz"
HISTORY_SCHEMA = """file_id bigint, file_name string, run_no int, outcome string, rows_loaded bigint,
    rows_rejected bigint"""


class CsvLoader:
    """Records new files in ``history``, and appends rejected rows to ``quarantine`` and accepted rows to ``raw``.

    New files are identified from the load history, so truncating the raw table does not cause a reload.
    Each run adds a partition to the three tables, in the order above. An interrupted run is completed by
    the next run, whose input must include the interrupted run's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        layout: CsvLayout,
        now: datetime | None = None,
    ) -> None:
        self._layout, self._now = layout, now
        line_key_schema = "file_id bigint, line_no bigint"
        self.raw = LoadTable(
            spark, f"{store}/raw", f"{line_key_schema}, {layout.schema}, {LOAD_COLUMNS}"
        )
        self.quarantine = LoadTable(
            spark,
            f"{store}/rejects",
            f"{line_key_schema}, file_name string, reason string, raw_line string, {LOAD_COLUMNS}",
        )
        self.history = LoadTable(
            spark, f"{store}/load_history", HISTORY_SCHEMA, "run_no"
        )

    def last_run(self) -> int:
        """Return the number of the last completed run, or 0 if there is none."""
        return max(self.raw.last(), 0)

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Return the rows of ``files_df`` whose ``file_id`` has not been loaded by a completed run."""
        loaded_ids_df = self.history.read(through=self.last_run()).select("file_id")
        return skew_safe_join(files_df, loaded_ids_df, ["file_id"], "left_anti")

    def load(self, files_df: DataFrame) -> int:
        """Load the new files in ``files_df`` and return the run number, which is also the ``load_id``."""
        if self.history.last() > self.last_run():
            pending_ids_df = self.history.read(after=self.last_run()).select("file_id")
            if not pending_ids_df.join(files_df, "file_id", "left_anti").isEmpty():
                raise FileNotFoundError(
                    f"Run {self.history.last()} of {self.history.path} needs its files to finish."
                )
            self._run(
                skew_safe_join(files_df, pending_ids_df, ["file_id"], "left_semi")
            )
            if self.unseen(files_df).isEmpty():
                return self.last_run()
        return self._run(self.unseen(files_df))

    def files_loaded_by(self, run_no: int) -> DataFrame:
        """Return the history rows of successfully loaded files from completed runs through ``run_no``."""
        return self.history.read(through=min(run_no, self.last_run())).where(
            F.col("outcome") == "loaded"
        )

    def _run(self, files_df: DataFrame) -> int:
        run_no = self.last_run() + 1
        accepted_df = self.raw.read(through=-1)
        with scratch_space():
            if not files_df.isEmpty():
                parsed_df = read_csv(files_df, self._layout).withColumn(
                    "loaded_at", resolve_now(self._now)
                )
                lines_df = materialize(parsed_df, "csv-lines")
                self.history.append(summarize_file_outcomes(lines_df), run_no)
                self.quarantine.append(get_rejected_rows(lines_df, "loaded_at"), run_no)
                accepted_df = get_accepted_rows(lines_df, "loaded_at")
            self.raw.append(accepted_df, run_no, keep_empty=True)
        return run_no
