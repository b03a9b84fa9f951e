"""Poll a remote folder for new and modified exports."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.operators.latest import latest_per_key
from headrace.plans.deals.exports import (
    DEAL_CSV,
    FETCH_PATTERN,
    POLL_INTERVAL,
    STAGE_FOLDER,
    filter_csv_files,
)
from headrace.plans.inputs import EXPORT_TIME, SFTP_FILES, resolve_run_time
from headrace.session import materialize, resolve_output_folder
from headrace.sources.loader import CsvLoader
from headrace.sources.sftp import ROOT, RecordedServer, Server
from headrace.sources.stage import COPY_SCHEMA, Stage
from headrace.sources.tables import LoadTable
from headrace.streaming.flows import StreamingFlow, Poll

log = logging.getLogger(__name__)

TRANSFER_SCHEMA = f"""poll_no int, file_id bigint, file_name string, size_bytes bigint, modified_at timestamp_ntz,
    reason string, staged_path string, {COPY_SCHEMA}"""


class ExportPoller(StreamingFlow):
    """Polls ``server`` every minute, stages new and modified files, and loads the CSV files among them.

    A file is modified if its size or modification time differs from its last staged copy. Every attempt is
    logged in ``transfers``. Failed transfers have a null ``staged_path`` and are retried on the next poll.
    The poll number is the ``load_id`` of its rows in ``loader.raw``, which a downstream merge can consume.
    """

    def __init__(
        self,
        spark: SparkSession,
        server: Server,
        store: str,
        *,
        remote_dir: str = ROOT,
        pattern: str = FETCH_PATTERN,
        stage_folder: str = STAGE_FOLDER,
        now: datetime | None = None,
    ) -> None:
        self.server = server
        self._remote_dir = remote_dir
        self._pattern = pattern
        self._stage_folder = stage_folder
        self.stage = Stage(spark, f"{store}/stage")
        self.loader = CsvLoader(spark, store, DEAL_CSV, now)
        self.transfers = LoadTable(
            spark, f"{store}/transfers", TRANSFER_SCHEMA, "poll_no"
        )
        super().__init__(Poll(spark, self._poll, POLL_INTERVAL))

    def copies(self) -> DataFrame:
        """Return one row per successful file transfer, with the number of rows loaded."""
        load_counts = self.loader.history.read().select(
            "file_id", F.col("run_no").alias("poll_no"), "rows_loaded"
        )
        transfers = (
            self._copied()
            .join(load_counts, ["poll_no", "file_id"], "left")
            .fillna(0, ["rows_loaded"])
        )
        return transfers.select(
            "poll_no", "staged_path", "file_id", "reason", "content_md5", "rows_loaded"
        )

    def _copied(self, after_poll_no: int = 0) -> DataFrame:
        return self.transfers.read(after_poll_no).where(
            F.col("staged_path").isNotNull()
        )

    def _poll(self) -> None:
        poll_no = self.loader.last_run() + 1
        if poll_no > self.transfers.last():
            self._transfer(poll_no)
        self.loader.load(
            self.stage.read(filter_csv_files(self._copied(poll_no - 1)), streamed=True)
        )
        log.info(
            "Poll %d is done; its transfers are listed in %s",
            poll_no,
            self.transfers.path,
        )

    def _transfer(self, poll_no: int) -> None:
        metadata = F.struct("size_bytes", "modified_at")
        history = self._copied().select("file_name", "poll_no", metadata.alias("was"))
        latest = latest_per_key(history, ["file_name"], ["poll_no"])
        listing = self.server.listing(self._remote_dir, self._pattern).join(
            latest.drop("poll_no"), "file_name", "left"
        )
        reason = F.when(F.col("was").isNull(), "new").otherwise("rewritten")
        changed = materialize(
            listing.where(~metadata.eqNullSafe(F.col("was"))).withColumn(
                "reason", reason
            ),
            "changed",
        )
        if not changed.isEmpty():
            files = self.server.download(changed, self.stage.log.read())
            staged = self.stage.put(
                files.where("transferred"), self._stage_folder
            ).drop("file_name", "modified_at")
            attempts = files.select(
                "file_id", "file_name", "size_bytes", "modified_at", "reason"
            ).distinct()
            self.transfers.append(attempts.join(staged, "file_id", "left"), poll_no)


def poll_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    remote_dir: str = ROOT,
    pattern: str = FETCH_PATTERN,
    stage_folder: str = STAGE_FOLDER,
    server: Server | None = None,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
    continuous: bool = False,
) -> DataFrame:
    """Stage and load new and modified files from a remote folder, and return all successful transfers so far.

    By default, recorded file versions simulate the server.
    """
    server = server or RecordedServer(SFTP_FILES.read(spark, data_dir))
    store = resolve_output_folder(spark, store)
    options = {
        "remote_dir": remote_dir,
        "pattern": pattern,
        "stage_folder": stage_folder,
    }
    poller = ExportPoller(
        spark, server, store, **options, now=resolve_run_time(now, continuous)
    )
    poller.run(continuous=continuous)
    return poller.copies()
