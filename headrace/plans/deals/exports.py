"""Read and load CSV deal exports, and sync them end to end into the opportunity table."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.plans.deals.merging import DEAL_MERGE_SPEC
from headrace.plans.inputs import (
    DEAL_SCHEMA,
    EXPORT_TIME,
    OPPORTUNITY,
    SFTP_FILES,
    resolve_run_time,
)
from headrace.session import materialize, resolve_output_folder
from headrace.sources.delimited import (
    CsvLayout,
    get_accepted_rows,
    read_csv,
    get_rejected_rows,
)
from headrace.sources.loader import CsvLoader
from headrace.sources.sftp import (
    ROOT,
    Server,
    filter_matching_files,
    mirror_folder,
    get_file_versions_table,
)
from headrace.sources.stage import RETAINED, Stage
from headrace.sources.tables import save_table
from headrace.streaming.flows import StreamingFlow, Poll
from headrace.streaming.merging import MergeTarget, merge_then_purge
from headrace.streaming.sinks import foreach_batch

log = logging.getLogger(__name__)

DEAL_CSV = CsvLayout(DEAL_SCHEMA)
POLL_INTERVAL = "1 minute"

# The fetch and load patterns match a substring of the file name; the purge pattern matches the full staged path.
FETCH_PATTERN = "opp"
LOAD_PATTERN = "csv"
STAGE_FOLDER = "sftpdir"
PURGE_PATTERN = ".*sftpdir/opp.*"


def filter_csv_files(file_versions: DataFrame) -> DataFrame:
    """Return every version of each CSV file, in any remote folder."""
    return file_versions.where(F.col("file_name").contains(LOAD_PATTERN))


class ExportIngest:
    """Copies new exports from a stream of file versions to ``stage`` every minute and loads the staged files."""

    def __init__(
        self, file_versions: DataFrame, store: str, now: datetime | None = None
    ) -> None:
        self.stage = Stage(file_versions.sparkSession, f"{store}/stage")
        self.loader = CsvLoader(file_versions.sparkSession, store, DEAL_CSV, now)
        exports = filter_matching_files(
            file_versions, ROOT, FETCH_PATTERN, LOAD_PATTERN
        )
        self.step = foreach_batch(
            exports, self._ingest, f"{store}/checkpoints/ingest", POLL_INTERVAL
        )

    def purge_stage(self, load_id: int, pattern: str = PURGE_PATTERN) -> DataFrame:
        """Purge the staged files that match ``pattern`` and were read by the loads up to ``load_id``."""
        return self.stage.purge(self.loader.files_loaded_by(load_id), pattern)

    def _ingest(self, files: DataFrame, batch_id: int) -> None:
        staged = self.stage.put(
            self.loader.unseen(files), STAGE_FOLDER, keep_versions=True
        )
        run_no = self.loader.load(self.stage.read(staged, streamed=True))
        log.info(
            "Load %d is done; its files are listed in %s",
            run_no,
            self.loader.history.path,
        )


class OpportunitySync(StreamingFlow):
    """Ingests exports, merges them file by file into ``deals``, and purges the merged source data.

    Raw rows are not retained after merging, so a file that arrives after one with a higher ID cannot be
    replayed in order. Its rows are quarantined in ``deals.late``.
    """

    def __init__(
        self,
        file_versions: DataFrame,
        initial: DataFrame,
        store: str,
        now: datetime | None = None,
    ) -> None:
        self.ingest = ExportIngest(file_versions, store, now)
        raw = self.ingest.loader.raw
        spec = replace(DEAL_MERGE_SPEC, order=("file_id", "line_no"))
        self.deals = MergeTarget(
            initial, raw.schema, store, spec, "file_id", replay=False, now=now
        )
        super().__init__(
            self.ingest.step, merge_then_purge(raw, self.deals, self.ingest.purge_stage)
        )


def _build_file_listing_stream(
    spark: SparkSession,
    data_dir: str,
    server: Server | None,
    store: str,
    ordered: bool = False,
) -> tuple[DataFrame, list[Poll]]:
    """Return the file version stream and polling step for ``server``, or the recorded stream if it is None."""
    if server is None:
        return SFTP_FILES.stream(spark, data_dir, ordered=ordered), []
    mirror = get_file_versions_table(spark, f"{store}/sightings")
    return mirror.stream(), [
        Poll(
            spark,
            lambda: mirror_folder(server, ROOT, FETCH_PATTERN, mirror),
            POLL_INTERVAL,
        )
    ]


def opps_csv_read(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Parse plain and compressed exports into typed rows. Rejected lines and files go to ``csv_rejects``."""
    lines = materialize(
        read_csv(
            filter_csv_files(SFTP_FILES.read(spark, data_dir)), DEAL_CSV, all_cores=True
        ),
        "csv-lines",
    )
    save_table(
        get_rejected_rows(lines), f"{resolve_output_folder(spark, store)}/csv_rejects"
    )
    return get_accepted_rows(lines)


def opps_csv_rejects(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return the rejected lines and files with their rejection reasons, and write them to ``csv_rejects``."""
    rejects = get_rejected_rows(
        read_csv(
            filter_csv_files(SFTP_FILES.read(spark, data_dir)), DEAL_CSV, all_cores=True
        )
    )
    return save_table(rejects, f"{resolve_output_folder(spark, store)}/csv_rejects")


def load_new_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Incrementally load new CSV files into the raw table, and return that table."""
    loader = CsvLoader(spark, resolve_output_folder(spark, store), DEAL_CSV, now)
    loader.load(filter_csv_files(SFTP_FILES.read(spark, data_dir)))
    return loader.raw.read()


def opps_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    server: Server | None = None,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
    continuous: bool = False,
) -> DataFrame:
    """Poll the remote folder, stage each new export, and append it to the raw table.

    Invalid lines and files go to the ``rejects`` table, and every file is recorded in ``load_history``.
    Recorded file versions simulate the remote folder unless a ``server`` is given.
    """
    store = resolve_output_folder(spark, store)
    file_versions, poll_steps = _build_file_listing_stream(
        spark, data_dir, server, store
    )
    ingest = ExportIngest(file_versions, store, resolve_run_time(now, continuous))
    StreamingFlow(*poll_steps, ingest.step).run(continuous=continuous)
    return ingest.loader.raw.read().drop("load_id", "loaded_at")


def purge_loaded_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = PURGE_PATTERN,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Ingest pending remote exports, then purge and list the loaded files that match ``pattern``.

    A file is ``removed`` if its data was deleted. A file staged by an earlier run is ``retained`` at its location.
    """
    ingest = ExportIngest(
        SFTP_FILES.stream(spark, data_dir), resolve_output_folder(spark, store), now
    )
    ingest.step.run_once()
    purged = ingest.purge_stage(ingest.loader.last_run(), pattern)
    location = F.when(
        F.col("outcome") == RETAINED,
        F.concat(F.lit(f"{ingest.stage.path}/"), "location"),
    )
    return purged.select(
        "staged_path", "file_id", "byte_count", "outcome", location.alias("retained_at")
    )


def opportunity_sync_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    server: Server | None = None,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
    continuous: bool = False,
) -> DataFrame:
    """Fetch and load remote exports, merge changed deals, and purge the merged source data.

    Invalid lines and files go to the ``rejects`` table, and rows with a null key to ``keyless``. If a
    ``server`` is given, it is polled every minute; otherwise recorded file versions simulate the remote folder.
    """
    store = resolve_output_folder(spark, store)
    file_versions, poll_steps = _build_file_listing_stream(
        spark, data_dir, server, store, ordered=True
    )
    sync = OpportunitySync(
        file_versions,
        OPPORTUNITY.read(spark, data_dir),
        store,
        resolve_run_time(now, continuous),
    )
    StreamingFlow(*poll_steps, *sync.steps).run(continuous=continuous)
    return sync.deals.table.read()
