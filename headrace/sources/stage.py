"""A staging area for unmodified copies of remote files, written, read and deleted on the executors."""

from __future__ import annotations

import hashlib
import logging
import threading
import uuid
from contextlib import nullcontext, suppress
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.text import is_full_match
from headrace.operators.joins import (
    skew_safe_join,
    materialize_lookup,
    deduplicate_by_key,
)
from headrace.operators.latest import latest_per_key
from headrace.operators.python_rows import expand_rows
from headrace.sources.filesystem import Folder, task_file_system
from headrace.sources.folders import with_bytes
from headrace.sources.tables import LoadTable

log = logging.getLogger(__name__)

ADDED = "added"
REPLACED = "replaced"
UNCHANGED = "unchanged"
REMOVED = "removed"
RETAINED = "retained"
COPY_SCHEMA = "location string, byte_count bigint, content_md5 string"
LOG_SCHEMA = f"""staged_path string, file_id bigint, file_name string, modified_at timestamp_ntz,
    {COPY_SCHEMA}, outcome string, change_no bigint"""
MAX_NAME_LENGTH = 200


class Stage:
    """Manages staged files under ``path`` and records every change in ``log``.

    The log tracks which files are staged and their ``location``. Each task attempt writes to its own
    directory, and its files are committed only once logged, so lost or retried tasks are safe.

    Replacing or purging a file written by this instance deletes it and logs it as ``removed``.
    A copy from an earlier run is logged as ``retained`` instead: it is no longer staged, but
    remains at its location, subject to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        stage_root = Folder(spark, path)
        run_folder = stage_root.new_child("files").name
        self.path = stage_root.path
        self.log = LoadTable(spark, f"{path}/log", LOG_SCHEMA, "change_no")
        self._connect = partial(_StageFiles.open, stage_root.uri(), run_folder)
        self._is_own = F.col("location").startswith(f"{run_folder}/")
        self._lock = threading.Lock()

    def files(self) -> DataFrame:
        """Return the latest log row for each currently staged file."""
        is_staged = ~F.col("outcome").isin(REMOVED, RETAINED)
        return latest_per_key(
            self.log.read(), ["staged_path"], ["change_no", is_staged]
        ).where(is_staged)

    def retained(self) -> DataFrame:
        """Return the log rows for copies that are no longer staged but remain in storage."""
        return self.log.read().where(F.col("outcome") == RETAINED)

    def put(
        self, files_df: DataFrame, folder: str, *, keep_versions: bool = False
    ) -> DataFrame:
        """Stage the files in ``files_df`` as ``folder/file_name`` and return their log rows.

        For each name, the version with the highest ``file_id`` replaces the staged file. With ``keep_versions``,
        every version is staged as ``folder/file_name@file_id``. Versions are selected without reading their contents.
        """
        staged_name = (
            F.concat_ws("@", "file_name", "file_id")
            if keep_versions
            else F.col("file_name")
        )
        versions_by_path = files_df.groupBy(
            F.concat(F.lit(f"{folder}/"), staged_name).alias("staged_path")
        )
        is_unchanged = F.col("old.file_id") == F.col("file_id")
        outcome = (
            F.when(is_unchanged, UNCHANGED)
            .when(~is_unchanged, REPLACED)
            .otherwise(ADDED)
            .alias("outcome")
        )
        existing_location = F.when(is_unchanged, F.col("old.location")).alias(
            "existing"
        )
        with self._lock:
            staged_df = self.files()
            has_history = bool(self.log.loads())
            latest_df = versions_by_path.agg(F.max("file_id").alias("file_id"))
            latest_df = materialize_lookup(
                latest_df.join(
                    staged_df.select("staged_path", F.struct("*").alias("old")),
                    "staged_path",
                    "left",
                )
            )
            actions_df = latest_df.select(
                "staged_path",
                "file_id",
                outcome,
                existing_location,
                F.lit(folder).alias("folder"),
            )
            contents_df = deduplicate_by_key(
                files_df.select("file_id", "file_name", "modified_at", "file_bytes"),
                "file_id",
            )
            pending_df = skew_safe_join(
                contents_df, actions_df, ["file_id"], "inner"
            ).withColumn("name", staged_name)
            input_columns = ["folder", "name", "existing", "file_bytes"]
            copies_df = expand_rows(
                pending_df,
                _StageFiles.write,
                input_columns,
                COPY_SCHEMA,
                connect=self._connect,
            )
            if not has_history:
                return self._record(copies_df)
            log_df = self._record(
                copies_df.unionByName(
                    self._leaving(latest_df.where(~is_unchanged).select("old.*"))
                )
            )
            self._free(log_df)
            return log_df.where(~F.col("outcome").isin(REMOVED, RETAINED))

    def read(self, files_df: DataFrame, *, streamed: bool = False) -> DataFrame:
        """Add the staged ``file_bytes`` and their ``size_bytes`` to log rows; see ``with_bytes``."""
        return with_bytes(
            files_df.withColumn("size_bytes", F.col("byte_count")),
            self.path,
            "location",
            streamed=streamed,
        )

    def purge(self, loaded_df: DataFrame, pattern: str = ".*") -> DataFrame:
        """Purge the staged files whose ``file_id`` is in ``loaded_df`` and whose path fully matches ``pattern``.

        Returns their log rows, with an outcome of ``removed`` or ``retained``.
        """
        with self._lock:
            matching_df = self.files().where(
                is_full_match(F.col("staged_path"), pattern)
            )
            unstaged_df = self._leaving(
                matching_df.join(loaded_df.select("file_id"), "file_id", "left_semi")
            )
            self._free(unstaged_df)
            return self._record(unstaged_df)

    def _leaving(self, files_df: DataFrame) -> DataFrame:
        return files_df.drop("change_no").withColumn(
            "outcome", F.when(self._is_own, REMOVED).otherwise(RETAINED)
        )

    def _record(self, changes_df: DataFrame) -> DataFrame:
        change_no = self.log.last() + 1
        self.log.append(changes_df, change_no)
        return self.log.read(change_no - 1, change_no)

    def _free(self, log_df: DataFrame) -> None:
        unstaged_df = log_df.where(F.col("outcome").isin(REMOVED, RETAINED))
        retained_df = expand_rows(
            unstaged_df,
            _StageFiles.delete,
            ["location"],
            "stays boolean",
            keep=[],
            connect=self._connect,
        )
        if retained_count := retained_df.count():
            log.warning(
                "%d copies of earlier runs are retained at the locations in %s.",
                retained_count,
                self.log.path,
            )


class _StageFiles:
    """Per-task file system access to the staging area."""

    def __init__(self, uri: str, run_folder: str) -> None:
        self._files, self._root = task_file_system(uri)
        self._own_folder = run_folder
        self._task_folder = f"{run_folder}/{uuid.uuid4().hex}"
        self._created: set[str] = set()

    @classmethod
    def open(cls, uri: str, run_folder: str) -> nullcontext[_StageFiles]:
        return nullcontext(cls(uri, run_folder))

    def write(
        self, folder: str, name: str, location: str | None, content: bytes
    ) -> list[tuple]:
        if location is None:
            parent = f"{self._task_folder}/{_sanitize_name(folder)}"
            if parent not in self._created:
                self._files.create_dir(f"{self._root}/{parent}")
                self._created.add(parent)
            location = f"{parent}/{_sanitize_name(name)}"
            with self._files.open_output_stream(
                f"{self._root}/{location}", compression=None
            ) as stream:
                stream.write(content)
        return [
            (
                location,
                len(content),
                hashlib.md5(content, usedforsecurity=False).hexdigest(),
            )
        ]

    def delete(self, location: str) -> list[tuple]:
        """Delete the file if this run wrote it. Otherwise, return one row to mark it as retained."""
        if not location.startswith(f"{self._own_folder}/") or ".." in location.split(
            "/"
        ):
            return [(True,)]
        # An earlier attempt of this task may have already deleted the file.
        with suppress(FileNotFoundError):
            self._files.delete_file(f"{self._root}/{location}")
        return []


def _sanitize_name(name: str) -> str:
    """Escape a name to prevent path traversal and make it valid on any file system. Distinct names stay distinct."""
    escaped = quote(name, safe=" ()@,+") if name.strip(".") else f"%{name}"
    if len(escaped) <= MAX_NAME_LENGTH:
        return escaped
    return f"{escaped[:100]}-{hashlib.sha256(name.encode()).hexdigest()}"
