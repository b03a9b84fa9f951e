"""List and download files from a remote server.

Jobs access a server as a table of file versions: ``file_id`` (identifies one version of one file, increasing
in discovery order), ``remote_dir``, ``file_name``, ``size_bytes``, ``modified_at`` and ``file_bytes``.
``mirror_folder`` populates this table from a live or recorded ``Server``.
"""

from __future__ import annotations

import io
import posixpath
import stat
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.text import join_path, is_full_match
from headrace.functions.times import format_http_date
from headrace.operators.joins import skew_safe_join
from headrace.operators.latest import latest_per_key
from headrace.operators.python_rows import expand_rows
from headrace.operators.sequences import numbered
from headrace.session import materialize
from headrace.sources.datasets import create_literal_df
from headrace.sources.tables import LoadTable

ROOT = "/"
VERSION_KEY_COLUMNS = ["remote_dir", "file_name", "size_bytes", "modified_at"]
REMOTE_LISTING_SCHEMA = "file_name string, size_bytes bigint, modified_at timestamp_ntz"
FILE_VERSION_SCHEMA = (
    f"file_id bigint, remote_dir string, {REMOTE_LISTING_SCHEMA}, file_bytes binary"
)


def filter_matching_files(
    versions_df: DataFrame, remote_dir: str, *patterns: str
) -> DataFrame:
    """Return the files directly in ``remote_dir`` whose names contain a match for every pattern.

    Raises ``FileNotFoundError`` if ``versions_df`` is a batch DataFrame that does not contain the directory.
    """
    if (
        remote_dir != ROOT
        and not versions_df.isStreaming
        and filter_files_under(versions_df, remote_dir).isEmpty()
    ):
        raise FileNotFoundError(f"The remote folder {remote_dir!r} does not exist.")
    files_df = versions_df.where(F.col("remote_dir") == remote_dir)
    for pattern in patterns:
        files_df = files_df.where(F.col("file_name").rlike(pattern))
    return files_df


def filter_files_under(versions_df: DataFrame, remote_dir: str) -> DataFrame:
    """Return the files in ``remote_dir`` and all its subdirectories."""
    if remote_dir == ROOT:
        return versions_df
    return versions_df.where(
        F.concat("remote_dir", F.lit("/")).startswith(remote_dir.rstrip("/") + "/")
    )


def list_current_files(
    versions_df: DataFrame, remote_dir: str = ROOT, pattern: str = ".*"
) -> DataFrame:
    """List the latest version of each file under ``remote_dir`` whose path fully matches ``pattern``."""
    full_path = join_path(F.col("remote_dir"), F.col("file_name")).alias("name")
    files_df = filter_files_under(versions_df, remote_dir).select(
        full_path, "file_id", "size_bytes", "modified_at"
    )
    latest_df = latest_per_key(
        files_df.where(is_full_match(F.col("name"), pattern)), ["name"], ["file_id"]
    )
    return latest_df.select(
        "name",
        "size_bytes",
        format_http_date(F.col("modified_at")).alias("last_modified"),
    )


@dataclass(frozen=True)
class SftpServer:
    """SFTP connection settings. Executors need ``paramiko`` installed and the server in their known hosts.

    ``private_key`` is called on the executor and returns the key as text, for example from a secret
    store. This keeps the key out of query plans, logs and files.
    """

    host: str
    user: str
    private_key: Callable[[], str] = field(repr=False)
    port: int = 22
    key_type: str = "RSAKey"

    @contextmanager
    def connect(self) -> Iterator:
        """Open an SFTP client."""
        import paramiko

        key = getattr(paramiko, self.key_type).from_private_key(
            io.StringIO(self.private_key())
        )
        with paramiko.SSHClient() as ssh:
            ssh.load_system_host_keys()
            ssh.connect(
                self.host,
                self.port,
                self.user,
                pkey=key,
                allow_agent=False,
                look_for_keys=False,
            )
            with ssh.open_sftp() as client:
                yield client


class Server(Protocol):
    """A remote server that can be polled."""

    def listing(self, remote_dir: str, pattern: str) -> DataFrame:
        """Return ``VERSION_KEY_COLUMNS`` for current files in ``remote_dir`` with a ``pattern`` match in the name."""

    def download(self, listing_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Add ``file_bytes``, a ``transferred`` flag and a ``file_id`` used by no other version in ``existing_df``."""


@dataclass(frozen=True)
class RecordedServer:
    """Serves the latest version (highest ``file_id``) of each file name from the ``sightings`` table."""

    sightings: DataFrame

    def listing(self, remote_dir: str, pattern: str) -> DataFrame:
        versions_df = filter_matching_files(self.sightings, remote_dir, pattern).select(
            "file_id", *VERSION_KEY_COLUMNS
        )
        return latest_per_key(versions_df, ["file_name"], ["file_id"])

    def download(self, listing_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        contents_df = self.sightings.select(
            "file_id", "file_bytes", F.lit(True).alias("transferred")
        )
        return skew_safe_join(contents_df, listing_df, ["file_id"], "inner")


@dataclass(frozen=True)
class LiveServer:
    """A server accessed through the connection factory ``connect``, such as ``SftpServer(...).connect``.

    A single task lists each directory because the protocol cannot parallelize listings. Downloads use up to
    ``connections`` tasks. A missing directory fails the job; a deleted or partially written file does not.
    """

    spark: SparkSession
    connect: Callable[[], AbstractContextManager]
    connections: int = 16

    def listing(self, remote_dir: str, pattern: str) -> DataFrame:
        folder_df = create_literal_df(self.spark, [(remote_dir,)], "remote_dir string")
        columns = ["remote_dir"]
        listing_df = expand_rows(
            folder_df,
            _list_folder,
            columns,
            REMOTE_LISTING_SCHEMA,
            keep=columns,
            connect=self.connect,
        )
        return listing_df.where(F.col("file_name").rlike(pattern))

    def download(self, listing_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        max_file_id = existing_df.agg(F.max("file_id")).first()[0] or 0
        numbered_df = numbered(listing_df, ["modified_at", "file_name"], "file_id")
        pending_df = numbered_df.withColumn("file_id", F.col("file_id") + max_file_id)
        downloads_df = expand_rows(
            pending_df.repartition(self.connections, "file_id"),
            _download,
            ["remote_dir", "file_name", "size_bytes"],
            "file_bytes binary, transferred boolean",
            keep=pending_df.columns,
            connect=self.connect,
            batch_rows=100,
        )
        return materialize(downloads_df, "downloads")


def get_file_versions_table(spark: SparkSession, path: str) -> LoadTable:
    """Return the table populated by ``mirror_folder``, with one partition per poll that found new versions."""
    return LoadTable(spark, path, f"{FILE_VERSION_SCHEMA}, poll_no bigint", "poll_no")


def mirror_folder(
    server: Server, remote_dir: str, pattern: str, versions_table: LoadTable
) -> None:
    """Poll a remote directory once and append its new file versions to ``versions_table``.

    A version is identified by its name, size and modification time. Failed transfers are retried on the next poll.
    """
    existing_df = versions_table.read()
    new_df = materialize(
        server.listing(remote_dir, pattern).join(
            existing_df, VERSION_KEY_COLUMNS, "left_anti"
        ),
        "remote-listing",
    )
    if not new_df.isEmpty():
        versions_table.append(
            server.download(new_df, existing_df).where("transferred"),
            versions_table.last() + 1,
        )


def _list_folder(client, remote_dir: str) -> Iterator[tuple]:
    try:
        for entry in client.listdir_iter(remote_dir):
            if stat.S_ISREG(entry.st_mode):
                yield entry.filename, entry.st_size, datetime(1970, 1, 1) + timedelta(
                    seconds=entry.st_mtime
                )
    except FileNotFoundError as error:
        raise FileNotFoundError(
            f"The remote folder {remote_dir!r} does not exist."
        ) from error


def _download(client, remote_dir: str, file_name: str, size: int) -> list[tuple]:
    with suppress(OSError), client.open(
        posixpath.join(remote_dir, file_name), "rb"
    ) as remote_file:
        content = remote_file.read()
        if len(content) == size:
            return [(content, True)]
    return [(None, False)]
