"""Expose directories of files as tables, listed and read on the executors.

Rows contain ``relative_path``, ``size_bytes``, ``modified_at`` and ``file_bytes``. File contents are read only
when selected. Unlike Spark's built-in file sources, these also list empty and hidden files.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from datetime import timezone
from functools import cache
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.text import base_name, join_path, is_full_match
from headrace.operators.python_rows import BATCH_BYTES, expand_rows
from headrace.session import materialize
from headrace.sources.datasets import create_literal_df
from headrace.sources.filesystem import Folder, task_file_system
from headrace.sources.tables import LoadTable

LISTING_SCHEMA = "relative_path string, size_bytes bigint, modified_at timestamp_ntz"
TASK_BYTES = 64 * 1024 * 1024

FileOpener = Callable[[str, str], BinaryIO]


def list_folder(spark: SparkSession, root: str, pattern: str = ".*") -> DataFrame:
    """Recursively list the files currently under ``root`` whose relative path fully matches ``pattern``.

    The traversal is breadth-first, with each level's directories repartitioned across all cores.
    """
    uri = Folder(spark, root).uri()
    parallelism = spark.sparkContext.defaultParallelism
    folders_df = create_literal_df(spark, [("",)], "folder string")
    files_df = None
    while files_df is None or not folders_df.isEmpty():
        entries_df = expand_rows(
            (
                folders_df
                if files_df is None
                else folders_df.repartition(parallelism, "folder")
            ),
            _list_entries,
            ["folder"],
            f"{LISTING_SCHEMA}, is_folder boolean",
            connect=lambda: nullcontext(task_file_system(uri)),
        )
        entries_df = materialize(entries_df, "listing")
        folders_df = entries_df.where("is_folder").select(
            F.concat("relative_path", F.lit("/")).alias("folder")
        )
        level_files_df = entries_df.where(~F.col("is_folder")).drop("is_folder")
        files_df = (
            level_files_df if files_df is None else files_df.union(level_files_df)
        )
    return files_df.where(is_full_match(F.col("relative_path"), pattern))


def read_folder(spark: SparkSession, root: str, pattern: str = ".*") -> DataFrame:
    """Return the result of ``list_folder`` with each file's contents in ``file_bytes``."""
    return with_bytes(list_folder(spark, root, pattern), root, "relative_path")


def with_bytes(
    files_df: DataFrame, root: str, path_column: str, *, streamed: bool = False
) -> DataFrame:
    """Add ``file_bytes``, read from ``path_column`` relative to ``root``.

    The files are repartitioned, with the partition count based on their total size.

    Args:
        streamed: Add ``root_uri`` and ``relative_path`` instead of the contents, so that a reader can
            stream each file with ``file_opener`` without loading it fully into memory.
    """
    spark = files_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (files_df.agg(F.sum("size_bytes")).first()[0] or 0) // TASK_BYTES,
    )
    repartitioned_df = files_df.repartition(num_partitions, path_column)
    uri = Folder(spark, root).uri()
    if streamed:
        return repartitioned_df.withColumns(
            {"root_uri": F.lit(uri), "relative_path": F.col(path_column)}
        )
    return repartitioned_df.withColumn("file_bytes", _content(uri, F.col(path_column)))


def file_opener() -> nullcontext[FileOpener]:
    """Provide a function for tasks to open files by ``root_uri`` and ``relative_path``, connecting once per root."""
    get_filesystem = cache(task_file_system)

    def open_file(root_uri: str, relative_path: str) -> BinaryIO:
        fs, root = get_filesystem(root_uri)
        return io.BufferedReader(fs.open_input_file(f"{root}/{relative_path}"))

    return nullcontext(open_file)


class FolderWatcher:
    """Maintains a directory table of ``root`` in ``table``. Each ``poll`` appends the files with new paths."""

    def __init__(
        self, spark: SparkSession, root: str, table_path: str, pattern: str = ".*"
    ) -> None:
        self._spark = spark
        self._root = root
        self._pattern = pattern
        self.table = LoadTable(
            spark, table_path, f"{LISTING_SCHEMA}, poll_no bigint", "poll_no"
        )

    def poll(self) -> None:
        """List the directory once and append any new paths to the table."""
        listing_df = list_folder(self._spark, self._root, self._pattern)
        self.table.append(
            listing_df.join(self.table.read(), "relative_path", "left_anti"),
            self.table.last() + 1,
        )

    def stream(self) -> DataFrame:
        """Stream the files and their contents from all previous polls, then from each subsequent poll."""
        uri = Folder(self._spark, self._root).uri()
        parallelism = self._spark.sparkContext.defaultParallelism
        listing_df = self.table.stream().repartition(parallelism, "relative_path")
        return expand_rows(
            listing_df,
            lambda place, path: [(_read(place, path),)],
            ["relative_path"],
            "file_bytes binary",
            keep=listing_df.columns,
            connect=lambda: nullcontext(task_file_system(uri)),
            batch_rows=100,
        )


def with_urls(files_df: DataFrame, root_url: str) -> DataFrame:
    """Add each file's ``file_url`` under ``root_url``, and its ``file_name``."""
    path = F.col("relative_path")
    return files_df.withColumns(
        {"file_url": join_path(F.lit(root_url), path), "file_name": base_name(path)}
    )


def with_version_ids(files_df: DataFrame) -> DataFrame:
    """Add the ``file_id`` and ``file_name`` columns required by the loaders. A rewritten file gets a new ID."""
    version_id = F.xxhash64("relative_path", "size_bytes", "modified_at")
    return files_df.withColumns(
        {"file_id": version_id, "file_name": base_name(F.col("relative_path"))}
    )


def _list_entries(place: tuple[FileSystem, str], folder: str) -> Iterator[tuple]:
    fs, root = place
    for entry in fs.get_file_info(FileSelector(f"{root}/{folder}")):
        if entry.type in (FileType.File, FileType.Directory):
            modified_at = entry.mtime and entry.mtime.astimezone(timezone.utc).replace(
                tzinfo=None
            )
            yield folder + entry.base_name, entry.size, modified_at, not entry.is_file


def _read(place: tuple[FileSystem, str], path: str) -> bytes:
    fs, root = place
    with fs.open_input_file(f"{root}/{path}") as stream:
        return stream.read()


def _content(uri: str, path: Column) -> Column:
    """Read file contents as a column expression, which allows column pruning and predicate pushdown."""

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs_and_root = task_file_system(uri)
        # Spark sizes input batches by the paths, not the file sizes, so split the output by bytes read.
        for paths in batches:
            contents, buffered_bytes = [], 0
            for relative_path in paths.to_pylist():
                contents.append(_read(fs_and_root, relative_path))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
            if contents:
                yield pa.array(contents, pa.binary())

    return F.arrow_udf(read_files, "binary")(path)
