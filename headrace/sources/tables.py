"""Output tables stored as plain Parquet directories, and their Spark catalog entries.

Append-only tables have one partition per load, e.g. ``load_id=7``. Overwritten tables have one directory
per version, e.g. ``version=7``, and the catalog entry points to the latest. Each directory is written to a
hidden staging path and committed by renaming it, so a failed job leaves the table unchanged and a retried
batch is detected by its ID. Each table supports only one writer process at a time.

A process only deletes directories it wrote. Directories from previous runs are left to the storage
retention policy.
"""

from __future__ import annotations

import hashlib
import logging
import re
import time
from collections import deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.session import new_shared_path
from headrace.sources.datasets import UNLIMITED_FILE_AGE_OPTIONS
from headrace.sources.filesystem import Folder, OwnedPath
from headrace.sources.routines import literal, quoted

log = logging.getLogger(__name__)

DRAFTS, PURGED = "_drafts", "_purged_through"
READER_GRACE_SECONDS = 3600


def table_name(path: str) -> str:
    """Return the catalog name of the table at ``path``, for use with ``spark.table`` and SQL."""
    path = str(path).rstrip("/")
    prefix = re.sub("[^a-z0-9]+", "_", path.rpartition("/")[2].lower())[:60]
    return f"{prefix}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def register_external_table(
    spark: SparkSession, path: str, columns: str, *, location: str | None = None
) -> str:
    """Register an external table for ``path`` and return its name. ``columns`` is DDL and may include defaults."""
    name = table_name(path)
    folder = Folder(spark, location or path)
    folder.create()
    # Dropping an external table does not delete its files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {literal(folder.qualified_path())}"
    )
    return name


def create_work_table(rows: DataFrame, label: str) -> str:
    """Save ``rows`` as a managed table in a new database in the shared directory, and return the table name.

    This run owns all its files, so ``INSERT OVERWRITE``, ``TRUNCATE TABLE`` and ``DROP TABLE`` may delete them.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_shared_path(spark, label))
    database = table_name(folder.path)
    spark.sql(f"CREATE DATABASE {database} LOCATION {literal(folder.qualified_path())}")
    rows.write.saveAsTable(f"{database}.{quoted(label)}", "parquet")
    return f"{database}.{quoted(label)}"


def insert(rows: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Insert rows into the given ``columns`` of a catalog table by position. Other columns use their defaults."""
    rows.sparkSession.sql(
        f"INSERT INTO {table} ({', '.join(map(quoted, columns))}) SELECT * FROM {{rows}}",
        rows=rows,
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at ``path``, including its schema, and return the stored rows."""
    return ReplacedTable(rows.sparkSession, path, rows.schema).replace(rows)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Register the latest version of the table at ``path`` in the session catalog and read it."""
    versions = _parse_partition_values(Folder(spark, path).children(), "version")
    if not versions:
        raise FileNotFoundError(f"There is no table at {path}.")
    latest_path = f"{path}/version={versions[-1]}"
    return spark.table(
        register_external_table(
            spark,
            path,
            spark.read.parquet(latest_path).schema.toDDL(),
            location=latest_path,
        )
    )


class ReplacedTable:
    """A versioned table that starts empty. Each write overwrites it in full and may read from the table itself."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = _to_nullable_schema(schema)
        self._home = Folder(spark, path)
        self.path = self._home.path
        self._newest: OwnedPath | None = None
        self._superseded: deque[tuple[float, OwnedPath]] = deque()

    def version(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        return max(
            _parse_partition_values(self._home.children(), "version"), default=-1
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest. Version 0 is never deleted."""
        version = self.version() if version is None else version
        if version < 0:
            return _create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/version={version}"
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table, matching columns by name, and return the stored rows."""
        return self._add_version(rows.to(self.schema).write.parquet, version)

    def insert_overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table, casting columns to its schema by position, and return the stored rows."""

        def write(staging_path: str) -> None:
            staging_table = register_external_table(
                self.spark, staging_path, self.schema.toDDL()
            )
            try:
                rows.write.insertInto(staging_table, overwrite=True)
            finally:
                self.spark.sql(f"DROP TABLE {staging_table}")

        return self._add_version(write, None)

    def expire(self, folders: Iterable[OwnedPath]) -> None:
        """Queue superseded directories for deletion, and delete those past the grace period for active readers."""
        now = time.monotonic()
        self._superseded.extend(
            (now + READER_GRACE_SECONDS, folder) for folder in folders
        )
        while self._superseded and self._superseded[0][0] <= now:
            self._superseded.popleft()[1].delete()

    def _add_version(
        self, write: Callable[[str], None], version: int | None
    ) -> DataFrame:
        staging_dir = self._home.new_child(DRAFTS)
        write(staging_dir.path)
        version = self.version() + 1 if version is None else version
        version_dir = staging_dir.publish(f"version={version}")
        name = register_external_table(
            self.spark, self.path, self.schema.toDDL(), location=version_dir.path
        )
        self.expire([self._newest] if self._newest else [])
        self._newest = version_dir if version else None
        return self.spark.table(name)


class LoadTable:
    """An append-only table partitioned by load ID.

    ``schema`` must include the partition column ``by``. Loads are appended in ascending ID order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by: str = "load_id",
    ) -> None:
        self.spark = spark
        self.schema = _to_nullable_schema(schema)
        self.by = by
        self._home = Folder(spark, path)
        self.path = self._home.path
        self._own: dict[int, OwnedPath] = {}
        self._own_mark: OwnedPath | None = None
        self._home.create()

    def loads(self, after: int = -1, through: int | None = None) -> list[int]:
        """Return the table's load IDs, optionally limited to the range ``(after, through]``."""
        names = self._home.children()
        after = max([after, *_parse_partition_values(names, PURGED)])
        return [
            load
            for load in _parse_partition_values(names, self.by)
            if after < load and (through is None or load <= through)
        ]

    def last(self) -> int:
        """Return the highest load ID, including purged loads, or -1 if there is none."""
        names = self._home.children()
        return max(
            [
                -1,
                *_parse_partition_values(names, self.by),
                *_parse_partition_values(names, PURGED),
            ]
        )

    def read(self, after: int = -1, through: int | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to loads in the range ``(after, through]``."""
        partition_paths = [
            f"{self.path}/{self.by}={load}" for load in self.loads(after, through)
        ]
        if not partition_paths:
            return _create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
            .to(self.schema)
        )

    def stream(self) -> DataFrame:
        """Stream existing and new loads without the partition column. A streamed table must not be truncated."""
        data_schema = StructType(
            [column for column in self.schema if column.name != self.by]
        )
        reader = self.spark.readStream.schema(data_schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS, recursiveFileLookup=True
        )
        return reader.parquet(self.path)

    def append(self, rows: DataFrame, load: int, *, keep_empty: bool = False) -> None:
        """Idempotently append a load, matching columns by name. Empty loads are skipped unless ``keep_empty``."""
        if load <= self.last():
            return
        staging_dir = self._home.new_child(DRAFTS)
        partition_name = f"{self.by}={load}"
        rows.withColumn(self.by, F.lit(load)).to(self.schema).write.partitionBy(
            self.by
        ).parquet(staging_dir.path)
        if keep_empty:
            self._home.create(staging_dir.child(partition_name).name)
        if self._home.exists(staging_dir.child(partition_name).name):
            self._own[load] = staging_dir.child(partition_name).publish(partition_name)
        staging_dir.delete()

    def truncate(self, through: int | None = None) -> list[str]:
        """Purge all loads, or those up to and including ``through``. Purged loads cannot be appended again.

        Returns:
            Paths of the partitions retained on disk because a previous run wrote them. The rest are deleted.
        """
        load_ids = self.loads(through=through)
        if not load_ids:
            return []
        retained_paths = [
            f"{self.path}/{self.by}={load}"
            for load in load_ids
            if load not in self._own
        ]
        purge_marker = self._home.new_child(DRAFTS)
        self._home.create(purge_marker.name)
        previous_marker, self._own_mark = self._own_mark, purge_marker.publish(
            f"{PURGED}={load_ids[-1]}"
        )
        for folder in filter(None, [previous_marker, *self.release(load_ids[-1])]):
            folder.delete()
        if retained_paths:
            log.warning(
                "These purged partitions of earlier runs are retained on disk: %s",
                ", ".join(retained_paths),
            )
        return retained_paths

    def release(self, through: int) -> list[OwnedPath]:
        """Stop tracking this instance's partitions up to and including ``through``, and return them for deletion."""
        return [self._own.pop(load) for load in sorted(self._own) if load <= through]


def _parse_partition_values(names: Iterable[str], column: str) -> list[int]:
    return sorted(
        int(name.partition("=")[2]) for name in names if name.startswith(f"{column}=")
    )


def _to_nullable_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).where(F.lit(False))
