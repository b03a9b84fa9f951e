"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from headrace.sources.filesystem import Folder, OwnedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_paths: ContextVar[list[OwnedPath]] = ContextVar("scratch")


def build_session(
    app_name: str = "headrace", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder, named by ``spark.checkpoint.dir``, that every executor can reach.

    A single-machine session without the setting gets a temporary folder that lasts as long as
    the process. On a cluster such a folder would lose data, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="headrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, store: str | None) -> str:
    """Return a job's output folder: ``store`` if given, otherwise a new path for a one-off run."""
    return store.rstrip("/") if store else new_shared_path(spark, "job")


def materialize(rows: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder, optionally partitioned by the column ``by``, and read them back.

    The result is computed once, survives executor loss, and has size statistics that
    Spark can use to choose a join strategy.
    """
    spark = rows.sparkSession
    folder = Folder(spark, get_shared_folder(spark)).new_child(label)
    _scratch_paths.get([]).append(folder)
    rows.write.parquet(folder.path, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so it does not accumulate in streaming jobs."""
    folders: list[OwnedPath] = []
    token = _scratch_paths.set(folders)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for folder in folders:
            folder.delete()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
