"""Jobs that fetch and list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import parse_http_date
from headrace.operators.sequences import numbered
from headrace.plans.inputs import INVOICE_FILES, INVOICE_ROOT_URL, SFTP_FILES
from headrace.session import resolve_output_folder
from headrace.sources.folders import with_urls
from headrace.sources.sftp import ROOT, list_current_files, filter_matching_files
from headrace.sources.stage import Stage


def sftp_fetch_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    remote_dir: str = ROOT,
    pattern: str = "opp",
    stage_folder: str = "sftpdir",
    store: str | None = None,
) -> DataFrame:
    """Stage the current files in ``remote_dir`` whose names contain ``pattern`` and return a manifest."""
    files_df = filter_matching_files(
        SFTP_FILES.read(spark, data_dir), remote_dir, pattern
    )
    staged_df = Stage(spark, f"{resolve_output_folder(spark, store)}/stage").put(
        files_df, stage_folder
    )
    return staged_df.select("staged_path", "file_id", "byte_count", "content_md5")


def stage_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str = ROOT,
    pattern: str = ".*csv.*",
) -> DataFrame:
    """List the current files under ``location`` whose entire path matches ``pattern``."""
    return list_current_files(SFTP_FILES.read(spark, data_dir), location, pattern)


def invoice_directory(
    spark: SparkSession, data_dir: str, *, root_url: str = INVOICE_ROOT_URL
) -> DataFrame:
    """List the files currently in the invoice directory with their URLs. Call again to refresh."""
    modified_at = parse_http_date(F.col("last_modified")).alias("modified_at")
    files_df = with_urls(INVOICE_FILES.read(spark, data_dir), root_url)
    return files_df.select(
        "relative_path", "file_url", "file_name", "size_bytes", modified_at
    )


def rank_by_last_modified(listing_df: DataFrame) -> DataFrame:
    """Sort and rank files newest first. Expects ``name``, ``size_bytes`` and a ``last_modified`` string."""
    parsed_df = listing_df.select(
        "name",
        "size_bytes",
        parse_http_date(F.col("last_modified")).alias("modified_at"),
    )
    return numbered(
        parsed_df, [F.desc_nulls_last("modified_at"), "name"], "list_no"
    ).orderBy("list_no")


def recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoice files by modification time, newest first."""
    return rank_by_last_modified(
        INVOICE_FILES.read(spark, data_dir).withColumnRenamed("relative_path", "name")
    )
