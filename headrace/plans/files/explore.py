"""Exploratory queries over SFTP and invoice files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.text import join_path, is_full_match, split_on
from headrace.functions.times import parse_date, parse_http_date
from headrace.plans.files.listings import sftp_fetch_manifest
from headrace.plans.inputs import INVOICE_FILES, SFTP_FILES


def pattern_check(
    spark: SparkSession, data_dir: str, *, pattern: str = "opp.*csv"
) -> DataFrame:
    """Preview a regex by listing the distinct file names that contain a match and flagging full matches."""
    file_name = F.col("file_name")
    matched_df = (
        SFTP_FILES.read(spark, data_dir)
        .where(file_name.rlike(pattern))
        .select(file_name)
        .distinct()
    )
    return matched_df.withColumn("whole_match", is_full_match(file_name, pattern))


def remote_file_urls(
    spark: SparkSession, data_dir: str, *, server: str = "sftp://files.example"
) -> DataFrame:
    """Return the URL of each remote file version."""
    url = join_path(F.concat(F.lit(server), "remote_dir"), F.col("file_name"))
    return (
        SFTP_FILES.read(spark, data_dir)
        .select("file_id", url.alias("file_url"))
        .distinct()
    )


def invoice_arrival_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice files by the UTC hour of day of their last modification."""
    hour = F.hour(parse_http_date(F.col("last_modified"))).alias("hour_of_day")
    return (
        INVOICE_FILES.read(spark, data_dir)
        .groupBy(hour)
        .agg(F.count("*").alias("files"))
    )


def invoice_folder_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date parsed from each invoice file's parent directory name and its last-modified date."""
    parent_dir = F.try_element_at(split_on(F.col("relative_path"), "/"), F.lit(-2))
    return INVOICE_FILES.read(spark, data_dir).select(
        "relative_path",
        parse_date(parent_dir, "yyyy-MM-dd", "dd-MMM-yyyy").alias("filed_under"),
        parse_http_date(F.col("last_modified")).cast("date").alias("written_on"),
    )


def fetch_workbooks(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Copy the latest version of each Excel workbook to the stage without loading it."""
    return sftp_fetch_manifest(
        spark, data_dir, pattern="xls", stage_folder="xls", store=store
    )
