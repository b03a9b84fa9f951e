"""Exploratory queries over stored invoice text for debugging parse failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.numbers import to_decimal, to_whole
from headrace.functions.text import nth_match, split_on
from headrace.plans.inputs import INVOICE_TEXTS
from headrace.plans.invoices.reports import invoice_headers

DOLLAR_AMOUNT_PATTERN = r"\$-?[0-9](?:[0-9,.]*[0-9])?"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each invoice's text into one row per line, numbered from 1."""
    lines = F.posexplode(split_on(F.col("parsed_text"), "\n")).alias("place", "line")
    lines_df = INVOICE_TEXTS.read(spark, data_dir).select("text_id", lines)
    return lines_df.select("text_id", (F.col("place") + 1).alias("line_no"), "line")


def text_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's title line and line count, which distinguish the layouts."""
    lines = split_on(F.col("parsed_text"), "\n")
    summary_cols = [lines[0].alias("title"), F.array_size(lines).alias("line_count")]
    return INVOICE_TEXTS.read(spark, data_dir).select("text_id", *summary_cols)


def text_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text after each invoice's title line and the character count of the full text."""
    body = F.substr(
        "parsed_text", F.length(F.substring_index("parsed_text", "\n", 1)) + 2
    ).alias("body")
    return INVOICE_TEXTS.read(spark, data_dir).select(
        "text_id", body, F.length("parsed_text").alias("characters")
    )


def printed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two dollar amounts of each invoice as raw strings."""
    text = F.col("parsed_text")
    amount_cols = [
        nth_match(text, DOLLAR_AMOUNT_PATTERN, 1).alias("first_amount"),
        nth_match(text, DOLLAR_AMOUNT_PATTERN, 2).alias("second_amount"),
    ]
    return INVOICE_TEXTS.read(spark, data_dir).select("text_id", *amount_cols)


def first_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first dollar amount of each invoice as a decimal and as whole dollars."""
    numeric_text = F.translate("first_amount", "$,", "")
    amount_cols = [
        to_decimal(numeric_text, 10, 2).alias("amount"),
        to_whole(numeric_text).alias("whole_dollars"),
    ]
    return printed_amounts(spark, data_dir).select("text_id", *amount_cols)


def number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rest of the line after each invoice's first '#', even if it is not numeric."""
    line = nth_match(F.col("parsed_text"), "#[^\n]*")
    label = F.rtrim(F.ltrim(line, F.lit("# ")), F.lit(" \r")).alias("number_label")
    return INVOICE_TEXTS.read(spark, data_dir).select("text_id", label)


def texts_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask all dollar amounts so that invoices differing only in price compare equal."""
    masked_text = F.regexp_replace(
        "parsed_text", DOLLAR_AMOUNT_PATTERN, "<amount>"
    ).alias("text")
    return INVOICE_TEXTS.read(spark, data_dir).select("text_id", masked_text)


def large_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the senders whose total billed amount exceeds the average across senders."""
    return spark.sql(
        """
        WITH senders AS (
            SELECT invoice_from, count(*) AS invoices, sum(balance_due) AS billed FROM {headers} GROUP BY ALL),
        overall AS (SELECT avg(billed) AS mean_billed FROM senders)
        SELECT invoice_from, invoices, cast(billed AS decimal(38,2)) AS billed
        FROM senders WHERE billed > (SELECT mean_billed FROM overall)
        """,
        headers=invoice_headers(spark, data_dir),
    )
