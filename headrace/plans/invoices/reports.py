"""Line items, spend reports and data quality checks over stored invoice text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.operators.evaluation import (
    with_columns_no_pushdown,
    is_underpartitioned,
    repartition_if_small,
)
from headrace.plans.inputs import INVOICE_TEXTS
from headrace.plans.invoices.fields import (
    BALANCE_MATCH,
    HEADER_EXPRESSIONS,
    extract_all_line_items,
    amount,
    headers,
    line_items,
    build_line_items_query,
)
from headrace.session import materialize, resolve_output_folder
from headrace.sources.routines import create_view, parquet_relation
from headrace.sources.tables import save_table

LINE_ITEM_VIEW = "invoice_line_items"
TOTAL_TYPE = "decimal(38,2)"


def quantities_by_item(items_df: DataFrame) -> DataFrame:
    """Return the total quantity purchased per item, in descending order."""
    totals_df = items_df.groupBy("item_name").agg(
        F.try_sum("item_quantity").alias("quantity")
    )
    return totals_df.orderBy(F.desc_nulls_last("quantity"))


def top_items_by_spend(items_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` items by total spend, breaking ties by item name."""
    return (
        items_df.groupBy("item_name")
        .agg(_spend())
        .orderBy(F.desc_nulls_last("spend"), "item_name")
        .limit(limit)
    )


def spend_by_month(items_df: DataFrame) -> DataFrame:
    """Sum line item totals by month. The invoice balance is not used because it repeats on every line."""
    return items_df.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        _spend()
    )


def _spend() -> Column:
    return F.sum("item_total_cost").cast(TOTAL_TYPE).alias("spend")


def _read_invoice_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(INVOICE_TEXTS.read(spark, data_dir))


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the number, balance, sender and date of each invoice."""
    return headers(_read_invoice_texts(spark, data_dir), "text_id")


def invoice_line_items(
    spark: SparkSession, data_dir: str, *, view: str = LINE_ITEM_VIEW
) -> DataFrame:
    """Create and return a view of each invoice's first three line items that reflects the latest stored text."""
    relation = parquet_relation(INVOICE_TEXTS.path(data_dir))
    if is_underpartitioned(INVOICE_TEXTS.read(spark, data_dir)):
        relation = f"(SELECT /*+ REPARTITION({spark.sparkContext.defaultParallelism}) */ * FROM {relation})"
    create_view(spark, view, build_line_items_query(relation, "text_id"))
    return spark.table(view)


def invoice_all_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all line items from each invoice, regardless of item count or layout."""
    return extract_all_line_items(_read_invoice_texts(spark, data_dir), "text_id")


def item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity purchased per item, in descending order."""
    return quantities_by_item(
        line_items(_read_invoice_texts(spark, data_dir), "text_id")
    )


def top_item_spend(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` items by total spend."""
    return top_items_by_spend(
        line_items(_read_invoice_texts(spark, data_dir), "text_id"), limit
    )


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line item spend by calendar month."""
    return spend_by_month(line_items(_read_invoice_texts(spark, data_dir), "text_id"))


def check_balances(texts_df: DataFrame) -> DataFrame:
    """Reconcile each invoice's line items with its balance and report the result in ``verdict``.

    Each line total must equal quantity times unit cost, and the line totals must sum to the balance.
    """
    balances_df = texts_df.withColumn("balance_due", F.expr(amount(BALANCE_MATCH)))
    is_line_valid = F.col("item_quantity") * F.col("item_unit_cost") == F.col(
        "item_total_cost"
    )
    invoices_df = (
        extract_all_line_items(balances_df, "text_id", "balance_due", keep_empty=True)
        .groupBy("text_id", "balance_due")
        .agg(
            F.count("item_no").alias("item_count"),
            F.sum("item_total_cost").cast(TOTAL_TYPE).alias("items_total"),
            F.bool_or(is_line_valid.isNull()).alias("incomplete"),
            F.bool_and(is_line_valid).alias("lines_are_right"),
        )
    )
    status = (
        F.when(F.col("balance_due").isNull() | F.col("incomplete"), "unparsed")
        .when(~F.col("lines_are_right"), "line_error")
        .when(F.col("items_total") != F.col("balance_due"), "total_mismatch")
        .otherwise("ok")
    )
    return invoices_df.select(
        "text_id", "balance_due", "item_count", "items_total", status.alias("verdict")
    )


def invoice_balance_check(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Reconcile every invoice, save failures to the ``invoice_review`` table, and return all results."""
    results_df = materialize(
        check_balances(_read_invoice_texts(spark, data_dir)), "verdicts"
    )
    save_table(
        results_df.where(F.col("verdict") != "ok"),
        f"{resolve_output_folder(spark, store)}/invoice_review",
    )
    return results_df


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices by sender and invoice number, and compute the excess balance they add.

    Texts are compared by their SHA-256 digests to avoid shuffling the full text.
    """
    key_cols = ["invoice_from", "invoice_number"]
    header_cols = {
        name: F.expr(HEADER_EXPRESSIONS[name]) for name in [*key_cols, "balance_due"]
    }
    balance = F.col("balance_due")
    first_balance = F.min_by("balance_due", "text_id")
    duplicates_have_balance = F.count(balance) > first_balance.isNotNull().cast("int")
    excess_balance = F.when(
        duplicates_have_balance, F.sum(balance) - F.coalesce(first_balance, F.lit(0))
    )
    return (
        with_columns_no_pushdown(_read_invoice_texts(spark, data_dir), **header_cols)
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.sha2("parsed_text", 256)).alias("distinct_texts"),
            F.min("text_id").alias("first_text_id"),
            excess_balance.cast(TOTAL_TYPE).alias("excess_balance"),
        )
        .where(F.col("copies") > 1)
    )
