"""Jobs that process the row sets returned by remote accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.operators.evaluation import repartition_if_small
from headrace.operators.latest import latest_per_key
from headrace.plans.inputs import REMOTE_REPLIES
from headrace.session import resolve_output_folder
from headrace.sources.statements import (
    COMPLETE,
    Accounts,
    RecordedAccounts,
    cast_cells_to_schema,
    validate_responses,
    explode_rowset,
    run_statements,
    with_data_text,
)
from headrace.sources.tables import save_table

# Customer fields, in cell order. Increase the scale of c_acctbal to preserve cents.
CUSTOMER_ROWSET_SCHEMA = """c_custkey bigint, c_name string, c_address string, c_nationkey string, c_phone string,
    c_acctbal decimal(38,0), c_mktsegment string, c_comment string"""
REPORT_COLUMNS = (
    "statement_id",
    "account_name",
    "wh_name",
    "role_name",
    "request_body",
    "outcome",
    "rows_received",
)


def _read_complete_rowset_rows(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> DataFrame:
    responses_df = validate_responses(
        repartition_if_small(REMOTE_REPLIES.read(spark, data_dir))
    )
    return explode_rowset(
        responses_df, F.col("rowset"), "statement_id", *passthrough_columns
    )


def _fetch_statement_results(
    spark: SparkSession, data_dir: str, accounts: Accounts | None, store: str | None
) -> DataFrame:
    path = f"{resolve_output_folder(spark, store)}/statement_results"
    return run_statements(
        repartition_if_small(REMOTE_REPLIES.read(spark, data_dir)),
        accounts or RecordedAccounts(),
        path,
    )


def remote_statement_results(
    spark: SparkSession,
    data_dir: str,
    *,
    accounts: Accounts | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run each statement that has not yet succeeded and save the result. Uses recorded responses by default."""
    return with_data_text(
        _fetch_statement_results(spark, data_dir, accounts, store)
    ).select(*REPORT_COLUMNS, "data")


def remote_customers_import(
    spark: SparkSession,
    data_dir: str,
    *,
    cells: str = CUSTOMER_ROWSET_SCHEMA,
    accounts: Accounts | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run the statements and type the customers in complete replies. Others go to ``statement_failures``."""
    store = resolve_output_folder(spark, store)
    results_df = _fetch_statement_results(spark, data_dir, accounts, store)
    save_table(
        results_df.where(F.col("outcome") != COMPLETE).select(*REPORT_COLUMNS),
        f"{store}/statement_failures",
    )
    return cast_cells_to_schema(
        explode_rowset(results_df, F.col("rowset"), "statement_id"), cells
    )


def remote_rowset_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode complete row sets of any width into one row per cell, with its row and cell index."""
    cells = F.posexplode("cells").alias("cell_no", "cell_text")
    return _read_complete_rowset_rows(spark, data_dir).select(
        "statement_id", "row_no", cells
    )


def remote_customer_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    cells: str = CUSTOMER_ROWSET_SCHEMA,
    store: str | None = None,
) -> DataFrame:
    """Deduplicate overlapping extracts to the latest record per account and customer, and save the snapshot."""
    customers_df = cast_cells_to_schema(
        _read_complete_rowset_rows(spark, data_dir, "account_name", "sent_at"), cells
    )
    order_columns = ["sent_at", "statement_id", "row_no"]
    valid_df = customers_df.where(F.col("c_custkey").isNotNull())
    latest_df = latest_per_key(
        valid_df, ["account_name", "c_custkey"], order_columns, count_as="sightings"
    )
    snapshot_df = latest_df.select(
        *[name for name in customers_df.columns if name not in order_columns],
        "statement_id",
        "sightings",
    )
    return save_table(
        snapshot_df, f"{resolve_output_folder(spark, store)}/customer_snapshot"
    )


def account_outcomes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Run the statements and count them per account and outcome."""
    grouped_results = _fetch_statement_results(spark, data_dir, None, store).groupBy(
        "account_name", "outcome"
    )
    return grouped_results.agg(F.count("*").alias("statements"))


def rowset_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell count of each row in the complete row sets, to help detect ragged rows."""
    cell_count = F.array_size("cells").alias("cell_count")
    return _read_complete_rowset_rows(spark, data_dir).select(
        "statement_id", "row_no", cell_count
    )


def rowset_column(spark: SparkSession, data_dir: str, *, cell_no: int = 5) -> DataFrame:
    """Return each row's raw value at the zero-based index ``cell_no``, or null if the index is out of range."""
    cell = F.get("cells", cell_no).alias("cell_text")
    return _read_complete_rowset_rows(spark, data_dir).select(
        "statement_id", "row_no", cell
    )


def customers_with_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customers from the recorded responses, keeping balances to two decimal places."""
    return cast_cells_to_schema(
        _read_complete_rowset_rows(spark, data_dir),
        CUSTOMER_ROWSET_SCHEMA.replace("decimal(38,0)", "decimal(38,2)"),
    )
