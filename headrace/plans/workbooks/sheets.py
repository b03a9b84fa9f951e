"""Jobs that ingest workbooks from the SFTP server."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.operators.evaluation import repartition_if_small
from headrace.operators.joins import deduplicate_by_key
from headrace.operators.sheet_tables import (
    TableLayout,
    validate_table_number,
    describe_columns,
    locate_tables,
    table_cells,
    table_grid,
    typed_rows,
    with_column_counts,
)
from headrace.plans.inputs import SFTP_FILES
from headrace.session import materialize, resolve_output_folder
from headrace.sources.sftp import ROOT, filter_matching_files
from headrace.sources.stage import Stage
from headrace.sources.tables import save_table
from headrace.sources.workbooks import ParsedWorkbooks, read_workbooks

log = logging.getLogger(__name__)

WORKBOOK_PATTERN = STAGE_FOLDER = "xls"
BOAT_COLUMNS = "boat_id bigint, boat_name string, hull string, length_m double, price double, listed_on date"


def _load_workbooks(
    spark: SparkSession, data_dir: str, sheet: str | None = None
) -> ParsedWorkbooks:
    files = SFTP_FILES.read(spark, data_dir).where(
        F.col("file_name").contains(WORKBOOK_PATTERN)
    )
    return read_workbooks(
        repartition_if_small(
            deduplicate_by_key(files.select("file_id", "file_bytes"), "file_id")
        ),
        sheet,
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Parse every sheet of every workbook into typed cells. Unreadable files are listed in ``workbook_problems``."""
    workbooks = _load_workbooks(spark, data_dir)
    save_table(
        workbooks.problems, f"{resolve_output_folder(spark, store)}/workbook_problems"
    )
    return workbooks.cells


def workbook_table_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet: str = "report",
    gap: int = 2,
    rows_to_skip: int = 1,
) -> DataFrame:
    """Find the bounds of each table stacked on a sheet, starting from the end of the previous table."""
    layout = TableLayout(rows_to_skip, gap)
    cells = _load_workbooks(spark, data_dir, sheet).cells
    return with_column_counts(locate_tables(cells, layout), cells)


def workbook_nth_table(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet: str = "report",
    table_number: int = 2,
    gap: int = 2,
    rows_to_skip: int = 1,
) -> DataFrame:
    """Extract the nth stacked table on a sheet, as one row per cell."""
    validate_table_number(table_number)
    layout = TableLayout(rows_to_skip, gap)
    cells = table_cells(
        _load_workbooks(spark, data_dir, sheet).cells, table_number, layout
    )
    return table_grid(materialize(cells, "sheet-table"))


def workbook_column_types(
    spark: SparkSession, data_dir: str, *, sheet: str = "boats"
) -> DataFrame:
    """Infer the column types of each workbook's first table to detect schema drift between files."""
    return describe_columns(
        table_cells(_load_workbooks(spark, data_dir, sheet).cells, 1, TableLayout())
    )


def load_sheet_table(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet: str = "boats",
    table_number: int = 1,
    gap: int = 0,
    rows_to_skip: int = 0,
    columns: str | None = None,
    target: str = "boats",
    store: str | None = None,
) -> DataFrame:
    """Stage the current workbooks and overwrite ``target`` with the selected table from each.

    Column types are inferred unless ``columns`` declares them. Columns with no values are
    dropped. Files that are unreadable or missing the sheet are listed in ``workbook_problems``.
    """
    validate_table_number(table_number)
    store = resolve_output_folder(spark, store)
    layout = TableLayout(rows_to_skip, gap)
    stage = Stage(spark, f"{store}/stage")
    staged_files = stage.put(
        filter_matching_files(SFTP_FILES.read(spark, data_dir), ROOT, WORKBOOK_PATTERN),
        STAGE_FOLDER,
    )
    workbooks = read_workbooks(stage.read(staged_files), sheet)
    save_table(workbooks.problems, f"{store}/workbook_problems")
    cells = materialize(
        table_cells(workbooks.cells, table_number, layout), "sheet-table"
    )
    declared_types = columns and {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(columns)
    }
    saved_df = save_table(typed_rows(cells, declared_types), f"{store}/{target}")
    log.info(
        "Wrote %s/%s from table %d of sheet %r in %s/stage",
        store,
        target,
        table_number,
        sheet,
        store,
    )
    return saved_df


def workbook_load_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet: str = "boats",
    table_number: int = 1,
    gap: int = 0,
    rows_to_skip: int = 0,
    columns: str = BOAT_COLUMNS,
    target: str = "boats",
    store: str | None = None,
) -> DataFrame:
    """Load the fleet workbooks with declared column types, and return every declared column."""
    table_options = {
        "sheet": sheet,
        "table_number": table_number,
        "gap": gap,
        "rows_to_skip": rows_to_skip,
    }
    saved_df = load_sheet_table(
        spark, data_dir, columns=columns, target=target, store=store, **table_options
    )
    return saved_df.to(StructType.fromDDL(f"file_id bigint, sheet_row int, {columns}"))
