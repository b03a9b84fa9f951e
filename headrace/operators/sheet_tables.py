"""Extract vertically stacked tables from the sheet cells of multiple workbooks.

All data is keyed by ``file_id``. The only group that is collected is a sheet's row numbers, which
the file format limits to about a million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headrace.operators.python_rows import expand_rows
from headrace.sources.workbooks import BOOLEAN, DATE, MAX_COLUMNS, NUMBER, TEXT

COLUMN_KEYS = ["file_id", "sheet_column"]


@dataclass(frozen=True)
class TableLayout:
    """Vertical layout of the tables on a sheet.

    The first header comes after ``rows_to_skip`` rows. A table's data ends before the next blank
    row, and the next header comes ``gap`` rows after the data, regardless of that row's contents.
    """

    rows_to_skip: int = 0
    gap: int = 0

    def __post_init__(self) -> None:
        if self.rows_to_skip < 0 or self.gap < 0:
            raise ValueError("Neither the rows to skip nor the gap can be negative.")

    def walk_down(
        self, non_blank_rows: Iterable[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each table's number, header row and data row count, given a sheet's non-blank row numbers.

        Each header position depends on the previous table. Spark's ``aggregate`` can express that, but it
        copies the accumulated tables at every step, which is quadratic on a long sheet.
        """
        non_blank = set(non_blank_rows)
        table_number, header_row, last_row = 1, self.rows_to_skip + 1, max(non_blank)
        while header_row <= last_row:
            end_row = next(row for row in count(header_row) if row + 1 not in non_blank)
            yield table_number, header_row, end_row - header_row
            table_number, header_row = table_number + 1, end_row + self.gap + 1


def locate_tables(cells_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the ``table_number``, ``header_row`` and ``data_rows`` of every table in each file."""
    sheets_df = cells_df.groupBy("file_id").agg(
        F.collect_set("sheet_row").alias("filled_rows")
    )
    output_schema = "table_number int, header_row int, data_rows int"
    return expand_rows(sheets_df, layout.walk_down, ["filled_rows"], output_schema)


def with_column_counts(tables_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Add ``column_count``, the number of columns with at least one data value, to each located table."""
    header_row = F.col("header_row")
    data_row_numbers = F.when(
        F.col("data_rows") > 0,
        F.sequence(header_row + 1, header_row + F.col("data_rows")),
    )
    return (
        tables_df.withColumn("sheet_row", F.explode_outer(data_row_numbers))
        .join(cells_df, ["file_id", "sheet_row"], "left")
        .groupBy(*tables_df.columns)
        .agg(F.size(F.collect_set("sheet_column")).alias("column_count"))
    )


def table_cells(
    cells_df: DataFrame, table_number: int, layout: TableLayout
) -> DataFrame:
    """Return the cells of each file's n-th table, with ``data_rows`` and ``row_no`` (0 for the header)."""
    validate_table_number(table_number)
    table_df = locate_tables(cells_df, layout).where(
        F.col("table_number") == table_number
    )
    return (
        cells_df.join(table_df, "file_id")
        .withColumn("row_no", F.col("sheet_row") - F.col("header_row"))
        .where(F.col("row_no").between(0, F.col("data_rows")))
        .drop("sheet_name", "table_number", "header_row")
    )


def validate_table_number(table_number: int) -> None:
    """Raise ``ValueError`` if the table number is less than 1."""
    if table_number < 1:
        raise ValueError(
            f"Tables are numbered from 1, so there is no table {table_number}."
        )


def describe_columns(table_df: DataFrame) -> DataFrame:
    """Return each column's name, inferred type and cell counts per file, excluding columns with no data values."""
    filled_count = F.count_if(_is_data_row())
    return (
        table_df.groupBy(*COLUMN_KEYS)
        .agg(
            F.max(F.when(_is_text_header(), F.col("text_value"))).alias("column_name"),
            _inferred_type().alias("inferred_type"),
            filled_count.cast("int").alias("filled_cells"),
            (F.max("data_rows") - filled_count).cast("int").alias("empty_cells"),
        )
        .where(F.col("filled_cells") > 0)
    )


def table_grid(table_df: DataFrame) -> DataFrame:
    """Return one row per data row and non-empty column, including empty cells."""
    row_numbers = F.sequence(F.lit(1), F.col("filled_cells") + F.col("empty_cells"))
    return (
        describe_columns(table_df)
        .withColumn("row_no", F.explode(row_numbers))
        .join(table_df, [*COLUMN_KEYS, "row_no"], "left")
        .select(
            "file_id",
            "row_no",
            "sheet_column",
            "column_name",
            "text_value",
            "number_value",
        )
    )


def typed_rows(
    table_df: DataFrame, declared_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Pivot cells into typed rows, with a column for each header that has a value in at least one file.

    Columns are matched by exact header text, using the leftmost of any duplicates. ``declared_types``
    restricts the output to the given names and types, and cells of another type become null. Otherwise
    types are inferred across all files, and mixed-type columns become strings.
    """
    headers = table_df.where(_is_text_header()).groupBy(
        "file_id", F.col("text_value").alias("name")
    )
    cells_df = table_df.where(_is_data_row()).join(
        headers.agg(F.min("sheet_column").alias("sheet_column")), COLUMN_KEYS, "left"
    )
    is_selected = (
        F.col("name").isin(*declared_types)
        if declared_types
        else F.col("name").isNotNull()
    )
    inferred = _non_empty_column_types(cells_df.where(is_selected))
    types = (
        {name: declared_types[name] for name in declared_types if name in inferred}
        if declared_types
        else inferred
    )
    row_keys = ["file_id", "sheet_row"]
    agg_exprs = [
        F.max(
            F.when(
                F.col("name") == name, _value(types[name], any_kind=not declared_types)
            )
        ).alias(alias)
        for name, alias in _disambiguate_column_names(types, taken=row_keys)
    ]
    return (
        cells_df.groupBy(*row_keys).agg(*agg_exprs)
        if agg_exprs
        else cells_df.select(*row_keys).distinct()
    )


def _disambiguate_column_names(
    names: Iterable[str], taken: Iterable[str]
) -> Iterator[tuple[str, str]]:
    """Yield each name with a unique alias. Spark is case-insensitive, so 'Price' after 'price' becomes 'Price_2'."""
    used_names = set(taken)
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        alias = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(alias.lower())
        yield name, alias


def _non_empty_column_types(cells_df: DataFrame) -> dict[str, str]:
    columns_df = cells_df.groupBy("name").agg(
        _inferred_type().alias("type"), F.avg("sheet_column").alias("place")
    )
    columns = columns_df.orderBy("place", "name").take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            "The workbooks have more different headers than fit one table. Declare the columns."
        )
    return {column.name: column.type for column in columns}


def _is_data_row() -> Column:
    return F.col("row_no") > 0


def _is_text_header() -> Column:
    return (F.col("row_no") == 0) & (F.col("kind") == TEXT)


def _is_integer() -> Column:
    number = F.col("number_value")
    return (
        (F.col("kind") == NUMBER)
        & (number % 1 == 0)
        & (number >= -(2.0**63))
        & (number < 2.0**63)
    )


def _inferred_type() -> Column:
    def all_data_rows_match(condition: Column) -> Column:
        return F.bool_and(condition | ~_is_data_row())

    return (
        F.when(all_data_rows_match(_is_integer()), "bigint")
        .when(all_data_rows_match(F.col("kind") == NUMBER), "double")
        .when(all_data_rows_match(F.col("kind") == DATE), "date")
        .when(all_data_rows_match(F.col("kind") == BOOLEAN), "boolean")
        .otherwise("string")
    )


def _value(data_type: str, *, any_kind: bool) -> Column:
    kind = F.col("kind")
    text = F.col("text_value")
    number = F.col("number_value")
    as_integer = F.when(_is_integer(), number.cast("bigint"))
    as_text = F.coalesce(text, as_integer.cast("string"), number.cast("string"))
    exprs_by_type = {
        "bigint": as_integer,
        "double": number,
        "date": F.when(kind == DATE, text.cast("date")),
        "boolean": F.when(kind == BOOLEAN, text == "true"),
        "string": as_text if any_kind else F.when(kind == TEXT, text),
    }
    if data_type not in exprs_by_type:
        raise ValueError(
            f"A sheet column can be {', '.join(exprs_by_type)}, but not {data_type}."
        )
    return exprs_by_type[data_type]
