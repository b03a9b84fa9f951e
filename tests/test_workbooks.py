from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from itertools import count, takewhile

import pytest

from headrace.plans.inputs import EXPORT_TIME, SFTP_FILES
from headrace.plans.workbooks import sheets
from headrace.sources.tables import open_table
from tests import brute_force
from tests.documents import RawCell, xlsx_file
from tests.support import assert_same_rows, read_input_rows, collect_rows

DAY = date(2024, 2, 29)


def add_files(inbox, *contents, names=None):
    files = [
        {
            "file_id": n,
            "remote_dir": "/",
            "file_name": names[n] if names else f"{n}.xlsx",
            "file_bytes": content,
        }
        for n, content in enumerate(contents)
    ]
    inbox.add(
        SFTP_FILES, [file | {"modified_at": EXPORT_TIME} for file in files + files[:1]]
    )


def find_tables_sequentially(cells, rows_to_skip, gap):
    """Scan row by row, yielding each table's header row number, data row count and non-empty data columns."""
    non_empty_rows, header_row = {row for row, _ in cells}, rows_to_skip + 1
    while header_row <= max(non_empty_rows):
        last_row = header_row
        while last_row + 1 in non_empty_rows:
            last_row += 1
        yield header_row, last_row - header_row, {
            column for row, column in cells if header_row < row <= last_row
        }
        header_row = last_row + gap + 1


def assert_tables_match_reference(spark, data_dir, table_number, **layout):
    cells_by_file = defaultdict(dict)
    expected_bounds = []
    expected_cells = []
    for cell in (
        sheets.workbook_cells(spark, data_dir).where("sheet_name = 'report'").collect()
    ):
        cells_by_file[cell.file_id][cell.sheet_row, cell.sheet_column] = cell[-3:]
    for file_id, cells in cells_by_file.items():
        for number, (header_row, row_count, columns) in enumerate(
            find_tables_sequentially(cells, **layout), 1
        ):
            expected_bounds.append(
                (file_id, number, header_row, row_count, len(columns))
            )
            for column in columns if number == table_number else ():
                (cell_type, name, _), *data = [
                    cells.get((header_row + n, column), [None] * 3)
                    for n in range(row_count + 1)
                ]
                name = name if cell_type == "text" else None
                expected_cells += [
                    (file_id, n, column, name, *cell[1:])
                    for n, cell in enumerate(data, 1)
                ]
    assert expected_cells
    assert_same_rows(
        sheets.workbook_table_bounds(spark, data_dir, **layout), expected_bounds
    )
    assert_same_rows(
        sheets.workbook_nth_table(spark, data_dir, table_number=table_number, **layout),
        expected_cells,
    )


@pytest.mark.parametrize("shared", [False, True])
def test_cells_round_trip_through_xlsx(spark, inbox, store, shared):
    formulas = [
        RawCell("><f>1+1</f><v>2</v>"),
        RawCell('t="str"><f>A1</f><v>x</v>'),
        RawCell('t="e"><v>#N/A</v>'),
    ]
    workbook = {
        "one": [[" a & b ", 1.5, True, DAY, None, ""], [], formulas],
        "two": [[None] * 27 + [False]],
    }
    # The corrupt files are synthetic test data.
    add_files(inbox, xlsx_file(workbook, shared=shared), xlsx_file(workbook)[:-30], b"")
    assert_same_rows(
        sheets.workbook_cells(spark, inbox.path, store=store),
        [
            (0, "one", 1, 1, "text", " a & b ", None),
            (0, "one", 1, 2, "number", None, 1.5),
            (0, "one", 1, 3, "boolean", "true", None),
            (0, "one", 1, 4, "date", "2024-02-29", None),
            (0, "one", 3, 1, "number", None, 2.0),
            (0, "one", 3, 2, "text", "x", None),
            (0, "two", 1, 28, "boolean", "false", None),
        ],
    )
    assert_same_rows(
        open_table(spark, f"{store}/workbook_problems"),
        [(1, "unreadable"), (2, "unreadable")],
    )


def test_sample_cells_match_reference_reader(spark, data_dir):
    files = {
        file["file_id"]: file
        for file in read_input_rows(data_dir, SFTP_FILES)
        if "xls" in file["file_name"]
    }
    expected = [
        (file_id, *cell)
        for file_id, file in files.items()
        for cell in brute_force.read_workbook_cells(file["file_bytes"])
    ]
    assert_same_rows(sheets.workbook_cells(spark, data_dir), expected)


def test_sample_boats_match_reference_reader(spark, data_dir):
    files = sorted(
        read_input_rows(data_dir, SFTP_FILES), key=lambda file: file["file_id"]
    )
    latest_files = {
        file["file_name"]: file
        for file in files
        if file["remote_dir"] == "/" and "xls" in file["file_name"]
    }
    cell_types = {
        "boat_id": "number",
        "boat_name": "text",
        "hull": "text",
        "length_m": "number",
        "price": "number",
    }
    expected = []
    for file in latest_files.values():
        cells = [
            cell[1:]
            for cell in brute_force.read_workbook_cells(file["file_bytes"])
            if cell[0] == "boats"
        ]
        values = {
            (row, column, cell_type): text or number
            for row, column, cell_type, text, number in cells
        }
        columns = {
            text: column for row, column, _, text, _ in reversed(cells) if row == 1
        }
        for row in takewhile({cell[0] for cell in cells}.__contains__, count(2)):
            day = values.get((row, columns.get("listed_on"), "date"))
            boat_id, *fields = [
                values.get((row, columns.get(name), cell_type))
                for name, cell_type in cell_types.items()
            ]
            expected.append(
                (
                    file["file_id"],
                    row,
                    boat_id and int(boat_id),
                    *fields,
                    day and date.fromisoformat(day),
                )
            )
    assert_same_rows(sheets.workbook_load_end_to_end(spark, data_dir), expected)


def test_supports_1904_date_system(spark, inbox):
    add_files(
        inbox,
        xlsx_file(
            {"a": [[RawCell('s="1"><v>1.75</v>')]]},
            properties='<workbookPr date1904="1"/>',
        ),
    )
    assert collect_rows(
        sheets.workbook_cells(spark, inbox.path).select("text_value")
    ) == [("1904-01-02",)]


def test_sample_tables_match_sequential_scan(spark, data_dir):
    assert_tables_match_reference(spark, data_dir, 2, rows_to_skip=1, gap=2)


@pytest.mark.parametrize(("rows_to_skip", "gap"), [(0, 0), (1, 2), (4, 1), (0, 5)])
def test_ragged_sheets_match_sequential_scan(spark, inbox, rows_to_skip, gap):
    rng = random.Random(gap)

    def make_random_sheet(blank_row_prob):
        choices = [None, None, "x", 7, DAY]
        return [
            [] if rng.random() < blank_row_prob else rng.choices(choices, k=3)
            for _ in range(rng.randint(0, 30))
        ]

    add_files(
        inbox,
        *[xlsx_file({"report": make_random_sheet(rng.random())}) for _ in range(150)],
    )
    assert_tables_match_reference(
        spark, inbox.path, 3, rows_to_skip=rows_to_skip, gap=gap
    )


def test_header_is_first_row_after_gap(spark, inbox):
    rows = [
        ["title"],
        ["a", "b"],
        [1],
        [2, 3],
        [],
        ["in the gap"],
        [],
        [4],
        [],
        [],
        [],
        [],
        [],
        ["last"],
    ]
    add_files(inbox, xlsx_file({"report": rows}))
    bounds_df = sheets.workbook_table_bounds(spark, inbox.path).drop("file_id")
    assert_same_rows(
        bounds_df, [(1, 2, 2, 2), (2, 7, 1, 1), (3, 11, 0, 0), (4, 14, 0, 0)]
    )


@pytest.mark.parametrize(
    "job", [sheets.workbook_nth_table, sheets.workbook_load_end_to_end]
)
def test_rejects_invalid_layout_options(spark, sample_dir, job):
    with pytest.raises(ValueError, match="numbered from 1"):
        job(spark, sample_dir, table_number=0)
    with pytest.raises(ValueError, match="negative"):
        job(spark, sample_dir, gap=-1)


def test_column_types_are_inferred_from_data_rows_only(spark, inbox):
    rows = [
        ["whole", "part", "huge", "day", "flag", "mixed", 7, "unused"],
        [12.0, 1, 2.0**63, DAY, True, "5", 1],
        [-3, 1.5, None, None, False, 5],
        [None],
        ["below the table"] * 8,
    ]
    add_files(inbox, xlsx_file({"boats": rows}))
    assert_same_rows(
        sheets.workbook_column_types(spark, inbox.path),
        [
            (0, 1, "whole", "bigint", 2, 0),
            (0, 2, "part", "double", 2, 0),
            (0, 3, "huge", "double", 1, 1),
            (0, 4, "day", "date", 1, 1),
            (0, 5, "flag", "boolean", 2, 0),
            (0, 6, "mixed", "string", 2, 0),
            (0, 7, None, "bigint", 1, 1),
        ],
    )


def test_load_maps_columns_by_header_and_reports_errors(spark, inbox, store, caplog):
    caplog.set_level("INFO", "headrace")
    old_rows = [["boat_id"], [99]]
    new_rows = [
        ["price", "boat_id", "price", "hull", "listed_on"],
        [5, 1, 6, None, DAY],
        ["n/a", 1.5, 6, None, 3],
    ]
    other_rows = [["boat_name", "Boat_id"], [" Ark ", 2], [None, 3], [], ["below"]]
    workbooks = [
        {"boats": old_rows},
        {"notes": old_rows, "boats": new_rows},
        {"boats": other_rows},
        {"Boats": old_rows},
    ]
    add_files(
        inbox,
        *map(xlsx_file, workbooks),
        b"",
        names=["a.xlsx", "a.xlsx", "b.xlsx", "c.xlsx", "d.xls"],
    )
    assert_same_rows(
        sheets.workbook_load_end_to_end(spark, inbox.path, store=store),
        [
            (1, 2, 1, None, None, None, 5.0, DAY),
            (1, 3, None, None, None, None, None, None),
            (2, 2, None, " Ark ", None, None, None, None),
            (2, 3, None, None, None, None, None, None),
        ],
    )
    assert open_table(spark, f"{store}/boats").columns[2:] == [
        "boat_id",
        "boat_name",
        "price",
        "listed_on",
    ]
    errors_df = open_table(spark, f"{store}/workbook_problems")
    assert_same_rows(errors_df, [(3, "missing_sheet"), (4, "unreadable")])
    assert f"Wrote {store}/boats from table 1 of sheet 'boats'" in caplog.text


def test_load_infers_types_over_all_files(spark, inbox):
    first_sheet = [
        ["title"],
        ["a"],
        [1],
        [],
        ["id", "note", "size.cm", "code"],
        [1, None, 2, 7],
    ]
    second_sheet = [
        ["title"],
        ["a"],
        [1],
        [2],
        [],
        ["id", "note", "size.cm", "code"],
        [2, None, 2.5, "x"],
    ]
    add_files(inbox, xlsx_file({"s": first_sheet}), xlsx_file({"s": second_sheet}))
    loaded_df = sheets.load_sheet_table(
        spark, inbox.path, sheet="s", table_number=2, gap=1, rows_to_skip=1
    )
    assert loaded_df.dtypes[2:] == [
        ("id", "bigint"),
        ("size.cm", "double"),
        ("code", "string"),
    ]
    assert_same_rows(loaded_df, [(0, 6, 1, 2.0, "7"), (1, 7, 2, 2.5, "x")])


def test_colliding_column_names_get_numeric_suffix(spark, inbox):
    add_files(inbox, xlsx_file({"boats": [["price", "Price", "file_id"], [1, 2, 3]]}))
    (row,) = sheets.load_sheet_table(spark, inbox.path).collect()
    assert row.asDict() == {
        "file_id": 0,
        "sheet_row": 2,
        "price": 1,
        "Price_2": 2,
        "file_id_2": 3,
    }


def test_load_without_workbooks_returns_declared_columns(spark, inbox):
    add_files(inbox)
    loaded_df = sheets.workbook_load_end_to_end(spark, inbox.path)
    assert (len(loaded_df.columns), collect_rows(loaded_df)) == (8, [])
