"""Read cells from XLSX workbooks. Python only unzips files and lists cell values; Spark extracts the tables."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.operators.python_rows import expand_rows
from headrace.session import materialize

TEXT = "text"
NUMBER = "number"
BOOLEAN = "boolean"
DATE = "date"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"

MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
# Excel stores dates as days since this epoch.
EXCEL_EPOCH = date(1899, 12, 30)
# IDs of the built-in date number formats, including East Asian formats.
DATE_FORMAT_IDS = frozenset(
    [14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 54, 57, 58]
)

CELL_SCHEMA = "sheet_name string, sheet_row int, sheet_column int, kind string, text_value string, number_value double"


class ParsedWorkbooks(NamedTuple):
    """Parse result with the non-empty ``cells`` and the per-file errors in ``problems``."""

    cells: DataFrame
    problems: DataFrame


def read_workbooks(files: DataFrame, sheet: str | None = None) -> ParsedWorkbooks:
    """Parse all sheets, or only ``sheet``, from the ``file_bytes`` of each ``file_id``.

    Numbers go in ``number_value``. Text, booleans and dates (``yyyy-MM-dd``) go in ``text_value``.
    Formulas return their cached results, and error values are treated as empty. The cells are
    materialized so that each file is parsed only once.
    """
    parsed = expand_rows(
        files,
        partial(_parse_cells_or_error, sheet=sheet),
        ["file_bytes"],
        CELL_SCHEMA,
        keep=["file_id"],
    )
    parsed = materialize(parsed, "cells")
    is_error = F.col("kind").isin(UNREADABLE, MISSING_SHEET)
    errors = parsed.where(is_error).select("file_id", F.col("kind").alias("problem"))
    return ParsedWorkbooks(parsed.where(~is_error), errors)


def _parse_cells_or_error(content: bytes, sheet: str | None) -> list[tuple]:
    try:
        reader = _WorkbookReader(content)
        if sheet is None or sheet in reader.sheets:
            return [
                (name, *cell)
                for name in reader.sheets
                if sheet in (None, name)
                for cell in reader.cells(name)
            ]
        error = MISSING_SHEET
    except MemoryError:
        raise
    except Exception:
        error = UNREADABLE
    return [(sheet, None, None, error, None, None)]


class _WorkbookReader:
    def __init__(self, content: bytes) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        workbook = self._parse(workbook_path)
        relationships = self._links(workbook_path)
        self.sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            relationship_id = next(
                value for name, value in sheet.items() if name.endswith("}id")
            )
            self.sheets[sheet.get("name")] = relationships[relationship_id][1]
        part_paths = dict(relationships.values())
        self._strings = [
            _join_text_runs(item)
            for item in self._parse(part_paths.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._parse(part_paths.get("styles")))
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            date(1904, 1, 1) if uses_1904_epoch else EXCEL_EPOCH
        ).toordinal()

    def cells(self, sheet: str) -> Iterator[tuple]:
        """Yield (row, column, kind, text, number) per non-empty cell, inferring omitted row and cell references."""
        row_no = 0
        for _, row in ElementTree.iterparse(self._archive.open(self.sheets[sheet])):
            if not row.tag.endswith("}row"):
                continue
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            namespace = row.tag.removesuffix("row")
            for cell in row.findall(f"{namespace}c"):
                letters = cell.get("r", "").rstrip("0123456789")
                column_no = (
                    reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0)
                    or column_no + 1
                )
                if not (0 < row_no <= MAX_ROWS and 0 < column_no <= MAX_COLUMNS):
                    raise ValueError("The cell lies outside any sheet.")
                if value := self._value(cell, namespace):
                    yield row_no, column_no, *value
            row.clear()

    def _value(self, cell: ElementTree.Element, namespace: str) -> tuple | None:
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            text = "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and text:
            text = self._strings[int(text)]
        if not text or cell_type == "e":
            return None
        if cell_type == "b":
            return BOOLEAN, "true" if text in ("1", "true") else "false", None
        if cell_type == "d":
            return DATE, date.fromisoformat(text.partition("T")[0]).isoformat(), None
        if cell_type != "n":
            return TEXT, text, None
        ordinal = self._day_zero + float(text)
        if (
            int(cell.get("s", 0)) in self._date_styles
            and 1 <= ordinal < date.max.toordinal() + 1
        ):
            return DATE, date.fromordinal(int(ordinal)).isoformat(), None
        return NUMBER, None, float(text)

    def _parse(self, path: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path) if path else "<absent/>")

    def _links(self, path: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of the part at ``path`` to its type and target path."""
        folder, name = posixpath.split(path)
        relationships = {}
        for relationship in self._parse(
            posixpath.join(folder, "_rels", f"{name}.rels")
        ):
            target = posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/")
            relationships[relationship.get("Id")] = (
                posixpath.basename(relationship.get("Type")),
                target,
            )
        return relationships


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate a string's rich text runs, skipping phonetic runs."""
    nodes = [
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    ]
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _date_styles(styles: ElementTree.Element) -> set[int]:
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        # Ignore quoted, escaped and bracketed display text. Alongside hours or seconds, "m" means minutes.
        tokens = set(
            re.sub(
                r'"[^"]*"|[\\_*].|\[(?![hs]+\])[^\]]*\]',
                "",
                custom_format.get("formatCode").lower(),
            )
        )
        is_date = tokens & set("dy") or ("m" in tokens and not tokens & set("hs"))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(is_date)
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        style_index
        for style_index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }
