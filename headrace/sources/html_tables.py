"""Extract tables from HTML pages, tolerating malformed markup as browsers do."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.operators.python_rows import expand_rows

# The largest spans that browsers honour.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534
SECTIONS = ("thead", "tbody", "tfoot")

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<hidden>script|style|template|textarea|title)[\s/>].*?(?:</(?P=hidden)\b[^>]*>|\Z)
           | (?P<tag>/?[a-z][^\s/>]*) (?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?/][^>]*>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*("[^"]*"|'[^']*'|\S*)""")


def extract_table_rows(
    pages_df: DataFrame, html_column: str, table_index: int | None = None
) -> DataFrame:
    """Return one row per HTML table row, optionally limited to ``table_index``. Other columns are repeated.

    Adds ``table_index`` (0-based), ``row_no`` (1-based), ``body_row_no`` (null for header rows) and
    ``cells`` in column order. A spanning cell fills every position it covers. Positions without a
    cell are null, and empty cells are empty strings.
    """
    schema = "table_index int, row_no int, body_row_no int, cells array<string>"
    return expand_rows(
        pages_df, partial(parse_tables, only=table_index), [html_column], schema
    )


def extract_table_records(
    pages_df: DataFrame,
    html_column: str,
    columns: Sequence[str | None],
    table_index: int = 0,
) -> DataFrame:
    """Return the body rows of one table, numbered by ``row_no``.

    ``columns`` assigns column names by position; None skips that position.
    """
    passthrough_columns = [name for name in pages_df.columns if name != html_column]
    cell_columns = [
        F.nullif(F.get("cells", index), F.lit("")).alias(name)
        for index, name in enumerate(columns)
        if name
    ]
    body_df = extract_table_rows(pages_df, html_column, table_index).where(
        F.col("body_row_no").isNotNull()
    )
    return body_df.select(
        *passthrough_columns, F.col("body_row_no").alias("row_no"), *cell_columns
    )


def extract_table_grid(pages_df: DataFrame, html_column: str) -> DataFrame:
    """Explode every table into one row per grid position covered by a cell."""
    passthrough_columns = [name for name in pages_df.columns if name != html_column]
    return (
        extract_table_rows(pages_df, html_column)
        .select("*", F.posexplode("cells").alias("place", "text"))
        .where(F.col("text").isNotNull())
        .select(
            *passthrough_columns,
            "table_index",
            "row_no",
            (F.col("place") + 1).alias("column_no"),
            F.col("body_row_no").isNull().alias("is_header"),
            F.nullif("text", F.lit("")).alias("cell_text"),
        )
    )


def parse_tables(page: str | None, only: int | None = None) -> Iterator[tuple]:
    """Yield the ``extract_table_rows`` rows for one page, optionally limited to the table at index ``only``."""
    for index, table in enumerate(_find_tables(page or "")):
        if only in (None, index):
            yield from ((index, *row) for row in table.lay_out())


@dataclass
class _Cell:
    tag: str
    colspan: int = 1
    rowspan: int = 1
    text: list[str] = field(default_factory=list)


class _Table:
    """Builds sections, rows and cells from tags, inferring omitted start and end tags."""

    def __init__(self) -> None:
        self.sections: list[tuple[str, list[list[_Cell]]]] = []
        self.section = self.row = self.cell = None

    def take(self, tag: str, attributes: str) -> None:
        if tag in ("td", "th"):
            if self.row is None:
                self.take("tr", "")
            self.cell = (
                _Cell(tag, *_parse_spans(attributes)) if attributes else _Cell(tag)
            )
            self.row.append(self.cell)
        elif self.cell and tag == f"/{self.cell.tag}":
            self.cell = None
        elif tag == "tr":
            if self.section is None:
                self.take("tbody", "")
            self.row, self.cell = [], None
            self.section.append(self.row)
        elif tag == "/tr":
            self.row = self.cell = None
        elif tag in SECTIONS:
            self.section, self.row, self.cell = [], None, None
            self.sections.append((tag, self.section))
        elif tag in ("caption", "colgroup", "col") or (
            self.sections and tag == f"/{self.sections[-1][0]}"
        ):
            self.section = self.row = self.cell = None

    def lay_out(self) -> Iterator[tuple[int, int | None, list[str | None]]]:
        in_implicit_header = all(
            section_tag != "thead" for section_tag, _ in self.sections
        )
        row_no = body_row_no = 0
        for section_tag, rows in self.sections:
            occupied: dict[int, tuple[str, int]] = {}
            for row in rows:
                row_no, start_col = row_no + 1, 0
                occupied = {
                    col: (text, end_row)
                    for col, (text, end_row) in occupied.items()
                    if end_row > row_no
                }
                for cell in row:
                    while start_col in occupied:
                        start_col += 1
                    span = " ".join("".join(cell.text).split()), row_no + cell.rowspan
                    for col in range(start_col, start_col + cell.colspan):
                        occupied.setdefault(col, span)
                in_implicit_header = (
                    in_implicit_header
                    and bool(row)
                    and all(cell.tag == "th" for cell in row)
                )
                is_header = in_implicit_header or section_tag == "thead"
                body_row_no += not is_header
                cell_texts = [
                    occupied[col][0] if col in occupied else None
                    for col in range(max(occupied, default=-1) + 1)
                ]
                yield row_no, None if is_header else body_row_no, cell_texts


def _find_tables(page: str) -> list[_Table]:
    tables, open_tables, position = [], [], 0

    def add_text(text: str) -> None:
        for table in open_tables:
            if table.cell:
                table.cell.text.append(html.unescape(text))

    for markup in _MARKUP.finditer(page):
        if position < markup.start():
            add_text(page[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if open_tables and (
            tag == "/table" or (tag == "table" and not open_tables[-1].cell)
        ):
            open_tables.pop()
        if tag == "table":
            tables.append(_Table())
            open_tables.append(tables[-1])
        elif tag in ("br", "/br"):
            add_text(" ")
        elif open_tables:
            open_tables[-1].take(tag, markup["attributes"])
    add_text(page[position:])
    return tables


def _parse_spans(attributes: str) -> tuple[int, int]:
    """Parse a cell's colspan and rowspan. A rowspan of 0 extends to the end of the section."""
    numeric_attrs = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        if digits := re.match(r"""["']?\s*\+?0*([0-9]{1,9})""", value):
            numeric_attrs.setdefault(name.lower(), int(digits[1]))
    colspan = numeric_attrs.get("colspan") or 1
    rowspan = numeric_attrs.get("rowspan", 1) or MAX_ROWSPAN
    return min(colspan, MAX_COLSPAN), min(rowspan, MAX_ROWSPAN)
