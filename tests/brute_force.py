"""Slow, pure-Python reference implementations of the merges and readers, used to compute expected results.

The document readers share no code with the library and support only the features used by the sample files.
"""

from __future__ import annotations

import csv
import gzip
import html
import io
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser

from headrace.operators.merge import MergeSpec

DEAL_COLUMNS = [
    "opp_id",
    "company_name",
    "close_date",
    "opp_stage",
    "opp_name",
    "opp_desc",
    "opp_amount",
    "prob",
]


def merge(
    target: list[dict],
    source: list[dict],
    spec: MergeSpec,
    now: datetime,
    *,
    literal: bool,
    step: str | None,
) -> tuple[list[dict], list[dict]]:
    """Merge step by step, comparing all row pairs per key. Return the merged rows and the ambiguous matches."""

    def get_key(row):
        return tuple(row[name] for name in spec.key)

    def matches(old, new):
        pairs = [(old[name], new[name]) for name in spec.compared]
        return None not in get_key(old) and any(
            a != b and not (literal and None in (a, b)) for a, b in pairs
        )

    table = defaultdict(list)
    steps = defaultdict(lambda: defaultdict(list))
    ambiguous = []
    for row in target:
        table[get_key(row)].append(dict(row))
    for row in sorted(source, key=lambda row: [row[name] for name in spec.order]):
        steps[row[step] if step else 0][get_key(row)].append(row)
    for _, source_by_key in sorted(steps.items()):
        for key, source_rows in source_by_key.items():
            target_rows = table[key]
            if literal:
                inserts = [
                    new
                    for new in source_rows
                    if not any(matches(old, new) for old in target_rows)
                ]
            else:
                source_rows = source_rows[-1:]
                inserts = [] if target_rows or None in key else source_rows
            for old in target_rows:
                matched = [new for new in source_rows if matches(old, new)]
                if matched:
                    old |= {name: matched[-1][name] for name in spec.updated}
                    old |= {spec.time_column: now, spec.label_column: spec.update_label}
                if len(matched) > 1:
                    ambiguous.append(
                        old | {name: matched[-1][name] for name in spec.order}
                    )
            target_rows += [
                new | {spec.time_column: now, spec.label_column: spec.insert_label}
                for new in inserts
            ]
    return [row for rows in table.values() for row in rows], ambiguous


def project(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in rows]


def read_exports(files: list[dict]) -> tuple[list[dict], list[dict]]:
    """Parse CSV deal exports and return the accepted and rejected rows."""
    accepted, rejected = [], []
    for file in {file["file_id"]: file for file in files}.values():
        content = file["file_bytes"]
        try:
            text = (
                gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
            ).decode()
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            rejected.append(file | {"line_no": 0, "reason": "file", "raw_line": None})
            continue
        for line_no, line in enumerate(re.split("\r?\n", text), 1):
            try:
                if line and line_no > 1:
                    accepted.append(file | {"line_no": line_no} | _parse_deal(line))
            except ValueError as error:
                rejected.append(
                    file | {"line_no": line_no, "reason": str(error), "raw_line": line}
                )
    return accepted, rejected


def _parse_deal(line: str) -> dict:
    try:
        fields = [field or None for field in next(csv.reader([line], strict=True))]
        deal = dict(zip(DEAL_COLUMNS, fields, strict=True))
    except (csv.Error, ValueError):
        raise ValueError("fields") from None
    for name, limit in (("opp_id", 2**63), ("opp_amount", 10**38), ("prob", 10**4)):
        deal[name] = deal[name] and _parse_integer(deal[name], limit)
    return deal | {"close_date": deal["close_date"] and _parse_date(deal["close_date"])}


def _parse_integer(text: str, limit: int) -> int:
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        value = int(
            Decimal(text).quantize(Decimal(1), ROUND_HALF_UP, Context(prec=200))
        )
        if abs(value) < limit:
            return value
    raise ValueError("number")


def _parse_date(text: str) -> date:
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y"):
        try:
            parsed = datetime.strptime(text, date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format).lower() == text.lower():
            return parsed.date()
    raise ValueError("date")


def extract_pdf_text(content: bytes) -> str:
    """Extract the text of a PDF, assuming each text-showing command produces one line."""

    def seek_object(object_id: bytes) -> bytes:
        return content[content.index(b"\n%s 0 obj" % object_id) :]

    text = b""
    for page_id in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", content)[1]
    ):
        stream = seek_object(re.search(rb"/Contents (\d+)", seek_object(page_id))[1])
        header, commands = re.search(
            rb"(.*?)stream\n(.*?)\nendstream", stream, re.DOTALL
        ).groups()
        for command in (
            zlib.decompress(commands) if b"Flate" in header else commands
        ).split(b"\n"):
            if re.search(rb" T[jJ]", command):
                for literal, hex_digits in re.findall(
                    rb"\(((?:\\.|[^\\)])*)\)|<(\w*)>", command
                ):
                    literal = re.sub(
                        rb"\\(.)", lambda m: m[1] if m[1] in b"()" else m[0], literal
                    )
                    text += literal.decode("unicode_escape").encode(
                        "latin-1"
                    ) + bytes.fromhex(hex_digits.decode())
                text += b"\n"
    return text.decode("cp1252")


def read_workbook_cells(content: bytes) -> list[tuple]:
    """Return a workbook's cells, treating styles 1 and 2 as dates, or an empty list if it is not a zip file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<f>.*?</f>|<.*?>", "", markup))

    shared_strings = [
        extract_text(item)
        for item in re.findall("(?s)<si>.*?</si>", parts.get("sharedStrings.xml", ""))
    ]
    targets = dict(
        re.findall(r'Id="(\w+)".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    cells = []
    for sheet, rel_id in re.findall(
        r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["workbook.xml"]
    ):
        for letters, row, attrs, body in re.findall(
            r'(?s)<c r="(\D+)(\d+)"([^>/]*)>(.*?)</c>', parts[targets[rel_id]]
        ):
            value = (
                shared_strings[int(extract_text(body))]
                if 't="s"' in attrs
                else extract_text(body)
            )
            if 't="b"' in attrs:
                cell = "boolean", "true" if value == "1" else "false", None
            elif "t=" in attrs:
                cell = "text", value, None
            elif re.search('s="[12]"', attrs):
                cell = "date", str(date(1899, 12, 30) + timedelta(int(value))), None
            else:
                cell = "number", None, float(value)
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            cells += [(sheet, int(row), column, *cell)] if value else []
    return cells


class HtmlTableParser(HTMLParser):
    """Parses HTML tables into ``cells``, keyed by (table, row, column). Nested tables are not supported."""

    def __init__(self, page: str) -> None:
        super().__init__()
        self.pieces = {}
        self.open_cell = []
        self.table = -1
        self.row = 0
        self.feed(page)
        self.cells = {
            key: " ".join("".join(fragments).split()) or None
            for key, fragments in self.pieces.items()
        }

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        if tag == "table":
            self.table, self.row = self.table + 1, 0
        self.row += tag == "tr"
        self.open_cell.append(" " if tag == "br" else "")
        if tag in ("td", "th"):
            column = next(
                n for n in range(1, 99) if (self.table, self.row, n) not in self.pieces
            )
            for row_offset in range(int(dict(attrs).get("rowspan", 1))):
                for column_offset in range(int(dict(attrs).get("colspan", 1))):
                    self.pieces[
                        self.table, self.row + row_offset, column + column_offset
                    ] = self.open_cell

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self.open_cell = []
        if tag == "table":
            self.pieces = {
                key: text
                for key, text in self.pieces.items()
                if key[:2] <= (self.table, self.row)
            }

    def handle_data(self, data):
        self.open_cell.append(data)
