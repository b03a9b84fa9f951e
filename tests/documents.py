"""Builders for small PDF and XLSX test files with known content."""

from __future__ import annotations

import io
import zipfile
import zlib
from datetime import date
from xml.sax.saxutils import escape

WIN_ANSI_FONT = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)


def build_pdf(
    *pages: bytes,
    packed: bool = False,
    font: bytes = WIN_ANSI_FONT,
    trailer: bytes = b"",
) -> bytes:
    """Build a PDF from one content stream per page. Page objects are stored in reverse order."""
    page_ids = [4 + 2 * i for i in reversed(range(len(pages)))]
    kids = b" ".join(b"%d 0 R" % page_id for page_id in page_ids)
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] /Resources << /Font << /F1 3 0 R >> >> >>" % kids,
        font,
    ]
    for commands in reversed(pages):
        data, filter_entry = (
            (zlib.compress(commands), b"/Filter [/FlateDecode]")
            if packed
            else (commands, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d %s >>\nstream\r\n%s\nendstream"
            % (len(data), filter_entry, data)
        )
    body = b"%PDF-1.4\n"
    xref = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_id, content in enumerate(objects, 1):
        xref += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_id, content)
    return (
        body
        + xref
        + b"trailer\n<< /Root 1 0 R %s >>\nstartxref\n%d\n%%%%EOF\n"
        % (trailer, len(body))
    )


def text_page(lines: list[str]) -> bytes:
    """Build a content stream that draws lines top to bottom, cycling through literal, hex and kerned strings."""

    def to_literal(codes: bytes) -> bytes:
        return b"(%s)" % codes.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(
            b")", b"\\051"
        )

    formatters = [
        lambda codes: to_literal(codes) + b" Tj",
        lambda codes: b"<%s> Tj" % codes.hex().encode(),
        lambda codes: b"[%s -12 %s] TJ"
        % (to_literal(codes[:2]), to_literal(codes[2:])),
    ]
    commands = [
        formatters[i % 3](line.encode("cp1252")) for i, line in enumerate(lines)
    ]
    return b"BT /F1 11 Tf 16 TL 50 780 Td " + b" T* ".join(commands) + b" ET"


class RawCell(str):
    """Raw XML for a cell's attributes and content, written verbatim after the cell reference."""


def xlsx_file(
    sheets: dict[str, list[list]], *, shared: bool = False, properties: str = ""
) -> bytes:
    """Build a workbook from rows of values. Empty rows are omitted; None produces a styled cell with no value."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            runs = f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r><rPh><t>x</t></rPh>"
            shared_strings.append(f"<si>{runs}</si>")
            return (
                f't="s"><v>{len(shared_strings) - 1}</v>'
                if shared
                else f't="inlineStr"><is>{runs}</is>'
            )
        if isinstance(value, bool):
            return f't="b"><v>{value:d}</v>'
        if isinstance(value, date):
            return f's="{1 + shared}"><v>{(value - date(1899, 12, 30)).days}</v>'
        return 's="3">' if value is None else f's="3"><v>{value}</v>'

    def to_letters(column: int) -> str:
        return (to_letters(column // 26 - 1) if column >= 26 else "") + chr(
            65 + column % 26
        )

    def render_sheet(rows: list[list]) -> str:
        body = ""
        for row_no, row in enumerate(rows, 1):
            cells = "".join(
                f'<c r="{to_letters(i)}{row_no}" {render_cell(value)}</c>'
                for i, value in enumerate(row)
            )
            body += f'<row r="{row_no}">{cells}</row>' if row else ""
        return f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"

    def render_relationships(targets: dict[str, str]) -> str:
        rels = [
            f'<Relationship Id="{path}" Type="{rel_ns}/{kind}" Target="{path}"/>'
            for path, kind in targets.items()
        ]
        return f"<Relationships>{''.join(rels)}</Relationships>"

    paths = {name: f"/xl/tab{len(sheets) - i}.xml" for i, name in enumerate(sheets)}
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{path}"/>' for name, path in paths.items()
    )
    parts = {paths[name][1:]: render_sheet(rows) for name, rows in sheets.items()} | {
        "_rels/.rels": render_relationships({"xl/book.xml": "officeDocument"}),
        "xl/book.xml": f'<workbook {main_xmlns} xmlns:r="{rel_ns}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/book.xml.rels": render_relationships(
            dict.fromkeys(paths.values(), "worksheet")
            | {"looks.xml": "styles", "words.xml": "sharedStrings"}
        ),
        "xl/looks.xml": f"""<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="d\\-mmm\\-yy"/>
            <numFmt numFmtId="165" formatCode='[Red]0.0 "days" \\y'/></numFmts><cellXfs><xf numFmtId="0"/>
            <xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/words.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
