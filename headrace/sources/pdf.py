"""Extract text from PDF files.

The built-in extractor supports the features that billing systems typically use: classic cross-reference
tables, uncompressed or Flate streams, and simple fonts in a standard encoding. For anything else it reports
``unsupported`` instead of guessing; for those files, pass ``extract_text`` an extractor from a full PDF library.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from headrace.operators.python_rows import expand_rows

ENCRYPTED = "encrypted"
UNREADABLE = "unreadable"
UNSUPPORTED = "unsupported"

# The codec for each named font encoding.
ENCODINGS = {"WinAnsiEncoding": "cp1252", "MacRomanEncoding": "mac_roman"}
ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
IDENTITY_MATRIX = (1, 0, 0, 1, 0, 0)

_TOKEN = re.compile(
    rb"""(?:[\0\s]|%[^\r\n]*)*+
    (?: (?P<number>[+-]?(?:\d+\.?\d*|\.\d+)) | /(?P<name>[^\0\s()<>\[\]/%]*) | <(?P<hex>[\da-fA-F\s]*)>
      | (?P<open><<|\[) | (?P<close>>>|\]) | \((?P<plain>[^()\\]*+)\) | (?P<string>\()
      | (?P<word>[^\0\s()<>\[\]/%]+|\Z) )""",
    re.VERBOSE,
)
_STRING_DELIMITER = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)
_IMAGE_END = re.compile(rb"[\s>]EI(?=\s|\Z)")


class PdfError(Exception):
    """Raised when text cannot be extracted from a PDF. The message gives the reason."""


def extract_text(
    files_df: DataFrame, extractor: Callable[[bytes], str] | None = None
) -> DataFrame:
    """Replace ``file_bytes`` with ``parsed_text`` and ``error``, exactly one of which is null.

    ``extractor`` may raise ``PdfError`` with a reason. ``MemoryError`` and ``ImportError`` propagate;
    any other failure marks the file as ``unreadable``.
    """
    extractor = extractor or pdf_to_text

    def try_extract(content: bytes) -> list[tuple]:
        try:
            return [(extractor(content), None)]
        except PdfError as error:
            return [(None, str(error))]
        except (MemoryError, ImportError):
            raise
        except Exception:
            return [(None, UNREADABLE)]

    return expand_rows(
        files_df,
        try_extract,
        ["file_bytes"],
        "parsed_text string, error string",
        batch_rows=2000,
    )


def pdf_to_text(content: bytes) -> str:
    """Return the text of all pages in drawing order, with each line terminated by a line feed."""
    document = _Document(content)
    lines = []
    for content_stream, resources in document.pages():
        last_baseline = None
        for baseline, fragment in _iter_text_fragments(
            document, content_stream, resources
        ):
            if baseline != last_baseline:
                lines.append([])
            lines[-1].append(fragment)
            last_baseline = baseline
    return "".join("".join(fragments) + "\n" for fragments in lines)


class _IndirectReference(NamedTuple):
    number: int


class _Document:
    """Reads the indirect objects of a PDF. PDF names are parsed as ``str`` and PDF strings as ``bytes``."""

    def __init__(self, content: bytes) -> None:
        startxref_match = re.fullmatch(
            rb"startxref\s+(\d+)\s+%%EOF[\0\s]*", content[content.rfind(b"startxref") :]
        )
        if not content.startswith(b"%PDF-") or not startxref_match:
            raise PdfError(UNREADABLE)
        self._content = content
        self._offsets = {}
        self._objects = {}
        self._trailer = {}
        xref_offset = int(startxref_match[1])
        visited = {None}
        while xref_offset not in visited:
            visited.add(xref_offset)
            xref_offset = self._read_section(xref_offset)

    def _read_section(self, position: int) -> int | None:
        """Read one cross-reference section and return the offset of the previous section, if any."""
        keyword, object_number = "", 0
        while keyword not in ("startxref", "stream"):
            keyword, values, position = _next_operation(self._content, position)
            if keyword in ("n", "f"):
                object_number = values[-4] if len(values) > 2 else object_number + 1
                self._offsets.setdefault(
                    object_number, values[-2] if keyword == "n" else None
                )
            elif keyword not in ("xref", "trailer", "startxref", "obj", "stream"):
                raise PdfError(UNREADABLE)
        (trailer,) = values
        if "Encrypt" in trailer:
            raise PdfError(ENCRYPTED)
        if trailer.get("Type") == "XRef" or "XRefStm" in trailer:
            raise PdfError(UNSUPPORTED)
        self._trailer = trailer | self._trailer
        return trailer.get("Prev")

    def get(self, value: Any) -> Any:
        """Resolve an indirect reference. A stream resolves to its dictionary, with the raw bytes under key ``None``."""
        if not isinstance(value, _IndirectReference):
            return value
        if value not in self._objects:
            self._objects[value] = self._read_object(value.number)
        return self._objects[value]

    def _read_object(self, object_number: int) -> Any:
        keyword, header, position = _next_operation(
            self._content, self._offsets[object_number]
        )
        if keyword != "obj" or header[0] != object_number:
            raise PdfError(UNREADABLE)
        keyword, (body,), position = _next_operation(self._content, position)
        if keyword == "stream":
            start = self._content.index(b"\n", position) + 1
            end = start + self.get(body["Length"])
            if _next_operation(self._content, end)[:2] != ("endstream", []):
                raise PdfError(UNREADABLE)
            body[None] = self._content[start:end]
        return body

    def each(self, value: Any) -> list:
        """Normalize an array, a single object or None to a list of resolved objects."""
        value = self.get(value)
        return [
            self.get(item)
            for item in (value if isinstance(value, list) else [value])
            if item
        ]

    def pages(self) -> Iterator[tuple[bytes, dict]]:
        """Yield the content stream and resources of each page, in document order."""
        stack = [(self.get(self._trailer["Root"])["Pages"], {})]
        visited = set()
        while stack:
            reference, inherited_resources = stack.pop()
            if reference in visited:
                raise PdfError(UNREADABLE)
            visited.add(reference)
            node = self.get(reference)
            resources = self.get(node.get("Resources", inherited_resources))
            if "Kids" in node:
                stack += [
                    (child, resources) for child in reversed(self.get(node["Kids"]))
                ]
            else:
                yield b"\n".join(
                    map(self._unpack, self.each(node.get("Contents")))
                ), resources

    def _unpack(self, stream: dict) -> bytes:
        filters = self.each(stream.get("Filter"))
        if filters not in ([], ["FlateDecode"]) or self.each(stream.get("DecodeParms")):
            raise PdfError(UNSUPPORTED)
        return zlib.decompress(stream[None]) if filters else stream[None]


def _iter_text_fragments(
    document: _Document, content_stream: bytes, resources: dict
) -> Iterator[tuple[tuple, str]]:
    """Yield ``(baseline, text)`` for each text fragment in a page's content stream."""
    position, state_stack = 0, []
    page_matrix = IDENTITY_MATRIX
    line_matrix = IDENTITY_MATRIX
    font = {}
    leading = 0
    while position < len(content_stream):
        operator, operands, position = _next_operation(content_stream, position)
        match operator:
            case "q":
                state_stack.append((page_matrix, font, leading))
            case "Q" if state_stack:
                page_matrix, font, leading = state_stack.pop()
            case "cm":
                page_matrix = _multiply_matrices(operands, page_matrix)
            case "BT" | "Tm":
                line_matrix = operands or IDENTITY_MATRIX
            case "Td" | "TD":
                line_matrix = _multiply_matrices((1, 0, 0, 1, *operands), line_matrix)
                leading = -operands[1] if operator == "TD" else leading
            case "T*" | "'" | '"':
                line_matrix = _multiply_matrices((1, 0, 0, 1, 0, -leading), line_matrix)
            case "TL":
                (leading,) = operands
            case "Tf":
                font = document.get(document.get(resources["Font"])[operands[0]])
            case "ID":
                position = _IMAGE_END.search(content_stream, position).end()
            case "Do" if (
                document.get(document.get(resources["XObject"])[operands[0]])["Subtype"]
                != "Image"
            ):
                raise PdfError(UNSUPPORTED)
        if operator in ("Tj", "TJ", "'", '"'):
            fragments = operands[-1] if operator == "TJ" else operands[-1:]
            char_codes = b"".join(
                fragment for fragment in fragments if isinstance(fragment, bytes)
            )
            yield _compute_baseline(
                _multiply_matrices(line_matrix, page_matrix)
            ), _decode(char_codes, font)


def _decode(char_codes: bytes, font: dict) -> str:
    encoding = font.get("Encoding")
    try:
        if (
            isinstance(encoding, str)
            and encoding in ENCODINGS
            and "ToUnicode" not in font
        ):
            return char_codes.decode(ENCODINGS[encoding])
        if encoding is None and font.get("BaseFont", "").startswith(
            ("Helvetica", "Times", "Courier")
        ):
            # The built-in encoding of the standard fonts matches ASCII except for two quotation marks.
            return char_codes.decode("ascii").replace("'", "’").replace("`", "‘")
    except UnicodeDecodeError:
        pass
    raise PdfError(UNSUPPORTED)


def _multiply_matrices(left: tuple, right: tuple) -> tuple:
    a, b, c, d, e, f = left
    g, h, i, j, k, m = right
    return (
        a * g + b * i,
        a * h + b * j,
        c * g + d * i,
        c * h + d * j,
        e * g + f * i + k,
        e * h + f * j + m,
    )


def _compute_baseline(matrix: tuple) -> tuple[float, float]:
    """Return the angle of the text baseline and its perpendicular distance from the page origin."""
    angle = math.atan2(matrix[1], matrix[0])
    return round(angle, 3), round(
        matrix[5] * math.cos(angle) - matrix[4] * math.sin(angle), 2
    )


def _next_operation(data: bytes, position: int) -> tuple[str, list, int]:
    """Parse through the next keyword. Return the keyword, its preceding operands and the position after it."""
    values, stack = [], []
    while token := _TOKEN.match(data, position):
        token_type = token.lastgroup
        text = token[token.lastgroup]
        position = token.end()
        if token_type == "word" and text not in (b"R", b"true", b"false", b"null"):
            return text.decode("latin-1"), values, position
        if token_type == "number":
            values.append(float(text) if b"." in text else int(text))
        elif token_type == "name":
            values.append(text.decode("latin-1"))
        elif token_type == "plain":
            values.append(text)
        elif token_type == "hex":
            digits = b"".join(text.split()).decode()
            values.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif token_type == "string":
            string, position = _read_string(data, position)
            values.append(string)
        elif token_type == "open":
            stack.append(values)
            values = []
        elif token_type == "close":
            items, values = values, stack.pop()
            values.append(
                items
                if text == b"]"
                else dict(zip(items[::2], items[1::2], strict=True))
            )
        elif text == b"R":
            values[-2:] = [_IndirectReference(values[-2])]
        else:
            values.append(text == b"true" or None)
    raise PdfError(UNREADABLE)


def _read_string(data: bytes, start: int) -> tuple[bytes, int]:
    def unescape(escape: re.Match) -> bytes:
        return (
            bytes([int(escape[1], 8) % 256])
            if escape[1]
            else ESCAPES.get(escape[2], escape[2])
        )

    depth = 1
    for delimiter in _STRING_DELIMITER.finditer(data, start):
        depth += (delimiter[0] == b"(") - (delimiter[0] == b")")
        if not depth:
            return (
                _ESCAPE.sub(unescape, data[start : delimiter.start()]),
                delimiter.end(),
            )
    raise PdfError(UNREADABLE)
