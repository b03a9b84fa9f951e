from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headrace.sources.pdf import extract_text, pdf_to_text
from tests.documents import build_pdf, text_page
from tests.support import assert_same_rows, create_df

LINES = st.lists(st.text("ab ()\\%<>[]/é€–’ß0", max_size=12), max_size=5)


@settings(deadline=None, database=None)
@given(st.lists(LINES, max_size=3), st.booleans())
def test_text_round_trips_through_pdf(pages, packed):
    content = build_pdf(*map(text_page, pages), packed=packed)
    assert pdf_to_text(content) == "".join(
        f"{line}\n" for page in pages for line in page
    )


@pytest.mark.parametrize(
    ("commands", "text"),
    [
        (b"BT (a) Tj 40 0 Td (b) Tj ET BT 1 0 0 1 90 0 Tm (c) Tj ET", "abc\n"),
        (
            b"BT 0 10 Td (low) Tj 0 90 Td (high) Tj 0 -90 Td (low) Tj ET",
            "low\nhigh\nlow\n",
        ),
        (b"BT 0 -9 TD (a) Tj (b) ' 1 2 (c) \" ET", "a\nb\nc\n"),
        (
            b"q 1 0 0 1 0 20 cm BT (a) Tj ET Q BT 0 20 Td (b) Tj ET BT (c) Tj ET",
            "ab\nc\n",
        ),
        (
            b"BT 0 1 -1 0 50 50 Tm (up) Tj 30 0 Td (wards) Tj 0 -9 Td (next) Tj ET",
            "upwards\nnext\n",
        ),
        (b"BT (a(b)c\\101\\\nd) Tj % (comment) Tj\n <4 1 5> Tj ET", "a(b)cAdAP\n"),
        (b"BI /W 1 /H 1 ID (x) Tj \xff) EI", ""),
        (b"BT (/Encrypt endstream) Tj ET", "/Encrypt endstream\n"),
    ],
)
def test_lines_are_split_by_baseline_in_drawing_order(commands, text):
    assert pdf_to_text(build_pdf(b"/F1 9 Tf " + commands)) == text


def test_ignores_padding_after_eof_marker():
    assert pdf_to_text(build_pdf(text_page(["hello"])) + b"\0\n " * 50_000) == "hello\n"


def test_failed_extraction_returns_error_reason_and_null_text(spark):
    # The corrupt files are synthetic test data.
    page = text_page(["hello"] * 9)
    valid_pdf = build_pdf(page)
    packed_pdf = build_pdf(page, packed=True)
    corrupt_offset = packed_pdf.index(b"stream") + 20
    files = [
        ("encrypted", build_pdf(page, trailer=b"/Encrypt 9 0 R")),
        ("unreadable", b""),
        ("unreadable", b"just a note"),
        ("unreadable", valid_pdf[:-7]),
        ("unreadable", valid_pdf.replace(b"hello", b"hi", 1)),
        ("unreadable", valid_pdf.replace(b"[4 0 R]", b"[2 0 R]")),
        (
            "unreadable",
            packed_pdf[:corrupt_offset] + b"????" + packed_pdf[corrupt_offset + 4 :],
        ),
        ("unsupported", packed_pdf.replace(b"/FlateDecode", b"/LZWDecode  ")),
        (
            "unsupported",
            build_pdf(page, font=b"<< /Subtype /Type0 /Encoding /Identity-H >>"),
        ),
        (
            "unsupported",
            build_pdf(page, font=b"<< /Encoding << /Differences [104 /z] >> >>"),
        ),
    ]
    results_df = extract_text(
        create_df(spark, files, "expected string, file_bytes binary")
    )
    assert_same_rows(results_df, [(reason, None, reason) for reason, _ in files])


def test_supports_custom_extractor(spark):
    files_df = create_df(spark, [(b"text",), (b"\xff",)], "file_bytes binary")
    assert_same_rows(
        extract_text(files_df, bytes.decode), [("text", None), (None, "unreadable")]
    )
