from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from headrace.plans.inputs import (
    INVOICE_FILES,
    INVOICE_ROOT_URL,
    INVOICE_TEXTS,
    LABELLED_INVOICE_TEXTS,
)
from headrace.plans.invoices import field_model, intake, reports, sql
from headrace.sources.tables import open_table
from tests import brute_force
from tests.documents import build_pdf, text_page
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    create_df,
    read_input_rows,
    collect_rows,
    fetch_sql_rows,
)

JOBS = [
    (reports.invoice_headers, sql.INVOICE_HEADERS),
    (reports.invoice_line_items, sql.LINE_ITEMS),
    (reports.invoice_all_line_items, sql.ALL_LINE_ITEMS),
    (reports.item_quantities, sql.ITEM_QUANTITIES),
    (reports.top_item_spend, sql.TOP_ITEM_SPEND),
    (reports.monthly_spend, sql.MONTHLY_SPEND),
    (reports.invoice_balance_check, sql.BALANCE_VALIDATION_RESULTS),
    (reports.duplicate_invoices, sql.DUPLICATE_INVOICES),
]

# All invoices in this module are synthetic test data.
INVOICE_HEADER = "INVOICE\n# 4207\nHarbor Tools\nBill To:\nMar 05, 2024\n$1,061.50\nDate:\nItem Quantity Rate Amount\n"
INVOICE = (
    INVOICE_HEADER
    + "red widget 2 $510.00 $1,020.00\nsmall ring 3 $0.50 $1.50\nM8 bolt 10 4 $10.00 $40.00\n"
)
EDGE_CASE_TEXTS = [
    INVOICE,
    INVOICE,
    INVOICE.replace("\n", "\r\n"),
    INVOICE.replace("Mar 05", "mAR 5").replace("$1,061.50", "$99,999,999.995"),
    INVOICE.replace("Mar 05", "Feb 30").replace("$1,061.50", "$$5"),
    INVOICE.replace("Mar 05", "March 05").replace("# 4207", "# " + "9" * 20),
    INVOICE.replace("# 4207", "# pending").replace(" 3 $", " " + "9" * 20 + " $"),
    INVOICE + "extra\u2028item 1 $-0.005 $$-0.01\nno price 1 $ $\n",
    INVOICE_HEADER + "one 1 $1 $1\n",
    INVOICE_HEADER + "one 1 $1 $1\n 2 $x $2.\n",
    "",
    None,
]


def texts(*values):
    return [
        {"text_id": text_id, "parsed_text": text} for text_id, text in enumerate(values)
    ]


def make_invoice_file(name, text):
    return {
        "relative_path": name,
        "file_bytes": build_pdf(text_page(text.split("\n")[:-1])),
    }


@parametrize_jobs(JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@parametrize_jobs(JOBS)
def test_job_matches_sql_on_edge_case_texts(spark, inbox, job, statement):
    inbox.add(INVOICE_TEXTS, texts(*EDGE_CASE_TEXTS))
    assert_matches_sql(job(spark, inbox.path), statement, inbox.path)


def test_line_item_view_returns_typed_rows_and_reflects_new_texts(spark, inbox):
    inbox.add(INVOICE_TEXTS, [])
    assert reports.invoice_line_items(spark, inbox.path).isEmpty()
    inbox.add(INVOICE_TEXTS, texts(INVOICE))
    header = (4207, Decimal("1061.50"), "Harbor Tools", date(2024, 3, 5))
    assert collect_rows(spark.table(reports.LINE_ITEM_VIEW)) == [
        (0, 1, *header, 2, Decimal("510.00"), "red widget", Decimal("1020.00")),
        (0, 2, *header, 3, Decimal("0.50"), "small ring", Decimal("1.50")),
        (0, 3, *header, 4, Decimal("10.00"), "M8 bolt 10", Decimal("40.00")),
    ]


def test_reports_match_sql_sort_order(spark, sample_dir):
    assert collect_rows(reports.top_item_spend(spark, sample_dir)) == fetch_sql_rows(
        sql.TOP_ITEM_SPEND, sample_dir
    )
    quantities = [
        row.quantity for row in reports.item_quantities(spark, sample_dir).collect()
    ]
    assert quantities == [
        quantity for _, quantity in fetch_sql_rows(sql.ITEM_QUANTITIES, sample_dir)
    ]


def test_failed_balance_checks_are_written_to_review_table(spark, sample_dir, store):
    results_df = reports.invoice_balance_check(spark, sample_dir, store=store)
    assert_same_rows(
        open_table(spark, f"{store}/invoice_review"),
        results_df.where("verdict != 'ok'"),
    )


def test_pdf_extraction_returns_text_or_expected_error(spark, data_dir):
    parsed_df = intake.pdf_text(spark, data_dir)
    expected = []
    for file in read_input_rows(data_dir, INVOICE_FILES):
        path = file["relative_path"]
        content = file["file_bytes"]
        error = (
            "unreadable"
            if not content.endswith(b"%%EOF\n")
            else "encrypted" if b"/Encrypt" in content else None
        )
        expected.append(
            (
                path,
                INVOICE_ROOT_URL + path,
                None if error else brute_force.extract_pdf_text(content),
                error,
            )
        )
    assert_same_rows(parsed_df, expected)
    assert_same_rows(intake.pdf_stream_extract(spark, data_dir), parsed_df)


def test_pdf_intake_matches_reports_on_source_texts(spark, sample_dir, inbox, store):
    text_rows = [
        row
        for row in read_input_rows(sample_dir, INVOICE_TEXTS)
        if "\r" not in (row["parsed_text"] or "\r")
    ]
    inbox.add(INVOICE_TEXTS, text_rows)
    for batch in (text_rows[:100], text_rows[100:], []):
        files = [
            make_invoice_file(str(row["text_id"]), row["parsed_text"]) for row in batch
        ]
        inbox.add(
            INVOICE_FILES, files or [{"relative_path": "empty.pdf", "file_bytes": b""}]
        )
        items_df = intake.invoice_intake_end_to_end(spark, inbox.path, store=store)
    items_with_id_df = items_df.withColumn(
        "relative_path", F.col("relative_path").cast("bigint")
    )
    assert_same_rows(items_with_id_df, fetch_sql_rows(sql.LINE_ITEMS, inbox.path))
    monthly_df = intake.invoice_intake_end_to_end(
        spark, inbox.path, report="monthly_spend", store=store
    )
    assert_matches_sql(monthly_df, sql.MONTHLY_SPEND, inbox.path)


def test_intake_view_includes_new_files_after_refresh(spark, inbox, store):
    inbox.add(INVOICE_FILES, [make_invoice_file("a b.pdf", INVOICE)])
    pipeline = intake.InvoiceIntake(INVOICE_FILES.stream(spark, inbox.path), store)
    pipeline.refresh()
    assert collect_rows(pipeline.read()) == [
        ("a b.pdf", f"{INVOICE_ROOT_URL}a b.pdf", INVOICE, None)
    ]
    assert pipeline.line_items("arrived").count() == 3
    inbox.add(INVOICE_FILES, [make_invoice_file("copy.pdf", INVOICE)])
    pipeline.refresh()
    assert spark.table("arrived").count() == 6


def test_field_model_is_accurate_on_held_out_invoices(spark, data_dir, caplog):
    caplog.set_level("INFO", "headrace")
    predictions = {
        row.text_id: row
        for row in field_model.invoice_field_model(spark, data_dir).collect()
    }
    invoices = read_input_rows(data_dir, LABELLED_INVOICE_TEXTS)
    assert len(predictions) == len(invoices)
    assert all(
        set(predictions[row["text_id"]][1:]) == {None}
        for row in invoices
        if not row["parsed_text"]
    )
    held_out = [
        row
        for row in invoices
        if row["parsed_text"] and row["reviewed"] and row["reviewed"]["fold"] == 0
    ]
    for field in field_model.FIELDS:
        correct = sum(
            predictions[row["text_id"]][field] == row["reviewed"][field]
            for row in held_out
        )
        assert correct >= 0.97 * len(held_out), field
    metrics = caplog.records[-1].args
    reviewed = [row for row in invoices if (row["reviewed"] or {}).get("fold") == 0]
    correct = sum(
        predictions[row["text_id"]].invoice_date == row["reviewed"]["invoice_date"]
        for row in reviewed
    )
    assert (metrics["invoices"], metrics["invoice_date"]) == (
        len(reviewed),
        pytest.approx(correct / len(reviewed)),
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, inbox):
    invoices = read_input_rows(sample_dir, LABELLED_INVOICE_TEXTS)
    for row in invoices:
        if row["reviewed"] and row["reviewed"]["fold"] == 0:
            row["reviewed"] |= {"invoice_from": "INVOICE", "invoice_number": 1}
    inbox.add(LABELLED_INVOICE_TEXTS, invoices[::-1])
    assert_same_rows(
        field_model.invoice_field_model(spark, inbox.path),
        field_model.invoice_field_model(spark, sample_dir),
    )


@pytest.mark.parametrize("examples", [0, 25])
def test_saved_model_extracts_fields_from_layout_seen_in_training(
    spark, store, examples
):
    def make_text(n):
        text = f"Paid so far ${n}.00\nSent 01.02.2024, billed {n + 1:02}.01.2024\nSeller: Firm {chr(65 + n)}\n"
        return f"{text}Account {n + 50} Bill {n + 700}\nOwing ${n + 9}.50."

    def make_labels(n):
        values = (
            n + 700,
            Decimal(f"{n + 9}.50"),
            f"Firm {chr(65 + n)}",
            date(2024, 1, n + 1),
        )
        return dict(zip(field_model.FIELDS, values))

    df = create_df(
        spark,
        [(n, make_text(n), make_labels(n)) for n in range(26)],
        LABELLED_INVOICE_TEXTS.schema,
    )
    train_df = df.where(F.col("text_id") < examples).withColumnRenamed(
        "reviewed", "labels"
    )
    field_model.FieldModel.train(train_df, store)
    predictions_df = field_model.FieldModel.load(spark, store).predict(
        df.where("text_id = 25"), "text_id"
    )
    assert collect_rows(predictions_df) == [
        (25, *(make_labels(25).values() if examples else [None] * 4))
    ]
