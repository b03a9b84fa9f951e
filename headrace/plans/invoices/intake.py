"""Text extraction from invoice PDFs. Each file is parsed once, and reports read the stored text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from headrace.operators.evaluation import repartition_if_small
from headrace.plans.inputs import INVOICE_FILES, INVOICE_ROOT_URL
from headrace.plans.invoices.fields import build_line_items_query
from headrace.plans.invoices.reports import (
    quantities_by_item,
    spend_by_month,
    top_items_by_spend,
)
from headrace.session import resolve_output_folder
from headrace.sources.folders import FolderWatcher, with_urls
from headrace.sources.pdf import extract_text
from headrace.sources.routines import create_view, parquet_relation
from headrace.sources.tables import save_table
from headrace.streaming.flows import Poll
from headrace.streaming.sinks import AppendOnlyTable

INTAKE_VIEW = "intake_line_items"


def parse_invoices(
    files_df: DataFrame, root_url: str, extract: Callable[[bytes], str] | None = None
) -> DataFrame:
    """Parse each file and return its ``relative_path``, ``file_url``, and ``parsed_text`` or ``error``."""
    return extract_text(
        with_urls(files_df, root_url).select("relative_path", "file_url", "file_bytes"),
        extract,
    )


class InvoiceIntake(AppendOnlyTable):
    """Appends the text of each incoming file to the parsed-invoice table and builds reports from it."""

    def __init__(
        self,
        files_df: DataFrame,
        store: str,
        root_url: str = INVOICE_ROOT_URL,
        extract: Callable[[bytes], str] | None = None,
    ) -> None:
        parsed_df = parse_invoices(files_df, root_url, extract)
        super().__init__(
            parsed_df, f"{store}/invoice_stream", f"{store}/checkpoints/invoice_stream"
        )

    @classmethod
    def of_folder(
        cls, spark: SparkSession, root_dir: str, store: str, **options
    ) -> InvoiceIntake:
        """Create an intake that also polls ``root_dir`` for files with previously unseen paths."""
        watcher = FolderWatcher(spark, root_dir, f"{store}/directory")
        intake = cls(watcher.stream(), store, **options)
        intake.steps.insert(0, Poll(spark, watcher.poll))
        return intake

    def line_items(self, view: str = INTAKE_VIEW) -> DataFrame:
        """Create and return a line-item view that reflects new text as soon as it is stored.

        Spark infers the view's schema from the stored files, so at least one batch must have been written.
        """
        create_view(
            self.spark,
            view,
            build_line_items_query(parquet_relation(self.path), "relative_path"),
        )
        return self.spark.table(view)

    def reports(self) -> dict[str, DataFrame]:
        """Return the spend reports for the line items ingested so far, keyed by report name."""
        items_df = self.line_items()
        return {
            "item_quantities": quantities_by_item(items_df),
            "top_item_spend": top_items_by_spend(items_df),
            "monthly_spend": spend_by_month(items_df),
        }


def _run_intake(
    spark: SparkSession, data_dir: str, store: str | None, continuous: bool
) -> InvoiceIntake:
    intake = InvoiceIntake(
        INVOICE_FILES.stream(spark, data_dir, all_cores=True),
        resolve_output_folder(spark, store),
    )
    intake.run(continuous=continuous)
    return intake


def pdf_text(
    spark: SparkSession,
    data_dir: str,
    *,
    root_url: str = INVOICE_ROOT_URL,
    store: str | None = None,
) -> DataFrame:
    """Extract text from every file in the invoice directory and overwrite the parsed-invoice table."""
    parsed_df = parse_invoices(
        repartition_if_small(INVOICE_FILES.read(spark, data_dir)), root_url
    )
    return save_table(
        parsed_df, f"{resolve_output_folder(spark, store)}/parsed_invoices"
    )


def pdf_stream_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Incrementally extract text from existing and new files, processing each file once."""
    return _run_intake(spark, data_dir, store, continuous).read()


def invoice_intake_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    report: str | None = None,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Ingest the text of incoming PDFs and return the line items or the requested ``report``.

    Valid reports are ``item_quantities``, ``top_item_spend`` and ``monthly_spend``.
    """
    intake = _run_intake(spark, data_dir, store, continuous)
    return intake.reports()[report] if report else intake.line_items()
