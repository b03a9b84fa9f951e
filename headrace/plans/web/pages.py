"""Jobs that fetch and scrape web pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.operators.evaluation import repartition_if_small
from headrace.operators.latest import latest_per_key
from headrace.operators.merge import changed_from
from headrace.operators.sequences import sequences_by_key
from headrace.plans.inputs import WEB_REPLIES
from headrace.session import materialize, resolve_output_folder
from headrace.sources.datasets import create_literal_df
from headrace.sources.html_tables import extract_table_grid, extract_table_records
from headrace.sources.statements import COMPLETE
from headrace.sources.tables import save_table
from headrace.sources.web import (
    HTTP_OK,
    RESPONSE_ORDER,
    RecordedWebClient,
    WebClient,
    fetch_missing,
)
from headrace.streaming.upserts import UpsertTable

# The columns of the client version table, from left to right.
VERSION_COLUMNS = ("type", "client", "ver", "minver", "endver", "rel", "download")
VERSION_VIEW = "client_versions"


def filter_html_pages(responses: DataFrame) -> DataFrame:
    """Return the successful responses with an HTML content type."""
    return responses.where(
        (F.col("http_status") == HTTP_OK)
        & F.col("content_type").startswith("text/html")
    )


def http_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    web: WebClient | None = None,
    store: str | None = None,
) -> DataFrame:
    """Fetch each known URL that has not yet succeeded and store the response. Replays recorded responses by default."""
    recorded_responses = WEB_REPLIES.read(spark, data_dir)
    responses = fetch_missing(
        recorded_responses,
        web or RecordedWebClient(recorded_responses),
        f"{resolve_output_folder(spark, store)}/replies",
    )
    return responses.select("url", "http_status", "reply_body", "error")


def summarize_request_states(
    responses: DataFrame, statement_results: DataFrame
) -> DataFrame:
    """Return the attempt count and latest outcome of each stored web request and remote statement."""

    def select_states(
        df: DataFrame, kind: str, key_column: str, success_condition: str
    ) -> DataFrame:
        select_exprs = [
            f"'{kind}' AS kind",
            f"string({key_column}) AS request_key",
            "attempts",
            f"{success_condition} AS succeeded",
        ]
        return df.selectExpr(*select_exprs, "http_status", "reply_body")

    web_states = select_states(responses, "get", "url", f"http_status <=> {HTTP_OK}")
    return web_states.union(
        select_states(
            statement_results, "statement", "statement_id", f"outcome = '{COMPLETE}'"
        )
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every table of every fetched page as a grid of text cells."""
    pages = filter_html_pages(WEB_REPLIES.read(spark, data_dir)).select(
        "reply_id", "reply_body"
    )
    return extract_table_grid(repartition_if_small(pages), "reply_body")


def scrape_latest(
    responses: DataFrame, columns: tuple[str, ...], table_index: int = 0
) -> DataFrame:
    """Extract the body rows of the table at ``table_index`` from each URL's latest page."""
    pages = filter_html_pages(responses).select("url", *RESPONSE_ORDER, "reply_body")
    latest_pages = latest_per_key(pages, ["url"], RESPONSE_ORDER).select(
        "url", "reply_body"
    )
    return extract_table_records(
        repartition_if_small(latest_pages), "reply_body", columns, table_index
    )


def scrape_problems(responses: DataFrame, scraped_rows: DataFrame) -> DataFrame:
    """Return the URLs that produced no rows, labeled ``no_page`` or ``no_table``."""
    is_html_page = (F.col("http_status") == HTTP_OK) & F.col("content_type").startswith(
        "text/html"
    )
    urls = responses.groupBy("url").agg(
        F.when(F.bool_or(is_html_page), "no_table")
        .otherwise("no_page")
        .alias("problem")
    )
    return urls.join(scraped_rows.select("url").distinct(), "url", "left_anti")


class VersionTable:
    """Stores the client ``versions`` from each URL's latest valid page and the ``outcomes`` of its latest scrape."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        columns_ddl = ", ".join(f"{name} string" for name in VERSION_COLUMNS)
        schema = f"url string, row_no int, reply_id bigint, {columns_ddl}"
        self.versions = UpsertTable(spark, f"{store}/current_versions", schema, ["url"])
        self.outcomes = UpsertTable(
            spark, f"{store}/scrape_outcomes", "url string, outcome string", ["url"]
        )

    def refresh(self, urls: DataFrame, web: WebClient) -> None:
        """Refetch each URL, replacing its stored versions only if the response is a page with table rows."""
        responses = materialize(web.get(urls.select("url").distinct()), "replies")
        pages = repartition_if_small(
            filter_html_pages(responses).select("url", "reply_id", "reply_body")
        )
        version_rows = materialize(
            extract_table_records(pages, "reply_body", VERSION_COLUMNS), "versions"
        )
        self.versions.put(version_rows)
        outcome = (
            F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed")
            .when(
                ~F.col("content_type").startswith("text/html").eqNullSafe(True),
                "not_html",
            )
            .when(F.col("row_no").isNull(), "no_rows")
            .otherwise("ok")
        )
        first_rows = version_rows.where(F.col("row_no") == 1).select("url", "row_no")
        self.outcomes.put(
            responses.join(first_rows, "url", "left").withColumn("outcome", outcome)
        )

    def account(self) -> DataFrame:
        """Return the stored versions with each URL's outcome. A URL with none gets one empty row with ``row_no`` 0."""
        joined_df = (
            self.outcomes.read()
            .join(self.versions.read(), "url", "left")
            .fillna(0, ["row_no"])
        )
        return joined_df.select(
            "url", "row_no", "outcome", "reply_id", *VERSION_COLUMNS
        )


def refresh_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Sequence[str] = (),
    web: WebClient | None = None,
    store: str | None = None,
) -> DataFrame:
    """Refresh the stored client versions for ``urls`` (default: all known) and return them with each URL's outcome."""
    recorded_responses = WEB_REPLIES.read(spark, data_dir)
    version_table = VersionTable(spark, resolve_output_folder(spark, store))
    version_table.refresh(
        _resolve_urls(urls, recorded_responses),
        web or RecordedWebClient(recorded_responses),
    )
    return version_table.account()


def _resolve_urls(urls: Sequence[str], recorded_responses: DataFrame) -> DataFrame:
    urls_df = (
        create_literal_df(
            recorded_responses.sparkSession, [(url,) for url in urls], "url string"
        )
        if urls
        else recorded_responses
    )
    return urls_df.select("url").distinct()


def version_table_scrape(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Sequence[str] = (),
    web: WebClient | None = None,
    view: str = VERSION_VIEW,
    store: str | None = None,
) -> DataFrame:
    """Save each page's first table as client versions and register the result as a temporary view.

    Scrapes ``urls`` (default: all known), using recorded responses unless ``web`` is given. URLs
    with no page or no table rows are written to ``scrape_problems``.
    """
    store = resolve_output_folder(spark, store)
    responses = WEB_REPLIES.read(spark, data_dir)
    if web:
        responses = materialize(web.get(_resolve_urls(urls, responses)), "replies")
    elif urls:
        responses = _resolve_urls(urls, responses).join(responses, "url", "left")
    versions = save_table(
        scrape_latest(responses, VERSION_COLUMNS), f"{store}/client_versions"
    )
    save_table(scrape_problems(responses, versions), f"{store}/scrape_problems")
    versions.createOrReplaceTempView(view)
    return versions


def supported_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the supported operating systems from each page's second table, if present."""
    return scrape_latest(
        WEB_REPLIES.read(spark, data_dir), ("system", "since"), table_index=1
    )


def detect_version_changes(responses: DataFrame) -> DataFrame:
    """Return the observations where a client's version differs from its previous observation at the same URL."""
    pages = repartition_if_small(
        filter_html_pages(responses).select("url", *RESPONSE_ORDER, "reply_body")
    )
    version_rows = extract_table_records(
        pages, "reply_body", [None, "client", "ver"]
    ).where(F.col("client").isNotNull())
    observations = materialize(
        latest_per_key(version_rows, ["reply_id", "client"], [-F.col("row_no")]),
        "sightings",
    )
    change_columns = [
        F.col("before.ver").alias("old_ver"),
        F.col("ver").alias("new_ver"),
    ]
    return (
        sequences_by_key(observations, ["url", "client"], RESPONSE_ORDER)
        .with_previous("before", "ver")
        .rows()
        .where(F.col("before").isNotNull() & changed_from("before", ["ver"]))
        .select("reply_id", "client", "url", "fetched_at", *change_columns)
    )


def client_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a page's recommended client version changes between scrapes."""
    return detect_version_changes(WEB_REPLIES.read(spark, data_dir))
