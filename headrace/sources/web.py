"""Fetch a table of URLs using live HTTP GET requests or recorded responses."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headrace.operators.latest import latest_per_key
from headrace.operators.python_rows import expand_rows
from headrace.streaming.upserts import UpsertTable

HTTP_OK = 200
MAX_ATTEMPTS = 10
RESPONSE_ORDER = ("fetched_at", "reply_id")
FETCH_RESULT_SCHEMA = (
    "fetched_at timestamp_ntz, http_status int, content_type string, reply_body string"
)
RESPONSE_SCHEMA = f"reply_id bigint, site string, url string, {FETCH_RESULT_SCHEMA}"


class WebClient(Protocol):
    """Client interface for fetching URLs."""

    def get(self, urls: DataFrame) -> DataFrame:
        """Add the ``RESPONSE_SCHEMA`` columns to each distinct ``url``. The status is null if there is no response."""


@dataclass(frozen=True)
class RecordedWebClient:
    """Client that returns the latest response recorded in ``replies`` for each URL."""

    replies: DataFrame

    def get(self, urls: DataFrame) -> DataFrame:
        return urls.join(
            latest_per_key(self.replies, ["url"], RESPONSE_ORDER), "url", "left"
        )


def http_session() -> AbstractContextManager:
    """Create an HTTP session with connection pooling. Only executors that make live requests need ``requests``."""
    import requests

    return requests.Session()


@dataclass(frozen=True)
class LiveWeb:
    """Client that sends requests from up to ``connections`` tasks, with one HTTP session per task.

    Spark retries lost tasks, so a URL may be requested more than once.
    """

    connect: Callable[[], AbstractContextManager] = http_session
    connections: int = 64
    timeout_seconds: float = 30

    def get(self, urls: DataFrame) -> DataFrame:
        repartitioned = urls.repartition(self.connections, "url")
        responses = expand_rows(
            repartitioned,
            self._request,
            ["url"],
            FETCH_RESULT_SCHEMA,
            keep=urls.columns,
            connect=self.connect,
            batch_rows=100,
        )
        host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
        return responses.select(
            F.xxhash64("url", "fetched_at").alias("reply_id"), host.alias("site"), "*"
        )

    def _request(self, session, url: str) -> list[tuple]:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            response = session.get(url, timeout=self.timeout_seconds)
        except (OSError, ValueError):
            return [(now, None, None, None)]
        content_type = response.headers.get("Content-Type")
        if "charset" not in (content_type or "").lower():
            response.encoding = "utf-8"
        return [(now, response.status_code, content_type, response.text)]


def fetch_missing(
    urls: DataFrame, client: WebClient, path: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Make one request for each URL with no successful response in the table at ``path``, and return that table.

    The table stores each URL's latest response and its ``attempts`` count, capped at ``max_attempts``.
    Failures are returned as rows with ``error`` set to ``no_answer`` or ``http_<status>``.
    """
    responses = UpsertTable(
        urls.sparkSession, path, f"{RESPONSE_SCHEMA}, attempts int", ["url"]
    )
    status = F.col("http_status")
    responses.put(
        client.get(
            get_pending_requests(
                urls.select("url").distinct(),
                responses,
                status == HTTP_OK,
                max_attempts,
            )
        )
    )
    error = F.when(status.isNull(), "no_answer").when(
        status != HTTP_OK, F.concat(F.lit("http_"), status)
    )
    return responses.read().withColumn("error", error)


def get_pending_requests(
    requests: DataFrame, results: UpsertTable, succeeded: Column, max_attempts: int
) -> DataFrame:
    """Return requests that have neither succeeded nor reached ``max_attempts``, with ``attempts`` incremented."""
    previous = results.read().select(
        *results.keys, "attempts", succeeded.alias("_succeeded")
    )
    joined = requests.join(previous, results.keys, "left").withColumn(
        "attempts", F.coalesce("attempts", F.lit(0)) + 1
    )
    return joined.where(
        ~F.col("_succeeded").eqNullSafe(True) & (F.col("attempts") <= max_attempts)
    ).drop("_succeeded")
