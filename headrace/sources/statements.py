"""Submit SQL statements to remote accounts over HTTP and parse the JSON result sets.

A response looks like ``{"numRows": 2, "data": [["1", "a"], ["2", "b"]]}``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, NumericType, StructType

from headrace.functions.json_values import (
    JSON_NUMBER,
    as_json,
    as_text,
    elements,
    json_object,
    strict_cast,
)
from headrace.functions.text import null_unless_matches, upper_invariant
from headrace.operators.evaluation import with_columns_no_pushdown
from headrace.operators.python_rows import expand_rows
from headrace.sources.web import (
    MAX_ATTEMPTS,
    HTTP_OK,
    http_session,
    get_pending_requests,
)
from headrace.streaming.upserts import UpsertTable

FAILED = "failed"
MALFORMED = "malformed"
PARTIAL = "partial"
COMPLETE = "complete"
STATEMENT_TIMEOUT_SECONDS = 60
# In rowset, string cells are unquoted and other values are JSON text. Non-array rows are null.
RESULT_SCHEMA = """statement_id bigint, account_name string, wh_name string, role_name string, request_body string,
    attempts int, http_status int, reply_body string, outcome string, rows_received bigint,
    rowset array<array<string>>"""


class Accounts(Protocol):
    """Client interface for submitting statements to remote accounts."""

    def send(self, requests: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``reply_body`` to each request; both are null if there is no response."""


@dataclass(frozen=True)
class RecordedAccounts:
    """Client that replays the ``http_status`` and ``reply_body`` already recorded in each request row."""

    def send(self, requests: DataFrame) -> DataFrame:
        return requests


@dataclass(frozen=True)
class LiveAccounts:
    """Client that posts requests to ``endpoint``, a URL template with an ``{account}`` placeholder.

    ``token`` takes the account name and returns a bearer token. It runs on the executor, which keeps the
    token out of query plans, logs and tables. Spark retries lost tasks, so statements must be idempotent.
    """

    endpoint: str
    token: Callable[[str], str] = field(repr=False)
    connect: Callable[[], AbstractContextManager] = http_session
    connections: int = 16
    timeout_seconds: float = STATEMENT_TIMEOUT_SECONDS + 30

    def send(self, requests: DataFrame) -> DataFrame:
        requests = requests.drop("http_status", "reply_body")
        return expand_rows(
            requests.repartition(self.connections, "statement_id"),
            self._post,
            ["account_name", "request_body"],
            "http_status int, reply_body string",
            keep=requests.columns,
            connect=self.connect,
            batch_rows=100,
        )

    def _post(self, session, account: str, body: str) -> list[tuple]:
        # Validate the account name: other characters could send the request and its token to another host.
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", account):
            return [(None, None)]
        headers = {"Content-Type": "application/json", "Accept": "application/json"}
        try:
            headers["Authorization"] = f"Bearer {self.token(account)}"
            url = self.endpoint.format(account=account)
            response = session.post(
                url, data=body.encode(), headers=headers, timeout=self.timeout_seconds
            )
        except (OSError, ValueError, LookupError):
            return [(None, None)]
        return [(response.status_code, response.text)]


def build_requests(
    statements: DataFrame, timeout_seconds: int = STATEMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Uppercase the warehouse and role names and add a JSON ``request_body`` to each statement."""
    normalized = statements.withColumns(
        {name: upper_invariant(F.col(name)) for name in ("wh_name", "role_name")}
    )
    body = F.struct(
        F.col("sql_text").alias("statement"),
        F.lit(timeout_seconds).alias("timeout"),
        F.col("wh_name").alias("warehouse"),
        F.col("role_name").alias("role"),
    )
    return normalized.withColumn("request_body", F.to_json(body))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``rows_received`` and ``rowset``, which is null unless the response is complete."""
    is_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    body = F.when(is_ok, F.expr(json_object("reply_body", ["numRows", "data"])))
    parsed = with_columns_no_pushdown(
        with_columns_no_pushdown(responses, _reply=body),
        _rows=F.expr(elements("_reply.data")),
    )
    row_count = F.array_size("_rows")
    is_complete = (
        F.expr(strict_cast("_reply.numRows", LongType(), quoted_integers=False))
        == row_count
    )
    outcome = (
        F.when(~is_ok, FAILED)
        .when(row_count.isNull(), MALFORMED)
        .when(is_complete, COMPLETE)
    )
    rowset = F.expr(
        f"transform(_rows, cells -> transform({elements('cells')}, cell -> {as_text('cell')}))"
    )
    columns = {
        "outcome": outcome.otherwise(PARTIAL),
        "rows_received": row_count,
        "rowset": F.when(is_complete, rowset),
    }
    return parsed.withColumns(columns).drop("_reply", "_rows")


def run_statements(
    statements: DataFrame, client: Accounts, path: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Submit statements that have no complete result in the table at ``path``, and return that table.

    The table stores each statement's latest response and its ``attempts`` count, capped at ``max_attempts``.
    Failures are recorded as rows with a null ``rowset``.
    """
    results = UpsertTable(
        statements.sparkSession, path, RESULT_SCHEMA, ["statement_id"]
    )
    pending = get_pending_requests(
        statements, results, F.col("outcome") == COMPLETE, max_attempts
    )
    results.put(validate_responses(client.send(build_requests(pending))))
    return results.read()


def with_data_text(results: DataFrame) -> DataFrame:
    """Add a ``data`` column holding each complete result set as JSON text."""
    is_complete = F.col("outcome") == COMPLETE
    parsed = with_columns_no_pushdown(
        results, _reply=F.when(is_complete, F.expr(json_object("reply_body", ["data"])))
    )
    return parsed.withColumn(
        "data", F.when(is_complete, F.expr(as_json("_reply.data")))
    ).drop("_reply")


def explode_rowset(results: DataFrame, rowset: Column, *keep_columns: str) -> DataFrame:
    """Explode ``rowset`` into one row per element, with a zero-based ``row_no`` and its ``cells``."""
    return results.select(*keep_columns, F.posexplode(rowset).alias("row_no", "cells"))


def cast_cells_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Replace ``cells`` with the columns of ``schema``, by position. Missing or invalid cells become null."""
    columns = {
        column.name: _cast_cell(F.get("cells", index), column.dataType)
        for index, column in enumerate(StructType.fromDDL(schema))
    }
    return df.withColumns(columns).drop("cells")


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        cell = null_unless_matches(cell, JSON_NUMBER)
    if isinstance(data_type, IntegralType):
        cell = cell.try_cast("decimal(38,0)")
    return cell.try_cast(data_type)
