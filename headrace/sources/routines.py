"""Views and table functions that SQL users can call by name.

A view created from a DataFrame keeps the file listing from when it was created. These are stored as
SQL text, which Spark resolves on every query, so they always reflect the current files.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_relation(path: str) -> str:
    """Return a SQL relation for the Parquet files at ``path``, resolved at query time."""
    return f"parquet.{quoted(path)}"


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a session-scoped temporary view."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS {query}")


def create_table_function(
    spark: SparkSession, name: str, parameters: str, return_schema: str, query: str
) -> None:
    """Create or replace a session-scoped table function. The columns in ``return_schema`` bind by position."""
    signature = f"{quoted(name)}({parameters}) RETURNS TABLE ({return_schema})"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {query}")


def call_table_function(spark: SparkSession, name: str, *arguments: Any) -> DataFrame:
    """Call a table function. The arguments are bound as query parameters, never interpolated into the SQL."""
    placeholders = ", ".join("?" * len(arguments))
    return spark.sql(
        f"SELECT * FROM {quoted(name)}({placeholders})", args=list(arguments)
    )
