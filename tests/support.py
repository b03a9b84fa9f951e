"""Helpers that build input tables and compare results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headrace.plans.inputs import Input
from headrace.sources.sftp import LiveServer
from headrace.sources.web import LiveWeb

SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


class InputDirectory:
    """An input data directory where tests append to tables one Parquet file at a time."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)

    def add(self, table: Input, rows: Iterable[dict]) -> None:
        """Append the rows to the table as a new Parquet file. Missing columns default to null."""
        table_dir = Path(self.path, f"{table.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        filename = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), table_dir / f".{filename}"
        )
        (table_dir / f".{filename}").rename(table_dir / filename)


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from an Arrow table, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def read_input_rows(data_dir: str, table: Input) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0:.6e}" if isinstance(value, float) else str(value) for value in row
    ]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ]
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(
            *[
                _parse_data_column(rows, df.columns)
                for rows in (collect_rows(df), result.fetchall())
            ]
        )


def _parse_data_column(rows: list[tuple], columns: list[str]) -> Iterator[list]:
    """Parse the JSON ``data`` column so equivalent representations, such as 1e30 and 1.0E30, compare equal."""
    for row in rows:
        yield [
            [json.loads(value)] if name == "data" and value else value
            for name, value in zip(columns, row)
        ]


def parametrize_jobs(jobs: list[tuple]):
    """Parametrize a test over (job, reference SQL) pairs."""
    return pytest.mark.parametrize(
        ("job", "statement"), jobs, ids=[job.__name__ for job, _ in jobs]
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes written by its jobs."""

    def list_shuffle_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"))

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def make_fake_server(
    spark: SparkSession, root: Path, refuse: str | None = None
) -> LiveServer:
    """Create a fake SFTP server backed by ``root``. Opening the file named ``refuse`` raises a connection error."""

    def list_entries(directory):
        for entry in Path(f"{root}{directory}").iterdir():
            info = entry.stat()
            yield SimpleNamespace(
                filename=entry.name,
                st_mode=info.st_mode,
                st_size=info.st_size,
                st_mtime=info.st_mtime,
            )

    def open_file(path, mode):
        if Path(path).name == refuse:
            raise ConnectionResetError
        return open(f"{root}{path}", mode)

    return LiveServer(
        spark,
        lambda: nullcontext(SimpleNamespace(listdir_iter=list_entries, open=open_file)),
        connections=2,
    )


def make_fake_web_client(pages: dict[str, str], request_log: Path) -> LiveWeb:
    """Create a fake web client that serves ``pages`` by URL and appends each request to the ``request_log`` file."""

    def get(url, timeout):
        with request_log.open("a") as log:
            log.write(f"{url}\n")
        headers = {"Content-Type": "text/html"}
        return SimpleNamespace(
            status_code=200 if url in pages else 503,
            headers=headers,
            text=pages.get(url),
        )

    return LiveWeb(lambda: nullcontext(SimpleNamespace(get=get)), connections=2)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing(owner: object, method: str) -> Iterator[None]:
    """Simulate a job crash by patching a method to raise, and assert that the error propagates."""

    def fail(*_, **__):
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, method, fail)
        yield
