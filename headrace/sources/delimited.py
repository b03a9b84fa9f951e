"""Strict CSV parsing from storage or a binary column, with a validation status for each line.

Spark's CSV source infers the codec from the file extension and reports neither line numbers nor rejection
reasons. Here, Python only decompresses each file and splits it into blocks of complete lines, which Spark
expressions then parse and cast. Only blocks from large or duplicate files are shuffled, to distribute
large files across the cluster and deduplicate files that are listed more than once.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from headrace.functions.numbers import to_decimal
from headrace.functions.times import parse_date
from headrace.operators.evaluation import with_columns_no_pushdown, repartition_if_small
from headrace.operators.joins import split_duplicates
from headrace.operators.python_rows import expand_rows
from headrace.sources.folders import FileOpener, file_opener

GZIP_MAGIC = b"\x1f\x8b"
BLOCK_BYTES, HELD_BLOCKS = 256 * 1024, 16
LARGE_FILE_BYTES = 8 * 1024 * 1024

ACCEPTED, HEADER = "accepted", "header"
BAD_FILE = "file"
BAD_FIELDS = "fields"
BAD_NUMBER = "number"
BAD_DATE = "date"


@dataclass(frozen=True)
class CsvLayout:
    """Schema and parsing options for a CSV file. Columns are matched by position and header lines are skipped.

    Supports string, date, decimal and integer types. Numbers must use plain decimal notation and are converted
    to the column's scale. Empty fields are null, whitespace is not trimmed and multiline fields are unsupported.
    """

    schema: str
    date_formats: Sequence[str] = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")
    delimiter: str = ","
    header_lines: int = 1

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or self.delimiter in '"\r\n'
            or self.header_lines < 0
        ):
            raise ValueError(
                "A delimiter is one character but a quote or line end, and header lines are 0 or more."
            )


def read_csv(
    files: DataFrame, layout: CsvLayout, *, all_cores: bool = False
) -> DataFrame:
    """Parse each distinct ``file_id``, given its ``size_bytes`` and optionally gzipped ``file_bytes``.

    If there is no ``file_bytes`` column, files are streamed from their ``root_uri`` and ``relative_path``.

    Returns ``file_id``, ``file_name``, ``line_no`` and ``status``, plus ``raw_line`` for rejected lines
    and a ``fields`` struct for accepted lines. Every file produces at least one row: its first line, or
    line 0 with status ``file`` if it cannot be fully decompressed and decoded.

    Args:
        all_cores: Repartition the text across all cores if ``files`` is backed by only a few small Parquet files.
    """
    schema = StructType.fromDDL(layout.schema)
    typed_fields = [
        _cast_field(F.get("texts", index), column.dataType, layout).alias(column.name)
        for index, column in enumerate(schema)
    ]
    split_df = with_columns_no_pushdown(
        _read_numbered_lines(files, all_cores),
        texts=_split_fields(F.col("line"), layout.delimiter),
    )
    typed_df = with_columns_no_pushdown(split_df, fields=F.struct(*typed_fields))
    return with_columns_no_pushdown(
        typed_df, status=_classify_line(schema, layout.header_lines)
    ).select(
        "file_id",
        "file_name",
        "line_no",
        "status",
        F.when(_is_reject(), F.col("line")).alias("raw_line"),
        F.when(F.col("status") == ACCEPTED, F.col("fields")).alias("fields"),
    )


def get_accepted_rows(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the accepted, typed rows from the output of ``read_csv``."""
    return lines.where(F.col("status") == ACCEPTED).select(
        "file_id", "line_no", "fields.*", *extra_columns
    )


def get_rejected_rows(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected lines and unreadable files from the output of ``read_csv``."""
    reason = F.col("status").alias("reason")
    return lines.where(_is_reject()).select(
        "file_id", "line_no", "file_name", reason, "raw_line", *extra_columns
    )


def summarize_file_outcomes(lines: DataFrame) -> DataFrame:
    """Return each file's outcome (``loaded`` or ``unreadable``) and its loaded and rejected row counts."""
    status = F.col("status")
    return lines.groupBy("file_id", "file_name").agg(
        F.when(F.bool_or(status == BAD_FILE), "unreadable")
        .otherwise("loaded")
        .alias("outcome"),
        F.count_if(status == ACCEPTED).alias("rows_loaded"),
        F.count_if(status.isin(BAD_FIELDS, BAD_NUMBER, BAD_DATE)).alias(
            "rows_rejected"
        ),
    )


def _read_numbered_lines(files: DataFrame, all_cores: bool) -> DataFrame:
    """Return each file's first line and all subsequent non-empty lines, or line 0 for a corrupt file."""
    file_columns = ["file_id", "file_name"]
    block_schema = "start bigint, text string"
    if "file_bytes" in files.columns:
        split_into_blocks = partial(
            expand_rows, expand=text_blocks, inputs=["file_bytes"]
        )
    else:
        split_into_blocks = partial(
            expand_rows,
            expand=_read_stored_blocks,
            inputs=["root_uri", "relative_path"],
            connect=file_opener,
        )
    blocks_to_shuffle, remaining_blocks = (
        split_into_blocks(
            file_subset, outputs=block_schema, keep=file_columns, batch_rows=500
        )
        for file_subset in split_duplicates(
            files, "file_id", also=F.col("size_bytes") > LARGE_FILE_BYTES
        )
    )
    exploded_lines = F.posexplode_outer(F.split("text", "\r?\n")).alias("place", "line")
    return (
        (repartition_if_small(remaining_blocks) if all_cores else remaining_blocks)
        .union(blocks_to_shuffle.dropDuplicates(["file_id", "start"]))
        .select(*file_columns, "start", exploded_lines)
        .select(
            *file_columns,
            (F.col("start") + F.coalesce("place", F.lit(0))).alias("line_no"),
            "line",
        )
        .where((F.col("line") != "") | (F.col("line_no") <= 1))
    )


def text_blocks(content: bytes) -> Iterable[tuple[int, str | None]]:
    """Return blocks of complete lines with their starting line numbers, or a single ``(0, None)`` for a corrupt file.

    Files with over 4 MiB of text are validated in a separate pass, which limits buffering to about that size.
    """
    return _read_validated_blocks(io.BytesIO(content))


def _read_stored_blocks(
    open_file: FileOpener, root_uri: str, relative_path: str
) -> Iterator[tuple[int, str | None]]:
    with open_file(root_uri, relative_path) as stream:
        yield from _read_validated_blocks(stream)


def _read_validated_blocks(stream: BinaryIO) -> Iterable[tuple[int, str | None]]:
    """Read blocks, marking the file corrupt only on content errors. Storage errors fail the task so it is retried."""
    try:
        blocks = _read_blocks(stream)
        buffered_blocks = list(islice(blocks, HELD_BLOCKS))
        remaining_count = sum(1 for _ in blocks)
    except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError):
        return [(0, None)]
    return _read_blocks(stream) if remaining_count else buffered_blocks or [(1, "")]


def _read_blocks(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    stream.seek(0)
    is_gzipped = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(0)
    if is_gzipped:
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    line_no = 1
    while block := stream.read(BLOCK_BYTES) + stream.readline():
        yield line_no, block.decode("utf-8-sig" if line_no == 1 else "utf-8")
        line_no += block.count(b"\n")


def _split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into unquoted fields, returning null if a quote is unclosed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    # Match a field and its delimiter, anchored to the previous match. Only a leading quote starts a quoted field.
    delimiter_pattern = rf"\x{{{ord(delimiter):x}}}"
    field_pattern = rf'\G("[^"]*+(?:""[^"]*+)*+"|[^{delimiter_pattern}"][^{delimiter_pattern}]*+|){delimiter_pattern}'
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(field_pattern), 1
    )
    # Java's split is much faster when the pattern is a single literal character.
    fast_path = F.when(
        ~line.contains('"'),
        F.split(line, delimiter if delimiter.isalnum() else f"\\{delimiter}"),
    )
    return fast_path.when(
        F.array_join(fields, delimiter) == line, F.transform(fields, unquote)
    )


def _cast_field(raw_value: Column, data_type: DataType, layout: CsvLayout) -> Column:
    if isinstance(data_type, StringType):
        return F.nullif(raw_value, F.lit(""))
    if isinstance(data_type, DateType):
        return parse_date(raw_value, *layout.date_formats)
    if isinstance(data_type, DecimalType):
        return to_decimal(raw_value, data_type.precision, data_type.scale)
    if isinstance(data_type, IntegralType):
        return to_decimal(raw_value).try_cast(data_type)
    raise ValueError(f"A CSV column cannot have the type {data_type.simpleString()}.")


def _classify_line(schema: StructType, header_lines: int) -> Column:
    cast_failed = {BAD_NUMBER: F.lit(False), BAD_DATE: F.lit(False)}
    for index, column in enumerate(schema):
        if not isinstance(column.dataType, StringType):
            reason = BAD_DATE if isinstance(column.dataType, DateType) else BAD_NUMBER
            cast_failed[reason] |= (F.get("texts", index) != "") & F.col("fields")[
                column.name
            ].isNull()
    return (
        F.when(F.col("line_no") == 0, BAD_FILE)
        .when((F.col("line_no") <= header_lines) | (F.col("line") == ""), HEADER)
        .when(~F.array_size("texts").eqNullSafe(len(schema)), BAD_FIELDS)
        .when(cast_failed[BAD_NUMBER], BAD_NUMBER)
        .when(cast_failed[BAD_DATE], BAD_DATE)
        .otherwise(ACCEPTED)
    )


def _is_reject() -> Column:
    return ~F.col("status").isin(ACCEPTED, HEADER)
