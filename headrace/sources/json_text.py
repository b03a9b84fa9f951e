"""Parse JSON string columns using an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.functions.json_values import json_object, strict_cast_fields
from headrace.operators.evaluation import with_columns_no_pushdown


def with_json(
    df: DataFrame,
    output_column: str,
    json_text: Column,
    schema: str,
    *,
    quoted_integers: bool = True,
) -> DataFrame:
    """Add ``output_column`` as a struct matching ``schema``, or null if ``json_text`` is not a JSON object.

    Each value is parsed once, regardless of how its fields are selected or filtered downstream.
    """
    struct_type = StructType.fromDDL(schema)
    parsed_df = with_columns_no_pushdown(
        df.withColumn("_text", json_text),
        _tagged=F.expr(json_object("_text", struct_type.names)),
    )
    typed_struct = F.expr(
        strict_cast_fields("_tagged", struct_type, quoted_integers=quoted_integers)
    )
    return with_columns_no_pushdown(parsed_df, **{output_column: typed_struct}).drop(
        "_text", "_tagged"
    )
