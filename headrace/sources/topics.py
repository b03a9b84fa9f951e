"""Read records from a message topic and decode their JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import epoch_millis, to_utc_ntz
from headrace.sources.json_text import with_json

LANDED = "landed"
EMPTY = "empty"
MALFORMED = "malformed"


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream records from a Kafka topic. Requires Spark's Kafka connector."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**{**defaults, **(options or {})})
        .load()
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to the schema that ``decode_records`` expects."""
    return messages.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("key").cast("string").alias("record_key"),
        to_utc_ntz(F.col("timestamp")).alias("create_time"),
        F.col("value").alias("payload"),
    )


def decode_records(records: DataFrame, payload_schema: str) -> DataFrame:
    """Add ``outcome``, ``record_metadata`` and a ``fields`` struct to topic records.

    The outcome is ``landed`` for a UTF-8 JSON object, ``empty`` for a null payload and ``malformed``
    otherwise. ``payload_schema`` lists the top-level keys and their types. Missing or invalid
    values become null without affecting other fields.
    """
    metadata = F.struct(
        F.col("partition_id").alias("partition"),
        F.col("record_offset").alias("offset"),
        F.col("record_key").alias("key"),
        epoch_millis(F.col("create_time")).alias("CreateTime"),
    )
    outcome = (
        F.when(F.isnull("payload"), EMPTY)
        .when(F.isnull("fields"), MALFORMED)
        .otherwise(LANDED)
    )
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    decoded = with_json(records, "fields", payload_text, payload_schema)
    return decoded.withColumns(
        {"outcome": outcome, "record_metadata": F.to_json(metadata)}
    )
