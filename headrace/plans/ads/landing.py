"""Ad record ingestion: decoding, quarantine and deduplication of redelivered records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headrace.functions.times import resolve_now
from headrace.operators.evaluation import repartition_if_small
from headrace.plans.inputs import AD_LANDING, AD_TOPIC, EXPORT_TIME, resolve_run_time
from headrace.session import cached, resolve_output_folder
from headrace.sources.json_text import with_json
from headrace.sources.tables import LoadTable
from headrace.sources.topics import LANDED, decode_records
from headrace.streaming.deduplicate import SeenOffsets, append_distinct
from headrace.streaming.flows import StreamingFlow
from headrace.streaming.sinks import foreach_batch

AD_PAYLOAD_SCHEMA = (
    "ad_id bigint, cost double, channel string, click bigint, timestamp string"
)
RECORD_KEYS = ["partition_id", "record_offset"]


def with_metadata(df: DataFrame, schema: str) -> DataFrame:
    """Parse the ``record_metadata`` fields listed in ``schema`` into a ``metadata`` struct column."""
    return with_json(
        repartition_if_small(df),
        "metadata",
        F.col("record_metadata"),
        schema,
        quoted_integers=False,
    )


class TopicLanding:
    """Writes each topic record exactly once, either to ``table`` or to ``quarantine`` with its raw payload.

    Each micro-batch is one load. ``table.truncate()`` empties the landing table and preserves its
    schema; truncated records are not ingested again.
    """

    def __init__(
        self,
        records_df: DataFrame,
        store: str,
        payload_schema: str = AD_PAYLOAD_SCHEMA,
        now: datetime | None = None,
    ) -> None:
        spark = records_df.sparkSession
        self._payload_schema = payload_schema
        self._now = now
        valid_df, quarantined_df = self._split(self._decode(records_df), 0)
        self.table = LoadTable(spark, f"{store}/landing", valid_df.schema)
        self.quarantine = LoadTable(spark, f"{store}/quarantine", quarantined_df.schema)
        self.offsets = SeenOffsets(spark, f"{store}/seen_offsets")
        self.step = foreach_batch(
            records_df, self._land, f"{store}/checkpoints/landing"
        )

    def outcomes(self) -> DataFrame:
        """Return every stored record with its outcome. Payload columns are null for quarantined records."""
        valid_df = self.table.read().drop("load_id", "ingested_at")
        non_key_cols = [name for name in valid_df.columns if name not in RECORD_KEYS]
        quarantined_df = self.quarantine.read().select(
            *RECORD_KEYS, "outcome", "record_metadata"
        )
        return valid_df.select(
            *RECORD_KEYS, F.lit(LANDED).alias("outcome"), *non_key_cols
        ).unionByName(quarantined_df, allowMissingColumns=True)

    def _decode(self, records_df: DataFrame) -> DataFrame:
        decoded_df = decode_records(records_df, self._payload_schema)
        return decoded_df.withColumn(
            "payload", F.when(F.col("outcome") != LANDED, F.col("payload"))
        )

    def _split(
        self, decoded_df: DataFrame, load_id: int
    ) -> tuple[DataFrame, DataFrame]:
        audit_cols = [
            F.lit(load_id).cast("bigint").alias("load_id"),
            resolve_now(self._now).alias("ingested_at"),
        ]
        is_valid = F.col("outcome") == LANDED
        valid_df = decoded_df.where(is_valid).select(
            *RECORD_KEYS, "record_metadata", "fields.*", *audit_cols
        )
        quarantined_df = decoded_df.where(~is_valid).select(
            *RECORD_KEYS, "outcome", "record_metadata", "payload", *audit_cols
        )
        return valid_df.withColumnRenamed("timestamp", "event_epoch"), quarantined_df

    def _land(self, batch_df: DataFrame, load_id: int) -> None:
        with cached(self._decode(self.offsets.unseen(batch_df))) as decoded_df:
            valid_df, quarantined_df = self._split(decoded_df, load_id)
            self.quarantine.append(quarantined_df, load_id)
            self.table.append(valid_df, load_id)
            self.offsets.add(decoded_df.select(*RECORD_KEYS), load_id)


def topic_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    payload_schema: str = AD_PAYLOAD_SCHEMA,
    store: str | None = None,
    now: datetime | None = EXPORT_TIME,
    continuous: bool = False,
) -> DataFrame:
    """Decode the ad topic into the ``landing`` and ``quarantine`` tables and return each record's outcome."""
    records_df = AD_TOPIC.stream(spark, data_dir)
    landing = TopicLanding(
        records_df,
        resolve_output_folder(spark, store),
        payload_schema,
        resolve_run_time(now, continuous),
    )
    StreamingFlow(landing.step).run(continuous=continuous)
    return landing.outcomes()


def adclick_stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Deduplicate landing records across all loads to avoid double-counting spend."""
    store = resolve_output_folder(spark, store)
    landing_df = AD_LANDING.stream(spark, data_dir, all_cores=True).drop(
        "load_id", "ingested_at"
    )
    target_table = LoadTable(
        spark, f"{store}/records", f"{landing_df.schema.toDDL()}, load_id bigint"
    )
    StreamingFlow(
        append_distinct(landing_df, target_table, f"{store}/checkpoints/records")
    ).run(continuous=continuous)
    return target_table.read().drop("load_id")


def landing_preview(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows from the landing table."""
    return AD_LANDING.read(spark, data_dir).limit(limit)
