"""The input tables that the jobs read, with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headrace.sources.datasets import read_table, stream_table, table_path

EXPORT_TIME = datetime(2024, 3, 31, 12)
EXPORT_DATE = EXPORT_TIME.date()
INVOICE_ROOT_URL = "https://files.example/invoices/"

DEAL_SCHEMA = """opp_id bigint, company_name string, close_date date, opp_stage string, opp_name string,
    opp_desc string, opp_amount decimal(38,0), prob decimal(4,0)"""


def resolve_run_time(now: datetime | None, continuous: bool) -> datetime | None:
    """Return ``now``, or ``None`` for a continuous streaming job, which always uses the current time."""
    return None if continuous else now


@dataclass(frozen=True)
class Input:
    """The name and schema of a table in the data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return table_path(data_dir, self.name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return read_table(spark, data_dir, self.name, self.schema)

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        all_cores: bool = False,
        ordered: bool = False,
    ) -> DataFrame:
        """Read the table as a streaming DataFrame; see ``stream_table``."""
        return stream_table(
            spark,
            data_dir,
            self.name,
            self.schema,
            all_cores=all_cores,
            ordered=ordered,
        )


AD_TOPIC = Input(
    "ad_topic",
    "partition_id bigint, record_offset bigint, record_key string, create_time timestamp_ntz, payload binary",
)
AD_LANDING = Input(
    "ad_landing",
    """record_metadata string, ad_id bigint, cost double, channel string, click bigint, event_epoch string,
    load_id bigint, ingested_at timestamp_ntz""",
)
AD_CAMPAIGN_MAP = Input("ad_campaign_map", "ad_id bigint, campaign string")
SFTP_FILES = Input(
    "sftp_files",
    """file_id bigint, remote_dir string, file_name string, size_bytes bigint, modified_at timestamp_ntz,
    file_bytes binary""",
)
OPPORTUNITY = Input(
    "opportunity", f"{DEAL_SCHEMA}, last_updated timestamp_ntz, last_updated_by string"
)
OPPS_RAWDATA = Input(
    "opps_rawdata",
    f"raw_id bigint, {DEAL_SCHEMA}, load_id bigint, loaded_at timestamp_ntz",
)
INVOICE_FILES = Input(
    "invoice_files",
    "relative_path string, size_bytes bigint, last_modified string, file_bytes binary",
)
INVOICE_TEXTS = Input(
    "invoice_texts",
    "text_id bigint, relative_path string, file_url string, parsed_text string",
)
LABELLED_INVOICE_TEXTS = Input(
    "invoice_texts",
    """text_id bigint, parsed_text string, reviewed struct<fold:int, invoice_number:bigint,
    invoice_from:string, invoice_date:date, balance_due:decimal(10,2)>""",
)
WEB_REPLIES = Input(
    "web_replies",
    """reply_id bigint, site string, url string, fetched_at timestamp_ntz, http_status int,
    content_type string, reply_body string""",
)
REMOTE_REPLIES = Input(
    "remote_replies",
    """statement_id bigint, account_name string, sql_text string, wh_name string, role_name string,
    sent_at timestamp_ntz, http_status int, reply_body string""",
)
TASK_HISTORY = Input(
    "task_history",
    """run_id bigint, task_name string, run_state string, scheduled_time timestamp_ntz,
    started_time timestamp_ntz, completed_time timestamp_ntz, after_run_id bigint, error_message string""",
)
EVENT_LOGS = Input(
    "event_logs",
    """logged_at timestamp_ntz, log_scope string, record_type string, severity string, log_value string,
    resource_attributes string, run_id bigint""",
)
CUSTOMER = Input(
    "customer",
    "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
)
PART = Input("part", "p_partkey bigint, p_name string")
