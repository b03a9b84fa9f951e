"""DuckDB SQL reference queries that compute the expected output of the ad jobs from the input tables."""

# Adds event_us, the event time in epoch microseconds, to a relation with an event_epoch column.
_WITH_EVENT_TIME = r"""
    SELECT *, CASE WHEN regexp_full_match(event_epoch, '[0-9]{1,10}(\.[0-9]{1,6})?')
        THEN (event_epoch::DECIMAL(24, 6) * 1000000)::BIGINT END AS event_us
    FROM %s
"""

LANDING = f"""
    SELECT *,
        CASE WHEN json_type(metadata, '$.CreateTime') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(metadata->>'$.CreateTime' AS BIGINT) END AS created_ms,
        epoch_us(ingested_at) // 1000000 - event_us // 1000000 AS latency_s
    FROM (SELECT *, CASE WHEN json_valid(record_metadata) THEN record_metadata END AS metadata
          FROM ({_WITH_EVENT_TIME % "ad_landing"}))
"""


def build_daily_spend_query(landing: str, campaign_map: str) -> str:
    """Build the daily spend query for the given landing and campaign map relations."""
    return f"""
        SELECT campaign, channel, (make_timestamp(event_us) - INTERVAL 8 HOUR)::DATE AS ad_date,
            sum(click)::BIGINT AS total_clicks, sum(cost) AS total_cost, count(*) AS ads_served
        FROM ({_WITH_EVENT_TIME % landing}) JOIN {campaign_map} USING (ad_id)
        GROUP BY ALL
    """


CAMPAIGN_SPEND_DAILY = build_daily_spend_query("ad_landing", "ad_campaign_map")

TOPIC_RECORDS = r"""
    WITH texts AS (SELECT DISTINCT *, try(decode(payload)) AS text FROM ad_topic),
    valid AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS value FROM texts),
    objects AS (SELECT *, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS doc FROM valid)
    SELECT partition_id, record_offset,
        CASE WHEN payload IS NULL THEN 'empty' WHEN doc IS NULL THEN 'malformed' ELSE 'landed' END AS outcome,
        json_merge_patch('{}', json_object('partition', partition_id, 'offset', record_offset,
            'key', record_key, 'CreateTime', epoch_us(create_time) // 1000))::VARCHAR AS record_metadata,
        TRY_CAST(regexp_extract(doc->>'$.ad_id', '^[+-]?[0-9]+$') AS BIGINT) AS ad_id,
        TRY_CAST(regexp_extract(doc->>'$.cost', '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS DOUBLE) AS cost,
        CASE WHEN json_type(doc, '$.channel') = 'VARCHAR' THEN doc->>'$.channel' END AS channel,
        TRY_CAST(regexp_extract(doc->>'$.click', '^[+-]?[0-9]+$') AS BIGINT) AS click,
        CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN doc->>'$.timestamp' END AS event_epoch
    FROM objects
"""

TOPIC_SPEND_DAILY = build_daily_spend_query(f"({TOPIC_RECORDS})", "ad_campaign_map")

CLICKS = f"""
    SELECT record_metadata, ad_id, cost, channel, click,
        make_timestamp(event_us) - INTERVAL 8 HOUR AS orig_ts, ingested_at - INTERVAL 8 HOUR AS last_ts
    FROM ({LANDING})
"""

DISTINCT_RECORDS = "SELECT DISTINCT record_metadata, ad_id, cost, channel, click, event_epoch FROM ad_landing"

CAMPAIGN_MAP = """
    SELECT ad_id, campaign FROM ad_campaign_map
    UNION ALL VALUES (9001, 'house_ads'), (9002, 'house_ads'), (9003, 'open_day')
"""

COST_PER_CLICK = """
    SELECT campaign, channel, sum(click)::BIGINT AS total_clicks, sum(cost) AS total_cost,
        count(*) AS ads_served, sum(cost) / nullif(sum(click), 0) AS cost_per_click,
        sum(click) / count(*) AS click_rate
    FROM ad_landing JOIN ad_campaign_map USING (ad_id)
    GROUP BY ALL
"""

SPEND_RECONCILIATION = """
    WITH pairs AS (SELECT cost FROM ad_landing JOIN ad_campaign_map USING (ad_id)),
    unmapped AS (SELECT cost FROM ad_landing ANTI JOIN ad_campaign_map USING (ad_id) WHERE ad_id IS NOT NULL)
    SELECT
        (SELECT count(*) FROM ad_landing) AS landed_rows,
        (SELECT count(*) FROM ad_landing WHERE ad_id IS NULL) AS no_id_rows,
        (SELECT count(*) FROM unmapped) AS unmapped_rows,
        (SELECT count(*) FROM ad_landing SEMI JOIN ad_campaign_map USING (ad_id)) AS mapped_rows,
        (SELECT count(*) FROM pairs) AS ads_served,
        (SELECT sum(cost) FROM ad_landing) AS landed_cost,
        (SELECT sum(cost) FROM unmapped) AS unmapped_cost,
        (SELECT sum(cost) FROM pairs) AS reported_cost
"""

_BROKER_LATENCY = (
    "round(avg(abs(created_ms - (event_us + 500000) // 1000000 * 1000)) / 100)::BIGINT"
)

INGEST_LATENCY = f"SELECT count(*) AS cnt, {_BROKER_LATENCY} AS lat FROM ({LANDING})"

END_TO_END_LATENCY = f"SELECT avg(latency_s) AS e2elat FROM ({LANDING})"

INGEST_HEALTH = f"""
    SELECT count(*) AS current_table,
        count(*) FILTER (ingested_at <= '2024-03-31 11:59:45') AS model_table,
        {_BROKER_LATENCY} AS k2s_lat,
        avg(latency_s) FILTER (ingested_at <= '2024-03-31 11:59:45') AS end2end_lat,
        count(*) FILTER (ingested_at <= '2024-03-31 11:59:30') AS sec30_ago,
        count(*) FILTER (ingested_at <= '2024-03-31 11:59:00') AS mins_ago,
        count(*) FILTER (ingested_at > '2024-03-31 11:59:00') AS min_ago,
        count(*) FILTER (ingested_at <= '2024-03-31 11:58:00') AS two_mins_ago,
        count(*) FILTER (ingested_at <= '2024-03-31 11:55:00') AS five_mins_ago
    FROM ({LANDING})
"""

PAST_SIZES = """
    SELECT offset_seconds, as_of,
        (SELECT count(*) FROM ad_landing WHERE ingested_at <= as_of) AS row_count,
        (SELECT count(*) FROM ad_landing WHERE ingested_at > as_of) AS added_since
    FROM (SELECT s AS offset_seconds, TIMESTAMP '2024-03-31 12:00:00' - to_seconds(s) AS as_of
          FROM unnest([30, 60, 120, 300, 3600, 86400]) AS offsets(s))
"""

THROUGHPUT_PER_MINUTE = f"""
    SELECT date_trunc('minute', ingested_at) AS minute_start, count(*) AS row_count,
        count(*) - count(latency_s) AS untimed_rows,
        avg(latency_s) AS mean_latency_s, max(latency_s) AS max_latency_s
    FROM ({LANDING})
    GROUP BY ALL
"""

OFFSET_AUDIT = f"""
    WITH records AS (
        SELECT metadata->>'$.topic' AS topic, TRY_CAST(metadata->>'$.partition' AS BIGINT) AS partition_id,
            TRY_CAST(metadata->>'$.offset' AS BIGINT) AS place
        FROM ({LANDING})
        WHERE json_type(metadata, '$.topic') = 'VARCHAR'
            AND json_type(metadata, '$.partition') IN ('BIGINT', 'UBIGINT')
            AND json_type(metadata, '$.offset') IN ('BIGINT', 'UBIGINT')),
    steps AS (
        SELECT *, place - lag(place) OVER (PARTITION BY topic, partition_id ORDER BY place) AS step FROM records)
    SELECT topic, partition_id, count(*) AS row_count, min(place) AS first_offset, max(place) AS last_offset,
        count(*) - count(DISTINCT place) AS repeated_rows,
        max(place) - min(place) + 1 - count(DISTINCT place) AS missing_offsets,
        greatest(coalesce(max(step), 1) - 1, 0) AS largest_gap
    FROM steps
    GROUP BY ALL
"""

TABLE_SIZES = """
    SELECT (SELECT count(*) FROM ad_topic) AS topic_rows, (SELECT count(*) FROM ad_landing) AS landing_rows,
        (SELECT count(*) FROM ad_campaign_map) AS map_rows
"""

COST_TOTALS = """
    SELECT sum(click)::BIGINT AS total_clicks, sum(cost) AS total_cost, avg(cost) AS mean_cost FROM ad_landing
"""

CHANNEL_TOTALS = """
    SELECT channel, sum(click)::BIGINT AS total_clicks, sum(cost) AS total_cost, count(*) AS ads_served
    FROM ad_landing GROUP BY ALL
"""

CHANNEL_GROUP_TOTALS = """
    SELECT CASE WHEN channel IN ('search', 'affiliate') THEN 'intent' WHEN channel = 'email' THEN 'retention'
        WHEN channel IN ('display', 'social', 'video') THEN 'awareness' END AS goal, count(*) AS ads_served
    FROM ad_landing GROUP BY ALL
"""

COST_PER_THOUSAND = """
    SELECT ad_id, round(sum(cost::DECIMAL(18, 6)) * 1000 / count(*))::BIGINT AS per_thousand,
        abs(per_thousand - 100) AS off_budget
    FROM ad_landing GROUP BY ad_id
"""

ADS_WITH_CAMPAIGN = """
    SELECT ad_id, campaign, channel, click, cost FROM ad_landing JOIN ad_campaign_map USING (ad_id)
"""

METADATA_SHAPES = f"""
    SELECT array_to_string(list_sort(json_keys(metadata)), ',') AS metadata_keys, count(*) AS row_count
    FROM ({LANDING}) GROUP BY ALL
"""

RECORD_LINEAGE = f"""
    SELECT metadata->>'$.topic' AS topic, (metadata->>'$.offset')::BIGINT AS record_offset,
        metadata->>'$.key' AS viewer, metadata->>'$.headers.trace' AS trace
    FROM ({LANDING})
"""

EVENT_TIMES = f"SELECT load_id, event_epoch, make_timestamp(event_us) AS happened_at FROM ({LANDING})"

CAMPAIGN_MAP_WITH_ARCHIVED_AT = (
    "SELECT *, TIMESTAMP '2024-03-31 12:00:00' AS archived_at FROM ad_campaign_map"
)
