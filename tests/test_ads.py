from __future__ import annotations

import json
import math
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from headrace.functions.times import resolve_now
from headrace.plans.ads import (
    campaigns,
    click_model,
    clicks,
    health,
    landing,
    spend,
    sql,
)
from headrace.plans.inputs import AD_CAMPAIGN_MAP, AD_LANDING, AD_TOPIC
from headrace.sources.topics import stream_kafka
from headrace.streaming.backlog import backlog
from headrace.streaming.deduplicate import SeenOffsets, deduplicate_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    failing,
    get_final_plan,
    read_input_rows,
    collect_rows,
    fetch_sql_rows,
)

BATCH_JOBS = [
    (spend.campaign_spend_daily, sql.CAMPAIGN_SPEND_DAILY),
    (spend.campaign_map_load, sql.CAMPAIGN_MAP),
    (clicks.adclick_normalize, sql.CLICKS),
    (campaigns.campaign_cost_per_click, sql.COST_PER_CLICK),
    (campaigns.campaign_spend_reconciliation, sql.SPEND_RECONCILIATION),
    (health.ingest_latency, sql.INGEST_LATENCY),
    (health.end_to_end_latency, sql.END_TO_END_LATENCY),
    (health.ingest_health, sql.INGEST_HEALTH),
    (health.landing_as_of_counts, sql.PAST_SIZES),
    (health.topic_offset_audit, sql.OFFSET_AUDIT),
]
STREAM_JOBS = [
    (clicks.adclick_stream_append, sql.CLICKS),
    (landing.adclick_stream_deduplicate, sql.DISTINCT_RECORDS),
    (spend.campaign_spend_maintained, sql.CAMPAIGN_SPEND_DAILY),
    (health.ingest_throughput_stream, sql.THROUGHPUT_PER_MINUTE),
    (landing.topic_landing, sql.TOPIC_RECORDS),
    (spend.ad_spend_end_to_end, sql.TOPIC_SPEND_DAILY),
]
NOON = datetime(2024, 3, 10, 12)


def landed(**overrides):
    return {
        "record_metadata": "{}",
        "ad_id": 1,
        "load_id": 1,
        "ingested_at": NOON,
    } | overrides


def make_record(offset, payload):
    return {
        "partition_id": 0,
        "record_offset": offset,
        "create_time": NOON,
        "payload": payload,
    }


@parametrize_jobs(BATCH_JOBS + STREAM_JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@parametrize_jobs(BATCH_JOBS + STREAM_JOBS)
def test_empty_input(spark, inbox, job, statement):
    for table in (AD_LANDING, AD_TOPIC, AD_CAMPAIGN_MAP):
        inbox.add(table, [])
    assert_matches_sql(job(spark, inbox.path), statement, inbox.path)


@parametrize_jobs(STREAM_JOBS)
def test_resumed_stream_with_out_of_order_loads_matches_batch(
    spark, sample_dir, inbox, store, job, statement
):
    inbox.add(AD_CAMPAIGN_MAP, read_input_rows(sample_dir, AD_CAMPAIGN_MAP))
    for load_index in range(3):
        for table in (AD_LANDING, AD_TOPIC):
            rows = read_input_rows(sample_dir, table)
            inbox.add(table, rows[load_index::3] + rows[:50])
        job(spark, inbox.path, store=store)
    assert_matches_sql(job(spark, inbox.path, store=store), statement, inbox.path)


def test_ad_date_rolls_over_at_0800_utc_and_sorts_descending(spark, inbox):
    epochs = [
        "1710057599.999999",
        "1710057600",
        "1710057600\n",
        "1710057600000",
        "1710057600,5",
        None,
    ]
    inbox.add(AD_LANDING, [landed(event_epoch=epoch) for epoch in epochs])
    inbox.add(AD_CAMPAIGN_MAP, [{"ad_id": 1, "campaign": "a"}])
    daily_df = spend.campaign_spend_daily(spark, inbox.path).select(
        "ad_date", "ads_served", "total_cost"
    )
    assert collect_rows(daily_df) == [
        (date(2024, 3, 10), 1, None),
        (date(2024, 3, 9), 1, None),
        (None, 4, None),
    ]


def test_spend_prunes_columns_and_aggregates_before_join(spark, sample_dir):
    spend_df = spend.daily_spend(
        clicks.to_clicks(AD_LANDING.read(spark, sample_dir)),
        AD_CAMPAIGN_MAP.read(spark, sample_dir),
    )
    plan = get_final_plan(spend_df)
    assert "record_metadata" not in plan
    assert "partial_count" in plan[plan.index("BroadcastHashJoin") :]


def test_backfill_uses_injected_current_time(spark, inbox, store):
    inbox.add(AD_LANDING, [landed(event_epoch="0.000001")])
    for _ in range(2):
        clicks_df = clicks.backfill_clicks(
            AD_LANDING.read(spark, inbox.path), store, resolve_now(datetime(2025, 1, 1))
        )
    timestamps_df = clicks_df.select("orig_ts", "last_ts")
    assert collect_rows(timestamps_df) == [
        (datetime(1969, 12, 31, 16, 0, 0, 1), datetime(2024, 12, 31, 16))
    ]


def test_broker_timestamp_must_be_top_level_integer(spark, inbox):
    # The malformed metadata is synthetic test data.
    invalid = [
        '{"CreateTime":"9"}',
        '{"CreateTime":9.5}',
        '{"createtime":9}',
        '[{"CreateTime":9}]',
        "{",
    ]
    metadata = [
        '{"CreateTime":10850}',
        '{"a":{"CreateTime":9}}',
        '{"CreateTime":9} x',
        *invalid,
    ]
    inbox.add(
        AD_LANDING,
        [landed(record_metadata=text, event_epoch="10.5") for text in metadata],
    )
    assert collect_rows(health.ingest_latency(spark, inbox.path)) == [(8, 2)]


def test_payloads_are_ingested_or_quarantined_with_raw_bytes(spark, inbox, store):
    # The malformed payloads are synthetic test data.
    invalid = [
        None,
        b"",
        b"[1]",
        b"null",
        b'{"ad_id":1',
        b'{"ad_id":1}}',
        b'{"channel":"\xff"}',
    ]
    valid = [
        b' {"ad_id":"7","click":1,"cost":"1e-2","channel":"tv","timestamp":"soon"} ',
        b'{"AD_ID":7,"click":1.5,"cost":true,"channel":3,"timestamp":17}',
    ]
    inbox.add(
        AD_TOPIC,
        [
            make_record(offset, payload)
            for offset, payload in enumerate(valid + invalid)
        ],
    )
    topic = landing.TopicLanding(AD_TOPIC.stream(spark, inbox.path), store, now=NOON)
    topic.step.run_once()
    assert_same_rows(
        topic.table.read().drop("partition_id", "record_metadata"),
        [
            (0, 7, 0.01, "tv", 1, "soon", 0, NOON),
            (1, None, None, None, None, None, 0, NOON),
        ],
    )
    assert_same_rows(
        topic.quarantine.read().select("outcome", "payload"),
        [("empty" if payload is None else "malformed", payload) for payload in invalid],
    )


def test_truncated_landing_table_keeps_schema_and_deduplication_state(
    spark, inbox, store
):
    inbox.add(AD_TOPIC, [make_record(1, b'{"size":4}')])
    topic = landing.TopicLanding(AD_TOPIC.stream(spark, inbox.path), store, "size int")
    topic.step.run_once()
    topic.table.truncate()
    assert collect_rows(topic.table.read().select("size")) == []
    inbox.add(AD_TOPIC, [make_record(1, b'{"size":4}'), make_record(2, b'{"size":5}')])
    topic.step.run_once()
    assert collect_rows(topic.table.read().select("size", "load_id")) == [(5, 1)]


def test_kafka_messages_map_to_record_schema(spark):
    messages_df = spark.sql(
        "SELECT binary('k') AS key, binary('{}') AS value, 3 AS partition, 9L AS offset,"
        " timestamp_millis(1710037800123) AS timestamp"
    )
    mock_spark = Mock()
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = messages_df
    records_df = stream_kafka(
        mock_spark, "broker.example:9092", "ads", {"startingOffsets": "latest"}
    )
    assert list(mock_options.call_args.kwargs.values()) == [
        "broker.example:9092",
        "ads",
        "latest",
    ]
    assert collect_rows(records_df) == [
        (3, 9, "k", datetime(2024, 3, 10, 2, 30, 0, 123000), b"{}")
    ]


def test_pipeline_is_exactly_once_after_failure_between_writes(
    spark, sample_dir, inbox, store
):
    records = read_input_rows(sample_dir, AD_TOPIC)
    inbox.add(AD_CAMPAIGN_MAP, read_input_rows(sample_dir, AD_CAMPAIGN_MAP))
    failure_points = [
        lambda pipeline: (pipeline.landing.table, "append"),
        lambda pipeline: (pipeline.spend, "refresh"),
    ]
    for load_index, failure_point in enumerate(failure_points):
        inbox.add(AD_TOPIC, records[load_index::2])
        pipeline = spend.AdSpendPipeline(
            AD_TOPIC.stream(spark, inbox.path),
            lambda: AD_CAMPAIGN_MAP.read(spark, inbox.path),
            store,
        )
        with failing(*failure_point(pipeline)):
            pipeline.refresh()
    result_df = spend.ad_spend_end_to_end(spark, inbox.path, store=store)
    assert_matches_sql(result_df, sql.TOPIC_SPEND_DAILY, inbox.path)
    assert_matches_sql(pipeline.landing.outcomes(), sql.TOPIC_RECORDS, inbox.path)


def test_running_pipeline_can_be_refreshed_stopped_and_restarted(spark, inbox, store):
    payload = json.dumps({"ad_id": 1, "click": 1}).encode()
    inbox.add(AD_CAMPAIGN_MAP, [{"ad_id": 1, "campaign": "a"}])
    inbox.add(AD_TOPIC, [])
    pipeline = spend.AdSpendPipeline(
        AD_TOPIC.stream(spark, inbox.path),
        lambda: AD_CAMPAIGN_MAP.read(spark, inbox.path),
        store,
    )
    for ads_served in (1, 2):
        pipeline.start("100 milliseconds")
        try:
            inbox.add(AD_TOPIC, [make_record(ads_served, payload)])
            pipeline.refresh()
        finally:
            pipeline.stop()
        assert collect_rows(pipeline.spend.read().select("ads_served")) == [
            (ads_served,)
        ]


def test_idle_pipeline_applies_campaign_map_changes(spark, inbox, store):
    inbox.add(AD_CAMPAIGN_MAP, [])
    inbox.add(AD_TOPIC, [make_record(1, b'{"ad_id":1}')])
    pipeline = spend.AdSpendPipeline(
        AD_TOPIC.stream(spark, inbox.path),
        lambda: AD_CAMPAIGN_MAP.read(spark, inbox.path),
        store,
    )
    pipeline.start("1 second")
    try:
        pipeline.refresh()
        inbox.add(AD_CAMPAIGN_MAP, [{"ad_id": 1, "campaign": "a"}])
        deadline = time.monotonic() + 60
        while pipeline.spend.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        pipeline.stop()
    assert collect_rows(pipeline.spend.read().select("campaign", "ads_served")) == [
        ("a", 1)
    ]


def test_duplicates_are_partially_aggregated_in_jvm_before_shuffle(spark, inbox, store):
    inbox.add(
        AD_TOPIC, [make_record(offset, b"{}") for offset in (-1, 63, 64, 2**40)] * 500
    )
    offsets = SeenOffsets(spark, f"{store}/seen")
    records_df = AD_TOPIC.read(spark, inbox.path)
    writer = (
        deduplicate_stream(AD_TOPIC.stream(spark, inbox.path))
        .writeStream.outputMode("update")
        .format("noop")
    )
    query = (
        writer.option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for plan in (
        get_final_plan(offsets.unseen(records_df)),
        query._jsq.explainInternal(False),
    ):
        assert (
            "Arrow" not in plan
            and "Aggregate" in plan.rpartition("Exchange hashpartitioning")[2]
        )
    offsets.add(records_df.where("record_offset != 64"), 0)
    assert collect_rows(offsets.unseen(records_df).select("record_offset")) == [(64,)]


def test_continuous_run_blocks_until_stop_or_failure(spark, inbox, store):
    inbox.add(AD_CAMPAIGN_MAP, [{"ad_id": 1, "campaign": "a"}])
    inbox.add(AD_LANDING, [landed()])
    pipeline = spend.MaintainedSpend(
        AD_LANDING.stream(spark, inbox.path),
        lambda: AD_CAMPAIGN_MAP.read(spark, inbox.path),
        store,
    )
    with failing(pipeline.spend, "add"):
        pipeline.run(continuous=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(pipeline.run, continuous=True)
        deadline = time.monotonic() + 60
        while pipeline.spend.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        still_running = not future.done()
        pipeline.stop()
        future.result(timeout=60)
    assert still_running and not spark.streams.active
    assert collect_rows(pipeline.spend.read().select("ads_served")) == [(1,)]


def test_pipeline_reports_backlog_without_consuming_it(spark, inbox, store):
    inbox.add(AD_CAMPAIGN_MAP, [])
    inbox.add(AD_TOPIC, [make_record(1, b"{}")])
    pipeline = spend.AdSpendPipeline(
        AD_TOPIC.stream(spark, inbox.path),
        lambda: AD_CAMPAIGN_MAP.read(spark, inbox.path),
        store,
        NOON,
    )
    pipeline.landing.step.run_once()
    assert (
        collect_rows(pipeline.backlog())
        == collect_rows(pipeline.backlog())
        == [(1, 1, 1, NOON, True)]
    )
    pipeline.refresh()
    assert collect_rows(pipeline.backlog()) == [(1, 0, 0, None, False)]


def test_run_without_new_rows_applies_campaign_map_changes(spark, inbox, store):
    inbox.add(AD_LANDING, [landed()])
    for campaign in ("a", "b"):
        inbox.add(AD_CAMPAIGN_MAP, [{"ad_id": 1, "campaign": campaign}])
        spend_df = spend.campaign_spend_maintained(spark, inbox.path, store=store)
    assert_same_rows(spend_df.select("campaign", "ads_served"), [("a", 1), ("b", 1)])


def test_spend_is_recomputed_only_when_campaign_map_changes(spark, sample_dir, store):
    clicks_df = clicks.to_clicks(AD_LANDING.read(spark, sample_dir))
    old_map_df = AD_CAMPAIGN_MAP.read(spark, sample_dir)
    new_map_df = old_map_df.where("ad_id != 1007").withColumn(
        "campaign", F.upper("campaign")
    )
    table = spend.SpendTable(spark, store)
    table.add(clicks_df)
    assert table.refresh(old_map_df)
    assert not table.refresh(old_map_df.repartition(3))
    assert table.refresh(new_map_df)
    assert_same_rows(table.read(), spend.daily_spend(clicks_df, new_map_df))


def test_backlog_counts_uncommitted_loads(spark, inbox):
    next_day = datetime(2024, 3, 11)
    inbox.add(
        AD_LANDING,
        [
            landed(),
            landed(load_id=2, ingested_at=next_day),
            landed(load_id=2, ingested_at=next_day),
        ],
    )
    landing_df = AD_LANDING.read(spark, inbox.path)
    committed_df = spark.sql("SELECT explode(array(1L, 1L, 7L)) AS load_id")
    assert collect_rows(backlog(landing_df, committed_df)) == [
        (3, 2, 1, next_day, True)
    ]
    assert collect_rows(backlog(landing_df, landing_df)) == [(3, 0, 0, None, False)]
    assert collect_rows(backlog(landing_df.limit(0), committed_df)) == [
        (0, 0, 0, None, False)
    ]


def test_preview_returns_subset_of_landing_table(spark, sample_dir):
    preview = collect_rows(landing.landing_preview(spark, sample_dir))
    assert len(preview) == 100
    assert set(preview) <= set(fetch_sql_rows("SELECT * FROM ad_landing", sample_dir))


def test_reach_estimate_is_close_to_exact_count(spark, data_dir):
    exact = fetch_sql_rows(
        """SELECT campaign, count(*), count(DISTINCT record_metadata->>'$.key')
        FROM ad_landing JOIN ad_campaign_map USING (ad_id) GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row.campaign: row
        for row in campaigns.campaign_reach_estimate(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for campaign, ads_served, viewers in exact:
        assert estimates[campaign].ads_served == ads_served
        assert abs(estimates[campaign].viewers - viewers) <= max(2, 0.05 * viewers)


def test_only_string_keys_count_as_viewers(spark, inbox):
    metadata = {
        1: ['{"key":""}', '{"key":"a"}', '{"key":"a"}'],
        2: ['{"key":5}', '{"Key":"a"}', "oops"],
    }
    inbox.add(
        AD_LANDING,
        [
            landed(ad_id=ad_id, record_metadata=text)
            for ad_id in metadata
            for text in metadata[ad_id]
        ],
    )
    inbox.add(AD_CAMPAIGN_MAP, [{"ad_id": 1, "campaign": "a"}, {"ad_id": 2}])
    assert_same_rows(
        campaigns.campaign_reach_estimate(spark, inbox.path),
        [("a", 3, 2), (None, 3, 0)],
    )


def test_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    exact = dict(
        fetch_sql_rows(
            f"""SELECT channel, list_sort(list(abs(created_ms - event_us // 1000))) FROM ({sql.LANDING})
            WHERE created_ms IS NOT NULL AND event_us IS NOT NULL GROUP BY ALL""",
            data_dir,
        )
    )
    estimates = health.ingest_latency_percentiles(spark, data_dir).collect()
    assert {row.channel: row.row_count for row in estimates} == {
        key: len(exact[key]) for key in exact
    }
    for row in estimates:
        for name, quantile in health.PERCENTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(exact[row.channel], 1)
                if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * row.row_count) for rank in ranks)
                <= 0.001 * row.row_count + 1
            )


def test_click_model_beats_channel_baseline_on_held_out_traffic(
    spark, data_dir, store, caplog
):
    caplog.set_level("INFO", "headrace")
    labels = defaultdict(list)
    for row in read_input_rows(data_dir, AD_LANDING):
        if (
            row["click"] is not None
            and row["ingested_at"] < click_model.TEST_START_TIME
        ):
            labels[row["channel"]].append(row["click"] > 0)
    channel_ctr = defaultdict(
        lambda: 0.5,
        {key: (sum(labels[key]) + 1) / (len(labels[key]) + 2) for key in labels},
    )
    scored_df = click_model.click_rate_model(spark, data_dir, store=store)

    def compute_log_loss(predict):
        return -sum(
            row.test_clicked * math.log(predict(row))
            + (row.test_rows - row.test_clicked) * math.log1p(-predict(row))
            for row in scored_df.collect()
        )

    assert compute_log_loss(lambda row: row.p_click) < 0.97 * compute_log_loss(
        lambda row: channel_ctr[row.channel]
    )
    n_rows = sum(row.test_rows for row in scored_df.collect())
    assert caplog.records[-1].args == (
        n_rows,
        pytest.approx(compute_log_loss(lambda row: row.p_click) / n_rows),
    )
    loaded_model = click_model.ClickModel.load(spark, f"{store}/click_model")
    assert_same_rows(loaded_model.score(scored_df.drop("p_click")), scored_df)


@pytest.mark.parametrize("training", [[], [1], [0, 0, 0], [1, 1, 0]])
def test_click_model_ignores_test_labels_and_handles_small_training_sets(
    spark, inbox, training
):
    test_time = datetime(2024, 3, 30)
    test_rows = [
        landed(ad_id=None, click=1, ingested_at=test_time),
        landed(ad_id=9, click=0, ingested_at=test_time),
    ]
    inbox.add(AD_LANDING, [landed(click=click) for click in training] + test_rows)
    first, second = [
        row.p_click for row in click_model.click_rate_model(spark, inbox.path).collect()
    ]
    assert 0 < first == second < 1
