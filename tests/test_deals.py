from __future__ import annotations

import gzip
import io
import random
import tracemalloc
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from headrace.operators.skew import HOT_KEY_SETTING
from headrace.plans.deals import exports, merging, polling, reports, sql
from headrace.plans.inputs import EXPORT_TIME, OPPORTUNITY, OPPS_RAWDATA, SFTP_FILES
from headrace.sources.delimited import (
    BLOCK_BYTES,
    CsvLayout,
    get_accepted_rows,
    read_csv,
    text_blocks,
)
from headrace.sources.loader import CsvLoader
from headrace.sources.tables import open_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    failing,
    create_df,
    read_input_rows,
    make_fake_server,
    collect_rows,
    settings,
    measure_shuffle_bytes,
    fetch_sql_rows,
)

JOBS = [
    (merging.opportunity_merge_keyed, sql.KEYED_MERGE),
    (merging.opportunity_merge_literal, sql.LITERAL_MERGE),
    (merging.opportunity_merge_preview, sql.MERGE_PREVIEW),
    (reports.opportunity_duplicate_repair, sql.REPAIRED_DEALS),
    (reports.opportunity_change_history, sql.CHANGE_HISTORY),
    (reports.opportunity_weighted_forecast, sql.WEIGHTED_FORECAST),
]

# Synthetic CSV lines, most of them intentionally malformed.
EDGE_CASE_LINES = [
    '1,"a, ""b""",2024-02-29, x ,back\\slash,"",-0.5,+99.5',
    ",,,,,,,",
    '"2",3/4" pipe,"02/29/2024",s,n,d,1,1',
    "3,c,29-fEB-2024,s,n,d,99999999999999999999999999999999999999,9999.4",
    '4,"open,2024-01-01,s,n,d,1,1',
    '4,"a"b,2024-01-01,s,n,d,1,1',
    "5,c,2024-01-01,s,n,d,1,1,",
    " ",
    "",
    "9223372036854775808,c,,s,n,d,1,1",
    "6,c,never,s,n,d,1,9999.5",
    "6,c,,s,n,d,1e3,1",
    "6,c,,s,n,d, 1,1",
    "7,c,2023-02-29,s,n,d,1,1",
    "7,c,2024-1-5,s,n,d,1,1",
    '8,c,,s,n,"' + 'long ""text"", ' * 5000 + '",1,1',
]


def make_export_file(file_id, content, name="opp.csv"):
    metadata = {
        "file_id": file_id,
        "remote_dir": "/",
        "file_name": name,
        "modified_at": EXPORT_TIME,
    }
    return metadata | {"size_bytes": len(content), "file_bytes": content}


def filter_export_files(files):
    return [
        f
        for f in files
        if f["remote_dir"] == "/"
        and "opp" in f["file_name"]
        and "csv" in f["file_name"]
    ]


def assert_rows(df, expected):
    assert_same_rows(df, brute_force.project(expected, df.columns))


def get_expected_sync_rows(data_dir):
    rows, _ = brute_force.read_exports(
        filter_export_files(read_input_rows(data_dir, SFTP_FILES))
    )
    spec = replace(merging.DEAL_MERGE_SPEC, order=["line_no"])
    initial_rows = read_input_rows(data_dir, OPPORTUNITY)
    return brute_force.merge(
        initial_rows, rows, spec, EXPORT_TIME, literal=False, step="file_id"
    )[0]


def get_expected_merge_rows(data_dir, literal):
    tables = read_input_rows(data_dir, OPPORTUNITY), read_input_rows(
        data_dir, OPPS_RAWDATA
    )
    return brute_force.merge(
        *tables, merging.DEAL_MERGE_SPEC, EXPORT_TIME, literal=literal, step="load_id"
    )[0]


@parametrize_jobs(JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_change_history_matches_sql_with_hot_keys(spark, sample_dir):
    with settings(
        spark,
        {
            HOT_KEY_SETTING: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert_matches_sql(
            reports.opportunity_change_history(spark, sample_dir),
            sql.CHANGE_HISTORY,
            sample_dir,
        )


def test_duplicate_repair_accounts_for_every_row(spark, data_dir, store):
    repaired = collect_rows(
        reports.opportunity_duplicate_repair(spark, data_dir, store=store).drop(
            "copies"
        )
    )
    removed = [
        row[:-1]
        for row in collect_rows(open_table(spark, f"{store}/removed"))
        for _ in range(row[-1])
    ]
    assert_same_rows(
        repaired + removed, fetch_sql_rows("SELECT * FROM opportunity", data_dir)
    )


def test_profile_approximates_exact_counts(spark, data_dir):
    raw_rows = read_input_rows(data_dir, OPPS_RAWDATA)
    profile = reports.opps_raw_profile(spark, data_dir).collect()
    assert len(profile) == 8 * len({row["load_id"] for row in raw_rows})
    for row in profile:
        values = [
            deal[row.column_name] for deal in raw_rows if deal["load_id"] == row.load_id
        ]
        distinct_count = len(set(values) - {None})
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert abs(row.distinct_values - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_stream_merges_apply_loads_sequentially(spark, data_dir):
    assert_rows(
        merging.opportunity_stream_merge(spark, data_dir),
        get_expected_merge_rows(data_dir, False),
    )
    assert_rows(
        merging.opportunity_stream_merge_literal(spark, data_dir),
        get_expected_merge_rows(data_dir, True),
    )


@pytest.mark.parametrize("literal", [False, True])
def test_stream_merge_does_not_depend_on_batching(
    spark, sample_dir, inbox, store, literal
):
    inbox.add(OPPORTUNITY, read_input_rows(sample_dir, OPPORTUNITY))
    rows = sorted(
        read_input_rows(sample_dir, OPPS_RAWDATA), key=lambda row: row["raw_id"]
    )
    for batch in (rows[:700] + rows[800:900], [], rows[700:800] + rows[900:]):
        inbox.add(OPPS_RAWDATA, batch)
        merged_df = merging.opportunity_stream_merge(
            spark, inbox.path, literal=literal, store=store
        )
    assert_rows(merged_df, get_expected_merge_rows(sample_dir, literal))


def test_csv_read_matches_reference_parser(spark, data_dir, store):
    files = [
        file
        for file in read_input_rows(data_dir, SFTP_FILES)
        if "csv" in file["file_name"]
    ]
    accepted, rejected = brute_force.read_exports(files)
    assert_rows(exports.opps_csv_read(spark, data_dir, store=store), accepted)
    assert_rows(open_table(spark, f"{store}/csv_rejects"), rejected)
    assert_rows(exports.opps_csv_rejects(spark, data_dir), rejected)


def test_csv_read_handles_edge_case_lines_and_files(spark, inbox):
    text = "\n".join(["\ufeffheader", *EDGE_CASE_LINES]).encode()
    compressed = gzip.compress(text.replace(b"\n", b"\r\n"))
    contents = [
        text,
        compressed,
        compressed[:-5],
        compressed + b"junk",
        text + b"\xff",
        b"",
        b"header only",
        b"\n\n",
    ]
    files = [
        make_export_file(file_id, content) for file_id, content in enumerate(contents)
    ]
    inbox.add(SFTP_FILES, files + files[:3])
    accepted, rejected = brute_force.read_exports(files)
    assert (len(accepted), len(rejected)) == (2 * 5, 2 * 10 + 3)
    assert_rows(exports.opps_csv_read(spark, inbox.path), accepted)
    assert_rows(exports.opps_csv_rejects(spark, inbox.path), rejected)


def test_splitting_large_file_into_blocks_preserves_line_numbers(spark, inbox):
    text = "".join(
        f"{line_no},Société,,,,,,\r\n" for line_no in range(1, 60_001)
    ).encode()
    assert len(list(text_blocks(text))) > len(text) // BLOCK_BYTES > 3
    inbox.add(
        SFTP_FILES,
        [make_export_file(1, gzip.compress(text)), make_export_file(2, text + b"\xc3")],
    )
    df = exports.opps_csv_read(spark, inbox.path)
    assert collect_rows(
        df.groupBy("file_id", F.col("line_no") - F.col("opp_id")).count()
    ) == [(1, 0, 59_999)]


def test_text_blocks_uses_bounded_memory_for_large_file():
    line_count = 320_000
    compressed = gzip.compress((b"x" * 99 + b"\n") * line_count)
    tracemalloc.start()
    try:
        assert (
            sum(text.count("\n") for _, text in text_blocks(compressed)) == line_count
        )
        assert tracemalloc.get_traced_memory()[1] < 8_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(("delimiter", "header_lines"), [("|", 0), ("\t", 2)])
def test_delimiter_and_header_count(spark, delimiter, header_lines):
    content = '\ufeff1|a,b\n2|"c|d"\n3|"e"'.replace("|", delimiter).encode()
    layout = CsvLayout(
        "n int, text string", delimiter=delimiter, header_lines=header_lines
    )
    lines_df = read_csv(
        create_df(
            spark,
            [make_export_file(1, content), make_export_file(2, b"")],
            SFTP_FILES.schema,
        ),
        layout,
    )
    expected = [(1, "a,b"), (2, f"c{delimiter}d"), (3, "e")]
    assert_same_rows(
        get_accepted_rows(lines_df).select("n", "text"), expected[header_lines:]
    )
    assert {row.status for row in lines_df.collect()} == {"accepted", "header"}


def test_csv_read_does_not_shuffle_small_unique_files(spark, inbox):
    for file_id in range(8):
        inbox.add(
            SFTP_FILES,
            [
                make_export_file(
                    file_id,
                    b"header\n1,,,,,%s,," % random.randbytes(100_000).hex().encode(),
                )
            ],
        )
    inbox.add(SFTP_FILES, [make_export_file(8, b"header\n1,,,,,,,")] * 2)
    accepted_df = get_accepted_rows(
        read_csv(SFTP_FILES.read(spark, inbox.path), exports.DEAL_CSV)
    )
    assert (
        measure_shuffle_bytes(spark, accepted_df.collect) < 20_000
        and len(accepted_df.collect()) == 9
    )


def test_load_is_idempotent(spark, sample_dir, store):
    files = [
        file
        for file in read_input_rows(sample_dir, SFTP_FILES)
        if "csv" in file["file_name"]
    ]
    for _ in range(2):
        raw_df = exports.load_new_exports(spark, sample_dir, store=store)
    load_metadata = {"load_id": 1, "loaded_at": EXPORT_TIME}
    assert_rows(
        raw_df, [row | load_metadata for row in brute_force.read_exports(files)[0]]
    )


@pytest.mark.parametrize(
    ("table", "second_run"), [("history", 1), ("quarantine", 2), ("raw", 2)]
)
def test_next_run_completes_interrupted_load(spark, store, table, second_run):
    files = [make_export_file(file_id, b"header\n1,,,,,,,\nbad") for file_id in (1, 2)]
    loader = CsvLoader(spark, store, exports.DEAL_CSV)
    with failing(getattr(loader, table), "append"):
        loader.load(create_df(spark, files[:1], SFTP_FILES.schema))
    loader = CsvLoader(spark, store, exports.DEAL_CSV)
    loader.load(create_df(spark, files, SFTP_FILES.schema))
    expected = [(1, 1), (2, second_run)]
    assert_same_rows(loader.raw.read().select("file_id", "load_id"), expected)
    assert_same_rows(loader.quarantine.read().select("file_id", "load_id"), expected)
    assert_same_rows(
        loader.history.read(),
        [
            (file_id, "opp.csv", load_id, "loaded", 1, 1)
            for file_id, load_id in expected
        ],
    )


def test_files_loaded_by_excludes_later_loads(spark, store):
    loader = CsvLoader(spark, store, exports.DEAL_CSV)
    for file_id in (1, 2):
        loader.load(
            create_df(
                spark,
                [make_export_file(file_id, b"header\n1,,,,,,,")],
                SFTP_FILES.schema,
            )
        )
    assert [
        {row.file_id for row in loader.files_loaded_by(n).collect()} for n in range(3)
    ] == [set(), {1}, {1, 2}]


def test_ingest_loads_each_version_once_in_any_order(spark, data_dir, inbox, store):
    files = read_input_rows(data_dir, SFTP_FILES)
    for batch in (files[1::2], files[::2] + files[:20]):
        inbox.add(SFTP_FILES, batch)
        raw_df = exports.opps_stream_ingest(spark, inbox.path, store=store)
    assert_rows(raw_df, brute_force.read_exports(filter_export_files(files))[0])


def test_ingest_reads_staged_files_incrementally(spark, inbox, store, monkeypatch):
    def fail_on_full_read(location, path):
        raise MemoryError("a staged file was read whole")

    monkeypatch.setattr("headrace.sources.folders._read", fail_on_full_read)
    # The corrupt files are synthetic test data.
    text = "".join(
        [
            "\ufeffheader\n",
            *[f"{n},Société,,,,{'x' * 10_000},,\r\n" for n in range(500)],
            "bad",
        ]
    ).encode()
    compressed = gzip.compress(text)
    contents = [
        text,
        compressed,
        compressed[:-5],
        compressed + b"junk",
        text + b"\xff",
        b"",
        b"\x1f",
        b"header\n1,,,,,,,",
    ]
    files = [
        make_export_file(file_id, content, "opp 100%.csv.gz")
        for file_id, content in enumerate(contents)
    ]
    inbox.add(SFTP_FILES, files + files[:2])
    accepted, rejected = brute_force.read_exports(files)
    assert (len(accepted), len(rejected)) == (2 * 500 + 1, 2 + 3)
    assert_rows(exports.opps_stream_ingest(spark, inbox.path, store=store), accepted)
    assert_rows(
        spark.read.parquet(f"{store}/rejects").drop("load_id", "loaded_at"), rejected
    )


def test_storage_error_does_not_mark_export_unreadable(
    spark, inbox, store, monkeypatch
):
    class FailingFile(io.BytesIO):
        def read(self, size=-1):
            raise OSError("storage is away")

    inbox.add(SFTP_FILES, [make_export_file(1, b"header\n7,,,,,,,")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is away"
    ):
        patch.setattr(
            "headrace.sources.delimited.file_opener",
            lambda: nullcontext(lambda *_: FailingFile()),
        )
        exports.opps_stream_ingest(spark, inbox.path, store=store)
    assert collect_rows(
        exports.opps_stream_ingest(spark, inbox.path, store=store).select(
            "file_id", "opp_id"
        )
    ) == [(1, 7)]


def test_purge_removes_loaded_exports_once_and_keeps_unreadable_files(
    spark, inbox, store
):
    inbox.add(
        SFTP_FILES,
        [
            make_export_file(1, b"h"),
            make_export_file(2, b"\xff"),
            make_export_file(3, b"h", "old_opp.csv"),
            make_export_file(4, b""),
        ],
    )
    removed_df = exports.purge_loaded_exports(spark, inbox.path, store=store)
    assert_same_rows(
        removed_df.drop("outcome", "retained_at"),
        [("sftpdir/opp.csv@1", 1, 1), ("sftpdir/opp.csv@4", 4, 0)],
    )
    assert exports.purge_loaded_exports(spark, inbox.path, store=store).isEmpty()


def test_purge_reports_retained_files_from_previous_run(spark, inbox, store):
    inbox.add(SFTP_FILES, [make_export_file(1, b"old")])
    exports.opps_stream_ingest(spark, inbox.path, store=store)
    inbox.add(SFTP_FILES, [make_export_file(2, b"new")])
    old_file, new_file = (
        exports.purge_loaded_exports(spark, inbox.path, store=store)
        .orderBy("file_id")
        .collect()
    )
    assert (old_file.outcome, new_file.outcome) == ("retained", "removed")
    assert list(Path(store).rglob("opp.csv@*")) == [Path(old_file.retained_at)]


def test_sync_polls_sftp_server(spark, inbox, tmp_path, store):
    inbox.add(OPPORTUNITY, [])
    for stage in ("Open", "Closed"):
        (tmp_path / "opp.csv").write_text(f"header\n1,,,{stage},,,,")
        server = make_fake_server(spark, tmp_path)
        deals_df = exports.opportunity_sync_end_to_end(
            spark, inbox.path, server=server, store=store
        )
    assert collect_rows(deals_df.select("opp_id", "opp_stage")) == [(1, "Closed")]


def test_poll_reports_failed_transfer_and_recovers_from_interruption(
    spark, tmp_path, store
):
    for name in ("opp_a.csv", "opp_b.csv"):
        (tmp_path / name).write_text("header\n1,,,,,,,")
    poller = polling.ExportPoller(
        spark, make_fake_server(spark, tmp_path, refuse="opp_b.csv"), store
    )
    with failing(poller.loader.raw, "append"):
        poller.refresh()
    for _ in range(2):
        downloads_df = polling.poll_exports(
            spark, "", server=make_fake_server(spark, tmp_path), store=store
        )
    expected = [(1, "sftpdir/opp_a.csv", 1), (2, "sftpdir/opp_b.csv", 1)]
    assert_same_rows(
        downloads_df.select("poll_no", "staged_path", "rows_loaded"), expected
    )
    assert collect_rows(
        poller.transfers.read().where("staged_path IS NULL").select("file_name")
    ) == [("opp_b.csv",)]
    assert_same_rows(poller.loader.raw.read().select("load_id"), [(1,), (2,)])


def test_sync_merges_files_sequentially(spark, data_dir):
    assert_rows(
        exports.opportunity_sync_end_to_end(spark, data_dir),
        get_expected_sync_rows(data_dir),
    )


def test_sync_recovers_from_failure_at_each_step(spark, sample_dir, inbox, store):
    files = sorted(
        read_input_rows(sample_dir, SFTP_FILES), key=lambda file: file["file_id"]
    )
    inbox.add(OPPORTUNITY, read_input_rows(sample_dir, OPPORTUNITY))
    failure_points = [
        lambda sync: (sync.ingest.loader, "load"),
        lambda sync: (sync.deals.table, "put"),
        lambda sync: (sync.ingest.stage, "purge"),
    ]
    batch_size = len(files) // len(failure_points) + 1
    for index, failure_point in enumerate(failure_points):
        inbox.add(
            SFTP_FILES, files[index * batch_size : (index + 1) * batch_size] + files[:5]
        )
        sync = exports.OpportunitySync(
            SFTP_FILES.stream(spark, inbox.path),
            OPPORTUNITY.read(spark, inbox.path),
            store,
            EXPORT_TIME,
        )
        with failing(*failure_point(sync)):
            sync.refresh()
    sync.refresh()

    assert_rows(sync.deals.table.read(), get_expected_sync_rows(sample_dir))
    assert sync.ingest.loader.raw.read().isEmpty()
    unreadable_ids = {
        row["file_id"]
        for row in brute_force.read_exports(filter_export_files(files))[1]
        if not row["line_no"]
    }
    unpurged_ids = unreadable_ids | {
        file["file_id"]
        for file in filter_export_files(files)
        if not file["file_name"].startswith("opp")
    }
    assert {row.file_id for row in sync.ingest.stage.files().collect()} == unpurged_ids
