from __future__ import annotations

import os
import sys
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from headrace.plans.files import listings, sql
from headrace.plans.inputs import SFTP_FILES
from headrace.sources.folders import FolderWatcher, read_folder, with_urls
from headrace.sources.sftp import SftpServer, mirror_folder, get_file_versions_table
from headrace.sources.stage import Stage, _StageFiles
from headrace.streaming.sinks import AppendOnlyTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    get_final_plan,
    create_df,
    make_fake_server,
    collect_rows,
    settings,
    measure_shuffle_bytes,
    fetch_sql_rows,
)

JOBS = [
    (listings.sftp_fetch_manifest, sql.FETCH_MANIFEST),
    (listings.stage_listing, sql.CSV_LISTING),
    (listings.invoice_directory, sql.INVOICE_DIRECTORY),
    (listings.recent_files, sql.RECENT_FILES),
]


def create_remote_files_df(spark, *files):
    rows = [
        {"file_id": file_id, "file_name": name, "file_bytes": content}
        for file_id, name, content in files
    ]
    return create_df(spark, rows, SFTP_FILES.schema)


def read_stored_files(store):
    return sorted(
        path.read_bytes() for path in Path(store, "files").rglob("*") if path.is_file()
    )


@parametrize_jobs(JOBS)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_listings_do_not_read_file_contents(spark, sample_dir):
    for job in (
        listings.stage_listing,
        listings.invoice_directory,
        listings.recent_files,
    ):
        assert "file_bytes" not in get_final_plan(job(spark, sample_dir))


@pytest.mark.parametrize("one_slice", ["true", "false"])
def test_recent_files_are_sorted(spark, sample_dir, one_slice):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": one_slice}):
        assert collect_rows(listings.recent_files(spark, sample_dir)) == fetch_sql_rows(
            sql.RECENT_FILES, sample_dir
        )


def test_stage_listing_filters_by_subfolder(spark, sample_dir):
    listing_df = listings.stage_listing(spark, sample_dir, location="/archive")
    assert_matches_sql(
        listing_df, f"FROM ({sql.CSV_LISTING}) WHERE name LIKE '/archive/%'", sample_dir
    )


def test_fetch_from_missing_folder_raises(spark, sample_dir):
    with pytest.raises(FileNotFoundError, match="'/arch' does not exist"):
        listings.sftp_fetch_manifest(spark, sample_dir, remote_dir="/arch")


def test_put_overwrites_files_with_same_name_and_logs_outcomes(spark, store):
    stage = Stage(spark, store)
    stage.put(
        create_remote_files_df(
            spark, (1, "a", b"old"), (2, "b.gz", b"plain"), (2, "b.gz", b"plain")
        ),
        "in",
    )
    log_df = stage.put(
        create_remote_files_df(
            spark,
            (1, "a", b"old"),
            (3, "a", b"new"),
            (2, "b.gz", b"plain"),
            (4, "c", b""),
        ),
        "in",
    )
    assert_same_rows(
        stage.read(log_df).select("staged_path", "outcome", "file_bytes"),
        [
            ("in/a", "replaced", b"new"),
            ("in/b.gz", "unchanged", b"plain"),
            ("in/c", "added", b""),
        ],
    )
    assert read_stored_files(store) == [b"", b"new", b"plain"]


def test_put_recovers_from_task_failure_during_write(spark, store, monkeypatch):
    original_write = _StageFiles.write

    def fail_first_attempt(stage_files, folder, name, location, content):
        if TaskContext.get().attemptNumber() == 0:
            original_write(stage_files, folder, name, location, content[:2])
            raise OSError("executor lost")
        return original_write(stage_files, folder, name, location, content)

    monkeypatch.setattr(_StageFiles, "write", fail_first_attempt)
    stage = Stage(spark, store)
    files = [(n, f"f{n}", b"content %d" % n) for n in range(20)]
    stage.put(create_remote_files_df(spark, *files), "in")
    assert b"co" in read_stored_files(store)
    assert_same_rows(
        stage.read(stage.files()).select("file_id", "file_name", "file_bytes"), files
    )


def test_put_prevents_path_traversal(spark, tmp_path):
    # Synthetic malicious file names.
    names = [
        "..",
        ".",
        "",
        "../../../../x",
        "/etc/x",
        "a",
        "a/b",
        "a%2Fb",
        "é" * 250,
        "é" * 251,
    ]
    store = str(tmp_path / "my stage")
    stage = Stage(spark, store)
    staged_df = stage.put(
        create_remote_files_df(
            spark, *[(n, name, name.encode()) for n, name in enumerate(names)]
        ),
        "../up",
    )
    assert read_stored_files(store) == sorted(name.encode() for name in names)
    assert_same_rows(
        stage.read(staged_df).select("file_name", "file_bytes"),
        [(n, n.encode()) for n in names],
    )


def test_purge_deletes_only_loaded_matching_files(spark, store):
    stage = Stage(spark, store)
    stage.put(
        create_remote_files_df(
            spark, (1, "opp_1", b"1"), (2, "opp_2", b"2"), (3, "old_opp", b"3")
        ),
        "sftpdir",
    )
    loaded_df = create_df(spark, [(1,), (1,), (3,)], "file_id bigint")
    assert collect_rows(
        stage.purge(loaded_df, ".*sftpdir/opp.*").select("staged_path")
    ) == [("sftpdir/opp_1",)]
    assert stage.purge(loaded_df, ".*sftpdir/opp.*").isEmpty()
    assert_same_rows(stage.files().select("file_id"), [(2,), (3,)])
    assert read_stored_files(store) == [b"2", b"3"]


def test_files_from_previous_run_are_logged_as_retained(spark, store):
    staged_df = Stage(spark, store).put(
        create_remote_files_df(spark, (1, "a", b"1"), (2, "b", b"2")), "in"
    )
    reopened_stage = Stage(spark, store)
    reopened_stage.put(create_remote_files_df(spark, (3, "b", b"3")), "in")
    assert collect_rows(
        reopened_stage.purge(staged_df).select("file_id", "outcome")
    ) == [(1, "retained")]
    assert collect_rows(reopened_stage.files().select("file_id")) == [(3,)]
    assert sorted(
        Path(store, row.location).read_bytes()
        for row in reopened_stage.retained().collect()
    ) == [b"1", b"2"]


def test_put_does_not_shuffle_contents_of_files_listed_once(spark, inbox, store):
    files = [
        {"file_id": n, "file_name": str(n % 4), "file_bytes": os.urandom(100_000)}
        for n in range(8)
    ]
    inbox.add(SFTP_FILES, files)
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: Stage(spark, store).put(SFTP_FILES.read(spark, inbox.path), "in"),
        )
        < 20_000
    )
    assert len(read_stored_files(store)) == 4


def test_mirror_downloads_each_version_once(spark, tmp_path, store):
    server_dir = tmp_path / "server"
    (server_dir / "opp_folder").mkdir(parents=True)
    for changes in (
        {"opp_a": b"1", "my_opp": b"", "notes": b"n"},
        {},
        {"opp_a": b"22"},
    ):
        for name, content in changes.items():
            (server_dir / name).write_bytes(content)
            os.utime(server_dir / name, (60, 60))
        mirror_folder(
            make_fake_server(spark, server_dir),
            "/",
            "opp",
            get_file_versions_table(spark, store),
        )
    assert_same_rows(
        spark.read.parquet(store).select("file_id", "file_name", "file_bytes"),
        [(1, "my_opp", b""), (2, "opp_a", b"1"), (3, "opp_a", b"22")],
    )
    with pytest.raises(Exception, match="nowhere' does not exist"):
        mirror_folder(
            make_fake_server(spark, server_dir),
            "/nowhere",
            "opp",
            get_file_versions_table(spark, store),
        )


def test_sftp_verifies_host_key_and_keeps_private_key_in_memory(monkeypatch):
    # The host and key are dummy values.
    server = SftpServer("files.example", "loader", lambda: "made-up key")
    paramiko = MagicMock()
    monkeypatch.setitem(sys.modules, "paramiko", paramiko)
    with server.connect():
        ssh = paramiko.SSHClient.return_value.__enter__.return_value
    assert [call[0] for call in ssh.method_calls] == [
        "load_system_host_keys",
        "connect",
        "open_sftp",
    ]
    assert ssh.connect.call_args.args == ("files.example", 22, "loader")
    assert (
        paramiko.RSAKey.from_private_key.call_args.args[0].getvalue() == "made-up key"
    )
    assert "private_key" not in repr(server)


def test_folder_supports_batch_and_streaming_reads(spark, tmp_path, store):
    root = tmp_path / "my files"
    (root / "x=1").mkdir(parents=True)
    watcher = FolderWatcher(spark, str(root), f"{store}/directory", r".*\.pdf")
    sink = AppendOnlyTable(watcher.stream(), f"{store}/files", f"{store}/checkpoint")
    files = {
        "a b.pdf": b"12",
        "empty.pdf": b"",
        "x=1/é.pdf": b"3",
        "_a.pdf": b"4",
        ".a.pdf": b"5",
        "a.pdf.bak": b"6",
    }
    for names in (list(files)[:2], list(files)[2:]):
        for name in names:
            (root / name).write_bytes(files[name])
            os.utime(root / name, (1710037800, 1710037800))
        watcher.poll()
        sink.refresh()
    expected = [
        (name, len(content), datetime(2024, 3, 10, 2, 30), content)
        for name, content in files.items()
    ][:-1]
    assert_same_rows(sink.read(), expected)
    assert_same_rows(read_folder(spark, str(root), r".*\.pdf"), expected)
    urls_df = with_urls(read_folder(spark, str(root), "x.*"), "https://files.example")
    assert collect_rows(urls_df.select("file_url", "file_name")) == [
        ("https://files.example/x=1/é.pdf", "é.pdf")
    ]


def test_large_files_are_read_in_small_batches(spark, tmp_path, monkeypatch):
    contents = {"even": bytes(700_000), "odd": bytes(900_000)}

    def fake_read(location, path):
        content = contents[path.partition(".")[2]]
        if sys.getrefcount(content) > 8:
            raise MemoryError("too many files are held")
        return content

    monkeypatch.setattr("headrace.sources.folders._read", fake_read)
    sizes = {
        f"{n}.{extension}": len(content)
        for n in range(60)
        for extension, content in contents.items()
    }
    for name in sizes:
        (tmp_path / name).touch()
    assert_same_rows(
        read_folder(spark, str(tmp_path)).select(
            "relative_path", F.length("file_bytes")
        ),
        sizes.items(),
    )


def test_stream_reads_new_files_regardless_of_modification_time(spark, inbox, store):
    inbox.add(SFTP_FILES, [{"file_id": 1}])
    table = AppendOnlyTable(
        SFTP_FILES.stream(spark, inbox.path), f"{store}/files", f"{store}/checkpoint"
    )
    table.refresh()
    inbox.add(SFTP_FILES, [{"file_id": 2}])
    os.utime(max(Path(SFTP_FILES.path(inbox.path)).iterdir()), (60, 60))
    table.refresh()
    assert table.read().count() == 2
