from __future__ import annotations

from datetime import date, datetime

import pytest

from headrace import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_jobs_with_descriptions(capsys):
    cli.main([])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.find_jobs())
    assert any(
        line.split()[:3] == ["ads", "campaign_spend_daily", "Compute"] for line in lines
    )


def test_job_runs_with_options_and_writes_its_result(spark, sample_dir, store):
    cli.main(
        [
            "recent_runs",
            "--data",
            sample_dir,
            "limit=3",
            "now=2024-03-30T00:00",
            "--output",
            store,
        ]
    )
    assert spark.read.parquet(store).count() == 3


def test_rejects_unknown_option(sample_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["recent_logs", "--data", sample_dir, "rows=3"])
    assert "are: limit" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("text", "annotation", "value"),
    [
        ("12", "str | None", "12"),
        ("True", "bool", True),
        ("None", "datetime | None", None),
        ("2024-03-01 10:00", "datetime | None", datetime(2024, 3, 1, 10)),
        (
            "2024-03-01,2024-03-02",
            "Sequence[date]",
            [date(2024, 3, 1), date(2024, 3, 2)],
        ),
    ],
)
def test_parses_options_by_type_annotation(text, annotation, value):
    assert cli.parse_option(text, annotation) == value
