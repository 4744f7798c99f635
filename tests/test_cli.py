"""Tests for CLI job dispatch and option handling."""

import json

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.samples import as_arrow, small_cohort
from wardlens import jobs
from wardlens.cli import main
from wardlens.sinks.folders import Folder
from wardlens.streaming.deliveries import ChartValueTable
from wardlens.streaming.vitals import VitalSignsStream


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        as_arrow("chartevents", small_cohort()["chartevents"]),
        tmp_path / "inbox/0.parquet",
    )
    return str(tmp_path / "inbox")


@pytest.mark.parametrize(
    ("job", "arguments", "options"),
    [
        ("icu_mortality", ["--limit-days", "0"], {"limit_days": 0}),
        (
            "icu_stays_by_diagnosis",
            ["--diagnosis-term", "null"],
            {"diagnosis_term": "null"},
        ),
    ],
)
def test_passes_options_to_job(spark, cohort, tmp_path, job, arguments, options):
    config_path = tmp_path / "source.json"
    output_path = str(tmp_path / "saved")
    config_path.write_text(json.dumps({"kind": "files", "location": cohort}))
    main([job, f"@{config_path}", "--save", output_path, *arguments])
    assert_same_rows(
        spark.read.parquet(output_path), getattr(jobs, job)(spark, cohort, **options)
    )


def test_stream_processes_available_data_and_stops(spark, cohort, inbox, tmp_path):
    main(
        [
            "stream_vital_signs",
            cohort,
            "--inbox",
            inbox,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = VitalSignsStream(spark, cohort, tmp_path / "out").read()
    assert_same_rows(output_df, jobs.vital_signs(spark, cohort))


def test_merges_batches(spark, inbox, tmp_path):
    main(["chartevents_merge", inbox, inbox, "--output", str(tmp_path / "out")])
    table = ChartValueTable(Folder(spark, tmp_path / "out"))
    assert (table.read().count(), table.read_quarantine().count()) == (5, 1)


def test_merges_batches_with_same_directory_name(spark, tmp_path, capsys):
    rows = small_cohort()["chartevents"]
    output_args = ["--output", str(tmp_path / "out")]
    january_dir, february_dir = (
        tmp_path / month / "chartevents" for month in ("jan", "feb")
    )
    for batch_dir, batch_rows in [(january_dir, rows[:3]), (february_dir, rows[3:])]:
        batch_dir.mkdir(parents=True)
        pq.write_table(as_arrow("chartevents", batch_rows), batch_dir / "0.parquet")
    main(["chartevents_merge", str(january_dir), str(february_dir), *output_args])
    assert ChartValueTable(Folder(spark, tmp_path / "out")).read().count() == 5

    pq.write_table(as_arrow("chartevents", rows), january_dir / "1.parquet")
    with pytest.raises(SystemExit, match="2"):
        main(["chartevents_merge", str(january_dir), *output_args])
    assert "with other rows" in capsys.readouterr().err


def test_unknown_source_kind_exits_with_error_message(spark, tmp_path, capsys):
    (tmp_path / "source.json").write_text('{"kind": "ledger"}')
    with pytest.raises(SystemExit, match="2"):
        main(["extract_all", f"@{tmp_path / 'source.json'}"])
    assert "unknown kind of source 'ledger'" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())
