"""Test that incrementally maintained tables match a full batch computation."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import count, pairwise
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, to_tuples
from tests.samples import (
    HEART_RATE,
    ITEMS,
    SYSTOLIC,
    VENTILATOR,
    as_arrow,
    at,
    chart_row,
    read_rows,
)
from wardlens.operators.joins import matching
from wardlens.plans import get_reference_sql
from wardlens.sinks.folders import Folder
from wardlens.sinks.stored_table import StoredTable
from wardlens.sources import SCHEMAS
from wardlens.streaming.base import ReadingLog, read_parquet_stream
from wardlens.streaming.deliveries import ChartValueTable
from wardlens.streaming.ventilation import VentilationSessionTable
from wardlens.streaming.vitals import (
    HourlyVitalsStream,
    LatestVitalsStream,
    ShockIndexStream,
)


class StreamHarness:
    """Write batches to an input directory and process them, restarting the job each time."""

    def __init__(self, spark, job_cls, source, folder):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.table = job_cls.follows
        self.arrivals = read_parquet_stream(
            spark, self.table, self.inbox, files_per_batch=1
        )
        self.open_job = lambda: job_cls(spark, source, folder / "output")

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self.inbox.iterdir()))
            pq.write_table(
                as_arrow(self.table, rows), self.inbox / f"{file_index}.parquet"
            )
        return self.open_job().catch_up(self.arrivals)


@pytest.fixture
def feed(spark, awkward, tmp_path):
    return lambda job_cls: StreamHarness(spark, job_cls, awkward, tmp_path)


@pytest.fixture
def chart_frame(spark):
    schema = SCHEMAS["chartevents"]
    return lambda *rows: spark.createDataFrame(
        as_arrow("chartevents", list(rows)), schema
    )


def inject_crash_after(monkeypatch, target, method_name, fail_on_call=1):
    """Patch a method to raise right after its nth call completes, simulating a job crash."""
    original = getattr(target, method_name)
    counter = count(1)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == fail_on_call:
            raise InterruptedError("stopped for the test")
        return result

    monkeypatch.setattr(target, method_name, call_then_crash)


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_hourly_vitals_recover_from_crash_after_any_write(
    feed, awkward, monkeypatch, writes
):
    stream = feed(HourlyVitalsStream)
    rows = read_rows(awkward, "chartevents")
    stream.deliver(rows[0::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_after(patch, StoredTable, "add", writes)
        stream.deliver(rows[1::2])
    result = stream.deliver()

    vital_ids = {
        itemid
        for itemid, _, category, *_ in ITEMS
        if "vital signs" in str(category).lower()
    }
    late_count, buckets = 0, defaultdict(set)
    for row in rows:
        time, storetime, value = row["charttime"], row["storetime"], row["valuenum"]
        if (
            row["itemid"] not in vital_ids
            or time is None
            or value is None
            or not math.isfinite(value)
        ):
            continue
        if storetime is None or storetime - time > timedelta(hours=24):
            late_count += 1
        else:
            hour = time.replace(minute=0, second=0, microsecond=0)
            buckets[row["stay_id"], row["itemid"], hour].add((time, value))
    hourly_values = {
        key: [value for _, value in readings] for key, readings in buckets.items()
    }
    assert {row[:3]: row[3:] for row in to_tuples(result)} == {
        key: pytest.approx((len(v), min(v), fmean(v), max(v)))
        for key, v in hourly_values.items()
    }
    assert stream.open_job().read_late().count() == late_count


def test_reading_log_range_partitions_large_batches_by_group(
    spark, chart_frame, tmp_path, monkeypatch
):
    def make_readings(hours, *values):
        rows = (
            chart_row(HEART_RATE, at(hour), value) for hour in hours for value in values
        )
        return chart_frame(*rows).select("charttime", "stay_id", "valuenum")

    monkeypatch.setattr("wardlens.operators.joins.MAX_DICTIONARY_ROWS", 0)
    log = ReadingLog(Folder(spark, tmp_path), ["charttime", "stay_id"])
    with log.groups_touched(make_readings(range(100), 1.0, 2.0, 2.0), 0) as first_df:
        assert first_df.count() == 200
    times = (
        pq.read_table(file)["charttime"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    )
    time_ranges = sorted(
        (min(file_times), max(file_times)) for file_times in times if file_times
    )
    assert all(end < start for (_, end), (start, _) in pairwise(time_ranges))

    with log.groups_touched(make_readings([0, 100], 2.0, 3.0), 1) as second_df:
        assert sorted(to_tuples(second_df.drop("stay_id"))) == [
            (at(0), 1, False),
            (at(0), 2, False),
            (at(0), 3, True),
            (at(100), 2, True),
            (at(100), 3, True),
        ]


def test_latest_vitals_update_only_on_newer_or_corrected_reading(feed, monkeypatch):
    stream = feed(LatestVitalsStream)

    def get_latest_after(*batches):
        return to_tuples(
            stream.deliver(*batches).select("charttime", "valuenum", "status")
        )

    assert get_latest_after() == []
    newer = chart_row(HEART_RATE, at(2), 130.0)
    older = chart_row(HEART_RATE, at(1), 80.0, storetime=at(9))
    nan_reading = chart_row(HEART_RATE, at(3), math.nan)
    assert get_latest_after([newer], [older, nan_reading]) == [(at(2), 130, "high")]
    corrected = chart_row(HEART_RATE, at(2), 40.0, storetime=at(4))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_after(patch, StoredTable, "add")
        stream.deliver([corrected])
    assert get_latest_after([newer]) == [(at(2), 40, "low")]


def test_shock_alert_is_emitted_once_regardless_of_arrival_delay(feed, monkeypatch):
    stream = feed(ShockIndexStream)
    heart_rate = chart_row(HEART_RATE, at(1), 120.0)
    systolic = chart_row(SYSTOLIC, at(1), 80.0)
    years_later = [
        chart_row(HEART_RATE, at(90_000), 70.0),
        chart_row(SYSTOLIC, at(90_000), 120.0),
    ]
    assert stream.deliver([heart_rate, heart_rate, *years_later]).count() == 0

    other_systolic = [
        chart_row(SYSTOLIC, at(1), value) for value in (0.0, 120.0, 140.0)
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_after(patch, StoredTable, "add")
        stream.deliver([systolic])
    alerts_df = stream.deliver([heart_rate, systolic, *other_systolic])
    assert sorted(to_tuples(alerts_df)) == [
        (100, at(1), 120, 80, 1.5),
        (100, at(1), 120, 120, 1),
    ]


def test_late_events_merge_and_create_sessions(spark, chart_frame, tmp_path):
    def make_events(*hours):
        return chart_frame(*(chart_row(VENTILATOR, at(hour)) for hour in hours))

    def collect_changes(df):
        return sorted(
            to_tuples(df.select("ventilation_start", "ventilation_hours", "status"))
        )

    table = VentilationSessionTable(Folder(spark, tmp_path))
    table.apply(make_events(0, 2, 24, 26, 100, 200, 201))
    assert collect_changes(table.refresh(make_events(12, 103))) == [
        (at(0), 2, "removed"),
        (at(0), 26, "added"),
        (at(24), 2, "removed"),
        (at(100), 3, "added"),
        (at(200), 1, "kept"),
    ]
    replay_result = collect_changes(table.refresh(make_events(12, 103)))
    assert replay_result == [
        (at(0), 26, "kept"),
        (at(100), 3, "kept"),
        (at(200), 1, "kept"),
    ]


BATCHES = {
    "a": [
        chart_row(HEART_RATE, at(1), 80.0),
        chart_row(HEART_RATE, at(2), math.inf),
        chart_row(HEART_RATE, at(3), 1.0, storetime=None),
        chart_row(HEART_RATE, None, 5.0),
    ],
    "b": [
        chart_row(HEART_RATE, at(1), None, storetime=at(9)),
        chart_row(HEART_RATE, at(4), valuetext="Z"),
    ],
    "c": [
        chart_row(HEART_RATE, at(2), math.nan),
        chart_row(HEART_RATE, at(3), 0.0, storetime=at(-50)),
        chart_row(HEART_RATE, at(4), valuetext="a"),
    ],
}
EXPECTED_LATEST_READINGS = as_arrow("chartevents", [BATCHES["b"][0], *BATCHES["c"]])


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_merge_keeps_latest_storetime_in_any_batch_order(
    spark, chart_frame, tmp_path, order
):
    table = ChartValueTable(Folder(spark, tmp_path))
    for index, name in enumerate(order):
        table.merge(f"{index}{name}", chart_frame(*BATCHES[name]))
    assert_same_rows(
        table.read().select(EXPECTED_LATEST_READINGS.column_names),
        EXPECTED_LATEST_READINGS,
    )


def test_interrupted_merge_commits_no_rows(spark, chart_frame, tmp_path, monkeypatch):
    def merge_batches(names):
        table = ChartValueTable(Folder(spark, tmp_path))
        for name in names:
            table.merge(name, chart_frame(*BATCHES[name]))
        return table

    snapshot = merge_batches("b").read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_crash_after(patch, StoredTable, "_write")
        merge_batches("ba")
    assert_same_rows(merge_batches("").read(), snapshot)
    assert merge_batches("").read_quarantine().count() == 0

    table = merge_batches("bac")
    assert_same_rows(
        table.read().select(EXPECTED_LATEST_READINGS.column_names),
        EXPECTED_LATEST_READINGS,
    )
    assert_same_rows(
        table.read_quarantine(), as_arrow("chartevents", BATCHES["a"][-1:])
    )


def test_merge_processes_only_stored_rows_with_batch_keys(
    spark, chart_frame, tmp_path, monkeypatch
):
    matched_dfs = []

    def spy_matching(*args):
        matched_dfs.append(matching(*args))
        return matched_dfs[-1]

    monkeypatch.setattr("wardlens.streaming.deliveries.matching", spy_matching)
    table = ChartValueTable(Folder(spark, tmp_path))
    for name, hours in {"first": range(50), "second": (0, 49, 50)}.items():
        table.merge(
            name, chart_frame(*(chart_row(HEART_RATE, at(hour)) for hour in hours))
        )
    assert (matched_dfs[0].count(), table.read().count()) == (2, 51)
