"""Test persisted job outputs, including after failures and reruns."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_tuples, run_sql, values
from tests.samples import FAHRENHEIT, HEART_RATE, ITEMS, at, chart_row, rows_to_dicts
from wardlens import (
    SourceError,
    from_frames,
    jobs,
    open_tables,
    read_table,
    register_view,
)
from wardlens.plans import get_reference_sql
from wardlens.sinks.folders import Folder, shared_location
from wardlens.sinks.stored_table import StoredTable, publish
from wardlens.sources import CLINICAL_TABLES


def inject_failure(df):
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.filter(F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull())


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_upsert_replaces_all_rows_per_key_across_compactions(spark, tmp_path):
    table = StoredTable(Folder(spark, tmp_path), ["key"], max_parts=3)
    upserts = [
        range(20_000),
        range(2),
        range(1, 3),
        range(5, 7),
        range(2, 20_005),
        range(1),
    ]
    expected, part_counts = {}, []
    for step, keys in enumerate(upserts):
        rows_per_key = 1 + step % 2
        df = spark.range(keys.start, keys.stop, numPartitions=1).toDF("key")
        table.add(df.withColumn("step", F.explode(F.lit([step] * rows_per_key))))
        expected.update({key: [(key, step)] * rows_per_key for key in keys})
        stored_rows = sorted(to_tuples(read_table(spark, tmp_path)))
        assert stored_rows == [row for key in expected for row in expected[key]]
        part_counts.append(len(table.current_folders()))
    # Small upserts are compacted together; only a large one triggers a rewrite of the base part.
    assert part_counts == [1, 2, 3, 2, 3, 1]


def test_batch_append_is_idempotent(spark, tmp_path):
    for batch_id in (0, 0, 1, 1, 2):
        StoredTable(Folder(spark, tmp_path), max_parts=2).add_batch(
            spark.range(1), batch_id
        )
    assert read_table(spark, tmp_path).count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(Folder(spark, tmp_path), ["id"])
    table.add(spark.range(3), progress="first")
    with pytest.raises(Exception, match="made to fail"):
        table.add(inject_failure(spark.range(9)), progress="second")
    reopened = StoredTable(Folder(spark, tmp_path), ["id"])
    assert (reopened.read().count(), reopened.progress()) == (3, "first")


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert StoredTable(Folder(spark, tmp_path), schema="id long").read().collect() == []
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_location(SimpleNamespace(sparkContext=context, conf={}))


def test_output_defaults_to_shared_location(spark, cohort):
    shared_uri = Folder(spark, shared_location(spark)).uri
    for file in jobs.icu_stay_detail(spark, cohort).inputFiles():
        assert Folder(spark, file).uri.startswith(shared_uri)


def test_rerun_replaces_table_without_deleting_files(spark, awkward, cohort, tmp_path):
    first_run_df = jobs.icu_stay_detail(spark, awkward, tmp_path)
    jobs.icu_stay_detail(spark, cohort, tmp_path)
    assert (first_run_df.count(), read_table(spark, tmp_path).count()) == (110, 6)


def test_different_dataframes_are_distinct_sources(spark, cohort, tmp_path):
    tables = open_tables(spark, cohort)
    dfs = {table: tables[table] for table in CLINICAL_TABLES}
    source = from_frames(**dfs)
    overrides = {"patients": tables["patients"].limit(1)}
    jobs.extract_all(spark, source, tmp_path)
    for other_source in (from_frames(**dfs | overrides), source.replacing(**overrides)):
        with pytest.raises(ValueError, match="another source"):
            jobs.extract_all(spark, other_source, tmp_path)
    assert from_frames("January", **dfs).origin == from_frames("January", **dfs).origin


def test_view_and_parquet_folder_expose_only_current_rows(spark, tmp_path):
    table = StoredTable(Folder(spark, tmp_path), ["id"])
    for size in (3, 5):
        table.add(spark.range(size))
        folder = register_view(spark, tmp_path, "default.current_rows")
        assert (
            spark.table("current_rows").count()
            == spark.read.parquet(folder).count()
            == size
        )


def test_extraction_validates_all_schemas_before_writing(spark, cohort, tmp_path):
    tables = open_tables(spark, cohort)
    with pytest.raises(SourceError, match="valueuom"):
        jobs.extract_all(
            spark,
            tables.replacing(chartevents=tables["chartevents"].drop("valueuom")),
            tmp_path,
        )
    assert not any(tmp_path.iterdir())


def test_every_row_is_cleaned_or_quarantined(spark, write_tables, tmp_path):
    events = [
        chart_row(HEART_RATE, None, None, stay_id=999),
        chart_row(HEART_RATE, None, None),
        chart_row(HEART_RATE, at(1), float("nan")),
        chart_row(HEART_RATE, at(1), 1000.0, valueuom="kg"),
        chart_row(HEART_RATE, at(1), 99.0, valueuom="kg"),
        chart_row(HEART_RATE, at(1), 90.0, valueuom=" BPM "),
        chart_row(HEART_RATE, at(1), 70.0, storetime=at(5)),
        chart_row(FAHRENHEIT, at(1), 212.0),
    ]
    stay = {"stay_id": 100, "subject_id": 1, "hadm_id": 10}
    source = write_tables(
        chartevents=events, icustays=[stay], d_items=rows_to_dicts("d_items", ITEMS)
    )

    cleaned_df = jobs.vital_signs_cleaned(spark, source, tmp_path).select(
        "clean_value", "unit", "versions"
    )
    assert sorted(to_tuples(cleaned_df)) == [(70, "bpm", 2), (100, "°C", 1)]
    reasons = sorted(values(read_table(spark, tmp_path / "quarantine"), "reason"))
    assert reasons == [
        "implausible",
        "no_time",
        "no_value",
        "unknown_stay",
        "wrong_unit",
    ]


def test_audit_failure_rows_match_reported_counts(spark, awkward, tmp_path):
    report_df = jobs.source_integrity_audit(spark, awkward, tmp_path)
    failure_counts = Counter()
    for table in ("admissions", "icustays", "diagnoses_icd", "chartevents"):
        for check_name, failed in to_tuples(
            read_table(spark, tmp_path / table).select("check_name", "failed")
        ):
            failure_counts[check_name] += failed
    assert dict(failure_counts) == dict(to_tuples(report_df.drop("checked")))

    reversed_admissions_df = read_table(spark, tmp_path / "admissions").filter(
        "check_name = 'admission_reversed'"
    )
    expected = run_sql(awkward, "FROM admissions WHERE dischtime < admittime")
    assert_same_rows(reversed_admissions_df.drop("check_name", "failed"), expected)


def test_audit_avoids_grouping_or_sorting_all_chartevents(
    spark, awkward, no_broadcast, monkeypatch, capsys
):
    def explain_and_publish(df, folder):
        if "charttime" in df.columns:
            df.explain()
        return publish(df, folder)

    monkeypatch.setattr("wardlens.plans.quality.integrity.publish", explain_and_publish)
    expected = run_sql(awkward, get_reference_sql("source_integrity_audit"))
    assert_same_rows(jobs.source_integrity_audit(spark, awkward), expected)
    plan = capsys.readouterr().out
    assert "hashpartitioning(_digest" in plan and "SortMergeJoin" not in plan
