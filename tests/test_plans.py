"""Test the physical plans used when only the lookup tables are small enough to broadcast."""

import re

import pytest

from tests.comparison import assert_same_rows, run_sql
from wardlens import jobs, open_tables
from wardlens.operators.frames import materialize
from wardlens.plans import get_reference_sql
from wardlens.plans.records import get_vital_readings


@pytest.fixture
def plan_of(spark, realistic, no_broadcast, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(job, **options):
        job(spark, realistic, **options).explain()
        return capsys.readouterr().out

    return explain


def find_table_scans(table, plan):
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


def test_unsorted_vital_signs_avoid_shuffle(plan_of):
    plan = plan_of(jobs.vital_signs, ordered=False)
    (scan,) = find_table_scans("chartevents", plan)
    assert "partitioning" not in plan
    assert "In(itemid" in scan and "valuetext" not in scan


def test_single_patient_extract_pushes_filter_to_diagnoses_scan(
    spark, realistic, plan_of
):
    subject_id = jobs.sepsis_admissions(spark, realistic).first().subject_id
    (scan,) = find_table_scans(
        "diagnoses_icd", plan_of(jobs.sepsis_multi_diagnosis, subject_id=subject_id)
    )
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(hadm_id", scan)


@pytest.mark.parametrize(
    "job",
    [
        jobs.abnormal_vital_episodes,
        jobs.ventilation_episodes,
        jobs.vitals_rolling_baseline,
        jobs.vitals_time_weighted,
    ],
)
def test_readings_are_scanned_once_and_sorted_within_time_slices(plan_of, job):
    plan = plan_of(job)
    *_, first_window = (line for line in plan.splitlines() if "- Window [" in line)
    assert len(find_table_scans("chartevents", plan)) == 1
    assert re.search(r"\b(block|slice_no)#", first_window)


@pytest.mark.parametrize(
    "job", [jobs.first_day_vitals, jobs.icu_mortality, jobs.icu_stay_diagnoses]
)
def test_joins_between_large_tables_are_salted(plan_of, job):
    joins = [line for line in plan_of(job).splitlines() if "SortMergeJoin" in line]
    assert joins and all("_lane" in join for join in joins)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.icu_mortality, "icustays"),
        (jobs.icu_stays_by_diagnosis, "icustays"),
        (jobs.sepsis_multi_diagnosis, "icustays"),
        (jobs.ventilation_episodes, "chartevents"),
        (jobs.vital_signs, "chartevents"),
    ],
)
def test_caller_filter_is_pushed_down_through_sort(plan_of, job, table):
    (scan,) = find_table_scans(
        table, plan_of(lambda *args: job(*args).filter("subject_id = 5"))
    )
    assert "EqualTo(subject_id,5)" in scan


def test_vital_signs_do_not_require_checkpoint_dir(plan_of, monkeypatch):
    monkeypatch.delattr("wardlens.operators.frames.shared_location")
    assert "BroadcastHashJoin" in plan_of(jobs.vital_signs)


def test_hot_stay_keys_are_computed_once_per_source(
    spark, realistic, plan_of, monkeypatch
):
    tables = open_tables(spark, realistic)
    for job in (jobs.first_day_vitals, jobs.vitals_hourly_grid):
        assert (
            len(find_table_scans("chartevents", plan_of(lambda *_: job(spark, tables))))
            == 1
        )
        monkeypatch.setattr("wardlens.sources.tables.heavy_keys", None)


def test_vitals_before_ventilation_scales_partitions_with_row_count(
    spark, realistic, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(
        "wardlens.plans.vitals.on_ventilation.materialize", spy_materialize
    )
    monkeypatch.setattr("wardlens.operators.frames.ROWS_PER_TASK", 3_000)
    expected = run_sql(realistic, get_reference_sql("vitals_before_ventilation"))
    assert_same_rows(jobs.vitals_before_ventilation(spark, realistic), expected)
    reading_count = get_vital_readings(open_tables(spark, realistic)).count()
    assert reading_count / materialized_dfs[-1].rdd.getNumPartitions() <= 3_000
