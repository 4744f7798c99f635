"""Tests for the core extracts, using a cohort small enough to verify by hand."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_tuples, values
from tests.samples import ITEMS, VENTILATOR, at, chart_row, rows_to_dicts
from wardlens import jobs
from wardlens.functions.terms import contains_term

SECOND_IN_HOURS = 1 / 3600

# Each case is (a stay's ventilator event times in hours, expected episodes, expected sessions).
VENTILATION_CASES = {
    "two runs": (
        [0, 2, 4, 30, 32, 34],
        [(0, 2, 2), (4, 32, 28)],
        [(0, 4, 4), (30, 34, 4)],
    ),
    "exact gap": ([0, 14, 28], [(0, 14, 14)], [(0, 28, 28)]),
    "a microsecond more": ([0, 1, 15 + SECOND_IN_HOURS / 1e6], [], [(0, 1, 1)]),
    "two events": ([0, 5], [], [(0, 5, 5)]),
    "isolated events": ([0, 20, 40], [], []),
    "lone event before a run": ([0, 20, 22], [(0, 20, 20)], [(20, 22, 2)]),
    "tie at the end": ([0, 2, 4, 4], [(0, 2, 2)], [(0, 4, 4)]),
    "null time": ([0, 2, 4, None], [(0, 2, 2)], [(0, 4, 4)]),
    "too short to report": ([0, 17 * SECOND_IN_HOURS, 1], [], [(0, 1, 1)]),
    "shortest reported": (
        [0, 18 * SECOND_IN_HOURS, 1],
        [(0, 18 * SECOND_IN_HOURS, 0.01)],
        [(0, 1, 1)],
    ),
    "exact half": (
        [0, 522 * SECOND_IN_HOURS, 1],
        [(0, 522 * SECOND_IN_HOURS, 0.15)],
        [(0, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def ventilated(write_tables):
    """Write one patient per ventilation case, using the case index as the subject_id."""
    events = [
        chart_row(VENTILATOR, None if hour is None else at(hour), subject_id=subject_id)
        for subject_id, (hours, _, _) in enumerate(VENTILATION_CASES.values())
        for hour in hours
    ]
    return write_tables(
        chartevents=events[::-1], d_items=rows_to_dicts("d_items", ITEMS)
    )


@pytest.mark.parametrize(
    ("term", "stays"),
    [
        (None, [100] * 3 + [110, 110, 111, 111, 200, 200, 300, 300, 400]),
        ("SEPSIS", [100, 400]),
        ("k_dney", [100, 100, 300]),
        ("Crohn's", [200]),
        ("x' OR 'a'='a", []),
    ],
)
def test_stays_by_diagnosis(spark, cohort, term, stays):
    assert (
        values(jobs.icu_stays_by_diagnosis(spark, cohort, term), "icustay_id") == stays
    )


def test_stays_by_diagnosis_uses_anchor_age_and_keeps_stays_without_patient(
    spark, cohort
):
    ages_df = jobs.icu_stays_by_diagnosis(spark, cohort).select(
        "icustay_id", "age_at_admission"
    )
    ages = dict(to_tuples(ages_df))
    assert (ages[200], ages[400]) == (91, None)


def test_search_terms(spark):
    cases = [
        ("Acute heart failure", "acute%FAILURE", True),
        ("Ödem", "öDEM", True),
        ("50% burn", "50\\%", True),
        ("500 burns", "50\\%", False),
        ("lung", "lu\\ng", True),
        ("a\\b", "a\\\\b", True),
        ("liver", "l.ver", False),
        ("two\nlines", "two_lines", True),
        ("loss of 50%", "50\\", True),
        ("50% lost", "50\\", False),
        (None, "", None),
    ]
    predicates = [
        contains_term(F.lit(text).cast("string"), term) for text, term, _ in cases
    ]
    assert list(spark.range(1).select(predicates).first()) == [
        expected for _, _, expected in cases
    ]


def test_sepsis_multi_diagnosis_requires_two_distinct_known_codes(spark, cohort):
    stays_df = jobs.sepsis_multi_diagnosis(spark, cohort)
    assert to_tuples(
        stays_df.select("stay_id", "num_diagnoses", "icd_codes", "icd_versions")
    ) == [
        (100, 2, ["A41", "N17"], [10]),
        (110, 2, ["038", "785"], [9]),
        (111, 2, ["038", "785"], [9]),
    ]


def test_required_diagnosis_filters_codes_and_comorbidity_keeps_all(spark, cohort):
    columns = ["stay_id", "num_diagnoses", "icd_codes"]
    required_df = jobs.sepsis_required_diagnosis(spark, cohort, "kidney").select(
        columns
    )
    comorbidity_df = jobs.sepsis_with_comorbidity(spark, cohort, "kidney").select(
        columns
    )
    assert to_tuples(required_df) == [(100, 1, ["N17"])]
    assert to_tuples(comorbidity_df) == [(100, 2, ["A41", "N17"])]


def test_vital_signs_returns_raw_values_with_null_timestamps_last(spark, cohort):
    assert values(jobs.vital_signs(spark, cohort), "valuenum") == [80, None, 37.2, 90]
    assert values(jobs.vital_signs(spark, cohort, vital_type="heart"), "valuenum") == [
        80,
        None,
        90,
    ]


@pytest.mark.parametrize(
    ("limit", "days_by_stay", "status"),
    [
        (
            None,
            [(110, 0), (111, 0), (100, 30), (300, 731), (200, None)],
            "ICU Patient Death",
        ),
        (30, [(110, 0), (111, 0), (100, 30)], "ICU Mortality within 30 days"),
        (0, [(110, 0), (111, 0)], "ICU Mortality within 0 days"),
    ],
)
def test_mortality_counts_whole_days(spark, cohort, limit, days_by_stay, status):
    deaths_df = jobs.icu_mortality(spark, cohort, limit_days=limit)
    assert to_tuples(deaths_df.select("stay_id", "mortality_days")) == days_by_stay
    assert set(values(deaths_df, "mortality_status")) == {status}


@pytest.mark.parametrize(
    ("job", "position"),
    [(jobs.ventilation_episodes, 1), (jobs.ventilation_sessions, 2)],
)
def test_ventilation_periods(spark, ventilated, job, position):
    expected = [
        (subject_id, at(start), at(end), hours)
        for subject_id, case in enumerate(VENTILATION_CASES.values())
        for start, end, hours in case[position]
    ]
    assert to_tuples(job(spark, ventilated).drop("hadm_id", "stay_id")) == expected


def test_larger_gap_threshold_merges_sessions(spark, ventilated):
    sessions_df = jobs.ventilation_sessions(
        spark, ventilated, subject_id=0, gap=timedelta(hours=26)
    )
    assert values(sessions_df, "ventilation_hours") == [34]


def test_boundary_event_is_assigned_to_next_group(spark, ventilated):
    events_df = jobs.ventilation_gaps(spark, ventilated, subject_id=0).orderBy(
        "charttime"
    )
    assert values(events_df, "boundary") == [0, 0, 1, 0, 0, 1]
    assert values(events_df, "grp") == [0, 0, 1, 1, 1, 2]


@pytest.mark.parametrize(
    "job",
    [
        jobs.sepsis_multi_diagnosis,
        jobs.vital_signs,
        jobs.ventilation_episodes,
        jobs.icu_mortality,
    ],
)
def test_subject_id_zero_matches_filtered_full_extract(spark, awkward, job):
    patient_rows = job(spark, awkward, subject_id=0).toArrow()
    full_df = job(spark, awkward)
    assert 0 < len(patient_rows) < full_df.count()
    assert_same_rows(patient_rows, full_df.filter("subject_id = 0"))


def test_single_patient_extract_returns_only_requested_patient(spark, cohort):
    records_df = jobs.single_patient_extract(spark, cohort, subject_id=3)
    assert to_tuples(records_df.select("extract_name", "stay_id", "amount")) == [
        ("icu_mortality", 300, 731)
    ]


def test_run_sql_binds_parameters_as_literals(spark, cohort):
    template = "SELECT icd_code FROM d_icd_diagnoses WHERE long_title = {}"
    named_df = jobs.run_sql(
        spark, cohort, template.format(":title"), {"title": "Crohn's disease"}
    )
    positional_df = jobs.run_sql(spark, cohort, template.format("?"), ["x' OR 'a'='a"])
    assert (to_tuples(named_df), to_tuples(positional_df)) == ([("785",)], [])
    assert to_tuples(jobs.run_sql(spark, cohort, "SELECT count(*) FROM icustays")) == [
        (6,)
    ]
