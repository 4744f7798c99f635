"""Hand-computed expected results for two synthetic patients, independent of any SQL query.

Patient 1 has sepsis on admission 10, is discharged, is readmitted ten days later and dies.
Patient 2 has only a kidney diagnosis and overlaps with patient 1 in both care units.
"""

from datetime import date, timedelta

import pytest

from tests.comparison import to_tuples
from tests.samples import (
    BREATHING_RATE,
    HEART_RATE,
    ITEMS,
    SYSTOLIC,
    VENTILATOR,
    at,
    chart_row,
    rows_to_dicts,
)
from wardlens import jobs, read_table

OXYGEN = 12

TABLES = {
    "patients": [(1, "F", 70, 2150, date(2150, 3, 20)), (2, "M", 72, 2148, None)],
    "admissions": [
        (10, 1, at(-1), at(24), " white", 0),
        (11, 1, at(264), at(300), "ASIAN", 1),
        (20, 2, at(0), at(48), "unknown", 0),
    ],
    "icustays": [
        (100, 1, 10, "North", "North", at(0), at(8), 1.0),
        (110, 1, 11, "South", "South", at(265), at(266), 2.0),
        (200, 2, 20, "North", "South", at(1), at(5), 4.0),
    ],
    "transfers": [
        (1, 100, at(2), "West"),
        (2, 100, at(2), "South"),
        (3, 100, at(3), "South"),
        (4, 100, at(6), "North"),
        (5, 200, at(4), "South"),
        (6, 200, at(5), "West"),
    ],
    "d_icd_diagnoses": [
        ("A41", 10, "Sepsis"),
        ("N17", 10, "Acute kidney failure"),
        ("584", 9, "Kidney failure, acute, unspecified"),
        ("999", 9, "Never used"),
    ],
    "diagnoses_icd": [
        (10, 1, "A41", 10),
        (10, 2, "N17", 10),
        (20, 1, "584", 9),
        (20, 2, "?", 9),
    ],
    "d_items": ITEMS,
    "studies": [(1, "all", "kidney", "heart", 5), (2, "listed", "SEP_IS", None, None)],
    "study_subjects": [(2, 1), (2, 1), (2, 7)],
}

CHART_EVENTS = [
    *(chart_row(VENTILATOR, at(hour)) for hour in (0.25, 3)),
    *(
        chart_row(item, at(0), value)
        for item, value in [(SYSTOLIC, 95.0), (OXYGEN, 94.0)]
    ),
    chart_row(BREATHING_RATE, at(0), 22.0),
    chart_row(HEART_RATE, at(0), 90.0),
    chart_row(HEART_RATE, at(0.5), 100.0),
    # Data entry error: ten times the true value.
    chart_row(HEART_RATE, at(3), 800.0),
]

# Maps each job to a filter on its output and the rows expected after filtering.
EXPECTED = {
    "careunit_outcomes": (
        "true",
        [("North", 2, 0, 0.5, 0, 2.5), ("South", 1, 1, 0.5, 2, 2)],
    ),
    "careunit_transfer_flows": (
        "true",
        [("North", "South", 2, 2, 0, 2.5, 1), ("South", "North", 1, 1, 0, 4, 0)],
    ),
    "cohort_baseline_table": (
        "measure = 'los'",
        [
            (False, "los", 2, 0, 3, 2**0.5, 2.5, 3, 3.5),
            (True, "los", 1, 0, 1, None, 1, 1, 1),
        ],
    ),
    "diagnosis_code_harmonisation": (
        "icd_code != 'A41'",
        [
            (10, "N17", 10, "kept", "N17", None),
            (20, "584", 9, "mapped", "N17", 0.75),
            (20, "?", 9, "unlisted", None, None),
        ],
    ),
    # 2 + 1 + 2 + 1 points in the first hour and the next four; the entry error is ignored.
    "early_warning_scores": ("true", [(100, 5, 6, 6, 5, at(0))]),
    "hospital_readmissions": (
        "true",
        [
            (10, 1, at(24), 11, 10, True, True),
            (20, 2, at(48), None, None, False, False),
        ],
    ),
    "icu_stay_strain": ("true", [(100, 0, 1, 0.25), (110, 0, 0, 0), (200, 1, 1, 0.5)]),
    "mortality_by_demographics": (
        "by_age AND NOT by_race",
        [
            (False, False, True, None, None, 70, 3, 1, 2, 2, 2, 2 / 3),
            (True, False, True, "F", None, 70, 2, 1, 2, 2, 2, 1),
            (True, False, True, "M", None, 70, 1, 0, 0, 0, 0, 0),
        ],
    ),
    "patient_race_resolved": ("true", [(1, "ASIAN", 2, 1, 2), (2, None, 1, 0, 0)]),
    "patient_timeline": (
        "subject_id = 1 AND event_seq IN (1, 3, 4, 5, 11)",
        [
            (1, 1, at(-1), "admit", 10, None),
            (1, 3, at(0.25), "vent_first", 10, 100),
            (1, 4, at(3), "vent_last", 10, 100),
            (1, 5, at(8), "icu_out", 10, 100),
            (1, 11, at(days=14, seconds=-1), "death", None, None),
        ],
    ),
    "sepsis_comorbidity_odds": (
        "icd_code = 'N17'",
        [("N17", 10, "Acute kidney failure", 1, 0, 0, 2, 1.5 * 2.5 / (0.5 * 0.5))],
    ),
    "sepsis_study_dataset": (
        "true",
        [(100, 1, 10, "F", " white", 70, 2, 330, 2.75, 13)],
    ),
    "study_demographics": (
        "hadm_id != 11",
        [
            (1, 1, 10, at(-1), 70, " white", "F"),
            (1, 2, 20, at(0), 74, "unknown", "M"),
            (2, 1, 10, at(-1), 70, " white", "F"),
        ],
    ),
    "study_diagnosis_search": (
        "true",
        [
            (1, 1, 10, 100, "N17", 10, "Acute kidney failure"),
            (1, 2, 20, 200, "584", 9, "Kidney failure, acute, unspecified"),
            (2, 1, 10, 100, "A41", 10, "Sepsis"),
        ],
    ),
    "study_feasibility": ("true", [(1, 2, 2, 0, 3), (2, 1, 1, 1, 6)]),
    "vitals_during_ventilation": (
        "true",
        [(100, at(0.25), at(3), HEART_RATE, 2, 100, 450, 800)],
    ),
    "vitals_hourly_grid": (
        "stay_id = 110 OR stay_id = 100 AND hour_no IN (2, 7, 8)",
        [
            (100, 2, at(2), 95, None, 22, 94),
            (100, 7, at(7), 800, None, 22, 94),
            (110, 0, at(265), None, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def ward(write_tables):
    tables = {table: rows_to_dicts(table, rows) for table, rows in TABLES.items()}
    return write_tables(chartevents=CHART_EVENTS, **tables)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, ward, job):
    condition, expected = EXPECTED[job]

    def rounded(rows):
        return sorted(
            [round(v, 9) if isinstance(v, float) else v for v in row] for row in rows
        )

    assert rounded(
        to_tuples(getattr(jobs, job)(spark, ward).filter(condition))
    ) == rounded(expected)


def test_longer_max_hold_increases_scored_hours(spark, ward):
    scores = jobs.early_warning_scores(spark, ward, max_hold=timedelta(hours=6))
    assert to_tuples(scores.select("scored_hours", "peak")) == [(7, 6)]


def test_crosswalk_includes_unused_codes(spark, ward, tmp_path):
    jobs.diagnosis_code_harmonisation(spark, ward, tmp_path)
    crosswalk = read_table(spark, tmp_path / "crosswalk").select(
        "code_9", "code_10", "similarity"
    )
    assert sorted(to_tuples(crosswalk)) == [("584", "N17", 0.75), ("999", None, None)]


def test_item_reach_returns_zero_total_for_empty_chartevents(spark, write_tables):
    assert to_tuples(jobs.approx_item_reach(spark, write_tables())) == [
        ("all", None, None, 0, 0, 0)
    ]
