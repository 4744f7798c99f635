"""Test that setting a job option matches changing the same constant in its reference SQL."""

from datetime import timedelta

import pytest

from tests.comparison import assert_same_rows, run_sql
from wardlens import jobs
from wardlens.plans import get_reference_sql

TWO_HOURS = timedelta(hours=2)

CASES = {
    "abnormal_vital_episodes": ({"min_readings": 1}, {">= 2": ">= 1"}),
    "cohort_attrition": ({"term": "heart"}, {"kidney": "heart"}),
    "comorbidity_clusters": ({"min_share": 0.25}, {"10 * count": "4 * count"}),
    "diagnosis_sequences": ({"min_patients": 1}, {">= 3": ">= 1"}),
    "frequent_diagnosis_sets": (
        {"min_support": 0.1, "max_size": 2},
        {"199) // 200": "9) // 10", "< 5": "< 2"},
    ),
    "icu_mortality_status": ({"limit_days": 0}, {"30": "0"}),
    "prior_diagnosis_history": ({"lookback": timedelta(days=1)}, {"365 DAY": "1 DAY"}),
    "sepsis_survival_curve": ({"follow_up_days": 28}, {"366": "29"}),
    "top_diagnoses_by_careunit": ({"places": 2}, {"<= 10": "<= 2"}),
    "ventilation_gap_sensitivity": (
        {"gap_hours": [5, 2]},
        {"6, 8, 14, 24, 48": "2, 5"},
    ),
    "ventilation_gaps": ({"gap": TWO_HOURS}, {"14 HOUR": "2 HOUR"}),
    "ventilation_method_comparison": ({"gap": TWO_HOURS}, {"14 HOUR": "2 HOUR"}),
    "ventilation_restarts": ({"within_hours": 15}, {"<= 48": "<= 15"}),
    "ventilator_free_days": ({"horizon_days": 90}, {"28": "90"}),
    "vitals_before_ventilation": ({"gap": TWO_HOURS}, {"14 HOUR": "2 HOUR"}),
    "vitals_rolling_baseline": ({"lookback": TWO_HOURS}, {"6 HOUR": "2 HOUR"}),
    "vitals_time_weighted": ({"max_hold": timedelta(hours=30)}, {", 4)": ", 30)"}),
}


@pytest.mark.parametrize("job", CASES)
def test_job_options_match_modified_reference_sql(spark, awkward, job):
    options, replacements = CASES[job]
    query = get_reference_sql(job)
    for default, override in replacements.items():
        query = query.replace(default, override)

    result = getattr(jobs, job)(spark, awkward, **options).toArrow()
    assert_same_rows(result, run_sql(awkward, query))
    with pytest.raises(AssertionError):
        assert_same_rows(result, run_sql(awkward, get_reference_sql(job)))


@pytest.mark.parametrize(
    "job", ["abnormal_vital_episodes", "charting_coverage", "vitals_time_weighted"]
)
def test_slice_width_does_not_affect_results(spark, awkward, job):
    result = getattr(jobs, job)(spark, awkward, slice_width=timedelta(minutes=5))
    assert_same_rows(result, run_sql(awkward, get_reference_sql(job)))
