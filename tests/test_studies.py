"""Test that the study jobs scale to a large number of studies."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.samples import rows_to_dicts, small_cohort
from wardlens import jobs
from wardlens.plans import get_reference_sql

N_STUDIES = 1_001


@pytest.fixture(scope="module")
def many_studies(write_tables):
    dx_terms = ["kidney", "sep%", None, "nothing"]
    vital_terms = [None, "heart", "none"]
    studies = [
        (n, "", dx_terms[n % 4], vital_terms[n % 3], n % 40 or None)
        for n in range(N_STUDIES)
    ]
    return write_tables(
        **small_cohort(),
        studies=rows_to_dicts("studies", studies),
        study_subjects=rows_to_dicts(
            "study_subjects", [(n, n % 5) for n in range(0, N_STUDIES, 7)]
        ),
    )


@pytest.mark.parametrize(
    "job", ["study_demographics", "study_diagnosis_search", "study_feasibility"]
)
def test_jobs_match_reference_sql_with_many_studies(
    spark, many_studies, monkeypatch, job
):
    monkeypatch.setattr("wardlens.plans.studies.requests.MAX_DICTIONARY_BYTES", 0)
    monkeypatch.setattr("wardlens.operators.joins.MAX_DICTIONARY_ROWS", 100)
    expected = run_sql(many_studies, get_reference_sql(job))
    assert_same_rows(getattr(jobs, job)(spark, many_studies), expected)


def test_cohort_overlap_covers_all_study_pairs(spark, many_studies):
    pairs = jobs.approx_cohort_overlap(spark, many_studies).toArrow().to_pandas()
    assert len(pairs.drop_duplicates(["study_a", "study_b"])) == len(pairs) == 500_500
    kidney_and_sepsis = pairs.query("study_a == 996 and study_b == 997")
    assert kidney_and_sepsis.values.tolist() == [[996, 997, 2, 4, 4, 2]]
