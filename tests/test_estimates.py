"""Tests for error bounds and invariants of jobs with approximate or non-unique results."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, load_shuffled_tables, to_tuples, run_sql
from tests.samples import HEART_RATE
from tests.statements import FIRST_STAYS_SQL
from wardlens import jobs, open_tables


@pytest.fixture(params=["awkward", "realistic"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    values_by_item = dict(
        to_tuples(
            run_sql(
                folder,
                """SELECT itemid, list(valuenum) FROM chartevents JOIN d_items USING (itemid)
                   WHERE category ILIKE '%vital signs%' AND isfinite(valuenum) GROUP BY itemid""",
            )
        )
    )
    estimates = to_tuples(jobs.approx_vital_quantiles(spark, folder))
    assert Counter(itemid for itemid, *_ in estimates) == dict.fromkeys(
        values_by_item, 7
    )
    for itemid, percentile, _, num_readings, estimate in estimates:
        all_values = np.array(values_by_item[itemid])
        quantile = percentile / 100
        assert num_readings == len(all_values) and estimate in all_values
        assert (all_values < estimate).sum() <= (quantile + 0.001) * num_readings + 1
        assert (all_values <= estimate).sum() >= (quantile - 0.001) * num_readings - 1


def test_item_reach_is_exact_below_sketch_capacity(spark, folder):
    expected = run_sql(
        folder,
        """SELECT ['item', 'category', '', 'all'][grouping(category, itemid) + 1] AS grain,
                  category, itemid, count(*) AS chart_rows,
                  count(DISTINCT subject_id) AS patients, count(DISTINCT stay_id) AS stays
           FROM chartevents JOIN d_items USING (itemid) GROUP BY ROLLUP (category, itemid)""",
    )
    assert_same_rows(jobs.approx_item_reach(spark, folder), expected)


def test_item_reach_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark, cohort
):
    tables = open_tables(spark, cohort)
    ids = F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    single_row_df = tables["chartevents"].filter(F.col("itemid") == HEART_RATE).limit(1)
    events_df = single_row_df.withColumn("subject_id", ids)

    def estimate_patients(df):
        reach_df = jobs.approx_item_reach(spark, tables.replacing(chartevents=df))
        return reach_df.filter("grain = 'all'").first()["patients"]

    assert estimate_patients(events_df) == estimate_patients(
        events_df.union(events_df.repartition(3))
    )
    assert estimate_patients(events_df) == pytest.approx(200_000, rel=0.03)


def test_cohort_overlap_is_exact_below_sketch_capacity(spark, folder):
    cohorts = {
        study: set()
        for (study,) in to_tuples(run_sql(folder, "SELECT study_id FROM studies"))
    }
    members_sql = r"""SELECT DISTINCT study_id, subject_id
                  FROM studies
                  JOIN d_icd_diagnoses
                    ON long_title ILIKE concat('%', diagnosis_term, '%') ESCAPE '\'
                  JOIN diagnoses_icd USING (icd_code, icd_version)
                  JOIN admissions USING (hadm_id)"""
    for study, subject in to_tuples(run_sql(folder, members_sql)):
        cohorts[study].add(subject)
    assert sorted(to_tuples(jobs.approx_cohort_overlap(spark, folder))) == [
        (study_a, study_b, len(a), len(b), len(a | b), len(a & b))
        for (study_a, a), (study_b, b) in combinations(sorted(cohorts.items()), 2)
    ]


SIMILARITIES_SQL = """
        WITH coded AS (
            SELECT *, count(*) OVER (PARTITION BY hadm_id) AS size
            FROM (SELECT DISTINCT hadm_id, subject_id, icd_code, icd_version
                  FROM admissions JOIN diagnoses_icd USING (hadm_id)
                  JOIN d_icd_diagnoses USING (icd_code, icd_version)
                  WHERE hadm_id IN (SELECT hadm_id FROM icustays)))
        SELECT a.hadm_id, b.hadm_id AS other, count(*) / (a.size + b.size - count(*)) AS score
        FROM coded a JOIN coded b USING (icd_code, icd_version)
        WHERE a.subject_id <> b.subject_id
        GROUP BY a.hadm_id, b.hadm_id, a.size, b.size"""


def test_similar_admissions_are_near_optimal_when_candidates_are_capped(spark, large):
    top_three_sql = f"SELECT list_sum(max(score, 3)) AS own FROM ({SIMILARITIES_SQL}) GROUP BY hadm_id"
    ((optimal_total,),) = to_tuples(
        run_sql(large, f"SELECT sum(own) FROM ({top_three_sql})")
    )
    for reach, min_ratio in [(64, 0.99), (8, 0.93)]:
        total_df = (
            jobs.similar_admissions(spark, large, reach=reach)
            .groupBy()
            .sum("similarity")
        )
        assert total_df.first()[0] >= min_ratio * optimal_total


def test_similar_admissions_have_exact_scores_and_are_near_optimal(spark, folder):
    exact_scores = defaultdict(dict)
    actual = defaultdict(list)
    for hadm_id, neighbour_id, similarity in to_tuples(
        run_sql(folder, SIMILARITIES_SQL)
    ):
        exact_scores[hadm_id][neighbour_id] = similarity
    for hadm_id, rank, neighbour_id, similarity in sorted(
        to_tuples(jobs.similar_admissions(spark, folder))
    ):
        actual[hadm_id].append((-similarity, neighbour_id))
        assert (
            similarity == exact_scores[hadm_id][neighbour_id]
            and rank == len(actual[hadm_id]) <= 3
        )

    assert actual.keys() == exact_scores.keys()
    assert all(neighbours == sorted(set(neighbours)) for neighbours in actual.values())
    optimal_total = sum(
        sum(sorted(neighbours.values())[-3:]) for neighbours in exact_scores.values()
    )
    assert (
        -sum(score for neighbours in actual.values() for score, _ in neighbours)
        >= 0.98 * optimal_total
    )


def test_controls_are_matched_within_strata_without_replacement(spark, folder):
    eligible_sql = f"""SELECT stay_id, sepsis, gender, first_careunit, (floor(years / 10) * 10)::BIGINT
                   FROM ({FIRST_STAYS_SQL}) WHERE gender || first_careunit || years IS NOT NULL"""
    cases, controls = {}, {}
    for stay, sepsis, *stratum in to_tuples(run_sql(folder, eligible_sql)):
        (cases if sepsis else controls)[stay] = tuple(stratum)

    matches = jobs.sepsis_matched_controls(spark, folder).toArrow()
    assert sorted(row[:4] for row in to_tuples(matches)) == sorted(
        (c, *s) for c, s in cases.items()
    )
    pairs = {
        case: control for case, *_, control in to_tuples(matches) if control is not None
    }
    assert len(set(pairs.values())) == len(pairs)
    assert all(cases[case] == controls[control] for case, control in pairs.items())
    assert Counter(map(cases.get, pairs)) == Counter(cases.values()) & Counter(
        controls.values()
    )
    assert_same_rows(
        jobs.sepsis_matched_controls(spark, load_shuffled_tables(spark, folder)),
        matches,
    )
