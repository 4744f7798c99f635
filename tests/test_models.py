"""Model tests using patient-level likelihoods, held-out accuracy and synthetic ground truth."""

import json
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    load_shuffled_tables,
    to_tuples,
    run_sql,
    values,
)
from tests.samples import (
    BREATHING_RATE,
    HEART_RATE,
    ITEMS,
    MEAN_PRESSURE,
    chart_row,
    rows_to_dicts,
    small_cohort,
)
from tests.statements import FIRST_STAYS_SQL, SEPSIS_ADMISSIONS_SQL
from wardlens import jobs, open_tables
from wardlens.functions.clinical import VITAL_SIGNS
from wardlens.models.imputation import impute_vital_signs
from wardlens.models.prediction import build_model_inputs, predict_risk
from wardlens.session import map_concurrently


@pytest.fixture(params=["awkward", "realistic"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_is_maximum(objective, point):
    """Assert a zero numerical gradient at `point`, which implies a maximum for a concave objective."""
    for step in 1e-5 * np.eye(len(point)):
        slope = (objective(point + step) - objective(point - step)) / 2e-5
        assert slope == pytest.approx(0, abs=1e-5)


def logistic_objective(covariates, outcome):
    def objective(beta):
        log_odds = beta[0] + covariates.to_numpy(float) @ beta[1:]
        return (outcome * log_odds - np.logaddexp(0, log_odds)).sum() - beta[1:] @ beta[
            1:
        ] / 2

    return objective


def perturb_future_data(tables):
    """Remove data after each stay's first day and alter held-out outcomes to detect leakage."""
    stays_df = tables["icustays"]
    flag = F.col("hospital_expire_flag")
    is_training = F.col("hadm_id").isin(
        values(stays_df.where("subject_id % 5 != 0"), "hadm_id")
    )
    perturbed_flag = F.when(is_training, flag).otherwise(1 - flag)
    perturbed_los = F.expr("IF(subject_id % 5 = 0 AND los >= 1, los + 9, los)")
    events_df = tables["chartevents"].join(
        stays_df.select("stay_id", "intime"), "stay_id"
    )
    return tables.replacing(
        patients=tables["patients"].withColumn("dod", F.lit(None)),
        admissions=tables["admissions"].withColumns(
            {"dischtime": F.lit(None), "hospital_expire_flag": perturbed_flag}
        ),
        icustays=stays_df.withColumns({"outtime": F.lit(None), "los": perturbed_los}),
        chartevents=events_df.where(
            "charttime >= intime AND charttime < intime + INTERVAL 24 HOURS"
        ),
    )


def test_odds_ratios_maximise_likelihood(spark, folder):
    patients = run_sql(folder, FIRST_STAYS_SQL).to_pandas()
    fitted = jobs.mortality_odds_ratios(spark, folder).toPandas()
    covariates = patients[["age_65", "male", "sepsis", "ventilated"]]
    assert list(fitted.term) == ["intercept", *covariates]
    assert list(fitted.patients) == [len(patients), *covariates.sum()]
    assert_is_maximum(
        logistic_objective(covariates, patients.died),
        np.log(fitted.odds_ratio.to_numpy()),
    )


def test_propensity_scores_maximise_likelihood(spark, folder):
    expected = run_sql(folder, FIRST_STAYS_SQL).to_pandas()
    fitted = jobs.ventilation_propensity_weights(spark, folder).toPandas()
    patients = expected.merge(fitted, on=["stay_id", "ventilated"])
    assert len(patients) == len(expected) == len(fitted)

    covariates = patients[["age_65", "male", "sepsis"]]
    propensity = patients.propensity.to_numpy()
    design = np.column_stack([np.ones(len(covariates)), covariates.to_numpy(float)])
    beta = np.linalg.lstsq(design, np.log(propensity / (1 - propensity)))[0]
    assert 1 / (1 + np.exp(-design @ beta)) == pytest.approx(propensity)
    assert_is_maximum(logistic_objective(covariates, patients.ventilated), beta)
    assert list(patients.weight) == pytest.approx(
        1 / np.where(patients.ventilated, propensity, 1 - propensity)
    )


def test_covariate_balance_matches_patient_level_calculation(spark, folder):
    weights = jobs.ventilation_propensity_weights(spark, folder).toPandas()
    patients = run_sql(folder, FIRST_STAYS_SQL).to_pandas().merge(weights)
    groups = [patients[patients.ventilated], patients[~patients.ventilated]]
    balance = to_tuples(jobs.ventilation_weight_balance(spark, folder))
    assert [term for term, *_ in balance] == ["age_65", "male", "sepsis"]
    for term, *metrics in balance:
        p, q = (group[term].mean() for group in groups)
        a, b = (
            (group[term] * group.weight).sum() / group.weight.sum() for group in groups
        )
        pooled_std = np.sqrt((p * (1 - p) + q * (1 - q)) / 2)
        assert metrics == pytest.approx(
            [p, q, (p - q) / pooled_std, a, b, (a - b) / pooled_std]
        )


def test_hazard_ratios_maximise_partial_likelihood(spark, folder):
    at_risk_sql = f"FROM ({FIRST_STAYS_SQL}) WHERE (death_day < 0) IS NOT TRUE"
    patients = run_sql(folder, at_risk_sql).to_pandas()
    covariates = patients[["age_65", "male", "sepsis"]].to_numpy(float)
    survival_days = patients.death_day.fillna(366).to_numpy()

    def objective(beta):
        score = covariates @ beta
        log_likelihoods = (
            score[n] - np.log(np.exp(score[survival_days >= survival_days[n]]).sum())
            for n in np.flatnonzero(survival_days <= 365)
        )
        return sum(log_likelihoods) - beta @ beta / 2

    fitted = jobs.survival_hazard_ratios(spark, folder).toPandas()
    assert list(fitted.patients) == list(covariates.sum(axis=0))
    assert list(fitted.deaths) == list(covariates[survival_days <= 365].sum(axis=0))
    assert_is_maximum(objective, np.log(fitted.hazard_ratio.to_numpy()))


def test_logistic_models_return_no_rows_for_single_class_outcome(spark, cohort):
    tables = open_tables(spark, cohort)
    all_died_df = tables["admissions"].withColumn("hospital_expire_flag", F.lit(1))
    assert (
        jobs.mortality_odds_ratios(
            spark, tables.replacing(admissions=all_died_df)
        ).count()
        == 0
    )
    assert jobs.ventilation_propensity_weights(spark, tables).count() == 0


def test_bootstrap_intervals_match_clustered_standard_error(spark, large):
    per_patient = run_sql(
        large,
        """SELECT first_careunit, count(*) AS stays,
                  count(*) FILTER (hospital_expire_flag = 1) AS deaths
           FROM icustays s JOIN admissions USING (hadm_id) GROUP BY first_careunit, s.subject_id""",
    )
    intervals = jobs.mortality_bootstrap_interval(spark, large).toArrow()
    assert len(intervals) == len(per_patient["first_careunit"].unique())
    for unit, num_stays, num_patients, rate, low, high in to_tuples(intervals):
        stays, deaths = np.array(
            [row[1:] for row in to_tuples(per_patient) if row[0] == unit]
        ).T
        assert (num_stays, num_patients, rate) == (
            stays.sum(),
            len(stays),
            deaths.sum() / stays.sum(),
        )
        assert 0 <= low <= high <= 1
        if np.count_nonzero(deaths) >= 50:
            std_error = np.linalg.norm(deaths - rate * stays) / num_stays
            assert [low, high] == pytest.approx(
                [rate - 1.96 * std_error, rate + 1.96 * std_error], abs=std_error / 2
            )
    assert_same_rows(
        jobs.mortality_bootstrap_interval(spark, load_shuffled_tables(spark, large)),
        intervals,
    )


def test_mortality_model_beats_base_rate_on_held_out_patients(spark, large, tmp_path):
    scored = jobs.mortality_risk_model(spark, large, tmp_path).toPandas()
    held_out = scored[scored.held_out]
    base_rate = scored[~scored.held_out].died.mean()
    positive_scores, negative_scores = (
        held_out.risk[held_out.died == outcome].to_numpy() for outcome in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    brier_score = ((held_out.risk - held_out.died) ** 2).mean()
    assert auc > 0.75 and brier_score < ((base_rate - held_out.died) ** 2).mean()

    metrics = json.loads((tmp_path / "version-1/quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, rel=1e-3)
    assert metrics["squared_error"] == pytest.approx(brier_score)
    rescored_df = predict_risk(
        build_model_inputs(spark, large), tmp_path / "version-1/model"
    )
    assert set(zip(scored.stay_id, scored.risk)) <= set(
        to_tuples(rescored_df.select("stay_id", "risk"))
    )


def test_length_of_stay_model_beats_median_on_held_out_patients(spark, large, tmp_path):
    scored = jobs.length_of_stay_model(spark, large, tmp_path).toPandas()
    held_out = scored[scored.held_out]
    median = scored[~scored.held_out].los.median()
    errors = [
        (prediction - held_out.los).abs().mean()
        for prediction in (held_out.predicted_los, median)
    ]
    assert errors[0] < 0.96 * errors[1]
    metrics = json.loads((tmp_path / "version-1/quality.json").read_text())
    assert [
        metrics["absolute_error"],
        metrics["absolute_error_of_median"],
    ] == pytest.approx(errors)


@pytest.mark.parametrize(
    ("job", "score", "limits", "population"),
    [
        (
            jobs.mortality_risk_model,
            "risk",
            (1e-9, 1 - 1e-9),
            "hospital_expire_flag IN (0, 1)",
        ),
        (
            jobs.length_of_stay_model,
            "predicted_los",
            (1, 2000),
            "isfinite(los) AND los >= 1",
        ),
    ],
)
def test_no_leakage_from_future_data_or_held_out_outcomes(
    spark, awkward, job, score, limits, population
):
    tables = open_tables(spark, awkward)
    scores, perturbed_scores = map_concurrently(
        spark,
        lambda source: dict(to_tuples(job(spark, source).select("stay_id", score))),
        [tables, perturb_future_data(tables)],
    )
    assert scores == perturbed_scores
    assert all(limits[0] <= value <= limits[1] for value in scores.values())
    eligible_sql = f"""SELECT stay_id FROM icustays LEFT JOIN admissions USING (hadm_id)
                   WHERE intime IS NOT NULL AND {population}"""
    assert sorted(zip(scores)) == sorted(to_tuples(run_sql(awkward, eligible_sql)))


def test_single_training_stay_produces_valid_scores(spark, cohort):
    tables = open_tables(spark, cohort)
    survivor_df = (
        tables["icustays"].where("stay_id = 300").withColumn("los", F.lit(3.0))
    )
    source = tables.replacing(icustays=survivor_df)
    assert 0 < jobs.mortality_risk_model(spark, source).first().risk < 0.5
    assert jobs.length_of_stay_model(spark, source).first().predicted_los == 3


@pytest.mark.parametrize(
    ("job", "prior"), [(jobs.mortality_risk_model, 0.1), (jobs.length_of_stay_model, 3)]
)
def test_empty_training_set_uses_prior_and_rerun_creates_new_version(
    spark, cohort, tmp_path, job, prior
):
    tables = open_tables(spark, cohort)
    stays_df = tables["icustays"].withColumns(
        {"subject_id": F.lit(0), "los": F.lit(9.0)}
    )
    # Simulate partial output from a run that was interrupted while saving its model.
    (tmp_path / "version-1/model").mkdir(parents=True)
    scored = to_tuples(job(spark, tables.replacing(icustays=stays_df), tmp_path))
    assert [row[-1] for row in scored] == pytest.approx([prior] * 6)
    assert json.loads((tmp_path / "version-2/quality.json").read_text())["stays"] == 6


def test_phenotype_clusters_are_compact_and_deterministic(spark, realistic):
    medians_sql = f"""
        FROM (SELECT stay_id,
                     median(valuenum) FILTER (label = 'Heart Rate') AS heart_rate,
                     median(valuenum) FILTER (label = 'Mean Arterial Pressure') AS mean_pressure,
                     median(valuenum) FILTER (label = 'Breathing Rate') AS breathing_rate
              FROM icustays s JOIN chartevents USING (stay_id) JOIN d_items USING (itemid)
              WHERE s.hadm_id IN ({SEPSIS_ADMISSIONS_SQL}) AND isfinite(valuenum)
                AND charttime >= intime AND charttime < intime + INTERVAL 24 HOUR
              GROUP BY stay_id)
        WHERE COLUMNS(*) IS NOT NULL"""
    result = jobs.sepsis_phenotypes(spark, realistic).toArrow()
    assert_same_rows(result.drop_columns("phenotype"), run_sql(realistic, medians_sql))
    assert_same_rows(
        jobs.sepsis_phenotypes(spark, load_shuffled_tables(spark, realistic)), result
    )

    stays = result.to_pandas().set_index("phenotype").drop(columns="stay_id")
    assert list(stays.heart_rate.groupby("phenotype").mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]
    points = ((stays - stays.mean()) / stays.std(ddof=0)).clip(-3, 3).to_numpy()

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(30):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    distances = squared_distances(stays.index)
    assert (distances.argmin(axis=1) + 1 == stays.index).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 1.1 * min(map(compute_kmeans_cost, range(30)))


@pytest.mark.parametrize(
    ("levels", "phenotypes"),
    [
        ([90, 90, 90, 70, 90], [2, 2, 2, 1, 2]),
        ([60, 61, 80, 100, 120], [1, 1, 2, 3, 4]),
    ],
)
def test_phenotype_count_drops_only_with_too_few_distinct_points(
    spark, write_tables, levels, phenotypes
):
    tables = small_cohort()
    sepsis_stay_ids = [100, 110, 111, 200, 400]
    intime_by_stay = {stay["stay_id"]: stay["intime"] for stay in tables["icustays"]}
    tables["d_items"] = rows_to_dicts("d_items", ITEMS)
    tables["chartevents"] = [
        chart_row(item, intime_by_stay[stay_id], level, stay_id=stay_id)
        for stay_id, level in zip(sepsis_stay_ids, levels)
        for item in (HEART_RATE, MEAN_PRESSURE, BREATHING_RATE)
    ]
    actual = jobs.sepsis_phenotypes(spark, write_tables(**tables)).select(
        "stay_id", "phenotype"
    )
    assert sorted(to_tuples(actual)) == list(zip(sepsis_stay_ids, phenotypes))


def test_imputed_values_are_accurate_unbiased_and_calibrated(spark):
    rng, size = np.random.default_rng(3), 1500
    severity = rng.normal(size=size)
    truth = pd.DataFrame(
        {
            name: vital.typical - 8 + 2 * severity + rng.normal(size=size)
            for name, vital in VITAL_SIGNS.items()
        }
    )
    # Heart rates are missing mostly where pressure is high, so the observed values are biased low.
    is_missing = rng.random(size) < np.where(truth.mean_pressure > 72, 0.7, 0.1)
    features = truth.assign(
        heart_rate=truth.heart_rate.mask(is_missing),
        breathing_rate=truth.breathing_rate.mask(rng.random(size) < 0.3),
        stay_id=range(size),
        subject_id=range(size),
        model_age=60.0,
        male=0.0,
        ventilated=0.0,
        hospital_expire_flag=0,
    )
    incomplete_df = spark.createDataFrame(features).replace(np.nan, None)
    imputed = impute_vital_signs(incomplete_df, draws=20, seed=0).toPandas()
    draws = imputed.pivot(index="stay_id", columns="draw", values="heart_rate")

    assert draws[~is_missing].eq(truth.heart_rate[~is_missing], axis=0).all(axis=None)
    errors = (draws.mean(axis=1) - truth.heart_rate)[is_missing]
    assert (
        abs(errors.mean()) < 0.2
        and errors.std() < 0.65 * truth.heart_rate[is_missing].std()
    )
    assert draws[is_missing].std(axis=1).mean() == pytest.approx(errors.std(), rel=0.15)


def test_imputation_covers_all_stays_and_is_deterministic(spark, awkward):
    imputed = jobs.vitals_multiple_imputation(spark, awkward, draws=3).toArrow()
    keys = sorted(to_tuples(imputed.select(["stay_id", "draw"])))
    assert keys == [(stay, draw) for stay in range(110) for draw in (1, 2, 3)]
    for name, vital in VITAL_SIGNS.items():
        assert imputed[name].to_pandas().between(vital.lowest, vital.highest).all()
    assert_same_rows(
        jobs.vitals_multiple_imputation(spark, load_shuffled_tables(spark, awkward), 3),
        imputed,
    )


def test_topic_model_recovers_known_topics_and_mixtures(spark, write_tables):
    rng = random.Random(5)
    codes_by_topic = {topic: [f"{topic}{n}" for n in range(8)] for topic in "ABC"}
    true_topics = {
        hadm_id: ["A", "B", "C", "AB"][hadm_id % 4] for hadm_id in range(400)
    }
    diagnoses = [
        (hadm_id, 1, code, 10)
        for hadm_id, topics in true_topics.items()
        for topic in topics
        for code in [*rng.sample(codes_by_topic[topic], 5), "unlisted", None]
    ]
    icd_lookup = [
        (code, 10, None) for codes in codes_by_topic.values() for code in codes
    ]
    source = write_tables(
        diagnoses_icd=rows_to_dicts("diagnoses_icd", diagnoses + diagnoses[:50]),
        d_icd_diagnoses=rows_to_dicts("d_icd_diagnoses", icd_lookup),
    )
    mixtures = jobs.diagnosis_topics(spark, source, topics=3).toPandas()
    mixtures["letters"] = [
        "".join({name[3] for name in names}) for names in mixtures.leading_diagnoses
    ]
    weights = mixtures.pivot(index="hadm_id", columns="letters", values="weight")

    assert list(weights.columns) == ["A", "B", "C"]
    assert list(weights.sum(axis=1)) == pytest.approx([1] * len(true_topics))
    for hadm_id, topics in true_topics.items():
        assert all(weights.at[hadm_id, topic] > 0.7 / len(topics) for topic in topics)


def test_models_return_no_rows_for_empty_tables(spark, write_tables):
    empty_source = write_tables()
    models = [
        jobs.diagnosis_topics,
        jobs.length_of_stay_model,
        jobs.mortality_bootstrap_interval,
        jobs.mortality_odds_ratios,
        jobs.mortality_risk_model,
        jobs.sepsis_phenotypes,
        jobs.similar_admissions,
        jobs.ventilation_weight_balance,
        jobs.vitals_multiple_imputation,
    ]
    assert set(
        map_concurrently(spark, lambda job: job(spark, empty_source).count(), models)
    ) == {0}
