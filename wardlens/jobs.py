"""Job registry that re-exports every job for library and CLI use."""

from wardlens.models.bootstrap import mortality_bootstrap_interval
from wardlens.models.imputation import vitals_multiple_imputation
from wardlens.models.phenotypes import sepsis_phenotypes
from wardlens.models.prediction import length_of_stay_model, mortality_risk_model
from wardlens.models.regression import (
    mortality_odds_ratios,
    survival_hazard_ratios,
    ventilation_propensity_weights,
    ventilation_weight_balance,
)
from wardlens.models.topics import diagnosis_topics
from wardlens.plans.cohorts.census import icu_daily_census
from wardlens.plans.cohorts.datasets import icu_stay_detail, sepsis_study_dataset
from wardlens.plans.cohorts.matching import sepsis_matched_controls
from wardlens.plans.cohorts.patients import patient_race_resolved, patient_timeline
from wardlens.plans.cohorts.reporting import cohort_attrition, cohort_baseline_table
from wardlens.plans.comorbidity.crosswalk import diagnosis_code_harmonisation
from wardlens.plans.comorbidity.frequencies import (
    frequent_diagnosis_sets,
    sepsis_comorbidity_odds,
    top_diagnoses_by_careunit,
)
from wardlens.plans.comorbidity.history import (
    prior_diagnosis_history,
    similar_admissions,
)
from wardlens.plans.comorbidity.networks import (
    comorbidity_clusters,
    diagnosis_cooccurrence,
    diagnosis_sequences,
)
from wardlens.plans.extracts.bundles import (
    extract_all,
    extracts_by_patient,
    single_patient_extract,
)
from wardlens.plans.extracts.diagnoses import (
    icu_stay_diagnoses,
    icu_stays_by_diagnosis,
    multi_diagnosis_admissions,
)
from wardlens.plans.extracts.mortality import (
    icu_mortality,
    icu_mortality_flags,
    icu_mortality_status,
)
from wardlens.plans.extracts.presets import (
    icu_mortality_30d,
    kidney_icu_stays,
    temperatures,
)
from wardlens.plans.extracts.sepsis import (
    sepsis_admissions,
    sepsis_multi_diagnosis,
    sepsis_required_diagnosis,
    sepsis_with_comorbidity,
)
from wardlens.plans.extracts.statements import charting_by_outcome, run_sql
from wardlens.plans.extracts.ventilation import (
    ventilation_episodes,
    ventilation_events,
    ventilation_gaps,
    ventilation_sessions,
)
from wardlens.plans.extracts.vital_signs import vital_signs
from wardlens.plans.outcomes.readmissions import hospital_readmissions
from wardlens.plans.outcomes.survival import (
    careunit_outcomes,
    mortality_by_demographics,
    sepsis_survival_curve,
)
from wardlens.plans.quality.charting import (
    approx_item_reach,
    approx_vital_quantiles,
    charting_coverage,
)
from wardlens.plans.quality.integrity import (
    linked_subject_groups,
    source_integrity_audit,
)
from wardlens.plans.quality.profiles import (
    catalog_report,
    load_delivery,
    profile_tables,
)
from wardlens.plans.releases.deidentify import deidentified_release, trial_release
from wardlens.plans.studies.planning import approx_cohort_overlap, study_feasibility
from wardlens.plans.studies.study_extracts import (
    study_demographics,
    study_diagnosis_search,
)
from wardlens.plans.units.transfers import careunit_transfer_flows, icu_stay_strain
from wardlens.plans.ventilation.definitions import (
    ventilation_gap_sensitivity,
    ventilation_method_comparison,
)
from wardlens.plans.ventilation.weaning import (
    ventilation_restarts,
    ventilator_free_days,
)
from wardlens.plans.vitals.cleaning import vital_signs_cleaned
from wardlens.plans.vitals.on_ventilation import (
    vitals_before_ventilation,
    vitals_during_ventilation,
)
from wardlens.plans.vitals.scores import early_warning_scores
from wardlens.plans.vitals.summaries import first_day_vitals, vitals_hourly_grid
from wardlens.plans.vitals.trends import (
    abnormal_vital_episodes,
    vitals_rolling_baseline,
    vitals_time_weighted,
)

__all__ = sorted(name for name, value in globals().items() if callable(value))
