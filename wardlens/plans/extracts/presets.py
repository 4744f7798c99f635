"""Presets for commonly requested extracts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.extracts.diagnoses import icu_stays_by_diagnosis
from wardlens.plans.extracts.mortality import icu_mortality
from wardlens.plans.extracts.vital_signs import vital_signs
from wardlens.sources import Source


def kidney_icu_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return ICU stays with demographics, one row per stay and kidney diagnosis."""
    return icu_stays_by_diagnosis(spark, source, diagnosis_term="KIDNEY")


def temperatures(
    spark: SparkSession, source: Source, subject_id: int | None = None
) -> DataFrame:
    """Return all charted body temperatures in their original units."""
    return vital_signs(spark, source, subject_id, vital_type="Temperature")


def icu_mortality_30d(
    spark: SparkSession, source: Source, subject_id: int | None = None
) -> DataFrame:
    """Return ICU stays where the patient died within 30 days of ICU admission."""
    return icu_mortality(spark, source, limit_days=30, subject_id=subject_id)
