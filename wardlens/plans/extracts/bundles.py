"""Extract bundles: write all eight core extracts, or combine four for a single patient."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import finite_or_null
from wardlens.operators.frames import union_all
from wardlens.plans.extracts.demographics import (
    patient_age,
    patient_ethnicity,
    patient_gender,
)
from wardlens.plans.extracts.diagnoses import icu_stays_by_diagnosis
from wardlens.plans.extracts.mortality import icu_mortality
from wardlens.plans.extracts.sepsis import sepsis_multi_diagnosis
from wardlens.plans.extracts.ventilation import ventilation_episodes
from wardlens.plans.extracts.vital_signs import vital_signs
from wardlens.plans.records import STAY_IDS
from wardlens.session import map_concurrently
from wardlens.sinks.folders import Folder, Location
from wardlens.sources import CLINICAL_TABLES, ClinicalTables, Source, open_tables

# The main numeric column of each extract that has one.
AMOUNT_COLUMNS = {
    "patient_age": "age_admission",
    "icu_stays_by_diagnosis": "los",
    "sepsis_multi_diagnosis": "num_diagnoses",
    "vital_signs": "valuenum",
    "ventilation_episodes": "ventilation_hours",
    "icu_mortality": "mortality_days",
}


def core_extracts(
    spark: SparkSession,
    tables: ClinicalTables,
    subject_ids: Iterable[int] | None = None,
    subject_id: int | None = None,
    diagnosis_term: str | None = None,
    required_diagnosis: str | None = None,
    vital_type: str | None = None,
    limit_days: int | None = None,
) -> dict[str, DataFrame]:
    """Return the eight core extracts keyed by name, passing each the options it supports."""
    return {
        "patient_age": patient_age(spark, tables, subject_ids),
        "patient_ethnicity": patient_ethnicity(spark, tables, subject_ids),
        "patient_gender": patient_gender(spark, tables, subject_ids),
        "icu_stays_by_diagnosis": icu_stays_by_diagnosis(spark, tables, diagnosis_term),
        "sepsis_multi_diagnosis": sepsis_multi_diagnosis(
            spark, tables, subject_id, required_diagnosis
        ),
        "vital_signs": vital_signs(spark, tables, subject_id, vital_type),
        "ventilation_episodes": ventilation_episodes(spark, tables, subject_id),
        "icu_mortality": icu_mortality(spark, tables, limit_days, subject_id),
    }


def extract_all(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    subject_ids: Iterable[int] | None = None,
    subject_id: int | None = None,
    diagnosis_term: str | None = None,
    required_diagnosis: str | None = None,
    vital_type: str | None = None,
    limit_days: int | None = None,
) -> DataFrame:
    """Write each core extract to a folder named after it and return row and patient counts.

    Each option is passed to the extracts that support it. A rerun skips folders with a ``_SUCCESS``
    marker and rewrites the rest. Resuming requires the same source and options.
    """
    tables = open_tables(spark, source)
    options = {
        "subject_ids": (
            [] if subject_ids is None else sorted(set(map(int, subject_ids)))
        ),
        "subject_id": subject_id,
        "diagnosis_term": diagnosis_term,
        "required_diagnosis": required_diagnosis,
        "vital_type": vital_type,
        "limit_days": limit_days,
    }
    # Fail fast on missing columns: opening a table validates all of its declared columns.
    map_concurrently(spark, lambda table_name: tables[table_name], CLINICAL_TABLES)
    extracts = core_extracts(spark, tables, **options)
    folder = Folder.for_output(spark, output, "extracts")
    folder.claim(source=tables.origin, **options)

    def write_extract(name: str) -> DataFrame:
        return folder.write_once(name, extracts[name]).select(
            F.lit(name).alias("extract_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("subject_id").alias("subjects"),
        )

    return union_all(map_concurrently(spark, write_extract, extracts))


def extracts_by_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and maximum finite amount per patient for each core extract.

    Useful for checking a new source or column mapping. Only the columns that the extracts read
    are required.
    """
    amounts = union_all(
        extract_df.select(
            F.lit(name).alias("extract_name"),
            "subject_id",
            F.expr(AMOUNT_COLUMNS.get(name, "NULL")).cast("double").alias("amount"),
        )
        for name, extract_df in core_extracts(spark, open_tables(spark, source)).items()
    )
    return amounts.groupBy("extract_name", "subject_id").agg(
        F.count("*").alias("row_count"),
        F.max(finite_or_null("amount")).alias("largest"),
    )


def single_patient_extract(
    spark: SparkSession, source: Source, subject_id: int | None = None
) -> DataFrame:
    """Return one patient's sepsis, vital-sign, ventilation and mortality records for case review.

    Defaults to the patient with the most chart rows when ``subject_id`` is None.
    """
    tables = open_tables(spark, source)
    if subject_id is None:
        subject_id = _find_most_charted_patient(tables)
    if subject_id is None:
        return single_patient_extract(spark, tables, 0).limit(0)

    sepsis_stays = sepsis_multi_diagnosis(spark, tables, subject_id, ordered=False)
    vitals = vital_signs(spark, tables, subject_id, ordered=False)
    episodes = ventilation_episodes(spark, tables, subject_id, ordered=False)
    deaths = icu_mortality(spark, tables, subject_id=subject_id, ordered=False)
    records = union_all(
        [
            _normalize_extract("sepsis_multi_diagnosis", sepsis_stays, "num_diagnoses"),
            _normalize_extract(
                "vital_signs",
                vitals,
                "valuenum",
                start_time="charttime",
                detail="vital_type",
            ),
            _normalize_extract(
                "ventilation_episodes",
                episodes,
                "ventilation_hours",
                start_time="ventilation_start",
                end_time="ventilation_end",
            ),
            _normalize_extract(
                "icu_mortality",
                deaths,
                "mortality_days",
                start_time="icustay_admittime",
                detail="mortality_status",
            ),
        ]
    )
    return records.select(
        "extract_name", *STAY_IDS, "start_time", "end_time", "detail", "amount"
    )


def _find_most_charted_patient(tables: ClinicalTables) -> int | None:
    counts = tables["chartevents"].groupBy("subject_id").count()
    top_patient = counts.orderBy(F.desc("count"), "subject_id").first()
    return top_patient["subject_id"] if top_patient else None


def _normalize_extract(
    name: str, df: DataFrame, amount_col: str, **column_map: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("extract_name"),
        *STAY_IDS,
        F.col(amount_col).cast("double").alias("amount"),
        *(
            F.col(source_col).alias(target_col)
            for target_col, source_col in column_map.items()
        ),
    )
