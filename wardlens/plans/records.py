"""Joins and filters on the clinical tables, shared across jobs."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions import clinical
from wardlens.functions.columns import null_as_false, is_finite
from wardlens.functions.times import DAY
from wardlens.operators.joins import broadcast_if_small, pushdown_join, skew_aware_join
from wardlens.sources import ClinicalTables

STAY_IDS = ["subject_id", "hadm_id", "stay_id"]
DIAGNOSIS_KEYS = ["icd_code", "icd_version"]
SERIES_KEYS = ["stay_id", "itemid"]
# The timestamp comes first because Spark sorts fastest when the leading key has few ties.
READING_KEYS = ["charttime", *SERIES_KEYS]
NORMAL_RANGE = ["lownormalvalue", "highnormalvalue"]

# Source columns required by extracts that use diagnosis titles.
DIAGNOSIS_TABLE_COLUMNS = {
    "diagnoses_icd": "hadm_id icd_code icd_version",
    "d_icd_diagnoses": "icd_code icd_version long_title",
}

SubjectIds = Iterable[int] | DataFrame | None


def filter_by_subject(df: DataFrame, subject_id: int | None) -> DataFrame:
    """Filter to one patient, or return all rows if ``subject_id`` is None. 0 is a valid id."""
    return df if subject_id is None else df.filter(F.col("subject_id") == subject_id)


def filter_by_subjects(df: DataFrame, subject_ids: SubjectIds) -> DataFrame:
    """Filter to the given patients, or return all rows if ``subject_ids`` is None or empty.

    A large set of ids can be passed as a DataFrame with a ``subject_id`` column.
    """
    if isinstance(subject_ids, DataFrame):
        subjects = subject_ids.select("subject_id").dropna()
        return (
            df if subjects.isEmpty() else df.join(subjects, "subject_id", "left_semi")
        )
    ids = [] if subject_ids is None else [int(subject_id) for subject_id in subject_ids]
    return df.filter(F.col("subject_id").isin(ids)) if ids else df


def restrict_to_subject_stays(
    tables: ClinicalTables, subject_id: int | None, table: str
) -> ClinicalTables:
    """Filter the stays to one patient, and ``table`` to the admissions of those stays."""
    if subject_id is None:
        return tables
    stays = filter_by_subject(tables["icustays"], subject_id)
    filtered = pushdown_join(
        tables[table], stays.select("hadm_id").distinct(), "hadm_id"
    )
    return tables.replacing(icustays=stays, **{table: filtered})


def join_stays_to_parents(
    tables: ClinicalTables,
    stays: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Join stays to their patient or admission, handling skew in the join key."""
    source_keys = tables["icustays"].select(key, "stay_id")
    return skew_aware_join(
        stays,
        parents,
        key,
        how,
        source_keys,
        lambda: tables.heavy_keys("icustays", key),
    )


def join_admissions_to_patients(
    tables: ClinicalTables,
    admissions: DataFrame,
    patients: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join admissions to their patient, handling skew in ``subject_id``."""
    source_keys = tables["admissions"].select("subject_id", "hadm_id")
    get_heavy_keys = partial(tables.heavy_keys, "admissions", "subject_id")
    return skew_aware_join(
        admissions, patients, "subject_id", how, source_keys, get_heavy_keys
    )


def join_chart_rows_to_stays(
    tables: ClinicalTables, chart_rows: DataFrame, stays: DataFrame
) -> DataFrame:
    """Join chart rows to their stay, handling skew in ``stay_id``."""
    get_heavy_keys = partial(tables.heavy_keys, "chartevents", "stay_id")
    return skew_aware_join(chart_rows, stays, "stay_id", sizes=get_heavy_keys)


def join_diagnoses_to_dictionary(
    tables: ClinicalTables, dictionary: DataFrame | None = None
) -> DataFrame:
    """Join diagnoses to their dictionary entries, dropping unmatched codes.

    Pass a filtered or enriched ``dictionary`` to evaluate titles once per entry, not once per row.
    """
    entries = tables["d_icd_diagnoses"] if dictionary is None else dictionary
    return tables["diagnoses_icd"].join(broadcast_if_small(entries), DIAGNOSIS_KEYS)


def with_titles(tables: ClinicalTables, df: DataFrame) -> DataFrame:
    """Add ``long_title``, dropping unmatched codes. Call this last to avoid shuffling titles."""
    return df.join(broadcast_if_small(tables["d_icd_diagnoses"]), DIAGNOSIS_KEYS)


def get_sepsis_dictionary(tables: ClinicalTables) -> DataFrame:
    """Return the diagnosis dictionary with a ``sepsis`` flag on every entry."""
    return tables["d_icd_diagnoses"].withColumn("sepsis", clinical.is_sepsis())


def get_admission_ids_by_diagnosis(
    tables: ClinicalTables, title_filter: Column
) -> DataFrame:
    """Return the distinct ``hadm_id`` values with a diagnosis matching ``title_filter``."""
    entries = tables["d_icd_diagnoses"].filter(title_filter)
    return join_diagnoses_to_dictionary(tables, entries).select("hadm_id").distinct()


def get_icu_admission_ids(tables: ClinicalTables) -> DataFrame:
    """Return the distinct ``hadm_id`` values that have an ICU stay."""
    return tables["icustays"].select("hadm_id").distinct()


def with_membership_flag(
    df: DataFrame, members: DataFrame, flag_column: str
) -> DataFrame:
    """Flag whether each row's key appears in ``members``, whose keys must be distinct."""
    flagged = df.join(
        members.withColumn(flag_column, F.lit(True)), members.columns, "left"
    )
    return flagged.withColumn(flag_column, null_as_false(flag_column))


def with_sepsis_flag(tables: ClinicalTables, stays: DataFrame) -> DataFrame:
    """Add ``sepsis``: whether the stay's admission has a sepsis diagnosis."""
    sepsis_admissions = get_admission_ids_by_diagnosis(
        tables, clinical.is_sepsis()
    ).withColumn("sepsis", F.lit(True))
    flagged = join_stays_to_parents(tables, stays, sepsis_admissions, "hadm_id", "left")
    return flagged.withColumn("sepsis", null_as_false("sepsis"))


def with_ventilated_flag(tables: ClinicalTables, stays: DataFrame) -> DataFrame:
    """Add ``ventilated``: whether any ventilator item was charted on the stay."""
    ventilated_stays = (
        get_chart_rows(tables, clinical.is_ventilation()).select("stay_id").distinct()
    )
    return with_membership_flag(stays, ventilated_stays, "ventilated")


def enrich_stays(
    tables: ClinicalTables,
    stays: DataFrame | None = None,
    need_admission: bool = False,
    need_patient: bool = False,
) -> DataFrame:
    """Enrich ICU stays with admission and patient columns, ``age`` and ``mortality_days``.

    Patients are joined on the stay's ``subject_id``, even if the admission has a different one.
    ``has_admission`` and ``has_patient`` are true where that row exists, and null otherwise.
    """
    stays = tables["icustays"] if stays is None else stays
    admissions = (
        tables["admissions"].drop("subject_id").withColumn("has_admission", F.lit(True))
    )
    patients = tables["patients"].withColumn("has_patient", F.lit(True))
    for parents, key, required in [
        (admissions, "hadm_id", need_admission),
        (patients, "subject_id", need_patient),
    ]:
        stays = join_stays_to_parents(
            tables, stays, parents, key, "inner" if required else "left"
        )
    return stays.withColumns(
        {"age": clinical.age_at_admission(), "mortality_days": clinical.days_to_death()}
    )


def get_first_stays(tables: ClinicalTables) -> DataFrame:
    """Return each patient's earliest ICU stay. Spark applies the rank limit before the shuffle."""
    window = Window.partitionBy("subject_id").orderBy("intime", "stay_id")
    stays = tables["icustays"].filter(F.col("intime").isNotNull())
    return (
        stays.withColumn("_no", F.row_number().over(window))
        .filter("_no = 1")
        .drop("_no")
    )


def get_chart_rows(
    tables: ClinicalTables, item_filter: Column, *item_columns: str
) -> DataFrame:
    """Return the chart rows of items matching ``item_filter``, with ``item_columns`` added."""
    items = tables["d_items"].filter(item_filter).select("itemid", *item_columns)
    return pushdown_join(tables["chartevents"], items, "itemid")


def with_vital_type(
    tables: ClinicalTables, df: DataFrame, *item_columns: str
) -> DataFrame:
    """Add the item's label as ``vital_type``. Call after aggregating to avoid shuffling text."""
    items = tables["d_items"].select(
        "itemid", F.col("label").alias("vital_type"), *item_columns
    )
    return df.join(broadcast_if_small(items), "itemid")


def filter_valid_readings(chart_rows: DataFrame) -> DataFrame:
    """Keep chart rows with a non-null timestamp and a finite value."""
    return chart_rows.filter(F.col("charttime").isNotNull() & is_finite("valuenum"))


def get_vital_readings(tables: ClinicalTables) -> DataFrame:
    return filter_valid_readings(get_chart_rows(tables, clinical.is_vital_sign()))


def get_readings_by_label(
    tables: ClinicalTables, labels: Mapping[str, str]
) -> DataFrame:
    """Return readings by exact item label. ``labels`` maps each output column to its label."""
    readings = filter_valid_readings(
        get_chart_rows(tables, F.col("label").isin(*labels.values()), "label")
    )
    value_columns = (
        F.when(F.col("label") == label, F.col("valuenum")).alias(column)
        for column, label in labels.items()
    )
    return readings.select("stay_id", "charttime", *value_columns)


def filter_to_first_day(
    tables: ClinicalTables, chart_rows: DataFrame, stays: DataFrame
) -> DataFrame:
    """Keep chart rows from the first 24 hours of their stay, and add the stay's ``intime``."""
    intime = F.col("intime")
    charttime = F.col("charttime")
    joined = join_chart_rows_to_stays(
        tables, chart_rows, stays.select("stay_id", "intime")
    )
    return joined.filter((charttime >= intime) & (charttime < intime + F.lit(DAY)))
