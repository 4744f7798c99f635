"""Streaming job that builds the sepsis cohort from diagnoses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.frames import cached
from wardlens.operators.joins import matching, skew_aware_join
from wardlens.plans.records import (
    STAY_IDS,
    join_diagnoses_to_dictionary,
    get_sepsis_dictionary,
)
from wardlens.sinks.stored_table import StoredTable
from wardlens.sources import ClinicalTables
from wardlens.streaming.base import AggregatingJob


class SepsisCohortStream(AggregatingJob):
    """Track ICU stays with sepsis and multiple ICD codes, listing the admission's codes to date.

    State is kept for every admission, since a sepsis code may arrive months after the other codes.
    """

    follows = "diagnoses_icd"
    key = ["stay_id"]
    columns = "subject_id long, hadm_id long, stay_id long, num_diagnoses long, icd_codes array<string>"

    def _aggregate(self, tables: ClinicalTables) -> DataFrame:
        return (
            join_diagnoses_to_dictionary(tables, get_sepsis_dictionary(tables))
            .groupBy("hadm_id")
            .agg(
                F.sort_array(F.collect_set("icd_code")).alias("icd_codes"),
                F.bool_or("sepsis").alias("sepsis"),
            )
            .withColumn("num_diagnoses", F.size("icd_codes").cast("long"))
            .filter("sepsis AND num_diagnoses > 1")
        )

    def _store(self, updates_df: DataFrame, table: StoredTable) -> None:
        """Join and upsert only the stays of updated admissions, salting skewed join keys."""
        with cached(updates_df):
            stays_df = matching(
                self._tables["icustays"].select(STAY_IDS), updates_df, ["hadm_id"]
            )
            cohort_df = skew_aware_join(stays_df, updates_df, "hadm_id")
            table.add(cohort_df.select(*STAY_IDS, "num_diagnoses", "icd_codes"))
