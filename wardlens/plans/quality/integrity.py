"""Checks for broken references, invalid timestamps and duplicates that silently alter extracts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.times import DAY, time_bucket
from wardlens.operators.components import label_components
from wardlens.operators.frames import materialize, estimate_num_partitions, union_all
from wardlens.operators.joins import broadcast_if_small, skew_aware_join
from wardlens.operators.running import max_before, min_after, with_running_aggregates
from wardlens.operators.screening import split_possible_duplicates
from wardlens.plans.records import (
    DIAGNOSIS_KEYS,
    READING_KEYS,
    STAY_IDS,
    join_admissions_to_patients,
    join_stays_to_parents,
    with_membership_flag,
)
from wardlens.session import map_concurrently
from wardlens.sinks.folders import Folder, Location
from wardlens.sinks.stored_table import publish
from wardlens.sources import SCHEMAS, ClinicalTables, Source, open_tables


@dataclass(frozen=True)
class _Audit:
    """A table's rows joined to their reference data, with a per-row failure count for each check."""

    table: str
    rows: DataFrame
    failures: Mapping[str, Column]

    def failing_rows(self) -> DataFrame:
        columns = SCHEMAS[self.table].names
        counts = (
            count.cast("long").alias(name) for name, count in self.failures.items()
        )
        results = self.rows.select(*columns, *counts)
        return results.unpivot(columns, None, "check_name", "failed").filter(
            F.col("failed") > 0
        )


def source_integrity_audit(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Count the rows failing each of twelve checks on admissions, stays, diagnoses and chart rows.

    Each table's failing rows, tagged with ``check_name``, overwrite a review table of the same name
    under ``output``. Duplicate chart rows are written once, with their failure count in ``failed``.
    """
    tables = open_tables(spark, source)
    review_folder = Folder.for_output(spark, output, "integrity-review")

    def run_audit(audit: _Audit) -> DataFrame:
        failed_rows = publish(audit.failing_rows(), review_folder.child(audit.table))
        checks = F.explode(F.lit(list(audit.failures))).alias("check_name")
        totals = (
            tables[audit.table]
            .agg(F.count("*").alias("checked"))
            .select(checks, "checked")
        )
        return union_all([totals, failed_rows.select("check_name", "failed")])

    audits = [
        _audit_admissions(tables),
        _audit_stays(tables),
        _audit_diagnoses(tables),
        _audit_charts(tables),
    ]
    return (
        union_all(map_concurrently(spark, run_audit, audits))
        .groupBy("check_name")
        .agg(
            F.max("checked").alias("checked"),
            F.zeroifnull(F.sum("failed")).alias("failed"),
        )
    )


def linked_subject_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of patient ids that share an admission or stay in misfiled rows.

    Patients sharing an id get an edge to its minimum patient id rather than to each other, so a
    placeholder id shared by thousands of patients adds only one edge per patient.
    """
    tables = open_tables(spark, source)
    distinct_ids = materialize(
        union_all(
            [
                tables["admissions"].select("subject_id", "hadm_id"),
                tables["icustays"].select(STAY_IDS),
                tables["chartevents"].select(STAY_IDS),
            ]
        ).distinct()
    )
    references = (
        distinct_ids.unpivot("subject_id", ["hadm_id", "stay_id"], "kind", "id")
        .dropna()
        .select("subject_id", F.struct("id", "kind").alias("record"))
    )
    shared_records = (
        references.groupBy("record")
        .agg(F.min("subject_id").alias("least"), F.max("subject_id").alias("greatest"))
        .filter("least < greatest")
    )
    edges = skew_aware_join(references, shared_records, "record").select(
        "subject_id", "least"
    )
    components = label_components(
        distinct_ids.select("subject_id").distinct(), edges, "subject_id"
    )
    return components.toDF("subject_id", "group_subject_id", "group_size")


def _select_flagged_keys(df: DataFrame, flag_column: str, *keys: str) -> DataFrame:
    return df.select(*keys, F.lit(True).alias(flag_column))


def _audit_admissions(tables: ClinicalTables) -> _Audit:
    patients = _select_flagged_keys(tables["patients"], "has_patient", "subject_id")
    failures = {
        "admission_no_patient": F.col("has_patient").isNull(),
        "admission_reversed": F.col("dischtime") < F.col("admittime"),
    }
    joined = join_admissions_to_patients(tables, tables["admissions"], patients, "left")
    return _Audit("admissions", joined, failures)


def _audit_stays(tables: ClinicalTables) -> _Audit:
    stays = with_membership_flag(
        tables["icustays"], _find_overlapping_stays(tables["icustays"]), "overlaps"
    )
    admissions = tables["admissions"].select(
        "hadm_id", F.col("subject_id").alias("admitted_subject")
    )
    failures = {
        "stay_no_admission": F.col("admitted_subject").isNull(),
        "stay_other_subject": F.col("admitted_subject") != F.col("subject_id"),
        "stay_overlap": F.col("overlaps"),
    }
    return _Audit(
        "icustays",
        join_stays_to_parents(tables, stays, admissions, "hadm_id", "left"),
        failures,
    )


def _find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return the ids of stays that overlap another stay of the same patient.

    With stays sorted by their earlier endpoint, a stay overlaps if a preceding stay ends after it
    starts, or a following stay starts before it ends. This also holds for stays of zero or negative
    duration, provided they sort first on ties.
    """
    intervals = stays.dropna(subset=["intime", "outtime"]).withColumns(
        {
            "earlier_end": F.least("intime", "outtime"),
            "lasts": F.col("intime") < F.col("outtime"),
        }
    )
    with_bounds = with_running_aggregates(
        intervals,
        ["subject_id"],
        ["earlier_end", "lasts", "stay_id"],
        time_bucket("earlier_end", DAY),
        last_exit=max_before("outtime"),
        next_entry=min_after("intime"),
    )
    return with_bounds.filter("last_exit > intime OR next_entry < outtime").select(
        "stay_id"
    )


def _audit_diagnoses(tables: ClinicalTables) -> _Audit:
    admissions = _select_flagged_keys(tables["admissions"], "has_admission", "hadm_id")
    entries = broadcast_if_small(
        _select_flagged_keys(tables["d_icd_diagnoses"], "is_listed", *DIAGNOSIS_KEYS)
    )
    joined = skew_aware_join(tables["diagnoses_icd"], admissions, "hadm_id", "left")
    failures = {
        "diagnosis_no_admission": F.col("has_admission").isNull(),
        "diagnosis_unlisted": F.col("is_listed").isNull(),
    }
    return _Audit(
        "diagnoses_icd", joined.join(entries, DIAGNOSIS_KEYS, "left"), failures
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``copies`` count. Only candidate duplicates are aggregated."""
    unique, candidates = split_possible_duplicates(df, df.columns)
    grouped = candidates.repartition(
        estimate_num_partitions(df), *READING_KEYS
    ).groupBy(df.columns)
    counts = grouped.agg(F.count("*").alias("copies"))
    return counts.unionByName(unique.withColumn("copies", F.lit(1)))


def _audit_charts(tables: ClinicalTables) -> _Audit:
    chart_rows = tables["chartevents"]
    deduplicated = _deduplicate_with_counts(chart_rows)
    stays = tables["icustays"].selectExpr(
        "stay_id", "struct(subject_id, hadm_id, intime, outtime) AS stay"
    )
    items = broadcast_if_small(
        _select_flagged_keys(tables["d_items"], "has_item", "itemid")
    )

    def count_copies_if(condition: str) -> Column:
        return F.when(F.expr(condition), F.col("copies"))

    failures = {
        "chart_no_stay": count_copies_if("stay IS NULL"),
        "chart_no_item": count_copies_if("has_item IS NULL"),
        "chart_other_ids": count_copies_if(
            "stay.subject_id != subject_id OR stay.hadm_id != hadm_id"
        ),
        "chart_outside_stay": count_copies_if(
            "charttime < stay.intime OR charttime > stay.outtime"
        ),
        "chart_repeated": F.col("copies") - 1,
    }
    source_keys = chart_rows.select(READING_KEYS)
    joined = skew_aware_join(
        deduplicated, stays, "stay_id", "left", source_keys, hash_parents=True
    )
    return _Audit("chartevents", joined.join(items, "itemid", "left"), failures)
