"""De-identify the sepsis cohort and its vital signs with pseudonyms, date shifts and masked ages."""

import hmac
from typing import NewType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.times import DAY, HOUR, elapsed
from wardlens.operators.frames import materialize
from wardlens.plans.extracts.sepsis import sepsis_multi_diagnosis
from wardlens.plans.extracts.vital_signs import is_vital_type
from wardlens.plans.records import (
    STAY_IDS,
    get_chart_rows,
    join_chart_rows_to_stays,
    enrich_stays,
    with_vital_type,
)
from wardlens.sinks.folders import SUCCESS_MARKER, Folder, Location
from wardlens.sources import Source, open_tables

Secret = NewType("Secret", str)

MAX_SHIFT_WEEKS = 520
OLDEST_SHOWN_AGE, MASKED_AGE = 89, 300
CODE_DIGITS = 32

# This secret is public, so a release made with it provides no privacy protection.
TRIAL_SECRET = Secret("trial")


def deidentified_release(
    spark: SparkSession,
    source: Source,
    secret: Secret,
    output: Location | None = None,
    link_output: Location | None = None,
) -> DataFrame:
    """Write de-identified ``stays`` and ``vital_signs`` tables and return a per-stay report.

    Ids are replaced with HMACs, and all of a patient's timestamps shift by the same number of whole
    weeks, preserving intervals and weekdays. The same ``secret`` gives the same pseudonyms and
    shifts in a later release. The link table, which maps pseudonyms back to ids, is written to
    ``link_output``; both it and the report must stay private. The release is complete once
    ``output`` contains ``_SUCCESS``; an interrupted run resumes where it stopped.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    tables = open_tables(spark, source)
    release_folder = Folder.for_output(spark, output, "release")
    link_folder = Folder.for_output(spark, link_output, "release-links")
    if f"{link_folder.uri}/".startswith(f"{release_folder.uri}/"):
        raise ValueError("the link table must lie outside the release")
    for folder in (release_folder, link_folder):
        folder.claim(
            run=hmac.digest(secret.encode(), tables.origin.encode(), "sha256").hex()
        )

    cohort = sepsis_multi_diagnosis(spark, tables, ordered=False)
    records = enrich_stays(tables, cohort.join(tables["icustays"], STAY_IDS))
    records = materialize(_with_pseudonyms(records, secret))
    links = link_folder.write_once(
        "links", records.select(*STAY_IDS, "patient_code", "stay_code", "shift_days")
    )
    age = (
        F.when(F.col("age") > OLDEST_SHOWN_AGE, MASKED_AGE)
        .otherwise(F.col("age"))
        .alias("age")
    )
    diagnosis_columns = ["num_diagnoses", "icd_codes", "icd_versions", "long_titles"]
    stays = release_folder.write_once(
        "stays", _format_for_release(records, "intime", age, *diagnosis_columns)
    )
    chart_rows = get_chart_rows(tables, is_vital_type(None)).select(
        "stay_id", "charttime", "itemid", "valuenum", "valueuom"
    )
    joined = with_vital_type(
        tables, join_chart_rows_to_stays(tables, chart_rows, links)
    )
    vitals = _format_for_release(
        joined, "charttime", "itemid", "vital_type", "valuenum", "valueuom"
    )
    vitals = release_folder.write_once("vital_signs", vitals)
    if not release_folder.child(SUCCESS_MARKER).exists():
        release_folder.create_text(SUCCESS_MARKER, "")
    return _build_release_report(links, stays, vitals)


def trial_release(spark: SparkSession, source: Source) -> DataFrame:
    """Run a trial of ``deidentified_release`` in the working folder, using a public secret.

    Use it to check a cohort before the real run, and never share its output.
    """
    return deidentified_release(spark, source, TRIAL_SECRET)


def _with_pseudonyms(stays: DataFrame, secret: Secret) -> DataFrame:
    # Capture the secret in a closure; a literal would expose it in query plans and event logs.
    @F.arrow_udf("string")
    def compute_hmac(messages: pa.Array) -> pa.Array:
        digests = (
            hmac.digest(secret.encode(), m.encode(), "sha256")
            for m in messages.to_pylist()
        )
        return pa.array((digest.hex()[:CODE_DIGITS] for digest in digests), pa.string())

    def hash_id(purpose: str, column: str) -> Column:
        return compute_hmac(F.concat_ws(":", F.lit(purpose), column))

    shift_hash = F.conv(
        F.substring(hash_id("shift", "subject_id"), 1, 12), 16, 10
    ).cast("long")
    weeks = shift_hash % (2 * MAX_SHIFT_WEEKS) - MAX_SHIFT_WEEKS
    return stays.withColumns(
        {
            "patient_code": hash_id("patient", "subject_id"),
            "stay_code": hash_id("stay", "stay_id"),
            "shift_days": (7 * F.when(weeks < 0, weeks).otherwise(weeks + 1)).cast(
                "int"
            ),
        }
    )


def _format_for_release(
    df: DataFrame, time_column: str, *columns: Column | str
) -> DataFrame:
    """Shift timestamps and sort by pseudonym, since source row order could leak the true times."""
    shifted = (F.col(time_column) + F.lit(DAY) * F.col("shift_days")).alias(time_column)
    return df.select("patient_code", "stay_code", shifted, *columns).orderBy(
        "stay_code", time_column
    )


def _build_release_report(
    links: DataFrame, stays: DataFrame, vitals: DataFrame
) -> DataFrame:
    vital_stats = vitals.groupBy("stay_code").agg(
        F.count("*").alias("vital_rows"), F.max("charttime").alias("last_vital")
    )
    return (
        links.join(stays.drop("patient_code"), "stay_code")
        .join(vital_stats, "stay_code", "left")
        .select(
            "stay_id",
            "patient_code",
            "shift_days",
            F.col("intime").alias("released_intime"),
            F.col("age").alias("released_age"),
            F.zeroifnull("vital_rows").alias("vital_rows"),
            elapsed("intime", "last_vital", HOUR).alias("hours_to_last_vital"),
        )
    )
