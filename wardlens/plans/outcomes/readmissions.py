"""Hospital readmissions after an ICU stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import died_in_hospital
from wardlens.functions.columns import null_as_false
from wardlens.functions.times import DAY, elapsed, time_bucket
from wardlens.operators.frames import materialize, union_all
from wardlens.operators.running import min_after, with_running_aggregates
from wardlens.plans.records import get_icu_admission_ids, with_membership_flag
from wardlens.sources import Source, open_tables


def hospital_readmissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next admission and a 30-day readmission flag for ICU patients discharged alive.

    Discharges and admissions are unioned into one timeline per patient, and each discharge is
    matched to the first admission after it. This avoids a self-join on admissions.
    """
    tables = open_tables(spark, source)
    flagged_admissions = with_membership_flag(
        tables["admissions"], get_icu_admission_ids(tables), "in_icu"
    )
    admissions = materialize(flagged_admissions.drop("race"))
    discharges = admissions.filter(F.col("in_icu") & ~died_in_hospital()).dropna(
        subset="dischtime"
    )

    admission_events = admissions.selectExpr(
        "subject_id",
        "admittime AS at",
        "hadm_id AS tie",
        "struct(admittime, hadm_id, in_icu) AS arrival",
    )
    lookup_cols = ["subject_id", "hadm_id", "dischtime"]
    # The null tie-breaker sorts a discharge after all admissions with the same timestamp.
    discharge_lookups = discharges.selectExpr(*lookup_cols, "dischtime AS at")
    # A discharge dated before its own admission may match it, so add a lookup just after that row.
    fallback_lookups = discharges.filter("dischtime < admittime").selectExpr(
        *lookup_cols, "admittime AS at", "hadm_id AS tie"
    )
    timeline = with_running_aggregates(
        union_all([admission_events, discharge_lookups, fallback_lookups]),
        ["subject_id"],
        ["at", "tie", "arrival"],
        time_bucket("at", DAY),
        found=min_after("arrival"),
    )
    other_admission = F.when(F.col("found.hadm_id") != F.col("hadm_id"), F.col("found"))
    days_to_next = elapsed("dischtime", "next.admittime", DAY)
    return (
        timeline.dropna(subset="hadm_id")
        .groupBy("hadm_id", "subject_id", "dischtime")
        .agg(F.min(other_admission).alias("next"))
        .withColumns(
            {
                "next_hadm_id": F.col("next.hadm_id"),
                "days_to_next": days_to_next,
                "readmitted_30d": null_as_false(days_to_next <= 30),
                "next_in_icu": null_as_false("next.in_icu"),
            }
        )
        .drop("next")
    )
