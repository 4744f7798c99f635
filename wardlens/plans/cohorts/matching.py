"""Control matching for case-control studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import age_band
from wardlens.operators.frames import materialize
from wardlens.operators.running import rows_before, with_running_aggregates
from wardlens.plans.records import get_first_stays, enrich_stays, with_sepsis_flag
from wardlens.sources import Source, open_tables

STRATUM = ["gender", "first_careunit", "age_band"]

# For ranking, each stratum is split into 2**10 buckets by the leading bits of the seeded hash.
SLICE_BITS = 10


def sepsis_matched_controls(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Match each sepsis patient's first ICU stay to a control on gender, age band and care unit.

    Within a stratum, cases and controls are ranked separately by a hash of ``stay_id`` and ``seed``,
    then paired by rank. Matching is without replacement, and unmatched cases get a null control.
    """
    tables = open_tables(spark, source)
    eligible = (
        enrich_stays(tables, with_sepsis_flag(tables, get_first_stays(tables)))
        .withColumn("age_band", age_band("age"))
        .select(
            "stay_id",
            "sepsis",
            *STRATUM,
            F.xxhash64("stay_id", F.lit(seed)).alias("lot")
        )
        .dropna(subset=STRATUM)
    )
    ranked = with_running_aggregates(
        materialize(eligible),
        [*STRATUM, "sepsis"],
        ["lot", "stay_id"],
        F.shiftright("lot", 64 - SLICE_BITS),
        place=rows_before(),
    )
    return (
        ranked.groupBy(*STRATUM, "place")
        .agg(
            F.max(F.when(F.col("sepsis"), F.col("stay_id"))).alias("case_stay_id"),
            F.max(F.when(~F.col("sepsis"), F.col("stay_id"))).alias("control_stay_id"),
        )
        .dropna(subset="case_stay_id")
        .select("case_stay_id", *STRATUM, "control_stay_id")
    )
