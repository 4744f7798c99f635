"""Mortality by patient group, by care unit and over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.clinical import age_band, days_to_death, died_in_hospital
from wardlens.operators.frames import materialize
from wardlens.operators.joins import left_join_null_safe
from wardlens.operators.quantiles import exact_quantiles
from wardlens.plans.records import get_first_stays, enrich_stays, with_sepsis_flag
from wardlens.sources import Source, open_tables

HORIZON_DAYS = (30, 90, 365)

# Ages above 89 are masked, so they share the highest band.
MAX_AGE_BAND = 90


def mortality_by_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Count hospital, 30-day, 90-day and one-year deaths by gender, race and age band.

    The result includes subtotals. ``by_gender``, ``by_race`` and ``by_age`` distinguish subtotal
    rows from groups whose dimension value is null.
    """
    capped_age_band = F.when(F.col("age") >= MAX_AGE_BAND, MAX_AGE_BAND).otherwise(
        age_band("age")
    )
    count_conditions = {
        "stays": F.lit(True),
        "hospital_deaths": died_in_hospital(),
        **{f"deaths_{days}d": F.col("mortality_days") <= days for days in HORIZON_DAYS},
    }
    dimensions = {"by_gender": "gender", "by_race": "race", "by_age": "age_band"}

    # Pre-aggregate to the finest grain because the cube expands each input row eight times.
    base_counts = (
        enrich_stays(open_tables(spark, source), need_admission=True)
        .withColumn("age_band", capped_age_band)
        .groupBy(*dimensions.values())
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    cube = base_counts.cube(*dimensions.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
    rate_30d = (F.col("deaths_30d") / F.col("stays")).alias("rate_30d")
    return cube.select(*dimensions, *dimensions.values(), *count_conditions, rate_30d)


def careunit_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the median length of stay and observed versus expected deaths per care unit.

    A stay's expected risk is the mortality rate across all units for its age band and sepsis
    status. A ``mortality_ratio`` above 1 means more deaths than expected for the case mix.
    """
    tables = open_tables(spark, source)
    unit_keys = ["first_careunit"]
    stays = materialize(
        enrich_stays(
            tables, with_sepsis_flag(tables, tables["icustays"]), need_admission=True
        )
        .withColumns({"age_band": age_band("age"), "died": died_in_hospital()})
        .select(*unit_keys, "age_band", "sepsis", "los", "died")
    )
    stratum_window = Window.partitionBy("age_band", "sepsis")
    outcomes = (
        stays.groupBy(*unit_keys, "age_band", "sepsis")
        .agg(F.count("*").alias("stays"), F.count_if("died").alias("deaths"))
        .withColumn(
            "risk",
            F.sum("deaths").over(stratum_window) / F.sum("stays").over(stratum_window),
        )
        .groupBy(unit_keys)
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("deaths").alias("deaths"),
            F.sum(F.col("stays") * F.col("risk")).alias("expected_deaths"),
        )
        .withColumn("mortality_ratio", F.try_divide("deaths", "expected_deaths"))
    )
    medians = exact_quantiles(stays, unit_keys, "los", {"median_los": 0.5})
    return left_join_null_safe(outcomes, medians, unit_keys)


def sepsis_survival_curve(
    spark: SparkSession, source: Source, follow_up_days: int = 365
) -> DataFrame:
    """Compute daily survival from first ICU admission for patients with and without sepsis.

    Patients whose death is dated before ICU admission are excluded. No one is censored before the
    end of follow-up, so the surviving fraction equals the Kaplan-Meier estimate.
    """
    tables = open_tables(spark, source)
    first_stays = get_first_stays(tables).join(tables["patients"], "subject_id")
    censoring_day = follow_up_days + 1
    deaths_by_day = (
        with_sepsis_flag(tables, first_stays)
        .groupBy(
            "sepsis", F.least(days_to_death(), F.lit(censoring_day)).alias("day_no")
        )
        .count()
        .filter(F.col("day_no") >= 0)
        .groupBy("sepsis")
        .agg(
            F.sum("count").alias("patients"),
            F.map_from_entries(F.collect_list(F.struct("day_no", "count"))).alias(
                "by_day"
            ),
        )
    )
    survivors = F.col("patients") - F.sum("deaths").over(
        Window.partitionBy("sepsis").orderBy("day_no")
    )
    return (
        deaths_by_day.withColumn(
            "day_no", F.explode(F.sequence(F.lit(0), F.lit(follow_up_days)))
        )
        .withColumn("deaths", F.zeroifnull(F.try_element_at("by_day", "day_no")))
        .select(
            "sepsis",
            "day_no",
            (survivors + F.col("deaths")).alias("at_risk"),
            "deaths",
            (survivors / F.col("patients")).alias("survival"),
        )
    )
