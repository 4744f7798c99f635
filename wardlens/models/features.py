"""Features available at the end of the first day of an ICU stay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions import clinical
from wardlens.functions.clinical import VITAL_SIGNS, VitalSign
from wardlens.functions.columns import clip, null_as_false
from wardlens.plans.records import get_chart_rows, filter_to_first_day, enrich_stays
from wardlens.sources import ClinicalTables

TYPICAL_AGE = 65

# Ages above 89 are masked as either 91 or 300; the two values are equivalent.
MASKED_AGE = 91


def first_day_features(tables: ClinicalTables) -> DataFrame:
    """Return every stay with its first-day features.

    The features are the mean plausible value of each of ``VITAL_SIGNS`` (null if there is none),
    ``ventilated``, ``male``, ``model_age`` and ``unit``. Means use decimal arithmetic so that the
    results are identical regardless of partitioning.
    """
    is_vital_sign = F.col("label").isin([sign.label for sign in VITAL_SIGNS.values()])
    chart_events = get_chart_rows(
        tables, is_vital_sign | clinical.is_ventilation(), "label"
    ).select(
        "stay_id",
        "charttime",
        (~is_vital_sign).alias("ventilated"),
        *(_plausible_value(sign).alias(name) for name, sign in VITAL_SIGNS.items()),
    )
    first_day = (
        filter_to_first_day(tables, chart_events, tables["icustays"])
        .groupBy("stay_id")
        .agg(
            F.bool_or("ventilated").alias("ventilated"),
            *(F.avg(name).cast("double").alias(name) for name in VITAL_SIGNS),
        )
    )
    return enrich_stays(
        tables, tables["icustays"].join(first_day, "stay_id", "left")
    ).withColumns(
        {
            "ventilated": null_as_false("ventilated").cast("double"),
            "male": null_as_false(F.col("gender") == "M").cast("double"),
            "model_age": F.coalesce(
                clip("age", 0, MASKED_AGE), F.lit(TYPICAL_AGE)
            ).cast("double"),
            "unit": F.concat_ws(" ", F.lit("unit"), "first_careunit"),
        }
    )


def _plausible_value(sign: VitalSign) -> Column:
    value = F.col("valuenum")
    is_valid = (F.col("label") == sign.label) & value.between(sign.lowest, sign.highest)
    return F.when(is_valid, value.try_cast("decimal(8,4)"))
