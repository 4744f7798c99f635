"""Validation, deduplication and unit normalisation of vital signs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import (
    is_plausible,
    is_vital_sign,
    select_reading_by_precedence,
)
from wardlens.functions.columns import null_as_false, is_finite
from wardlens.operators.joins import flag_matched_keys
from wardlens.plans.records import (
    READING_KEYS,
    SERIES_KEYS,
    get_chart_rows,
    with_vital_type,
)
from wardlens.session import map_concurrently
from wardlens.sinks.folders import Folder, Location
from wardlens.sinks.stored_table import publish
from wardlens.sources import Source, open_tables

FAHRENHEIT, CELSIUS = "°F", "°C"


def vital_signs_cleaned(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Return one valid value per stay, item and chart time, with temperatures in °C.

    Deduplication keeps the latest correction, and ``versions`` counts the valid rows for each key.
    The result overwrites the ``cleaned`` table under ``output``, and rejected rows, each with a
    ``reason``, overwrite the ``quarantine`` table. Together they account for every vital-sign row.
    """
    tables = open_tables(spark, source)
    chart_rows = get_chart_rows(tables, is_vital_sign(), "unitname")
    flagged = flag_matched_keys(
        chart_rows, tables["icustays"], "stay_id", "known_stay", READING_KEYS
    )
    validated = flagged.withColumn("reason", _rejection_reason())

    rejected = validated.dropna(subset="reason").select(
        *tables["chartevents"].columns, "reason"
    )
    deduplicated = (
        validated.filter(F.col("reason").isNull())
        .groupBy(READING_KEYS)
        .agg(
            select_reading_by_precedence()["valuenum"].alias("valuenum"),
            F.count("*").alias("versions"),
        )
    )
    value, unit = F.col("valuenum"), F.col("unitname")
    cleaned = with_vital_type(tables, deduplicated, "unitname").select(
        *SERIES_KEYS,
        "charttime",
        F.when(unit == FAHRENHEIT, (value - 32) * 5 / 9)
        .otherwise(value)
        .alias("clean_value"),
        F.when(unit == FAHRENHEIT, CELSIUS).otherwise(unit).alias("unit"),
        "versions",
    )

    folder = Folder.for_output(spark, output, "vital-signs")
    results = {"cleaned": cleaned, "quarantine": rejected}
    return map_concurrently(
        spark, lambda name: publish(results[name], folder.child(name)), results
    )[0]


def _rejection_reason() -> Column:
    """Return the reason for a row's first failed validation check, or null if it is valid."""
    return (
        F.when(~F.col("known_stay"), "unknown_stay")
        .when(F.col("charttime").isNull(), "no_time")
        .when(~null_as_false(is_finite("valuenum")), "no_value")
        .when(~is_plausible(), "implausible")
        .when(F.lower(F.trim("valueuom")) != F.lower(F.trim("unitname")), "wrong_unit")
    )
