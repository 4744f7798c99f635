"""Raw vital sign extracts."""

from pyspark.sql import Column, DataFrame, SparkSession

from wardlens.functions.clinical import is_vital_sign
from wardlens.functions.terms import contains_term
from wardlens.operators.frames import sort_if
from wardlens.operators.joins import flag_matched_keys
from wardlens.plans.records import (
    READING_KEYS,
    STAY_IDS,
    get_chart_rows,
    filter_by_subject,
    with_vital_type,
)
from wardlens.sources import Source, open_tables


def vital_signs(
    spark: SparkSession,
    source: Source,
    subject_id: int | None = None,
    vital_type: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Return charted vital signs with a matching ICU stay, sorted by patient and time by default.

    ``vital_type`` filters to items whose label contains that term. Duplicates, nulls and outliers
    are retained; use ``vital_signs_cleaned`` for cleaned data.
    """
    tables = open_tables(spark, source).needing(
        chartevents="subject_id hadm_id stay_id charttime itemid valuenum valueuom",
        d_items="itemid label category",
        icustays="stay_id",
    )
    events = filter_by_subject(
        get_chart_rows(tables, is_vital_type(vital_type)), subject_id
    )
    flagged_events = flag_matched_keys(
        events, tables["icustays"], "stay_id", "known", READING_KEYS
    )
    vitals = with_vital_type(tables, flagged_events.filter("known")).select(
        *STAY_IDS, "charttime", "itemid", "vital_type", "valuenum", "valueuom"
    )
    return sort_if(ordered, vitals, "subject_id", "charttime")


def is_vital_type(vital_type: str | None) -> Column:
    """Return a predicate for vital sign items whose label contains ``vital_type``.

    If ``vital_type`` is None, all vital signs match, including those with a null label.
    """
    if vital_type is None:
        return is_vital_sign()
    return is_vital_sign() & contains_term("label", vital_type)
