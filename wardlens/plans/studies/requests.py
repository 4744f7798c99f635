"""Tag dictionary entries and patients with the studies that request them.

Search terms are matched against the fixed-size dictionaries, and the resulting tags are joined to
the large tables. Each large table is therefore scanned once, regardless of the number of studies.
"""

from collections import defaultdict
from collections.abc import Callable
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.terms import contains_term
from wardlens.operators.frames import materialize, union_all
from wardlens.operators.joins import (
    MAX_DICTIONARY_BYTES,
    broadcast_if_small,
    estimated_bytes,
    is_under_broadcast_row_limit,
    skew_aware_join,
)
from wardlens.plans.records import DIAGNOSIS_KEYS
from wardlens.sources import ClinicalTables

STUDIES_PER_EXPRESSION = 250


def tag_entries(
    entries: DataFrame, terms: DataFrame, predicate: Callable[[str | None], Column]
) -> list[DataFrame]:
    """Return one row per entry and matching ``study_id``, as one DataFrame per batch of studies.

    ``terms`` holds each study's id and search term. Spark compiles a pattern once only if it is a
    literal, so studies are processed in batches and each batch's terms become one expression.
    """
    studies, results = terms.toLocalIterator(), []
    while (batch := list(islice(studies, STUDIES_PER_EXPRESSION))) or not results:
        ids_by_term = defaultdict(list)
        for study_id, term in batch:
            ids_by_term[term].append(study_id)
        matches = F.array(
            *(F.when(predicate(term), F.lit(ids)) for term, ids in ids_by_term.items())
        )
        study_ids = F.flatten(F.array_compact(matches.cast("array<array<long>>")))
        tagged = entries.withColumn("study_id", F.explode(study_ids))
        results.append(materialize(tagged) if results else tagged)
    return results


def with_matching_studies(tables: ClinicalTables, diagnoses: DataFrame) -> DataFrame:
    """Return one row per diagnosis and ``study_id`` whose term appears in the diagnosis title."""
    entries = tables["d_icd_diagnoses"].dropna(subset="long_title")
    terms = tables["studies"].select("study_id", "diagnosis_term")
    batches = tag_entries(
        entries, terms, lambda term: contains_term("long_title", term)
    )
    tags = union_all(batches).drop("long_title")
    max_tag_bytes = len(batches) * STUDIES_PER_EXPRESSION * estimated_bytes(entries)
    if max_tag_bytes <= MAX_DICTIONARY_BYTES or is_under_broadcast_row_limit(tags):
        return diagnoses.join(F.broadcast(tags), DIAGNOSIS_KEYS)
    return skew_aware_join(diagnoses, tags.hint("merge"), DIAGNOSIS_KEYS)


def group_studies_by_patient(tables: ClinicalTables) -> DataFrame:
    """Collect the ids of the studies that list each ``subject_id`` into ``listed_by``."""
    return (
        _get_study_subjects(tables)
        .groupBy("subject_id")
        .agg(F.collect_set("study_id").alias("listed_by"))
    )


def applicable_study_ids(tables: ClinicalTables) -> Column:
    """Return the studies in a patient's nullable ``listed_by``, plus those with no subject list."""
    restricted_studies = _get_study_subjects(tables).select("study_id").distinct()
    unrestricted_studies = tables["studies"].join(
        restricted_studies, "study_id", "left_anti"
    )
    listed_by = F.coalesce("listed_by", F.array().cast("array<long>"))
    return F.concat(
        listed_by, unrestricted_studies.agg(F.collect_list("study_id")).scalar()
    )


def _get_study_subjects(tables: ClinicalTables) -> DataFrame:
    study_ids = broadcast_if_small(tables["studies"].select("study_id"))
    return tables["study_subjects"].dropna().join(study_ids, "study_id", "left_semi")
