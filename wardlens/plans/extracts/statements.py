"""Ad hoc SQL over source tables, for queries that the built-in jobs do not cover."""

import logging
import re
from collections.abc import Mapping, Sequence
from contextlib import ExitStack, suppress

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.terms import like_pattern
from wardlens.operators.joins import broadcast_if_small
from wardlens.sources import SCHEMAS, Source, SourceError, open_tables
from wardlens.sources.schemas import with_declared_types

DICTIONARY_TABLES = ("d_icd_diagnoses", "d_items")

CHARTING_BY_OUTCOME_SQL = """
    WITH diagnosed AS (
        SELECT DISTINCT hadm_id
        FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
        WHERE long_title ILIKE :pattern
    ),
    cohort AS (
        SELECT stay_id, gender, hospital_expire_flag
        FROM diagnosed
        JOIN admissions USING (hadm_id)
        JOIN icustays USING (hadm_id)
        LEFT JOIN patients ON patients.subject_id = icustays.subject_id
    ),
    charted AS (
        SELECT stay_id, category, count(*) AS chart_rows
        FROM chartevents JOIN d_items USING (itemid)
        GROUP BY stay_id, category
    )
    SELECT gender, hospital_expire_flag, category, sum(chart_rows) AS chart_rows, count(*) AS stays
    FROM cohort JOIN charted USING (stay_id)
    GROUP BY gender, hospital_expire_flag, category
"""


def run_sql(
    spark: SparkSession,
    source: Source,
    statement: str,
    values: Mapping | Sequence | None = None,
) -> DataFrame:
    """Run a Spark SQL statement that can reference any source table by name.

    ``values`` are bound to ``:name`` or ``?`` parameter markers and are never parsed as SQL. Only
    the referenced tables and columns are required, and they need not have a declared schema. Tables
    are registered as temporary views during analysis, replacing session views of the same name.
    """
    tables = open_tables(spark, source)
    registered_views = set()
    sql_args = dict(values) if isinstance(values, Mapping) else list(values or ())

    def register_view(table: str) -> None:
        df = with_declared_types(table, tables.as_stored(table))
        (
            broadcast_if_small(df) if table in DICTIONARY_TABLES else df
        ).createOrReplaceTempView(table)
        cleanup.callback(spark.catalog.dropTempView, table)
        registered_views.add(table)

    # Register known names up front: Spark won't report a table as missing if the session shadows it.
    known_tables = {
        *SCHEMAS,
        *(row.tableName for row in spark.sql("SHOW TABLES").collect()),
    }
    referenced_tables = known_tables.intersection(
        re.findall(r"\w+", f"{statement} {sql_args}".lower())
    )
    tables.opening(*referenced_tables)
    with ExitStack() as cleanup:
        query_logger = PySparkLogger.getLogger("SQLQueryContextLogger")
        query_logger.addFilter(_is_not_missing_table_error)
        cleanup.callback(query_logger.removeFilter, _is_not_missing_table_error)
        for table in referenced_tables:
            with suppress(SourceError):
                register_view(table)
        while True:
            try:
                return spark.sql(statement, args=sql_args)
            except AnalysisException as error:
                error_params = error.getMessageParameters() or {}
                missing_table = error_params.get("relationName", "").strip("`").lower()
                if (
                    not missing_table.isidentifier()
                    or missing_table in registered_views
                ):
                    raise
            register_view(missing_table)


def charting_by_outcome(
    spark: SparkSession, source: Source, term: str = "failure"
) -> DataFrame:
    """Count chart rows and stays for a diagnosis term by gender, outcome and item category."""
    return run_sql(
        spark, source, CHARTING_BY_OUTCOME_SQL, {"pattern": like_pattern(term)}
    )


def _is_not_missing_table_error(record: logging.LogRecord) -> bool:
    """Filter out missing-table error logs, since ``run_sql`` registers the table and retries."""
    return "TABLE_OR_VIEW_NOT_FOUND" not in record.getMessage()
