"""JDBC source that reads database tables over parallel connections."""

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.schemas import SourceError, qualified_name
from wardlens.sources.tables import ClinicalTables, ColumnMapping

# Range partition column for each table. chartevents is partitioned by time because it can be
# heavily skewed by stay. Unlisted tables are small enough to read over a single connection.
PARTITION_COLUMNS = {
    "patients": "subject_id",
    "admissions": "hadm_id",
    "diagnoses_icd": "hadm_id",
    "icustays": "stay_id",
    "chartevents": "charttime",
    "study_subjects": "subject_id",
    "transfers": "transfer_id",
}

# Candidate bounds probed per query, and the allowed error of a bound relative to partition size.
PROBES_PER_STATEMENT = 64
BOUNDARY_TOLERANCE = 0.25

PartitionValue = int | datetime


def from_jdbc(
    spark: SparkSession,
    url: str,
    schema: str,
    icu_schema: str | None = None,
    user: str | None = None,
    password: str | None = None,
    connections: int = 8,
    options: Mapping[str, str] | None = None,
    columns: ColumnMapping | None = None,
) -> ClinicalTables:
    """Open the tables in the database at ``url``, using ``icu_schema`` for ICU tables if given.

    Column projections and patient and item filters are pushed down to the database. Reads are
    partitioned so that each connection fetches roughly the same number of rows.
    """
    credentials = {"user": user, "password": password}
    properties = {
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        **{name: value for name, value in credentials.items() if value is not None},
        **(options or {}),
    }

    def read_table(table: str) -> DataFrame:
        full_name = qualified_name(table, schema, icu_schema or schema)
        try:
            unpartitioned_df = spark.read.jdbc(url, full_name, properties=properties)
        except (AnalysisException, Py4JJavaError) as error:
            raise SourceError(
                f"cannot open table {full_name} at {sanitize_jdbc_url(url)}"
            ) from error
        declared_column = PARTITION_COLUMNS.get(table, "")
        source_column = (
            (columns or {}).get(table, {}).get(declared_column, declared_column).lower()
        )
        columns_by_lowercase = {
            column.lower(): column for column in unpartitioned_df.columns
        }
        if source_column not in columns_by_lowercase or connections < 2:
            return unpartitioned_df
        column = _quote_identifier(spark, url, columns_by_lowercase[source_column])

        def query_aggregates(*aggregates: str) -> Sequence:
            select_list = ", ".join(
                f"{expr} AS a{i}" for i, expr in enumerate(aggregates)
            )
            subquery = f"(SELECT {select_list} FROM {full_name}) answers"
            return spark.read.jdbc(url, subquery, properties=properties).first()

        def count_below(values: Sequence[PartitionValue]) -> Sequence[int]:
            return query_aggregates(
                *(
                    f"COUNT(CASE WHEN {column} < {_to_sql_literal(v)} THEN 1 END)"
                    for v in values
                )
            )

        min_value, max_value, row_count = query_aggregates(
            f"MIN({column})", f"MAX({column})", f"COUNT({column})"
        )
        if min_value == max_value:
            return unpartitioned_df
        bounds = compute_partition_bounds(
            min_value, max_value, row_count, connections, count_below
        )
        predicates = build_range_predicates(column, bounds)
        return spark.read.jdbc(
            url, full_name, predicates=predicates, properties=properties
        )

    origin = f"schemas {schema} and {icu_schema or schema} at {sanitize_jdbc_url(url)}"
    return ClinicalTables(read_table, origin, columns)


def sanitize_jdbc_url(url: str) -> str:
    """Strip credentials and other properties from a JDBC URL, keeping the host and database."""
    address, *params = re.split(r"[?;&]", url)
    safe_params = [
        p for p in params if re.match(r"(?i)(database|db|server|instance)(name)?=", p)
    ]
    return ";".join([re.sub(r"^(jdbc:[^:]*:).*@", r"\1", address), *safe_params])


def compute_partition_bounds(
    min_value: PartitionValue,
    max_value: PartitionValue,
    row_count: int,
    num_partitions: int,
    count_below: Callable[[Sequence[PartitionValue]], Sequence[int]],
) -> list[PartitionValue]:
    """Return ``num_partitions - 1`` bounds that split the rows as evenly as ties allow.

    An interval containing a target quantile is subdivided while it has too many rows. Uniform
    data needs one ``count_below`` call, and an extreme outlier adds one or two more.
    """
    target_ranks = [
        int(row_count) * i / num_partitions for i in range(1, num_partitions)
    ]
    ranks = {min_value: 0, max_value: int(row_count)}
    while True:
        oversized_ranges = [
            (low, high)
            for low, high in pairwise(sorted(ranks))
            if ranks[high] - ranks[low] > max(BOUNDARY_TOLERANCE * target_ranks[0], 1)
            and any(ranks[low] < target < ranks[high] for target in target_ranks)
        ]
        steps = max(PROBES_PER_STATEMENT // max(len(oversized_ranges), 1), 2)
        candidates = {
            low + (high - low) * i // steps
            for low, high in oversized_ranges
            for i in range(steps)
        }
        if not (probes := sorted(candidates - ranks.keys())):
            return [
                min(sorted(ranks), key=lambda v: abs(ranks[v] - target))
                for target in target_ranks
            ]
        ranks.update(zip(probes, map(int, count_below(probes))))


def build_range_predicates(column: str, bounds: Sequence[PartitionValue]) -> list[str]:
    """Build disjoint predicates that cover every row, including nulls and out-of-range values."""
    literals = [_to_sql_literal(bound) for bound in bounds]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *(
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(literals)
        ),
        f"{column} >= {literals[-1]}",
    ]


def _to_sql_literal(value: PartitionValue) -> str:
    return (
        f"{{ts '{value.isoformat(' ')}'}}"
        if isinstance(value, datetime)
        else str(value)
    )


def _quote_identifier(spark: SparkSession, url: str, column: str) -> str:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(
        column
    )
