"""Helpers for comparing Spark job output with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardlens.sources import SCHEMAS, ClinicalTables, open_tables


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_sql(folder: Path | str, query: str) -> pa.Table:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).to_arrow_table()


def load_shuffled_tables(spark: SparkSession, folder: str) -> ClinicalTables:
    """Load the folder's tables, shuffled to change their row order and partitioning."""
    tables = open_tables(spark, folder)
    return ClinicalTables(lambda table: tables[table].repartition(3))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order. Uses Arrow to avoid time zone conversion."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: str) -> list:
    return df.toArrow()[column].to_pylist()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame, label: str = "result"
) -> None:
    """Assert that schemas and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    for get_property in (_schema_signature, len):
        got = get_property(actual)
        wanted = get_property(expected)
        assert got == wanted, f"{label}: {got} != {wanted}"
    for got, wanted in zip(
        *(sorted(to_tuples(t), key=_sort_key) for t in (actual, expected))
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{label}: {got} != {wanted}"


def _schema_signature(table: pa.Table) -> list[tuple]:
    """Return column names and types, ignoring engine-specific list element names."""
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> str:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(
        (
            non_floats,
            [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        )
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
