"""Read and register Spark catalog tables in the hospital and ICU namespaces."""

from pyspark.sql import SparkSession

from wardlens.sinks.folders import Folder
from wardlens.sources.schemas import (
    CLINICAL_TABLES,
    SourceError,
    qualified_name,
    require_columns,
)
from wardlens.sources.tables import ClinicalTables, ColumnMapping


def from_catalog(
    spark: SparkSession, hospital: str, icu: str, columns: ColumnMapping | None = None
) -> ClinicalTables:
    """Read catalog tables from the ``hospital`` and ``icu`` namespaces, which may be the same."""
    origin = f"namespaces {hospital} and {icu}"
    return ClinicalTables(
        lambda t: spark.table(qualified_name(t, hospital, icu)), origin, columns
    )


def register_tables(
    spark: SparkSession, location: str, hospital: str, icu: str
) -> ClinicalTables:
    """Register the Parquet tables in a folder as external catalog tables, without copying data.

    Re-registering only replaces the catalog entries. An existing managed table with the same name
    is never dropped.
    """
    paths = {
        table: Folder(spark, location).child(f"{table}.parquet")
        for table in CLINICAL_TABLES
    }
    schemas = {
        table: spark.read.parquet(path.uri).schema for table, path in paths.items()
    }
    names = {table: qualified_name(table, hospital, icu) for table in CLINICAL_TABLES}
    existing_names = [
        name for name in names.values() if spark.catalog.tableExists(name)
    ]
    for table, schema in schemas.items():
        require_columns(table, schema.names)
    for name in existing_names:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise SourceError(f"{name} exists and is not an external table")

    for namespace in {hospital, icu}:
        _create_namespace(spark, namespace)
    for name in existing_names:
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    for table, name in names.items():
        spark.catalog.createTable(name, paths[table].uri, "parquet", schemas[table])
    return from_catalog(spark, hospital, icu)


def _create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a namespace on shared storage, since the default warehouse may be on a local disk."""
    escaped_uri = (
        Folder.fresh(spark, "namespace").uri.replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{escaped_uri}'",
        args={"name": namespace},
    )
