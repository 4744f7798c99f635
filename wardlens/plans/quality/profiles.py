"""Ingest tables from a catalog or from delivered files and profile their columns."""

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.frames import union_all
from wardlens.session import map_concurrently
from wardlens.sinks.folders import Folder, Location
from wardlens.sources import (
    CLINICAL_TABLES,
    Source,
    from_files,
    open_tables,
    register_tables,
)


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, total text length and latest time.

    Columns of the same data type are unioned and aggregated together. This is about twice as fast
    as a distinct count per column, for which Spark would expand every row once per column.
    """
    tables = open_tables(spark, source)
    columns, dfs_by_type = [], defaultdict(list)
    for table, area in CLINICAL_TABLES.items():
        for name, dtype in tables[table].dtypes:
            index = len(columns)
            columns.append(
                dict(
                    number=index,
                    area=area,
                    table_name=table,
                    column_name=name,
                    kind=dtype,
                )
            )
            dfs_by_type[dtype].append(
                tables[table].selectExpr(f"{index} AS number", f"{name} AS value")
            )

    stats = union_all(
        _count_values(union_all(dfs), dtype) for dtype, dfs in dfs_by_type.items()
    )
    column_metadata = spark.createDataFrame(pa.Table.from_pylist(columns))
    return column_metadata.join(stats, "number", "left").select(
        "area",
        "table_name",
        "column_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        F.when(F.col("kind") == "string", F.zeroifnull("text_length")).alias(
            "text_length"
        ),
        "latest",
    )


def catalog_report(
    spark: SparkSession,
    location: str,
    hospital: str = "clinical_hosp",
    icu: str = "clinical_icu",
) -> DataFrame:
    """Register a folder's tables in two namespaces and profile their columns through the catalog.

    Afterwards ``from_catalog(spark, hospital, icu)`` can be used as the source of any job.
    """
    tables = register_tables(spark, location, hospital, icu)
    return profile_tables(spark, tables).drop("text_length", "latest")


def load_delivery(
    spark: SparkSession,
    location: str,
    output: Location | None = None,
    format: str = "csv",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the seven tables from delivered files into Parquet and return their column profile.

    All headers are validated before anything is written, and an interrupted load keeps its
    completed tables. ``output`` is tied to one delivery, and can then be the source of any job.
    """
    source_tables = from_files(spark, location, format, options)
    map_concurrently(spark, lambda table: source_tables[table], CLINICAL_TABLES)
    folder = Folder.for_output(spark, output, "tables")
    folder.claim(source=source_tables.origin)

    def load_table(table: str) -> None:
        folder.write_once(f"{table}.parquet", source_tables[table])

    map_concurrently(spark, load_table, CLINICAL_TABLES)
    return profile_tables(spark, folder.uri).drop("area")


def _count_values(df: DataFrame, dtype: str) -> DataFrame:
    aggregates = [
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    ]
    if dtype == "string":
        aggregates.append(
            F.sum(F.length("value") * F.col("count")).alias("text_length")
        )
    if dtype == "timestamp_ntz":
        aggregates.append(F.max("value").alias("latest"))
    return df.groupBy("number", "value").count().groupBy("number").agg(*aggregates)
