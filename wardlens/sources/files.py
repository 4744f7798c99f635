"""Read tables from files or any other Spark data source."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlens.sources.schemas import get_source_column_types
from wardlens.sources.tables import ClinicalTables, ColumnMapping

# Options for standard database CSV exports: a header, doubled quotes, multiline quoted values, an
# empty field for null and "" for an empty string. Spark only distinguishes the last two if
# nullValue never occurs in the data. Multiline CSV is not splittable, so supply large tables as
# multiple files.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
DEFAULT_OPTIONS = {"csv": CSV_OPTIONS, "json": {"mode": "FAILFAST"}}


def from_files(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    columns: ColumnMapping | None = None,
) -> ClinicalTables:
    """Read each table from the file or folder at ``<location>/<table>.<format>``.

    For a different layout, or a warehouse connector that takes table names, include a ``{table}``
    placeholder in ``location``. CSV and JSON columns are parsed with their declared types,
    defaulting to string. A malformed value fails the job.
    """
    location, format = str(location), format.lower()
    if "{table}" not in location:
        location = f"{location.rstrip('/')}/{{table}}.{format}"
    reader_options = {**DEFAULT_OPTIONS.get(format, {}), **(options or {})}

    def load_table(table: str) -> DataFrame:
        path = location.replace("{table}", table)
        reader = spark.read.format(format).options(**reader_options)
        column_types = get_source_column_types(table, (columns or {}).get(table, {}))
        if format == "csv":
            reader = reader.option(
                "lineSep",
                reader_options.get("lineSep") or _detect_line_separator(spark, path),
            )
            column_names = reader.load(path, inferSchema=False).columns
        elif format == "json":
            column_names = _infer_json_columns(spark, path) or list(column_types)
        else:
            return reader.load(path)
        # CSV fields are matched by position, so the schema must follow the header's column order.
        fields = [
            StructField(name, column_types.get(name.lower(), StringType()))
            for name in column_names
        ]
        return reader.schema(StructType(fields)).load(path)

    return ClinicalTables(load_table, f"{format} at {location}", columns)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line separator. Parser auto-detection rewrites line endings in values."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _infer_json_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer column names from the distinct keys of all records, since JSON Lines has no header."""
    keys = (
        spark.read.text(path).select(F.explode(F.json_object_keys("value"))).distinct()
    )
    return sorted(key for (key,) in keys.collect())
