"""Input table sources: files, a catalog, a JDBC database or caller-supplied DataFrames."""

import inspect
from collections.abc import Mapping
from os import PathLike

from pyspark.sql import SparkSession

from wardlens.sources.catalog import from_catalog, register_tables
from wardlens.sources.files import from_files
from wardlens.sources.jdbc import from_jdbc
from wardlens.sources.schemas import CLINICAL_TABLES, SCHEMAS, SourceError
from wardlens.sources.tables import ClinicalTables, from_frames

__all__ = [
    "CLINICAL_TABLES",
    "SCHEMAS",
    "ClinicalTables",
    "Source",
    "SourceError",
    "from_catalog",
    "from_files",
    "from_frames",
    "from_jdbc",
    "open_tables",
    "register_tables",
]

Source = ClinicalTables | str | PathLike | Mapping

SOURCE_KINDS = {"files": from_files, "catalog": from_catalog, "jdbc": from_jdbc}


def open_tables(spark: SparkSession, source: Source) -> ClinicalTables:
    """Resolve a job's ``source`` argument to a ``ClinicalTables`` instance.

    ``source`` can be a folder of Parquet tables, an existing ``ClinicalTables``, or a mapping with
    a ``kind`` key plus the arguments for ``from_files``, ``from_catalog`` or ``from_jdbc``.
    """
    if isinstance(source, ClinicalTables):
        return source
    if not isinstance(source, Mapping):
        source = {"kind": "files", "location": source}
    settings = {
        name: value for name, value in source.items() if value not in (None, "")
    }
    kind = settings.pop("kind", None)
    if kind not in SOURCE_KINDS:
        raise SourceError(
            f"unknown kind of source {kind!r}; choose from {', '.join(SOURCE_KINDS)}"
        )
    try:
        inspect.signature(SOURCE_KINDS[kind]).bind(spark, **settings)
    except TypeError as error:
        raise SourceError(f"wrong settings for a {kind} source: {error}") from None
    return SOURCE_KINDS[kind](spark, **settings)
