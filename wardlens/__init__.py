"""Build research cohorts from hospital and ICU tables with Spark."""

from wardlens.session import build_session
from wardlens.sinks.stored_table import read_table, register_view
from wardlens.sources import (
    ClinicalTables,
    SourceError,
    from_catalog,
    from_files,
    from_frames,
    from_jdbc,
    open_tables,
    register_tables,
)

__all__ = [
    "ClinicalTables",
    "SourceError",
    "build_session",
    "from_catalog",
    "from_files",
    "from_frames",
    "from_jdbc",
    "open_tables",
    "read_table",
    "register_tables",
    "register_view",
]
