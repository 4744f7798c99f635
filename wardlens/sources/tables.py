"""The set of input tables that every job works on."""

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.joins import heavy_keys
from wardlens.session import map_concurrently
from wardlens.sources.schemas import (
    SCHEMAS,
    MissingTable,
    SourceError,
    conform_to_schema,
    rename,
)

# Per table, the source's own name for each declared column that it calls otherwise.
ColumnMapping = Mapping[str, Mapping[str, str]]


class ClinicalTables:
    """The input tables by name, each opened and checked against its schema on first use.

    ``origin`` tells sources apart, so that a resumed job never mixes two. It holds no secrets.
    Tables without one are taken to differ from all others.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        origin: str | None = None,
        columns: ColumnMapping | None = None,
    ):
        self.origin = origin or f"unnamed frames {uuid.uuid4().hex}"
        if columns:
            self.origin += (
                f" with columns {json.dumps(columns, sort_keys=True, default=dict)}"
            )
        self._read = read
        self._columns = columns or {}
        self._stored: dict[str, DataFrame] = {}
        self._conformed: dict[str, DataFrame] = {}
        self._heavy: dict[str, dict[str, DataFrame]] = {table: {} for table in SCHEMAS}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise SourceError(
                f"unknown table {table!r}; choose from {', '.join(SCHEMAS)}"
            )
        if table not in self._conformed:
            self._conformed[table] = conform_to_schema(table, self.as_stored(table))
        return self._conformed[table]

    def as_stored(self, table: str) -> DataFrame:
        """Any table of the source, declared or not, with its columns mapped but not checked."""
        if table not in self._stored:
            try:
                self._stored[table] = rename(
                    self._read(table), self._columns.get(table, {})
                )
            except AnalysisException as error:
                if error.getCondition() in (
                    "PATH_NOT_FOUND",
                    "TABLE_OR_VIEW_NOT_FOUND",
                ):
                    raise MissingTable(table) from error
                raise
        return self._stored[table]

    def opening(self, *tables: str) -> "ClinicalTables":
        """Open tables side by side, as each schema takes a job. A missing one fails only on use."""
        closed = [table for table in tables if table not in self._stored]
        if len(closed) > 1:
            with suppress(SourceError):
                map_concurrently(SparkSession.active(), self.as_stored, closed)
        return self

    def needing(self, **columns: str) -> "ClinicalTables":
        """The tables for a job that reads only some columns, given per table with blanks between.

        Only those are demanded of the source. Any other that it lacks is null.
        """
        self.opening(*columns)
        frames = {
            t: conform_to_schema(t, self.as_stored(t), names.split())
            for t, names in columns.items()
        }
        narrowed = self.replacing(self.origin, **frames)
        narrowed._heavy = self._heavy
        return narrowed

    def replacing(
        self, origin: str | None = None, **frames: DataFrame
    ) -> "ClinicalTables":
        """The same tables with some swapped, for instance for a stream or for one delivery."""
        swapped = ClinicalTables(self.as_stored, origin)
        swapped._stored = {**self._stored, **frames}
        swapped._heavy.update(
            {t: keys for t, keys in self._heavy.items() if t not in frames}
        )
        return swapped

    def heavy_keys(self, table: str, key: str) -> DataFrame:
        """A column's heaviest values, counted once for all joins and jobs on these tables."""
        if key not in self._heavy[table]:
            self._heavy[table][key] = heavy_keys(self[table], key)
        return self._heavy[table][key]


def from_frames(origin: str | None = None, **frames: DataFrame) -> ClinicalTables:
    """Tables that the caller already holds. Only those that a job reads need be given.

    To resume a job in a later session, name the data in ``origin`` both times.
    """

    def read(table: str) -> DataFrame:
        if table not in frames:
            raise MissingTable(table)
        return frames[table]

    return ClinicalTables(read, origin)
