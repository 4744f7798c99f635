"""Incremental sessionization of ventilation events, including arbitrarily late ones."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardlens.functions.clinical import VENTILATION_GAP
from wardlens.operators.sessions import merge_spans, aggregate_slice_spans
from wardlens.plans.extracts.ventilation import spans_to_periods, ventilation_events
from wardlens.plans.records import STAY_IDS
from wardlens.sinks.folders import Folder
from wardlens.sinks.stored_table import StoredTable
from wardlens.sources import ClinicalTables
from wardlens.streaming.base import StreamJob

RUN_COLUMNS = "subject_id long, hadm_id long, stay_id long, start timestamp_ntz, end timestamp_ntz"


class VentilationSessionTable:
    """A stored table of ventilation sessions, updated without reprocessing earlier events.

    A session's start and end are enough to extend it or merge it with another when new events
    arrive. Sessions too short to report are stored too, as they may grow. Updates are idempotent.
    """

    def __init__(self, folder: Folder, gap: timedelta = VENTILATION_GAP):
        self._runs = StoredTable(folder, STAY_IDS, RUN_COLUMNS)
        self._gap = gap

    def read(self) -> DataFrame:
        return spans_to_periods(self._runs.read())

    def apply(self, events_df: DataFrame) -> None:
        """Merge ``ventilation_events`` rows, replacing sessions only for the affected stays."""
        spans_df = aggregate_slice_spans(events_df, STAY_IDS, "charttime", self._gap)
        if self._runs.exists():
            # Superseded spans are contained in current ones, so there is no need to filter them.
            existing_df = self._runs.read(with_superseded=True)
            affected_stays_df = spans_df.select(STAY_IDS).distinct()
            spans_df = spans_df.unionByName(
                existing_df.join(affected_stays_df, STAY_IDS, "left_semi")
            )
        self._runs.add(merge_spans(spans_df, STAY_IDS, self._gap))

    def refresh(self, events_df: DataFrame) -> DataFrame:
        """Apply events and return a diff that labels each session as kept, removed or added."""
        before_df = self.read()
        self.apply(events_df)
        combined_df = before_df.withColumn("status", F.lit("removed")).unionByName(
            self.read().withColumn("status", F.lit("added"))
        )
        status = F.when(F.count("*") > 1, "kept").otherwise(F.max("status"))
        return combined_df.groupBy(before_df.columns).agg(status.alias("status"))


class VentilationSessionsStream(StreamJob):
    """Stream chart events into a ``VentilationSessionTable``, which is the job's only state."""

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> VentilationSessionTable:
        return VentilationSessionTable(self.folder.child("table"))

    def _writer(self, tables: ClinicalTables) -> DataStreamWriter:
        table = self._table()
        events_df = ventilation_events(self.spark, tables)
        return events_df.writeStream.foreachBatch(
            lambda batch_df, _: table.apply(batch_df)
        )
