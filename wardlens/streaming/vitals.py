"""Streaming jobs that derive vital signs from chart events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardlens.functions import clinical
from wardlens.functions.times import HOUR, time_bucket_start
from wardlens.operators.joins import matching
from wardlens.plans.extracts.vital_signs import vital_signs
from wardlens.plans.records import (
    NORMAL_RANGE,
    SERIES_KEYS,
    get_readings_by_label,
    get_vital_readings,
    with_vital_type,
)
from wardlens.sinks.stored_table import StoredTable
from wardlens.sources import SCHEMAS, ClinicalTables
from wardlens.streaming.base import AggregatingJob, ReadingLog, StoredTableJob


class VitalSignsStream(StoredTableJob):
    """Append the ``vital_signs`` extract to a table as chart events arrive.

    The job is stateless. Each micro-batch runs the extract on the stays it references, reusing the
    extract's skew handling for hot stays. A batch replayed after a restart is not appended twice.
    """

    columns = (
        "subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, itemid long, "
        "vital_type string, valuenum double, valueuom string"
    )

    def _writer(self, tables: ClinicalTables) -> DataStreamWriter:
        table = self._table()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stays_df = matching(tables.as_stored("icustays"), batch_df, ["stay_id"])
            batch_tables = tables.replacing(chartevents=batch_df, icustays=stays_df)
            table.add_batch(
                vital_signs(self.spark, batch_tables, ordered=False), batch_id
            )

        stream_df = tables["chartevents"].drop("storetime", "valuetext")
        return stream_df.writeStream.foreachBatch(process_batch)


class LatestVitalsStream(AggregatingJob):
    """Track the latest value of each vital sign per stay, classified as low, high or normal."""

    key = SERIES_KEYS
    columns = (
        "stay_id long, itemid long, vital_type string, charttime timestamp_ntz, valuenum double, "
        "status string"
    )

    def _aggregate(self, tables: ClinicalTables) -> DataFrame:
        latest_df = (
            get_vital_readings(tables)
            .groupBy(SERIES_KEYS)
            .agg(clinical.select_reading_by_precedence("charttime").alias("reading"))
            .select(*SERIES_KEYS, "reading.*")
        )
        return with_vital_type(tables, latest_df, *NORMAL_RANGE).select(
            *SERIES_KEYS,
            "vital_type",
            "charttime",
            "valuenum",
            clinical.range_status().alias("status")
        )


class HourlyVitalsStream(StoredTableJob):
    """Compute the count, min, mean and max of each vital sign per stay and clock hour.

    Resent readings are deduplicated. Readings stored more than a day after they were observed go to
    a separate late-data table. Lateness is based on ``storetime``, not on stream arrival time.
    """

    key = ["hour_start", *SERIES_KEYS]
    columns = (
        "stay_id long, itemid long, hour_start timestamp_ntz, readings long, min_value double, "
        "mean_value double, max_value double"
    )

    def read_late(self) -> DataFrame:
        """Return the late chart events that were excluded from the aggregates."""
        return self._late().read()

    def _late(self) -> StoredTable:
        return StoredTable(self.folder.child("late"), schema=SCHEMAS["chartevents"])

    def _writer(self, tables: ClinicalTables) -> DataStreamWriter:
        table, late_table = self._table(), self._late()
        reading_log = ReadingLog(self.folder.child("readings"), self.key)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            late_table.add_batch(batch_df.filter(clinical.is_late()), batch_id)
            on_time_df = batch_df.filter(~clinical.is_late()).select(
                "charttime",
                *SERIES_KEYS,
                "valuenum",
                time_bucket_start("charttime", HOUR).alias("hour_start")
            )
            with reading_log.groups_touched(on_time_df, batch_id) as readings_df:
                hourly_df = readings_df.groupBy(*SERIES_KEYS, "hour_start").agg(
                    F.count("*").alias("readings"),
                    F.min("valuenum").alias("min_value"),
                    F.avg("valuenum").alias("mean_value"),
                    F.max("valuenum").alias("max_value"),
                )
                table.add_batch(hourly_df, batch_id)

        return get_vital_readings(tables).writeStream.foreachBatch(process_batch)


class ShockIndexStream(StoredTableJob):
    """Emit an alert when heart rate is at or above systolic pressure for the same stay and time.

    The two readings may arrive arbitrarily far apart. Each alert is appended once, by the batch
    that completes the pair, and is not retracted by later corrections.
    """

    columns = (
        "stay_id long, charttime timestamp_ntz, heart_rate double, systolic_pressure double, "
        "shock_index double"
    )

    def _writer(self, tables: ClinicalTables) -> DataStreamWriter:
        table = self._table()
        reading_log = ReadingLog(
            self.folder.child("readings"), ["charttime", "stay_id"]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with reading_log.groups_touched(batch_df, batch_id) as readings_df:
                table.add_batch(_detect_new_alerts(readings_df), batch_id)

        labels = {
            "heart_rate": clinical.HEART_RATE,
            "systolic_pressure": clinical.SYSTOLIC_PRESSURE,
        }
        positive_df = get_readings_by_label(tables, labels).filter(
            F.coalesce(*labels) > 0
        )
        return positive_df.writeStream.foreachBatch(process_batch)


def _detect_new_alerts(readings_df: DataFrame) -> DataFrame:
    join_keys = ["stay_id", "charttime"]
    heart_rate_df = readings_df.selectExpr(
        *join_keys, "heart_rate", "is_new AS new_rate"
    )
    systolic_df = readings_df.selectExpr(
        *join_keys, "systolic_pressure", "is_new AS new_pressure"
    )
    return (
        heart_rate_df.join(systolic_df, join_keys)
        .filter("heart_rate >= systolic_pressure AND (new_rate OR new_pressure)")
        .withColumn("shock_index", F.col("heart_rate") / F.col("systolic_pressure"))
        .drop("new_rate", "new_pressure")
    )
