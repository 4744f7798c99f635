"""Shared streaming infrastructure: the file source, checkpointing and state management.

Per-stay and per-admission state is kept in Spark's state store. Per-reading state cannot be evicted
by a watermark and would outgrow the state store, so it is persisted to Parquet instead.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.operators.frames import (
    cached,
    filter_by_time_ranges,
    estimate_num_partitions,
)
from wardlens.operators.screening import prefilter_by_shared_keys
from wardlens.sinks.folders import Folder, Location
from wardlens.sinks.stored_table import StoredTable
from wardlens.sources import SCHEMAS, ClinicalTables, Source, open_tables

# Keep state off-heap in RocksDB, and checkpoint only the changes from each micro-batch.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, table: str, input_dir: Location, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(input_dir))


class StreamJob(ABC):
    """Base class for jobs that stream one table and treat the others in ``source`` as static.

    The result and checkpoint are stored under ``output``. A job created with the same directory
    resumes from the checkpoint without losing or duplicating rows.
    """

    follows = "chartevents"

    def __init__(
        self, spark: SparkSession, source: Source, output: Location | None = None
    ):
        self.spark = spark
        self.folder = Folder.for_output(spark, output, type(self).__name__)
        self._tables = open_tables(spark, source)

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query on a stream of the ``follows`` table.

        ``trigger_options`` are passed to ``writeStream.trigger``.
        """
        writer = self._writer(self._tables.replacing(**{self.follows: stream_df}))
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.start(checkpointLocation=self.folder.child("checkpoint").uri)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, tables: ClinicalTables) -> DataStreamWriter:
        """Build the stream writer from ``tables``, one of which is the streaming input."""


class StoredTableJob(StreamJob):
    """A job that writes to a ``StoredTable`` defined by ``columns`` and an optional ``key``."""

    columns: str
    key: list[str] = []

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> StoredTable:
        return StoredTable(self.folder.child("table"), self.key, self.columns)


class AggregatingJob(StoredTableJob):
    """A job that aggregates in Spark's state store and upserts each micro-batch's changed rows.

    Writes are idempotent: a batch replayed after a restart upserts the same rows for the same keys.
    """

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        with _with_default_settings(self.spark, STATE_STORE_DEFAULTS):
            return super().start(stream_df, **trigger_options)

    @abstractmethod
    def _aggregate(self, tables: ClinicalTables) -> DataFrame:
        """Build the streaming aggregation."""

    def _store(self, updates_df: DataFrame, table: StoredTable) -> None:
        table.add(updates_df)

    def _writer(self, tables: ClinicalTables) -> DataStreamWriter:
        table = self._table()
        writer = self._aggregate(tables).writeStream.outputMode("update")
        return writer.foreachBatch(lambda updates_df, _: self._store(updates_df, table))


class ReadingLog:
    """A deduplicated log of a stream's readings, each with the ID of the first batch it was in.

    ``group_keys`` lists the columns to group readings by. The first must be a timestamp.
    """

    def __init__(self, folder: Folder, group_keys: list[str]):
        self._table = StoredTable(folder)
        self._group = group_keys

    @contextmanager
    def groups_touched(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the distinct logged and new readings for the batch's groups, with ``is_new``.

        Only files near the batch's timestamps are scanned. New readings are appended to the log
        when the context exits, and replaying the batch flags the same readings as new.

        Readings are range-partitioned once by the group keys, so aggregating by those keys needs
        no further shuffle and each log file covers its own time range.
        """
        readings_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        is_new = F.col("batch_id") == batch_id
        with ExitStack() as stack:
            if self._table.exists():
                pruned_df = filter_by_time_ranges(
                    self._table.read(), batch_df, self._group[0]
                )
                logged_df, incoming_df = stack.enter_context(
                    prefilter_by_shared_keys(pruned_df, batch_df, self._group)
                )
                affected_keys_df = incoming_df.select(self._group).distinct()
                readings_df = readings_df.unionByName(
                    logged_df.join(affected_keys_df, self._group, "left_semi")
                )
            partitioned_df = readings_df.repartitionByRange(
                estimate_num_partitions(batch_df), *self._group
            )
            deduped_df = partitioned_df.groupBy(batch_df.columns).agg(
                F.min("batch_id").alias("batch_id")
            )
            stack.enter_context(cached(deduped_df))
            yield deduped_df.select(*batch_df.columns, is_new.alias("is_new"))
            self._table.add_batch(deduped_df.filter(is_new), batch_id)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset session configs, for queries started in the context."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
