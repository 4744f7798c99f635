"""Current chart values, upserted from deliveries of new, duplicate and corrected rows."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.operators.frames import filter_by_time_ranges, estimate_num_partitions
from wardlens.operators.joins import matching
from wardlens.operators.screening import prefilter_by_shared_keys
from wardlens.plans.records import READING_KEYS
from wardlens.sinks.folders import Folder
from wardlens.sinks.stored_table import StoredTable
from wardlens.sources.schemas import SCHEMAS, SourceError, conform_to_schema

# Deduplication keeps the row that sorts highest by these columns. This is a total order, so
# out-of-order or duplicate deliveries cannot change the result.
PRECEDENCE_COLUMNS = [
    "storetime",
    "valuenum",
    "valuetext",
    "valueuom",
    "subject_id",
    "hadm_id",
]

COLUMNS = [
    "stay_id",
    "itemid",
    "charttime",
    "subject_id",
    "hadm_id",
    "storetime",
    "valuetext",
    "valuenum",
    "valueuom",
]


class ChartValueTable:
    """A stored table of the latest chart event by ``storetime`` per stay, item and chart time."""

    def __init__(self, folder: Folder):
        schema = StructType([SCHEMAS["chartevents"][column] for column in COLUMNS])
        self._table = StoredTable(folder.child("table"), READING_KEYS, schema)
        self._quarantine = folder.child("quarantine")

    def read(self) -> DataFrame:
        return self._table.read()

    def merged(self) -> dict[str, str]:
        """Return the fingerprint of each merged delivery, keyed by delivery name."""
        return self._table.progress() or {}

    def read_quarantine(self) -> DataFrame:
        """Return the rows quarantined for a null ``charttime`` across all merged deliveries."""
        paths = [
            self._quarantine.child(fingerprint).uri
            for fingerprint in self.merged().values()
        ]
        return self._quarantine.spark.read.schema(SCHEMAS["chartevents"]).parquet(
            *paths
        )

    def merge(self, name: str, delivery_df: DataFrame) -> None:
        """Merge a delivery atomically, skipping it if it has already been merged.

        After an interruption, resubmit all deliveries; only the unfinished ones are merged. Reusing
        a name with different rows raises ``SourceError``, since skipping it would lose data.
        """
        delivery_df = conform_to_schema("chartevents", delivery_df)
        merged = self.merged()
        fingerprint = _fingerprint(name, delivery_df)
        if merged.get(name) == fingerprint:
            return
        if name in merged:
            raise SourceError(f"delivery {name} was already merged, with other rows")
        self._quarantine.write_once(
            fingerprint, delivery_df.filter(F.col("charttime").isNull())
        )

        valid_df = delivery_df.dropna(subset="charttime").withColumn(
            "stored", F.lit(False)
        )
        num_partitions = estimate_num_partitions(valid_df)
        progress = {**merged, name: fingerprint}
        if not self._table.exists():
            self._table.add(_select_rows_to_upsert(valid_df, num_partitions), progress)
            return
        # Superseded rows have lower precedence, so there is no need to filter them out first.
        pruned_df = filter_by_time_ranges(
            self._table.read(with_superseded=True), valid_df, "charttime"
        )
        with prefilter_by_shared_keys(pruned_df, valid_df, READING_KEYS) as (
            existing_df,
            incoming_df,
        ):
            matched_df = matching(existing_df, incoming_df, READING_KEYS).withColumn(
                "stored", F.lit(True)
            )
            self._table.add(
                _select_rows_to_upsert(
                    valid_df.unionByName(matched_df), num_partitions
                ),
                progress,
            )


def _select_rows_to_upsert(candidates_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the highest-precedence row per stay, item and chart time, unless already ``stored``.

    A single range shuffle co-locates rows with the same key and gives each file its own time range,
    so that later deliveries can skip most files.
    """
    grouped = candidates_df.repartitionByRange(num_partitions, *READING_KEYS).groupBy(
        READING_KEYS
    )
    latest_df = grouped.agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS, "stored")).alias("winner")
    )
    updates_df = (
        latest_df.select(*READING_KEYS, "winner.*")
        .filter(~F.col("stored"))
        .select(COLUMNS)
    )
    return updates_df.sortWithinPartitions(READING_KEYS)


def _fingerprint(name: str, df: DataFrame) -> str:
    """Hash a delivery's name and rows, independent of row order."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
        "decimal(28, 0)"
    )
    return sha256(f"{name} {df.agg(F.sum(row_hash)).first()[0]}".encode()).hexdigest()[
        :32
    ]
