"""A versioned Parquet table with atomic overwrites, appends and upserts."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.operators.joins import estimated_bytes
from wardlens.operators.screening import split_possible_duplicates
from wardlens.sinks.folders import Folder, Location

# Updates up to this size are cheaper to shuffle than to pre-filter for duplicate keys.
MAX_UNSCREENED_BYTES = 8 << 20


@dataclass
class _Version:
    """Table metadata stored in a version file."""

    schema: dict
    key: list[str]
    parts: list[str] = field(default_factory=list)
    progress: object = None


class StoredTable:
    """A table stored as Parquet folders, with numbered version files listing the active ones.

    Every commit writes a new folder and then a version file, so a failure at any point leaves the
    previous version intact. Adding rows writes only those rows. If the table has a ``key``, they
    supersede all older rows with the same (non-null) key. Concurrent writers are not supported.

    If ``schema`` is given, a table that has not been written yet reads as empty.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        max_parts: int = 16,
    ):
        self._folder = folder
        self._key = list(key)
        self._schema = schema
        self._max_parts = max_parts
        self._version_no = 0

    def exists(self) -> bool:
        return self._latest_version_no() > 0

    def progress(self) -> object:
        """Return the progress marker from the latest commit, used to resume a job."""
        version = self._current()
        return version.progress if version else None

    def current_folders(self) -> list[str]:
        """Return the active data folders. Others can be deleted once their readers finish."""
        version = self._current()
        return (
            [self._folder.child(part).uri for part in version.parts] if version else []
        )

    def read(self, with_superseded: bool = False) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame.

        Set ``with_superseded`` to keep superseded rows and skip the deduplication shuffle.
        """
        if version := self._current():
            key = [] if with_superseded else version.key
            return self._combine(version.parts, version.schema, key)
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been stored at {self._folder.uri}")
        return self._folder.spark.read.schema(self._schema).parquet()

    def snapshot(self) -> str:
        """Return the URI of a single Parquet folder of the current rows, writing one if needed."""
        folders = self.current_folders()
        return (
            folders[0]
            if len(folders) == 1
            else self._folder.child(self._write(self.read())).uri
        )

    def replace(self, df: DataFrame) -> None:
        self._commit(_Version(df.schema.jsonValue(), self._key, [self._write(df)]))

    def add(self, df: DataFrame, progress: object = None) -> None:
        """Append or upsert rows, recording ``progress`` (any JSON value) in the same commit."""
        version = self._current() or _Version(df.schema.jsonValue(), self._key)
        version.parts.append(self._write(df))
        version.progress = progress
        if len(version.parts) > self._max_parts:
            self._compact(version)
        self._commit(version)

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Add a streaming micro-batch idempotently, skipping batches that are already committed."""
        last_batch_id = self.progress()
        if last_batch_id is None or batch_id > last_batch_id:
            self.add(df, progress=batch_id)

    def _combine(self, parts: list[str], schema: dict, key: list[str]) -> DataFrame:
        """Merge parts, keeping the latest rows for each key.

        The large base part is only filtered, never ranked. After large updates, rows whose key was
        written only once bypass the shuffle.
        """
        reader = self._folder.spark.read.schema(StructType.fromJson(schema))
        paths = [f"{self._folder.uri}/{part}" for part in parts]
        if len(paths) == 1 or not key:
            return reader.parquet(*paths)
        part_dfs = (
            reader.parquet(p).withColumn("_part", F.lit(i)) for i, p in enumerate(paths)
        )
        candidates = reduce(DataFrame.unionByName, part_dfs)
        unique_dfs = []
        if estimated_bytes(candidates.filter("_part > 0")) > MAX_UNSCREENED_BYTES:
            *unique_dfs, candidates = split_possible_duplicates(candidates, key)
        updates = candidates.filter("_part > 0")
        unchanged = candidates.filter("_part = 0").join(updates, key, "left_anti")
        if len(paths) > 2:
            recency_rank = F.rank().over(
                Window.partitionBy(*key).orderBy(F.desc("_part"))
            )
            updates = updates.withColumn("_age", recency_rank).filter("_age = 1")
        current_dfs = [updates.select(candidates.columns), unchanged, *unique_dfs]
        return reduce(DataFrame.unionByName, current_dfs).drop("_part")

    def _compact(self, version: _Version) -> None:
        """Merge the newest parts into one using size-tiered compaction.

        Starting from the last two parts, each earlier part is included while it is at most twice
        the total size selected so far. A row is therefore rewritten a logarithmic number of times
        over the table's lifetime.
        """
        sizes = [self._folder.child(part).size_in_bytes() for part in version.parts]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted = self._combine(version.parts[start:], version.schema, version.key)
        version.parts[start:] = [self._write(compacted)]

    def _write(self, df: DataFrame) -> str:
        part = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder.uri}/{part}")
        return part

    def _commit(self, version: _Version) -> None:
        name = self._version_file(self._latest_version_no() + 1)
        self._folder.create_text(name, json.dumps(asdict(version)))

    def _current(self) -> _Version | None:
        if version_no := self._latest_version_no():
            return _Version(
                **json.loads(self._folder.read_text(self._version_file(version_no)))
            )
        return None

    def _latest_version_no(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so no directory listing is needed.
        """
        step = 1
        while step:
            if self._folder.child(self._version_file(self._version_no + step)).exists():
                self._version_no += step
                step *= 2
            else:
                step //= 2
        return self._version_no

    @staticmethod
    def _version_file(version_no: int) -> str:
        return f"_versions/{version_no:012d}.json"


def read_table(spark: SparkSession, location: Location) -> DataFrame:
    """Read the current version of the stored table at ``location``."""
    return StoredTable(Folder(spark, location)).read()


def register_view(spark: SparkSession, location: Location, name: str) -> str:
    """Create or replace a catalog view over a table snapshot and return its Parquet folder.

    External tools can read the view or the folder. Call again after a commit to refresh the view.
    """
    snapshot_uri = StoredTable(Folder(spark, location)).snapshot()
    relation = f"parquet.`{snapshot_uri.replace('`', '``')}`"
    quoted_name = ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM {relation}")
    return snapshot_uri


def publish(df: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = StoredTable(folder)
    table.replace(df)
    return table.read()
