"""Folder operations on any Hadoop-compatible file system. This module never deletes files."""

import json
import tempfile
import uuid
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

Location = str | PathLike

SUCCESS_MARKER = "_SUCCESS"
ARGUMENTS_FILE = "_arguments.json"


def shared_location(spark: SparkSession) -> str:
    """Return the shared working folder, and use it as the checkpoint directory if none is set.

    Only local mode falls back to a temporary folder. On a cluster, set ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not location:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        location = tempfile.mkdtemp(prefix="wardlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(location)
    return location


class Folder:
    """A Hadoop path wrapper with basic file operations. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Return a new, unique location in the shared working folder."""
        return cls(spark, f"{shared_location(spark)}/{prefix}-{uuid.uuid4().hex}")

    @classmethod
    def for_output(
        cls, spark: SparkSession, location: Location | None, prefix: str
    ) -> "Folder":
        """Return the output folder at ``location``, or a new unique one if it is None."""
        return cls.fresh(spark, prefix) if location is None else cls(spark, location)

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self.child(name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = self.child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file._move_to(self.child(name))

    def claim(self, **arguments) -> None:
        """Record a run's arguments or, when resuming, check that they match the recorded ones."""
        arguments_json = json.dumps(arguments, sort_keys=True)
        if not self.child(ARGUMENTS_FILE).exists():
            self.create_text(ARGUMENTS_FILE, arguments_json)
        elif self.read_text(ARGUMENTS_FILE) != arguments_json:
            raise ValueError(
                f"{self.uri} was made from another source or with other options"
            )

    def is_finished(self, name: str) -> bool:
        return self.child(f"{name}/{SUCCESS_MARKER}").exists()

    def write_once(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a Parquet subfolder unless it has a success marker, then read it back.

        Partial output from an interrupted attempt is moved to ``_unfinished`` for inspection.
        """
        target = self.child(name)
        if not self.is_finished(name):
            if target.exists():
                target._move_to(self.child(f"_unfinished/{name}-{uuid.uuid4().hex}"))
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(target.uri)
        return self.spark.read.schema(df.schema).parquet(target.uri)

    def _move_to(self, target: "Folder") -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target.uri}; is another run writing there?"
            )
