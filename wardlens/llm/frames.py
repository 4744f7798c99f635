"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.operators.frames import materialize

MAX_BROADCAST_IDS = 2_000_000
ARRAY_BLOCKS = 1_024
ROWS_PER_BATCH = 2_000


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the single-column ``ids``, using a null-safe join."""
    return _join_ids(docs, docs["doc_id"], ids, "left_semi")


def anti_join_ids(
    docs: DataFrame, ids: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Drop documents whose ``join_key`` (default ``doc_id``) has a null-safe match in ``ids``."""
    return _join_ids(
        docs, docs["doc_id"] if join_key is None else join_key, ids, "left_anti"
    )


def _join_ids(docs: DataFrame, join_key: Column, ids: DataFrame, how: str) -> DataFrame:
    """Join on the ids, broadcasting them if the count is small enough to avoid shuffling text."""
    ids_df = materialize(ids.toDF("listed_id"))
    lookup_df = F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df
    return docs.join(lookup_df, join_key.eqNullSafe(ids_df["listed_id"]), how)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are ignored; conflicts resolve to 1."""
    value = F.col(label_col).cast("int")
    valid_df = labels.where(F.col("doc_id").isNotNull() & value.isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max(value).alias("label"))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[dict[str, np.ndarray]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each group, passed as a dict of column arrays, to output rows using ``func``.

    ``key`` must be a non-null numeric column, and the caller must bound the group size. Unlike
    ``applyInArrow``, this sends many groups per batch, which matters when most have 2-3 rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_by_key(batches):
        for batch in filter(len, batches):
            columns = {name: batch[name].to_numpy(False) for name in batch.schema.names}
            starts = np.flatnonzero(columns[key][1:] != columns[key][:-1]) + 1
            for start, stop in pairwise([0, *starts.tolist(), len(batch)]):
                yield {name: values[start:stop] for name, values in columns.items()}

    def apply_to_groups(batches):
        for _, (group, *rest) in groupby(
            split_by_key(batches), lambda chunk: chunk[key][0]
        ):
            if rest:
                group = {
                    n: np.concatenate([chunk[n] for chunk in (group, *rest)])
                    for n in group
                }
            yield from func(group)

    def map_partition(batches):
        results = apply_to_groups(batches)
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(map_partition, schema)
    )


def reduce_partitions(
    df: DataFrame,
    accumulate: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate each partition into a zeroed array with ``accumulate``, then combine the arrays.

    The arrays are combined block by block in a shuffle, so the driver collects one array regardless
    of the partition count. All-zero blocks are skipped, so zero must be the identity element of
    ``combine``.
    """
    size = int(np.prod(shape))
    block_size = -(-size // ARRAY_BLOCKS)

    def to_batch(blocks: dict) -> pa.RecordBatch:
        payloads = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch(
            [pa.array(list(blocks), pa.int64()), payloads], ["start", "block"]
        )

    def aggregate(batches):
        acc = np.zeros(size, dtype)
        accumulate(batches, acc.reshape(shape))
        starts = np.arange(0, size, block_size)
        nonzero_starts = starts[np.logical_or.reduceat(acc, starts)]
        yield to_batch({i: acc[i : i + block_size] for i in nonzero_starts.tolist()})

    def merge(batches):
        merged = {}
        for batch in batches:
            for start, payload in zip(batch["start"].to_pylist(), batch["block"]):
                block = np.frombuffer(payload.as_py(), dtype)
                merged[start] = (
                    combine(merged[start], block) if start in merged else block
                )
        yield to_batch(merged)

    schema = "start long, block binary"
    result = np.zeros(size, dtype)
    blocks_df = (
        df.mapInArrow(aggregate, schema).repartition("start").mapInArrow(merge, schema)
    )
    for start, block in blocks_df.collect():
        result[start : start + block_size] = np.frombuffer(block, dtype)
    return result.reshape(shape)
