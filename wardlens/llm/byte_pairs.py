"""Byte-level BPE encoding and decoding with a given vocabulary of token ranks.

Each task pre-tokenises its texts, buffers and deduplicates the pre-tokens, applies BPE merges to
them in bulk (see ``rank_queue``), and assembles each text's token ids from the results.
"""

import base64
from collections.abc import Iterator, Mapping
from hashlib import sha256
from itertools import chain
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.rank_queue import BytePairMerger
from wardlens.llm.texts import sanitise_text, split_batches

# Pre-tokenisation pattern for GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pre-token buffer is flushed at either limit. Together they bound memory usage per task.
SLICE_BYTES, MAX_SLICES = 1 << 19, 64
MAX_DISTINCT_BYTES = 2 << 20


class Vocabulary:
    """A BPE vocabulary whose ranks are also token ids. Must include all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "this is no byte-level vocabulary: it lacks some single bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._merge = BytePairMerger(ranks)

    def encode(self, pre_tokens: list[str] | pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token. Pre-tokens in the vocabulary are never split."""
        pieces = pa.array(pre_tokens, pa.binary())
        offsets = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy()))
        (joined,) = pc.binary_join(
            _to_list_array(np.array([0, len(pieces)]), pieces), b""
        )
        ids, id_offsets = self._merge(np.frombuffer(joined.as_py(), np.uint8), offsets)
        exact_ids = pc.index_in(pieces, self.tokens)
        singleton_lists = _to_list_array(np.arange(len(exact_ids) + 1), exact_ids)
        return pc.if_else(
            exact_ids.is_valid(), singleton_lists, _to_list_array(id_offsets, ids)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        token_bytes = self.tokens.take(pc.if_else(in_range, ids, None))
        joined = pc.binary_join(
            _to_list_array(id_lists.offsets.to_numpy(), token_bytes), b""
        )
        return pc.if_else(id_lists.is_valid(), joined, None)


def read_vocabulary(path: str | PathLike) -> Vocabulary:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    digests: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row. Null or empty text has no tokens.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently. Letter
    classes follow the ``regex`` package's Unicode version. There are no special tokens, and no
    shuffle is required.

    If ``digests`` is set, the ids are also decoded and two checksum columns are added for manifest
    verification: ``ids_sha256`` (ids as little-endian 32-bit integers) and ``decoded_sha256``.
    """
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the split pattern must not have capturing groups")

    def encode_batches(batches):
        buffer = _PretokenBuffer()
        for chunk in split_batches(batches, SLICE_BYTES):
            texts = chunk["text"].to_pylist()
            buffer.add(
                chunk["doc_id"], [splitter.findall(t, concurrent=False) for t in texts]
            )
            if buffer.is_full():
                yield from buffer.encoded(vocabulary)
                buffer = _PretokenBuffer()
        yield from buffer.encoded(vocabulary)

    def encode_partition(batches):
        for batch in encode_batches(batches):
            yield _with_digests(batch, vocabulary) if digests else batch

    schema = "doc_id long, token_ids array<int>, n_tokens long"
    schema += ", ids_sha256 string, decoded_sha256 string" if digests else ""
    text_df = docs.select(F.col("doc_id").cast("long"), sanitise_text())
    return text_df.mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, returning ``doc_id`` and ``decoded``.

    Any id sequence can be decoded, but it may end mid-character, so cast only complete texts to
    string. The result is null if the list is null or contains a null or unknown id.
    """

    def decode_partition(batches):
        for batch in batches:
            decoded = vocabulary.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids_df = encoded_df.select(F.col("doc_id").cast("long"), "token_ids")
    return token_ids_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


class _PretokenBuffer(dict):
    """Maps distinct pre-tokens to indices and buffers pending texts as arrays of those indices."""

    def __init__(self):
        super().__init__()
        self._slices, self._distinct_bytes = [], 0

    def __missing__(self, pre_token: str) -> int:
        self._distinct_bytes += len(pre_token.encode())
        return self.setdefault(pre_token, len(self))

    def add(self, doc_ids: pa.Array, texts: list[list[str]]) -> None:
        indices = np.fromiter(
            map(self.__getitem__, chain.from_iterable(texts)), np.int32
        )
        # Copy the ids, since an Arrow slice would keep its whole batch of texts in memory.
        doc_ids_copy = pa.concat_arrays([doc_ids])
        self._slices.append((doc_ids_copy, indices, np.cumsum([0, *map(len, texts)])))

    def is_full(self) -> bool:
        return (
            self._distinct_bytes >= MAX_DISTINCT_BYTES
            or len(self._slices) >= MAX_SLICES
        )

    def encoded(self, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
        """Yield batches of token ids. Consumes the buffer to free its keys before BPE merging."""
        pre_tokens = pa.array(list(self), pa.binary())
        self.clear()
        encodings = vocabulary.encode(pre_tokens)
        for doc_ids, indices, offsets in self._slices:
            id_lists = encodings.take(indices)
            id_offsets = id_lists.offsets.to_numpy()[offsets].astype(np.int64)
            columns = [
                doc_ids,
                _to_list_array(id_offsets, id_lists.values),
                np.diff(id_offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "token_ids", "n_tokens"])


def _with_digests(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    hash_inputs = {
        "ids_sha256": (
            ids.values.to_numpy().astype("<u4") for ids in batch["token_ids"]
        ),
        "decoded_sha256": vocabulary.decode(batch["token_ids"]).to_pylist(),
    }
    for name, rows in hash_inputs.items():
        batch = batch.append_column(
            name, pa.array(sha256(row).hexdigest() for row in rows)
        )
    return batch


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
