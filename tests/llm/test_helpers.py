"""Test the text and DataFrame helpers shared by the operators."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import to_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, ascii_words, to_multiset
from wardlens.llm.frames import (
    map_groups,
    reduce_partitions,
    semi_join_ids,
    anti_join_ids,
)
from wardlens.llm.texts import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    limit_arrow_batch_size,
    sanitise_text,
    split_batches,
    split_words,
    iter_text_windows,
)


def test_split_batches_preserves_words_of_every_text():
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    actual = []
    for batch in split_batches([pa.record_batch({"text": texts})], size=40):
        vocabulary, codes, offsets = split_words(batch["text"])
        actual += [
            vocabulary.take(doc_codes).to_pylist()
            for doc_codes in np.split(codes, offsets[1:-1])
        ]
    assert actual == [ascii_words(text) for text in texts]


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.text("aB İ🙂", max_size=12), min_size=1, max_size=6), st.integers(1, 9)
)
def test_each_ngram_is_hashed_once_and_consistently_for_any_window_size(
    texts, window_size
):
    hashes_by_doc = defaultdict(list)
    for window in iter_text_windows(pa.array(texts), 3, window_size):
        ((_, hashes),) = window.ngrams([3])
        for doc_index, ngram_hash in zip(
            window.owners()[window.room >= 3], hashes[window.room >= 3]
        ):
            hashes_by_doc[doc_index].append(ngram_hash)
    pairs = set()
    for doc_index, text in enumerate(f" {text.lower()} " for text in texts):
        pairs.update(
            zip(zip(text, text[1:], text[2:]), hashes_by_doc[doc_index], strict=True)
        )
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


@pytest.mark.parametrize("own_size", [None, 1 << 20])
def test_arrow_batch_size_is_limited_unless_already_configured(
    spark, configure, own_size
):
    configure(BATCH_BYTES_SETTING, str(own_size or 1))
    if own_size is None:
        spark.conf.unset(BATCH_BYTES_SETTING)
    limit_arrow_batch_size(spark)
    texts_df = spark.range(0, 300, 1, 1).selectExpr(
        "rpad(string(id), 50000, 'x') AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    row_counts = [count for (count,) in to_tuples(batch_sizes_df)]
    assert sum(row_counts) == 300
    assert max(row_counts) * 50_000 == pytest.approx(
        own_size or SLICE_BYTES, abs=50_000
    )


def test_invalid_bytes_become_the_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert to_tuples(invalid_df.select(sanitise_text())) == [("a\ufffdb",)]


@pytest.mark.parametrize("most", [0, 10])
def test_semi_and_anti_join_ids_with_and_without_broadcast(
    documents, frame, monkeypatch, no_broadcast, most
):
    monkeypatch.setattr("wardlens.llm.frames.MAX_BROADCAST_IDS", most)
    docs = documents(zip([1, 1, 2, None]))
    ids = frame(zip([1, None, 7]), "id long")
    assert to_multiset(semi_join_ids(docs, ids)) == to_multiset(
        documents(zip([1, 1, None]))
    )
    assert to_multiset(anti_join_ids(docs, ids)) == to_multiset(documents(zip([2])))


def test_map_groups_handles_groups_spanning_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    df = spark.range(50).selectExpr("bigint(sqrt(id)) AS key", "id")
    sums_df = map_groups(
        df, "key", lambda g: [(g["key"][0], g["id"].sum())], "key long, n long"
    )
    assert to_multiset(sums_df) == to_multiset(df.groupBy("key").sum("id"))


def test_reduce_partitions_sums_arrays(spark):
    def accumulate_counts(batches, counts):
        for batch in batches:
            np.add.at(counts.reshape(-1), batch["id"].to_numpy() ** 2 % counts.size, 1)

    expected = np.bincount(np.arange(500) ** 2 % 3_003, minlength=3_003).reshape(3, -1)
    assert (
        reduce_partitions(spark.range(0, 500, 1, 3), accumulate_counts, (3, 1_001))
        == expected
    ).all()
