"""Test that key prefilters avoid shuffling most rows and lose no matches, even when saturated."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, values
from tests.samples import HEART_RATE, as_arrow, at, chart_row
from wardlens.operators.joins import matching
from wardlens.operators.screening import (
    prefilter_by_shared_keys,
    split_possible_duplicates,
)
from wardlens.sinks.folders import Folder
from wardlens.sinks.stored_table import StoredTable
from wardlens.sources import SCHEMAS
from wardlens.streaming.deliveries import ChartValueTable


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr("wardlens.operators.joins.MAX_DICTIONARY_ROWS", 0)


def test_duplicate_detection_matches_group_by_semantics(spark):
    keys = [None, None, 0.0, -0.0, math.nan, -math.nan, 1.0, 2.0]
    df = spark.createDataFrame(list(enumerate(keys)), "id long, key double")
    unique_df, possible_duplicates_df = split_possible_duplicates(df, ["key"])
    assert sorted(values(unique_df, "id")) == [6, 7]
    assert sorted(values(possible_duplicates_df, "id")) == [0, 1, 2, 3, 4, 5]


def test_undersized_filter_has_no_false_negatives(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr("wardlens.operators.screening.FILTER_WORDS", 4)
    with prefilter_by_shared_keys(
        spark.range(1_000), spark.range(900, 1_900), ["id"]
    ) as dfs:
        for df in dfs:
            ids = values(df, "id")
            assert (
                set(range(900, 1_000)) < set(ids) and len(ids) == len(set(ids)) < 1_000
            )


def test_prefiltered_table_read_matches_default_read(spark, tmp_path, monkeypatch):
    table = StoredTable(Folder(spark, tmp_path), ["key"])
    for step, keys in enumerate(
        [[1, 2, 3, 3, None], [2, 4, 5, 5, None], [1, 1, 4, 6, None]]
    ):
        df = spark.createDataFrame([(key,) for key in keys], "key long")
        table.add(df.withColumn("step", F.lit(step)))
    expected = table.read().toArrow()
    monkeypatch.setattr("wardlens.sinks.stored_table.MAX_UNSCREENED_BYTES", 0)
    assert len(expected) == 11
    assert_same_rows(table.read(), expected)


def test_large_batch_merge_joins_only_corrected_rows(
    spark, tmp_path, nothing_is_small, monkeypatch
):
    join_input_counts = []

    def spy_matching(stored_df, incoming_df, keys):
        join_input_counts.append((stored_df.count(), incoming_df.count()))
        return matching(stored_df, incoming_df, keys)

    monkeypatch.setattr("wardlens.streaming.deliveries.matching", spy_matching)
    rows = [chart_row(HEART_RATE, at(hour), 80.0) for hour in range(400)]
    correction = chart_row(HEART_RATE, at(0), 70.0, storetime=at(9))
    table = ChartValueTable(Folder(spark, tmp_path))
    for name, batch in {"even": rows[0::2], "odd": [*rows[1::2], correction]}.items():
        batch_df = spark.createDataFrame(
            as_arrow("chartevents", batch), SCHEMAS["chartevents"]
        )
        table.merge(name, batch_df)
    assert join_input_counts == [(1, 1)]
    expected = as_arrow("chartevents", [correction, *rows[1:]])
    assert_same_rows(table.read().select(expected.column_names), expected)
