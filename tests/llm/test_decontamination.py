"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset, run_sql
from wardlens.llm import queries
from wardlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenise(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, window):
    words = tokenise(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenise(item)
        width = min(window, len(item))
        ngrams = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [3_000, 1 << 20])
def test_find_contamination_matches_brute_force_search(
    documents, frame, max_broadcast_bytes
):
    rng = random.Random(1)

    def make_text(length):
        words = rng.choices(["a", "B", "b", "é", "É", "7", "c\u00a0d"], k=length)
        return "".join(word + rng.choice([" ", ", ", "_", "\n["]) for word in words)

    items = [(n, make_text(rng.choice([2, 3, 4, 9]))) for n in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (None, "x"),
        (23, "it S"),
    ]
    rows = [(n, make_text(rng.randrange(60))) for n in range(60)] + [
        (60, make_text(5_000)),
        *EDGE_CASE_ROWS,
    ]
    report_df = find_contamination(
        documents(rows), frame(items, BENCHMARK_SCHEMA), 4, max_broadcast_bytes
    )

    report_rows = to_tuples(
        report_df.select("doc_id", "n_words", "spans", "item_ids", "n_hit")
    )
    assert len(report_rows) == len(dict(rows))
    for doc_id, n_words, spans, item_ids, n_hit in report_rows:
        hit_positions = [
            i for span in spans for i in range(span["start"], span["stop"])
        ]
        assert (n_words, hit_positions, item_ids) == reference_contamination(
            dict(rows)[doc_id], items, 4
        )
        assert n_hit == len(hit_positions) and not any(
            span["stop"] in hit_positions for span in spans
        )


def test_removes_contaminated_spans_or_documents(documents, frame):
    benchmark = frame([(1, "two three four five"), (2, "Nine")], BENCHMARK_SCHEMA)
    expected_by_input = {
        "(One, TWO; three-four five.) Six!": "(One, Six!",
        "nine": "",
        "-nine ten nine, nine\nZwölf nine": "-ten Zwölf ",
    }
    clean_rows = [(7, "two three five"), *EDGE_CASE_ROWS]
    docs = documents([*enumerate(expected_by_input), *clean_rows])
    assert to_multiset(drop_contaminated(docs, benchmark, window=3)) == to_multiset(
        documents(clean_rows)
    )
    assert_same_rows(
        remove_contaminated_spans(docs, benchmark, window=3),
        documents([*enumerate(expected_by_input.values()), *clean_rows]),
    )


@pytest.mark.parametrize("doc_id", [1, None])
def test_keeps_clean_rows_sharing_id_with_contaminated_row(documents, frame, doc_id):
    clean_rows = [(doc_id, "eight ten"), (doc_id, None)]
    docs = documents([(doc_id, "eight nine ten"), *clean_rows])
    assert to_multiset(
        drop_contaminated(docs, frame([(1, "Nine")], BENCHMARK_SCHEMA))
    ) == to_multiset(documents(clean_rows))


def test_empty_tables(documents, frame):
    docs = documents(EDGE_CASE_ROWS)
    assert to_multiset(
        drop_contaminated(docs, frame([], BENCHMARK_SCHEMA))
    ) == to_multiset(docs)
    assert (
        find_contamination(documents([]), frame([(1, "a b")], BENCHMARK_SCHEMA)).count()
        == 0
    )


def test_benchmark_overlap_matches_reference_sql_without_python_udfs(
    spark, realistic, capsys
):
    report_df = queries.benchmark_overlap(spark, realistic)
    report_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|SortMergeJoin|NestedLoop", plan)
    assert plan.count("FileScan parquet [doc_id") == 1
    assert_same_rows(
        report_df, run_sql(realistic, queries.get_reference_sql("benchmark_overlap"))
    )
