"""End-to-end pipeline tests on a synthetic corpus with rows for each filter stage to drop."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import values
from tests.llm.samples import random_text


@pytest.fixture
def corpus(documents, frame, tmp_path):
    def write_corpus(rows, labels, items):
        documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
        frame(labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        frame(items, "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_expected_rows_and_rerun_skips_completed_stages(
    spark, corpus, tmp_path
):
    rng = random.Random(1)
    texts = {n: random_text(rng, 150) for n in range(60)}
    benchmark_text = random_text(rng, 25)
    drops_by_stage = {
        "language_id": {
            100: None,
            101: "",
            102: "1 2 3",
            103: random_text(rng, 50, "жзийкл"),
        },
        "toxicity": {n: f"{random_text(rng, 150)} zubwick" for n in range(200, 215)},
        "near_dedup": {5: texts[5], 300: texts[0], 301: f"{texts[1]} tail"},
        "decontamination": {400: f"{random_text(rng, 99)} {benchmark_text.upper()}"},
    }
    parts = [texts, *drops_by_stage.values()]
    rows = [
        (n, text, None if n == 103 else "xx")
        for part in parts
        for n, text in part.items()
    ]
    labels = [(n, int(n in drops_by_stage["toxicity"])) for n, *_ in rows if n != 214]
    corpus_dir = corpus(rows, labels, [(1, benchmark_text)])
    output_dir = tmp_path / "output"

    encoded_df = corpus_pipeline.run(spark, corpus_dir, output_dir)
    remaining_ids = Counter(n for n, *_ in rows)
    columns = spark.read.parquet(f"{corpus_dir}/documents.parquet").columns
    for stage, dropped_docs in drops_by_stage.items():
        remaining_ids -= Counter(dropped_docs.keys())
        stage_df = spark.read.parquet(str(output_dir / stage))
        assert (Counter(values(stage_df, "doc_id")), stage_df.columns) == (
            remaining_ids,
            columns,
        )
    assert sorted(values(encoded_df.filter("n_tokens > 150"), "doc_id")) == sorted(
        remaining_ids
    )

    files_before_rerun = set(output_dir.rglob("*"))
    assert corpus_pipeline.run(spark, corpus_dir, output_dir).count() == len(
        remaining_ids
    )
    assert set(output_dir.rglob("*")) == files_before_rerun


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [], [])).count() == 0
