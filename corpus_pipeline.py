"""Five-stage pipeline that filters raw documents and encodes them as token IDs.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus folder containing
the ``labels`` and ``benchmark`` tables. All but the last filter ``docs`` without modifying rows.
Stages that send text to Python workers set a small Arrow batch size unless one is configured.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardlens import build_session
from wardlens.llm.byte_pairs import encode, read_vocabulary
from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.languages import fit_languages, keep_languages
from wardlens.llm.near_duplicates import drop_near_duplicates
from wardlens.llm.queries import RANKS_FILE, read_table, resolve_tokenizer_path
from wardlens.llm.texts import limit_arrow_batch_size
from wardlens.llm.toxicity import drop_toxic, fit_toxicity
from wardlens.sinks.folders import Folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    limit_arrow_batch_size(spark)
    return keep_languages(docs, fit_languages(docs))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep all rows if no example is labelled toxic."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the IDs and decoded text."""
    limit_arrow_batch_size(spark)
    return encode(
        docs, read_vocabulary(resolve_tokenizer_path(RANKS_FILE)), digests=True
    )


STAGES = [
    ("language_id", language_id),
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written as Parquet to a subfolder of ``output`` and read back for the next stage.
    An interrupted run resumes after its last completed stage. If ``output`` is omitted, a new
    folder under ``spark.checkpoint.dir`` is used.
    """
    output_folder = Folder.for_output(spark, output, "corpus")
    output_folder.claim(
        source=Folder(spark, sf_dir).uri, stages=[name for name, _ in STAGES]
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.is_finished(name):
            output_folder.write_once(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(output_folder.child(name).uri)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
