"""Corpus pipeline: filter, deduplicate, redact and pack raw documents into a training sequence plan.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages
except the last preserve their input columns, including any extra ones. Every stage treats null
text as empty, processes rows with null or duplicate IDs like any other document, reads text
without truncation, and returns an empty DataFrame for empty input.

See `python corpus_pipeline.py --help` for the CLI, which also writes each sequence's token IDs.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickscale.llm.byte_bpe import ByteBpe
from tickscale.llm.documents import read_documents, read_labels
from tickscale.llm.exact_dedup import drop_exact_duplicates
from tickscale.llm.importance import filter_by_importance
from tickscale.llm.jaccard_join import drop_near_duplicates
from tickscale.llm.packing import build_packed_sequences, build_packing_plan
from tickscale.llm.secret_scan import redact_secrets, train_secret_model
from tickscale.llm.secret_starter import generate_synthetic_findings
from tickscale.llm.stages import run_resumably
from tickscale.scratch import materialize
from tickscale.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled good, or all if either class has no examples."""
    return filter_by_importance(docs, read_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by lowest ID."""
    return drop_exact_duplicates(docs, prefer_longest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each cluster linked by shingle Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` without dropping any documents."""
    return redact_secrets(docs, train_secret_model(generate_synthetic_findings(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk an offset in a sequence of at most 1024 tokens."""
    return build_packing_plan(docs, ByteBpe())


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack like `pack_sequences`, but return one row per sequence with its token IDs."""
    return build_packed_sequences(docs, ByteBpe())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's documents and the training sequences. Running it again resumes it."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for one table per stage"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    stages = [*STAGES[:-1], ("sequences", fill_sequences)]
    for name, result_df in run_resumably(spark, stages, args.data, args.output).items():
        print(f"{name}: {result_df.count()} rows")


if __name__ == "__main__":
    main()
