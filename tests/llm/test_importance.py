import math

import pytest
from pyspark.sql.functions import avg, col, max_by

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import importance
from tickscale.llm.documents import read_documents, read_labels

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def mixed(spark):
    """Build clean (IDs 0-59) and synthetic noisy (IDs 100-119) documents, a third of each labelled."""
    clean_rows = [(n, prose(n, 150, "abc")) for n in range(60)]
    noisy_rows = [
        (100 + n, prose(n, 150, "abc").replace(" ", "### ")) for n in range(20)
    ]
    labels = [(n, int(n < 100)) for n, _ in clean_rows + noisy_rows if n % 3 == 0]
    edge_case_labels = [(None, 1), (1, None), (0, 1), (12345, 0)]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + noisy_rows + make_edge_case_rows())
    )
    return docs, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)


def test_sample_agrees_with_held_out_labels(spark, corpus_dir):
    train_labels_df = read_labels(spark, corpus_dir).where("doc_id % 2 = 0")
    scores_df = importance.importance_sample(
        read_documents(spark, corpus_dir), train_labels_df
    )
    kept_by_id = {row["doc_id"]: row["kept"] for row in collect_records(scores_df)}
    held_out_labels = [
        row for row in read_table_rows(corpus_dir, "labels") if row["doc_id"] % 2
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            kept_by_id[row["doc_id"]] == quality
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_keeps_exactly_top_k_by_sampling_key(mixed):
    rows = collect_records(importance.importance_sample(*mixed, k=25))
    rows.sort(key=lambda row: -row["sampling_key"])
    assert [row["kept"] for row in rows] == [True] * 25 + [False] * (
        mixed[0].count() - 25
    )
    assert {row["log_weight"] for row in rows if row["doc_id"] in (800, 801)} == {0}


def test_filter_keeps_clean_documents_and_preserves_columns(mixed):
    filtered_df = importance.filter_by_importance(*mixed)
    assert filtered_df.columns == mixed[0].columns
    assert {
        row["doc_id"] for row in collect_records(filtered_df.where("doc_id < 800"))
    } == set(range(60))


def test_sampling_probability_is_proportional_to_weight(spark):
    pairs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "id div 2 AS pair", "id % 2 AS heavy"
    )
    sampling_key = importance._sampling_key(col("heavy") * math.log(3), seed=0)
    sampled_df = pairs_df.groupBy("pair").agg(
        max_by("heavy", sampling_key).alias("heavy")
    )
    assert sampled_df.agg(avg("heavy")).first()[0] == pytest.approx(0.75, abs=0.015)


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark):
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert importance.filter_by_importance(
        make_documents_df(spark, make_edge_case_rows()), labels_df
    ).count() == len(make_edge_case_rows())
    assert importance.importance_sample(
        make_documents_df(spark, []), labels_df
    ).isEmpty()
