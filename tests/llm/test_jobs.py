"""Tests for the CLI commands and for resuming interrupted runs."""

import shutil
from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import cli
from tickscale.llm.quality_rules import POLICIES, RULES
from tickscale.llm.stages import run_resumably


def test_resume_reruns_only_failed_stages_or_stages_with_new_input(
    spark, data_root, tmp_path
):
    documents_path = str(tmp_path / "documents.parquet")
    with_conflicting_columns(
        make_documents_df(spark, [(1, "a"), (2, "b"), (3, None)])
    ).write.parquet(documents_path)
    shutil.copy(f"{data_root}/sf0.001/labels.parquet", tmp_path)
    stage_calls = []

    def make_filter_stage(name: str, condition: str):
        return name, lambda _, docs, __: stage_calls.append(name) or docs.where(
            condition
        )

    def run_and_get_ids(condition: str) -> list[int]:
        stages = [
            make_filter_stage("first", "text IS NOT NULL"),
            make_filter_stage("second", condition),
        ]
        results = run_resumably(spark, stages, str(tmp_path), str(tmp_path / "out"))
        return sorted(row["doc_id"] for row in collect_records(results["second"]))

    with pytest.raises(PySparkException, match="stopped"):
        run_and_get_ids("assert_true(doc_id = 1, 'stopped') IS NULL")
    assert run_and_get_ids("doc_id > 1") == run_and_get_ids("doc_id > 1") == [2]
    assert stage_calls == ["first", "second", "second"]

    with_conflicting_columns(make_documents_df(spark, [(4, "c")])).write.mode(
        "append"
    ).parquet(documents_path)
    assert run_and_get_ids("doc_id > 1") == [2, 4]
    assert stage_calls[3:] == ["first", "second"]


def test_pipeline_cli_writes_all_tokens_of_cleaned_corpus(
    spark, data_root, library_tokenizer, tmp_path, capsys
):
    corpus_pipeline.main(["--data", f"{data_root}/sf0.001", "--output", str(tmp_path)])
    cleaned_docs, sequences = (
        collect_records(spark.read.parquet(str(tmp_path / name)))
        for name in ("secret_scan", "sequences")
    )
    expected_counts = Counter()
    for doc in cleaned_docs:
        expected_counts.update(
            [*library_tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        )
    assert (
        Counter(token for row in sequences for token in row["ids"]) == expected_counts
    )
    assert max(len(row["ids"]) for row in sequences) == 1024
    assert f"secret_scan: {len(cleaned_docs)} rows" in capsys.readouterr().out


def test_cli_writes_rule_costs(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    output_path = str(tmp_path / "costs")
    cli.main(["rule_costs", "--data", data_dir, "--output", output_path])
    costs = collect_records(spark.read.parquet(output_path))
    assert len(costs) == len(POLICIES) * len(RULES)
    assert {row["documents"] for row in costs} == {len(read_table_rows(data_dir))}
