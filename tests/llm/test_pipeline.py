import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm.documents import read_documents
from tickscale.scratch import materialize


def run_stages(spark, docs, data_dir) -> list[list[dict]]:
    """Return each stage's rows, asserting that every stage but the last preserves the schema."""
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(collect_records(docs))
    return results


def test_stages_remove_injected_noise_duplicates_and_secrets(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(data_dir, "labels") if row["quality"]
    }
    texts = sorted(
        {
            d["text"]
            for d in read_table_rows(data_dir)
            if d["doc_id"] in high_quality_ids
        },
        key=len,
    )
    first_text, second_text = (
        " ".join(reversed(text.split())) for text in (texts[-1], texts[-10])
    )
    # The low-quality text and the password are synthetic test data.
    injected_rows = [
        (1001, first_text),
        (1002, first_text.upper().replace(" ", "!! ")),
        (1003, first_text.replace(" ", "", 3)),
        (1004, replace_random_words(first_text, 1, 2)),
        (1005, f"{second_text} password=f81b0ab732d29a210e"),
    ]
    extra_docs = make_documents_df(spark, injected_rows + make_edge_case_rows())
    docs = read_documents(spark, data_dir).unionByName(
        extra_docs, allowMissingColumns=True
    )
    results = run_stages(spark, with_conflicting_columns(docs), data_dir)

    ids_by_stage = [{row["doc_id"] for row in rows} for rows in results]
    assert [
        sorted(doc_ids & set(range(1001, 1006))) for doc_ids in ids_by_stage[:3]
    ] == [
        [1001, 1003, 1004, 1005],
        [1001, 1004, 1005],
        [1001, 1005],
    ]
    assert (
        high_quality_ids <= ids_by_stage[0]
        and ids_by_stage[0]
        > ids_by_stage[1]
        > ids_by_stage[2]
        == ids_by_stage[3]
        == ids_by_stage[4]
    )
    (redacted_row,) = (row for row in results[3] if row["doc_id"] == 1005)
    assert redacted_row["text"] == f"{second_text} password=[REDACTED]"
    assert redacted_row["n_chars"] == len(redacted_row["text"])


def test_pipeline_handles_empty_corpus(spark, data_root, tmp_path):
    for table in ("documents", "labels"):
        source_df = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        source_df.limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "sequence_id" in result_df.columns
