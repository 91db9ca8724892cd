import re

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
    with_conflicting_columns,
)
from tickscale.llm import exact_dedup, queries
from tickscale.llm.documents import read_documents
from tickscale.session import session_settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_reference_sql(docs):
    conn = duckdb.connect()
    conn.register("documents", docs.toArrow())
    return conn.sql(queries.EXACT_COPIES_SQL).to_arrow_table()


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(read_documents(spark, corpus_dir))
    assert_same_rows(queries.exact_copies(spark, corpus_dir), expected)


def test_merges_duplicate_groups_across_range_partitions(spark):
    prefix = prose(1, 40)
    hot_key_rows = [(n, prefix + " " * (n % 5)) for n in range(200)]
    shared_prefix_rows = [(200 + n, f"{prefix} {n % 30}") for n in range(150)]
    docs = make_documents_df(
        spark, hot_key_rows + shared_prefix_rows + make_edge_case_rows()
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        actual_df = exact_dedup.find_exact_duplicates(
            with_conflicting_columns(docs), prefer_longest=True
        )
        assert_same_rows(actual_df, run_reference_sql(docs))
        runs_df = exact_dedup._build_sorted_runs(
            docs, exact_dedup.without_whitespace, True
        )
        assert runs_df.groupBy("run").count().agg(F.max("count")).first()[0] < 60


def test_keeps_lowest_id_by_default_and_preserves_columns(spark):
    rows = [(7, "A  b"), (3, "ab"), (None, "AB"), (5, "c"), (5, "c"), (None, "d")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (9, None), (8, "")])
    )
    deduped_df = exact_dedup.drop_exact_duplicates(
        docs, lambda text: exact_dedup.without_whitespace(lower(text))
    )
    assert deduped_df.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in collect_records(deduped_df)) == [
        ("", 8),
        ("ab", 3),
        ("c", 5),
        ("d", None),
    ]


def test_partially_aggregates_duplicate_rows_before_shuffling_text(spark, capsys):
    docs = make_documents_df(spark, [(None, "a")] * 50 + [(1, "b")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = exact_dedup.drop_exact_duplicates(docs)
        deduped_df.explain()
        assert sorted(row["text"] for row in collect_records(deduped_df)) == ["a", "b"]
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(row_key.*\n(.*)", capsys.readouterr().out
    )
    assert len(shuffle_inputs) == 2 and "partial_first(row" in shuffle_inputs[0]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
