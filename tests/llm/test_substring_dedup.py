import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import queries, suffix_arrays
from tickscale.llm.shared_stretches import Blocks
from tickscale.llm.substring_dedup import remove_repeated_passages
from tickscale.session import session_settings

FRAGMENTS = [b"a", b"b", b"\0", b"\xff", b"abab", b"a" * 40]
REPETITIVE_FRAGMENTS_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=60)


def reference_substring_dedup(rows, window: int) -> dict:
    """Map each (doc_id, byte length) to its removed spans and remaining bytes, by brute force."""
    first_doc_by_window, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        windows = [
            data[offset : offset + window] for offset in range(len(data) - window + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for offset, content in enumerate(windows if doc_id is not None else ()):
            if first_doc_by_window.setdefault(content, doc_id) < doc_id:
                removed_mask[offset : offset + window] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id, len(data)] = (
            spans.tolist(),
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def assert_matches_reference(actual: list[dict], rows, window: int) -> None:
    expected = reference_substring_dedup(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        spans, kept_bytes = expected[row["doc_id"], row["n_bytes"]]
        assert [[span["start"], span["end"]] for span in row["removed"]] == spans, row[
            "doc_id"
        ]
        assert row["kept_bytes"] == kept_bytes


@settings(max_examples=150, deadline=None)
@given(
    REPETITIVE_FRAGMENTS_STRATEGY.map(b"".join) | st.binary(max_size=300),
    st.sampled_from([3, 16, 50, 4000]),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(text, depth)
    prefixes = [data[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert (
        suffix_arrays.compute_lcp_array(text, suffix_array, depth).tolist() == expected
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 200])] * 3), max_size=6), max_size=9
    )
)
def test_merge_order_sorts_rows_across_runs(runs):
    rows = np.array([row for run in runs for row in sorted(run)], np.uint8).reshape(
        -1, 3
    )
    run_ids = np.array(
        [run_id for run_id, run in enumerate(runs) for _ in run], np.int64
    )
    assert rows[suffix_arrays.compute_merge_order(rows, run_ids)].tolist() == sorted(
        rows.tolist()
    )


def test_repeated_passages_query_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = reference_substring_dedup(
        [(doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir)], 50
    )
    for row in collect_records(queries.repeated_passages(spark, data_dir)):
        spans, kept_bytes = expected.pop((row["doc_id"], row["n_bytes"]))
        assert (row["n_removed"], row["n_spans"]) == (
            row["n_bytes"] - len(kept_bytes),
            len(spans),
        )
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()
    assert not expected


@pytest.mark.parametrize(("window", "shard_bytes"), [(50, 2**18), (50, 600), (17, 900)])
def test_boundaries_frequent_passages_and_edge_cases_match_reference(
    spark, window, shard_bytes
):
    passage = prose(1, 30)
    long_text = prose(899, 30_000)
    rng = random.Random(0)
    window_text = "".join(rng.choices("ABCDEFGH", k=50))
    boundary_texts = [
        f"<{window_text}>",
        window_text,
        window_text[:49],
        f"[{window_text[1:]}]",
        window_text[:25],
        window_text[25:],
    ]
    periodic_texts = [
        "é" * 200,
        "x" + "é" * 90,
        "a" * 70_000,
        "a" * 66_000 + "b",
        prose(3, 30) * 3,
    ]
    rows = [
        *((n, f"{prose(n + 10, 8)} {passage} {prose(n + 500, 8)}") for n in range(150)),
        *((200 + n, replace_random_words(prose(2, 120), n, 4)) for n in range(30)),
        *((300 + n, "".join(rng.choices("ab", k=400))) for n in range(20)),
        *enumerate(boundary_texts + periodic_texts, 400),
        *(
            (-5, long_text[90_000:90_200]),
            (2**62, long_text[1000:80_000]),
            (None, passage),
        ),
        *make_edge_case_rows(),
    ]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf):
        docs_df = with_conflicting_columns(make_documents_df(spark, rows))
        actual = collect_records(remove_repeated_passages(docs_df, window, shard_bytes))
    assert_matches_reference(actual, rows, window)


def test_texts_sharing_a_doc_id_are_deduplicated_independently(spark):
    passage, new_passage = prose(1, 30), prose(2, 30)
    shifted_rows = [
        (7, "x" * n + (passage if n % 2 else passage[::-1]) + new_passage)
        for n in range(600)
    ]
    rows = [(1, passage), *shifted_rows, shifted_rows[1], (8, new_passage)]
    actual = collect_records(
        remove_repeated_passages(make_documents_df(spark, rows), shard_bytes=2**12)
    )
    assert_matches_reference(actual, rows, 50)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_skewed_doc_id_is_distributed_across_blocks(spark, doc_id):
    blocks = Blocks.of(
        make_documents_df(spark, [(doc_id, prose(n, 20)) for n in range(400)]), 4000
    )
    assert (
        max(
            row["count"]
            for row in collect_records(blocks.rows.groupBy("block").count())
        )
        < 60
    )


def test_handles_empty_table_and_null_text(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
    actual = remove_repeated_passages(make_documents_df(spark, [(1, None)])).collect()
    assert list(map(tuple, actual)) == [(1, 0, [], b"")]
