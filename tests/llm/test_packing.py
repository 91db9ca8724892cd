import random
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import packing, queries
from tickscale.llm.bin_exchange import best_fit_decreasing, improve_packing, pack_bins


def reference_chunks(tokenizer, rows, capacity: int) -> Counter:
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(token_ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            chunks[doc_id, chunk_index, start, end - start, checksum] += 1
    return chunks


def validate_and_get_sequence_lengths(
    packed_chunks: list[dict], expected: Counter, capacity: int
) -> list[int]:
    """Assert that chunks match `expected` and fit without gaps or overlaps; return sequence lengths."""
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert (
        Counter(tuple(row[name] for name in columns) for row in packed_chunks)
        == expected
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_chunks, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_local_search_uses_one_fewer_bin_than_best_fit():
    bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(bins) == 3
    assert sorted(map(sorted, improve_packing(bins, 10, max_sweeps=10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


def test_local_search_is_closer_to_lower_bound_than_best_fit():
    sizes = random.Random(0).choices(range(150, 600), k=3000)
    lower_bound = sum(sizes) / 1024
    assert (
        len(pack_bins(sizes, 1024, 32)) - lower_bound
        < (len(best_fit_decreasing(sizes, 1024)) - lower_bound) / 2
    )


def test_local_search_swaps_two_items_for_one():
    bins = improve_packing([[60, 19, 19], [40], [45], [48]], 100, max_sweeps=1)
    assert [40, 60] in map(sorted, bins)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_local_search_preserves_items_and_never_decreases_sum_of_squared_loads(sizes):
    for initial_bins in (best_fit_decreasing(sizes, 20), [[size] for size in sizes]):
        bins = improve_packing(initial_bins, 20, max_sweeps=50)
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert all(0 < sum(items) <= 20 for items in bins)
        assert sum(sum(items) ** 2 for items in bins) >= sum(
            sum(items) ** 2 for items in initial_bins
        )


def test_query_matches_reference_tokenizer_and_packs_near_optimally(
    spark, corpus_dir, library_tokenizer
):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table_rows(corpus_dir)]
    packed_chunks = collect_records(queries.packed_pieces(spark, corpus_dir))
    sequence_lengths = validate_and_get_sequence_lengths(
        packed_chunks, reference_chunks(library_tokenizer, rows, 1024), 1024
    )
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 1024


def test_sharded_packing_preserves_token_ids_of_edge_case_rows(
    spark, bpe, library_tokenizer
):
    rows = [*make_edge_case_rows(), *((n, " a" * n) for n in (254, 255, 256, 511, 512))]
    chunks = packing.tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)), bpe, capacity=256
    )
    conflicting_df = chunks.selectExpr(
        "*", "'x' AS offset", "'y' AS item", "'z' AS shard"
    )
    packed_df = packing.pack_pieces(conflicting_df, capacity=256, shard_pieces=100)
    chunks = collect_records(packed_df)
    validate_and_get_sequence_lengths(
        chunks, reference_chunks(library_tokenizer, rows, 256), 256
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(packing.assemble_sequences(packed_df))
    }
    for chunk in chunks:
        token_ids = sequences[chunk["sequence_id"]]["ids"]
        assert (
            token_ids[chunk["offset"] :][: chunk["length"]] == chunk["ids"]
            and chunk["item"] == "y"
        )


def test_empty_input_returns_no_chunks(spark, bpe):
    assert packing.build_packing_plan(make_documents_df(spark, []), bpe).isEmpty()
