from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import jaccard_join, queries
from tickscale.llm.jaccard_join import drop_near_duplicates, find_similarity_clusters
from tickscale.llm.jaccard_tiles import JaccardSimilarity


def reference_clusters(rows) -> Counter:
    """Compute each row's (doc_id, class_id, class_size, n_links) by comparing all pairs."""
    words = [(text or "").encode().split() for _, text in rows]
    shingles = [
        {tuple(w[start : start + 5]) for start in range(max(len(w) - 4, 1))}
        for w in words
    ]
    degrees = Counter()
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees.update((a, b))
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    cluster_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (row[0], cluster_ids[i], len(clusters[i]), degrees[i])
        for i, row in enumerate(rows)
    )


def make_adversarial_rows() -> list[tuple]:
    words = prose(1, 400).split()
    base_text = prose(2, 150)
    return [
        *((n, " ".join(words[10 * n : 10 * n + 100])) for n in range(25)),
        *((100 + n, replace_random_words(base_text, n, n % 4)) for n in range(60)),
        *((200 + n, base_text.replace(" ", "\n ", n)) for n in range(5)),
        *((300 + n, " ".join(prose(3, 104).split()[: 104 - n])) for n in (0, 20)),
        *((400 + n, " ".join(prose(4, 104).split()[: 104 - n])) for n in (0, 21)),
        *((500 + n, f"{prose(5, 60)} {prose(n + 50, 25)}") for n in range(30)),
        *enumerate(["two words", "two  words", "two words more"], 600),
        (700, replace_random_words(prose(899, 30_000), 1, 99)),
        *make_edge_case_rows(),
    ]


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir)]
    actual = queries.near_copies(spark, data_dir).collect()
    assert Counter(map(tuple, actual)) == reference_clusters(rows)


@pytest.mark.parametrize("block_nodes", [1024, 7])
def test_chains_dense_clusters_and_threshold_boundary_match_brute_force(
    spark, block_nodes
):
    actual_df = find_similarity_clusters(
        with_conflicting_columns(make_documents_df(spark, make_adversarial_rows())),
        block_nodes=block_nodes,
    )
    expected = reference_clusters(make_adversarial_rows())
    assert (
        (320, 300, 2, 1) in expected
        and (421, 421, 1, 0) in expected
        and (24, 0, 25, 1) in expected
    )
    assert Counter(map(tuple, actual_df.collect())) == expected


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows sent to tiles by each join in a test."""
    row_counts = []
    original_tiles = jaccard_join._tiles

    def spy_on_tiles(*dfs):
        row_counts.append(original_tiles(*dfs).count())
        return original_tiles(*dfs)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    return row_counts


def test_tile_rows_scale_linearly_with_near_duplicate_cluster_size(spark, tile_rows):
    base_text = prose(1, 200)
    rows = [
        *((n, replace_random_words(base_text, n, 1)) for n in range(1000)),
        (1000, f"{base_text} {prose(2, 30)}"),
    ]
    actual_df = (
        find_similarity_clusters(make_documents_df(spark, rows), block_nodes=16)
        .drop("doc_id")
        .distinct()
    )
    assert list(map(tuple, actual_df.collect())) == [(0, 1001, 1000)]
    assert tile_rows[0] < 1000 * JaccardSimilarity().bands


def test_links_near_duplicates_but_not_boilerplate_only_matches(spark, tile_rows):
    boilerplate = prose(1, 100)
    rows = [(n, f"{boilerplate} {prose(n + 10, 16 + n % 20)}") for n in range(1000)]
    rows += [(1000 + n, f"{rows[n][1]} more") for n in (0, 19)]
    actual = find_similarity_clusters(
        make_documents_df(spark, rows), block_nodes=16
    ).collect()
    assert Counter(map(tuple, actual)) == reference_clusters(rows)
    assert sum(row.n_links for row in actual) == 4
    assert tile_rows[0] < 1000 * JaccardSimilarity().bands


def test_mutually_dissimilar_texts_still_link_to_texts_with_fewer_unique_shingles(
    spark,
):
    boilerplate = prose(1, 100)
    rows = [(n, f"{boilerplate} {prose(n + 10, n // 3)}") for n in range(90)]
    actual = find_similarity_clusters(
        make_documents_df(spark, rows), block_nodes=4
    ).collect()
    assert Counter(map(tuple, actual)) == reference_clusters(rows)
    # With 96 shared shingles, a text can have at most 24 unique ones and still meet the threshold.
    assert {row.doc_id for row in actual if row.n_links} == set(range(75))


def test_keeps_one_row_per_cluster(spark):
    text = prose(1, 200)
    rows = [
        (None, text),
        (5, replace_random_words(text, 1, 1)),
        (7, text),
        (9, "b"),
        (9, "b"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_records(deduped_df)) == Counter(
        [5, 9, None]
    )


def test_posterior_matches_numerically_integrated_likelihood():
    grid = (np.arange(200_000) + 0.5) / 200_000
    likelihood = grid**22 * (1 - grid) ** 10
    expected = likelihood[grid >= 0.8].sum() / likelihood.sum()
    assert JaccardSimilarity().posterior(22, 32) == pytest.approx(expected, rel=1e-6)


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs_in_exactly_one_band():
    similarity = JaccardSimilarity()
    shared_prefix = prose(1, 100)
    dissimilar_texts = [f"{shared_prefix} {prose(n + 10, 70)}" for n in range(40)]
    similar_texts = [replace_random_words(prose(2, 300), n, 3) for n in range(10)]
    signature_bytes = b"".join(
        similarity.sign(pa.array(dissimilar_texts + similar_texts))[2]
    )
    signatures = np.frombuffer(signature_bytes, "<u2").reshape(50, -1)
    pair_mask = ~np.tri(50, dtype=bool)

    def count_candidates(config: JaccardSimilarity) -> np.ndarray:
        return sum(
            config.plausible_pairs(signatures, pair_mask, band)
            for band in range(config.bands)
        )

    assert count_candidates(JaccardSimilarity(tolerance=0))[:40, :40].sum() > 50
    assert not count_candidates(similarity)[:40, :40].any()
    assert (count_candidates(similarity)[40:, 40:] == pair_mask[40:, 40:]).all()


def test_empty_input_returns_no_rows_and_low_recall_banding_raises(spark):
    assert find_similarity_clusters(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="bands"):
        find_similarity_clusters(
            make_documents_df(spark, []), JaccardSimilarity(threshold=0.5)
        )
