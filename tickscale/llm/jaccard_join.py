"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

Follows BayesLSH-Lite of Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012):

1. Documents with the same words are deduplicated into one *node* with a MinHash signature.
2. Nodes that match in an LSH band share a bucket. Each pair is assigned to its first matching band.
3. In a hot bucket, each node is compared with its group's consensus text. Nodes close to it provably
   all match each other: they form a *clique*, whose pairs are counted without being compared.
4. Boilerplate creates oversized buckets of otherwise unrelated texts. Nodes with enough unique
   shingles form an *independent set*: provably no two of them match.
5. Each bucket is split into size-bounded blocks. A pair of blocks is a *tile*, the unit of work,
   unless both are from one clique or the independent set. Signatures prune each tile's pairs.
6. The remaining candidates are verified exactly. A tile emits a count and one edge per node.

Pairs are stored only as bitmaps within a tile, never as rows, and no bucket is capped or skipped.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from tickscale.functions.aggregates import sql_columns
from tickscale.llm.documents import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    row_key,
    select_rows_by_key,
    slice_batches,
    sanitized_text,
)
from tickscale.llm.jaccard_tiles import JaccardSimilarity, local_connected_components
from tickscale.operators.components import connected_components
from tickscale.operators.skew import aggregate_for_skew_join
from tickscale.scratch import materialize

# Target nodes per block. Nodes with more than _SHINGLES_PER_NODE shingles count proportionally more.
BLOCK_NODES = 1024
_SHINGLES_PER_NODE = 512

# Minimum bucket size at which clique detection is cheaper than pairwise comparison.
_HOT_BUCKET_NODES = 24

# Pairs in the independent set need no comparison either, so tiles treat it as a clique with this id.
_INDEPENDENT_SET_MARKER = b"strangers"

_MAX_MISS_PROBABILITY = 1e-3
_TILE_KEYS = ("band", "bucket", "low_block", "high_block")

# An edge from node `a` to node `b`, with the number of additional documents that match `a`.
_LINKS_SCHEMA = "a long, b long, linked long"


def find_similarity_clusters(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `class_id`, `class_size` and `n_links` per row.

    `n_links` counts the other rows that meet the similarity threshold with this row, including
    exact duplicates. A cluster is a connected component of these links, identified by its minimum id.

    Texts with no words, including nulls, are duplicates of each other, as are identical rows. Null
    ids sort last, so `class_id` is null only if every id in the cluster is null. Other columns are
    ignored, and empty input returns no rows. `block_nodes` does not affect the result.
    """
    row_digests, nodes = _cluster_documents(docs, similarity, block_nodes)
    return row_digests.join(nodes, "words_digest").select(
        "row_key.doc_id", col("head.doc_id").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the minimum id in each `find_similarity_clusters` cluster, with all columns."""
    _, nodes = _cluster_documents(docs, similarity, BLOCK_NODES)
    representatives = nodes.where("first_row = head")
    return select_rows_by_key(
        docs, representatives.select(col("head").alias("row_key"))
    )


def _cluster_documents(
    docs: DataFrame, similarity: JaccardSimilarity, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `words_digest`, and each digest's link count and cluster representative (`head`)."""
    if similarity.miss_probability > _MAX_MISS_PROBABILITY:
        raise ValueError("this threshold needs more bands, or fewer values in each")
    schema = "words_digest binary, n_shingles long, signature binary"
    signatures = materialize(map_texts(docs, similarity.sign, schema, key=row_key()))
    nodes = materialize(
        signatures.groupBy("words_digest")
        .agg(
            F.min("row_key").alias("first_row"),
            count("*").alias("copies"),
            first("n_shingles").alias("n_shingles"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_get_bucket_members(nodes, similarity, block_nodes))
    texts = materialize(
        nodes.join(members.select("node").distinct(), "node")
        .selectExpr("node", "copies", "first_row AS row_key")
        .join(
            docs.select(row_key(), sanitized_text().cast("binary").alias("text")),
            "row_key",
        )
        .dropDuplicates(["row_key"])
        .drop("row_key")
    )
    cliques = materialize(
        _find_cliques(_group_hot_bucket_nodes(members), texts, similarity)
    )
    grouped_members = members.join(cliques.select("node", "clique"), "node", "left")
    in_oversized_bucket = col("size") > block_nodes
    if not members.where(in_oversized_bucket).isEmpty():
        oversized_bucket_nodes = nodes.join(
            members.where(in_oversized_bucket), "node", "left_semi"
        )
        grouped_members = (
            grouped_members.join(
                _find_independent_set(oversized_bucket_nodes, texts, similarity),
                "node",
                "left",
            )
            .where(~(in_oversized_bucket & col("is_loner").eqNullSafe(True)))
            .withColumn("clique", coalesce("clique", "group"))
        )

    candidates = map_groups(
        _tiles(grouped_members, nodes.select("node", "signature")),
        _TILE_KEYS,
        partial(_prune_tile, similarity),
        "band int, bucket long, low_block long, high_block long, node long, partners binary",
    )
    verify = partial(_verify_tile, similarity)
    verified_links = map_groups(
        candidates.join(texts, "node"), _TILE_KEYS, verify, _LINKS_SCHEMA
    )
    links = materialize(verified_links.union(_build_clique_links(cliques)))
    return signatures.select("row_key", "words_digest"), _with_clusters(nodes, links)


def _get_bucket_members(
    nodes: DataFrame, similarity: JaccardSimilarity, block_nodes: int
) -> DataFrame:
    """Return the members of non-singleton buckets, with the fraction of a block each uses (`share`)."""
    band_bytes = 2 * similarity.band_values
    buckets = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    weight = greatest(col("n_shingles") / _SHINGLES_PER_NODE, lit(1))
    block_fraction = (
        least(weight / block_nodes, lit(1)).cast("decimal(8, 7)").alias("share")
    )
    members = nodes.select(
        "node", block_fraction, posexplode(array(*buckets)).alias("band", "bucket")
    )
    bucket_sizes = aggregate_for_skew_join(members, "bucket", count("*").alias("size"))
    return members.join(bucket_sizes.where("size > 1"), "bucket")


def _blocks(size_expr: str) -> str:
    return f"bigint(ceil({size_expr}))"


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("node"), col(blocks))


def _group_hot_bucket_nodes(members: DataFrame) -> DataFrame:
    """Assign each node in a hot bucket to one group (`crowd`) and a size-bounded `block` within it.

    Each node votes for its largest bucket, then adopts the most common vote in that bucket. This
    groups near-duplicates together even though each band misses some of them.
    """
    hot_members = members.where(col("size") >= _HOT_BUCKET_NODES)
    largest_buckets = hot_members.groupBy("node", "share").agg(
        F.max(struct("size", "bucket")).bucket.alias("choice")
    )
    votes = (
        hot_members.join(largest_buckets, "node").groupBy("bucket", "choice").count()
    )
    bucket_groups = aggregate_for_skew_join(
        votes, "bucket", F.max(struct("count", "choice")).choice.alias("crowd")
    )
    assignments = largest_buckets.withColumnRenamed("choice", "bucket").join(
        bucket_groups, "bucket"
    )
    block_counts = aggregate_for_skew_join(
        assignments, "crowd", *sql_columns(blocks=_blocks("sum(share)"))
    )
    block = _assign_block("blocks").alias("block")
    return assignments.join(block_counts, "crowd").select("node", "crowd", block)


def _find_cliques(
    node_groups: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the `clique` id of each node that is close to its block's consensus text."""

    def find_block_clique(_: tuple, block: Iterable[tuple]) -> Iterator[tuple]:
        nodes, doc_counts, contents = zip(*block)
        digest, is_close = similarity.clique(contents)
        return compress(zip(nodes, doc_counts, repeat(digest)), is_close)

    schema = "node long, copies long, clique binary"
    return map_groups(
        node_groups.join(texts, "node"), ("crowd", "block"), find_block_clique, schema
    )


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = aggregate_for_skew_join(
        cliques, "clique", *sql_columns(least="min(node)", documents="sum(copies)")
    )
    return cliques.join(totals, "clique").selectExpr(
        "node", "least", "documents - copies"
    )


def _find_independent_set(
    nodes: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find the nodes that have too many unique shingles to match each other.

    At threshold t, two matching texts share at least 2t / (1 + t) of their mean size, so one of them
    has a unique-shingle fraction of at most (1 - t) / (1 + t). Above 1 - t, a node matches no other
    input node and is flagged `is_loner`. Hash collisions and repeated shingles only make both
    bounds more conservative.
    """

    def emit_shingles(batches: Batches) -> Iterable[Columns]:
        for batch in slice_batches(batches):
            yield similarity.shingle_holders(batch["text"], batch["node"].to_numpy())

    shingle_counts = materialize(nodes.select("node", "n_shingles"))
    node_texts = texts.select("node", "text").join(shingle_counts, "node", "left_semi")
    unique_shingle_counts = (
        map_partitions(node_texts, emit_shingles, "shingle long, node long")
        .groupBy("shingle")
        .agg(*sql_columns(node="min(node)", reports="count(*)"))
        .where("reports = 1 AND node >= 0")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    numerator, denominator = similarity.ratio
    num_unique = col("own")
    slack = col("n_shingles") * (denominator - numerator)
    return materialize(
        shingle_counts.join(unique_shingle_counts, "node")
        .where(num_unique * (denominator + numerator) > slack)
        .select(
            "node",
            lit(_INDEPENDENT_SET_MARKER).alias("group"),
            (num_unique * denominator > slack).alias("is_loner"),
        )
    )


def _tiles(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Replicate each node and its signature to every tile it belongs to.

    A bucket's largest clique is its core. Core blocks have negative ids and are paired only with
    non-core blocks.
    """
    clique_sizes = members.groupBy("bucket", "clique").agg(
        F.sum("share").alias("share")
    )
    agg_exprs = sql_columns(
        core="max(struct(share, clique)) FILTER (WHERE clique IS NOT NULL)",
        total="sum(share)",
    )
    layouts = aggregate_for_skew_join(clique_sizes, "bucket", *agg_exprs).selectExpr(
        "bucket",
        "core.clique AS core_clique",
        f"{_blocks('zeroifnull(core.share)')} AS core_blocks",
        f"{_blocks('total - zeroifnull(core.share)')} AS loose_blocks",
    )
    in_core = col("clique") == col("core_clique")
    block = when(in_core, -1 - _assign_block("core_blocks"))
    first_paired_block = "if(block < 0, 0, -core_blocks)"
    return (
        members.join(layouts.where("loose_blocks > 0"), "bucket")
        .join(signatures, "node")
        .withColumn("block", block.otherwise(_assign_block("loose_blocks")))
        .selectExpr(
            "*", f"explode(sequence({first_paired_block}, loose_blocks - 1)) AS other"
        )
        .selectExpr(
            *("band", "bucket"),
            *(
                "least(block, other) AS low_block",
                "greatest(block, other) AS high_block",
            ),
            *("node", "block", "clique", "signature"),
        )
    )


def _prune_tile(
    similarity: JaccardSimilarity, tile: tuple, members: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield the nodes in at least one candidate pair. Bit j of `partners` refers to the j-th such node."""
    band, _, low_block, high_block = tile
    nodes, blocks, cliques, signatures = zip(*sorted(members))
    signature_matrix = np.frombuffer(b"".join(signatures), "<u2").reshape(
        len(nodes), -1
    )
    representatives = dict(zip(cliques, nodes))
    groups = np.array(
        [
            representatives[clique] if clique else node
            for node, clique in zip(nodes, cliques)
        ]
    )
    pair_mask = np.less.outer(nodes, nodes) & np.not_equal.outer(groups, groups)
    if low_block != high_block:
        pair_mask &= np.not_equal.outer(blocks, blocks)
    pairs = similarity.plausible_pairs(signature_matrix, pair_mask, band)
    candidate_indices = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
    for index in candidate_indices:
        yield *tile, nodes[index], np.packbits(
            pairs[index, candidate_indices]
        ).tobytes()


def _verify_tile(
    similarity: JaccardSimilarity, _: tuple, members: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each matched node, the minimum node in its tile-local component and its matching document count."""
    nodes, candidate_bitmaps, doc_counts, texts = zip(*sorted(members))
    num_nodes = len(nodes)
    doc_counts = np.array(doc_counts)
    bits = np.frombuffer(b"".join(candidate_bitmaps), np.uint8).reshape(num_nodes, -1)
    left, right = np.nonzero(np.unpackbits(bits, axis=1))
    is_match = similarity.linked(pa.array(texts, pa.large_binary()), left, right)
    left, right = left[is_match], right[is_match]
    link_counts = np.bincount(left, doc_counts[right], num_nodes) + np.bincount(
        right, doc_counts[left], num_nodes
    )
    roots = local_connected_components(num_nodes, left, right)
    for index in np.flatnonzero(link_counts):
        yield nodes[index], nodes[roots[index]], int(link_counts[index])


def _with_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("linked").alias("linked")
    )
    clustered = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(links), "node", "left")
        .selectExpr(
            *("words_digest", "first_row", "copies"),
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(linked, 0) AS n_links",
        )
    )
    agg_exprs = (F.min("first_row").alias("head"), F.sum("copies").alias("class_size"))
    return clustered.join(
        aggregate_for_skew_join(clustered, "root", *agg_exprs), "root"
    )
