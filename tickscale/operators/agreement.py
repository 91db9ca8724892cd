"""Exact clustering of sparse up/down sequences by pairwise agreement.

With missing values and a loose threshold, hash-based pruning would lose valid links. Instead,
sequences are bit-packed, deduplicated and range-partitioned into blocks by active period and sign.
A pair of blocks (a tile) is a candidate only if exact bounds allow a link between them. Each tile
is compared by matrix multiplication and returns one row per member rather than per pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    shiftright,
    spark_partition_id,
)

from tickscale.functions.aggregates import sql_columns
from tickscale.operators.components import connected_components
from tickscale.scratch import materialize
from tickscale.session import get_task_slots

BLOCK_MEMBERS = 4096

_WORDS_PER_PRODUCT = 16
_TILES_PER_TASK = 64


@dataclass(frozen=True)
class LinkRule:
    """Minimum shared slot count and agreement ratio required to link two sequences."""

    min_shared: int
    min_agreement: float


def find_agreement_groups(
    signs: DataFrame, rule: LinkRule, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return each member's number of `links` and the `root` of its connected component.

    The input has columns `member`, `slot` and `is_up`, with one row per member and slot. The root
    is the smallest member in the component.
    """
    members = materialize(pack_signs(signs))
    distinct_sequences = (
        members.where(col("slots") >= rule.min_shared)
        .groupBy("words")
        .agg(F.min("member").alias("node"), count("*").alias("copies"))
    )
    blocks = assign_sorted_blocks(distinct_sequences, block_members)
    tile_results = materialize(
        _compare_tiles(blocks, find_candidate_tiles(blocks, rule), rule)
    )
    roots = connected_components(tile_results.selectExpr("node AS a", "tile_root AS b"))
    match_counts = tile_results.groupBy("node").agg(F.sum("matches").alias("matches"))
    sequence_groups = blocks.join(match_counts, "node").join(roots, "node", "left")
    return members.join(sequence_groups, "words", "left").selectExpr(
        "member",
        "coalesce(matches - 1, 0) AS links",
        "coalesce(root, node, member) AS root",
    )


def pack_signs(signs: DataFrame) -> DataFrame:
    """Bit-pack the signs into one row per member, with 64 slots per word."""
    bitmask = "shiftleft(1L, cast(slot & 63 AS int))"
    return (
        signs.groupBy("member", shiftright("slot", 6).alias("word_no"))
        .agg(
            expr(f"bit_or({bitmask}) AS present"),
            expr(f"bit_or(if(is_up, {bitmask}, 0)) AS up"),
        )
        .groupBy("member")
        .agg(
            expr("sort_array(collect_list(struct(word_no, present, up))) AS words"),
            expr("sum(bit_count(present)) AS slots"),
        )
    )


def assign_sorted_blocks(sequences: DataFrame, block_members: int) -> DataFrame:
    """Assign a `block` by range-partitioning sequences on first and last word index, then signs."""
    num_blocks = max(1, math.ceil(sequences.count() / block_members))
    sort_keys = (
        array_min("words.word_no"),
        array_max("words.word_no"),
        "words.up",
        "words",
    )
    partitioned = sequences.repartitionByRange(num_blocks, *sort_keys)
    return materialize(partitioned.withColumn("block", spark_partition_id()))


def find_candidate_tiles(blocks: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the block pairs (`low`, `high`) that may contain a link.

    Two members can share only slots present in both blocks, can agree only where both blocks have
    the same sign, and must disagree where one block is all up and the other is all down.
    """
    block_masks = (
        blocks.select("block", inline("words"))
        .withColumn("down", expr("present & ~up"))
        .groupBy("block", "word_no")
        .agg(
            *sql_columns(
                holders="count(*)", any_up="bit_or(up)", any_down="bit_or(down)"
            ),
            *sql_columns(all_up="bit_and(up)", all_down="bit_and(down)"),
        )
        .join(blocks.groupBy("block").count(), "block")
    )
    bounds = sql_columns(
        shared="sum(bit_count((a.any_up | a.any_down) & (b.any_up | b.any_down)))",
        agreeing="sum(bit_count((a.any_up & b.any_up) | (a.any_down & b.any_down)))",
        opposed="""sum(if(a.holders = a.count AND b.holders = b.count,
            bit_count((a.all_up & b.all_down) | (a.all_down & b.all_up)), 0))""",
    )
    min_agreeing = rule.min_agreement * greatest(
        lit(rule.min_shared), expr("agreeing + opposed")
    )
    return (
        block_masks.alias("a")
        .join(
            block_masks.alias("b"), expr("a.word_no = b.word_no AND a.block <= b.block")
        )
        .groupBy(col("a.block").alias("low"), col("b.block").alias("high"))
        .agg(*bounds)
        .where(
            (col("shared") >= rule.min_shared)
            & (col("agreeing") >= floor(min_agreeing))
        )
        .select("low", "high")
    )


def _compare_tiles(blocks: DataFrame, tiles: DataFrame, rule: LinkRule) -> DataFrame:
    tiles = materialize(tiles)
    num_tiles = max(tiles.count(), 1)
    num_partitions = max(
        min(num_tiles, get_task_slots(blocks.sparkSession)),
        num_tiles // _TILES_PER_TASK,
    )
    return (
        tiles.withColumn("block", explode(array_distinct(array("low", "high"))))
        .join(blocks, "block")
        .repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, rule),
            "node string, matches bigint, tile_root string",
        )
    )


def _compare_tile(tile: pa.Table, rule: LinkRule) -> pa.Table:
    """Return each node's count of matching members in the other block and its root in the tile."""
    tile = tile.sort_by("node")
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    shared_slots, net_agreement = np.zeros((2, len(left), len(right)), np.float32)
    for signs in _iter_sign_matrices(tile["words"].combine_chunks()):
        shared_slots += np.abs(signs[left]) @ np.abs(signs[right]).T
        net_agreement += signs[left] @ signs[right].T
    min_net_agreement = np.float64(2 * rule.min_agreement - 1) * shared_slots
    adjacency = (shared_slots >= rule.min_shared) & (net_agreement >= min_net_agreement)

    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(copies), np.int64)
    match_counts[left], match_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    roots = tile["node"].take(_find_tile_roots(adjacency, left, right, len(copies)))
    return pa.table({"node": tile["node"], "matches": match_counts, "tile_root": roots})


def _iter_sign_matrices(words: pa.ListArray):
    """Yield the sequences as rows of 1 (up), -1 (down) and 0 (missing), in bounded slot chunks."""
    row_indices = words.value_parent_indices().to_numpy()
    word_no, present, up = (field.to_numpy() for field in words.flatten().flatten())
    chunk_ids, offsets = np.divmod(
        np.unique(word_no, return_inverse=True)[1], _WORDS_PER_PRODUCT
    )
    for chunk_id in range(chunk_ids.max() + 1):
        in_chunk = chunk_ids == chunk_id
        present_bits, up_bits = (
            np.unpackbits(x[in_chunk].view(np.uint8)).reshape(-1, 64)
            for x in (present, up)
        )
        signs = np.zeros((len(words), offsets[in_chunk].max() + 1, 64), np.float32)
        signs[row_indices[in_chunk], offsets[in_chunk]] = 2.0 * up_bits - present_bits
        yield signs.reshape(len(words), -1)


def _find_tile_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Find the smallest node in each node's connected component, using breadth-first search."""
    roots = np.full(num_nodes, -1)
    for root in range(num_nodes):
        frontier = np.zeros(num_nodes, bool)
        frontier[root] = roots[root] < 0
        while frontier.any():
            roots[frontier] = root
            neighbours = np.zeros(num_nodes, bool)
            neighbours[right] = adjacency[frontier[left]].any(axis=0)
            neighbours[left] |= adjacency[:, frontier[right]].any(axis=1)
            frontier = neighbours & (roots < 0)
    return roots
