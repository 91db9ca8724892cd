"""Tests comparing the generic distributed operators with brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, lead

from tests.builders import small_segment_settings, values
from tickscale.operators import agreement
from tickscale.operators import timeline as timeline_module
from tickscale.operators.agreement import LinkRule, find_agreement_groups
from tickscale.operators.asof import asof_join
from tickscale.operators.components import connected_components
from tickscale.operators.stationary import compute_stationary_distribution
from tickscale.operators.timeline import Timeline
from tickscale.session import session_settings


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key and `seq` skewed towards zero."""
    key_expr = "if(id % 3 = 0, 'hot', string(id % 200)) AS key"
    sparse_value_expr = "if(id % 9001 = 0, id, NULL) AS x"
    return spark.range(60_000).selectExpr(
        key_expr, "id * id * id AS seq", sparse_value_expr
    )


@pytest.mark.parametrize("broadcast_limit", [0, timeline_module.MAX_BROADCAST_CUTS])
def test_hot_key_is_split_into_bounded_consecutive_segments(
    spark, skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(timeline_module, "MAX_BROADCAST_CUTS", broadcast_limit)
    with small_segment_settings(spark, rows=1_000):
        segmented_df = Timeline.cut(skewed, ["key"], ["seq"]).rows
    stats_df = segmented_df.groupBy("key", "segment").agg(
        count("*"), F.min("seq"), F.max("seq")
    )
    _, segment_ids, sizes, min_seqs, max_seqs = zip(
        *values(stats_df.where("key = 'hot'"), "*")
    )
    assert segment_ids == tuple(range(1 - len(segment_ids), 1))
    assert sum(sizes) == 20_000 and max(sizes) <= 1_000
    assert all(
        max_seq < next_min_seq for max_seq, next_min_seq in zip(max_seqs, min_seqs[1:])
    )
    assert segmented_df.where("key <> 'hot' AND segment <> 0").isEmpty()


def test_heavily_repeated_rows_are_deduplicated_before_reaching_one_task(spark):
    df = spark.range(30_000).selectExpr("'hot' AS key", "if(id % 3 = 0, 7, id) AS seq")
    with small_segment_settings(spark, rows=1_000):
        timeline = Timeline.cut(df, ["key"], ["seq"])
    assert (
        timeline.rows.groupBy("segment").count().agg(F.max("count")).first()[0] <= 1_000
    )


def test_lag_forward_fill_and_lead_span_multiple_segments(spark, skewed):
    key_window = Window.partitionBy("key").orderBy("seq")
    expected_df = skewed.select(
        "seq", lag("seq").over(key_window), last("x", True).over(key_window)
    )
    expected_df = expected_df.join(
        skewed.select("seq", lead("seq").over(key_window)), "seq"
    )
    with small_segment_settings(spark, rows=1_000):
        timeline = Timeline.cut(skewed.union(skewed), ["key"], ["seq"]).distinct()
    actual = timeline.with_previous(before=col("seq")).with_latest(held=col("x"))
    actual = actual.with_next(after=col("seq"))
    assert values(actual.rows, "seq", "before", "held", "after") == values(
        expected_df, "*"
    )


@pytest.mark.parametrize("segment_rows", [20, 10_000])
def test_asof_join_matches_latest_record_and_breaks_ties(spark, segment_rows):
    rng = random.Random(0)
    right_rows = [
        (rng.choice("ab"), rng.randrange(5, 40), n, rng.random()) for n in range(90)
    ]
    left_rows = [(rng.choice("abc"), rng.choice((20, n % 45)), n) for n in range(200)]
    with small_segment_settings(spark, segment_rows):
        joined_df = asof_join(
            spark.createDataFrame(left_rows, "key string, time int, seq int"),
            spark.createDataFrame(
                right_rows * 2, "key string, time int, seq int, x double"
            ),
            ["key"],
            "time",
            row_id="seq",
        )
    assert values(joined_df, "seq", "x") == [
        (
            n,
            max(
                (row for row in right_rows if row[0] == key and row[1] <= time),
                default=[None],
            )[-1],
        )
        for key, time, n in left_rows
    ]


def test_connected_components_of_long_chain_star_and_isolated_pair(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, n) for n in range(200, 260)),
        (300, 301),
        (301, 300),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert values(actual_df, "node", "root") == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_stationary_distribution_matches_matrix_power(spark, broadcast_bytes):
    rng = random.Random(0)
    num_nodes = 25
    damping = 0.6
    edges = [(a, b, 0.5) for a in range(20) for b in rng.sample(range(num_nodes), 2)]
    transition_matrix = np.full((num_nodes, num_nodes), 1 / num_nodes)
    transition_matrix[:20] = (1 - damping) / num_nodes
    for a, b, probability in edges:
        transition_matrix[a, b] += damping * probability
    edges_df = spark.createDataFrame(
        edges, "source long, target long, probability double"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        actual_df = compute_stationary_distribution(
            spark.range(num_nodes).toDF("node"), edges_df, damping, tolerance=1e-4
        )
    expected = np.linalg.matrix_power(transition_matrix, 500)[0]
    assert [prob for _, prob in values(actual_df, "*")] == pytest.approx(
        expected, rel=1e-4
    )


@pytest.mark.parametrize("block_members", [7, 1_000])
def test_agreement_groups_match_all_pairs_comparison(spark, block_members):
    rng = random.Random(0)
    slots = [-1, 0, 63, *rng.sample(range(64, 10**6), 20)]
    signs = {
        f"m{n:02}": {slot: rng.random() < 0.5 for slot in rng.sample(slots, 14)}
        for n in range(40)
    }
    signs |= {"copy": signs["m03"], "second copy": signs["m03"]}
    signs |= {"short": {0: True}, "tiny": {0: True}}

    def are_linked(a: str, b: str) -> bool:
        matches = [
            signs[a][slot] == signs[b][slot]
            for slot in signs[a].keys() & signs[b].keys()
        ]
        return len(matches) >= 8 and 4 * sum(matches) >= 3 * len(matches)

    edges = [pair for pair in combinations(signs, 2) if are_linked(*pair)]
    roots = reference_connected_components(signs, edges)
    rows = [
        (member, *sign)
        for member, member_signs in signs.items()
        for sign in member_signs.items()
    ]
    signs_df = spark.createDataFrame(rows, "member string, slot long, is_up boolean")
    assert values(
        find_agreement_groups(signs_df, LinkRule(8, 0.75), block_members), "*"
    ) == [
        (member, sum(member in edge for edge in edges), roots[member])
        for member in sorted(signs)
    ]


def test_prunes_block_pairs_with_disjoint_times_or_opposite_trends(spark):
    signs_df = spark.range(400 * 40).selectExpr(
        "id div 40 AS number",
        "format_string('m%03d', number) AS member",
        "number % 2 * 640 + id % 40 AS slot",
        "if(id % 40 < 9, getbit(number, int(id % 40)) = 1, number % 4 < 2) AS is_up",
    )
    rule = LinkRule(24, 0.75)
    blocks_df = agreement.assign_sorted_blocks(
        agreement.pack_signs(signs_df), block_members=50
    )
    assert agreement.find_candidate_tiles(blocks_df, rule).count() <= 8 * 9 / 2 / 2
    groups_df = find_agreement_groups(signs_df, rule, block_members=50)
    assert values(groups_df, "*") == [
        (f"m{n:03}", 99, f"m{n % 4:03}") for n in range(400)
    ]
