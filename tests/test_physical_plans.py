"""Tests for the physical plan properties that determine performance at scale."""

import re

import numpy as np
import pytest

from tests.builders import make_ticks_df, small_segment_settings
from tickscale.analytics import scale_choice, trading
from tickscale.batch.backfill import archived_state_messages
from tickscale.operators import timeline
from tickscale.plans.catalog import QUERIES
from tickscale.scratch import materialize, get_shared_folder
from tickscale.session import session_settings


@pytest.fixture
def plan(spark, odd_market, capsys):
    def explain_query(name: str) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, odd_market).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "dchange_events",
        "overshoot_scan",
        "classic_trend_legs",
        "scale_patterns",
        "scale_sweep",
    ],
)
def test_scan_reads_and_shuffles_each_tick_once(plan, name):
    plan_text = plan(name)
    assert [
        plan_text.count(operator) for operator in ("FileScan", "Exchange", "MapInArrow")
    ] == [1, 1, 1]


def test_archived_messages_are_emitted_in_tick_order_without_extra_shuffle(spark, plan):
    assert plan("overshoots_json").count("Exchange") == 1
    messages_df = archived_state_messages(
        make_ticks_df(spark, [100, 102, 102, 100.5]), [1.0, 2.0]
    )
    actual = [(row.seq, row.msg_key) for row in messages_df.collect()]
    assert actual == [
        (seq, f"EUR_USD_{scale}") for seq in (1, 2, 4) for scale in (2.0, 1.0)
    ]


def test_segmented_scan_samples_and_shuffles_ticks_once(
    spark, odd_market, capsys, monkeypatch
):
    materialized_dfs = []
    original_materialize = timeline.materialize
    monkeypatch.setattr(
        timeline,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    with small_segment_settings(spark):
        events_df = QUERIES["dchange_events"](spark, odd_market)
        events_df.collect()
        events_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan")[0]
    assert len(materialized_dfs) == 1
    assert len(re.findall(r"FileScan parquet \[seq.*bid", final_plan)) == 1
    assert re.search(
        r"ReusedExchange \[instrument#\d+, segment#\d+, seq.*price", final_plan
    )
    assert re.search(r"Sort \[instrument.*\n.*\+- Union", final_plan)


def test_calibration_rescans_only_a_small_subset_of_dense_ticks(spark, monkeypatch):
    price_changes = np.random.default_rng(0).normal(0, 4e-6, 40_000)
    ticks_df = make_ticks_df(spark, np.round(1 + np.cumsum(price_changes), 5))
    scanned_row_counts = []
    original_scan = scale_choice.scan

    def spy_on_scan(history, *args, **kwargs):
        scanned_row_counts.append(history.rows.count())
        return original_scan(history, *args, **kwargs)

    monkeypatch.setattr(scale_choice, "scan", spy_on_scan)
    result = scale_choice.calibrate_scales(ticks_df).collect()
    assert result[0].reversals > 0 and max(scanned_row_counts) < len(price_changes) / 2
    monkeypatch.setattr(
        scale_choice,
        "turning_prices",
        lambda full_history, _: full_history.select("price"),
    )
    assert scale_choice.calibrate_scales(ticks_df).collect() == result


def test_event_study_reads_ticks_once_by_arrival_and_once_by_time(plan, monkeypatch):
    monkeypatch.setattr(
        trading, "materialize", lambda df: df.explain() or materialize(df)
    )
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*bid", plan("post_reversal_returns")))
        == 2
    )


def test_tick_validation_filters_are_pushed_down_to_parquet(plan):
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan("dchange_events"))[1]
    assert (
        "IsNotNull(instrument)" in pushed_filters
        and "GreaterThan(bid,0.0)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["quotes_decode", "book_levels", "dchange_scan", "coastline_daily"]
)
def test_messages_are_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json") == 1
    assert not re.search("Python|Arrow|Pandas", plan_text)


def test_deduplication_lag_and_forward_fill_share_one_shuffle_and_sort(plan):
    plan_text = plan("dchange_scan")
    assert [
        plan_text.count(operator)
        for operator in ("Exchange hashpartitioning", "Sort [")
    ] == [1, 1]


def test_published_messages_are_hash_aggregated_without_sort(plan):
    plan_text = plan("stream_resume")
    assert "HashAggregate" in plan_text and "Sort" not in plan_text


def test_trend_ranking_applies_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("largest_trends"))


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )
