"""Tests for persisted tables and for batch job idempotency and crash recovery."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.builders import (
    START,
    make_messages_df,
    make_quote_rows,
    make_state_row,
    make_ticks_df,
    small_segment_settings,
    values,
)
from tests.comparison import assert_same_rows
from tickscale.analytics.tracking import directional_changes
from tickscale.batch.backfill import backfill
from tickscale.batch.state_log import StateLog
from tickscale.batch.trend_archive import TrendArchive
from tickscale.folders import Folder
from tickscale.sources.feeds import OVERSHOOT_FEED
from tickscale.sources.stored import KeyedTable, VersionedTable, replace_output

PRICES = [100, 102, 102, 101.5, 100.5, 99, 99.5, 100.25, 103]


def make_key_value_df(spark, **values_by_key: int):
    return spark.createDataFrame(values_by_key.items(), "key string, value long")


def test_failed_write_preserves_previous_output(spark, tmp_path):
    versioned_table = VersionedTable(spark, f"{tmp_path}/runs")
    failing_filter = raise_error("lost").isNull()
    versioned_table.write(1, make_key_value_df(spark, a=1))
    replace_output(make_key_value_df(spark, a=1), str(tmp_path), "table")
    with pytest.raises(SparkRuntimeException):
        versioned_table.write(2, make_key_value_df(spark, a=2).where(failing_filter))
    with pytest.raises(SparkRuntimeException):
        replace_output(
            make_key_value_df(spark, a=2).where(failing_filter), str(tmp_path), "table"
        )
    assert values(versioned_table.read(*versioned_table.numbers()), "*") == [
        ("a", 1, 1)
    ]
    assert values(spark.read.parquet(f"{tmp_path}/table"), "*") == [("a", 1)]


@pytest.mark.parametrize("rewrite_every", [1, 2, 64])
def test_upsert_inserts_updates_and_skips_replayed_batches(
    spark, tmp_path, rewrite_every
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), ["key"], rewrite_every=rewrite_every)

    batches = [
        make_key_value_df(spark, a=9, b=2),
        make_key_value_df(spark, a=3, c=4),
        make_key_value_df(spark, c=1),
    ]
    assert all(
        open_table().upsert(batch_df, batch_no)
        for batch_no, batch_df in enumerate(batches)
    )
    assert not any(
        open_table().upsert(batch_df, batch_no)
        for batch_no, batch_df in enumerate(batches)
    )
    assert values(open_table().read(), "*") == [("a", 3), ("b", 2), ("c", 1)]


def test_table_instance_aggregates_batches_and_deletes_only_its_own_snapshots(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), ["key"], [F.sum("value").alias("value")], 2
        )

    for table, batch_numbers in ((open_table(), range(2)), (open_table(), range(2, 9))):
        for batch_no in batch_numbers:
            table.upsert(make_key_value_df(spark, a=1), batch_no)
    assert values(open_table().read(), "*") == [("a", 9)]
    assert VersionedTable(spark, f"{tmp_path}/snapshots").numbers() == [1, 5, 7]


def test_backfill_writes_both_feeds_and_overwrites_on_rerun(spark, tmp_path):
    # The last message is intentionally malformed.
    messages_df = make_messages_df(
        spark, [*make_quote_rows(PRICES), (99, "EUR_USD", "{", START)]
    )
    first_run_rows = values(backfill(messages_df, [1.0], str(tmp_path)), "*")
    rerun_df = backfill(messages_df, [1.0], str(tmp_path))
    assert values(rerun_df, "*") == first_run_rows

    event = {"scale": 1.0, "direction": -1, "prevExt": 102.0}
    actual = values(rerun_df.where("seq = 5"), "feed", "msg_key", "msg_value")
    assert [(feed, key, json.loads(payload)) for feed, key, payload in actual] == [
        ("dchange", "EUR_USD_1.0", event),
        ("overshoot", "EUR_USD_1.0", event | {"ext": 100.5, "price": 100.5}),
    ]
    assert (tmp_path / "feeds/feed=dchange/quote_day=2024-03-29").is_dir()
    assert values(spark.read.parquet(f"{tmp_path}/feeds"), "*") == first_run_rows
    assert values(spark.read.parquet(f"{tmp_path}/rejected"), "seq", "reason") == [
        (99, "not_json")
    ]

    backfill(messages_df.where("seq < 3"), [1.0], str(tmp_path))
    assert values(spark.read.parquet(f"{tmp_path}/feeds"), "*") == first_run_rows[:3]
    assert spark.read.parquet(f"{tmp_path}/rejected").isEmpty()


def test_high_volume_series_is_written_by_multiple_tasks(spark, tmp_path):
    with small_segment_settings(spark):
        output_df = backfill(
            make_messages_df(spark, make_quote_rows(PRICES * 40)), [1.0], str(tmp_path)
        )
    assert sum("feed=overshoot" in file for file in output_df.inputFiles()) > 2


@pytest.mark.parametrize("moves_before_crash", [1, 2])
def test_interrupted_or_repeated_pruning_preserves_trend_endpoints(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    days = (0, 0, 0, 0, 1, 1, 2, 3, 2, 3, 3)
    directions = (1, 1, 1, -1, -1, -1, -1, 1, 1, 1, 1)
    rows = [
        make_state_row(n, direction, day * 86_400)
        for n, (day, direction) in enumerate(zip(days, directions))
    ]
    StateLog(spark, str(tmp_path)).store(
        OVERSHOOT_FEED.decode(make_messages_df(spark, rows * 2))
    )
    latest_partition_files = sorted((tmp_path / "states/log_day=2024-04-01").iterdir())
    remaining_moves = [Folder.move_to] * moves_before_crash
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Folder, "move_to", lambda *folders: remaining_moves.pop()(*folders)
        )
        StateLog(spark, str(tmp_path)).prune()

    state_log = StateLog(spark, str(tmp_path))
    expected = [(n,) for n in (0, 2, 3, 6, 7, 9, 10)]
    assert values(state_log.read(), "seq") == expected
    state_log.prune()
    assert values(spark.read.parquet(f"{tmp_path}/states"), "seq") == expected
    assert (
        sorted((tmp_path / "states/log_day=2024-04-01").iterdir())
        == latest_partition_files
    )


def test_repeated_and_interrupted_runs_match_single_full_run(
    spark, tmp_path, monkeypatch
):
    def update_archive(run: int) -> TrendArchive:
        start = 3 * (run - 1)
        archive = TrendArchive(spark, str(tmp_path))
        archive.update(
            make_ticks_df(spark, PRICES[start : start + 3], start + 1), [1.0, 0.4], run
        )
        return archive

    def fail_on_second_run(table, df, batch_no, original_upsert=KeyedTable.upsert):
        if batch_no == 2:
            raise InterruptedError
        return original_upsert(table, df, batch_no)

    update_archive(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_second_run)
        update_archive(2)
    *_, archive = (update_archive(run) for run in (3, 1, 2, 3))
    expected_df = directional_changes(make_ticks_df(spark, PRICES), [1.0, 0.4])
    assert_same_rows(archive.events().drop("run"), expected_df)
    assert values(archive.states(), "scale", "prev_ext", "ext") == [
        (0.4, 99, 103),
        (1.0, 99, 103),
    ]


def test_update_preserves_restored_states_of_untouched_series(spark, tmp_path):
    columns = ["instrument", "scale", "direction", "prev_ext", "ext", "price"]
    series_keys = [("EUR_USD", 0.75), ("EUR_USD", 1.0), ("IDLE", 1.0)]
    published_states = [(*key, -1, 110.0, 100.0, 100.0) for key in series_keys]
    archive = TrendArchive(spark, str(tmp_path))
    archive.restore(spark.createDataFrame(published_states, columns))
    archive.update(make_ticks_df(spark, [102]), [1.0], run=1)
    assert values(archive.events(), "direction", "prev_ext", "is_seed") == [
        (1, 100, False)
    ]
    updated_state = ("EUR_USD", 1.0, 1, 100, 102, 102)
    assert values(archive.states(), *columns) == [
        published_states[0],
        updated_state,
        published_states[2],
    ]
