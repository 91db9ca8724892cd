"""Test streaming jobs across micro-batches, restarts and failures using synthetic messages."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import (
    START,
    at,
    make_event_row,
    make_messages_df,
    make_quote_rows,
    make_quote_json,
    make_state_row,
    values,
)
from tests.comparison import assert_same_rows, get_expected_result
from tickscale.plans import live
from tickscale.scales import DEFAULT_SCALES
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED
from tickscale.sources.stored import KeyedTable
from tickscale.sources.tables import MESSAGE_SCHEMA, MarketData
from tickscale.sources.topics import (
    EVENT_TOPIC,
    QUOTE_TOPIC,
    REJECT_TOPIC,
    STATE_TOPIC,
    FolderTopics,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
)
from tickscale.streaming import application, feed_jobs, quote_jobs
from tickscale.streaming.arrivals import classify_arrivals
from tickscale.streaming.inbox import Inbox
from tickscale.streaming.settings import StreamSettings
from tickscale.streaming.stateful import get_scale_band

QUOTES = make_quote_rows([100, 102, 102, 101.5, 100.5, 99, 99.5, 100.25, 103])
EVENTS = [(1, 1, 99), (5, -1, 102), (8, 1, 99)]
BAD_QUOTE = (10, "EUR_USD", "cut off {", START)


class StreamingHarness:
    """Test harness with a manually populated file source and an output directory for one job."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output_dir = str(folder / "output")
        self.output = FolderTopics(self.output_dir)
        (folder / "source").mkdir()

    def settings(self, **options) -> StreamSettings:
        source = FolderTopics(str(self.folder / "source"))
        defaults = {
            "source": source,
            "scales": [1.0],
            "checkpoint_dir": str(self.folder / "saved"),
        }
        return StreamSettings(**(defaults | options))

    def send(self, rows, topic=QUOTE_TOPIC) -> None:
        messages = make_messages_df(self.spark, rows).coalesce(1)
        messages.write.mode("append").parquet(f"{self.folder}/source/topic={topic}")

    def catch_up(self, **options) -> None:
        application.publish_feeds(
            self.spark, self.settings(**options), self.output
        ).catch_up()

    def events(self, scale=1.0) -> list[tuple]:
        events = DCHANGE_FEED.decode(
            self.output.read(self.spark, EVENT_TOPIC), strict=True
        )
        return values(
            events.where(events.scale == scale), "seq", "direction", "prev_ext"
        )


@pytest.fixture
def rig(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def test_running_application_publishes_events_incrementally(spark, rig):
    queries = application.publish_feeds(spark, rig.settings(), rig.output).start()
    try:
        for quotes, expected_events in ((QUOTES[:5], EVENTS[:2]), (QUOTES[5:], EVENTS)):
            rig.send(quotes)
            for query in queries:
                query.processAllAvailable()
            assert rig.events() == expected_events
    finally:
        for query in queries:
            query.stop()


@pytest.mark.parametrize("max_batch_bytes", [None, 400])
def test_interleaved_files_produce_same_feeds_for_any_batch_size(
    spark, rig, max_batch_bytes
):
    for start_idx in (2, 0, 1):
        rig.send(QUOTES[start_idx::3])
    rig.catch_up(source=FolderTopics(f"{rig.folder}/source", max_batch_bytes))
    assert rig.events() == EVENTS
    assert rig.output.read(spark, STATE_TOPIC, REJECT_TOPIC).count() == 8
    batches = list((rig.folder / "output/_spark_metadata").glob("[0-9]*"))
    assert len(batches) == 1 if max_batch_bytes is None else len(batches) > 3


def test_out_of_order_quote_is_rejected_or_fails_job(spark, rig):
    def make_classic_job(**options):
        settings = rig.settings(**options)
        return quote_jobs.append_classic_events(
            spark, settings, f"{rig.folder}/classic"
        )

    rig.send(QUOTES[:2] + QUOTES[3:5])
    rig.catch_up()
    make_classic_job().catch_up()
    rig.send(QUOTES[1:])
    rig.catch_up()
    rejects = rig.output.read(spark, REJECT_TOPIC)
    assert values(rejects, "seq", "msg_key", "reason") == [(3, "EUR_USD", "overtaken")]
    assert rig.events() == EVENTS
    with pytest.raises(StreamingQueryException, match="seq 3: overtaken"):
        make_classic_job().catch_up()
    make_classic_job(skip_overtaken=True).catch_up()
    assert values(make_classic_job().result(), "seq") == [(2,), (5,), (8,)]


def test_row_older_than_deduplication_state_is_not_treated_as_duplicate():
    old = np.arange(5000) * 2 - 2**62
    recent = np.arange(3000) + 2**62
    state = classify_arrivals(recent, classify_arrivals(old, None).memory).memory
    result = classify_arrivals(
        np.array([old[0], old[-1], old[-1] + 1, *recent, recent[-1] + 1]), state
    )
    assert (result.fresh.tolist(), result.overtaken.tolist()) == ([3003], [0, 2])
    assert len(result.memory) < 1000


def test_startup_fails_if_output_or_state_would_be_lost(spark, rig):
    rig.send(QUOTES)
    rig.catch_up()
    with pytest.raises(ValueError, match="already in use"):
        rig.catch_up(application_id="another")
    with pytest.raises(ValueError, match="key_splits=8"):
        rig.catch_up(key_splits=2)
    KeyedTable(spark, f"{rig.folder}/bars", ["id"]).upsert(spark.range(1), 0)
    with pytest.raises(ValueError, match="already in use"):
        quote_jobs.maintain_bars(spark, rig.settings(), f"{rig.folder}/bars").catch_up()


def archive_to_topic_folder(spark, settings, output):
    return quote_jobs.archive_quotes(spark, settings, output.root)


@pytest.mark.parametrize(
    ("make_job", "state_key"),
    [
        (application.publish_feeds, r"instrument#\d+, band#"),
        (application.publish_flips, r"series#"),
        (archive_to_topic_folder, r"salt#"),
    ],
)
def test_job_with_rejects_scans_parses_and_shuffles_once(
    spark, rig, capsys, make_job, state_key
):
    rig.send([*QUOTES, BAD_QUOTE])
    rig.send([make_state_row(n, 1, n) for n in range(9)] + [BAD_QUOTE], STATE_TOPIC)
    settings = rig.settings(
        source=FolderTopics(f"{rig.folder}/source", max_batch_bytes=None)
    )
    with make_job(spark, settings, rig.output).waiting() as query:
        query.processAllAvailable()
        query.explain()
        assert sum(progress["numInputRows"] for progress in query.recentProgress) == 10
    plan = capsys.readouterr().out.partition("== Initial Plan")[0]
    assert [plan.count(step) for step in ("FileScan", "from_json", "Exchange")] == [
        1,
        1,
        1,
    ]
    assert re.search(f"Exchange hashpartitioning.*{state_key}", plan)
    rejects = spark.read.parquet(rig.output_dir).where("reason IS NOT NULL")
    assert values(rejects, "seq", "msg_value", "reason") == [
        (10, BAD_QUOTE[2], "not_json")
    ]


def test_default_scales_are_evenly_distributed_across_bands():
    band_sizes = Counter(get_scale_band(scale, 8) for scale in DEFAULT_SCALES)
    assert sorted(band_sizes.values()) == [2, 3, 3, 3, 3, 3, 3, 4]
    assert len({get_scale_band(scale, 25) for scale in DEFAULT_SCALES}) == len(
        DEFAULT_SCALES
    )


def test_bars_count_each_quote_once_across_bands(spark, rig):
    rig.send(QUOTES)
    job = quote_jobs.maintain_bars(
        spark, rig.settings(scales=[2.0, 1.0, 0.4]), rig.output_dir
    )
    job.catch_up()
    # All three scales have a downturn. At 2.0 the last price gaps past the peak, so no upturn fires.
    assert values(job.result(), "quotes", "upturns", "downturns") == [(9, 2, 3)]


@pytest.mark.parametrize(
    "make_job",
    [
        quote_jobs.maintain_state_table,
        feed_jobs.maintain_flip_table,
        feed_jobs.maintain_trend_board,
    ],
)
def test_single_instrument_batch_writes_only_that_instrument(spark, rig, make_job):
    job = make_job(spark, rig.settings(), rig.output_dir)
    files = []
    for seq, keys in ((1, ("A", "B")), (2, ("B",))):
        rig.send(
            [row for key in keys for row in make_quote_rows([100 + seq], seq, key)]
        )
        rig.send(
            [make_state_row(seq, (-1) ** seq, seq, key=key) for key in keys],
            STATE_TOPIC,
        )
        job.catch_up()
        files.append(set(map(str, (rig.folder / "output").rglob("*.parquet"))))
    assert set(values(spark.read.parquet(*files[1] - files[0]), "instrument")) == {
        ("B",)
    }
    assert values(job.result(), "instrument") == [("A",), ("B",)]


def test_trend_board_uses_latest_state_per_series_regardless_of_arrival_order(
    spark, rig
):
    job = feed_jobs.maintain_trend_board(spark, rig.settings(), rig.output_dir)
    initial = [
        make_state_row(5, 1, 50),
        make_state_row(1, 1, 10, 2.0),
        make_state_row(2, 1, 20, 0.5, price=1.5),
    ]
    late_and_new = [
        make_state_row(4, -1, 99),
        make_state_row(3, -1, 5, 2.0, price=1.25),
    ]
    for states, expected in (
        (initial, (3, 0, 2, None, 1)),
        (late_and_new, (2, 1, 1, 2, 1)),
    ):
        rig.send(states, STATE_TOPIC)
        job.catch_up()
        actual = values(
            job.result(), "* EXCEPT (updated_at)", "unix_seconds(updated_at)"
        )
        assert actual == [("EUR_USD", *expected, at(50).timestamp())]


def test_deduplicates_across_batches_and_restarts(spark, rig):
    for quotes in (QUOTES[1::-1], QUOTES[:5], QUOTES[:2], QUOTES[4:] * 2, []):
        rig.send(quotes)
        rig.catch_up()
    assert rig.events() == EVENTS
    assert rig.output.read(spark, EVENT_TOPIC).count() == len(EVENTS)
    state_seqs = [seq for (seq,) in values(rig.output.read(spark, STATE_TOPIC), "seq")]
    assert state_seqs == [1, 2, 4, 5, 6, 7, 8, 9]


def test_new_scale_is_initialized_on_unchanged_price(spark, rig):
    for quotes, scales in ((QUOTES[:2], [2.0, 1.0]), (QUOTES[2:], [1.0, 0.4])):
        rig.send(quotes)
        rig.catch_up(scales=scales)
    assert rig.events(2.0) == EVENTS[:1]
    assert rig.events(1.0) == EVENTS
    assert rig.events(0.4) == [(3, 1, 102 * 0.99), (4, -1, 102), (7, 1, 99)]
    states = rig.output.read(spark, STATE_TOPIC)
    assert values(states.where("seq = 3"), "msg_key") == [("EUR_USD_0.4",)]


def test_long_run_without_reversals_emits_bounded_arrays(spark, rig, monkeypatch):
    def scan_with_size_check(*args, scan=application.scan_stream):
        return scan(*args).where("assert_true(array_size(seq) <= 100) IS NULL")

    monkeypatch.setattr(application, "scan_stream", scan_with_size_check)
    prices = [100 - n % 7 / 8 for n in range(300)]
    rig.send(make_quote_rows(prices))
    rig.catch_up()
    states = OVERSHOOT_FEED.contents(rig.output.read(spark, STATE_TOPIC))
    assert values(states, "seq", "ext", "price") == [
        (n, 100, x) for n, x in enumerate(prices, 1)
    ]
    assert values(rig.output.read(spark, EVENT_TOPIC), "seq") == [(1,)]


def test_malformed_quote_is_routed_to_reject_topic_unchanged(spark, rig):
    rig.send([*QUOTES, BAD_QUOTE])
    rig.catch_up()
    rejects = rig.output.read(spark, REJECT_TOPIC)
    actual = values(rejects, "seq", "msg_key", "msg_value", "reason")
    assert actual == [(*BAD_QUOTE[:3], "not_json")]
    assert rig.events() == EVENTS


def test_application_resumes_without_data_loss_after_strict_mode_failure(spark, rig):
    rig.send([*QUOTES, BAD_QUOTE])
    with pytest.raises(StreamingQueryException, match="bad input at seq 10"):
        rig.catch_up(strict=True)
    assert not spark.streams.active
    rig.catch_up()
    assert rig.events() == EVENTS


def test_separate_stages_match_combined_application(spark, rig, tmp_path):
    staging, flips_output = (
        FolderTopics(str(tmp_path / name)) for name in ("between", "flips")
    )
    for quotes in (QUOTES[:4], QUOTES[4:]):
        rig.send(quotes)
        application.publish_states(spark, rig.settings(), staging).catch_up()
        application.publish_flips(
            spark, rig.settings(source=staging), flips_output
        ).catch_up()
    rig.catch_up()
    assert_same_rows(
        flips_output.read(spark, EVENT_TOPIC), rig.output.read(spark, EVENT_TOPIC)
    )


def test_series_sharing_state_rows_flip_independently(spark, rig):
    keys = [f"A\0{i}" for i in range(400)]
    source = FolderTopics(f"{rig.folder}/source", max_batch_bytes=None)
    job = application.publish_flips(
        spark, rig.settings(source=source, key_splits=1), rig.output
    )
    initial = [
        make_state_row(n + 5, (-1) ** n, 0, key=key) for n, key in enumerate(keys)
    ]
    rising = [make_state_row(n + 6, 1, 1, key=key) for n, key in enumerate(keys)]
    late_state = make_state_row(1, -1, 0, key=keys[8])
    for states in (initial, [*rising[:200], late_state], rising + initial):
        rig.send(states, STATE_TOPIC)
        with job.waiting() as query:
            query.processAllAvailable()
            assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] <= 128
    expected_flips = sorted(row[:2] for row in initial + rising[1::2])
    assert values(job.result(), "seq", "msg_key") == expected_flips
    rejects = rig.output.read(spark, REJECT_TOPIC)
    assert values(rejects, "seq", "msg_key", "reason") == [
        (*late_state[:2], "overtaken")
    ]


def test_instruments_sharing_state_rows_reverse_independently(spark, rig):
    keys = [f"A{i}" for i in range(300)]
    source = FolderTopics(f"{rig.folder}/source", max_batch_bytes=None)
    job = application.publish_feeds(
        spark, rig.settings(source=source, key_splits=1), rig.output
    )
    for seq, prices, batch_keys in (
        (1, [100, 102], keys),
        (3, [100.5], keys[::2]),
        (4, [100], keys),
    ):
        rig.send(
            [row for key in batch_keys for row in make_quote_rows(prices, seq, key)]
        )
        with job.waiting() as query:
            query.processAllAvailable()
            assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] <= 128
    expected = [
        (f"{key}_1.0", seq) for n, key in enumerate(keys) for seq in (1, 3 + n % 2)
    ]
    assert values(rig.output.read(spark, EVENT_TOPIC), "msg_key", "seq") == sorted(
        expected
    )


def test_stage_relay_sorts_quotes_but_not_published_states(
    spark, odd_market, monkeypatch
):
    delivered_counts = []
    original_deliver = Inbox.deliver

    def deliver_spy(inbox, messages, *args):
        delivered_counts.append(messages.count())
        original_deliver(inbox, messages, *args)

    monkeypatch.setattr(Inbox, "deliver", deliver_spy)
    actual = live.stream_stage_relay(spark, odd_market)
    assert delivered_counts == [MarketData(spark, odd_market).pricing().count()]
    assert_same_rows(actual, get_expected_result(odd_market, "stream_stage_relay"))


def test_batch_replay_after_crash_is_idempotent(spark, rig, monkeypatch):
    def crash_after_upsert(table, df, batch_id, upsert=KeyedTable.upsert):
        upsert(table, df, batch_id)
        raise InterruptedError

    job = quote_jobs.maintain_bars(spark, rig.settings(), rig.output_dir)
    rig.send(QUOTES[:5])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_after_upsert)
        job.catch_up()
    late_quote = (10, "EUR_USD", make_quote_json(104, 104, at(0)), at(90_000))
    rig.send([*QUOTES[4:], late_quote])
    job.catch_up()
    bars = job.result().drop("instrument", "bar_start")
    assert values(bars, "*") == [(10, 104, 104, 99, 103, 1, 1)]


def test_late_event_merges_two_bursts(spark, rig):
    job = feed_jobs.maintain_reversal_bursts(spark, rig.settings(), rig.output_dir)
    isolated = [
        make_event_row(2, 1.0, 1, 0),
        make_event_row(3, 2.0, 1, 1800),
        make_event_row(4, 1.0, 1, 2700.001),
    ]
    late_and_resent = [make_event_row(1, 1.0, -1, 900), make_event_row(9, 1.0, 1, 0)]
    for events, expected in (
        (isolated, [(1,), (1,), (1,)]),
        (late_and_resent, [(1,), (3,)]),
    ):
        rig.send(events, EVENT_TOPIC)
        job.catch_up()
        assert values(job.result(), "event_count") == expected


def test_confirmation_can_arrive_before_confirmed_event(spark, rig):
    job = feed_jobs.append_confirmations(
        spark, rig.settings(scales=[1.0, 2.0]), rig.output_dir
    )
    coarse_events = [
        make_event_row(n, 2.0, 1, time)
        for n, time in enumerate((9.999, 10, 3610, 3610.001))
    ]
    for events in (
        coarse_events,
        [make_event_row(1, 1.0, 1, 10), make_event_row(2, 1.0, -1, 10)],
    ):
        rig.send(events, EVENT_TOPIC)
        job.catch_up()
    delay_expr = "unix_seconds(confirm_time) - unix_seconds(log_time)"
    assert values(job.result(), "direction", delay_expr) == [(1, 0), (1, 3600)]


def test_starting_job_preserves_session_config(spark, rig):
    original_conf = spark.conf.getAll
    rig.send([make_event_row(1, 1.0, 1, 0)], EVENT_TOPIC)
    feed_jobs.maintain_reversal_counts(spark, rig.settings(), rig.output_dir).catch_up()
    assert spark.conf.getAll == original_conf


def test_messages_round_trip_through_kafka_records(spark):
    rows = [
        (7, "株_0.5", '{"é":1}', START, None, EVENT_TOPIC),
        (8, None, None, START, "no_key", REJECT_TOPIC),
    ]
    schema = "seq long, msg_key string, msg_value string, log_time timestamp"
    messages = spark.createDataFrame(rows, f"{schema}, reason string, topic string")
    records = to_kafka_records(messages)
    assert dict(records.dtypes) == {
        "topic": "string",
        "key": "binary",
        "value": "binary",
        "headers": "array<struct<key:string,value:binary>>",
    }
    broker_fields = (
        "0 AS partition",
        "41L AS offset",
        "timestamp_seconds(1) AS timestamp",
    )
    delivered = records.selectExpr("*", *broker_fields)
    assert_same_rows(from_kafka_records(delivered).drop("partition"), messages)
    without_headers = from_kafka_records(
        delivered.withColumn("headers", F.slice("headers", 1, 0))
    )
    assert values(without_headers, "seq", "unix_seconds(log_time)") == [(41, 1)] * 2


def test_counts_null_key_messages_across_partitions(spark, rig):
    class PartitionedSource:
        def subscribe(self, spark, topic):
            reader = spark.readStream.schema(f"{MESSAGE_SCHEMA}, partition int")
            return reader.parquet(f"{rig.folder}/source")

    job = quote_jobs.monitor_feed_health(
        spark, rig.settings(source=PartitionedSource()), rig.output_dir
    )
    for partition, offsets in ((0, range(10, 40)), (1, range(20))):
        messages = make_messages_df(
            spark, [(offset, None, "{}", START) for offset in offsets]
        )
        writer = messages.withColumn("partition", lit(partition)).write
        writer.mode("append").parquet(f"{rig.folder}/source")
        job.catch_up()
    assert values(job.result(), "messages", "bad") == [(50, 50)]


def test_kafka_source_uses_earliest_offsets_and_client_options():
    options = KafkaTopics("broker.invalid:9092", {"client.id": "desk"}).source_options(
        "pricing"
    )
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "desk",
        "subscribe": "pricing",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
