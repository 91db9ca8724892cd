"""Tests for decoding and validation. All messages, valid or malformed, are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, unix_seconds

from tests.builders import (
    START,
    make_book_level,
    make_messages_df,
    make_quote_json,
    make_ticks_df,
    values,
)
from tickscale.functions import clock, series
from tickscale.plans import decoding
from tickscale.scales import DEFAULT_SCALES, validate_scales
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED
from tickscale.sources.quotes import decode_quotes, validate_quotes
from tickscale.sources.tables import MarketData
from tickscale.sources.ticks import clean_ticks

VALID_QUOTE = make_quote_json()
QUOTE_CASES = {
    None: [
        VALID_QUOTE,
        f" \n{VALID_QUOTE}\t",
        json.dumps(json.loads(VALID_QUOTE), indent=2, sort_keys=True),
        make_quote_json(
            bid=2.0, ask=1.0, tradeable=False, instrument="OTHER", extra={"deep": [1]}
        ),
        *(
            make_quote_json(bids=[make_book_level(price)])
            for price in (1.5, 2, "2", "1e-05", 1e-5)
        ),
        *(
            make_quote_json(bids=[make_book_level("1", size)])
            for size in (0, -5, 2**63 - 1)
        ),
        *(
            make_quote_json(time=f"2024-02-29T23:59:59{fraction}Z")
            for fraction in ("", ".1", ".123456")
        ),
    ],
    "not_json": [
        *(None, "", "null", "[]", "7", '"text"', f"[{VALID_QUOTE}]"),
        *(
            VALID_QUOTE[:-1],
            VALID_QUOTE[:40],
            VALID_QUOTE.replace('"', "'"),
            VALID_QUOTE[:-1] + ",}",
        ),
        *(VALID_QUOTE + suffix for suffix in ("x", "}", "]", ",{}", VALID_QUOTE)),
        VALID_QUOTE + ',{"end_of_message":true}] junk',
        make_quote_json(extra=float("nan")),
    ],
    "bad_time": [
        "{}",
        *(
            make_quote_json(time=time)
            for time in (..., None, 5, "", "pendingZ", {"at": 1})
        ),
        *(
            make_quote_json(time=f"2024-04-08T{t}Z")
            for t in ("24:00:00", "10:60:00", "10:00:60")
        ),
        *(
            make_quote_json(time=f"2024-04-08T10:00:00{suffix}")
            for suffix in ("", ".Z", "+01:00", "Z\n")
        ),
        make_quote_json(time="2024-04-08T10:00:00.0123456789Z"),
        make_quote_json(time="2023-02-29T10:00:00Z", bids=[]),
    ],
    "bad_book": [
        *(
            make_quote_json(asks=side)
            for side in (..., None, [], [None], [7], "1.2", make_book_level("1"))
        ),
        *(
            make_quote_json(bids=[make_book_level("1"), make_book_level(p)])
            for p in ("n/a", "", "0", "-1", 0, None, True)
        ),
        *(
            make_quote_json(bids=[make_book_level(p)])
            for p in ("NaN", "Infinity", "1e999", "1.5d", " 1", "0x1p3")
        ),
        *(
            make_quote_json(bids=[make_book_level("1", size)])
            for size in (None, "5", 5.0, 2**63)
        ),
        make_quote_json(bids=[{"price": "1"}]),
    ],
}


def pairs_to_messages_df(spark, pairs):
    return make_messages_df(
        spark, ((seq, *pair, START) for seq, pair in enumerate(pairs))
    )


@pytest.mark.parametrize("reason", QUOTE_CASES)
def test_quote_validation_assigns_expected_reason(spark, reason):
    payloads = QUOTE_CASES[reason]
    validated_df = validate_quotes(
        pairs_to_messages_df(spark, (("EUR_USD", payload) for payload in payloads))
    )
    assert dict(values(validated_df, "msg_value", "reason")) == dict.fromkeys(
        payloads, reason
    )


def test_not_json_reason_matches_strict_parser_on_fuzzed_quotes(spark):
    def corrupt_payload(payload: str) -> str:
        start = rng.randrange(len(payload))
        return (
            payload[:start]
            + rng.choice('{}[]",:1x\\ ')
            + payload[start + rng.randrange(3) :]
        )

    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    payloads = {corrupt_payload(VALID_QUOTE) for _ in range(5_000)} | {
        VALID_QUOTE[:end] for end in range(len(VALID_QUOTE))
    }
    validated_df = validate_quotes(
        pairs_to_messages_df(spark, (("EUR_USD", payload) for payload in payloads))
    )
    rejected_payloads = {
        row.msg_value for row in validated_df.where("reason = 'not_json'").collect()
    }
    assert rejected_payloads == {
        payload for payload in payloads if not is_json_object(payload)
    }


def test_missing_key_takes_precedence_over_other_reasons(spark):
    validated_df = validate_quotes(
        pairs_to_messages_df(spark, [(None, VALID_QUOTE), (None, "{")])
    )
    assert values(validated_df, "reason") == [("no_key",)] * 2


def test_decode_quotes_uses_message_key_first_levels_and_truncated_timestamp(spark):
    bids = [make_book_level("1.24452"), make_book_level("1.3")]
    payload = make_quote_json(
        ask=1.24467, bids=bids, time="1969-12-31T23:59:58.999999999Z", instrument="X"
    )
    decoded_df = decode_quotes(pairs_to_messages_df(spark, [("eur_usd ", payload)]))
    assert values(
        decoded_df, "instrument", "unix_micros(ts)", "bid", "ask", "price"
    ) == [("eur_usd ", -1_001_000, 1.24452, 1.24467, (1.24452 + 1.24467) / 2)]


def test_dchange_validation_assigns_expected_reason(spark):
    def make_event_json(**fields) -> str:
        return json.dumps({"scale": 5, "direction": -1, "prevExt": 1.5, **fields})

    cases = {
        **{
            (key, make_event_json(note="é")): None
            for key in ("A_B_5.0", "A_2.5_5.0", "_5.0", "A\n_5.0")
        },
        ("A_0.0001", make_event_json(scale=1e-4)): None,
        **{
            (key, make_event_json()): "bad_key"
            for key in (None, "5.0", "A_5", "A_5.00", "A_15.0", "A_5.0 ")
        },
        **{
            ("A_5.0", make_event_json(direction=d)): "bad_fields"
            for d in (0, 2, 1.0, "1", None, 2**32 + 1)
        },
        **{
            ("A_5.0", make_event_json(prevExt=x)): "bad_fields"
            for x in (0, -1, "1.5", "NaN", "INF", None)
        },
        **{
            ("A_5.0", payload): "not_json"
            for payload in (None, make_event_json()[:-1], f"[{make_event_json()}]")
        },
    }
    validated_df = DCHANGE_FEED.screen(pairs_to_messages_df(spark, cases))
    assert {
        (row.msg_key, row.msg_value): row.reason for row in validated_df.collect()
    } == cases


def test_feed_parses_numbers_regardless_of_field_order_and_whitespace(spark):
    payloads = [
        json.dumps(dict(order(fields.items())), separators=separators, indent=indent)
        for price in (5, 0.1 + 0.2, 2.5e-9, 1e22 / 3)
        for fields in [
            {"scale": 1e-5, "direction": -1, "prevExt": price, "ext": 2, "price": 1.5}
        ]
        for order in (list, reversed)
        for separators in ((",", ":"), (", ", ": "), (" , ", " : "))
        for indent in (None, 1)
    ]
    messages_df = make_messages_df(
        spark, [(seq, "A", payload, START) for seq, payload in enumerate(payloads)]
    )
    expected = [
        ("A", seq, 1e-5, -1, json.loads(payload)["prevExt"], 2, 1.5)
        for seq, payload in enumerate(payloads)
    ]
    assert values(OVERSHOOT_FEED.contents(messages_df), "*") == expected


@pytest.mark.parametrize(
    "feed", [OVERSHOOT_FEED, DCHANGE_FEED], ids=lambda feed: feed.name
)
def test_feed_messages_match_schema_and_round_trip(spark, feed):
    prices = (0.1 + 0.2, 2.5e-9, 1e22 / 3)[: len(feed.prices)]
    scales = (*DEFAULT_SCALES, 1e-5, 1 / 3)
    rows = [
        ("A_2.5_株", scale, seq, START, -1, *prices) for seq, scale in enumerate(scales)
    ]
    states_df = spark.createDataFrame(rows, feed.columns)
    messages_df = feed.encode(states_df)
    fields = json.loads(messages_df.first().msg_value)
    assert list(fields) == ["scale", "direction", *feed.prices.values()]
    assert values(feed.decode(messages_df, strict=True), "*") == values(states_df, "*")


def test_series_keys_use_decimal_notation_and_round_trip(spark):
    scale_strings = [
        "0.0000125",
        "0.0005",
        "0.001",
        "0.25",
        "5.0",
        "10000000.0",
        "12345678.25",
    ]
    keys_df = spark.createDataFrame(
        [(float(text),) for text in scale_strings], "scale double"
    ).select(series.series_key(lit("A_1.5_B"), col("scale")).alias("key"))
    parsed_df = keys_df.select(
        series.parse_key_scale(keys_df.key),
        series.parse_key_instrument(keys_df.key),
        "key",
    )
    assert values(parsed_df, "*") == [
        (float(text), "A_1.5_B", f"A_1.5_B_{text}") for text in scale_strings
    ]


def test_calendar_functions_use_utc_for_pre_epoch_timestamps(spark):
    ts = lit(datetime(1969, 12, 28, 23, 59, 59, 999_999, UTC))
    hour_start = unix_seconds(clock.period_start(ts, clock.HOUR))
    date_parts = (
        clock.utc_date(ts).cast("string"),
        clock.utc_weekday(ts),
        clock.utc_hour(ts),
    )
    actual = spark.range(1).select(*date_parts, hour_start).first()
    assert tuple(actual) == ("1969-12-28", 7, 23, -262_800)


@pytest.mark.parametrize(
    "query",
    [
        decoding.quotes_decode,
        decoding.ticks_clean,
        decoding.overshoot_feed_decode,
        decoding.dchange_feed_decode,
    ],
)
def test_strict_mode_raises_on_invalid_input(spark, odd_market, query):
    with pytest.raises(SparkRuntimeException, match="bad input at seq"):
        query(spark, odd_market, strict=True).count()


def test_strict_mode_accepts_valid_input(spark):
    assert clean_ticks(make_ticks_df(spark, [1, 2]), strict=True).count() == 2


def test_valid_and_rejected_counts_sum_to_distinct_input_count(
    spark, odd_market, tmp_path
):
    valid_df = decoding.ticks_clean(spark, odd_market, output_dir=str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert {row.reason for row in rejected_df.collect()} == {
        "no_instrument",
        "no_time",
        "bad_price",
    }
    assert (
        valid_df.count() + rejected_df.count()
        == MarketData(spark, odd_market).ticks().distinct().count()
    )


@pytest.mark.parametrize("scales", [[0], [100], [-1], [float("nan")], [1, 2, 1.0]])
def test_rejects_invalid_scales(scales):
    with pytest.raises(ValueError, match="scales must"):
        validate_scales(scales)
