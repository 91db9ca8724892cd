"""Generate a small edge-case market dataset. All data, including corrupt messages, is synthetic.

Rows are skewed toward one instrument, timestamps tie and fall on period boundaries, `seq` exceeds
the exact integer range of a double, and one row has enough duplicates to fill a segment by itself.
"""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import at, make_book_level, make_quote_json

SCALES = (5.0, 2.0, 1.0, 0.25, 0.1, 0.05)
PAIRS = [
    ("AAA_BBB", "AAA", "BBB", 0.01),
    ("AAA_CCC", "AAA", "CCC", 0.01),
    ("AAA_DDD", "AAA", "DDD", 0.001),
    ("DDD_BBB", "DDD", "BBB", 0.01),
    ("AAA_EEE", "AAA", "EEE", 0.01),
]

_FIRST_SEQ = 2**60
_TIME = pa.timestamp("us", "UTC")
_TICK_GAPS_SECONDS = (0, 0, 0.25, 30, 60, 60, 300, 900, 900, 3600)
_BAD_PRICES = (None, 0.0, -1.0, math.nan, math.inf)


def _generate_price_paths(rng: random.Random) -> dict[str, list[float]]:
    def generate_random_walk(count: int, price: float, step: float) -> list[float]:
        prices = []
        for _ in range(count):
            price = round(
                price + step * rng.choice((-8, -2, -1, -1, 0, 0, 1, 1, 2, 8)), 12
            )
            prices.append(price * rng.choices((1, 1.03, 0.97), (40, 1, 1))[0])
        return prices

    return {
        "AAA_BBB": generate_random_walk(420, 100, 0.0625),
        "AAA_CCC": generate_random_walk(130, 50, 0.04),
        "AAA_DDD": generate_random_walk(60, 2, 0.004),
        "aaa_bbb": [100.0],
        "AAA_BBB ": [100.0, 98.0],
        "EXACT_2.5_株": [
            rng.choice((95.0, 98.0, 99.0, 100.0, 101.0, 102.0)) for _ in range(70)
        ],
        "TINY": generate_random_walk(70, 2e-6, 4e-9),
        "FALLING": [100 - n / 2 for n in range(50)],
        "PEGGED": [7.5] * 50,
        "": generate_random_walk(12, 10, 0.02),
    }


def _generate_quotes(rng: random.Random) -> list[tuple]:
    """Return rows of (seq, instrument, quote time, bid, ask, arrival time)."""
    paths = _generate_price_paths(rng)
    instrument_order = [
        instrument for instrument, prices in paths.items() for _ in prices
    ]
    rng.shuffle(instrument_order)
    rows, elapsed_seconds = [], 0.0
    for index, instrument in enumerate(instrument_order):
        elapsed_seconds += rng.choice(_TICK_GAPS_SECONDS)
        quote_seconds = (
            elapsed_seconds - rng.choices((0, 1, 45, 100_000, -2), (30, 1, 2, 1, 1))[0]
        )
        price = paths[instrument].pop(0)
        half_spread = (
            rng.choice((0, 0.03125, 0.125, -0.03125))
            if instrument.startswith("AAA")
            else 0
        )
        row = (
            _FIRST_SEQ + 3 * index,
            instrument,
            at(quote_seconds),
            price - half_spread,
            price + half_spread,
            at(elapsed_seconds),
        )
        rows.append(row)
        if instrument == "AAA_CCC":
            rows.append((row[0], "TWIN", *row[2:]))
    return rows


def _generate_ticks(rng: random.Random) -> list[tuple]:
    rows = [row[:5] for row in _generate_quotes(rng)]
    for seq, instrument, ts, bid, ask in rng.sample(rows, 30):
        invalid_variants = [(None, ts, bid, ask), (instrument, None, bid, ask)]
        invalid_variants += [
            (instrument, ts, bad_price, ask) for bad_price in _BAD_PRICES
        ]
        invalid_variants += [
            (instrument, ts, bid, bad_price) for bad_price in _BAD_PRICES
        ]
        rows.append((seq + 1, *rng.choice(invalid_variants)))
    return rows


def _add_duplicate_and_corrupt_messages(
    rng: random.Random, rows: list[tuple]
) -> list[tuple]:
    """Return the messages plus duplicate or corrupt copies of a sample, each with a new `seq`."""
    extra_rows = []
    for seq, key, payload, log_time in rng.sample(rows, 60):
        variants = [(key, payload)] * 4 + [
            (None, payload),
            (key, None),
            (key, payload[:-9]),
            (key, "[]"),
        ]
        extra_rows.append(
            (seq + 301, *rng.choice([*variants, (key, "{}"), (key, "")]), log_time)
        )
    return rows + extra_rows


def _generate_pricing_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for seq, instrument, quote_time, bid, ask, arrival_time in _generate_quotes(rng):
        size = rng.choice((0, 500, 2**40))
        bids = [
            make_book_level(bid, size),
            *[make_book_level(str(bid * 1.001), size)] * rng.randrange(3),
        ]
        payload = make_quote_json(
            made=quote_time, bids=bids, asks=[make_book_level(repr(ask), size // 2)]
        )
        rows.append(
            (
                seq,
                "ONLY_LIVE" if instrument == "FALLING" else instrument,
                payload,
                arrival_time,
            )
        )
    return _add_duplicate_and_corrupt_messages(rng, rows)


def _generate_feed_messages(
    rng: random.Random, price_fields: tuple[str, ...]
) -> list[tuple]:
    rows, elapsed_seconds = [], 0.0
    for index in range(700):
        elapsed_seconds += rng.choice((*_TICK_GAPS_SECONDS[:-1], 0, 0)) + (
            90_000 if index == 500 else 0
        )
        instrument = rng.choices(
            ("AAA_BBB", "EXACT_2.5_株", "RETIRED", ""), (12, 3, 1, 1)
        )[0]
        scale = rng.choices((5.0, 2.0, 1.0, 0.75, 0.25), (1, 2, 6, 1, 2))[0]
        prices = {field: rng.choice((98, 99.5, 101.25)) for field in price_fields}
        direction = rng.choices((1, -1, 0), (20, 20, 1))[0]
        key = f"{instrument}_{rng.choices((scale, 3.0, ''), (50, 1, 1))[0]}"
        payload = json.dumps({"scale": scale, "direction": direction, **prices})
        log_seconds = elapsed_seconds - rng.choices((0, 900, 20_000), (20, 1, 1))[0]
        rows.append((_FIRST_SEQ + 3 * index, key, payload, at(log_seconds)))
    return _add_duplicate_and_corrupt_messages(rng, rows)


def write_edge_case_market(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all input tables as Parquet. If `empty` is set, only the lookup tables have rows."""
    rng = random.Random(seed)
    string_type = pa.string()
    double_type = pa.float64()
    message_schema = {
        "seq": pa.int64(),
        "msg_key": string_type,
        "msg_value": string_type,
        "log_time": _TIME,
    }
    tick_schema = {
        "seq": pa.int64(),
        "instrument": string_type,
        "ts": _TIME,
        "bid": double_type,
        "ask": double_type,
    }
    pair_schema = {
        "instrument": string_type,
        "base_currency": string_type,
        "quote_currency": string_type,
        "pip_size": double_type,
    }

    def duplicate_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, 25) + [rows[len(rows) // 3]] * 150
        rng.shuffle(rows)
        return [] if empty else rows

    tables = {
        "ticks": (tick_schema, duplicate_and_shuffle(_generate_ticks(rng))),
        "pricing": (
            message_schema,
            duplicate_and_shuffle(_generate_pricing_messages(rng)),
        ),
        "overshoot_feed": (
            message_schema,
            duplicate_and_shuffle(
                _generate_feed_messages(rng, ("prevExt", "ext", "price"))
            ),
        ),
        "dchange_feed": (
            message_schema,
            duplicate_and_shuffle(_generate_feed_messages(rng, ("prevExt",))),
        ),
        "scales": ({"scale": double_type}, [(scale,) for scale in sorted(SCALES)]),
        "currency_pairs": (pair_schema, PAIRS),
    }
    overshoot_rows = tables["overshoot_feed"][1]
    dchange_rows = [row for row in overshoot_rows if row[0] % 7 < 4]
    tables["paired_overshoot_feed"] = (message_schema, overshoot_rows)
    tables["paired_dchange_feed"] = (message_schema, dchange_rows)
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
