"""Builders for small test inputs. All quotes and messages, including malformed ones, are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickscale.detection.relay import TICKS_PER_PASS_SETTING
from tickscale.operators.timeline import SEGMENT_ROWS_SETTING
from tickscale.session import session_settings
from tickscale.sources.tables import MESSAGE_SCHEMA, TICK_SCHEMA

START = datetime(2024, 3, 29, 22, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def small_segment_settings(spark: SparkSession, rows: int = 40, lap_ticks: int = 10**6):
    """Temporarily configure Spark to split small inputs into many segments and Arrow batches."""
    settings = {
        SEGMENT_ROWS_SETTING: str(rows),
        TICKS_PER_PASS_SETTING: str(lap_ticks),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    }
    return session_settings(spark, settings)


def make_ticks_df(
    spark: SparkSession, prices: Sequence[float], first_seq: int = 1
) -> DataFrame:
    """Build zero-spread ticks for one instrument at one-second intervals."""
    rows = [
        (seq, "EUR_USD", at(seq), float(price), float(price))
        for seq, price in enumerate(prices, first_seq)
    ]
    return spark.createDataFrame(rows, TICK_SCHEMA)


def make_book_level(price, liquidity=1_000_000) -> dict:
    return {"price": price, "liquidity": liquidity}


def make_quote_json(
    bid: float = 1.25, ask: float = 1.75, made: datetime = START, **overrides
) -> str:
    """Build a JSON quote. `overrides` replace or add fields; a value of `...` removes the field."""
    payload = {
        "type": "PRICE",
        "time": f"{made:%Y-%m-%dT%H:%M:%S.%f}789Z",
        "bids": [make_book_level(repr(bid))],
        "asks": [make_book_level(repr(ask))],
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in payload.items() if value is not ...}
    )


def make_quote_rows(
    prices: Iterable[float], first_seq: int = 1, key: str = "EUR_USD"
) -> list[tuple]:
    """Build zero-spread quote messages for one instrument at one-second intervals."""
    return [
        (seq, key, make_quote_json(price, price, at(seq)), at(seq))
        for seq, price in enumerate(prices, first_seq)
    ]


def make_event_row(
    seq: int, scale: float, direction: int, seconds: float, prev_ext=1.5
) -> tuple:
    """Build the message row for a published directional-change event."""
    value = json.dumps({"scale": scale, "direction": direction, "prevExt": prev_ext})
    return seq, f"EUR_USD_{scale}", value, at(seconds)


def make_state_row(
    seq: int, direction: int, seconds: float, scale=1.0, price=2.0, key: str = "EUR_USD"
) -> tuple:
    """Build the message row for the published state of a trend that started at price 1.5."""
    state = {
        "scale": scale,
        "direction": direction,
        "prevExt": 1.5,
        "ext": 2.0,
        "price": price,
    }
    return seq, f"{key}_{scale}", json.dumps(state), at(seconds)


def make_messages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), MESSAGE_SCHEMA)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
