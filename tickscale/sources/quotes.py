"""Decoding of raw JSON quotes from batch or streaming sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    get,
    sort_array,
    struct,
    when,
)

from tickscale.functions.clock import parse_quote_time
from tickscale.functions.json import is_well_formed, with_json_object
from tickscale.functions.planning import prevent_inlining
from tickscale.functions.prices import is_finite_positive, mid_price
from tickscale.operators.timeline import Timeline
from tickscale.session import built_once
from tickscale.sources.screening import filter_valid
from tickscale.sources.tables import ensure_min_partitions

_BOOK_SIDE_TYPE = "array<struct<price string, liquidity bigint>>"
QUOTE_PAYLOAD_SCHEMA = f"time string, bids {_BOOK_SIDE_TYPE}, asks {_BOOK_SIDE_TYPE}"
QUOTE_COLUMNS = ("instrument", "seq", "log_time", "ts", "bid", "ask", "price")

# Spark's cast alone would also accept padded, hexadecimal and suffixed strings such as `1.5d`.
_DECIMAL_PATTERN = r"\A[0-9.eE+-]+\z"


def _parse_book_side(levels: Column) -> Column:
    is_decimal = array_join(levels.price, "").rlike(_DECIMAL_PATTERN)
    prices = when(is_decimal, levels.price.try_cast("array<double>"))
    return struct(prices.alias("price"), levels.liquidity.alias("liquidity"))


def _is_valid_side(side: Column) -> Column:
    """Check that a book side is non-empty and every level is valid. Relies on nulls sorting first."""
    min_price, min_liquidity = (
        get(sort_array(x), 0) for x in (side.price, side.liquidity)
    )
    is_finite = array_max(side.price) < float("inf")
    return is_finite_positive(min_price) & is_finite & min_liquidity.isNotNull()


@built_once
def _parse_quote() -> Column:
    payload = col("payload")
    return struct(
        payload.isNotNull().alias("is_object"),
        parse_quote_time(payload.time).alias("ts"),
        _parse_book_side(payload.bids).alias("bids"),
        _parse_book_side(payload.asks).alias("asks"),
    )


@built_once
def _screening_columns() -> dict[str, Column]:
    has_key = col("msg_key").isNotNull()
    has_time = col("ts").isNotNull()
    error_code = (
        when(~has_key, "no_key")
        .when(~(col("is_object") & is_well_formed("msg_value")), "not_json")
        .when(~has_time, "bad_time")
        .otherwise("bad_book")
    )
    is_valid = (
        has_key & has_time & _is_valid_side(col("bids")) & _is_valid_side(col("asks"))
    )
    reason = when(is_valid, None).otherwise(error_code)
    bid = get("bids.price", 0)
    ask = get("asks.price", 0)
    return {"bid": bid, "ask": ask, "price": mid_price(bid, ask), "reason": reason}


def validate_quotes(messages: DataFrame) -> DataFrame:
    """Decode every message and tag invalid ones with a rejection `reason`.

    The reason is the first match among `no_key`, `not_json`, `bad_time` and `bad_book`. The
    instrument always comes from the message key, not the payload. `bids` and `asks` hold `price`
    and `liquidity` arrays; `bid` and `ask` use the first level, even if a deeper one is better.
    """
    return (
        with_json_object(
            ensure_min_partitions(messages),
            "payload",
            "msg_value",
            QUOTE_PAYLOAD_SCHEMA,
        )
        .select(*messages.columns, prevent_inlining(_parse_quote()).alias("quote"))
        .selectExpr(*messages.columns, "msg_key AS instrument", "quote.*")
        .withColumns(_screening_columns())
    )


def get_valid_quotes(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid quotes with their order books, without deduplicating."""
    return filter_valid(validate_quotes(messages), strict).select(
        *QUOTE_COLUMNS, "bids", "asks"
    )


def decode_quotes(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the timestamp, top of book and mid price of valid, deduplicated quotes."""
    return get_valid_quotes(messages, strict).select(*QUOTE_COLUMNS).distinct()


def build_quote_timeline(messages: DataFrame, *extra_cols: Column) -> Timeline:
    """Build a per-instrument timeline of valid quotes with `seq`, `price` and `extra_cols`."""
    quotes = get_valid_quotes(messages).select(
        "instrument", "seq", "price", *extra_cols
    )
    keys = messages.selectExpr("msg_key AS instrument")
    return Timeline.cut(quotes, ["instrument"], ["seq"], sized_by=keys, costly=True)
