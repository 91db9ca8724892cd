"""Order book depth and bid-ask spread analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, try_sum

from tickscale.detection.detectors import Tracker
from tickscale.detection.scan import scan
from tickscale.detection.trace import Trace
from tickscale.functions.aggregates import sql_columns
from tickscale.functions.clock import utc_hour
from tickscale.operators.quantiles import compute_grouped_quantiles
from tickscale.sources.quotes import build_quote_timeline, get_valid_quotes
from tickscale.sources.ticks import get_valid_ticks

# Represents a depth that overflows 64 bits, since scan columns cannot be null.
_UNKNOWN_DEPTH_SENTINEL = f"{-(2**63)}L"


def book_levels(messages: DataFrame) -> DataFrame:
    """Explode valid quotes into one row per level, in message order, with cumulative `depth`."""
    quotes = get_valid_quotes(messages).select(
        "instrument", "seq", "ts", "bids", "asks"
    )
    side_keys = ("instrument", "seq", "side")
    depth = try_sum("liquidity").over(
        Window.partitionBy(*side_keys).orderBy("level_no")
    )
    return (
        quotes.dropDuplicates(["instrument", "seq"])
        .selectExpr("*", "stack(2, 'bid', bids, 'ask', asks) AS (side, book)")
        .select(*side_keys, "ts", "book.*")
        .selectExpr(
            *side_keys,
            "ts",
            "posexplode(arrays_zip(price, liquidity)) AS (place, level)",
        )
        .selectExpr(
            *side_keys, "place + 1 AS level_no", "ts", "level.price", "level.liquidity"
        )
        .withColumn("depth", depth)
    )


def _side_depth_sql(side: str) -> str:
    total_sql = (
        f"aggregate({side}.liquidity, 0L, (total, size) -> try_add(total, size))"
    )
    return f"coalesce({total_sql}, {_UNKNOWN_DEPTH_SENTINEL})"


def depth_at_reversals(messages: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return the order book's best prices, depth and imbalance at each tracker reversal.

    Each book is summarized before the shuffle and passed through the scan, which avoids a join.
    """
    book_summary = sql_columns(
        best_bid="array_max(bids.price)",
        best_ask="array_min(asks.price)",
        bid_size=_side_depth_sql("bids"),
        ask_size=_side_depth_sql("asks"),
    )
    schema = """
        scale double, seq bigint, direction int,
        best_bid double, best_ask double, bid_size bigint, ask_size bigint
    """
    reversals = scan(
        build_quote_timeline(messages, *book_summary),
        Tracker(),
        scales,
        Trace.reversals,
        schema,
    )
    depth_columns = sql_columns(
        bid_depth=f"nullif(bid_size, {_UNKNOWN_DEPTH_SENTINEL})",
        ask_depth=f"nullif(ask_size, {_UNKNOWN_DEPTH_SENTINEL})",
        imbalance="try_divide(double(bid_depth) - ask_depth, double(bid_depth) + ask_depth)",
    )
    return reversals.select("*", *depth_columns).drop("bid_size", "ask_size")


def spread_quantiles(
    ticks: DataFrame, pairs: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Compute approximate spread quantiles, in pips, per listed pair and UTC hour of the day."""
    spread_pips = expr("(ask - bid) / pip_size AS spread_pips")
    spreads = (
        get_valid_ticks(ticks)
        .join(pairs, "instrument")
        .select("instrument", "seq", utc_hour("ts").alias("day_hour"), spread_pips)
        .distinct()
    )
    group_keys = ("instrument", "day_hour")
    return compute_grouped_quantiles(
        spreads, group_keys, "spread_pips", quantiles, "tick_count"
    )
