"""Backtests of trend-following and contrarian strategies that trade on reversals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tickscale.analytics.classic import clock_events
from tickscale.detection.detectors import IntrinsicClock, Tracker
from tickscale.detection.scan import scan
from tickscale.detection.trace import Trace
from tickscale.functions.aggregates import latest_by, sql_columns
from tickscale.functions.clock import SECOND
from tickscale.operators.asof import asof_join
from tickscale.operators.skew import aggregate_for_skew_join
from tickscale.operators.timeline import Timeline
from tickscale.scratch import materialize
from tickscale.sources.feeds import SERIES_KEY_COLUMNS
from tickscale.sources.ticks import build_tick_timeline, get_valid_ticks


def returns_after_reversals(
    ticks: DataFrame,
    scales: Sequence[float],
    horizons_seconds: Sequence[int] = (60, 600, 3600),
) -> DataFrame:
    """Compute the mean forward return in the reversal's direction, per scale and horizon.

    All instruments are pooled. Horizons that end after the instrument's last quote are excluded.
    """
    schema = "scale double, seq bigint, ts timestamp, direction int, price double, is_turn boolean"
    timeline = build_tick_timeline(ticks).select("ts", "price")
    # Group by tick so that scales reversing on the same tick share their price lookups.
    event_ticks = materialize(
        scan(timeline, Tracker(), scales, Trace.reversals_and_newest_tick, schema)
        .groupBy("instrument", "seq", "ts", "price")
        .agg(
            expr(
                "collect_list(struct(scale, direction)) FILTER (WHERE is_turn) AS turns"
            )
        )
    )
    prices = get_valid_ticks(ticks).selectExpr(
        "instrument", "ts", "seq", "price AS later_price"
    )
    last_quotes = aggregate_for_skew_join(
        event_ticks, "instrument", F.max("ts").alias("last_ts")
    )
    horizon_end = expr(
        f"timestamp_micros(unix_micros(ts) + horizon_seconds * {SECOND}L)"
    )
    probes = (
        event_ticks.where("size(turns) > 0")
        .join(last_quotes, "instrument")
        .withColumn("horizon_seconds", explode(lit(list(horizons_seconds))))
        .withColumn("ts", horizon_end)
        .where("ts <= last_ts")
    )
    aggregations = sql_columns(
        samples="count(*)",
        gains="count_if(return_pct > 0)",
        losses="count_if(return_pct < 0)",
        mean_return_pct="avg(return_pct)",
    )
    return (
        asof_join(
            probes, prices, ["instrument"], "ts", row_id="seq", facts_sized_by=ticks
        )
        .select("*", inline("turns"))
        .withColumn(
            "return_pct", expr("100 * direction * (later_price - price) / price")
        )
        .groupBy("scale", "horizon_seconds")
        .agg(*aggregations)
    )


def reversal_trades(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Compute the return, net of spread, of each trade held from one reversal to the next."""
    schema = """
        scale double, segment int, seq bigint, direction int, reversals bigint,
        turn_bid double, turn_ask double, bid double, ask double
    """
    timeline = build_tick_timeline(ticks).select("price", "bid", "ask")
    detector = Tracker(remember=("bid", "ask"))
    return (
        scan(timeline, detector, scales, Trace.finished_trends, schema)
        .where("reversals > 0")
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "segment",
            "seq",
            "if(direction = 1, turn_ask, turn_bid) AS entry_price",
            "if(direction = 1, bid, ask) AS exit_price",
            "100 * direction * (exit_price - entry_price) / entry_price AS return_pct",
        )
    )


def trade_scores(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Compute trade and win counts, total gains and losses, and maximum drawdown per series.

    The cumulative return is computed within each segment. Drawdowns that span segments are then
    derived from the per-segment totals, peaks and troughs alone.
    """
    segment_window = Window.partitionBy(*SERIES_KEY_COLUMNS, "segment").orderBy("seq")
    segment_stats = (
        reversal_trades(ticks, scales)
        .withColumn("level", F.sum("return_pct").over(segment_window))
        .withColumn("peak", greatest(F.max("level").over(segment_window), lit(0.0)))
        .groupBy(*SERIES_KEY_COLUMNS, "segment")
        .agg(
            *sql_columns(
                trades="count(*)",
                wins="count_if(return_pct > 0)",
                gain_pct="sum(greatest(return_pct, 0))",
                loss_pct="sum(greatest(0, -return_pct))",
                total="sum(return_pct)",
                peak="max(peak)",
                trough="min(level)",
                inner_fall="max(peak - level)",
            )
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("segment")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    drawdown = expr("greatest(inner_fall, earlier_peak - opening - trough)")
    return (
        segment_stats.withColumn(
            "opening", zeroifnull(F.sum("total").over(preceding_window))
        )
        .withColumn(
            "earlier_peak", F.max(expr("opening + peak")).over(preceding_window)
        )
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trades", "wins", "gain_pct", "loss_pct")
            ),
            F.max(drawdown).alias("max_drawdown_pct"),
        )
    )


def coastline_lots(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return the lots of a strategy that sells one unit per up event and buys one per down event.

    A trade closes the latest lot on the opposite side (LIFO), or else opens a new one. The lot
    that took the position from n to n + 1 is therefore closed by the next trade that crosses the
    same step, so matching needs no stack. Open lots are marked to market at the instrument's last
    tick.
    """
    schema = (
        "scale double, segment int, seq bigint, direction int, bid double, ask double"
    )
    timeline = build_tick_timeline(ticks).select("price", "bid", "ask")
    trades = materialize(
        scan(timeline, IntrinsicClock(), scales, clock_events, schema).selectExpr(
            *SERIES_KEY_COLUMNS,
            "segment",
            "seq",
            "-direction AS side",
            "if(side = 1, ask, bid) AS price",
        )
    )
    position_steps = _with_position(trades).withColumn(
        "step", expr("2 * position - side")
    )
    matched_trades = Timeline.cut(
        position_steps, (*SERIES_KEY_COLUMNS, "step"), ["seq"], sized_by=trades
    ).with_next(closing=struct("seq", "price"))
    last_ticks = aggregate_for_skew_join(
        get_valid_ticks(ticks), "instrument", *latest_by("seq", "bid", "ask")
    )
    return (
        matched_trades.rows.where("position * side > 0")
        .join(last_ticks, "instrument")
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "seq AS open_seq",
            "side",
            "abs(position) AS lots_held",
            "price AS entry_price",
            "closing.seq AS close_seq",
            "coalesce(closing.price, if(side = 1, bid, ask)) AS exit_price",
            "100 * side * (exit_price - entry_price) / entry_price AS return_pct",
        )
    )


def _with_position(trades: DataFrame) -> DataFrame:
    """Add each series' `position` after every trade: a running sum within and across segments."""
    segment_keys = (*SERIES_KEY_COLUMNS, "segment")
    closing_position = F.sum(F.sum("side")).over(
        Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("segment")
    )
    opening_positions = trades.groupBy(*segment_keys).agg(
        (closing_position - F.sum("side")).alias("opening")
    )
    position_delta = F.sum("side").over(
        Window.partitionBy(*segment_keys).orderBy("seq")
    )
    positions = trades.join(opening_positions, list(segment_keys)).withColumn(
        "position", col("opening") + position_delta
    )
    return positions.drop("segment", "opening")
