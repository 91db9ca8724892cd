"""Scaling laws for trends and volatility."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickscale.analytics.classic import classic_trends, trend_legs
from tickscale.detection.detectors import Classic
from tickscale.detection.scan import scan
from tickscale.detection.trace import Arrays, Trace
from tickscale.functions.aggregates import sql_columns
from tickscale.functions.clock import DAY, epoch_day_to_date, period_index
from tickscale.operators.quantiles import compute_grouped_quantiles
from tickscale.sources.ticks import build_tick_timeline

SCALING_LAW_METRICS = (
    "legs",
    "mean_move_pct",
    "mean_overshoot_pct",
    "mean_ticks",
    "mean_seconds",
)
MIN_FIT_POINTS = 3


def leg_statistics(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Compute the count and mean size, overshoot and duration of trend legs per series."""
    aggregations = sql_columns(
        legs="count_if(is_leg)",
        mean_move_pct="avg(move_pct) FILTER (WHERE is_leg)",
        mean_overshoot_pct="avg(overshoot_pct) FILTER (WHERE is_leg)",
        overshoot_ratio="avg(overshoot_pct) FILTER (WHERE is_leg) / scale",
        mean_ticks="avg(dc_ticks + overshoot_ticks) FILTER (WHERE is_leg)",
        mean_seconds="avg(dc_micros + overshoot_micros) FILTER (WHERE is_leg) / 1e6",
    )
    return (
        classic_trends(ticks, scales).groupBy("instrument", "scale").agg(*aggregations)
    )


def fit_power_laws(statistics: DataFrame) -> DataFrame:
    """Fit `value = factor * scale ^ exponent` to each instrument's `leg_statistics`.

    Uses log-log least-squares regression on the positive values. A metric that is constant
    across scales has exponent 0 and a null `r2`.
    """
    is_constant = "max(value) - min(value) < 1e-9 * max(value)"
    fit_columns = sql_columns(
        points="cast(count(*) AS int)",
        exponent=f"if({is_constant}, 0D, regr_slope(ln(value), ln(scale)))",
        factor=f"if({is_constant}, max(value), exp(regr_intercept(ln(value), ln(scale))))",
        r2=f"if({is_constant}, NULL, regr_r2(ln(value), ln(scale)))",
    )
    return (
        statistics.unpivot(
            ["instrument", "scale"], list(SCALING_LAW_METRICS), "law", "value"
        )
        .where("value > 0")
        .groupBy("instrument", "law")
        .agg(*fit_columns)
        .where(col("points") >= MIN_FIT_POINTS)
    )


def overshoot_quantiles(
    ticks: DataFrame,
    scales: Sequence[float],
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99),
) -> DataFrame:
    """Compute approximate quantiles of the overshoot-to-scale ratio across all instruments."""
    ratio_sql = "overshoot_pct / scale AS overshoot_ratio"
    legs = trend_legs(ticks, scales).selectExpr("scale", "direction", ratio_sql)
    return compute_grouped_quantiles(
        legs, ("scale", "direction"), "overshoot_ratio", quantiles, "legs"
    )


def _activity_by_day(trace: Trace) -> Arrays:
    days, day_indices = np.unique(trace.ticks["day_no"], return_inverse=True)
    price = trace.ticks["price"]
    prev_price = trace.previous("price")
    log_returns = np.log(price / np.where(prev_price > 0, prev_price, price))
    lane_day_indices = (
        trace.lane[trace.turns] * len(days) + day_indices[trace.at[trace.turns]]
    )
    return {
        "scale": np.repeat(trace.entry["scale"], len(days)),
        "day_no": np.tile(days, trace.lane_count),
        "tick_count": np.tile(np.bincount(day_indices), trace.lane_count),
        "squared_returns": np.tile(
            np.bincount(day_indices, log_returns**2), trace.lane_count
        ),
        "reversals": np.bincount(
            lane_day_indices, minlength=trace.lane_count * len(days)
        ),
    }


def daily_activity(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Sum tick counts, classic reversals and squared returns per instrument, UTC day and scale."""
    schema = """
        scale double, day_no bigint, tick_count bigint, reversals bigint, squared_returns double
    """
    timeline = build_tick_timeline(ticks).select(
        "price", period_index("ts", DAY).alias("day_no")
    )
    return (
        scan(timeline, Classic(), scales, _activity_by_day, schema)
        .groupBy(
            "instrument", epoch_day_to_date(col("day_no")).alias("quote_day"), "scale"
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("tick_count", "reversals", "squared_returns")
            )
        )
    )


def daily_volatility(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Estimate daily volatility from reversal counts, and realized volatility from tick returns."""
    estimates = sql_columns(
        dc_vol_pct="scale * sqrt(reversals)",
        realized_vol_pct="100 * sqrt(squared_returns)",
    )
    return daily_activity(ticks, scales).select("*", *estimates).drop("squared_returns")
