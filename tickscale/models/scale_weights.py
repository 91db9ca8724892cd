"""Walk-forward fitting of weights that combine the trends at all scales into one trading signal."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from tickscale.detection.detectors import Classic
from tickscale.detection.scan import scan
from tickscale.detection.trace import Arrays, Trace
from tickscale.functions.aggregates import latest_by
from tickscale.functions.clock import DAY, HOUR, epoch_day_to_date, period_index
from tickscale.functions.series import scale_array
from tickscale.scales import validate_scales
from tickscale.sources.ticks import build_tick_timeline

# Candidate ridge penalties, in units of training hours. The strongest comes first and wins ties.
RIDGE_PENALTIES = (1000.0, 100.0, 10.0, 1.0)

_DAILY_SCHEMA = """
    instrument string, day_no bigint, training_hours bigint, penalty double,
    signal_return_pct double, equal_weight_return_pct double, weights array<double>
"""


def _extract_hourly_closes(trace: Trace) -> Arrays:
    period_ends = trace.period_ends()
    trends = period_ends["direction"].reshape(trace.lane_count, -1).T
    close_indices = period_ends.at[: len(trends)]
    return {name: values[close_indices] for name, values in trace.ticks.items()} | {
        "trends": list(trends)
    }


def compute_hourly_trends(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Return each hour's closing `price` and classic `trends`, largest scale first.

    Ticks are processed in quote-time order to avoid look-ahead bias. In arrival order, a late
    quote would leak information about later prices into its own hour.
    """
    hour = period_index("ts", HOUR).alias("period")
    timeline = build_tick_timeline(ticks, order=("ts", "seq")).select("price", hour)
    schema = "period bigint, tick_no bigint, price double, trends array<int>"
    return (
        scan(timeline, Classic(), scales, _extract_hourly_closes, schema)
        .groupBy("instrument", col("period").alias("hour"))
        .agg(*latest_by("tick_no", "price", "trends"))
    )


def fit_walk_forward_weights(
    hourly_trends: DataFrame,
    scales: Sequence[float],
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Fit a `weight` per instrument, day and scale on earlier days of `compute_hourly_trends`.

    The weights come from a ridge regression of the next hour's return on the trends, scaled to
    unit L1 norm. The selected `penalty` has the highest cumulative signal return so far. Both
    return columns are daily, out of sample and before costs. A task holds one row per hour of one
    instrument, so its size depends on the time span rather than the number of ticks.
    """
    daily_weights = hourly_trends.groupBy("instrument").applyInArrow(
        lambda history: _walk_forward(history, np.array(penalties)), _DAILY_SCHEMA
    )
    scales_col = scale_array(validate_scales(scales))
    return daily_weights.select(
        "instrument",
        epoch_day_to_date(col("day_no")).alias("quote_day"),
        inline(arrays_zip(scales_col, "weights")).alias("scale", "weight"),
        *daily_weights.drop("instrument", "day_no", "weights").columns,
    )


def _walk_forward(history: pa.Table, penalties: np.ndarray) -> pa.Table:
    history = history.sort_by("hour")
    trends = np.stack(history["trends"].to_numpy()).astype(float)[:-1]
    returns = 100 * np.diff(np.log(history["price"].to_numpy()))
    days, day_starts = np.unique(
        history["hour"].to_numpy()[1:] * HOUR // DAY, return_index=True
    )

    identity = np.eye(trends.shape[1])
    gram = penalties[:, None, None] * identity
    moment = np.zeros(len(identity))
    cumulative_returns = np.zeros(len(penalties))
    selected_penalties = []
    weights = []
    signal_returns = []
    equal_weight_returns = []
    for start, end in zip(day_starts, [*day_starts[1:], None]):
        candidate_weights = np.linalg.solve(gram, moment)
        candidate_weights /= np.maximum(
            np.abs(candidate_weights).sum(axis=1, keepdims=True), 1e-300
        )
        best_index = np.argmax(cumulative_returns)
        returns_by_scale = returns[start:end] @ trends[start:end]
        selected_penalties.append(penalties[best_index])
        weights.append(candidate_weights[best_index])
        signal_returns.append(candidate_weights[best_index] @ returns_by_scale)
        equal_weight_returns.append(returns_by_scale.mean())
        cumulative_returns += candidate_weights @ returns_by_scale
        gram += trends[start:end].T @ trends[start:end]
        moment += returns_by_scale
    return pa.table(
        {
            "instrument": history["instrument"][: len(days)],
            "day_no": days,
            "training_hours": day_starts,
            "penalty": np.array(selected_penalties),
            "signal_return_pct": np.array(signal_returns),
            "equal_weight_return_pct": np.array(equal_weight_returns),
            "weights": pa.array(weights, pa.list_(pa.float64())),
        }
    )
