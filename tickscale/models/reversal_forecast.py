"""One-hour-ahead forecasts of reversal counts per instrument."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    get,
    lag,
    lead,
    lit,
    timestamp_micros,
    when,
)

from tickscale.analytics.event_feed import kept_events
from tickscale.functions.clock import HOUR, SECOND, period_index, utc_hour, utc_weekday
from tickscale.scratch import materialize

# Rolling window lengths used to measure an instrument's recent activity.
LOOKBACK_HOURS = (1, 3, 24, 168)

_WEEKEND_SLOTS = 24


def forecast_reversal_counts(
    messages: DataFrame, cutoff: datetime, hours: int = 120
) -> DataFrame:
    """Return actual and predicted hourly counts of valid events for `hours` hours from `cutoff`.

    The forecast is a linear regression on the instrument's recent activity levels, each scaled by
    a seasonal baseline for that weekday or weekend hour. The baseline and coefficients are fitted
    on all hours before the cutoff. Activity levels use only hours before the one being forecast.
    """
    cutoff_hour = int(cutoff.timestamp()) * SECOND // HOUR
    counts = (
        kept_events(messages)
        .groupBy("instrument", period_index("log_time", HOUR).alias("hour"))
        .agg(count("*").alias("actual"))
    )
    hourly_counts = materialize(
        _with_empty_hours(counts, cutoff_hour, cutoff_hour + hours)
    )
    is_training = col("hour") < cutoff_hour
    baseline_counts = _compute_baseline_counts(hourly_counts.where(is_training))
    if baseline_counts:
        features_df = _with_features(hourly_counts, baseline_counts)
        estimator = LinearRegression(labelCol="actual", regParam=0.01, solver="normal")
        predictions = estimator.fit(features_df.where(is_training)).transform(
            features_df
        )
    else:
        predictions = hourly_counts.withColumn("prediction", lit(0.0))
    clipped_prediction = "greatest(prediction, 0D) AS predicted"
    return predictions.where(~is_training).selectExpr(
        "instrument", "hour_start", "actual", clipped_prediction
    )


def _with_empty_hours(counts: DataFrame, cutoff_hour: int, end_hour: int) -> DataFrame:
    """Zero-fill missing hours from each instrument's first event up to `end_hour` (exclusive).

    Only instruments seen before `cutoff_hour` are included.
    """
    instrument_window = Window.partitionBy("instrument").orderBy("hour")
    exploded_hours = "explode(sequence(hour, next_hour - 1)) AS covered"
    hour_start = timestamp_micros(col("hour") * HOUR)
    slot = utc_hour(hour_start) + when(
        utc_weekday(hour_start) > 5, _WEEKEND_SLOTS
    ).otherwise(0)
    return (
        counts.where(f"hour < {end_hour}")
        .withColumn("first_seen", first("hour").over(instrument_window))
        .withColumn("next_hour", lead("hour", 1, end_hour).over(instrument_window))
        .where(f"first_seen < {cutoff_hour}")
        .selectExpr("*", exploded_hours)
        .selectExpr(
            "instrument", "if(covered = hour, actual, 0) AS actual", "covered AS hour"
        )
        .withColumns({"hour_start": hour_start, "slot": slot})
    )


def _compute_baseline_counts(training_df: DataFrame) -> list[float]:
    """Return each slot's mean count, shrunk towards the global mean; empty if no events exist."""
    slot_rows = training_df.groupBy("slot").agg(F.sum("actual"), count("*")).collect()
    totals_by_slot = {slot: (events, hours) for slot, events, hours in slot_rows}
    total_events = sum(events for events, _ in totals_by_slot.values())
    if total_events == 0:
        return []
    global_mean = total_events / sum(hours for _, hours in totals_by_slot.values())
    filled_totals = (
        totals_by_slot.get(slot, (0, 0)) for slot in range(2 * _WEEKEND_SLOTS)
    )
    return [(events + global_mean) / (hours + 1) for events, hours in filled_totals]


def _with_features(hourly_counts: DataFrame, baseline_counts: list[float]) -> DataFrame:
    """Add a feature per lookback: the hour's baseline times the recent actual-to-baseline ratio."""
    instrument_window = Window.partitionBy("instrument").orderBy("hour")
    prior = sum(baseline_counts) / len(baseline_counts)

    def smoothed_rolling_sum(cumulative_col: str, lookback: int) -> Column:
        return (
            col(cumulative_col)
            - lag(cumulative_col, lookback, 0).over(instrument_window)
            + prior
        )

    cumulative_sums = {
        f"{c}_before": F.sum(c).over(instrument_window) - col(c)
        for c in ("actual", "usual")
    }
    activity_ratios = (
        smoothed_rolling_sum("actual_before", n)
        / smoothed_rolling_sum("usual_before", n)
        for n in LOOKBACK_HOURS
    )
    features_df = materialize(
        hourly_counts.withColumn("usual", get(lit(baseline_counts), "slot"))
        .withColumns(cumulative_sums)
        .withColumn(
            "features", array(*(col("usual") * ratio for ratio in activity_ratios))
        )
    )
    return features_df.withColumn("features", array_to_vector(col("features")))
