"""Queries that fit models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickscale.models import (
    day_clusters,
    excitation,
    leg_prediction,
    regimes,
    reversal_forecast,
    scale_weights,
)
from tickscale.sources.tables import MarketData

# Default cutoffs: models are trained on data from before these timestamps.
LEG_TRAINING_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)


def overshoot_length_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = LEG_TRAINING_CUTOFF
) -> DataFrame:
    """Predict the overshoot length in ticks at the time a reversal is confirmed."""
    data = MarketData(spark, data_dir)
    return leg_prediction.predict_overshoot_length(data.ticks(), data.scales(), cutoff)


def continuation_classifier(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = LEG_TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a newly confirmed trend extends by at least one more scale."""
    data = MarketData(spark, data_dir)
    return leg_prediction.predict_continuation(data.ticks(), data.scales(), cutoff)


def reversal_count_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast reversal counts per instrument one hour ahead, for five days from the cutoff."""
    messages = MarketData(spark, data_dir).dchange_feed()
    return reversal_forecast.forecast_reversal_counts(messages, cutoff)


def activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instrument-days into five activity levels, low to high, by reversals at all scales."""
    data = MarketData(spark, data_dir)
    return day_clusters.cluster_days(data.ticks(), data.scales())


def hidden_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trend leg as calm, trending or turbulent using a hidden Markov model."""
    data = MarketData(spark, data_dir)
    return regimes.detect_hidden_regimes(data.ticks(), data.scales())


def reversal_excitation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the strength and duration of reversal excitation between scales."""
    return excitation.fit_reversal_excitation(
        MarketData(spark, data_dir).dchange_feed()
    )


def scale_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily weights that combine all scales' trends into a signal, using prior days only."""
    data = MarketData(spark, data_dir)
    scales = data.scales()
    hourly_trends = scale_weights.compute_hourly_trends(data.ticks(), scales)
    return scale_weights.fit_walk_forward_weights(hourly_trends, scales)
