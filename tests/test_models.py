"""Model tests: held-out accuracy, recovery of known parameters, and no look-ahead bias."""

import tracemalloc
from dataclasses import replace
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.builders import (
    START,
    at,
    make_event_row,
    make_messages_df,
    make_ticks_df,
    small_segment_settings,
    values,
)
from tests.comparison import get_expected_result
from tickscale.models import (
    day_clusters,
    excitation,
    leg_prediction,
    regimes,
    scale_weights,
)
from tickscale.models.reversal_forecast import forecast_reversal_counts
from tickscale.plans import learning

LEG_KEYS = ["instrument", "scale", "confirm_seq"]
LEG_MODELS = [
    leg_prediction.predict_overshoot_length,
    leg_prediction.predict_continuation,
]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def legs(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the trend legs split into training and held-out sets."""
    events = (
        get_expected_result(data_dir, "classic_dc_events")
        .to_pandas()
        .sort_values("seq")
    )
    events["close_ts"] = events.groupby(LEG_KEYS[:2])["ts"].shift(-1)
    timestamps = events.rename(columns={"seq": "confirm_seq"})[
        [*LEG_KEYS, "ts", "close_ts"]
    ]
    all_legs = (
        get_expected_result(data_dir, "classic_trend_legs")
        .to_pandas()
        .merge(timestamps)
        .sort_values(LEG_KEYS)
    )
    is_held_out = all_legs["ts"] >= learning.LEG_TRAINING_CUTOFF
    return (
        all_legs[~is_held_out & (all_legs["close_ts"] < learning.LEG_TRAINING_CUTOFF)],
        all_legs[is_held_out],
    )


def mean_squared_error(actual, predicted) -> float:
    return float(
        np.mean((np.asarray(actual, float) - np.asarray(predicted, float)) ** 2)
    )


@pytest.mark.parametrize(("model", "default"), list(zip(LEG_MODELS, (0.0, 0.5))))
def test_leg_models_handle_zero_or_one_training_leg(spark, model, default):
    ticks_df = make_ticks_df(spark, [100, 103] * 4)
    untrained_rows, one_leg_rows = (
        model(ticks_df, [1.0], cutoff).collect() for cutoff in (START, at(3.5))
    )
    assert [row[-1] for row in untrained_rows] == [default] * 6
    assert len(one_leg_rows) == 4 and all(0 <= row[-1] <= 1 for row in one_leg_rows)


@pytest.mark.parametrize("model", LEG_MODELS)
def test_leg_predictions_ignore_future_ticks(spark, model):
    prices = 100 * np.exp(np.cumsum(np.random.default_rng(0).normal(0, 0.004, 1500)))
    truncated_df, full_df = (
        model(make_ticks_df(spark, prices[:n]), [1.0], at(900)) for n in (1200, 1500)
    )
    expected = {row.confirm_seq: row[-1] for row in truncated_df.collect()}
    actual = {
        row.confirm_seq: row[-1]
        for row in full_df.collect()
        if row.confirm_seq in expected
    }
    assert expected and actual == pytest.approx(expected)


def test_forecast_beats_previous_hour_baseline(spark, data_dir):
    events = get_expected_result(data_dir, "kept_events").to_pandas()
    counts = (
        events.groupby(["instrument", events["log_time"].dt.floor("h")])
        .size()
        .to_dict()
    )
    forecast = learning.reversal_count_forecast(spark, data_dir).toArrow().to_pandas()
    forecast_keys = list(zip(forecast["instrument"], forecast["hour_start"]))
    training_instruments = set(
        events["instrument"][events["log_time"] < learning.FORECAST_CUTOFF]
    )
    assert sorted(forecast_keys) == list(
        product(
            sorted(training_instruments),
            pd.date_range(learning.FORECAST_CUTOFF, periods=120, freq="h"),
        )
    )
    assert forecast["actual"].tolist() == [counts.get(key, 0) for key in forecast_keys]
    baseline = [
        counts.get((instrument, hour - timedelta(hours=1)), 0)
        for instrument, hour in forecast_keys
    ]
    forecast_mse = mean_squared_error(forecast["actual"], forecast["predicted"])
    assert forecast["predicted"].min() >= 0
    assert forecast_mse <= 0.95 * mean_squared_error(forecast["actual"], baseline)


def test_forecast_ignores_current_and_future_hours(spark):
    rows = [make_event_row(n, 1.0, (-1) ** n, n * n * 20) for n in range(100)]
    rows.append(make_event_row(-1, 2.0, 1, -50 * 365 * 86_400))
    last_hour_start = at(40 * 3600)
    full_df, truncated_df = (
        forecast_reversal_counts(
            make_messages_df(spark, input_rows), at(30 * 3600), hours=11
        )
        for input_rows in (rows, [row for row in rows if row[3] < last_hour_start])
    )
    columns = ("unix_seconds(hour_start)", "predicted")
    np.testing.assert_allclose(
        values(full_df, *columns), values(truncated_df, *columns)
    )


def test_forecast_trains_on_ten_week_old_rows(spark):
    week_seconds = 7 * 86_400
    recent_rows = [
        make_event_row(n, 1.0, (-1) ** n, n * 5000 - week_seconds) for n in range(100)
    ]
    first_row = make_event_row(0, 2.0, 1, -10 * week_seconds)
    burst_rows = [
        make_event_row(n, 2.0, (-1) ** n, n - 10 * week_seconds) for n in range(1, 300)
    ]
    baseline_df, burst_df = (
        forecast_reversal_counts(
            make_messages_df(spark, [first_row, *old_rows, *recent_rows]),
            START,
            hours=2,
        )
        for old_rows in ([], burst_rows)
    )
    columns = ("unix_seconds(hour_start)", "predicted")
    assert values(burst_df, *columns)[0][1] > 2 * values(baseline_df, *columns)[0][1]


def test_forecast_requires_only_one_prior_event(spark):
    forecast_df = forecast_reversal_counts(
        make_messages_df(spark, [make_event_row(1, 1.0, 1, -5)]), START, 3
    )
    assert values(forecast_df, "actual", "predicted BETWEEN 0 AND 2") == [(0, True)] * 3


def test_single_day_forms_one_cluster(spark):
    clusters_df = day_clusters.cluster_days(
        make_ticks_df(spark, [100, 103]), [1.0, 5.0]
    )
    assert values(clusters_df, "reversals", "cluster_no") == [(1, 0)]


def test_smoothing_matches_sum_over_all_regime_paths():
    model = regimes.RegimeModel.first_guess()
    observations = np.random.default_rng(0).normal(size=(6, 2))
    density = np.exp(-0.5 * ((observations[2:, None] - model.means) ** 2).sum(2)) / (
        2 * np.pi
    )
    expected_joint = np.zeros((4, 3))
    for path in map(list, product(range(3), repeat=4)):
        prior = model.shares[path[0]] * model.transitions[path[:-1], path[1:]].prod()
        expected_joint[range(4), path] += prior * density[range(4), path].prod()
    posteriors, _, log_likelihood = model.smooth(observations, np.array([2, 4]))
    assert posteriors[2:] == pytest.approx(expected_joint / expected_joint[0].sum())
    assert log_likelihood[2:].sum() == pytest.approx(np.log(expected_joint[0].sum()))


@pytest.mark.parametrize("block_legs", [1, 7, 1000])
def test_blockwise_smoothing_matches_full_series(spark, block_legs):
    series_lengths = np.array([1, 300, 45])
    observations = np.random.default_rng(0).normal(size=(346, 2))
    legs = pd.DataFrame(observations, columns=["duration", "overshoot"])
    legs = legs.assign(
        instrument=np.repeat(list("abc"), series_lengths),
        scale=1.0,
        confirm_seq=range(346),
    )
    legs["leg_no"] = legs.groupby("instrument").cumcount() + 1
    features = legs.groupby("instrument")[["duration", "overshoot"]]
    standardized = features.transform(
        lambda x: (x - x.mean()) / max(x.std(ddof=0), 0.1)
    ).to_numpy()

    # Persistent regimes with similar means make the posteriors depend on distant legs.
    initial_model = regimes.RegimeModel.first_guess()
    model = replace(
        initial_model,
        transitions=0.001 + 0.997 * np.eye(3),
        means=initial_model.means / 5,
    )
    expected = model.smooth(standardized, series_lengths)[0]
    blocks_df = regimes.build_leg_blocks(spark.createDataFrame(legs), block_legs)
    actual = (
        regimes.label_blocks(blocks_df, model).toPandas().sort_values("confirm_seq")
    )
    assert actual["regime"].tolist() == model.names()[expected.argmax(1)].tolist()
    assert actual["probability"].to_numpy() == pytest.approx(expected.max(1), abs=1e-9)


@pytest.mark.parametrize(
    "step",
    [
        regimes._compute_transfer_matrices,
        regimes._compute_expected_counts,
        regimes._predict_labels,
    ],
)
def test_regime_task_peak_memory_does_not_scale_with_batch_size(step):
    def measure_peak_bytes(num_blocks: int) -> int:
        seqs = np.arange(num_blocks * regimes.BLOCK_LEGS)
        leg_columns = {
            "confirm_seq": seqs,
            "duration": seqs % 3.0,
            "overshoot": seqs % 2.0,
        }
        legs = pa.record_batch(leg_columns).to_struct_array()
        block_keys = {
            "lot": 0,
            "instrument": "A",
            "scale": 1.0,
            "block": 0,
            "block_id": 0,
        }
        rows = [block_keys | {"entry": [0.0] * 3, "exit": [1.0] * 3}] * num_blocks
        packed_legs = pa.ListArray.from_arrays(
            np.arange(num_blocks + 1) * regimes.BLOCK_LEGS, legs
        )
        batch = pa.RecordBatch.from_pylist(rows).append_column("legs", packed_legs)
        tracemalloc.start()
        try:
            assert all(map(len, step(regimes.RegimeModel.first_guess(), iter([batch]))))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(3000) < 1.5 * measure_peak_bytes(600)


def test_recovers_simulated_regimes_in_held_out_series(spark):
    rng = np.random.default_rng(0)
    true_regimes = rng.integers(3, size=150).repeat(20)
    features = rng.normal(
        np.array([[6, 0.2], [6, 1.2], [3, 0.6]])[true_regimes], (1, 0.4)
    )
    legs = pd.DataFrame(features, columns=["duration", "overshoot"]).assign(
        instrument=np.repeat(["seen", "held out"], 1500),
        scale=1.0,
        leg_no=np.tile(np.arange(1, 1501), 2),
        confirm_seq=np.arange(3000),
    )
    blocks_df = regimes.build_leg_blocks(spark.createDataFrame(legs))
    model = regimes.fit_regimes(blocks_df.where("instrument = 'seen'"))
    labels_df = regimes.label_blocks(blocks_df.where("instrument = 'held out'"), model)
    predicted_regimes = [
        regimes.REGIMES.index(name)
        for _, name in values(labels_df, "confirm_seq", "regime")
    ]
    assert np.mean(predicted_regimes == true_regimes[1500:]) > 0.95


@pytest.mark.parametrize("segment_rows", [3_000, 100_000])
def test_recovers_simulated_excitation_parameters(spark, segment_rows):
    rng = np.random.default_rng(0)
    source_times = rng.uniform(0, 2e7, 6000)
    target_times = source_times.repeat(rng.poisson(0.6, len(source_times)))
    target_times += rng.exponential(600, len(target_times))
    target_times = np.append(target_times, rng.uniform(0, 2e7, 2000))
    events = [(0.5, time) for time in source_times] + [
        (2.0, time) for time in target_times
    ]
    rows = [
        ("EUR_USD", scale, seq, at(time)) for seq, (scale, time) in enumerate(events)
    ]
    with small_segment_settings(spark, segment_rows):
        events_df = spark.createDataFrame(
            rows, ["instrument", "scale", "seq", "log_time"]
        )
        fit_by_pair = {
            row[:2]: row for row in excitation.fit_excitation(events_df).collect()
        }
    excited_pair = fit_by_pair.pop((0.5, 2.0))
    assert excited_pair.source_events == 6000
    assert excited_pair.excitation == pytest.approx(0.6, abs=0.06)
    assert excited_pair.duration_seconds == pytest.approx(600, rel=0.3)
    assert all(row.excitation < 0.06 for row in fit_by_pair.values())


def test_excitation_is_independent_of_segmentation(spark, odd_market):
    columns = (
        "source_scale",
        "target_scale",
        "excitation",
        "zeroifnull(duration_seconds)",
    )
    unsegmented = values(learning.reversal_excitation_fit(spark, odd_market), *columns)
    with small_segment_settings(spark, rows=10):
        segmented = values(
            learning.reversal_excitation_fit(spark, odd_market), *columns
        )
    assert max(row[2] for row in unsegmented) > 0.01
    np.testing.assert_allclose(segmented, unsegmented, rtol=1e-6, atol=1e-9)


def test_excitation_handles_hundreds_of_scales_and_fits_only_observed_pairs(spark):
    events_df = spark.range(3000).selectExpr(
        "string(id % 30) AS instrument",
        "(id % 300 + 1) / 10 AS scale",
        "timestamp_seconds(pmod(xxhash64(id), 100000)) AS log_time",
    )
    fit = excitation.fit_excitation(events_df).toPandas()
    assert len(fit) == 30 * 10 * 10 and fit["source_scale"].nunique() == 300
    assert fit["excitation"].between(0, 10).all() and (fit["source_events"] == 10).all()


def test_excitation_is_finite_on_edge_case_rows(spark, odd_market):
    fit = learning.reversal_excitation_fit(spark, odd_market).toPandas()
    counts = (
        get_expected_result(odd_market, "kept_events")
        .to_pandas()["scale"]
        .value_counts()
        .to_dict()
    )
    assert dict(zip(fit["source_scale"], fit["source_events"])) == counts
    assert len(fit) == len(counts) ** 2 and fit["excitation"].between(0, 10).all()


def test_weights_select_predictive_scale_without_look_ahead(spark):
    rng = np.random.default_rng(0)
    trends = rng.choice((-1, 1), size=(24 * 30, 3))
    prices = np.exp(
        np.cumsum(0.002 * np.roll(trends[:, 1], 1) + rng.normal(0, 0.002, 24 * 30))
    )
    hourly_df = spark.createDataFrame(
        [
            ("EUR_USD", *row)
            for row in zip(range(24 * 30), prices.tolist(), trends.tolist())
        ],
        "instrument string, hour long, price double, trends array<int>",
    )
    shocked_df = hourly_df.withColumn("price", expr("if(hour >= 24 * 29, hour, price)"))
    weights_df, shocked_weights_df = (
        scale_weights.fit_walk_forward_weights(df, [2, 1, 0.5])
        for df in (hourly_df, shocked_df)
    )
    columns = ("quote_day", "scale", "weight", "penalty")
    assert values(weights_df, *columns) == values(shocked_weights_df, *columns)
    daily_results = weights_df.where("scale = 1").toPandas().sort_values("quote_day")
    assert (
        daily_results["weight"].iloc[0] == 0 and daily_results["weight"].iloc[-1] > 0.85
    )
    assert (
        daily_results["signal_return_pct"].sum()
        > 2 * daily_results["equal_weight_return_pct"].sum()
        > 0
    )


def test_weights_are_independent_of_segmentation(spark, odd_market):
    unsegmented = values(learning.scale_weight_search(spark, odd_market), "*")
    with small_segment_settings(spark):
        assert (
            values(learning.scale_weight_search(spark, odd_market), "*") == unsegmented
        )
    assert np.isfinite([row[2:] for row in unsegmented]).all()
