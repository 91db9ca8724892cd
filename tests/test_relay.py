"""Tests that processing a tick history in chunks gives the same rows as one sequential scan."""

import numpy as np
import pytest

from tests.builders import make_ticks_df, small_segment_settings
from tests.comparison import assert_same_rows
from tickscale.analytics.magnitude import magnitude_states
from tickscale.analytics.tracking import trend_states
from tickscale.detection.relay import StatePropagator


@pytest.fixture
def walks(monkeypatch) -> list:
    """Record each call to `StatePropagator._walk`, one per pass over the chunks."""
    calls, original_walk = [], StatePropagator._walk

    def spy_on_walk(*args, **kwargs):
        calls.append(args)
        return original_walk(*args, **kwargs)

    monkeypatch.setattr(StatePropagator, "_walk", spy_on_walk)
    return calls


@pytest.mark.parametrize("states", [trend_states, magnitude_states])
def test_twenty_volatile_chunks_converge_in_few_passes(spark, walks, states):
    price_offsets = 3 * np.sin(np.arange(4_000) / 5) + np.random.default_rng(0).normal(
        0, 0.1, 4_000
    )
    ticks_df = make_ticks_df(spark, 100 + price_offsets)
    expected = states(ticks_df, [1.0]).toArrow()
    with small_segment_settings(spark, rows=100, lap_ticks=200):
        assert_same_rows(states(ticks_df, [1.0]), expected)
    assert len(walks) <= 4


def test_chunks_dependent_on_initial_state_are_resolved_sequentially(spark, walks):
    ticks_df = make_ticks_df(spark, np.linspace(200, 100, 400))
    expected = trend_states(ticks_df, [1.0]).toArrow()
    with small_segment_settings(spark, lap_ticks=100):
        assert_same_rows(trend_states(ticks_df, [1.0]), expected)
    assert len(walks) == 5
