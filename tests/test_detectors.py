"""Tests for the detectors and tick downsampling within a single task."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain_rules
from tickscale.detection.detectors import (
    Classic,
    IntrinsicClock,
    MagnitudeTracker,
    Tracker,
)
from tickscale.detection.digests import mark_significant_ticks
from tickscale.detection.tasks import DetectorConfig

SCALES = (60.0, 5.0, 2.0, 1.0, 0.5, 0.02)
DETECTOR_CASES = [
    (Tracker(), plain_rules.tracker, ("direction", "prev_ext", "ext")),
    (Classic(), plain_rules.classic, ("direction", "ext")),
    (
        MagnitudeTracker(),
        plain_rules.magnitude,
        ("direction", "prev_ext", "ext", "max_os"),
    ),
]


@st.composite
def price_paths(draw) -> list[float]:
    """Generate random walks on a grid so prices repeat and hit thresholds exactly; some are tiny."""
    steps = st.sampled_from((0, 1, -1, 1, -1, 2, -2, 8, -8, 40, -40))
    tick_size = draw(st.sampled_from((0.125, 0.001, 4e-9)))
    levels = accumulate(draw(st.lists(steps, min_size=5, max_size=150)), initial=800)
    return [max(level, 1) * tick_size for level in levels]


def make_tick_arrays(prices) -> dict[str, np.ndarray]:
    return {"price": np.array(prices, float), "seq": np.arange(len(prices))}


def states(
    detector, prices, fields, scales=(1.0,), chunk_size=1000, saved=None
) -> list[list[tuple]]:
    """Return the detector state after each price, as one list per scale."""
    config = DetectorConfig(detector, scales)
    chunks = (
        make_tick_arrays(prices[start : start + chunk_size])
        for start in range(0, len(prices), chunk_size)
    )
    traces = list(config.follow(config.open(saved), chunks, True))
    columns = [
        np.hstack([trace.by_lane_and_tick(name) for trace in traces]) for name in fields
    ]
    return [
        list(zip(*scale_columns))
        for scale_columns in zip(*(column.tolist() for column in columns))
    ]


def run_tracker(*prices: float, scale: float = 1.0) -> list[tuple]:
    return states(Tracker(), prices, ("direction", "prev_ext", "ext"), (scale,))[0]


def test_tracker_follows_a_full_cycle():
    assert run_tracker(100, 102, 102, 101.5, 100.5, 99, 99.5, 100.25, 103) == [
        (1, 99, 100),
        *[(1, 99, 102)] * 3,
        (-1, 102, 100.5),
        *[(-1, 102, 99)] * 2,
        (1, 99, 100.25),
        (1, 99, 103),
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_tracker_initializes_previous_extremum_one_percent_below_first_price(scale):
    assert run_tracker(200, scale=scale) == [(1, 198, 200)]


def test_move_exactly_at_threshold_reverses_only_classic_detector():
    prices = (98, 100, 99, 98.5)
    assert [state[0] for state in run_tracker(*prices)] == [1, 1, 1, -1]
    assert states(Classic(), prices, ["direction"]) == [[(-1,), (1,), (-1,), (-1,)]]


def test_tracker_state_is_unchanged_after_jump_past_previous_extremum():
    assert run_tracker(100, 105, 98, 90, 99, 100)[1:] == [
        *[(1, 99, 105)] * 4,
        (-1, 105, 100),
    ]


def test_tracker_ignores_extensions_below_its_tolerance():
    extrema = [ext for *_, ext in run_tracker(100, 100.000000005, 100.00000002)]
    assert extrema == [100, 100, 100.00000002]


def test_magnitude_grows_on_a_repeated_price_and_against_the_trend():
    prices = (100, 100, 104, 103.5, 101, 101.5)
    assert states(MagnitudeTracker(), prices, ("direction", "ext", "max_os"))[0] == [
        (1, 100, 1),
        (1, 100, 1.0101010101010102),
        *[(1, 104, 5.05050505050505)] * 2,
        (-1, 101, 1),
        (-1, 101.5, 2.4038461538461537),
    ]


@pytest.mark.parametrize(("detector", "rule", "fields"), DETECTOR_CASES)
@given(prices=price_paths(), chunk_size=st.sampled_from((1, 7, 1000)))
@settings(max_examples=200, deadline=None)
def test_detector_matches_reference_for_any_chunk_size(
    detector, rule, fields, prices, chunk_size
):
    expected = [list(rule(prices, scale)) for scale in SCALES]
    assert states(detector, prices, fields, SCALES, chunk_size) == expected


@given(prices=price_paths(), direction=st.sampled_from((1, -1)), data=st.data())
@settings(max_examples=300, deadline=None)
def test_tracker_restores_saved_state_without_validation(prices, direction, data):
    prev_ext, ext = (data.draw(st.sampled_from(prices)) for _ in range(2))
    fields = {"direction": direction, "prev_ext": prev_ext, "ext": ext}
    saved_state = {
        name: np.array([value]) for name, value in (fields | {"scale": 0.5}).items()
    }
    expected = list(plain_rules.tracker(prices, 0.5, (direction, prev_ext, ext)))
    assert states(Tracker(), prices, fields, (0.5,), saved=saved_state) == [expected]


@pytest.mark.parametrize("kind", [Tracker, Classic, MagnitudeTracker, IntrinsicClock])
@given(prices=price_paths(), min_scale=st.sampled_from(SCALES), data=st.data())
@settings(max_examples=300, deadline=None)
def test_downsampling_retains_all_state_changing_ticks(kind, prices, min_scale, data):
    config = DetectorConfig(
        kind(), tuple(scale for scale in SCALES if scale >= min_scale)
    )
    history = data.draw(st.lists(st.sampled_from(prices), min_size=1, max_size=6))
    *_, trace = config.follow(
        config.open(None), [make_tick_arrays(history), make_tick_arrays(prices)], True
    )
    is_significant = mark_significant_ticks(
        np.array(prices), min_scale, data.draw(st.sampled_from((0.0, 0.5)))
    )
    assert is_significant[trace.at[trace.at >= 0]].all()


def test_downsampling_drops_most_ticks_from_dense_history():
    rng = np.random.default_rng(0)
    drift = np.cumsum(rng.normal(0, 2e-7, 200_000))
    prices = np.round(1.25 + drift + rng.normal(0, 5e-6, len(drift)), 5)
    for offset in (0.0, 0.5):
        prices = prices[mark_significant_ticks(prices, 0.02, offset)]
    assert len(prices) < 2_000
