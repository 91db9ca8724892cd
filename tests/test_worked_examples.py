"""Edge cases with hand-calculated expected results. All prices and messages are synthetic."""

import pytest

from tests.builders import (
    START,
    at,
    make_event_row,
    make_messages_df,
    make_state_row,
    make_ticks_df,
    values,
)
from tickscale.analytics import (
    cross_market,
    detector_checks,
    scale_choice,
    state_feed,
    trading,
)
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED
from tickscale.sources.tables import PAIR_SCHEMA, TICK_SCHEMA


def test_cross_rate_requires_both_legs_and_orders_leg_a_first_on_ties(spark):
    listed_pairs = [
        ("A_B", "A", "B"),
        ("A_C", "A", "C"),
        ("A_D", "A", "D"),
        ("D_B", "D", "B"),
    ]
    pairs = spark.createDataFrame([(*pair, 0.01) for pair in listed_pairs], PAIR_SCHEMA)
    quotes = [
        ("A_B", 0, 9.0),
        ("A_B", 1, 2.0),
        ("A_C", 2, 8.0),
        ("A_C", 3, 4.0),
        ("A_B", 3, 1.0),
    ]
    rows = [
        (seq, name, at(time), price, price)
        for seq, (name, time, price) in enumerate(quotes)
    ]
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    actual = cross_market.cross_rate_reversals(ticks, pairs, [50, 51])
    # The rates are 4, 8 and 4. The drop is exactly 50%; with leg b first they would be 4, 2 and 4.
    assert values(actual, "*") == [
        ("A_B", "A_C", 50, 3, 2, 4, 4),
        ("A_B", "A_C", 51, 3, 1, 4, 8),
    ]


@pytest.mark.parametrize(
    ("prices", "scale", "reversals"),
    [
        ([100], 0.02 + 4.98 / 4096, 0),
        ([100, 110] * 3, 0.02 + 4.98 / 4096, 5),
        ([100, 110] * 3 + [100], 5.0, 6),
        # Each drop is 100 / 101 percent, just below grid point 798. From there up, one rise counts.
        ([100, 101] * 4, 0.02 + 4.98 * 798 / 4096, 1),
    ],
)
def test_calibration_selects_smallest_scale_meeting_target(
    spark, prices, scale, reversals
):
    actual = scale_choice.calibrate_scales(make_ticks_df(spark, prices))
    assert values(actual, "target", "scale", "reversals") == [
        (5, pytest.approx(scale), reversals)
    ]


def test_hourly_snapshots_forward_fill_prior_state_for_one_day(spark):
    rows = [
        make_state_row(1, 1, -0.001),
        make_state_row(3, 1, 0),
        make_state_row(2, -1, 0),
        make_state_row(4, -1, -9),
    ]
    actual = state_feed.hourly_snapshots(make_messages_df(spark, rows))
    hour_expr = f"(unix_seconds(as_of) - {START.timestamp():.0f}) / 3600"
    assert values(actual, hour_expr, "seq") == [
        (0, 1),
        *((hour, 3) for hour in range(1, 25)),
    ]


def test_trend_becomes_stale_when_price_reaches_previous_extremum(spark):
    actual = detector_checks.stale_episodes(
        make_ticks_df(spark, [100, 99, 97, 97, 99.5, 90]), [2.0]
    )
    assert values(actual.drop("instrument", "scale"), "*") == [
        (2, 4, 3, 1, 3.0, False),
        (6, 6, 1, 1, 10.0, True),
    ]


def test_lots_close_lifo_and_open_lots_are_marked_to_market(spark):
    ticks = make_ticks_df(spark, [100, 120, 140, 160, 140, 160, 140, 120, 100, 80, 81])
    ticks_with_spread = ticks.withColumns({"bid": ticks.bid - 1, "ask": ticks.ask + 1})
    actual = trading.coastline_lots(ticks_with_spread, [10.0]).drop(
        "instrument", "scale"
    )
    assert values(actual, "*") == [
        (2, -1, 1, 119, 9, 101, 100 * 18 / 119),
        (3, -1, 2, 139, 8, 121, 100 * 18 / 139),
        (4, -1, 3, 159, 5, 141, 100 * 18 / 159),
        (6, -1, 3, 159, 7, 141, 100 * 18 / 159),
        (10, 1, 1, 81, None, 80, -100 / 81),
    ]


def test_reconciliation_counts_resent_messages_but_not_exact_duplicates(spark):
    states = [
        make_state_row(1, 1, 0),
        make_state_row(2, 1, 1),
        make_state_row(3, -1, 2),
        make_state_row(4, 1, 3),
    ]
    resent = [make_event_row(n, 1.0, 1, 0) for n in (7, 8)]
    late = make_event_row(10, 1.0, 1, 4)
    events = [*resent, make_event_row(9, 1.0, -1, 2), late]
    actual = state_feed.reconcile(
        OVERSHOOT_FEED.valid(make_messages_df(spark, states * 2)),
        DCHANGE_FEED.valid(make_messages_df(spark, events * 2)),
    )
    seconds_expr = f"unix_seconds(log_time) - {START.timestamp():.0f}"
    assert values(actual, seconds_expr, "implied", "published", "finding") == [
        (0, 1, 2, "spurious"),
        (3, 1, 0, "lost"),
        (4, 0, 1, "spurious"),
    ]
