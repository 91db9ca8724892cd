"""Trend relationships across instruments and currencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tickscale.detection.detectors import Classic, Detector, Tracker
from tickscale.detection.scan import scan
from tickscale.detection.trace import Trace
from tickscale.functions.aggregates import latest_by, sql_columns
from tickscale.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    epoch_day_to_date,
    floor_div,
    period_index,
)
from tickscale.operators.agreement import LinkRule, find_agreement_groups
from tickscale.operators.skew import aggregate_for_skew_join
from tickscale.operators.timeline import Timeline
from tickscale.scratch import materialize
from tickscale.sources.ticks import (
    filter_listed_ticks,
    build_tick_timeline,
    get_valid_ticks,
)


def co_reversals(
    ticks: DataFrame, pairs: DataFrame, scales: Sequence[float], max_lag: int = MINUTE
) -> DataFrame:
    """Count how often one pair's classic reversal is followed by another pair's within `max_lag`.

    Events are grouped into time buckets of `max_lag` microseconds. An event counts as followed if
    the other pair's last event in the same bucket is not earlier, or its first event in the next
    bucket is within `max_lag`. Each event therefore joins to one aggregated row per active pair,
    regardless of how many events the bucket contains.
    """
    timeline = build_tick_timeline(filter_listed_ticks(ticks, pairs)).select(
        "ts", "price"
    )
    schema = "scale double, ts bigint, direction int"
    events = materialize(scan(timeline, Classic(), scales, Trace.reversals, schema))
    events = events.withColumn("slot", floor_div(col("ts"), max_lag))
    leaders = events.withColumnRenamed("instrument", "leader")
    followers = (
        events.withColumnsRenamed({"instrument": "follower", "slot": "own_slot"})
        .selectExpr("*", "explode(array(own_slot - 1, own_slot)) AS slot")
        .groupBy("scale", "slot", "follower")
        .agg(
            *sql_columns(
                last_up="max(ts) FILTER (WHERE slot = own_slot AND direction = 1)",
                last_down="max(ts) FILTER (WHERE slot = own_slot AND direction = -1)",
                next_up="min(ts) FILTER (WHERE slot < own_slot AND direction = 1)",
                next_down="min(ts) FILTER (WHERE slot < own_slot AND direction = -1)",
            )
        )
    )
    up, down = (
        f"last_{suffix} >= ts OR next_{suffix} <= ts + {max_lag}"
        for suffix in ("up", "down")
    )
    count_exprs = sql_columns(
        followed_same=f"count_if(if(direction = 1, {up}, {down}))",
        followed_opposite=f"count_if(if(direction = 1, {down}, {up}))",
    )
    leader_totals = leaders.groupBy("scale", "leader").agg(
        count("*").alias("leader_events")
    )
    follow_counts = (
        leaders.join(followers, ["scale", "slot"])
        .where(f"leader <> follower AND ({up} OR {down})")
        .groupBy("scale", "leader", "follower")
        .agg(*count_exprs)
    )
    return follow_counts.join(leader_totals, ["scale", "leader"]).select(
        "scale",
        "leader",
        "follower",
        "leader_events",
        "followed_same",
        "followed_opposite",
    )


def closing_directions(
    ticks: DataFrame, detector: Detector, scales: Sequence[float], period_micros: int
) -> DataFrame:
    """Return each series' direction after the last tick (by `seq`) of each quote-time `period`."""
    timeline = build_tick_timeline(ticks).select(
        "price", period_index("ts", period_micros).alias("period")
    )
    schema = "scale double, period bigint, seq bigint, direction int"
    return (
        scan(timeline, detector, scales, Trace.period_ends, schema)
        .groupBy("instrument", "scale", "period")
        .agg(*latest_by("seq", "direction"))
    )


def currency_breadth(
    ticks: DataFrame, pairs: DataFrame, scales: Sequence[float]
) -> DataFrame:
    """Count the pairs whose closing trend is for or against each currency, per scale and day."""
    votes_expr = "stack(2, base_currency, direction, quote_currency, -direction) AS (currency, vote)"
    agg_exprs = sql_columns(
        votes_for="count_if(vote = 1)",
        votes_against="count_if(vote = -1)",
        breadth="avg(vote)",
    )
    return (
        closing_directions(filter_listed_ticks(ticks, pairs), Tracker(), scales, DAY)
        .join(pairs, "instrument")
        .selectExpr("scale", "period", votes_expr)
        .groupBy(
            "currency", "scale", epoch_day_to_date(col("period")).alias("quote_day")
        )
        .agg(*agg_exprs)
    )


def unquoted_crosses(pairs: DataFrame) -> DataFrame:
    """Return leg pairs that share a base currency and whose quote currencies have no listed pair."""
    a = pairs.selectExpr(
        "base_currency", "instrument AS leg_a", "quote_currency AS currency_a"
    )
    b = pairs.selectExpr(
        "base_currency", "instrument AS leg_b", "quote_currency AS currency_b"
    )
    listed_pairs = pairs.selectExpr(
        "least(base_currency, quote_currency) AS currency_a",
        "greatest(base_currency, quote_currency) AS currency_b",
    )
    crosses = a.join(b, "base_currency").where("currency_a < currency_b")
    return crosses.join(listed_pairs, listed_pairs.columns, "left_anti").select(
        "leg_a", "leg_b"
    )


def cross_rate_reversals(
    ticks: DataFrame, pairs: DataFrame, scales: Sequence[float]
) -> DataFrame:
    """Count classic reversals of each unquoted cross rate, recomputed whenever either leg ticks."""
    legs = materialize(unquoted_crosses(pairs)).selectExpr(
        "leg_a", "leg_b", "posexplode(array(leg_a, leg_b)) AS (side, instrument)"
    )
    leg_ticks = get_valid_ticks(ticks).join(legs, "instrument")
    rates = (
        Timeline.cut(leg_ticks, ("leg_a", "leg_b"), ("ts", "side", "seq"))
        .select("price")
        .distinct()
        .with_latest(
            a=expr("if(side = 0, price, NULL)"), b=expr("if(side = 1, price, NULL)")
        )
        .select(expr("b / a AS price"))
        .where("price IS NOT NULL")
    )
    schema = "scale double, tick_no bigint, reversals bigint, price double, ext double"
    renames = {"tick_no": "points", "price": "last_rate", "ext": "last_x_ext"}
    return scan(
        rates, Classic(), scales, Trace.final_states, schema
    ).withColumnsRenamed(renames)


def frequent_turning_levels(
    ticks: DataFrame,
    pairs: DataFrame,
    scales: Sequence[float],
    band_pips: int = 10,
    min_share: float = 0.03,
) -> DataFrame:
    """Return price bands with more than `min_share` of a pair's turning points across all scales.

    There are far fewer bands than turning points, so partial aggregation gives exact counts
    without the need for an approximate sketch.
    """
    timeline = build_tick_timeline(filter_listed_ticks(ticks, pairs)).select("price")
    band_counts = materialize(
        scan(timeline, Classic(), scales, Trace.reversals, "prev_ext double")
        .join(pairs, "instrument")
        .groupBy(
            "instrument", expr(f"floor(prev_ext / ({band_pips} * pip_size)) AS band")
        )
        .agg(count("*").alias("turns"))
    )
    totals = band_counts.groupBy("instrument").agg(F.sum("turns").alias("total_turns"))
    return (
        band_counts.join(totals, "instrument")
        .where(col("turns") > min_share * col("total_turns"))
        .select("instrument", "band", "total_turns", "turns")
    )


def comovement_groups(
    ticks: DataFrame,
    scale: float = 0.25,
    min_hours: int = 24,
    min_agreement: float = 0.75,
) -> DataFrame:
    """Find connected components of instruments whose hourly classic trends mostly agree.

    Each group is labelled with its minimum instrument name. Unlinked instruments form singletons.
    """
    directions = closing_directions(ticks, Classic(), [scale], HOUR).selectExpr(
        "instrument AS member", "period AS slot", "direction = 1 AS is_up"
    )
    members = materialize(
        find_agreement_groups(directions, LinkRule(min_hours, min_agreement))
    )
    group_sizes = aggregate_for_skew_join(
        members, "root", count("*").alias("group_size")
    )
    return members.join(group_sizes, "root").selectExpr(
        "member AS instrument", "links", "root AS group_name", "group_size"
    )
