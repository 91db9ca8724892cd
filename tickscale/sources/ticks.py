"""Validation of the tick archive."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tickscale.functions.prices import is_finite_positive, mid_price
from tickscale.operators.timeline import Timeline
from tickscale.session import built_once
from tickscale.sources.screening import filter_valid, filter_rejected

TICK_COLUMNS = ("instrument", "seq", "ts", "bid", "ask")


@built_once
def _build_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid tick must satisfy, keyed by rejection reason."""
    return {
        "no_instrument": col("instrument").isNotNull(),
        "no_time": col("ts").isNotNull(),
        "bad_price": is_finite_positive(col("bid")) & is_finite_positive(col("ask")),
    }


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """Tag invalid ticks with a rejection `reason`: `no_instrument`, `no_time` or `bad_price`."""
    error_codes = (
        when(~rule, reason) for reason, rule in _build_validation_rules().items()
    )
    return ticks.withColumn("reason", coalesce(*error_codes))


def get_valid_ticks(ticks: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid ticks with their mid price, without deduplicating."""
    if strict:
        ticks = filter_valid(validate_ticks(ticks), strict)
    else:
        ticks = ticks.where(reduce(and_, _build_validation_rules().values()))
    return ticks.select(*TICK_COLUMNS, mid_price(ticks.bid, ticks.ask).alias("price"))


def clean_ticks(ticks: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid, deduplicated ticks with their mid price."""
    return get_valid_ticks(ticks, strict).distinct()


def get_rejected_ticks(ticks: DataFrame) -> DataFrame:
    """Return the distinct invalid ticks with their rejection reason."""
    return (
        filter_rejected(validate_ticks(ticks))
        .select(*TICK_COLUMNS, "reason")
        .distinct()
    )


def filter_listed_ticks(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep only ticks whose instrument is in the currency pair catalog."""
    return ticks.join(pairs, "instrument", "left_semi")


def build_tick_timeline(
    ticks: DataFrame, order: tuple[str, ...] = ("seq",), row_weight: float = 1
) -> Timeline:
    """Build a per-instrument timeline of valid ticks, in arrival order by default."""
    valid_ticks = get_valid_ticks(ticks)
    return Timeline.cut(
        valid_ticks, ["instrument"], order, sized_by=ticks, row_weight=row_weight
    )
