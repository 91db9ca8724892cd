"""Queries that validate and decode the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickscale.analytics import liquidity
from tickscale.scratch import new_scratch_path
from tickscale.sources import quotes, ticks
from tickscale.sources.feeds import DCHANGE_FEED, OVERSHOOT_FEED, Feed
from tickscale.sources.screening import (
    get_rejected_messages,
    quarantine_invalid,
    count_by_verdict,
)
from tickscale.sources.stored import replace_output
from tickscale.sources.tables import MarketData


def _write_quarantine(rejected_df: DataFrame, output_dir: str | None) -> DataFrame:
    path = output_dir or new_scratch_path(rejected_df.sparkSession, "quarantine")
    return replace_output(rejected_df, path, "rejected")


def _decode_feed(
    feed: Feed, messages: DataFrame, output_dir: str | None, strict: bool
) -> DataFrame:
    path = output_dir or new_scratch_path(messages.sparkSession, "quarantine")
    return quarantine_invalid(
        feed.screen(messages), feed.columns, path, strict
    ).distinct()


def quotes_decode(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Decode time, top of book and mid price from valid quotes; `strict` fails on invalid ones."""
    return quotes.decode_quotes(MarketData(spark, data_dir).pricing(), strict)


def quotes_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine quote messages that cannot be decoded, with the rejection reason."""
    validated_df = quotes.validate_quotes(MarketData(spark, data_dir).pricing())
    return _write_quarantine(get_rejected_messages(validated_df), output_dir)


def book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides of each valid quote as typed order book levels with cumulative depth."""
    return liquidity.book_levels(MarketData(spark, data_dir).pricing())


def ticks_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Return valid archived ticks with mid prices; quarantine invalid ones, or fail if `strict`."""
    archive = MarketData(spark, data_dir).ticks()
    if not strict:
        _write_quarantine(ticks.get_rejected_ticks(archive), output_dir)
    return ticks.clean_ticks(archive, strict)


def overshoot_feed_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Decode published trend states; quarantine invalid messages, or fail if `strict`."""
    messages = MarketData(spark, data_dir).overshoot_feed()
    return _decode_feed(OVERSHOOT_FEED, messages, output_dir, strict)


def dchange_feed_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Decode published directional changes; quarantine invalid messages, or fail if `strict`."""
    messages = MarketData(spark, data_dir).dchange_feed()
    return _decode_feed(DCHANGE_FEED, messages, output_dir, strict)


def input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and duplicate rows by input table and verdict (`good` or the error reason)."""
    data = MarketData(spark, data_dir)
    validated_tables = {
        "ticks": ticks.validate_ticks(data.ticks()).withColumnRenamed(
            "instrument", "msg_key"
        ),
        "pricing": quotes.validate_quotes(data.pricing()),
        "overshoot_feed": OVERSHOOT_FEED.screen(data.overshoot_feed()),
        "dchange_feed": DCHANGE_FEED.screen(data.dchange_feed()),
    }
    counts = (
        count_by_verdict(df, "msg_key").select(lit(name).alias("table_name"), "*")
        for name, df in validated_tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
