"""Support for joining per-key aggregates back to rows with skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute `groupBy(key).agg(...)` so that a later join on `key` can split hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Emitting the key as an aggregate hides the partitioning, which forces another shuffle of the
    small side.
    """
    grouped = df.groupBy(col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("_group")
