"""Approximate quantiles per group, in long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, count, inline, lit, percentile_approx

# The relative rank error of a quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def compute_grouped_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    count_col: str,
) -> DataFrame:
    """Return one row per group and quantile `q`, with the exact count and approximate quantile.

    Quantiles are observed values, not interpolated. Each task reduces its part of a group to a
    small sketch, so groups can be arbitrarily large.
    """
    quantile_levels = lit(list(quantiles))
    aggregated = df.groupBy(*group_keys).agg(
        count(value_col).alias(count_col),
        percentile_approx(value_col, quantile_levels, SKETCH_ACCURACY).alias("found"),
    )
    quantile_pairs = inline(arrays_zip(quantile_levels, "found")).alias("q", value_col)
    return aggregated.select(*group_keys, count_col, quantile_pairs).select(
        *group_keys, "q", count_col, value_col
    )
