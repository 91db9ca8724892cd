"""Cluster instrument days into regimes by their reversal counts across all scales."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, lit

from tickscale.analytics.scaling import daily_activity
from tickscale.functions.aggregates import sql_columns
from tickscale.scratch import materialize


def cluster_days(
    ticks: DataFrame, scales: Sequence[float], num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each instrument day a `cluster_no`, numbered from 0 by ascending mean reversal count.

    Days are clustered by k-means on their profile: ln(1 + classic reversals) at each scale.
    """
    aggregations = sql_columns(
        reversals="sum(reversals)",
        profile="sort_array(collect_list(struct(scale, log1p(reversals) AS level))).level",
    )
    days = materialize(
        daily_activity(ticks, scales)
        .groupBy("instrument", "quote_day")
        .agg(*aggregations)
    )
    if len(days.select("profile").distinct().take(2)) < 2:
        return days.drop("profile").withColumn("cluster_no", lit(0))

    days = days.withColumn("features", array_to_vector(col("profile")))
    predictions = (
        KMeans(k=num_clusters, seed=seed, maxIter=20, tol=0.01)
        .fit(days)
        .transform(days)
    )
    means = (
        predictions.groupBy("prediction").agg(avg("reversals").alias("mean")).collect()
    )
    cluster_order = [row.prediction for row in sorted(means, key=lambda row: row.mean)]
    cluster_no = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    return predictions.select(
        "instrument", "quote_day", "reversals", cluster_no.alias("cluster_no")
    )
