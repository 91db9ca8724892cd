"""Predict a trend's overshoot length and continuation at the time it is confirmed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from tickscale.analytics.classic import classic_trends
from tickscale.scratch import materialize

# All features are available at the confirming tick, so there is no look-ahead bias.
FEATURES = {
    "scale": "ln(scale)",
    "direction": "double(direction)",
    "ticks_to_confirm": "ln(dc_ticks)",
    "seconds_to_confirm": "log1p(greatest(dc_micros, 0) / 1e6)",
    "move_beyond_threshold": "ln(least(confirm_pct / scale, 100))",
    "ticks_per_earlier_trend": "ln(confirm_tick_no / leg_no)",
}

_LEG_KEY_COLUMNS = ("instrument", "scale", "confirm_seq")


def _build_train_test_split(
    ticks: DataFrame, scales: Sequence[float], label_expr: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split legs into train (closed before `cutoff`) and test (confirmed at or after it) sets."""
    features = array(*map(expr, FEATURES.values()))
    is_test = col("confirm_ts") >= lit(cutoff)
    legs = materialize(
        classic_trends(ticks, scales)
        .where(col("is_leg") & (is_test | (col("close_ts") < lit(cutoff))))
        .select(*_LEG_KEY_COLUMNS, is_test, expr(label_expr).cast("double"), features)
        .toDF(*_LEG_KEY_COLUMNS, "is_later", "label", "features")
    )
    legs = legs.withColumn("features", array_to_vector(col("features")))
    return legs.where("NOT is_later"), legs.where("is_later")


def predict_overshoot_length(
    ticks: DataFrame, scales: Sequence[float], cutoff: datetime
) -> DataFrame:
    """Fit ln(1 + overshoot ticks) by ridge regression before `cutoff`, and score the later legs."""
    train_df, test_df = _build_train_test_split(
        ticks, scales, "log1p(overshoot_ticks)", cutoff
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    return predictions.selectExpr(
        *_LEG_KEY_COLUMNS, "label AS actual", "prediction AS predicted"
    )


def predict_continuation(
    ticks: DataFrame, scales: Sequence[float], cutoff: datetime
) -> DataFrame:
    """Predict the probability that a trend overshoots by at least its scale.

    Trains on legs closed before `cutoff` and scores legs confirmed at or after it. Prices are
    nearly unpredictable, so the logistic model is regularized towards the base rate.
    """
    train_df, test_df = _build_train_test_split(
        ticks, scales, "overshoot_pct >= scale", cutoff
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("probability", lit(0.5))
    else:
        estimator = LogisticRegression(
            regParam=0.02, maxIter=20, tol=1e-4, probabilityCol="chances"
        )
        predictions = estimator.fit(train_df).transform(test_df)
        predictions = predictions.withColumn(
            "probability", vector_to_array(col("chances"))[1]
        )
    return predictions.selectExpr(
        *_LEG_KEY_COLUMNS, "label = 1 AS continued", "probability"
    )
