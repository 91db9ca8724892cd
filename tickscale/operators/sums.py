"""Element-wise aggregation of fixed-size model statistics across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

SUMS_SCHEMA = "sums array<double>"


def build_sums_row(*stats: np.ndarray | float) -> pa.RecordBatch:
    """Flatten and concatenate `stats` into a single `SUMS_SCHEMA` row."""
    return pa.record_batch(
        {"sums": [np.concatenate([np.ravel(x) for x in stats], dtype=float)]}
    )


def sum_elementwise(df: DataFrame) -> np.ndarray | None:
    """Return the element-wise sum of `SUMS_SCHEMA` rows, or None if the input is empty."""
    vector_sum = Summarizer.sum(array_to_vector(col("sums")))
    # Group by a constant so that empty input returns no rows instead of a Summarizer error.
    result_rows = df.groupBy(lit("all")).agg(vector_sum).collect()
    return result_rows[0][1].toArray() if result_rows else None
