"""As-of join that matches each probe row to the latest fact at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tickscale.operators.timeline import Timeline


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    row_id: str,
    facts_sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left-join each probe to the latest fact with the same key at or before its `time_col`.

    On both sides, `row_id` distinguishes rows with the same key and time, and the fact with the
    highest value wins ties. Unmatched probes get nulls. The inputs are unioned into one timeline,
    which avoids generating row pairs and spreads hot keys across tasks. Both inputs are counted
    first, so materialize expensive ones beforehand. If given, `facts_sized_by` is counted instead
    of `facts` and should have roughly the same number of rows.
    """
    index_cols = (*join_keys, time_col, row_id)
    fact_struct = struct(*facts.drop(*index_cols).columns).alias("fact")
    combined = probes.unionByName(
        facts.select(*index_cols, fact_struct), allowMissingColumns=True
    )
    flagged = combined.withColumn("is_probe", col("fact").isNull())
    fact_sizing_df = facts if facts_sized_by is None else facts_sized_by
    sizing_df = probes.select(*join_keys).union(fact_sizing_df.select(*join_keys))
    timeline = Timeline.cut(
        flagged, join_keys, (time_col, "is_probe", row_id), sized_by=sizing_df
    )
    forward_filled = timeline.with_latest(latest=col("fact"))
    return forward_filled.rows.where("is_probe").select(*probes.columns, "latest.*")
