"""Ordered per-key sequences, range-partitioned into segments of bounded size.

A window partitioned by instrument sends that instrument's entire history to one task. A `Timeline`
splits each large key into consecutive segments, processes them in parallel, and propagates only a
summary from each segment to the next. Keys that fit in a single segment avoid this overhead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickscale.functions.aggregates import sql_columns
from tickscale.functions.planning import prevent_inlining
from tickscale.scratch import materialize
from tickscale.session import get_task_slots

SEGMENT_ROWS_SETTING = "spark.tickscale.segmentRows"

# If unset, the maximum segment size is the number of rows per core, clamped to these bounds.
# At the lower bound, processing a key in one task takes about as long as splitting it would.
MIN_SEGMENT_ROWS = 1_000_000
MAX_SEGMENT_ROWS = 4_000_000

MIN_TASK_ROWS = 75_000
MAX_WAVES = 12

SAMPLES_PER_SEGMENT = 32
MAX_SAMPLED_COPIES = 3
MAX_BROADCAST_CUTS = 2_000_000


@dataclass(frozen=True)
class SegmentBoundaries:
    """The boundaries at which large keys are split into segments.

    `table` has one row per large key. Its `cuts` column holds the sort key of the last row of each
    segment except the final one, in descending order. `most` is the maximum number of boundaries
    for any key, and `longest_key` is the estimated row count of the largest key.
    """

    table: DataFrame
    most: int
    longest_key: int


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with a `segment` column, together with its key and sort columns.

    Key and sort columns are never null, and rows that match on both are duplicates. A key's
    segments are numbered ..., -2, -1, 0, so 0 is always the last, and often the only one.
    `has_carried` is true if the rows already contain values propagated across segments.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    partitions: int
    cuts: SegmentBoundaries | None = None
    has_carried: bool = False

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        sized_by: DataFrame | None = None,
        costly: bool = False,
        row_weight: float = 1,
    ) -> Timeline:
        """Split keys too large for one task, using a single sample for key sizes and boundaries.

        `sized_by` is a DataFrame with similar row counts per key that is cheaper to count, such as
        a stored table. Set `costly` if `rows` is cheaper to materialize than to recompute; it is
        materialized only if the per-key counts of `sized_by` show that a split is needed.
        `row_weight` is the relative processing cost of a row; higher values give smaller segments.
        """
        keys, order = tuple(keys), tuple(order)
        spark = rows.sparkSession
        sizing_df = rows if sized_by is None else sized_by
        total = sizing_df.count()
        max_rows = _get_segment_size(spark, total, row_weight)
        num_partitions = _get_partition_count(spark, round(total * row_weight))
        unsplit = cls(rows.withColumn("segment", lit(0)), keys, order, num_partitions)
        if total <= max_rows:
            return unsplit
        if costly:
            if (
                sizing_df.groupBy(*keys)
                .count()
                .where(col("count") > max_rows)
                .isEmpty()
            ):
                return unsplit
            rows = materialize(rows)

        # Stay well below the segment and task sizes to absorb sampling error and balance tasks.
        target = math.ceil(min(max_rows, total / num_partitions) / 2)
        boundaries, has_many_duplicates = _sample_boundaries(
            rows, keys, order, max_rows, target
        )
        if boundaries.longest_key <= max_rows and not costly:
            return unsplit
        if has_many_duplicates:
            rows = rows.dropDuplicates([*keys, *order])
        return cls(
            _with_segment(rows, keys, order, boundaries),
            keys,
            order,
            num_partitions,
            boundaries,
        )

    @property
    def is_split(self) -> bool:
        """Whether any key has more than one segment."""
        return self.cuts is not None and self.cuts.most > 0

    @property
    def group(self) -> tuple[str, ...]:
        """The columns that identify a segment.

        A constant `segment` is omitted because Spark would optimize it out of a window but not out
        of a repartition, causing a second shuffle.
        """
        return self.keys if self.cuts is None else (*self.keys, "segment")

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by segment and ordered by the sort columns."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    @property
    def earlier_segments(self) -> WindowSpec:
        """A window over a key's preceding segments, for a DataFrame with one row per segment."""
        key_window = Window.partitionBy(*self.keys).orderBy("segment")
        return key_window.rowsBetween(Window.unboundedPreceding, -1)

    def select(self, *columns: Column | str) -> Timeline:
        """Select the given columns in addition to the key, segment and sort columns."""
        required_cols = (*self.keys, "segment", *self.order)
        extra_cols = [
            c for c in columns if isinstance(c, Column) or c not in required_cols
        ]
        return replace(self, rows=self.rows.select(*required_cols, *extra_cols))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column | str) -> Timeline:
        """Filter rows by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def reordered(self, *order: str) -> Timeline:
        """Return a timeline with new sort columns. An unsplit timeline is not reshuffled."""
        if self.cuts is None:
            return replace(self, order=order)
        return Timeline.cut(materialize(self.rows.drop("segment")), self.keys, order)

    def distinct(self) -> Timeline:
        """Deduplicate rows, reusing the shuffle and sort of the other ordered operations."""
        sort_key = _build_sort_key(self.order)
        is_duplicate = lag(sort_key).over(self.window) == sort_key
        rows = self.sorted_by_segment(self.rows).withColumn("is_copy", is_duplicate)
        return replace(self, rows=rows.where("is_copy IS NOT TRUE").drop("is_copy"))

    def with_previous(self, **columns: Column) -> Timeline:
        """Add each column's last non-null value from the key's preceding rows."""
        return self._with_last(columns, -1)

    def with_latest(self, **columns: Column) -> Timeline:
        """Add each column's last non-null value up to and including this row (forward fill)."""
        return self._with_last(columns, Window.currentRow)

    def with_next(self, **columns: Column) -> Timeline:
        """Add each column's first non-null value from the key's following rows."""
        return self._with_last(columns, -1, backwards=True)

    def placed_by_segment(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` by this timeline's segments, so each segment is in one partition.

        Spark skips the shuffle if the input is already partitioned this way, or is a union of
        such inputs.
        """
        return rows.repartition(self.partitions, *self.group)

    def sorted_by_segment(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` by segment and sort so that each segment is contiguous and ordered."""
        return self.placed_by_segment(rows).sortWithinPartitions(
            *self.group, *self.order
        )

    def grouped_by_segment(self, rows: DataFrame) -> GroupedData:
        """Group `rows` by this timeline's segments; each group fits in a task's memory."""
        return self.placed_by_segment(rows).groupBy(*self.group)

    def at_start(self, per_key_df: DataFrame) -> DataFrame:
        """Assign each row of another DataFrame to its key's first `segment`."""
        if self.cuts is None:
            return per_key_df.withColumn("segment", lit(0))
        joined_df = per_key_df.join(self.cuts.table, list(self.keys), "left")
        return joined_df.withColumn("segment", -zeroifnull(array_size("cuts"))).drop(
            "cuts"
        )

    def _with_last(
        self, columns: dict[str, Column], frame_end: int, backwards: bool = False
    ) -> Timeline:
        sort_fn, last_by = (desc, min_by) if backwards else (asc, max_by)
        # Propagation reads its input twice, so materialize to avoid doubling the work on each call.
        source_df = materialize(self.rows) if self.has_carried else self.rows
        segment_window = Window.partitionBy(*self.group).orderBy(
            *map(sort_fn, self.order)
        )
        frame = segment_window.rowsBetween(Window.unboundedPreceding, frame_end)
        last_values = {
            name: last(value, True).over(frame) for name, value in columns.items()
        }
        rows = self.placed_by_segment(source_df).withColumns(last_values)
        if not self.is_split:
            return replace(self, rows=rows)

        sort_key = _build_sort_key(self.order)
        summary_df = source_df.groupBy(*self.keys, "segment").agg(
            *(
                last_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in columns.items()
            )
        )
        carry_window = self.earlier_segments.orderBy(sort_fn("segment"))
        carry_cols = (
            last(name, True).over(carry_window).alias(name) for name in columns
        )
        carry_df = summary_df.select(
            *self.keys, "segment", struct(*carry_cols).alias("carried")
        )
        filled_cols = {name: coalesce(name, f"carried.{name}") for name in columns}
        rows = (
            rows.join(carry_df, [*self.keys, "segment"])
            .withColumns(filled_cols)
            .drop("carried")
        )
        return replace(self, rows=rows, has_carried=True)


def _build_sort_key(order: tuple[str, ...]) -> Column:
    return col(order[0]) if len(order) == 1 else struct(*order)


def _get_segment_size(spark: SparkSession, total: int, row_weight: float) -> int:
    size = min(
        max(total * row_weight / get_task_slots(spark), MIN_SEGMENT_ROWS),
        MAX_SEGMENT_ROWS,
    )
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, None) or size / row_weight)


def _get_partition_count(spark: SparkSession, total: int) -> int:
    """Use one partition per core for small inputs, and several task waves to offset skew otherwise."""
    slots = get_task_slots(spark)
    waves = min(max(total // (MIN_TASK_ROWS * slots), 1), MAX_WAVES)
    return max(waves * slots, math.ceil(total / MAX_SEGMENT_ROWS))


def _sample_boundaries(
    rows: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    max_rows: int,
    target: int,
) -> tuple[SegmentBoundaries, bool]:
    """Sample `rows` and return the boundaries and whether duplicates would inflate a segment.

    Keys near or above `max_rows` get segments of about `target` rows. Each segment ends at a
    sampled row or contains the last one, so no segment is empty.
    """
    stride = min(SAMPLES_PER_SEGMENT, target)
    fraction = stride / target
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("position")
    is_boundary = (
        (F.sum("count").over(key_window) > 0.7 * max_rows * fraction)
        & (row_number().over(ordered_window) % stride == 0)
        & lead("position").over(ordered_window).isNotNull()
    )
    boundary_positions = collect_list(when(col("is_cut"), col("position")))
    bounds_df = materialize(
        rows.select(*keys, _build_sort_key(order).alias("position"))
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys, "position")
        .count()
        .withColumn("is_cut", is_boundary)
        .groupBy(*keys)
        .agg(
            sort_array(boundary_positions, asc=False).alias("cuts"),
            *sql_columns(copies="max(count)", sampled="sum(count)"),
        )
    )
    size = array_size("cuts")
    stats = bounds_df.agg(
        F.sum(size), F.max(size), F.max("copies"), F.max("sampled")
    ).first()
    total_bounds, max_bounds, max_duplicates, max_sampled = (
        value or 0 for value in stats
    )
    bounds_df = bounds_df.where(size > 0).select(*keys, "cuts")
    if total_bounds <= MAX_BROADCAST_CUTS:
        bounds_df = broadcast(bounds_df)
    return (
        SegmentBoundaries(bounds_df, max_bounds, round(max_sampled / fraction)),
        max_duplicates > MAX_SAMPLED_COPIES,
    )


def _with_segment(
    rows: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    boundaries: SegmentBoundaries,
) -> DataFrame:
    """Add `segment`, the negated count of boundaries at or after each row.

    Uses a binary search with one projection per bit.
    """
    sort_key = _build_sort_key(order)
    rows = rows.join(boundaries.table, list(keys), "left").withColumn("segment", lit(0))
    for bit in reversed(range(boundaries.most.bit_length())):
        is_at_or_before = sort_key <= get("cuts", 2**bit - 1 - col("segment"))
        step = when(is_at_or_before, 2**bit).otherwise(0)
        rows = rows.withColumn("segment", col("segment") - step)
    return rows.drop("cuts").withColumn("segment", prevent_inlining(col("segment")))
