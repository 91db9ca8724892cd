"""Compute the exact entry state for each segment of a long history.

A detector's state depends on all earlier ticks, so it must be propagated across segments:

1. Segments are downsampled in parallel to digests, one per band (an octave of scales).
2. One task per band replays consecutive digests in a pass, identified by the `lap` column. Each
   pass covers a bounded number of ticks.
3. If a history needs several passes, they all run speculatively in parallel from guessed states.
   Detector state stops depending on the initial state after a few reversals, so rerunning only the
   passes whose entry state differs from their predecessor's exit state converges quickly. In the
   worst case, each iteration resolves one more pass.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    explode,
    first,
    get,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickscale.detection.digests import build_digests
from tickscale.detection.tasks import (
    ENTRY_STATE_COLUMN,
    DetectorConfig,
    coalesce_batches,
    split_into_chunks,
    build_keyed_schema,
    to_record_batch,
    iter_sorted_groups,
    append_entry_state_rows,
)
from tickscale.detection.trace import Arrays
from tickscale.functions.aggregates import latest_by
from tickscale.functions.series import scale_array
from tickscale.operators.timeline import Timeline
from tickscale.scratch import IterationCheckpointer, materialize
from tickscale.session import get_task_slots

TICKS_PER_PASS_SETTING = "spark.tickscale.lapTicks"

# Replaying this many digest ticks for one band takes about as long as scanning one full segment.
DEFAULT_TICKS_PER_PASS = 32_000_000

_SCAN_TASKS_PER_PROPAGATION_TASK = 16


class StatePropagator:
    """Propagates detector state across the segments of a timeline."""

    def __init__(self, ticks: Timeline, config: DetectorConfig):
        self.ticks, self.lanes = ticks, config
        octaves = groupby(sorted(config.scales), lambda scale: math.frexp(scale)[1])
        self.bands = [tuple(scales) for _, scales in octaves]
        self._lap_of_series = [*ticks.keys, "scale", "lap"]
        self._laps_in_order = Window.partitionBy(*ticks.keys, "scale").orderBy("lap")

    def entry_states(self, saved: DataFrame | None) -> DataFrame:
        """Return an entry state per series and segment, except a key's first, which uses `saved`."""
        spark = self.ticks.rows.sparkSession
        ticks_per_pass = int(
            spark.conf.get(TICKS_PER_PASS_SETTING, None) or DEFAULT_TICKS_PER_PASS
        )
        columns = sorted({"price", "seq", *self.lanes.detector.remember} - {"tick_no"})
        digests = build_digests(self.ticks, [band[0] for band in self.bands], columns)
        entry_dfs = [] if saved is None else [saved.withColumn("lap", lit(0))]
        if self.ticks.cuts.longest_key <= ticks_per_pass:
            return self._walk(
                digests.withColumn("lap", lit(0)), entry_dfs, self.lanes.only_saved
            )

        digests = materialize(digests)
        passes = materialize(self._plan_laps(digests, ticks_per_pass))
        digests = digests.join(
            passes.drop("ticks_before"), [*self.ticks.keys, "band", "segment"]
        )
        exit_states = self._join_up(digests, self._first_guesses(passes, saved))
        return self._walk(
            digests, [*entry_dfs, self._handed_on(exit_states)], self.lanes.only_saved
        )

    @property
    def _band_of_scale(self) -> Column:
        boundary_checks = (col("scale") >= band[0] for band in self.bands[1:])
        return sum(
            (is_above.cast("int") for is_above in boundary_checks), lit(0)
        ).alias("band")

    def _plan_laps(self, digests: DataFrame, ticks_per_pass: int) -> DataFrame:
        """Assign each segment to a pass within each band, and count the ticks that precede it."""
        segment_window = Window.partitionBy(*self.ticks.keys, "band").orderBy("segment")
        preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
        digest_ticks_before, ticks_before = (
            zeroifnull(F.sum(F.sum(size)).over(preceding_window))
            for size in (
                array_size("step"),
                aggregate("step", lit(0), lambda acc, x: acc + x),
            )
        )
        return digests.groupBy(*self.ticks.keys, "band", "segment").agg(
            (digest_ticks_before / ticks_per_pass).cast("int").alias("lap"),
            ticks_before.alias("ticks_before"),
        )

    def _first_guesses(self, passes: DataFrame, saved: DataFrame | None) -> DataFrame:
        """Return an entry state per series and pass: exact for pass 0, otherwise uninitialized."""
        keys = list(self.ticks.keys)
        scale = explode(get(array(*map(scale_array, self.bands)), "band")).alias(
            "scale"
        )
        pass_starts = passes.groupBy(*keys, "band", "lap").agg(
            F.min("ticks_before").alias("tick_no")
        )
        default_states = pass_starts.select(*keys, scale, "lap", "tick_no")
        if saved is None:
            return default_states
        joined = default_states.join(
            saved, [*keys, "scale"], "inner" if self.lanes.only_saved else "left"
        )
        fields = saved.drop(*keys, "scale").columns
        initial_values = {
            name: zeroifnull(when(joined.lap == 0, joined[name])) for name in fields
        }
        return joined.withColumns(initial_values)

    def _join_up(self, digests: DataFrame, initial_states: DataFrame) -> DataFrame:
        """Rerun passes until each starts from its predecessor's exit state; return the exit states."""
        checkpoint_exits = IterationCheckpointer().advance
        checkpoint_entries = IterationCheckpointer().advance
        exit_states = checkpoint_exits(self._run_laps(digests, initial_states))
        corrections = checkpoint_entries(
            self._corrections(exit_states, all_at_once=True)
        )
        while not corrections.isEmpty():
            unchanged = exit_states.join(corrections, self._lap_of_series, "left_anti")
            exit_states = checkpoint_exits(
                unchanged.unionByName(self._run_laps(digests, corrections))
            )
            corrections = checkpoint_entries(
                self._corrections(exit_states, all_at_once=False)
            )
        return exit_states

    def _run_laps(self, digests: DataFrame, entry_states: DataFrame) -> DataFrame:
        """Run a pass per entry state and return its exit state, with the entry state in `entered`."""
        pending_passes = entry_states.select(
            *self.ticks.keys, self._band_of_scale, "lap"
        )
        segment_states = self._walk(
            digests.join(pending_passes, pending_passes.columns, "left_semi"),
            [entry_states],
            only_saved=True,
        )
        fields = (name for name in self.lanes.detector.state_fields if name != "scale")
        exit_states = segment_states.groupBy(*self._lap_of_series).agg(
            *latest_by("segment", *fields)
        )
        entry_structs = entry_states.select(
            *self._lap_of_series, self._course(entry_states).alias("entered")
        )
        return exit_states.join(entry_structs, self._lap_of_series)

    def _corrections(self, exit_states: DataFrame, all_at_once: bool) -> DataFrame:
        """Return new entry states for passes that did not start from their predecessor's exit state.

        Unless `all_at_once` is set, a pass is deferred while its predecessor also needs a rerun.
        """
        is_gap = lead("entered").over(self._laps_in_order) != self._course(exit_states)
        follows_gap = lag("is_gap", 1, False).over(self._laps_in_order)
        next_pass = lead("lap").over(self._laps_in_order)
        return (
            exit_states.withColumn("is_gap", is_gap)
            .withColumns({"follows_gap": follows_gap, "lap": next_pass})
            .where("is_gap" if all_at_once else "is_gap AND NOT follows_gap")
            .drop(*self.lanes.detector.counters)
        )

    def _course(self, states: DataFrame) -> Column:
        """Return a struct of the state fields that determine future transitions."""
        return self.lanes.state_struct(
            states, sorted(self.lanes.detector.course_fields)
        )

    def _handed_on(self, exit_states: DataFrame) -> DataFrame:
        """Convert each exit state to the next pass's entry state, accumulating per-pass counters."""
        detector = self.lanes.detector
        pass_window = self._laps_in_order
        cumulative = {name: F.sum(name).over(pass_window) for name in detector.counters}
        for sign_field, counter in detector.flipped_by.items():
            flip_count = cumulative[counter] - first(counter).over(pass_window)
            cumulative[sign_field] = first(sign_field).over(pass_window) * (
                1 - 2 * (flip_count % 2)
            )
        next_pass = lead("lap").over(pass_window)
        return exit_states.withColumns(cumulative | {"lap": next_pass}).where(
            "lap IS NOT NULL"
        )

    def _walk(
        self, digests: DataFrame, entry_dfs: list[DataFrame], only_saved: bool
    ) -> DataFrame:
        """Replay each pass from its entry states, emitting the next segment's entry state at each step."""
        keys = self.ticks.keys
        group = (*keys, "band", "lap")
        entry_rows = [
            states.select(
                *keys, self._band_of_scale, "lap", self.lanes.entry_column(states)
            )
            for states in entry_dfs
        ]
        fields = (
            f"{name} {sql_type}"
            for name, sql_type in self.lanes.detector.state_fields.items()
        )
        schema = build_keyed_schema(
            self.ticks, ", ".join(["lap int", "segment int", *fields])
        )
        bands = [
            replace(self.lanes, scales=band, only_saved=only_saved)
            for band in self.bands
        ]
        num_partitions = max(
            get_task_slots(digests.sparkSession),
            self.ticks.partitions // _SCAN_TASKS_PER_PROPAGATION_TASK,
        )
        return (
            append_entry_state_rows(digests, entry_rows)
            .repartition(num_partitions, *group)
            .sortWithinPartitions(*group, "segment", "part_no")
            .drop("part_no")
            .mapInArrow(
                partial(
                    _propagate_partition_states, group, bands, to_arrow_schema(schema)
                ),
                schema,
            )
        )


def _propagate_partition_states(
    group: tuple[str, ...],
    bands: list[DetectorConfig],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_entry_states() -> Iterator[pa.RecordBatch]:
        for key, saved, group_batches in iter_sorted_groups(batches, group):
            config = bands[key["band"]]
            state = config.open(saved)
            for segment_key, _, segment_batches in iter_sorted_groups(
                group_batches, ["segment"]
            ):
                for trace in config.follow(
                    state, _unpack_digests(segment_batches), to_the_end=False
                ):
                    state = trace.exit_state
                yield to_record_batch(
                    schema, key | {"segment": segment_key["segment"] + 1}, state
                )

    return coalesce_batches(iter_entry_states())


def _unpack_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        names = (name for name in batch.schema.names if name != ENTRY_STATE_COLUMN)
        yield from split_into_chunks(
            {name: batch[name].flatten().to_numpy() for name in names}
        )
