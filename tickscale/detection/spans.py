"""Per-tick, per-scale reports that are run-length encoded in Python and exploded in the JVM.

Most ticks do not change the state of most series, so a task returns each tick of a chunk once,
and each state once with the span of ticks it is valid for.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, explode, inline_outer, transform
from pyspark.sql.types import StructType

from tickscale.detection.tasks import micros_to_timestamps, to_task_schema
from tickscale.detection.trace import Trace

_TICK_COLUMNS = ("seq", "ts", "log_time", "price", "tick_no")
_SHORT_SPAN_TICKS = 64

# The indices of the reported ticks, and the start offset of each trace row's span within them.
Coverage = tuple[np.ndarray, np.ndarray]


def after_every_tick(trace: Trace) -> Coverage:
    """Pair each tick with the state after it."""
    return np.arange(trace.tick_count), np.maximum(trace.at, 0)


def before_every_tick(trace: Trace) -> Coverage:
    """Pair each tick with the state before it; a series' first tick gets its seed state."""
    return np.arange(trace.tick_count), np.where(
        trace.states["is_seed"], 0, trace.at + 1
    )


def after_new_prices(trace: Trace) -> Coverage:
    """Select seeds and the state after each price change; no other tick updates a tracker."""
    is_reported = trace.ticks["price"] != trace.previous("price")
    entry_start = 0 if is_reported[0] else 1
    is_reported[0] = True
    tick_indices = np.flatnonzero(is_reported)
    return tick_indices, np.where(
        trace.at < 0, entry_start, np.searchsorted(tick_indices, trace.at)
    )


@dataclass(frozen=True)
class SpanReport:
    """A report that packs each chunk into a single row of array columns.

    Scan with this report and its `packed_columns`, then apply `spans` and `unfold` to get
    `columns`. Both preserve a row whose packed columns are all null as a single row.
    """

    cover: Callable[[Trace], Coverage]
    columns: str

    def __call__(self, trace: Trace) -> dict[str, pa.ListArray]:
        tick_indices, starts = self.cover(trace)
        lengths = trace.ticks_held(starts, len(tick_indices))
        states = trace.states | {"span_start": starts + 1, "span_length": lengths}
        arrays = {name: values[lengths > 0] for name, values in states.items()}
        arrays |= {name: values[tick_indices] for name, values in trace.ticks.items()}
        return {
            name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in arrays.items()
        }

    @property
    def packed_columns(self) -> str:
        """The DDL schema of a chunk's packed row."""
        fields = to_task_schema(
            StructType.fromDDL(f"{self.columns}, span_start int, span_length int")
        )
        return ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in fields)

    def spans(self, chunks_df: DataFrame) -> DataFrame:
        """Explode packed chunks into one row per state, with its ticks as arrays."""
        array_cols = [
            name for name, dtype in chunks_df.dtypes if dtype.startswith("array")
        ]
        state_cols = [name for name in array_cols if name not in _TICK_COLUMNS]
        exploded_states = inline_outer(arrays_zip(*state_cols))
        non_empty_df = chunks_df.where("array_size(span_start) IS DISTINCT FROM 0")
        states_df = non_empty_df.select(
            *chunks_df.drop(*state_cols).columns, exploded_states
        )
        return states_df.selectExpr(
            *(
                (
                    f"slice({name}, span_start, span_length) {name}"
                    if name in _TICK_COLUMNS
                    else name
                )
                for name in chunks_df.drop("span_start", "span_length").columns
            )
        )

    def unfold(self, spans_df: DataFrame) -> DataFrame:
        """Explode each span into one row per tick."""
        return _explode_spans(spans_df, self.columns)


class TickOrderReport(SpanReport):
    """A report that `by_tick` explodes in tick order, keeping all scales of a tick adjacent.

    Written in that order, tick columns compress to one value per tick instead of one per scale.
    """

    def __call__(self, trace: Trace) -> dict[str, pa.ListArray]:
        packed = super().__call__(trace)
        starts, lengths = (
            packed[name].values.to_numpy() for name in ("span_start", "span_length")
        )
        span_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        tick_idx = (
            np.arange(len(span_idx))
            + (starts - 1 - (np.cumsum(lengths) - lengths))[span_idx]
        )
        ends = np.cumsum(np.bincount(tick_idx, minlength=len(packed["price"].values)))
        active = pa.ListArray.from_arrays(
            np.append(0, ends), span_idx[tick_idx.argsort(kind="stable")]
        )
        return packed | {"in_force": pa.ListArray.from_arrays([0, len(ends)], active)}

    @property
    def packed_columns(self) -> str:
        """The DDL schema of a chunk's packed row; `in_force` holds each tick's state indices."""
        return f"{super().packed_columns}, in_force array<array<int>>"

    def by_tick(
        self, chunks_df: DataFrame, transform_state: Callable[[Column], Column]
    ) -> DataFrame:
        """Return each tick's columns alongside the fields of `transform_state(state)`.

        The transform returns a struct and is evaluated once per state.
        """
        names = StructType.fromDDL(self.columns).names
        tick_cols = [name for name in names if name in _TICK_COLUMNS]
        states = arrays_zip(*(name for name in names if name not in tick_cols))
        states_df = chunks_df.withColumn("states", transform(states, transform_state))
        ticks_df = states_df.select(
            "states", inline_outer(arrays_zip("in_force", *tick_cols))
        )
        df = ticks_df.select("states", *tick_cols, explode("in_force").alias("place"))
        df = df.selectExpr(*tick_cols, "states[place] AS state").select(
            *tick_cols, "state.*"
        )
        return micros_to_timestamps(df, StructType.fromDDL(self.columns))


@dataclass(frozen=True)
class ShortSpanReport:
    """A report in which each row holds one state and a bounded number of its ticks.

    Scan with this report and its `packed_columns`, then apply `unfold` to get `columns`. A
    stateful task buffers its output by row count, so rows must be small to limit memory use.
    """

    cover: Callable[[Trace], Coverage]
    columns: str

    def __call__(self, trace: Trace) -> dict[str, np.ndarray | list[list]]:
        tick_indices, span_starts = self.cover(trace)
        lengths = trace.ticks_held(span_starts, len(tick_indices))
        slice_counts = -(-lengths // _SHORT_SPAN_TICKS)
        rows = np.repeat(np.arange(len(slice_counts)), slice_counts)
        slice_idx = (
            np.arange(len(rows)) - (np.cumsum(slice_counts) - slice_counts)[rows]
        )
        starts = span_starts[rows] + slice_idx * _SHORT_SPAN_TICKS
        ends = np.minimum(starts + _SHORT_SPAN_TICKS, (span_starts + lengths)[rows])
        spans = list(map(slice, starts.tolist(), ends.tolist()))
        names = [column.split()[0] for column in self.columns.split(",")]
        ticks = {
            name: trace.ticks[name][tick_indices].tolist()
            for name in names
            if name in _TICK_COLUMNS
        }
        states = {name: trace.states[name][rows] for name in names if name not in ticks}
        return states | {
            name: [values[span] for span in spans] for name, values in ticks.items()
        }

    @property
    def packed_columns(self) -> str:
        """The DDL schema of a span row."""
        fields = to_task_schema(StructType.fromDDL(self.columns))
        dtypes = {field.name: field.dataType.simpleString() for field in fields}
        return ", ".join(
            f"{name} array<{dtype}>" if name in _TICK_COLUMNS else f"{name} {dtype}"
            for name, dtype in dtypes.items()
        )

    def unfold(self, spans_df: DataFrame) -> DataFrame:
        """Explode each span into one row per tick. A row without ticks is kept as a single row."""
        return _explode_spans(spans_df, self.columns)


def _explode_spans(spans_df: DataFrame, schema_ddl: str) -> DataFrame:
    tick_cols = [name for name in spans_df.columns if name in _TICK_COLUMNS]
    df = spans_df.select(
        *spans_df.drop(*tick_cols).columns, inline_outer(arrays_zip(*tick_cols))
    )
    return micros_to_timestamps(
        df.select(*spans_df.columns), StructType.fromDDL(schema_ddl)
    )
