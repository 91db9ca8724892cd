"""Spark task helpers shared by the batch scan, the relay and the streaming scan."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, timestamp_micros, to_json, unix_micros
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tickscale.detection.detectors import NUMPY_TYPES, Detector
from tickscale.detection.panel import CompositeDetector
from tickscale.detection.trace import Arrays, Selection, Trace
from tickscale.operators.timeline import Timeline

Report = Callable[[Trace], Arrays | Selection]

# Entry states are unioned with the ticks as JSON in this column, which is empty for tick rows. A
# nested or mostly null column would slow down Spark's Arrow writer on every row.
ENTRY_STATE_COLUMN = "entry_state"

_OUTPUT_BATCH_BYTES = 2**20
_CHUNK_TICKS = 10_000


@dataclass(frozen=True)
class DetectorConfig:
    """A detector and the scales at which it runs.

    With `only_saved`, each key runs only the scales for which it has an entry state.
    """

    detector: Detector | CompositeDetector
    scales: tuple[float, ...]
    only_saved: bool = False

    def open(self, saved: Arrays | None) -> Arrays:
        """Build one key's entry state, restoring saved values and zero-initializing the rest."""
        scale_to_index = (
            {}
            if saved is None
            else {s: i for i, s in enumerate(saved["scale"].tolist())}
        )
        scales = [
            scale
            for scale in self.scales
            if scale in scale_to_index or not self.only_saved
        ]
        fields = self.detector.state_fields
        state = {
            name: np.zeros(len(scales), NUMPY_TYPES[dtype])
            for name, dtype in fields.items()
        }
        if scale_to_index:
            indices = np.array(
                [scale_to_index.get(scale, -1) for scale in scales], np.int64
            )
            for name in state.keys() & saved.keys():
                state[name][indices >= 0] = saved[name][indices[indices >= 0]]
        return state | {"scale": np.array(scales)}

    def follow(
        self, state: Arrays, chunks: Iterable[Arrays], to_the_end: bool
    ) -> Iterator[Trace]:
        """Run the detector over chunks of ticks in order, yielding one trace per chunk.

        `to_the_end` means that no ticks follow these chunks. If a chunk was downsampled, `step`
        holds the number of original ticks that each remaining tick represents.
        """
        if not len(state["scale"]):
            return
        for ticks, next_chunk in pairwise(chain(chunks, [None])):
            steps = (
                ticks["step"]
                if "step" in ticks
                else np.ones(len(ticks["price"]), np.int64)
            )
            numbered_ticks = ticks | {
                "tick_no": state["tick_no"].max() + np.cumsum(steps)
            }
            trace = self.detector.advance(
                numbered_ticks, state, to_the_end and next_chunk is None
            )
            yield trace
            state = trace.exit_state

    def state_struct(self, states_df: DataFrame, names: Iterable[str]) -> Column:
        """Build a struct of the named state fields, using 0 for any missing from `states_df`."""
        dtypes = self.detector.state_fields
        values = {name: name if name in states_df.columns else 0 for name in names}
        fields = (
            f"cast({value} AS {dtypes[name]}) AS {name}"
            for name, value in values.items()
        )
        return expr(f"struct({', '.join(fields)})")

    def entry_column(self, states_df: DataFrame) -> Column:
        """Serialize each row of `states_df` as a JSON entry state."""
        return to_json(self.state_struct(states_df, self.detector.state_fields)).alias(
            ENTRY_STATE_COLUMN
        )


def append_entry_state_rows(df: DataFrame, entry_dfs: Sequence[DataFrame]) -> DataFrame:
    """Append rows that have an `ENTRY_STATE_COLUMN`, filling their missing columns with null."""
    if not entry_dfs:
        return df
    df = df.withColumn(ENTRY_STATE_COLUMN, lit(""))
    return df.unionByName(
        reduce(DataFrame.unionByName, entry_dfs), allowMissingColumns=True
    )


def timestamps_to_micros(df: DataFrame) -> DataFrame:
    """Convert timestamps to epoch microseconds, so that tasks only handle numeric values."""
    return df.withColumns(
        {name: unix_micros(name) for name in _get_timestamp_columns(df.schema)}
    )


def micros_to_timestamps(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert epoch microseconds back to timestamps for the timestamp columns in `schema`."""
    return df.withColumns(
        {name: timestamp_micros(name) for name in _get_timestamp_columns(schema)}
    )


def build_keyed_schema(ticks: Timeline, schema_ddl: str) -> StructType:
    """Build a schema of the timeline's key columns followed by the columns in `schema_ddl`."""
    key_fields = (
        StructField(name, ticks.rows.schema[name].dataType) for name in ticks.keys
    )
    return StructType([*key_fields, *StructType.fromDDL(schema_ddl)])


def to_task_schema(schema: StructType) -> StructType:
    """Return the task-side schema, with timestamps as microseconds and every column nullable."""
    timestamp_cols = _get_timestamp_columns(schema)
    return StructType(
        [
            StructField(f.name, LongType() if f.name in timestamp_cols else f.dataType)
            for f in schema
        ]
    )


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, TimestampType)]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, Arrays | None, Iterator[pa.RecordBatch]]]:
    """Yield (key, entry states, batches) from a sorted partition without materializing a group."""
    for key, group in groupby(_split_batches_by_key(batches, keys), itemgetter(0)):
        yield key, *_take_entry_states(map(itemgetter(1), group))


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        is_group_start = np.arange(batch.num_rows) == 0
        for name in keys:
            key_changed = pc.not_equal(batch[name][1:], batch[name][:-1])
            is_group_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
        values = batch.drop_columns(list(keys))
        for start, end in pairwise(
            [*np.flatnonzero(is_group_start).tolist(), batch.num_rows]
        ):
            yield {name: batch[name][start].as_py() for name in keys}, values[start:end]


def _take_entry_states(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Arrays | None, Iterator[pa.RecordBatch]]:
    """Split off a group's entry states, which sort first because their sort columns are null."""
    states, first_ticks = [], []
    for batch in batches:
        count = (
            pc.not_equal(batch[ENTRY_STATE_COLUMN], "").true_count
            if ENTRY_STATE_COLUMN in batch.schema.names
            else 0
        )
        if count:
            states += map(json.loads, batch[ENTRY_STATE_COLUMN][:count].to_pylist())
        if count < batch.num_rows:
            first_ticks.append(batch[count:])
            break
    saved = (
        {name: np.array([s[name] for s in states]) for name in states[0]}
        if states
        else None
    )
    return saved, chain(first_ticks, batches)


def iter_deduplicated_chunks(
    batches: Iterable[pa.RecordBatch], sort_cols: tuple[str, ...]
) -> Iterator[Arrays]:
    """Yield one segment's sorted batches as NumPy arrays, deduplicated on `sort_cols`."""
    last_sort_key = None
    for batch in batches:
        ticks = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
            if name != ENTRY_STATE_COLUMN
        }
        is_new = np.zeros(batch.num_rows, bool)
        is_new[0] = [ticks[name][0] for name in sort_cols] != last_sort_key
        for name in sort_cols:
            is_new[1:] |= ticks[name][1:] != ticks[name][:-1]
        last_sort_key = [ticks[name][-1] for name in sort_cols]
        if is_new.any():
            yield {name: values[is_new] for name, values in ticks.items()}


def split_into_chunks(ticks: Arrays) -> Iterator[Arrays]:
    """Split ticks into consecutive chunks small enough for a detector to process at once."""
    for start in range(0, len(ticks["price"]), _CHUNK_TICKS):
        yield {
            name: values[start : start + _CHUNK_TICKS] for name, values in ticks.items()
        }


def to_record_batch(
    schema: pa.Schema, key: dict, columns: Arrays | Selection
) -> pa.RecordBatch:
    """Convert report columns to an Arrow record batch, repeating the group key on every row."""
    arrays = {
        f.name: pa.array(columns[f.name], f.type) for f in schema if f.name not in key
    }
    num_rows = len(next(iter(arrays.values())))
    for field in schema:
        if field.name in key:
            arrays[field.name] = pa.repeat(
                pa.scalar(key[field.name], field.type), num_rows
            )
    return pa.record_batch([arrays[name] for name in schema.names], schema=schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches before returning them to the JVM."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
