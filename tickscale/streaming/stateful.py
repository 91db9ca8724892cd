"""Stateful operators that process each key's messages exactly once, in `seq` order.

Rows are sorted within each micro-batch. Across batches, `arrivals` drops duplicates and detects
rows that arrive too late to be applied. There is no event-time watermark, and state never expires.

Each group adds milliseconds of overhead per micro-batch regardless of size, so keys are hashed into
buckets. A bucket is a single group whose state has one entry per key. A task holds only one group's
rows from one micro-batch, whose size the sources limit, and never a key's full history.

The `reason` column is null for valid rows. Invalid rows pass through unchanged, so a single query
can read and parse a message once and still quarantine it. Out-of-order rows are emitted alongside
them with the reason `OUT_OF_ORDER`.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tickscale.detection.detectors import Detector
from tickscale.detection.tasks import (
    DetectorConfig,
    Report,
    split_into_chunks,
    micros_to_timestamps,
    to_task_schema,
    timestamps_to_micros,
)
from tickscale.detection.trace import Arrays
from tickscale.scales import validate_scales
from tickscale.sources.screening import filter_valid
from tickscale.streaming.arrivals import classify_arrivals
from tickscale.streaming.settings import StreamSettings

OUT_OF_ORDER = "overtaken"

# Output columns for rows rejected by a scan, mapped to their source columns.
QUARANTINE_COLUMNS = {
    "bad_seq": "seq",
    "bad_key": "msg_key",
    "bad_value": "msg_value",
    "bad_time": "log_time",
}

# Nulls could make pandas coerce a 64-bit integer column to float.
_NULL_FILL_VALUES = {"long": 0, "integer": 0, "double": 0.0, "boolean": False}

# Checkpointed state is keyed by bucket, so this value must not change across restarts.
_BUCKETS_PER_SPLIT = 128

_ROWS_PER_FRAME = 5_000

Frames = Iterable[pd.DataFrame]


def get_scale_band(scale: float, num_bands: int) -> int:
    """Return the band (a partition of an instrument's scales) that a scale belongs to.

    The band does not depend on the other scales, so state survives changes to the scale list.
    Scales spaced ten per decade, like the defaults, are assigned to bands round-robin.
    """
    return round(10 * math.log10(scale)) % num_bands


def enforce_out_of_order_policy(df: DataFrame, settings: StreamSettings) -> DataFrame:
    """Fail on or skip out-of-order rows, as configured, for jobs with no quarantine sink."""
    if "bad_seq" in df.columns:
        df = df.withColumn("seq", expr("if(reason IS NULL, seq, bad_seq)"))
    return filter_valid(df, strict=not settings.skip_overtaken).drop(
        "reason", *QUARANTINE_COLUMNS
    )


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], num_splits: int
) -> DataFrame:
    """Deduplicate both valid and invalid rows. Duplicates share a `seq`, so they get the same salt."""
    columns = df.columns

    def deduplicate_group(
        _, frames: Frames, state: GroupState
    ) -> Iterator[pd.DataFrame]:
        arrays = _frames_to_arrays(frames, columns)
        new_indices, late_indices, dedup_state = classify_arrivals(
            arrays["seq"], state.get[0] if state.exists else None
        )
        state.update((dedup_state,))
        yield from _select_rows_as_frame(arrays, new_indices)
        yield from _select_rows_as_frame(arrays, late_indices, reason=OUT_OF_ORDER)

    salted_df = df.withColumn("salt", _salt(num_splits))
    return _apply_with_state(
        salted_df, [*keys, "salt"], deduplicate_group, df.schema, "memory binary"
    )


def detect_direction_changes(states_df: DataFrame, num_splits: int) -> DataFrame:
    """Return the first row per `msg_key` and each row whose `direction` differs from the previous.

    Each series is hashed to a bucket. Invalid rows are salted across `num_splits` extra groups.
    """
    columns = states_df.columns

    def detect_group_changes(
        key, frames: Frames, state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if key[1] < 0:
            yield from (frame[columns] for frame in frames)
            return
        arrays = _frames_to_arrays(frames, columns)
        state_by_key = _load_bucket_state(state)
        change_indices = []
        rejected_indices = []
        for msg_key, indices in _group_indices_by_value(arrays["msg_key"]):
            dedup_state, last_direction = state_by_key.get(msg_key, (None, 0))
            new_indices, late_indices, dedup_state = classify_arrivals(
                arrays["seq"][indices], dedup_state
            )
            new_indices = indices[new_indices]
            directions = np.append(last_direction, arrays["direction"][new_indices])
            state_by_key[msg_key] = dedup_state, int(directions[-1])
            change_indices.append(new_indices[directions[1:] != directions[:-1]])
            rejected_indices.append(indices[late_indices])
        _save_bucket_state(state, state_by_key)
        yield from _select_rows_as_frame(arrays, np.concatenate(change_indices))
        yield from _select_rows_as_frame(
            arrays, np.concatenate(rejected_indices), reason=OUT_OF_ORDER
        )

    is_valid = col("reason").isNull()
    group_keys = {
        "series": when(
            is_valid, _hash_bucket("msg_key", _BUCKETS_PER_SPLIT * num_splits)
        ).otherwise(-1),
        "lane": when(is_valid, 0).otherwise(-1 - _salt(num_splits)),
    }
    state_schema = "msg_key array<string>, memory array<binary>, direction array<int>"
    return _apply_with_state(
        states_df.withColumns(group_keys),
        list(group_keys),
        detect_group_changes,
        states_df.schema,
        state_schema,
    )


def scan_stream(
    ticks: DataFrame,
    detector: Detector,
    settings: StreamSettings,
    report: Report,
    columns: str,
    *,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Run a streaming `scan` per instrument and scale band, independent of batch boundaries.

    Each scale is stored with its state. After a restart with different scales, retained scales
    resume, new ones start at the next tick, and removed ones are discarded. `saved` is a stream of
    initial series states, which must arrive no later than the first ticks. A rejected row is emitted
    once, with placeholders in `columns`, its `reason`, and quarantine columns such as `bad_seq`.
    """
    scales = validate_scales(settings.scales)
    num_splits = settings.key_splits
    band_configs = [
        DetectorConfig(
            detector,
            tuple(
                scale for scale in scales if get_scale_band(scale, num_splits) == band
            ),
        )
        for band in range(num_splits)
    ]
    quarantine_columns = {
        name: source
        for name, source in QUARANTINE_COLUMNS.items()
        if source in ticks.columns
    }
    output_schema = StructType.fromDDL(f"instrument string, {columns}")
    report_columns = output_schema.names[1:]
    for name, source in (quarantine_columns | {"reason": "reason"}).items():
        output_schema.add(name, ticks.schema[source].dataType)
    defaults = {
        field.name: _NULL_FILL_VALUES.get(field.dataType.typeName())
        for field in to_task_schema(output_schema)
    }
    tick_columns = ticks.drop("instrument", "msg_key", "msg_value", "reason").columns
    saved_columns = [] if saved is None else saved.drop("instrument").columns
    state_fields = detector.state_fields

    def to_quarantine_frame(
        frame: pd.DataFrame, reason: pd.Series | str
    ) -> pd.DataFrame:
        original_values = {
            name: frame[source] for name, source in quarantine_columns.items()
        }
        return pd.DataFrame(defaults | original_values | {"reason": reason})

    def scan_band(
        band: int,
        arrays: Arrays,
        state_by_key: dict,
        rejected_indices: list[np.ndarray],
    ) -> Iterator[dict]:
        for instrument, indices in _group_indices_by_value(arrays["instrument"]):
            dedup_state = series_state = None
            if saved_columns:
                is_saved = arrays["is_saved"][indices]
                series_state = {
                    name: arrays[name][indices[is_saved]] for name in saved_columns
                }
                indices = indices[~is_saved]
            if instrument in state_by_key:
                dedup_state, *values = state_by_key[instrument]
                series_state = dict(zip(state_fields, map(np.array, values)))
            series_state = band_configs[band].open(series_state)
            new_indices, late_indices, dedup_state = classify_arrivals(
                arrays["seq"][indices], dedup_state
            )
            rejected_indices.append(indices[late_indices])
            chunks = split_into_chunks(
                {name: arrays[name][indices[new_indices]] for name in tick_columns}
            )
            for trace in band_configs[band].follow(
                series_state, chunks, to_the_end=True
            ):
                selection, series_state = report(trace), trace.exit_state
                output = {name: selection[name] for name in report_columns}
                yield output | {
                    "instrument": [instrument] * len(output[report_columns[0]])
                }
            state_by_key[instrument] = dedup_state, *(
                series_state[name].tolist() for name in state_fields
            )

    def process_group(key, frames: Frames, state: GroupState) -> Iterator[pd.DataFrame]:
        if (band := key[1]) < 0:
            yield from (to_quarantine_frame(frame, frame["reason"]) for frame in frames)
            return
        arrays = _frames_to_arrays(frames, input_columns)
        state_by_key = _load_bucket_state(state)
        rejected_indices = []
        for output in _coalesce_batches(
            scan_band(band, arrays, state_by_key, rejected_indices)
        ):
            yield pd.DataFrame(defaults | output)
        if band == 0:
            for frame in _select_rows_as_frame(
                arrays, np.concatenate(rejected_indices)
            ):
                keyed_frame = frame.assign(msg_key=frame["instrument"], msg_value=None)
                yield to_quarantine_frame(keyed_frame, OUT_OF_ORDER)
        _save_bucket_state(state, state_by_key)

    if saved is not None:
        tagged_dfs = (
            df.withColumn("is_saved", lit(df is saved)) for df in (ticks, saved)
        )
        ticks = DataFrame.unionByName(*tagged_dfs, allowMissingColumns=True)
    input_columns = ticks.drop("msg_key", "msg_value", "reason").columns
    is_valid = col("reason").isNull()
    all_bands = lit(list(range(num_splits)))
    quarantine_band = array(-1 - _salt(num_splits))
    group_keys = {
        "lot_of_instrument": when(
            is_valid, _hash_bucket("instrument", _BUCKETS_PER_SPLIT)
        ).otherwise(-1),
        "band": explode_outer(when(is_valid, all_bands).otherwise(quarantine_band)),
    }
    state_fields_ddl = ", ".join(
        f"{name} array<array<{dtype}>>" for name, dtype in state_fields.items()
    )
    state_schema = f"instrument array<string>, memory array<binary>, {state_fields_ddl}"
    return _apply_with_state(
        ticks.withColumns(group_keys),
        list(group_keys),
        process_group,
        output_schema,
        state_schema,
    )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _load_bucket_state(state: GroupState) -> dict[str, Sequence]:
    """Load a bucket's state by key. It is stored as parallel arrays, with the keys in the first."""
    return {key: values for key, *values in zip(*state.get)} if state.exists else {}


def _save_bucket_state(state: GroupState, state_by_key: dict[str, Sequence]) -> None:
    state.update((list(state_by_key), *map(list, zip(*state_by_key.values()))))


def _salt(num_splits: int) -> Column:
    return pmod(F.hash("seq"), lit(num_splits))


def _apply_with_state(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable,
    output_schema: StructType,
    state_schema: str,
) -> DataFrame:
    # Fill nulls so 64-bit integer columns are not coerced to float on conversion to pandas.
    micros_df = timestamps_to_micros(df)
    integer_columns = [
        name for name, dtype in micros_df.dtypes if dtype in ("int", "bigint")
    ]
    output_df = (
        micros_df.fillna(0, integer_columns)
        .groupBy(*keys)
        .applyInPandasWithState(
            func,
            to_task_schema(output_schema),
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return micros_to_timestamps(output_df, output_schema)


def _frames_to_arrays(frames: Frames, columns: Sequence[str]) -> Arrays:
    frame_arrays = [[frame[name].to_numpy() for name in columns] for frame in frames]
    return dict(zip(columns, map(np.concatenate, zip(*frame_arrays))))


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """Return each distinct string paired with the indices where it occurs."""
    encoded = pa.array(values, pa.large_string()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    grouped_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), grouped_indices)


def _coalesce_batches(batches: Iterable[dict]) -> Iterator[dict]:
    """Concatenate batches with the same columns, flushing at `_ROWS_PER_FRAME` rows and at the end."""
    buffer, buffered_rows = [], 0
    for batch in chain(batches, [None]):
        if batch is not None and (row_count := len(batch["instrument"])):
            buffer.append(batch.values())
            columns, buffered_rows = list(batch), buffered_rows + row_count
        if buffer and (batch is None or buffered_rows >= _ROWS_PER_FRAME):
            yield {
                name: (
                    list(chain(*chunks))
                    if type(chunks[0]) is list
                    else np.concatenate(chunks)
                )
                for name, chunks in zip(columns, zip(*buffer))
            }
            buffer, buffered_rows = [], 0


def _select_rows_as_frame(
    arrays: Arrays, indices: np.ndarray, **overrides: str
) -> Iterator[pd.DataFrame]:
    """Yield the rows at `indices`, if any, as one pandas DataFrame with `overrides` applied."""
    if len(indices):
        yield pd.DataFrame(
            {name: values[indices] for name, values in arrays.items()} | overrides
        )
