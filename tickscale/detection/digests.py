"""Downsample ticks to digests: the ticks that could change a series, given any starting state.

A digest's size depends on the amount of price movement and very little on quote frequency.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tickscale.detection.detectors import safe_move_threshold
from tickscale.detection.tasks import (
    iter_deduplicated_chunks,
    coalesce_batches,
    build_keyed_schema,
    to_record_batch,
    iter_sorted_groups,
)
from tickscale.functions.planning import prevent_inlining
from tickscale.operators.timeline import Timeline
from tickscale.scratch import materialize

# Cap the ticks per row so Arrow batches stay small even when they are limited only by row count.
_PART_TICKS = 256


def mark_significant_ticks(
    prices: np.ndarray, scale: float, offset: float = 0.0
) -> np.ndarray:
    """Return a mask of the ticks that could change any detector's state at this scale or above.

    Prices are bucketed on a logarithmic grid finer than the scale; a run is a sequence of
    consecutive prices in one bucket. Once a series' extremum is in that bucket it cannot reverse
    there, so only the run's first state change can be a reversal, and that happens at a price not
    yet seen in the run. Between new prices a trend can only extend, and no price extends it twice.
    """
    bucket_width = math.log1p(safe_move_threshold(scale))
    if bucket_width <= 0:
        return np.ones(len(prices), bool)
    index = np.arange(len(prices))
    bucket = np.floor(np.log(prices) / bucket_width + offset)
    run_start = np.maximum.accumulate(index * (bucket != np.roll(bucket, 1)))

    price_order = np.argsort(prices, kind="stable")
    is_duplicate = prices[price_order[1:]] == prices[price_order[:-1]]
    last_seen = np.full(len(prices), -1)
    last_seen[price_order[1:][is_duplicate]] = price_order[:-1][is_duplicate]

    last_new_price_index = np.maximum.accumulate(index * (last_seen < run_start))
    return last_seen <= last_new_price_index


def turning_prices(ticks: Timeline, scale: float) -> Timeline:
    """Materialize and return the `seq` and `price` of each key's significant peaks and troughs.

    During a monotonic move, the classic detector reverses at most once and ends in the same state
    as if it had seen only the last price. At this scale and above, it therefore counts as many
    reversals in these ticks as in the full input, though it may confirm them later. The other
    detectors need every significant tick.
    """
    schema = build_keyed_schema(ticks, "seq bigint, price double")
    filter_fn = partial(
        _filter_turning_points, ticks.group, ticks.order, scale, to_arrow_schema(schema)
    )
    sorted_ticks = ticks.sorted_by_segment(ticks.select("price").rows)
    turning_points = sorted_ticks.mapInArrow(
        lambda batches: coalesce_batches(filter_fn(batches)), schema
    )
    return Timeline.cut(materialize(turning_points), ticks.keys, ticks.order)


def _filter_turning_points(
    group: tuple[str, ...],
    order: tuple[str, ...],
    scale: float,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for key, _, group_batches in iter_sorted_groups(batches, group):
        for ticks in iter_deduplicated_chunks(group_batches, order):
            indices = _find_turning_points(ticks["price"])
            indices = np.concatenate(
                [
                    indices[selected]
                    for _, selected, _ in _parts(ticks["price"][indices], [scale])
                ]
            )
            yield to_record_batch(
                schema, key, {name: values[indices] for name, values in ticks.items()}
            )


def _find_turning_points(prices: np.ndarray) -> np.ndarray:
    """Return the indices of the first price and the end of each monotonic move."""
    change_indices = np.flatnonzero(np.diff(prices)) + 1
    is_rising = prices[change_indices] > prices[change_indices - 1]
    is_move_end = np.ones(len(change_indices), bool)
    is_move_end[:-1] = is_rising[:-1] != is_rising[1:]
    return np.append(0, change_indices[is_move_end])


def build_digests(
    ticks: Timeline, band_min_scales: Sequence[float], columns: Sequence[str]
) -> DataFrame:
    """Return the significant ticks per scale `band` for every segment except each key's last.

    Each row is one part of a digest. It holds the ticks' `columns` as arrays, plus a `step` array
    with the number of input ticks that each retained tick represents.
    """
    dtypes = dict(ticks.rows.dtypes) | {"step": "int"}
    array_ddl = ", ".join(
        f"{name} array<{dtypes[name]}>" for name in (*columns, "step")
    )
    schema = build_keyed_schema(
        ticks, f"segment int, part_no int, band int, {array_ddl}"
    )
    group = (*ticks.keys, "segment")
    downsample_fn = partial(
        _downsample_partition,
        group,
        ticks.order,
        band_min_scales,
        to_arrow_schema(schema),
    )
    # Pushing a filter or column pruning below the shuffle would prevent the scan from reusing it.
    flagged_ticks = ticks.rows.withColumn(
        "is_last", prevent_inlining(col("segment") == 0)
    )
    non_final_segments = flagged_ticks.where("NOT is_last").drop("is_last")
    return ticks.sorted_by_segment(non_final_segments).mapInArrow(downsample_fn, schema)


def _downsample_partition(
    group: tuple[str, ...],
    order: tuple[str, ...],
    band_min_scales: Sequence[float],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for key, _, group_batches in iter_sorted_groups(batches, group):
        part_numbers = count()
        for ticks in iter_deduplicated_chunks(group_batches, order):
            bands, part_indices, steps = zip(*_parts(ticks["price"], band_min_scales))
            offsets = pa.array(np.cumsum([0, *map(len, part_indices)]), pa.int32())
            indices = np.concatenate(part_indices)
            flat_columns = {name: values[indices] for name, values in ticks.items()} | {
                "step": np.concatenate(steps)
            }
            list_columns = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in flat_columns.items()
            }
            id_columns = {
                "band": bands,
                "part_no": list(islice(part_numbers, len(bands))),
            }
            yield to_record_batch(schema, key, list_columns | id_columns)


def _parts(
    prices: np.ndarray, band_min_scales: Sequence[float]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (band, indices, steps) per digest part. Keep the last tick because states record it."""
    indices = np.arange(len(prices))
    for band, scale in enumerate(band_min_scales):
        # A second, offset grid filters out prices oscillating across a bucket boundary of the first.
        for offset in (0.0, 0.5) if band == 0 else (0.0,):
            keep_mask = mark_significant_ticks(prices[indices], scale, offset)
            keep_mask[-1] = True
            indices = indices[keep_mask]
        steps = np.diff(indices, prepend=-1).astype(np.int32)
        for start in range(0, len(indices), _PART_TICKS):
            yield band, indices[start : start + _PART_TICKS], steps[
                start : start + _PART_TICKS
            ]
