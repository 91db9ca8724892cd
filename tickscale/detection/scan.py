"""Ordered scan over stored ticks, the core operator of all batch trend detection jobs."""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tickscale.detection.detectors import Detector
from tickscale.detection.panel import CompositeDetector
from tickscale.detection.relay import StatePropagator
from tickscale.detection.tasks import (
    DetectorConfig,
    Report,
    iter_deduplicated_chunks,
    coalesce_batches,
    build_keyed_schema,
    micros_to_timestamps,
    to_record_batch,
    iter_sorted_groups,
    to_task_schema,
    timestamps_to_micros,
    append_entry_state_rows,
)
from tickscale.operators.timeline import Timeline
from tickscale.scales import validate_scales

PERSISTED_STATE_FIELDS = ("scale", "direction", "prev_ext", "ext", "max_os")


def scan(
    ticks: Timeline,
    detector: Detector | CompositeDetector,
    scales: Iterable[float],
    report_fn: Report,
    columns: str,
    *,
    saved: DataFrame | None = None,
    only_saved: bool = False,
) -> DataFrame:
    """Run a detector over each key's ticks at every scale and return the rows `report_fn` selects.

    `ticks` must have `seq` and `price`; its other columns must be numeric or timestamps and are
    passed through to `report_fn`. Ticks are deduplicated. The result has the key columns plus those
    in the DDL string `columns`, which may include `segment`. A series with a row in `saved` resumes
    from that row's `PERSISTED_STATE_FIELDS`; a row with only a scale starts uninitialized. If
    `only_saved` is set, only the series in `saved` are processed.

    Each tick is shuffled once rather than once per scale, and only selected rows return to the JVM.
    The segments of a long history run in parallel, using entry states from `StatePropagator`.
    """
    config = DetectorConfig(detector, validate_scales(scales), only_saved)
    rows = timestamps_to_micros(
        ticks.rows if ticks.cuts else ticks.rows.drop("segment")
    )
    rows = ticks.placed_by_segment(rows)
    entry_dfs = []
    if saved is not None:
        saved = saved.select(
            *ticks.keys,
            *(name for name in PERSISTED_STATE_FIELDS if name in saved.columns),
        )
        entry_dfs.append(ticks.at_start(saved))
    if ticks.is_split and config.scales:
        entry_dfs.append(
            StatePropagator(replace(ticks, rows=rows), config).entry_states(saved)
        )
    # Co-partition entry states with the ticks before the union, so propagation and scan share a shuffle.
    entry_rows = (
        states.select(*ticks.group, config.entry_column(states)) for states in entry_dfs
    )
    rows = append_entry_state_rows(rows, list(map(ticks.placed_by_segment, entry_rows)))

    schema = build_keyed_schema(ticks, columns)
    task_schema = to_task_schema(schema)
    scan_fn = partial(
        _scan_partition,
        ticks.group,
        ticks.order,
        config,
        report_fn,
        to_arrow_schema(task_schema),
    )
    return micros_to_timestamps(
        ticks.sorted_by_segment(rows).mapInArrow(scan_fn, task_schema), schema
    )


def _scan_partition(
    group: tuple[str, ...],
    order: tuple[str, ...],
    config: DetectorConfig,
    report_fn: Report,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_output_batches() -> Iterator[pa.RecordBatch]:
        for key, saved, group_batches in iter_sorted_groups(batches, group):
            segment_key = {"segment": 0} | key
            chunks = iter_deduplicated_chunks(group_batches, order)
            for trace in config.follow(
                config.open(saved), chunks, to_the_end=segment_key["segment"] == 0
            ):
                yield to_record_batch(schema, segment_key, report_fn(trace))

    return coalesce_batches(iter_output_batches())
