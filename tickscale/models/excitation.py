"""Model excitation between reversals as a multivariate Hawkes process over the scales.

The reversal intensity at a target scale is a baseline plus a mixture of exponential kernels for
every earlier reversal of the same instrument. The weights are fitted by least squares (Reynaud-
Bouret and Schbath, 2010). Unlike the likelihood, this objective needs only a few sums over the
events for each pair of scales that occur in the same instrument.

A *term* increases by 1 at each event of its scale and decays at a fixed rate. Terms are additive,
so each segment of a long history is aggregated from a zero initial state, and the carry-over from
earlier segments is computed from a few values per scale. The result is therefore independent of
the segment boundaries.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, get, struct, unix_micros

from tickscale.analytics.event_feed import kept_events
from tickscale.functions.clock import SECOND
from tickscale.operators.timeline import Timeline
from tickscale.scratch import materialize

DECAY_SECONDS = (60.0, 600.0, 3600.0)

# For each pair of scales, `met` sums the source's terms over the target's events, and `together`
# counts simultaneous events. Rows where source == target also hold the scale's `events` count, its
# terms' `exit_levels` at the segment end, and the `exposure` of its events to a unit initial level.
_SEGMENT_SUMS_SCHEMA = """
    instrument string, start bigint, end bigint, source double, target double,
    met array<double>, together double, events bigint, exit_levels array<double>,
    exposure array<double>
"""
_INSTRUMENT_SUMS_SCHEMA = (
    "source double, target double, events bigint, covariances array<double>"
)
_RESULT_SCHEMA = """
    source_scale double, target_scale double, source_events bigint,
    excitation double, duration_seconds double
"""


def fit_reversal_excitation(messages: DataFrame) -> DataFrame:
    """Run `fit_excitation` on the corrected event history from a directional-change log."""
    return fit_excitation(kept_events(messages))


def fit_excitation(
    events: DataFrame, decay_seconds: Sequence[float] = DECAY_SECONDS
) -> DataFrame:
    """Estimate the excitation for each pair of scales that occur in the same instrument.

    `excitation` is the expected number of target reversals directly triggered by a source reversal,
    and `duration_seconds` is their mean delay, or null if the excitation is zero. Weights are
    shared across instruments, and each instrument has its own baseline. Only the aggregates for
    each pair of scales are collected for the solver.
    """
    rates = 1 / np.array(decay_seconds)
    events_by_time = materialize(
        events.groupBy("instrument", unix_micros("log_time").alias("micros"), "scale")
        .count()
        .groupBy("instrument", "micros")
        .agg(collect_list(struct("scale", "count")).alias("events"))
    )
    timeline = Timeline.cut(events_by_time, ["instrument"], ["micros"])
    covariance_sums = [
        F.sum(get("covariances", n)) for n in range(len(rates) * (len(rates) + 1))
    ]
    pairs = (
        timeline.grouped_by_segment(timeline.rows)
        .applyInArrow(
            lambda segment: _compute_segment_sums(segment, rates), _SEGMENT_SUMS_SCHEMA
        )
        .groupBy("instrument")
        .applyInArrow(
            lambda segments: _compute_instrument_sums(segments, rates),
            _INSTRUMENT_SUMS_SCHEMA,
        )
        .groupBy("source", "target")
        .agg(
            F.sum("events").alias("events"),
            array(*covariance_sums).alias("covariances"),
        )
        .toArrow()
    )
    rows = _fit_scale_pairs(pairs, rates) if len(pairs) else []
    return events.sparkSession.createDataFrame(rows, _RESULT_SCHEMA)


def _compute_segment_sums(segment: pa.Table, rates: np.ndarray) -> pa.Table:
    segment = segment.sort_by("micros").combine_chunks()
    micros = segment["micros"].to_numpy()
    event_lists = segment["events"].chunk(0)
    times = (micros - micros[0]) / SECOND
    time_idx = event_lists.value_parent_indices().to_numpy()
    event_scales, counts = (
        field.to_numpy() for field in event_lists.flatten().flatten()
    )
    scales, scale_idx = np.unique(event_scales, return_inverse=True)
    size = len(scales)

    term_sums = np.zeros((size, size, len(rates)))
    cooccurrences = np.zeros((size, size))
    exit_levels, exposure = np.zeros((2, size, size, len(rates)))
    for source in range(size):
        is_source = scale_idx == source
        jumps = np.bincount(time_idx[is_source], counts[is_source], len(times))
        cooccurrences[source] = np.bincount(scale_idx, counts * jumps[time_idx])
        num_prior = np.searchsorted(time_idx[is_source], time_idx)
        source_times = times[time_idx[is_source]]
        for kernel, rate in enumerate(rates):
            log_jumps = np.append(
                -np.inf, np.log(counts[is_source]) + rate * source_times
            )
            level = np.exp(
                np.logaddexp.accumulate(log_jumps)[num_prior] - rate * times[time_idx]
            )
            term_sums[source, :, kernel] = np.bincount(scale_idx, counts * level)
        exit_levels[source, source] = counts[is_source] @ np.exp(
            np.outer(source_times - times[-1], rates)
        )
        exposure[source, source] = counts[is_source] @ np.exp(
            np.outer(-source_times, rates)
        )
    return _build_pair_table(
        scales,
        instrument=np.full((size, size), segment["instrument"][0].as_py(), object),
        start=np.full((size, size), micros[0]),
        end=np.full((size, size), micros[-1]),
        met=term_sums,
        together=cooccurrences,
        events=np.diag(np.bincount(scale_idx, counts)).astype(np.int64),
        exit_levels=exit_levels,
        exposure=exposure,
    )


def _compute_instrument_sums(segments: pa.Table, rates: np.ndarray) -> pa.Table:
    """Compute each source term's covariance with each target term and with the target's events.

    The integral of a term, or of a product of two terms, is derived from its jumps and final value.
    """
    scales, source, target = _index_scale_pairs(segments)
    size = len(scales)
    term_sums = np.zeros((size, size, len(rates)))
    cooccurrences = np.zeros((size, size))
    np.add.at(term_sums, (source, target), _lists_to_matrix(segments["met"]))
    np.add.at(cooccurrences, (source, target), segments["together"].to_numpy())
    event_counts = np.bincount(source, segments["events"].to_numpy())

    starts = segments["start"].to_numpy()
    ends = segments["end"].to_numpy()
    exit_levels = _lists_to_matrix(segments["exit_levels"])
    exposure = _lists_to_matrix(segments["exposure"])
    diagonal_rows = np.flatnonzero(source == target)
    diagonal_rows = diagonal_rows[np.argsort(starts[diagonal_rows])]
    levels = np.zeros((size, len(rates)))
    last_end = starts.min()
    for rows in np.split(
        diagonal_rows, np.flatnonzero(np.diff(starts[diagonal_rows])) + 1
    ):
        start, end = starts[rows[0]], ends[rows[0]]
        levels *= np.exp((last_end - start) / SECOND * rates)
        term_sums[:, target[rows]] += levels[:, None] * exposure[rows]
        levels = levels * np.exp((start - end) / SECOND * rates)
        last_end = end
        levels[source[rows]] += exit_levels[rows]

    # Extend the observation window past the last event by the longest decay time.
    duration = (last_end - starts.min()) / SECOND + 1 / rates.min()
    levels *= np.exp(-rates / rates.min())
    means = (event_counts[:, None] - levels) / rates / duration
    joint_jumps = (
        term_sums[..., None]
        + term_sums.transpose(1, 0, 2)[:, :, None]
        + cooccurrences[..., None, None]
    )
    product_integrals = (
        joint_jumps - _pairwise_outer_product(levels, levels)
    ) / np.add.outer(rates, rates)
    term_cov = product_integrals - duration * _pairwise_outer_product(means, means)
    event_cov = term_sums[..., None] - _pairwise_outer_product(
        means, event_counts[:, None]
    )
    covariances = np.concatenate((term_cov, event_cov), axis=3).reshape(size, size, -1)
    return _build_pair_table(
        scales, events=np.diag(event_counts).astype(np.int64), covariances=covariances
    )


def _fit_scale_pairs(pairs: pa.Table, rates: np.ndarray) -> list[tuple]:
    pairs = pairs.sort_by([("source", "ascending"), ("target", "ascending")])
    scales, source, target = _index_scale_pairs(pairs)
    covariances = _lists_to_matrix(pairs["covariances"]).reshape(
        len(pairs), len(rates), -1
    )
    branching_ratios = _solve_nonnegative_weights(source, target, covariances) / rates
    event_counts = np.bincount(source, pairs["events"].to_numpy()).astype(np.int64)
    columns = (
        scales[source],
        scales[target],
        event_counts[source],
        branching_ratios.sum(1),
        branching_ratios @ (1 / rates),
    )
    return [
        (*pair, excitation, weighted_delay / excitation if excitation else None)
        for *pair, excitation, weighted_delay in zip(
            *(column.tolist() for column in columns)
        )
    ]


def _solve_nonnegative_weights(
    source: np.ndarray, target: np.ndarray, covariances: np.ndarray, max_iter: int = 300
) -> np.ndarray:
    """Solve for each pair's non-negative weights by coordinate descent on the normal equations."""
    rows_by_source = np.split(
        np.arange(len(source)), np.flatnonzero(np.diff(source)) + 1
    )
    weights = np.zeros((len(rows_by_source), len(rows_by_source), covariances.shape[1]))
    for _ in range(max_iter):
        prev_weights = weights[target, source]
        for scale_idx, rows in enumerate(rows_by_source):
            neighbors = target[rows]
            self_idx = np.searchsorted(target[rows], scale_idx)
            block = weights[np.ix_(neighbors, neighbors)]
            for kernel, kernel_cov in enumerate(covariances[rows].transpose(1, 0, 2)):
                explained = (
                    block.reshape(len(neighbors), -1) @ kernel_cov[:, :-1].ravel()
                )
                step = (kernel_cov[:, -1] - explained) / kernel_cov[self_idx, kernel]
                block[:, self_idx, kernel] = np.maximum(
                    block[:, self_idx, kernel] + step, 0
                )
            weights[neighbors, scale_idx] = block[:, self_idx]
        if (
            np.abs(weights[target, source] - prev_weights).max()
            <= 1e-6 * prev_weights.max()
        ):
            break
    return weights[target, source]


def _pairwise_outer_product(by_source: np.ndarray, by_target: np.ndarray) -> np.ndarray:
    return np.einsum("ak,bl->abkl", by_source, by_target)


def _index_scale_pairs(pairs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scales, source = np.unique(pairs["source"].to_numpy(), return_inverse=True)
    return scales, source, np.searchsorted(scales, pairs["target"].to_numpy())


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _build_pair_table(scales: np.ndarray, **pair_arrays: np.ndarray) -> pa.Table:
    """Flatten arrays indexed by (source, target) to one row per pair; a third axis becomes a list."""
    columns = {
        "source": scales.repeat(len(scales)),
        "target": np.tile(scales, len(scales)),
    }
    for name, values in pair_arrays.items():
        columns[name] = flat = pa.array(values.ravel())
        if values.ndim == 3:
            offsets = np.arange(0, values.size + 1, values.shape[2], dtype=np.int32)
            columns[name] = pa.ListArray.from_arrays(offsets, flat)
    return pa.table(columns)
