"""Market regime detection on sequences of trend legs, using a Gaussian hidden Markov model (HMM).

Each leg has two features, duration and overshoot, standardized per series so that one model covers
all instruments and scales. Series are split into blocks that are processed in parallel regardless
of series length. Each block is reduced to a 3 x 3 transfer matrix. Chaining the matrices gives
exact state probabilities at every block boundary, so the result matches smoothing each series whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64

from tickscale.analytics.classic import classic_trends
from tickscale.functions.aggregates import sql_columns
from tickscale.operators.sums import SUMS_SCHEMA, sum_elementwise, build_sums_row
from tickscale.scratch import materialize
from tickscale.session import SHUFFLE_PARTITIONS_SETTING, get_task_slots
from tickscale.sources.feeds import SERIES_KEY_COLUMNS

REGIMES = ("calm", "trending", "turbulent")

BLOCK_LEGS = 256

# Smoothing needs a few hundred bytes per leg, but Spark limits batches only by block count.
_MAX_BATCH_LEGS = 2**16
_BLOCKS_PER_TASK = 8_000


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters per regime: prior, transition probabilities, feature means and variances."""

    shares: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def first_guess(cls) -> RegimeModel:
        """Initialize slow, high-overshoot and fast states, each favouring self-transitions."""
        means = np.array([[0.5, -0.5], [0.5, 1.0], [-1.0, 0.0]])
        return cls(np.full(3, 1 / 3), 0.1 + 0.7 * np.eye(3), means, np.ones((3, 2)))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> RegimeModel:
        """Run the M-step on `_compute_expected_counts` totals; pseudocounts avoid empty regimes."""
        transition_counts, leg_counts, sums, sum_squares = np.split(
            counts.reshape(3, -1), [3, 4, 6], axis=1
        )
        transition_counts = transition_counts + 1
        leg_counts = leg_counts + 1
        means = sums / leg_counts
        variances = np.maximum((sum_squares + 1) / leg_counts - means**2, 0.25)
        return cls(
            leg_counts.ravel() / leg_counts.sum(),
            transition_counts / transition_counts.sum(1, keepdims=True),
            means,
            variances,
        )

    def names(self) -> np.ndarray:
        """Return the regime name of each state.

        The state with the shortest mean duration is turbulent. Of the other two, the one with the
        larger mean overshoot is trending and the other is calm.
        """
        turbulent = int(np.argmin(self.means[:, 0]))
        calm, trending = sorted(
            {0, 1, 2} - {turbulent}, key=lambda state: self.means[state, 1]
        )
        return np.array(REGIMES)[np.argsort([calm, trending, turbulent])]

    def smooth(
        self,
        features: np.ndarray,
        block_sizes: np.ndarray,
        entry_probs: np.ndarray | None = None,
        exit_weights: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Run the forward-backward algorithm, vectorized across consecutive blocks.

        `entry_probs` holds the state probabilities at the leg before each block, or zeros at the
        start of a series. `exit_weights` holds the relative likelihood of all later legs for each
        state at the block's last leg. Returns each leg's state posteriors, incoming transition
        posteriors and log-likelihood.
        """
        entry_probs = (
            np.zeros((len(block_sizes), 3)) if entry_probs is None else entry_probs
        )
        density = self._density(features)
        indices_by_step = _get_indices_by_step(block_sizes)
        prev_forward, forward, backward = np.empty((3, len(features), 3))
        evidence = np.empty(len(features))
        for step, indices in enumerate(indices_by_step):
            prev_forward[indices] = prev_probs = (
                forward[indices - 1] if step else entry_probs
            )
            prior = np.where(
                prev_probs.any(1, keepdims=True),
                prev_probs @ self.transitions,
                self.shares,
            )
            joint = density[indices] * prior
            evidence[indices] = joint.sum(1)
            forward[indices] = joint / evidence[indices, None]

        last_indices = np.cumsum(block_sizes) - 1
        exit_weights = 1 if exit_weights is None else exit_weights
        backward[last_indices] = exit_weights / (
            forward[last_indices] * exit_weights
        ).sum(1, keepdims=True)
        density /= evidence[:, None]
        for indices in reversed(indices_by_step[1:]):
            backward[indices - 1] = (
                density[indices] * backward[indices] @ self.transitions.T
            )
        transition_posteriors = (
            prev_forward[:, :, None] * self.transitions * (density * backward)[:, None]
        )
        return forward * backward, transition_posteriors, np.log(evidence)

    def transfers(
        self, features: np.ndarray, block_sizes: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        """Compute each block's likelihood by preceding and final state, up to a constant factor."""
        density = self._density(features)
        matrices = np.where(is_first[:, None, None], self.shares, self.transitions)
        for step, indices in enumerate(_get_indices_by_step(block_sizes)):
            is_active = block_sizes > step
            propagated = matrices[is_active] @ self.transitions if step else matrices
            matrices[is_active] = _normalize_matrices(
                propagated * density[indices, None]
            )
        return matrices

    def _density(self, features: np.ndarray) -> np.ndarray:
        squared_z_scores = (features[:, None] - self.means) ** 2 / self.variances
        return (
            np.exp(
                -0.5 * (squared_z_scores + np.log(2 * np.pi * self.variances)).sum(2)
            )
            + 1e-100
        )


def _get_indices_by_step(block_sizes: np.ndarray) -> list[np.ndarray]:
    """Return the indices of every block's first leg, then of every second leg, and so on."""
    starts = np.cumsum(block_sizes) - block_sizes
    return [starts[block_sizes > step] + step for step in range(block_sizes.max())]


def _normalize_matrices(matrices: np.ndarray) -> np.ndarray:
    return matrices / matrices.sum((1, 2), keepdims=True)


def build_leg_blocks(legs: DataFrame, block_size: int = BLOCK_LEGS) -> DataFrame:
    """Standardize leg features per series and pack the legs into blocks.

    The input must have a 1-based `leg_no` and a `confirm_seq`.
    """
    legs = materialize(
        legs.select(
            *SERIES_KEY_COLUMNS, "leg_no", "confirm_seq", "duration", "overshoot"
        )
    )
    series_stats = sql_columns(
        mean_duration="avg(duration)",
        mean_overshoot="avg(overshoot)",
        duration_spread="greatest(stddev_pop(duration), 0.1)",
        overshoot_spread="greatest(stddev_pop(overshoot), 0.1)",
    )
    leg_struct = """struct(
        confirm_seq,
        (duration - mean_duration) / duration_spread AS duration,
        (overshoot - mean_overshoot) / overshoot_spread AS overshoot)"""
    num_partitions = max(get_task_slots(legs.sparkSession), legs.rdd.getNumPartitions())
    return materialize(
        legs.join(
            legs.groupBy(*SERIES_KEY_COLUMNS).agg(*series_stats),
            list(SERIES_KEY_COLUMNS),
        )
        .selectExpr("*", f"(leg_no - 1) div {block_size} AS block")
        .repartition(num_partitions, *SERIES_KEY_COLUMNS, "block")
        .groupBy(*SERIES_KEY_COLUMNS, "block")
        .agg(expr(f"sort_array(collect_list({leg_struct})) AS legs"))
        .withColumn("block_id", monotonically_increasing_id())
    )


def fit_regimes(
    blocks: DataFrame, max_iterations: int = 15, tolerance: float = 2e-3
) -> RegimeModel:
    """Fit the HMM with Baum-Welch until log-likelihood per leg improves by under `tolerance`."""
    model = RegimeModel.first_guess()
    log_likelihood = -np.inf
    # Partition and sort by the join key once, so the boundary join never reshuffles the legs.
    num_partitions = _get_partition_count(blocks)
    blocks = (
        blocks.repartition(num_partitions, "block_id")
        .sortWithinPartitions("block_id")
        .persist()
    )
    try:
        for _ in range(max_iterations):
            e_step = partial(_compute_expected_counts, model)
            totals = sum_elementwise(
                _with_boundary_probabilities(blocks, model, num_partitions).mapInArrow(
                    e_step, SUMS_SCHEMA
                )
            )
            if totals is None:
                break
            prev_log_likelihood, log_likelihood = log_likelihood, totals[0] / totals[1]
            model = RegimeModel.from_counts(totals[2:])
            if log_likelihood - prev_log_likelihood < tolerance:
                break
    finally:
        blocks.unpersist()
    return model


def label_blocks(blocks: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each leg's most likely `regime` and its `probability`, given the whole series."""
    schema = """
        instrument string, scale double, confirm_seq bigint, regime string, probability double
    """
    num_partitions = _get_partition_count(blocks)
    with_boundaries = _with_boundary_probabilities(
        blocks.repartition(num_partitions, "block_id"), model, num_partitions
    )
    return with_boundaries.mapInArrow(partial(_predict_labels, model), schema)


def detect_hidden_regimes(ticks: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Learn calm, trending and turbulent regimes from all trend legs, and label every leg."""
    feature_columns = sql_columns(
        duration="log1p(greatest(dc_micros + overshoot_micros, 0) / 1e6)",
        overshoot="log1p(least(overshoot_pct / scale, 1e6))",
    )
    blocks = build_leg_blocks(
        classic_trends(ticks, scales).where("is_leg").select("*", *feature_columns)
    )
    return label_blocks(blocks, fit_regimes(blocks))


def _get_partition_count(blocks: DataFrame) -> int:
    """Return a partition count that keeps the blocks per task bounded as the data grows."""
    shuffle_partitions = int(blocks.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return max(shuffle_partitions, blocks.count() // _BLOCKS_PER_TASK + 1)


def _with_boundary_probabilities(
    blocks: DataFrame, model: RegimeModel, num_buckets: int
) -> DataFrame:
    """Add the `entry` and `exit` boundary vectors to each block.

    Only the transfer matrices of a series are collected in a single task, not its legs.
    """
    key_schema = (
        "lot bigint, instrument string, scale double, block bigint, block_id bigint"
    )
    boundaries = (
        blocks.withColumn("lot", pmod(xxhash64(*SERIES_KEY_COLUMNS), lit(num_buckets)))
        .mapInArrow(
            partial(_compute_transfer_matrices, model),
            f"{key_schema}, transfer array<double>",
        )
        .groupBy("lot")
        .applyInArrow(
            _chain_transfer_matrices,
            "block_id bigint, entry array<double>, exit array<double>",
        )
    )
    return blocks.join(boundaries, "block_id")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at block boundaries to bound the number of legs per batch."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(np.asarray(batch["legs"].value_lengths())) // _MAX_BATCH_LEGS
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _compute_transfer_matrices(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        matrices = model.transfers(
            *_unpack_blocks(batch), np.asarray(batch["block"]) == 0
        )
        keys = batch.select(["lot", *SERIES_KEY_COLUMNS, "block", "block_id"])
        yield keys.append_column("transfer", pa.array(list(matrices.reshape(-1, 9))))


def _chain_transfer_matrices(blocks: pa.Table) -> pa.Table:
    """Compute boundary vectors from prefix and suffix matrix products, by recursive doubling.

    The first matrix of a series ignores the preceding state, so all series can share one scan.
    """
    blocks = blocks.sort_by(
        [(name, "ascending") for name in (*SERIES_KEY_COLUMNS, "block")]
    )
    prefix = pc.list_flatten(blocks["transfer"]).to_numpy().reshape(-1, 3, 3).copy()
    suffix = prefix.copy()
    for stride in (2**power for power in range((len(blocks) - 1).bit_length())):
        prefix[stride:] = _normalize_matrices(prefix[:-stride] @ prefix[stride:])
        suffix[:-stride] = _normalize_matrices(suffix[:-stride] @ suffix[stride:])
    entry_probs = (
        np.roll(prefix.sum(1), 1, axis=0) * (blocks["block"].to_numpy() > 0)[:, None]
    )
    exit_weights = np.roll(suffix.sum(2), -1, axis=0)
    return pa.table(
        {
            "block_id": blocks["block_id"],
            "entry": list(entry_probs),
            "exit": list(exit_weights),
        }
    )


def _unpack_blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix of all legs in a batch, and the size of each block."""
    legs = batch["legs"].flatten()
    features = np.column_stack([legs.field("duration"), legs.field("overshoot")])
    return features, np.asarray(batch["legs"].value_lengths())


def _smooth_batch(model: RegimeModel, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    boundaries = (
        np.asarray(batch[name].flatten()).reshape(-1, 3) for name in ("entry", "exit")
    )
    return model.smooth(*_unpack_blocks(batch), *boundaries)


def _compute_expected_counts(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the E-step sufficient statistics for each batch.

    Each row holds the log-likelihood and leg count, followed by each regime's expected transition
    counts, leg count, feature sums and sums of squares.
    """
    for batch in _split_batches(batches):
        features, (posteriors, transition_posteriors, log_likelihood) = _unpack_blocks(
            batch
        )[0], _smooth_batch(model, batch)
        powers = np.column_stack([np.ones(len(features)), features, features**2])
        yield build_sums_row(
            log_likelihood.sum(),
            len(features),
            np.hstack([transition_posteriors.sum(0), posteriors.T @ powers]),
        )


def _predict_labels(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        posteriors = _smooth_batch(model, batch)[0]
        block_indices = batch["legs"].value_parent_indices()
        labels = {
            "confirm_seq": batch["legs"].flatten().field("confirm_seq"),
            "regime": pa.array(model.names()).take(posteriors.argmax(1)),
            "probability": posteriors.max(1) / posteriors.sum(1),
        }
        series_keys = {
            name: batch[name].take(block_indices) for name in SERIES_KEY_COLUMNS
        }
        yield pa.record_batch(series_keys | labels)
