"""Quality filtering by importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target text and the raw corpus are each modelled as a bag of hashed word unigrams and bigrams. A
document's weight is its likelihood ratio under the two models. Taking the top k log weights after
adding Gumbel noise gives a weighted sample without replacement. Text is never shuffled.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tickscale.llm import arrays
from tickscale.llm.documents import (
    Batches,
    Columns,
    doc_id,
    sample_by_hash,
    map_partitions,
    slice_batches,
    sanitized_text,
)
from tickscale.scratch import materialize

_WORD, _MARK = 1, 2
_BYTE_CLASSES = np.array(
    [
        (
            0
            if byte in arrays.WHITESPACE
            else _WORD if byte > 127 or chr(byte).isalnum() else _MARK
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Sampling keys are non-negative fixed-point numbers, so the k-th largest can be found
# by radix selection.
_KEY_BITS = 48
_FRACTION_BITS = 28
_DIGIT_BITS = 16


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for importance resampling.

    The raw model is fitted on all documents. The target model is fitted on the positive examples
    in a hash-based sample of up to `max_labels` labelled documents. `prior_count` smooths the
    ratios of rare n-grams towards one. To avoid length bias, a document's log weight is its mean
    log ratio scaled to a fixed length of `example_ngrams` n-grams.
    """

    buckets: int = 2**16
    max_labels: int = 200_000
    prior_count: float = 5.0
    example_ngrams: int = 256
    seed: int = 0


def importance_sample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return `doc_id`, `log_weight`, the noisy `sampling_key` and a `kept` flag per row.

    `labels` has `doc_id` and `quality`: 1 for target text, 0 for low quality, null for unknown.
    `k` defaults to the estimated number of high-quality documents: those whose log weight is closer
    to the positive class median than the negative one, or all rows if either class is missing.

    Null or empty text has log weight 0. Null ids are treated as unlabelled. Duplicate rows get the
    same noise, and all ties at the cutoff are kept. Other columns are ignored, and empty input
    returns no rows.
    """
    _, scores, cutoff_key = _fit(docs, labels, k, config)
    return scores.withColumn("kept", col("sampling_key") >= cutoff_key)


def filter_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows that `importance_sample` marks as kept, with all original columns."""
    log_weight, _, cutoff_key = _fit(docs, labels, k, config)
    return docs.where(_sampling_key(log_weight, config.seed) >= cutoff_key)


def _fit(
    docs: DataFrame, labels: DataFrame, k: int | None, config: ResamplingConfig
) -> tuple[Column, DataFrame, int]:
    """Return the log weight expression, per-row scores and the minimum sampling key to keep."""
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    doc_labels = valid_labels.groupBy(doc_id()).agg(
        bool_and(col("quality") == 1).alias("good")
    )
    sampled_labels = materialize(
        sample_by_hash(doc_labels, config.max_labels, xxhash64("doc_id"))
    )
    log_weight = _log_weight(_compute_log_ratios(docs, sampled_labels, config), config)
    scores = materialize(
        docs.select(doc_id(), log_weight.alias("log_weight")).withColumn(
            "sampling_key", _sampling_key(col("log_weight"), config.seed)
        )
    )
    sample_size = _estimate_target_count(scores, sampled_labels) if k is None else k
    return log_weight, scores, _find_kth_largest_key(scores, sample_size)


def _hash_ngrams_to_buckets(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and document index of each unigram and bigram of words and punctuation."""
    data, offsets = arrays.flatten_bytes(texts)
    classes = _BYTE_CLASSES.take(data)
    starts, ends, doc_offsets = arrays.find_class_runs(classes, offsets)
    hashes = arrays.hash_spans(data, starts, ends)
    doc_indices = arrays.offsets_to_parent_indices(doc_offsets)
    # Replace a word repeated within two tokens with a marker, so all repetition shares features.
    tokens = hashes.copy()
    is_word = classes[starts] == _WORD
    for lag in (2, 1):
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            doc_indices[lag:] == doc_indices[:-lag]
        )
        tokens[lag:][is_repeat & is_word[lag:]] = lag
    same_doc = doc_indices[1:] == doc_indices[:-1]
    bigrams = arrays.mix_bits(tokens[:-1] * arrays.GOLDEN_RATIO_64 + tokens[1:])[
        same_doc
    ]
    ngrams = np.concatenate((tokens, bigrams)) % np.uint64(num_buckets)
    return ngrams.view(np.int64), np.concatenate(
        (doc_indices, doc_indices[1:][same_doc])
    )


def _count_ngrams(num_buckets: int, batches: Batches) -> Iterable[Columns]:
    raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
    for batch in slice_batches(batches):
        ngrams, doc_indices = _hash_ngrams_to_buckets(batch["text"], num_buckets)
        is_target = batch["good"].fill_null(False).to_numpy(zero_copy_only=False)
        raw_counts += np.bincount(ngrams, minlength=num_buckets)
        target_counts += np.bincount(
            ngrams[is_target[doc_indices]], minlength=num_buckets
        )
    used_buckets = np.flatnonzero(raw_counts)
    yield [used_buckets, raw_counts[used_buckets], target_counts[used_buckets]]


def _compute_log_ratios(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Compute the log ratio of target to raw probability for each bucket."""
    labelled_docs = docs.select(doc_id(), sanitized_text()).join(
        broadcast(labels), "doc_id", "left"
    )
    count_ngrams = partial(_count_ngrams, config.buckets)
    totals = (
        map_partitions(
            labelled_docs, count_ngrams, "bucket long, raw long, target long"
        )
        .groupBy("bucket")
        .sum("raw", "target")
        .toArrow()
    )
    used_buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(config.buckets)
    log_ratios[used_buckets] = np.log(
        (target_counts + config.prior_count) / (expected + config.prior_count)
    )
    return log_ratios


def _log_weight(log_ratios: np.ndarray, config: ResamplingConfig) -> Column:
    def mean_log_ratio(texts: pa.Array) -> np.ndarray:
        ngrams, doc_indices = _hash_ngrams_to_buckets(texts, config.buckets)
        sums = np.bincount(doc_indices, log_ratios[ngrams], len(texts))
        return sums / np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)

    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        means = np.concatenate(
            [[], *(mean_log_ratio(batch["text"]) for batch in batches)]
        )
        return pa.array(means * config.example_ngrams)

    return log_weight(sanitized_text())


def _sampling_key(log_weight: Column, seed: int) -> Column:
    """Add Gumbel noise to the log weight. The noise is hash-based so task retries are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(doc_id(), lit(seed)), 12) + 0.5) / 2.0**52
    key = floor((log_weight - log(-log(uniform))) * 2.0**_FRACTION_BITS)
    return greatest(lit(0), least(key + 2 ** (_KEY_BITS - 1), lit(2**_KEY_BITS - 1)))


def _estimate_target_count(scores: DataFrame, labels: DataFrame) -> int:
    by_label = scores.join(broadcast(labels), "doc_id").groupBy("good")
    medians = dict(by_label.agg(percentile_approx("log_weight", 0.5)).collect())
    if len(medians) < 2:
        return scores.count()
    return scores.where(
        col("log_weight") >= (medians[True] + medians[False]) / 2
    ).count()


def _find_kth_largest_key(scores: DataFrame, k: int) -> int:
    """Find the k-th largest key by radix selection. Each pass counts candidates by their next digit."""
    if k <= 0:
        return 2**_KEY_BITS
    prefix = 0
    for shift in range(_KEY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        candidates = scores.where(
            shiftright("sampling_key", shift + _DIGIT_BITS) == prefix
        )
        counts = candidates.groupBy(shiftright("sampling_key", shift)).count().collect()
        for prefix, count in sorted(counts, reverse=True):
            if k <= count:
                break
            k -= count
        else:
            return 0
    return prefix
