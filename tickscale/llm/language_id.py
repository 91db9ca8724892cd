"""Language identification with a small byte-level convolutional network.

Lowercased UTF-8 is split into fixed-length windows. Filters of several widths are convolved over
the byte embeddings, max-pooled and fed to a softmax classifier (Kim, "Convolutional Neural
Networks for Sentence Classification", 2014). The network is trained on a bounded sample and then
applied to every window of every text, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from tickscale.llm import arrays
from tickscale.llm.documents import Columns, doc_id, map_texts, sanitized_text

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_PADDING = 256
_WINDOW_BATCH_SIZE = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Training uses one excerpt from each of at most `max_documents` labelled documents, sampled by
    hash with an equal quota per language.
    """

    window_bytes: int = 128
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    max_documents: int = 16_000
    excerpt_chars: int = 512
    steps: int = 800
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class LanguageModel:
    """A byte-level CNN classifier with `languages` as its class labels."""

    def __init__(self, languages: list[str], config: TrainingConfig):
        self.languages = languages
        self.window = config.window_bytes
        self._reach = max(config.filter_widths)
        widths = np.repeat(config.filter_widths, config.filters_per_width)
        # All filters are columns of one matrix; rows beyond a filter's width are masked to zero.
        self._in_width = (
            np.arange(self._reach).repeat(config.embedding_size)[:, None] < widths
        )
        normal = np.random.default_rng(config.seed).normal
        weights = {
            "embedding": normal(0, 1, (_PADDING + 1, config.embedding_size)),
            "filters": normal(0, 0.2, self._in_width.shape) * self._in_width,
            "filter_bias": np.zeros(len(widths)),
            "output": normal(0, 0.02, (len(widths), len(languages))),
            "output_bias": np.zeros(len(languages)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's language and probability, a length-weighted mean over its windows."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
        window_offsets = arrays.lengths_to_offsets(
            np.maximum(-(-np.diff(offsets) // self.window), 1)
        )
        text_ids = arrays.offsets_to_parent_indices(window_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - window_offsets[text_ids]) * self.window
        )
        lengths = np.minimum(offsets[text_ids + 1] - starts, self.window)
        windows = self.windows(data, lengths)
        pooled = [
            (
                self._patches(windows[i : i + _WINDOW_BATCH_SIZE])
                @ self.weights["filters"]
            ).max(0)
            for i in range(0, len(windows), _WINDOW_BATCH_SIZE)
        ]
        _, probs = self._classify(np.concatenate(pooled))
        prob_sums = np.add.reduceat(
            probs * np.maximum(lengths, 1)[:, None], window_offsets[:-1]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        scores = prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        return [
            labels[np.where(has_letter, prob_sums.argmax(axis=1), -1)],
            scores * has_letter,
        ]

    def windows(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Split bytes into one row per window, padded so a filter can start at any position."""
        windows = np.full(
            (len(lengths), self.window + self._reach - 1), _PADDING, np.int16
        )
        windows[np.arange(windows.shape[1]) < lengths[:, None]] = data
        return windows

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each weight array."""
        patches = self._patches(windows)
        feature_maps = patches @ self.weights["filters"]
        max_idx = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows[:, 0], targets] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T * (hidden > 0)

        embedding = self.weights["embedding"]
        patch_bytes = windows[
            rows[:, :, None], max_idx[:, :, None] + np.arange(self._reach)
        ]
        embedding_idx = np.arange(embedding.size).reshape(embedding.shape)[patch_bytes]
        grad_patches = grad_pooled[:, :, None] * self.weights["filters"].T
        grad_embedding = np.bincount(
            embedding_idx.ravel(), grad_patches.ravel(), embedding.size
        )
        return {
            "embedding": grad_embedding.reshape(embedding.shape),
            "filters": np.einsum("wfp,wf->pf", patches[max_idx, rows], grad_pooled)
            * self._in_width,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return patches of concatenated byte embeddings (im2col), by position and window."""
        byte_ids = np.lib.stride_tricks.sliding_window_view(
            windows.T, self._reach, axis=0
        )
        return (
            self.weights["embedding"]
            .take(byte_ids, axis=0)
            .reshape(self.window, len(windows), -1)
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train the model on the documents, if any, that have a `lang` and at least one letter."""
    sample = _sample_excerpts(labelled_docs, config)
    languages, targets = np.unique(
        np.array(sample["lang"], object), return_inverse=True
    )
    model = LanguageModel(languages.tolist(), config)
    if len(languages) > 1:
        _fit(model, pc.utf8_lower(sample["excerpt"].combine_chunks()), targets, config)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` in [0, 1] per row, predicted from the text alone.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model had
    no training data. Ties are broken alphabetically. Null ids and duplicate rows are passed
    through. Other columns are ignored, and empty input produces no rows.
    """
    return map_texts(docs, model.predict, "lang_pred string, score double")


def _sample_excerpts(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    docs = labelled_docs.select(
        doc_id(), sanitized_text(), col("lang").cast("string").alias("lang")
    )
    docs = docs.where("lang IS NOT NULL")
    counts = docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} distinct values")
    count_by_lang = create_map(*(lit(value) for row in counts for value in row)).cast(
        "map<string, long>"
    )
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text", lit(config.seed)), 11)
    start = row_hash % greatest(length("text") - config.excerpt_chars + 1, lit(1)) + 1
    # Scale by each language's row count so languages are equally represented among the lowest keys.
    sample_key = (row_hash / 2.0**53 * count_by_lang[col("lang")]).alias("turn")
    quota = config.max_documents / max(len(counts), 1)
    excerpts = docs.select(
        sample_key, "lang", substr("text", start, lit(config.excerpt_chars))
    )
    return (
        excerpts.toDF("turn", "lang", "excerpt")
        .where((col("turn") <= quota) & col("excerpt").rlike(r"\p{L}"))
        .orderBy("turn", "lang")
        .limit(config.max_documents)
        .toArrow()
    )


def _fit(
    model: LanguageModel, texts: pa.Array, targets: np.ndarray, config: TrainingConfig
) -> None:
    """Train on random windows using Adam with linear learning rate decay.

    About half of the windows are truncated to mimic the partial window at the end of a text.
    """
    rng = np.random.default_rng(config.seed)
    data, offsets = arrays.flatten_bytes(texts)
    ids_by_lang = np.argsort(targets, kind="stable")
    counts = np.bincount(targets)
    lang_offsets = arrays.lengths_to_offsets(counts)
    exp_avg = {name: np.zeros_like(values) for name, values in model.weights.items()}
    exp_avg_sq = {name: np.zeros_like(values) for name, values in model.weights.items()}
    for step in range(1, config.steps + 1):
        languages = rng.integers(len(counts), size=config.batch_windows)
        text_ids = ids_by_lang[
            lang_offsets[languages] + rng.integers(counts[languages])
        ]
        text_lengths = offsets[text_ids + 1] - offsets[text_ids]
        lengths = rng.integers(4, 2 * model.window, len(text_ids))
        lengths = np.minimum(np.minimum(lengths, model.window), text_lengths)
        starts = offsets[text_ids] + rng.integers(text_lengths - lengths + 1)
        windows = model.windows(data[arrays.concat_ranges(starts, lengths)], lengths)

        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        lr *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name, gradient in model.gradients(windows, languages).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            model.weights[name] -= (
                lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
