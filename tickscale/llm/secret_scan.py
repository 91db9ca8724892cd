"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives.

The forest is trained on labelled findings (Saha et al., "Secrets in Source Code: Reducing False
Positives using Machine Learning", 2020). Inference runs in the same task as candidate detection,
so neither scanning nor redaction requires a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tickscale.llm.documents import (
    Batches,
    Columns,
    doc_id,
    sample_by_hash,
    map_partitions,
    slice_batches,
    sanitized_text,
)
from tickscale.llm.forest import Forest
from tickscale.llm.secret_features import Candidate, Vocabulary, find_candidates

REDACTION_MASK = "[REDACTED]"

_CANDIDATE_BATCH_SIZE = 4096
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class SecretModel:
    """Classifies a candidate as a secret if its probability is at least `threshold`."""

    vocabulary: Vocabulary
    forest: Forest
    threshold: float = 0.5

    def probabilities(self, candidates: Iterable[Candidate]) -> np.ndarray:
        """Predict the probability that each candidate is a secret."""
        features = np.array(list(map(self.vocabulary.features, candidates)), np.float64)
        return self.forest.probabilities(features)

    def scan(
        self, texts: pa.Array, paths: pa.Array
    ) -> tuple[list[int], list[list[tuple]]]:
        """Return each text's candidate count and its secrets as (start, end, kind, probability)."""
        counts = [0] * len(texts)
        secrets = [[] for _ in range(len(texts))]
        candidates = _iter_candidates(texts, paths)
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            scores = self.probabilities(candidate for _, _, candidate in batch).tolist()
            for (row, start, candidate), score in zip(batch, scores):
                counts[row] += 1
                if score >= self.threshold:
                    end = start + len(candidate.value)
                    secrets[row].append((start, end, candidate.kind, score))
        return counts, secrets


def extract_secret_candidates(
    docs: DataFrame, path_column: str = "source"
) -> DataFrame:
    """Extract candidates with context for review. Add `is_secret` to use them as training data."""

    def extract_partition(batches: Batches) -> Iterable[Columns]:
        for batch in slice_batches(batches):
            ids, candidates = batch["doc_id"].to_pylist(), _iter_candidates(
                batch["text"], batch["path"]
            )
            if rows := [
                (ids[row], start, *candidate) for row, start, candidate in candidates
            ]:
                yield list(zip(*rows))

    fields = ", ".join(f"{name} string" for name in Candidate._fields)
    return map_partitions(
        _select_inputs(docs, path_column),
        extract_partition,
        f"doc_id long, start long, {fields}",
    )


def train_secret_model(
    findings: DataFrame,
    max_findings: int = 50_000,
    trees: int = 32,
    depth: int = 12,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on a hash-based sample of at most `max_findings` labelled candidates.

    Rows with a null `is_secret` are dropped, and other nulls are treated as empty strings. The
    sample must contain both classes.
    """
    fields = [coalesce(name, lit("")).alias(name) for name in Candidate._fields]
    labelled = findings.select(*fields, col("is_secret").cast("boolean")).dropna()
    sample = sample_by_hash(
        labelled, max_findings, xxhash64(*labelled.columns)
    ).toArrow()
    *columns, labels = sample.to_pydict().values()
    if len(set(labels)) < 2:
        raise ValueError("the findings must hold both secrets and false alarms")
    candidates = list(map(Candidate, *columns))
    vocabulary = Vocabulary.learn(candidates, labels)
    features = [
        list(map(float, vocabulary.features(candidate))) for candidate in candidates
    ]
    examples = pa.table({"features": features, "label": list(map(float, labels))})
    # Fixed partitioning and row order make the bootstrap samples, and therefore the forest,
    # reproducible across clusters.
    training_data = (
        findings.sparkSession.createDataFrame(examples)
        .repartition(_TRAINING_PARTITIONS, "features")
        .sortWithinPartitions("features", "label")
    )
    return SecretModel(vocabulary, Forest.fit(training_data, trees, depth, seed))


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_column: str = "source"
) -> DataFrame:
    """Return `doc_id`, `n_candidates`, `n_secrets` and `secrets` (code point spans) for each row.

    The result never contains secret values. Null or empty text has no candidates, and a null or
    missing path is treated as empty. The probability threshold is inclusive. Null IDs and
    duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """

    def scan_partition(batches: Batches) -> Iterable[Columns]:
        for batch in slice_batches(batches):
            counts, secrets = model.scan(batch["text"], batch["path"])
            yield [batch["doc_id"], counts, list(map(len, secrets)), secrets]

    schema = """doc_id long, n_candidates long, n_secrets long,
        secrets array<struct<start: long, end: long, kind: string, probability: double>>"""
    return map_partitions(_select_inputs(docs, path_column), scan_partition, schema)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    mask: str = REDACTION_MASK,
) -> DataFrame:
    """Replace each secret that `scan_secrets` detects in `text` with `mask`.

    All rows and columns are preserved. Text without secrets, including null text, is unchanged.
    If an `n_chars` column exists, it is set to the new length for redacted rows.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, paths: pa.Array) -> pa.Array:
        _, secrets = model.scan(texts, paths)
        redacted = [
            _mask_secrets(t.as_py(), s, mask) if s else None
            for t, s in zip(texts, secrets)
        ]
        return pa.array(redacted, pa.string())

    new_text = redact_texts(
        sanitized_text(), _build_path_column(docs, path_column)
    ).alias("new_text")
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("new_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    wrapped = docs.select(struct("*").alias("row"), new_text)
    return wrapped.select(row.alias("row")).select("row.*")


def _mask_secrets(text: str, secrets: list[tuple], mask: str) -> str:
    offsets = [0, *(offset for secret in secrets for offset in secret[:2]), len(text)]
    return mask.join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _iter_candidates(
    texts: pa.Array, paths: pa.Array
) -> Iterator[tuple[int, int, Candidate]]:
    for row, (text, path) in enumerate(zip(texts, paths.to_pylist())):
        for start, candidate in find_candidates(text.as_py(), path):
            yield row, start, candidate


def _build_path_column(docs: DataFrame, path_column: str) -> Column:
    path = col(path_column) if path_column in docs.columns else lit(None)
    return make_valid_utf8(coalesce(path.cast("string"), lit(""))).alias("path")


def _select_inputs(docs: DataFrame, path_column: str) -> DataFrame:
    return docs.select(
        doc_id(), sanitized_text(), _build_path_column(docs, path_column)
    )
