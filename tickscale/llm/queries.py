"""Queries that run the text operators on a data directory's tables with standard settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickscale.llm import quality_rules
from tickscale.llm.byte_bpe import ByteBpe
from tickscale.llm.documents import read_documents, read_labels
from tickscale.llm.exact_dedup import find_exact_duplicates
from tickscale.llm.importance import importance_sample
from tickscale.llm.jaccard_join import find_similarity_clusters
from tickscale.llm.language_id import identify_languages, train_language_model
from tickscale.llm.licenses import scan_licenses
from tickscale.llm.packing import build_packing_plan
from tickscale.llm.secret_scan import scan_secrets, train_secret_model
from tickscale.llm.secret_starter import generate_synthetic_findings
from tickscale.llm.substring_dedup import remove_repeated_passages
from tickscale.llm.tokenization import CorpusTokenizer
from tickscale.scratch import materialize

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), prefer_longest=True)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and sample membership, targeting documents labelled good."""
    return importance_sample(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document with a random forest trained on synthetic findings."""
    docs = read_documents(spark, data_dir)
    return scan_secrets(docs, train_secret_model(generate_synthetic_findings(docs)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_documents(spark, data_dir)
    return (
        CorpusTokenizer.compile(docs, ByteBpe())
        .round_trip(docs)
        .selectExpr(
            "doc_id",
            "bigint(size(ids)) AS n_tokens",
            "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy decisions."""
    rule_results = materialize(
        quality_rules.evaluate_rules(read_documents(spark, data_dir))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    return quality_rules.apply_policy(
        rule_results.withColumn("base_failed", base_failed)
    )


def rule_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each policy would keep if a rule were ignored or made fatal."""
    return quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(read_documents(spark, data_dir))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at 0.8 Jaccard similarity on five-word shingles."""
    return find_similarity_clusters(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 1024-token sequences."""
    return build_packing_plan(read_documents(spark, data_dir), ByteBpe())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents; return counts and output digests."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    docs = read_documents(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
