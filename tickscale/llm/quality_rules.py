"""Text quality rules: compute metrics once, then apply and compare policies using bitmasks.

`evaluate_rules` is the only step that reads text. Once its result is stored, any old or new policy
is a mask over `failure_bits`, and each rule's impact is a sum over the distinct bit patterns.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, expr, inline, lit, struct, when

from tickscale.llm.arrays import dictionary_encode
from tickscale.llm.documents import Columns, map_texts

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_alpha_words": "words with a letter",
    "n_upper_words": "words of several characters whose letters are all capitals",
    "top_word_count": "occurrences of the most frequent word",
    "n_repeat_words": "words in three-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "dup_line_chars": "code points in those repeated lines",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}

# Failure condition for each rule. A rule's position determines its bit, so new rules must be
# appended to keep stored results valid.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_alpha_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "dominant_word": "100 * top_word_count > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_line_text": "100 * dup_line_chars > 30 * (word_chars + n_words)",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


def fails_any(*names: str) -> Column:
    """Return a predicate matching rows that fail any of the named rules."""
    return col("failure_bits").bitwiseAND(rule_mask(*names)) != 0


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no `fatal` rules and at most `tolerated` of the `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failures passes the policy."""
        minor_count = bit_count(failure_bits.bitwiseAND(rule_mask(*self.minor)))
        return (failure_bits.bitwiseAND(rule_mask(*self.fatal)) == 0) & (
            minor_count <= self.tolerated
        )

    def deciding_bits(self, failure_bits: Column) -> Column:
        """Return a bitmask of the failures that, if individually ignored, reverse a rejection."""
        per_rule_bits = (
            when(self.keeps(failure_bits.bitwiseAND(~bit)), bit).otherwise(0)
            for bit in map(rule_mask, RULES)
        )
        return (
            when(self.keeps(failure_bits), 0).otherwise(sum(per_rule_bits)).cast("long")
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "few_letters",
        "shouting",
        "dominant_word",
    ),
    minor=(
        *("too_long", "short_words", "long_words"),
        *("repeated_lines", "repeated_line_text", "bullet_list", "cut_off_lines"),
    ),
    tolerated=2,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, all `MEASUREMENTS` and the `failure_bits` of all `RULES` for each row.

    Null or empty text has 0 for every metric and fails only `too_short`. Null IDs and duplicate
    rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    metrics = map_texts(
        docs, _compute_measurements, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    bits_sql = " | ".join(
        f"if({condition}, {rule_mask(name)}L, 0L)" for name, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", expr(bits_sql))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept`, `deciding_bits` and `policy_version` columns to the rule results."""
    bits = col("failure_bits")
    decision_columns = {
        "kept": policy.keeps(bits),
        "deciding_bits": policy.deciding_bits(bits),
    }
    return rule_results.withColumns(
        decision_columns | {"policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: tuple[QualityPolicy, ...] = POLICIES
) -> DataFrame:
    """Count failing and retained documents for each policy and rule.

    `kept_if_ignored` assumes every document passes the rule; `kept_if_fatal` treats it as fatal.
    """
    bits = col("failure_bits")
    cases = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            fails_any(rule).alias("failing"),
            policy.keeps(bits).alias("kept"),
            policy.keeps(bits.bitwiseAND(~rule_mask(rule))).alias("kept_if_ignored"),
            (policy.keeps(bits) & ~fails_any(rule)).alias("kept_if_fatal"),
        )
        for policy in policies
        for rule in RULES
    ]
    outcomes = (
        rule_results.groupBy("failure_bits")
        .count()
        .select("count", inline(array(*cases)))
    )
    totals = [
        expr(f"sum(if({name}, count, 0)) AS {name}")
        for name in ("failing", "kept", "kept_if_ignored", "kept_if_fatal")
    ]
    doc_count = F.sum("count").alias("documents")
    return outcomes.groupBy("policy_version", "rule").agg(doc_count, *totals)


class _EncodedTextUnits:
    """Words or lines of a text batch, dictionary-encoded to process each distinct value once."""

    def __init__(self, unit_lists: pa.Array):
        self.n_texts = len(unit_lists)
        codes, self.distinct = dictionary_encode(unit_lists.flatten())
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(self.distinct)).to_numpy()[codes]
            > 0
        )
        self.codes = codes[non_blank]
        self.owners = pc.list_parent_indices(unit_lists).to_numpy()[non_blank]
        self.codes_in_text, _ = dictionary_encode(
            self.owners * len(self.distinct) + self.codes
        )

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-unit values for each text, or count its units if no values are given."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def each(self, per_distinct: pa.Array) -> np.ndarray:
        """Expand one value per distinct unit into one value per occurrence."""
        return per_distinct.to_numpy(zero_copy_only=False)[self.codes]

    def matching(self, pattern: str) -> np.ndarray:
        """Count the units in each text that contain a match for the regex."""
        return self.total(self.each(pc.match_substring_regex(self.distinct, pattern)))


def _compute_measurements(texts: pa.Array) -> Columns:
    words = _EncodedTextUnits(pc.ascii_split_whitespace(texts))
    lines = _EncodedTextUnits(pc.split_pattern(texts, "\n"))
    lengths = words.each(pc.utf8_length(words.distinct))
    symbol_counts = words.each(pc.count_substring_regex(words.distinct, "[#*$%&|<>]"))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts,
        words.owners,
        np.bincount(words.codes_in_text)[words.codes_in_text],
    )
    is_duplicate = np.ones(len(lines.codes), bool)
    is_duplicate[np.unique(lines.codes_in_text, return_index=True)[1]] = False
    metrics = {
        "n_words": words.total(),
        "word_chars": words.total(lengths),
        "n_symbols": words.total(symbol_counts),
        "n_alpha_words": words.matching(r"\pL"),
        "n_upper_words": words.total(
            words.each(pc.utf8_is_upper(words.distinct)) & (lengths > 1)
        ),
        "top_word_count": top_word_counts,
        "n_repeat_words": words.total(_repeated_trigram_mask(words)),
        "n_lines": lines.total(),
        "n_dup_lines": lines.total(is_duplicate),
        "dup_line_chars": lines.total(
            lines.each(pc.utf8_length(lines.distinct)) * is_duplicate
        ),
        "n_bullet_lines": lines.matching(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": lines.matching(r"(\.\.\.|…)\s*$"),
    }
    return [metrics[name] for name in MEASUREMENTS]


def _repeated_trigram_mask(words: _EncodedTextUnits) -> np.ndarray:
    """Flag words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(words.owners[2:] == words.owners[:-2])
    ngram_codes = words.codes_in_text[starts]
    for offset in (1, 2):
        ngram_codes, _ = dictionary_encode(
            ngram_codes * len(words.distinct) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    covered = np.zeros(len(words.codes), bool)
    covered[repeated_starts[:, None] + np.arange(3)] = True
    return covered
