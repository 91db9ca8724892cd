import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import quality_rules, queries
from tickscale.llm.quality_rules import MEASUREMENTS, RULES, QualityPolicy, rule_mask

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic texts, each constructed to fail one rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": " ".join([prose(2, 30)] * 2),
    "too_long": prose(3, 100_001),
    "short_words": " ".join(prose(4, 30).replace(" ", "")),
    "long_words": prose(5, 60).replace(" ", "verylongending "),
    "many_symbols": prose(6, 60).replace(" ", "# "),
    "few_letters": " ".join(map(str, range(100, 160))),
    "shouting": prose(7, 60).upper(),
    "dominant_word": prose(8, 60).replace(" ", " the "),
    "repeated_lines": prose(9, 60) + "\nmenu" * 3,
    "repeated_line_text": "\n".join([prose(10, 30)] * 3),
    "bullet_list": "- " + prose(11, 60).replace(" ", "\n- "),
    "cut_off_lines": prose(12, 60).replace(" ", "...\n"),
}


def plain_measures(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab é#|\n\r\x0b\xa0\x1c", max_size=40), min_size=1, max_size=4))
def test_metrics_match_reference_implementation(texts):
    metrics = dict(
        zip(MEASUREMENTS, quality_rules._compute_measurements(pa.array(texts)))
    )
    assert list(zip(*(metrics[name] for name in BASE_METRICS))) == list(
        map(plain_measures, texts)
    )


def test_query_computes_exact_metrics_and_agrees_with_quality_labels(spark, corpus_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.rule_verdicts(spark, corpus_dir))
    }
    for doc in read_table_rows(corpus_dir):
        row, expected = results_by_id[doc["doc_id"]], plain_measures(doc["text"])
        assert tuple(row[name] for name in BASE_METRICS) == expected
        assert row["base_failed"] == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row["base_failed"] and row["kept"])
    eval_labels = [
        r
        for r in read_table_rows(corpus_dir, "labels")
        if not results_by_id[r["doc_id"]]["base_failed"]
    ]
    assert sum(
        results_by_id[r["doc_id"]]["kept"] == r["quality"] for r in eval_labels
    ) >= 0.99 * len(eval_labels)


def test_computes_metrics_for_all_edge_case_rows(spark):
    rule_results = collect_records(
        quality_rules.evaluate_rules(
            with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
        )
    )
    actual = Counter(
        (row["doc_id"], *(row[name] for name in BASE_METRICS)) for row in rule_results
    )
    assert actual == Counter(
        (doc_id, *plain_measures(text)) for doc_id, text in make_edge_case_rows()
    )
    assert {r["failure_bits"] for r in rule_results if not r["n_words"]} == {
        rule_mask("too_short")
    }
    assert quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(make_documents_df(spark, []))
    ).isEmpty()


def test_each_rule_sets_failure_bit_and_ablations_match_policy_rerun(spark):
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    texts = [*LOW_QUALITY_TEXTS.values(), prose(0, 50)]
    rule_results_df = quality_rules.evaluate_rules(
        make_documents_df(spark, list(enumerate(texts)))
    )
    policy = QualityPolicy(
        7, fatal=("too_short", "shouting"), minor=tuple(RULES)[8:], tolerated=1
    )
    rows = collect_records(
        quality_rules.apply_policy(rule_results_df, policy).orderBy("doc_id")
    )
    failed_rules = [
        {name for name in RULES if row["failure_bits"] & rule_mask(name)}
        for row in rows
    ]
    assert (
        all(name in names for name, names in zip(RULES, failed_rules))
        and not failed_rules[-1]
    )

    def passes_policy(names: set) -> bool:
        return not names & set(policy.fatal) and len(names & set(policy.minor)) <= 1

    assert [row["kept"] for row in rows] == list(map(passes_policy, failed_rules))
    deciding_rules = [
        [n for n in names if passes_policy(names - {n}) and not passes_policy(names)]
        for names in failed_rules
    ]
    assert [row["deciding_bits"] for row in rows] == [
        rule_mask(*names) for names in deciding_rules
    ]
    assert any(deciding_rules)
    ablations = collect_records(
        quality_rules.compute_rule_ablations(rule_results_df, (policy,))
    )
    assert len(ablations) == len(RULES)
    for row in ablations:
        rule = row["rule"]
        assert row["failing"] == sum(rule in names for names in failed_rules)
        assert row["kept_if_ignored"] == sum(
            passes_policy(names - {rule}) for names in failed_rules
        )
        assert row["kept_if_fatal"] == sum(
            passes_policy(names) and rule not in names for names in failed_rules
        )
