import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import queries
from tickscale.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    train_language_model,
)

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζ"}


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predictions = {
        r["doc_id"]: r
        for r in collect_records(queries.predicted_languages(spark, corpus_dir))
    }
    is_correct = []
    for doc in read_table_rows(corpus_dir):
        row = predictions.pop(doc["doc_id"])
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1
        is_correct += [row["lang_pred"] == doc["lang"]] * row["held_out"]
    assert np.mean(is_correct) >= 0.98 and not predictions


def test_gradients_match_finite_differences():
    model = LanguageModel(
        ["aa", "bb", "cc"], TrainingConfig(window_bytes=12, filters_per_width=2)
    )
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    rng = np.random.default_rng(1)
    targets = np.array([0, 2, 1])
    windows = model.windows(rng.integers(256, size=36), np.array([12, 12, 12]))

    def compute_loss() -> float:
        max_pooled = (model._patches(windows) @ model.weights["filters"]).max(axis=0)
        return -np.log(model._classify(max_pooled)[1][np.arange(3), targets]).mean()

    for name, gradient in model.gradients(windows, targets).items():
        base_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        perturbation *= model._in_width if name == "filters" else 1
        model.weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )
        model.weights[name] -= perturbation


def test_handles_rare_language_long_text_and_edge_case_rows(spark):
    languages = ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 5
    train_rows = [
        (n, prose(n, 60, ALPHABETS[language])) for n, language in enumerate(languages)
    ]
    train_df = make_documents_df(
        spark, [*train_rows, (None, None), (7, "xyz")], lang=[*languages, "dd", None]
    )
    model = train_language_model(
        with_conflicting_columns(train_df), TrainingConfig(max_documents=45, steps=150)
    )
    assert model.languages == ["aa", "bb", "cc"]

    mixed_language_row = (
        1,
        f"{prose(1, 2000, ALPHABETS['aa'])} {prose(2, 6000, ALPHABETS['bb'])}",
    )
    test_rows = [mixed_language_row, (2, "ΑΒΓ ΔΕΖ"), *make_edge_case_rows()]
    predictions = collect_records(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, test_rows)), model
        )
    )
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        doc_id for doc_id, _ in test_rows
    )
    by_id = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in predictions}
    assert by_id[1] == ("bb", pytest.approx(0.75, abs=0.02)) and by_id[2][0] == "cc"
    assert [by_id[n] for n in (800, 801, 802, 804)] == [("und", 0)] * 4
    assert by_id[803][0] in ALPHABETS


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert tuple(
        identify_languages(make_documents_df(spark, [(1, "word")]), model).first()
    ) == (1, "und", 0)
