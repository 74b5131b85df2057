from __future__ import annotations

import math
from collections import Counter

import pytest

from stockflow.llm.language import identify_languages, train_language_model
from stockflow.llm.queries import language_id
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_column, make_df, physical_plan, rows

LABELLED = [
    ("the cat sat", "en"),
    ("a hat", "en"),
    ("a hat", "en"),
    ("die Katze saß", "de"),
    ("猫が座った", "ja"),
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(None, "fr"), ("12 !", "fr"), ("le chat", None)]
    train_df = make_df(spark, "text STRING, lang STRING", *LABELLED, *unusable_rows)
    return train_language_model(with_conflicting_columns(train_df), bucket_bits=20)


def extract_char_ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[start : start + size]
        for size in range(1, 5)
        for start in range(len(padded) - size + 1)
    ]


def test_predictions_match_reference_naive_bayes(spark, model, monkeypatch):
    monkeypatch.setattr("stockflow.llm.language._BLOCK_CHARS", 2)

    def predict(text):
        joint_probs = {}
        for lang, n_documents in Counter(lang for _, lang in LABELLED).items():
            counts = Counter(
                ngram
                for train_text, label in LABELLED
                if label == lang
                for ngram in extract_char_ngrams(train_text)
            )
            smoothed_total = counts.total() + 0.1 * 2**20
            joint_probs[lang] = n_documents * math.prod(
                (counts[ngram] + 0.1) / smoothed_total
                for ngram in extract_char_ngrams(text)
            )
        return max(joint_probs, key=joint_probs.get), pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
        )

    texts = ["e", "THE", "saß", "猫", "z", "q"]
    predictions = identify_languages(documents(spark, texts), model)
    assert rows(predictions.select("lang_pred", "score")) == [
        predict(text) for text in texts
    ]
    assert model.languages == ["de", "en", "ja"]
    assert "Exchange" not in physical_plan(predictions)


def test_predicts_every_edge_case_row_and_does_not_truncate_long_text(spark, model):
    long_text = "the cat sat " * 20_000 + "die Katze saß " * 60_000
    docs = with_conflicting_columns(
        documents(spark, [None, "", "12 !", long_text], (None, "hat"), (None, "hat"))
    )
    predictions = rows(
        identify_languages(docs, model).select("lang_pred", "score", "n")
    )
    assert predictions[:4] == [("und", 0.0, "extra")] * 3 + [("de", 1.0, "extra")]
    assert predictions[4] == predictions[5] and predictions[4][0] == "en"


def test_coverage_distinguishes_unknown_script_from_known_language(spark, model):
    known_coverage, unknown_coverage = collect_column(
        identify_languages(documents(spark, ["that cat", "кошка" * 20]), model),
        "coverage",
    )
    assert known_coverage == 1 and unknown_coverage < 0.1


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    train_df = make_df(
        spark, "text STRING, lang STRING", ("same", "nn"), ("same", "nb")
    )
    docs = documents(spark, ["same"])
    assert rows(identify_languages(docs, train_language_model(train_df))) == [
        (0, "same", "nb", 0.5, 1.0)
    ]
    untrained_model = train_language_model(train_df.limit(0))
    assert rows(identify_languages(docs, untrained_model)) == [
        (0, "same", "und", 0.0, 0.0)
    ]
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()


def test_identifies_language_of_held_out_documents(spark, small_dir):
    predictions = (
        language_id(spark, small_dir)
        .join(read_with_inferred_schema(spark, small_dir, "documents"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert 0.15 < len(held_out) / len(predictions) < 0.25
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98
    assert held_out.coverage.min() > 0.5
