from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stockflow.llm import gru, lm_scoring
from stockflow.llm.lm_scoring import score_documents, train_recurrent_model
from stockflow.llm.queries import lm_scoring as lm_scoring_query
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, rows


@pytest.fixture
def network():
    template = gru.init_network(np.ones((3, 3)), hidden=4)
    return template.viewing(
        np.random.default_rng(1).normal(0, 0.5, len(template.flat()))
    )


def reference_score(network, symbols):
    state = np.zeros(4)
    previous = gru.EOS_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj = network.inputs[previous]
        hidden_proj = network.recurrent @ state
        update, reset = np.split(
            1 / (1 + np.exp(-2 * (input_proj + hidden_proj)[:8])), 2
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[8:] + reset * hidden_proj[8:]
        )
        classes = np.exp(network.class_weights @ state + network.class_bias[:, 0])
        members = np.exp(
            network.member_weights[symbol // 3] @ state
            + network.member_bias[symbol // 3, :, 0]
        )
        total += math.log(
            classes[symbol // 3] / classes.sum() * members[symbol % 3] / members.sum()
        )
        previous = symbol
    return total


def counted(train_texts, docs):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 0.1) / total) for count in token_counts
        )


def test_hidden_state_is_preserved_per_document_across_windows(network):
    rng = np.random.default_rng(2)
    docs = [
        np.append(rng.integers(1, 9, size), gru.EOS_SYMBOL)
        for size in (0, 5, 9000, 5, 700)
    ]
    actual = gru.log_likelihoods(
        network, np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    )
    assert actual == pytest.approx([reference_score(network, doc) for doc in docs])


def test_backpropagation_matches_numerical_gradient(network):
    batch = [[[3, 8, 0], [1, 1, 0]], [[5, 2, 7, 7, 4, 0]]]
    targets = np.array([sum(docs, []) for docs in batch]).T
    gradient, _ = gru.window_gradient(
        network, np.zeros((4, 2)), np.roll(targets, 1, axis=0), targets
    )

    def loss(params):
        return (
            -sum(
                reference_score(network.viewing(params), doc)
                for docs in batch
                for doc in docs
            )
            / targets.size
        )

    perturbations = np.eye(len(gradient)) * 1e-6
    numerical = [
        (loss(network.flat() + delta) - loss(network.flat() - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical, abs=1e-7)


def test_learns_word_order_and_counts_exactly_beyond_broadcast_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_HEAD_WORDS", 12)
    cycle = generate_text(1, 10).split() * 10
    train_texts = [" ".join(cycle)] * 400 + [
        None,
        "",
        "ÉA b x",
        *(generate_text(seed % 20, 30) for seed in range(50)),
    ]
    model = train_recurrent_model(
        with_conflicting_columns(documents(spark, train_texts))
    )
    texts = [
        " ".join(cycle),
        " ".join(random.Random(1).sample(cycle, 100)),
        None,
        "",
        " Éa B\tX unseen\n",
    ]
    texts.append(generate_text(7, 50_000))
    docs = with_conflicting_columns(
        documents(spark, texts, (0, texts[0]), (None, "no id"))
    )
    result = score_documents(docs, model).orderBy("doc_id").toArrow()
    assert_rows(result.drop_columns("score"), counted(train_texts, enumerate(texts)))
    ordered_score, shuffled_score, null_score, empty_score, *_ = scores = result[
        "score"
    ].to_pylist()
    assert shuffled_score < -100 < -20 < ordered_score and null_score == pytest.approx(
        empty_score
    )
    assert all(-math.inf < score < 0 for score in scores)


def test_empty_tables(spark):
    model = train_recurrent_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    uniform_score = pytest.approx(2 * math.log10(1 / 256))
    assert rows(score_documents(documents(spark, ["word"]), model)) == [
        (0, 2, 0, 0.0, uniform_score)
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    docs = rows(
        read_with_inferred_schema(spark, small_dir, "documents").select(
            "doc_id", "text"
        )
    )
    train_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 10
    ]
    result = lm_scoring_query(spark, small_dir).toArrow()
    assert_rows(
        result.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        counted(train_texts, docs),
    )
    assert set(result["train_tokens"].to_pylist()) == {
        sum(len(split_words(text)) + 1 for text in train_texts)
    }
    held_out = result.to_pandas().query("held_out")
    assert len(held_out) == len(docs) - len(train_texts)
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
