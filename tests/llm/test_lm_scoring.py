"""Tests for the GRU against a loop-based reference, and for scores against in-memory unigram counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import gru, queries
from shelfcast.llm.arrays import lengths_to_bounds
from shelfcast.llm.lm_scoring import LanguageModelSettings, score_with_language_model
from shelfcast.operators import skew
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

TINY_MODEL_SHAPE = gru.ModelShape(hidden=3, n_classes=3)


def random_weights(shape: gru.ModelShape) -> np.ndarray:
    n_weights = len(shape.initial_weights(np.ones(shape.n_symbols)))
    return np.random.default_rng(0).normal(0, 0.7, n_weights)


def reference_log_likelihood(weights: dict, symbols: np.ndarray) -> float:
    """Compute a document's log-likelihood one token at a time."""
    state = np.zeros(TINY_MODEL_SHAPE.hidden)
    prev_symbol = gru.EOS_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj = (
            weights["embedding"][prev_symbol] @ weights["inward"]
            + weights["gate_bias"][:, 0]
        )
        hidden_proj = state @ weights["recurrent"]
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_MODEL_SHAPE.n_classes)
        class_scores = np.exp(
            weights["class_weights"] @ state + weights["class_bias"][:, 0]
        )
        member_scores = np.exp(
            weights["member_weights"] @ state + weights["member_bias"][..., 0]
        )[class_id]
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
        prev_symbol = symbol
    return total


def assert_counts(rows_by_id: dict, texts: dict, is_held_out) -> None:
    tokens_by_doc = {
        i: [*(text or "").encode().lower().split(), "end"] for i, text in texts.items()
    }
    counts = Counter(
        token for i in texts if not is_held_out(i) for token in tokens_by_doc[i]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert set(rows_by_id) == set(texts)
    for doc_id, tokens in tokens_by_doc.items():
        n_known = sum(token in counts for token in tokens)
        unigram_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        row = rows_by_id[doc_id]
        assert row[1:5] == (is_held_out(doc_id), len(tokens), n_known, counts.total())
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9, abs=1e-9)
        assert -math.inf < row.score < 0


def test_log_likelihoods_match_reference_across_windows_and_batch_lanes():
    rng = np.random.default_rng(1)
    flat_weights = random_weights(TINY_MODEL_SHAPE)
    lengths = [0, 5000, 1, 0, 4500, *rng.integers(0, 300, 40)]
    sequences = [
        np.append(rng.integers(1, 9, n), gru.EOS_SYMBOL).astype(gru.SYMBOL_TYPE)
        for n in lengths
    ]
    actual = gru.log_likelihoods(
        TINY_MODEL_SHAPE,
        flat_weights,
        np.concatenate(sequences),
        lengths_to_bounds(list(map(len, sequences))),
    )
    assert actual == pytest.approx(
        [
            reference_log_likelihood(TINY_MODEL_SHAPE.split(flat_weights), seq)
            for seq in sequences
        ]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    flat_weights = random_weights(TINY_MODEL_SHAPE)
    symbols = rng.integers(0, 9, (7, 4))
    state = rng.normal(size=(4, TINY_MODEL_SHAPE.hidden))

    def run_forward(weights: np.ndarray) -> gru.Window:
        return gru.Window(
            TINY_MODEL_SHAPE.split(weights), state, symbols[:-1], symbols[1:]
        )

    gradient = np.zeros_like(flat_weights)
    run_forward(flat_weights).backpropagate(TINY_MODEL_SHAPE.split(gradient))
    numerical_gradient = [
        (
            run_forward(flat_weights - step).log_likelihoods
            - run_forward(flat_weights + step).log_likelihoods
        ).sum()
        / 2e-6
        for step in 1e-6 * np.eye(len(flat_weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_symbol_probabilities_sum_to_one():
    targets = np.arange(TINY_MODEL_SHAPE.n_symbols)[None]
    state = np.full((TINY_MODEL_SHAPE.n_symbols, TINY_MODEL_SHAPE.hidden), 0.3)
    window = gru.Window(
        TINY_MODEL_SHAPE.split(random_weights(TINY_MODEL_SHAPE)),
        state,
        np.ones_like(targets),
        targets,
    )
    assert np.exp(window.log_likelihoods).sum() == pytest.approx(1)


@pytest.mark.parametrize("broadcast_words", [0, 150, 100_000])
def test_untrained_model_matches_unigram_baseline_for_any_broadcast_size(
    spark, broadcast_words
):
    texts = {n: generate_text(n, 80).title() for n in range(60)}
    settings = LanguageModelSettings(
        gru.ModelShape(4, 6), learning_rates=(), broadcast_words=broadcast_words
    )
    scores_df = score_with_language_model(
        documents(spark, texts), F.col("doc_id") < 10, settings
    )
    rows_by_id = collect_by_id(scores_df)
    assert_counts(rows_by_id, texts, lambda doc_id: doc_id < 10)
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-5)
        for row in rows_by_id.values()
    )


def test_salting_frequent_long_word_preserves_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 7)
    texts = {
        n: f"{'=' * 80} {generate_text(n, 10)} {'=' * 80} {'-' * (70 + n)}"
        for n in range(40)
    }
    settings = LanguageModelSettings(gru.ModelShape(4, 6), learning_rates=())
    scores_df = score_with_language_model(
        documents(spark, texts), F.col("doc_id") < 5, settings
    )
    assert_counts(collect_by_id(scores_df), texts, lambda doc_id: doc_id < 5)


def test_shard_averaged_model_learns_word_order(spark):
    words = [f"w{n}" for n in range(12)]
    texts = {n: " ".join(words * 5) for n in range(400)} | {
        -1: " ".join(words[::-1] * 5)
    }
    settings = LanguageModelSettings(gru.ModelShape(8, 6), shard_tokens=2000)
    scores_df = score_with_language_model(
        documents(spark, texts), F.col("doc_id") <= 0, settings
    )
    ordered_row = collect_by_id(scores_df)[0]
    reversed_row = collect_by_id(scores_df)[-1]
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert ordered_row.perplexity < 2 < 13 < reversed_row.perplexity


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rows_by_id = collect_by_id(queries.language_model_scores(spark, sf_dir))
    assert_counts(
        rows_by_id,
        dict(docs_df.collect()),
        lambda i: zlib.crc32(str(i).encode()) % 7 == 2,
    )
    held_out = [row for row in rows_by_id.values() if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.1


def test_handles_edge_case_rows(spark):
    held_out = F.when(F.col("doc_id") == 4, True)
    rows_by_id = collect_by_id(
        score_with_language_model(make_edge_case_documents(spark), held_out)
    )
    assert_counts(rows_by_id, EDGE_CASE_TEXTS, lambda doc_id: doc_id == 4)


def test_handles_empty_training_set(spark):
    texts = {1: "a b", 2: None}
    rows_by_id = collect_by_id(
        score_with_language_model(documents(spark, texts), F.lit(True))
    )
    assert_counts(rows_by_id, texts, lambda doc_id: True)


def test_handles_empty_input(spark):
    assert score_with_language_model(documents(spark, {}), F.lit(False)).isEmpty()
