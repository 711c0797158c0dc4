import zlib
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from fleetfolio.llm import gru, plans
from fleetfolio.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    lower_ascii,
    generate_text,
    read_table_rows,
    split_words,
)

# Keep broadcast_words low so that most word counts are looked up through the join.
SMALL_SETTINGS = LanguageModelConfig(
    width=8, classes=4, class_size=8, shapes=4, passes=2, broadcast_words=40
)


def tokenize(text):
    return [*split_words(lower_ascii(text)), ""]


def assert_counts_are_exact(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    for row in rows:
        tokens = tokenize(row["text"])
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
        assert -np.inf < row["score"] < 0
    return counts.total()


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    initial_weights = gru.init_weights(np.ones(12), classes=3, width=4)
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }


def reference_log_likelihood(weights, symbols):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, log_likelihood = np.zeros(4), 0.0
    for prev_symbol, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
        input_proj = (
            weights["input"] @ weights["embedding"][prev_symbol] + weights["bias"][:, 0]
        )
        hidden_proj = weights["recurrent"] @ state
        update, reset = np.split(1 / (1 + np.exp(-input_proj[:8] - hidden_proj[:8])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[8:] + reset * hidden_proj[8:]
        )
        class_idx, member_idx = divmod(symbol, 4)
        log_likelihood += log_softmax(weights["classes"] @ [*state, 1])[class_idx]
        log_likelihood += log_softmax(weights["members"][class_idx] @ [*state, 1])[
            member_idx
        ]
    return log_likelihood


def test_batched_scoring_matches_sequential_reference(weights):
    rng = np.random.default_rng(2)
    documents = [
        [*rng.integers(1, 12, size), gru.END_SYMBOL]
        for size in (3, 0, 5000, 40, 40, 0, 700)
    ]
    expected = [reference_log_likelihood(weights, symbols) for symbols in documents]
    assert gru.log_likelihoods(weights, np.concatenate(documents)) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 12, (7, 5))
    state = rng.normal(0, 0.5, (4, 5))
    symbols[3, 1] = gru.END_SYMBOL
    window = symbols[:-1], symbols[1:], state
    _, gradients, _ = gru.compute_window_gradients(weights, *window)
    for name, values in weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        loss_plus, loss_minus = (
            gru.compute_window_gradients(
                {**weights, name: values + sign * delta}, *window
            )[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-5
        )


def test_counts_are_exact_for_edge_case_rows(spark):
    training_rows = [*EDGE_CASE_ROWS, (1, "Mixed CASE mixed case É é")]
    model = train_language_model(
        create_documents_df(spark, training_rows), SMALL_SETTINGS
    )
    rows = [*training_rows, (2, "never seen, but one"), (3, generate_text("new", 50))]
    result = collect_and_check_passthrough(
        score_documents(create_documents_df(spark, rows), model)
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert (
        assert_counts_are_exact(result, [text for _, text in training_rows])
        == model.tokens
    )


def test_learns_word_order(spark):
    words = "do re mi fa so la ti".split() * 6
    training_rows = [
        (doc_id, " ".join([*words, generate_text(doc_id, 2)])) for doc_id in range(600)
    ]
    model = train_language_model(
        create_documents_df(spark, training_rows), SMALL_SETTINGS
    )
    rows = [(1, " ".join(words)), (2, " ".join(Random(0).sample(words, len(words))))]
    ordered, shuffled = (
        score_documents(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 < 10 < shuffled.perplexity


def test_empty_tables(spark):
    model = train_language_model(create_documents_df(spark, []), SMALL_SETTINGS)
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    assert_counts_are_exact(
        collect_and_check_passthrough(
            score_documents(create_documents_df(spark, EDGE_CASE_ROWS[:5]), model)
        ),
        [],
    )


def test_plan_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    result = plans.language_model_scores(spark, sample_dir).collect()
    rows = [{**row.asDict(), "text": texts[row.doc_id]} for row in result]
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in result
    )
    token_count = assert_counts_are_exact(
        rows, [row["text"] for row in rows if not row["held_out"]]
    )
    assert {row.train_tokens for row in result} == {token_count}
    held_out = [row for row in result if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
