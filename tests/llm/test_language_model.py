"""Test the hidden Markov model against brute-force sums over all state paths and on held-out text."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from pinfold.llm.hmm import ExpectedCounts, HiddenMarkovModel
from pinfold.llm.language_model import (
    N_SHARED_SYMBOLS,
    tokens_to_symbols,
    train_language_model,
)
from pinfold.llm.untied_model import PRIOR_TOKENS, train_untied_model
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, strings, table, tokenize
from tests.support import records

SEQUENCES = [[0, 1, 3], [2], [3, 3, 0, 1, 2], [1, 0, 0]]


@pytest.fixture
def small_model():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel.from_counts(
        ExpectedCounts(rng.random(3), rng.random((3, 3)), rng.random((4, 3)))
    )


def enumerate_state_paths(model, symbols):
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            model.transitions[transition] for transition in zip(path, path[1:])
        )
        yield path, model.initial[path[0]] * transition_prob * model.emissions[
            symbols, path
        ].prod()


def flatten_sequences(sequences):
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


@pytest.mark.parametrize("piece_length", [1, 2, 3, 1024])
def test_likelihoods_and_expected_counts_match_brute_force(small_model, piece_length):
    expected = ExpectedCounts(*map(np.zeros_like, small_model))
    likelihoods = []
    for symbols in SEQUENCES:
        likelihoods.append(
            sum(prob for _, prob in enumerate_state_paths(small_model, symbols))
        )
        for path, prob in enumerate_state_paths(small_model, symbols):
            expected.initial[path[0]] += prob / likelihoods[-1]
            for transition in zip(path, path[1:]):
                expected.transitions[transition] += prob / likelihoods[-1]
            np.add.at(expected.emissions, (symbols, path), prob / likelihoods[-1])
    assert small_model.log10_likelihoods(
        *flatten_sequences(SEQUENCES), piece_length
    ) == pytest.approx(np.log10(likelihoods))
    for actual, reference in zip(
        small_model.expected_counts(*flatten_sequences(SEQUENCES), piece_length),
        expected,
    ):
        assert actual == pytest.approx(reference)


@pytest.mark.parametrize("piece_length", [7, 1024])
def test_chunking_long_sequences_preserves_expected_counts(small_model, piece_length):
    sticky_hmm = small_model._replace(
        transitions=np.full((3, 3), 1e-6) + (1 - 3e-6) * np.eye(3)
    )
    sequences = flatten_sequences(
        [
            np.random.default_rng(size).integers(0, 4, size)
            for size in (5000, 1, 1025, 30)
        ]
    )
    for chunked, unchunked in zip(
        *(
            sticky_hmm.expected_counts(*sequences, length)
            for length in (piece_length, 5000)
        )
    ):
        assert chunked == pytest.approx(unchunked)


def test_em_iterations_never_decrease_likelihood(small_model):
    history = []
    for _ in range(8):
        history.append(
            small_model.log10_likelihoods(*flatten_sequences(SEQUENCES)).sum()
        )
        small_model = HiddenMarkovModel.from_counts(
            small_model.expected_counts(*flatten_sequences(SEQUENCES))
        )
    assert history == sorted(history)


def generate_bilingual_texts(rng, n_texts):
    """Yield texts that each use one of two vocabularies and end with a few rare words."""
    for _ in range(n_texts):
        prefix = rng.choice("Xy")
        yield " ".join(
            f"{prefix}{int(rng.expovariate(0.2))}" for _ in range(60)
        ) + " " + generate_text(rng, 3)


@pytest.fixture(scope="module")
def training_texts():
    return [*generate_bilingual_texts(random.Random(0), 150), *EDGE_CASE_TEXTS * 2]


@pytest.fixture(scope="module")
def model(session, training_texts):
    documents = table(session, list(enumerate(training_texts)))
    return train_language_model(documents, states=4, common_tokens=30, piece_tokens=50)


def test_scores_match_unigram_counts_and_forward_algorithm(
    session, model, training_texts
):
    def tokenize_with_eos(text):
        return [*tokenize(text, lower=True), ""]

    counts = Counter(
        token for text in training_texts for token in tokenize_with_eos(text)
    )
    fitted = model.task_model
    texts = [
        *training_texts[:5],
        *generate_bilingual_texts(random.Random(1), 5),
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 30_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    scored = records(model.score(table(session, rows)))
    assert Counter(row["doc_id"] for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        tokens = tokenize_with_eos(texts[row["doc_id"] or 0])
        state_probs, score = fitted.hmm.initial, 0.0
        for token, symbol in zip(
            tokens, tokens_to_symbols(strings(tokens), fitted.own_symbols)
        ):
            state_probs = (
                state_probs
                * fitted.hmm.emissions[symbol]
                * (counts[token] + 0.1)
                / fitted.symbol_totals[symbol]
            )
            score = score + math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ fitted.hmm.transitions
        base_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row["train_tokens"], row["base_score"], row["score"]) == pytest.approx(
            (counts.total(), base_score, score)
        )


def test_token_probabilities_sum_to_one_per_state(model):
    vocabulary = model.vocabulary.toArrow()
    fitted = model.task_model
    symbols = [
        *tokens_to_symbols(vocabulary["token"].combine_chunks(), fitted.own_symbols),
        *range(N_SHARED_SYMBOLS),
    ]
    token_probs = (
        np.append(vocabulary["n"], np.zeros(N_SHARED_SYMBOLS)) + 0.1
    ) / fitted.symbol_totals[symbols]
    assert token_probs @ fitted.hmm.emissions[symbols] == pytest.approx(np.ones(4))


def test_hmm_beats_unigram_baseline_on_unseen_text_and_penalizes_mixed_vocabularies(
    session, model
):
    rng = random.Random(3)
    texts = list(generate_bilingual_texts(rng, 30))
    mixed_texts = [
        " ".join(rng.choice("xy") + word[1:] for word in text.split()[:60])
        for text in texts
    ]
    scored = (
        model.score(table(session, list(enumerate(texts + mixed_texts))))
        .toPandas()
        .sort_values("doc_id")
    )
    gain = ((scored.score - scored.base_score) / scored.n_tokens).to_numpy()
    assert gain[:30].mean() > 0.15 and gain[:30].min() > gain[30:].max()


def test_chunk_size_does_not_affect_learned_parameters(session, model, training_texts):
    documents = table(session, list(enumerate(training_texts)))
    unchunked_model = train_language_model(
        documents, states=4, common_tokens=30, piece_tokens=10_000
    )
    for actual, expected in zip(model.task_model.hmm, unchunked_model.task_model.hmm):
        np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_untied_model_matches_baum_welch_over_full_vocabulary(session, training_texts):
    documents = table(session, list(enumerate(training_texts)))
    untrained, trained = (
        train_untied_model(documents, states=3, iterations=iterations)
        for iterations in (0, 2)
    )
    vocabulary = untrained.vocabulary.toPandas()
    token_ids = {token: token_id for token_id, token in enumerate(vocabulary.token)}
    prior = np.append(vocabulary.n, 0)[:, None] + 0.1

    def encode(texts):
        return flatten_sequences(
            [
                [
                    token_ids.get(token, len(token_ids))
                    for token in [*tokenize(text, lower=True), ""]
                ]
                for text in texts
            ]
        )

    def build_smoothed_hmm(initial, transitions, emissions):
        emissions = emissions + PRIOR_TOKENS * prior / prior.sum()
        return HiddenMarkovModel.from_counts(
            ExpectedCounts(initial, transitions, emissions)
        )

    reference_hmm = build_smoothed_hmm(
        untrained.chain.initial,
        untrained.chain.transitions,
        np.vstack([*vocabulary.counts, np.zeros(3)]),
    )
    for _ in range(2):
        initial, transitions, emissions = reference_hmm.expected_counts(
            *encode(training_texts)
        )
        reference_hmm = build_smoothed_hmm(initial + 1, transitions + 1, emissions)
    texts = [
        *generate_bilingual_texts(random.Random(1), 5),
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 30_000),
    ]
    scored = (
        trained.score(table(session, list(enumerate(texts))))
        .toPandas()
        .sort_values("doc_id")
    )
    assert scored.score.tolist() == pytest.approx(
        reference_hmm.log10_likelihoods(*encode(texts))
    )
    assert scored.n_known.tolist() == [
        1 + sum(word in token_ids for word in tokenize(text, lower=True))
        for text in texts
    ]


@pytest.mark.parametrize("train", [train_language_model, train_untied_model])
def test_invalid_utf8_bytes_map_to_replacement_character(session, train):
    # The corrupted text is synthetic.
    documents = session.sql("SELECT 1 AS doc_id, string(X'61FF2061FE20C3') AS text")
    (row,) = records(
        train(documents, iterations=0).score(table(session, [(1, "a\ufffd b")]))
    )
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 2, 4)


@pytest.mark.parametrize("train", [train_language_model, train_untied_model])
def test_empty_tables(session, train):
    empty_model = train(table(session, []), iterations=1)
    assert empty_model.score(table(session, [])).isEmpty()
    (row,) = records(empty_model.score(table(session, [(1, "a b")])))
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert (
        -math.inf < row["score"] < 0
        if train is train_language_model
        else row["score"] == pytest.approx(0)
    )
