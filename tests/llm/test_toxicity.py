"""Tests for the GRU toxicity classifier: gradients, windowing and accuracy on unseen text."""

import os
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from pinfold.llm import gru, jobs, window_classifier
from pinfold.llm.arrays import GAMMA
from pinfold.llm.toxicity import compute_batch_gradients, train_toxicity
from pinfold.llm.window_classifier import ForwardPass
from pinfold.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    strings,
    table,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id long, toxic int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.initial_weights(3, 2, 2, rng).items()
    }
    vectors = rng.normal(size=(5, 3, 4))
    lengths = np.array([5, 1, 3, 5])
    d_output = rng.normal(size=4)
    gradients, d_vectors = gru.backward(
        weights, gru.forward(weights, vectors, lengths)[1], d_output
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (vectors, d_vectors),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6):
                values[index] += delta
                losses.append(gru.forward(weights, vectors, lengths)[0] @ d_output)
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            )


@pytest.mark.parametrize("n_words", [1, 31, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(n_words):
    windows = window_classifier.build_windows(
        window_classifier.parse(strings([None, "word " * n_words, ""]))
    )
    ends = windows.starts + windows.lengths
    assert (
        windows.counts.tolist() == [0, len(ends), 0]
        and windows.starts[0] == 0
        and ends[-1] == n_words
    )
    assert (windows.starts[1:] < ends[:-1]).all()


@pytest.fixture(scope="module")
def random_weights():
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in window_classifier.initialize_weights(0).items()
    }


def reference_input_vector(word, embeddings):
    def lookup_embedding(key):
        return embeddings[key * int(GAMMA) % 2**64 * len(embeddings) // 2**64]

    padded = f" {word} ".encode()
    ngrams = [
        padded[start : start + size]
        for size in (3, 4, 5, 6)
        for start in range(len(padded) - size + 1)
    ]
    char_embedding = np.tanh(
        sum(lookup_embedding(int.from_bytes(ngram, "little")) for ngram in ngrams)
    )
    return np.concatenate(
        [
            lookup_embedding(int(Words.split(strings([word])).fingerprints()[0])),
            char_embedding,
        ]
    )


def reference_hidden_states(vectors, weights, direction):
    state = np.zeros(window_classifier.HIDDEN_DIM)
    for vector in vectors:
        input_proj = np.split(
            weights["input"][direction] @ vector
            + weights["gate_bias"][direction, :, 0],
            3,
        )
        hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield state


def reference_logit(text, weights):
    vectors = [
        reference_input_vector(word, weights["table"])
        for word in re.findall(r"\w+", text.lower())
    ]
    total = 0
    last_start = max(len(vectors) - 32, 0)
    for start in {*range(0, last_start, 24), last_start}:
        window = vectors[start : start + 32]
        backward_states = list(reference_hidden_states(window[::-1], weights, 1))[::-1]
        states = np.hstack(
            [list(reference_hidden_states(window, weights, 0)), backward_states]
        )
        attention = np.exp(
            [weights["query"] @ np.tanh(weights["key"] @ state) for state in states]
        )
        total += (
            np.log1p(
                np.exp(
                    weights["output"] @ (attention @ states / attention.sum())
                    + weights["bias"][0]
                )
            )
            ** 4
        )
    return total**0.25 + weights["offset"][0]


def test_forward_pass_and_pooling_match_reference_implementation(
    random_weights, monkeypatch
):
    monkeypatch.setattr(window_classifier, "WINDOWS_AT_ONCE", 4)
    texts = [
        "A",
        "Ünï, CÖDÉ!",
        *(generate_text(random.Random(size), size) for size in (31, 32, 33, 300)),
    ]
    logits, _ = ForwardPass(strings(texts), random_weights).classify()
    assert logits == pytest.approx(
        [reference_logit(text, random_weights) for text in texts]
    )


def test_gradients_propagate_to_every_window_word_and_character(
    random_weights, monkeypatch
):
    monkeypatch.setattr(window_classifier, "WINDOWS_AT_ONCE", 4)
    rng = np.random.default_rng(2)
    labels = np.array([1, 0, 1, 0])
    texts = strings(
        [
            generate_text(random.Random(0), 400),
            "ka lo ka",
            None,
            generate_text(random.Random(1), 60),
        ]
    )
    forward_pass = ForwardPass(texts, random_weights)
    gradients = forward_pass.gradients(labels)

    def compute_loss(name, perturbation):
        logits, starts = ForwardPass(
            texts, random_weights | {name: random_weights[name] + perturbation}
        ).classify()
        return (np.logaddexp(logits, 0) - labels * logits)[starts >= 0].sum()

    for name, values in random_weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        assert 2 * (gradients[name] * delta).sum() == pytest.approx(
            compute_loss(name, delta) - compute_loss(name, -delta), rel=1e-4
        )
    used_rows = np.unique(
        np.concatenate([forward_pass.parsed.word_rows, *forward_pass.parsed.gram_rows])
    )
    assert np.array_equal(np.flatnonzero(gradients["noise"]), used_rows)


def test_gradients_summed_across_partitions_match_full_batch(session, random_weights):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(random.Random(size), size) for size in range(80)),
    ]
    labels = np.arange(87) % 2
    summed_gradients = compute_batch_gradients(
        table(session, list(zip(texts, labels)), "text string, label int"),
        random_weights,
    )
    for name, gradient in (
        ForwardPass(strings(texts), random_weights).gradients(labels).items()
    ):
        np.testing.assert_allclose(summed_gradients[name], gradient, atol=1e-9)


def insert_insults(rng, text):
    # The insults are synthetic: either a fixed word or a random word with a fixed prefix.
    words = text.split()
    for _ in range(2):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["Grumbo!", f"zorg{generate_text(rng, 1)}"]),
        )
    return " ".join(words)


def generate_labelled_texts(rng, n_texts):
    clean_texts = [generate_text(rng, rng.randint(5, 150)) for _ in range(n_texts)]
    return [
        (insert_insults(rng, text), 1) if index % 4 == 0 else (text, 0)
        for index, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(session):
    rng = random.Random(3)
    near_duplicate_source = insert_insults(rng, generate_text(rng, 200))
    examples = [
        *generate_labelled_texts(rng, 400),
        *((apply_random_edits(rng, near_duplicate_source, 1), 1) for _ in range(150)),
    ]
    examples += [(text, 0) for text in EDGE_CASE_TEXTS]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    return train_toxicity(
        table(session, [*rows, rows[0], (None, "no id")]),
        table(session, labels, LABELS_SCHEMA),
    )


def test_generalizes_to_unseen_texts_and_insult_variants(session, model):
    examples = generate_labelled_texts(random.Random(4), 200)
    scored_df = model.score(
        table(session, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    )
    predicted = scored_df.toPandas().sort_values("doc_id").score.to_numpy() >= 0.5
    assert np.mean(predicted == [label for _, label in examples]) >= 0.98


def test_detects_toxicity_at_end_of_long_text_without_flagging_clean_text(
    session, model
):
    long_text = generate_text(random.Random(5), 350_000)
    rows = [(1, long_text), (2, f"{long_text} grumbo zorgka")]
    clean, toxic = model.score(table(session, rows)).orderBy("doc_id").collect()
    assert (
        clean.score < 0.5 <= toxic.score
        and toxic.worst_window >= 350_000 - window_classifier.WINDOW_WORDS
    )


def test_worst_window_ties_resolve_to_first_window(session, model):
    text = "ka " * 48 + ("ka " * 12 + "grumbo " + "ka " * 35) * 3 + "ka " * 48
    assert model.score(table(session, [(1, text)])).first().worst_window == 48


def test_held_out_roc_auc_depends_on_learned_embeddings(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents_df = jobs.read_documents(spark, data_dir)
    held_out_df = documents_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    ).where(jobs.is_held_out(5))
    trained_model = jobs.fit_toxicity_model(documents_df, data_dir)

    def compute_roc_auc(classifier):
        scored = held_out_df.select(
            "toxic", classifier.judge(held_out_df.text).score.alias("score")
        ).toPandas()
        return (
            scored.score.rank()[scored.toxic == 1].mean() - (scored.toxic.sum() + 1) / 2
        ) / sum(scored.toxic == 0)

    assert compute_roc_auc(trained_model) > 0.95
    assert (
        compute_roc_auc(
            replace(
                trained_model,
                weights=trained_model.weights
                | {"table": 0 * trained_model.weights["table"]},
            )
        )
        < 0.6
    )


def test_edge_case_rows_are_scored_and_preserved(session, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ka lo", "en", "a"),
        (None, "ka lo", "en", "a"),
    ]
    scores = (
        model.score(table(session, clean_rows)).toPandas().sort_values("doc_id").score
    )
    assert (
        len(scores) == len(clean_rows)
        and (scores[:3] == 0).all()
        and scores.between(0, 1).all()
    )
    input_df = table(session, [*clean_rows, (50, "ka grumbo lo zorgmi")])
    assert model.drop_toxic(input_df).columns == input_df.columns
    assert to_multiset(model.drop_toxic(input_df)) == to_multiset(
        table(session, clean_rows)
    )
    assert model.score(table(session, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "labels", "score"), [([], [], 0.0), ([(1, "ka lo")], [(1, 1)], 1.0)]
)
def test_falls_back_to_base_rate_without_both_classes(session, rows, labels, score):
    untrained_model = train_toxicity(
        table(session, rows), table(session, labels, LABELS_SCHEMA)
    )
    assert to_multiset(
        untrained_model.score(table(session, [(1, "mi"), (2, None)])), "doc_id", "score"
    ) == to_multiset([(1, score), (2, 0)])
