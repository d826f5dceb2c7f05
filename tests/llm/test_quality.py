"""Test quality metrics against pure Python, sketches against exact quantiles, and per-group outlier thresholds."""

import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pytest

from pinfold.llm import sketches
from pinfold.llm.quality import METRICS, SIGNALS, evaluate_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, get_ngrams, tokenize
from tests.support import to_multiset, frame, records


def reference_measures(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigram_counts = Counter(get_ngrams(words, 3))
    repeated = {
        start + offset
        for start, trigram in enumerate(get_ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_metrics_match_reference(session):
    rng = random.Random(4)
    passage = " ".join(f"w{number}" for number in range(15))
    texts = [
        "".join(rng.choices(["a ", "b ", "é#", "\n", "\r\n", " ", "<|>"], k=n))
        for n in range(0, 400, 7)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 350_000),
        *(f"{passage} {passage} {generate_text(rng, n)}" for n in (19, 20, 29, 30)),
    ]
    rows = [*enumerate(texts), (None, texts[9]), (9, texts[9])]
    verdicts = evaluate_quality(table(session, rows)).toArrow()
    assert to_multiset(verdicts, "doc_id", *METRICS, "base_failed") == to_multiset(
        [(doc_id, *reference_measures(text)) for doc_id, text in rows]
    )
    assert (True, True) not in to_multiset(verdicts, "base_failed", "kept")


def test_merged_sketches_approximate_exact_quantiles(session):
    values = np.append(
        np.random.default_rng(0).lognormal(sigma=3, size=3000), np.zeros(500)
    )
    df = frame(
        session,
        "whole int, part int, x double",
        [(0, i % 7, x) for i, x in enumerate([*values, None])],
    )
    merged = sketches.merge(sketches.sketch(df, ["whole", "part"], "x"), ["whole"])
    (estimates,) = records(
        sketches.estimate_quantiles(merged, ["whole"], low=0.1, middle=0.5, high=0.99)
    )
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert estimates["n"] == len(values)
    assert [estimates["low"], estimates["middle"], estimates["high"]] == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_outliers_are_detected_per_language_and_source(session):
    rng = random.Random(5)

    def make_prose():
        return generate_text(rng, 120)

    def make_tabular_text():
        return re.sub(r"((?:\S+ ){3})", r"\1| ", make_prose())

    def make_compound_text():
        return re.sub(r"(\S+) (\S+) (\S+)", r"\1\2\3", generate_text(rng, 360))

    group_specs = [(make_prose, "en", "news")] * 4 + [
        (make_tabular_text, "en", "tables"),
        (make_compound_text, "de", None),
    ]
    baseline_rows = [
        (0, make_text(), lang, source)
        for make_text, lang, source in group_specs
        for _ in range(40)
    ]
    cases = {
        (1, make_tabular_text(), "en", "news"): "symbols",
        (2, make_tabular_text(), "en", "tables"): None,
        (3, make_compound_text(), "en", "news"): "word_length",
        (4, make_compound_text(), "de", "tiny"): None,
        (5, make_prose(), "de", None): "word_length",
        (6, make_prose().upper(), None, None): "capitals",
        (7, make_prose(), None, None): None,
        (8, make_prose() + "\nmenu" * 9, "en", "news"): "duplicate_lines",
        (9, f"menu\nhome\n{make_prose()}\nmenu\nhome", "en", "news"): None,
    }
    verdicts = records(
        evaluate_quality(table(session, [*baseline_rows, *cases]), min_documents=30)
    )
    reasons = {row[0]: reason for row, reason in cases.items()}
    for row in verdicts:
        reason = reasons.get(row["doc_id"])
        assert (
            row["kept"]
            if reason is None
            else reason in row["outliers"] and not row["kept"]
        )


def reference_signals(text):
    n_words, n_chars, n_symbols, n_dup_lines, n_repeated, _ = reference_measures(text)
    n_lines = sum(bool(tokenize(line)) for line in text.split("\n"))
    char_classes = (string.ascii_uppercase, string.digits, string.punctuation)
    char_ratios = [
        sum(char in char_class for char in text) / n_chars
        for char_class in char_classes
    ]
    return (
        n_chars / n_words,
        n_symbols / n_words,
        *char_ratios,
        n_dup_lines / (n_lines + 5),
        n_repeated / n_words,
    )


def test_verdicts_match_reference_iqr_thresholds_per_group(session):
    rng, rows = random.Random(6), []
    for doc_id in range(300):
        noise = rng.choice(
            [" # ", " LOUD ", " 2025 ", ", ", "\nmenu\n", "x" * 9, " y "]
        )
        noise_rate = (doc_id % 10 / 10) ** 4
        text = "".join(
            f" {word}" + noise * (rng.random() < noise_rate)
            for word in generate_text(rng, 70).split()
        )
        lang = rng.choice(["en"] * 12 + ["de"] * 4 + [None])
        source = rng.choice(["a"] * 8 + ["b", None])
        rows.append((doc_id, text, lang, source))
    valid_rows = [row for row in rows if not reference_measures(row[1])[-1]]
    signals = {row[0]: reference_signals(row[1]) for row in valid_rows}

    def is_within_thresholds(row):
        groups = (
            [signals[other[0]] for other in valid_rows if other[2:end] == row[2:end]]
            for end in (4, 3, 2)
        )
        quartiles = np.quantile(
            next(group for group in groups if len(group) >= 30),
            [0.25, 0.75],
            0,
            method="inverted_cdf",
        )
        buckets = np.ceil(
            np.log(np.maximum(quartiles, 1e-300))
            / np.log(sketches.BUCKET_GROWTH_FACTOR)
        )
        q1, q3 = (
            2
            * sketches.BUCKET_GROWTH_FACTOR**buckets
            / (sketches.BUCKET_GROWTH_FACTOR + 1)
        )
        margin = 2 * np.maximum(q3 - q1, [signal.noise for signal in SIGNALS.values()])
        return (signals[row[0]] <= q3 + margin).all() and signals[row[0]][0] >= (
            q1 - margin
        )[0]

    expected = [
        (row[0], row in valid_rows and is_within_thresholds(row)) for row in rows
    ]
    assert 30 < sum(not is_kept for _, is_kept in expected) < 150
    assert to_multiset(
        evaluate_quality(table(session, rows), reach=2, min_documents=30),
        "doc_id",
        "kept",
    ) == to_multiset(expected)


def test_value_exactly_at_threshold_is_not_an_outlier(session):
    words = ["".join(letters) for letters in product("abcde", "fghij", "klmn")]
    rows = [
        (n_symbols, "#" * n_symbols + " ".join(words))
        for n_symbols in [0] * 20 + [4, 5]
    ]
    verdicts = evaluate_quality(table(session, rows), reach=2).where("doc_id > 0")
    assert to_multiset(verdicts, "doc_id", "outliers") == to_multiset(
        [(4, ()), (5, ("symbols",))]
    )


def test_empty_table_has_no_verdicts(session):
    assert evaluate_quality(table(session, [])).isEmpty()
