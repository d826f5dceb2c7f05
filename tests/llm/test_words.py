"""Tests for the array helpers against pure Python reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pinfold.llm.arrays import ngram_fingerprints, batch_slices, span_fingerprints
from pinfold.llm.words import ALPHANUMERIC, Words
from tests.llm.corpus import EDGE_CASE_TEXTS, strings, get_ngrams, tokenize

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("aB1é😀 \n\v\0.", max_size=30)
    | st.sampled_from(EDGE_CASE_TEXTS),
    max_size=6,
)


def have_same_equivalence_classes(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_regex_reference(texts):
    sliced = strings(["skipped", *texts, "skipped"])[1:-1]
    for words, pattern in [
        (Words.split(sliced), r"[^\x20\x09-\x0D]+"),
        (
            Words.split(sliced, ALPHANUMERIC),
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        ),
    ]:
        expected = [tokenize(text, pattern) for text in texts]
        assert words.counts.tolist() == list(map(len, expected))
        assert words.strings().to_pylist() == sum(expected, [])
        assert have_same_equivalence_classes(
            sum(expected, []), words.fingerprints().tolist()
        )


def test_word_fingerprint_depends_on_every_byte():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(80)
        for suffix_len in (0, 1, 70)
    ] + ["a", "a\0", "a\0\0"]
    assert have_same_equivalence_classes(
        words * 2, Words.split(strings([" ".join(words)] * 2)).fingerprints().tolist()
    )


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 9))
@settings(deadline=None)
def test_fingerprints_match_iff_ngrams_are_equal(tokens, size):
    hashes = Words.split(strings([" ".join(tokens)])).fingerprints()
    starts = np.arange(len(get_ngrams(tokens, size)))
    assert have_same_equivalence_classes(
        get_ngrams(tokens, size), ngram_fingerprints(hashes, size).tolist()
    )
    assert have_same_equivalence_classes(
        get_ngrams(tokens, size),
        span_fingerprints(hashes, starts, starts + size).tolist(),
    )


@given(st.lists(st.integers(0, 30)))
@settings(deadline=None)
def test_batches_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in batch_slices(np.array(sizes, np.int64), 10)
    ]
    assert sum(batches, []) == sizes and all(sum(batch[:-1]) < 10 for batch in batches)
