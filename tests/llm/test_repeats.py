"""Test passage deduplication against a brute-force search over all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinfold.llm.arrays import concat_ranges
from pinfold.llm.recompression import anchor_windows, compute_signatures
from pinfold.llm.repeats import remove_repeats
from pinfold.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    strings,
    table,
    get_ngrams,
    tokenize,
)
from tests.support import to_multiset, records


def brute_force_repeats(rows, window_size):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in get_ngrams(tokenize(text), window_size):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = tokenize(text)
        windows = get_ngrams(words, window_size) if doc_id is not None else []
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if first_doc_ids[window] < doc_id
            for offset in range(window_size)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), tuple(
            sorted(removed_positions)
        ), remaining_words


@given(
    st.lists(st.text("abc", max_size=80), max_size=4),
    st.integers(2, 30),
    st.integers(0, 8),
)
@settings(deadline=None, max_examples=300)
def test_each_window_has_one_content_defined_anchor(texts, size, depth):
    texts = [*texts, *(text[1:] + other for text in texts for other in texts)]
    words = Words.split(strings([" ".join(text) for text in texts]))
    result = anchor_windows(
        words.fingerprints(), words.window_starts(size), size, depth
    )
    assert (
        concat_ranges(result.first, result.last - result.first + 1).tolist()
        == words.window_starts(size).tolist()
    )
    letters, anchors = "".join(texts), {}
    for first, last, position, anchor in zip(*result):
        for start in range(first, last + 1):
            assert anchors.setdefault(
                letters[start : start + size], (position - start, anchor)
            ) == (position - start, anchor)


@given(st.text("abc", min_size=1, max_size=25), st.integers(0, 8))
@settings(deadline=None)
def test_signatures_are_equal_iff_passages_are_equal(text, depth):
    text = f"{text}a{text[1:]}"
    starts, ends = np.triu_indices(len(text) + 1, 1)
    symbols, sizes = compute_signatures(
        Words.split(strings([" ".join(text)])).fingerprints(), starts, ends, depth
    )
    signatures = [part.tobytes() for part in np.split(symbols, np.cumsum(sizes)[:-1])]
    passages = [text[start:end] for start, end in zip(starts, ends)]
    assert (
        len(set(zip(passages, signatures)))
        == len(set(passages))
        == len(set(signatures))
    )


def test_anchors_in_prose_are_sparse_and_mostly_unique():
    words = Words.split(strings([generate_text(random.Random(0), 20_000)]))
    anchors = anchor_windows(
        words.fingerprints(), words.window_starts(50), 50, 4
    ).anchor
    assert len(anchors) < len(words) / 12 and len(set(anchors.tolist())) > 0.98 * len(
        anchors
    )


@pytest.mark.parametrize(
    ("size", "depth", "dictionary"),
    [(50, 4, False), (4, 4, False), (50, 2, True), (4, 1, True)],
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    session, size, depth, dictionary
):
    rng = random.Random(size)
    source = generate_text(rng, 400)
    boilerplate = generate_text(rng, 70)
    long_text = generate_text(rng, 350_000)
    excerpts = [
        " ".join(source.split()[start : start + n])
        for start in (0, 33, 349)
        for n in (size - 1, size, size + 1)
    ]
    texts = [
        source,
        *(
            f"{generate_text(rng, 60)}\n{excerpt}\t{generate_text(rng, 5)}"
            for excerpt in excerpts
        ),
        *excerpts,
        *(apply_random_edits(rng, source, n_edits) for n_edits in (0, 1, 3, 8, 20)),
        *(
            f"{generate_text(rng, rng.randrange(30))} {boilerplate} {generate_text(rng, rng.randrange(30))}"
            for _ in range(40)
        ),
        *(
            " ".join(rng.choices(["a", "a", "a", "b", "a b " * 30], k=40))
            for _ in range(20)
        ),
        source.upper(),
        f"{generate_text(rng, 60)} " * 3,
        long_text,
        long_text[-2000:],
        *EDGE_CASE_TEXTS * 2,
    ]
    null_id_text = generate_text(rng, 80)
    duplicate_text = generate_text(rng, 80)
    rows = [
        *enumerate(texts, -3),
        (None, source),
        (None, null_id_text),
        (900, null_id_text),
        (901, duplicate_text),
        (901, duplicate_text),
    ]
    rows += [(902, source), (902, source), (902, generate_text(rng, 400))]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(
                position
                for span in row["removed"]
                for position in range(span["start"], span["end"])
            ),
            tuple(tokenize(row["text"])),
        )
        for row in records(
            remove_repeats(table(session, rows), size, depth, dictionary)
        )
    ]
    assert to_multiset(actual) == to_multiset(list(brute_force_repeats(rows, size)))


def test_preserves_whitespace_in_remaining_text(session):
    rows = [(1, "b c d"), (2, " a\n\nb  c d\te\n"), (3, None), (4, "x  b c d")]
    assert to_multiset(
        remove_repeats(table(session, rows), window=3), "doc_id", "text"
    ) == to_multiset([(1, "b c d"), (2, " a\n\ne\n"), (3, None), (4, "x  ")])


@pytest.mark.parametrize("dictionary", [False, True])
@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_table_has_no_repeats(session, rows, dictionary):
    result = remove_repeats(table(session, rows), depth=1, dictionary=dictionary)
    assert to_multiset(result, "doc_id", "text") == to_multiset(rows)
