"""Test benchmark contamination detection against a brute-force sliding-window search."""

import math
import random

import pytest

from pinfold.llm.contamination import MatchConfig, drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    get_ngrams,
    tokenize,
)
from tests.support import to_multiset, records

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def contains(doc_window, window, containment):
    shingles = [
        get_ngrams(words, min(len(window), 4)) for words in (doc_window, window)
    ]
    return sum(a == b for a, b in zip(*shingles)) >= math.ceil(
        containment * len(shingles[0])
    )


def brute_force_contamination(rows, items, containment):
    windows = [
        (item_id, window)
        for item_id, text in items
        if (words := tokenize(text, WORD_PATTERN, lower=True))
        for window in set(get_ngrams(words, min(len(words), 10)))
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_ids = (
            tokenize(text, WORD_PATTERN, lower=True),
            set(),
            set(),
        )
        for item_id, window in windows:
            for start, doc_window in enumerate(get_ngrams(words, len(window))):
                if not set(window).isdisjoint(doc_window) and contains(
                    doc_window, window, containment
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(hit_positions)
        ), tuple(sorted(map(str, matched_ids - {None})))


MATCHING_CONFIGS = {
    "exact": MatchConfig(),
    "loose": MatchConfig(containment=0.4),
    "blocks": MatchConfig(block_bytes=400),
    "joined": MatchConfig(block_bytes=1),
    "joined loosely": MatchConfig(containment=0.4, block_bytes=1),
}


@pytest.mark.parametrize("matching", MATCHING_CONFIGS.values(), ids=MATCHING_CONFIGS)
def test_hits_match_brute_force_search(session, matching):
    rng = random.Random(9)
    question = generate_text(rng, 25)
    other_question = generate_text(rng, 12)
    items = [
        (2, question),
        (10, question),
        (10, question),
        (3, other_question),
        (4, "Short one!"),
        (5, "x"),
        (6, "a " * 14),
    ]
    items += [(7, None), (8, "?!"), (None, "no id at all"), (3, "one id twice")]
    nine_gram, ten_gram = (" ".join(question.split()[3 : 3 + n]) for n in (9, 10))
    texts = [
        *(
            f"{generate_text(rng, rng.randrange(9))} {apply_random_edits(rng, question, n)} {generate_text(rng, n)}"
            for n in range(6)
        ),
        *[
            nine_gram,
            question.split()[12],
            ten_gram,
            ten_gram.replace(" ", ",\n").replace("a", "A"),
            ten_gram.upper(),
            f"{ten_gram} {other_question}",
        ],
        *[
            "short",
            "one",
            "a SHORT-one, no id at all; one id twice",
            "a " * 9,
            *EDGE_CASE_TEXTS,
        ],
    ]
    rows = [*enumerate(texts), (None, ten_gram), (0, texts[0])]
    hits_df = find_contamination(
        table(session, rows), table(session, items, BENCHMARK_SCHEMA), matching
    )
    actual = [
        (
            *(row[name] for name in ("doc_id", "n_words", "n_hit")),
            tuple(
                position
                for span in row["spans"]
                for position in range(span["start"], span["end"])
            ),
            tuple(row["items"]),
        )
        for row in records(hits_df)
    ]
    assert to_multiset(actual) == to_multiset(
        list(brute_force_contamination(rows, items, matching.containment))
    )


@pytest.mark.parametrize("way", ["exact", "joined"])
def test_drops_long_document_with_trailing_hit_and_preserves_clean_rows(session, way):
    rng = random.Random(1)
    question = generate_text(rng, 10)
    long_text = generate_text(rng, 400_000)
    clean_rows = [
        (1, long_text, "en", None),
        (2, None, None, "a"),
        (2, None, None, "a"),
        (None, ""),
    ]
    input_df = table(session, [*clean_rows, (3, f"{long_text} {question}")])
    result_df = drop_contaminated(
        input_df,
        table(session, [(1, question)], BENCHMARK_SCHEMA),
        MATCHING_CONFIGS[way],
    )
    assert result_df.columns == input_df.columns and to_multiset(
        result_df
    ) == to_multiset(table(session, clean_rows))


def test_empty_inputs_return_no_hits(session):
    assert find_contamination(
        table(session, []), table(session, [(1, "a b")], BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        table(session, [(1, "a b")]), table(session, [], BENCHMARK_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset([(1, 2, 0, (), ())])


def test_join_strategy_handles_inputs_without_words(session):
    join_config = MATCHING_CONFIGS["joined"]
    assert find_contamination(
        table(session, []), table(session, [(1, "a b")], BENCHMARK_SCHEMA), join_config
    ).isEmpty()
    result_df = find_contamination(
        table(session, [(1, "a b")]),
        table(session, [(1, "?"), (2, None)], BENCHMARK_SCHEMA),
        join_config,
    )
    assert to_multiset(result_df) == to_multiset([(1, 2, 0, (), ())])
