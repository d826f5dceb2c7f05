"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from pinfold.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from pinfold.llm.shingles import build_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    get_ngrams,
    tokenize,
)
from tests.support import to_multiset, frame


def shingles(text, size):
    words = tokenize(text, lower=True)
    return frozenset(get_ngrams(words, min(size, len(words))) if words else ())


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_similar_pairs(sets, threshold_percent):
    sizes = {
        (a, b): (len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if x & y
    }
    return {
        pair: intersection / union
        for pair, (intersection, union) in sizes.items()
        if 100 * intersection >= threshold_percent * union
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    base_text = generate_text(rng, 150)
    common_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    chain_words = generate_text(rng, 400).split()
    numbered_words = [f"w{i}" for i in range(23)]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(80)),
        # Sliding windows, each similar only to its neighbours.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{common_prefix} {generate_text(rng, rng.randrange(12))}"
            for _ in range(40)
        ),
        # An overlap of 17 of 20 shingles is exactly at the 0.85 threshold.
        *(
            " ".join(f"{pair_id}{word}" for word in numbered_words[:n])
            for pair_id, short_length in enumerate([20, 19])
            for n in (23, short_length)
        ),
        *(" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(40)),
        *[
            long_text,
            apply_random_edits(rng, long_text, 100),
            "One two",
            "one\nTWO",
            "one two three",
            "É",
            "é",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, base_text),
        (None, "alone"),
        (7, texts[7]),
        (8, "another text of one id"),
    ]


def test_groups_match_brute_force_connected_components(session, rows):
    sets = {index: shingles(text, 4) for index, (_, text) in enumerate(rows)}
    roots = find_component_roots(sets, brute_force_similar_pairs(sets, 85))

    def get_component_min_id(index):
        ids = [rows[other][0] for other in sets if roots[other] == roots[index]]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc_id, len(sets[index]), get_component_min_id(index))
        for index, (doc_id, _) in enumerate(rows)
    ]
    assert to_multiset(
        find_similar_groups(table(session, rows), shingle_words=4, similarity=0.85)
    ) == to_multiset(expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(session, rows):
    texts_by_id = dict(rows[:-4])
    set_ids = {
        shingles(text, 2): doc_id for doc_id, text in reversed(texts_by_id.items())
    }
    expected_pairs = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in set_ids.items()}, 50
    )
    pairs_df, members_df = find_similar_pairs(
        table(session, list(texts_by_id.items())),
        shingle_words=2,
        similarity=0.5,
        fragments=3,
    )
    assert to_multiset(pairs_df) == to_multiset(
        [
            (*sorted(pair), float(f"{similarity:.9g}"))
            for pair, similarity in expected_pairs.items()
        ]
    )
    expected_members = [
        (doc_id, set_ids[shingles(text, 2)] if tokenize(text) else doc_id)
        for doc_id, text in texts_by_id.items()
    ]
    assert to_multiset(members_df) == to_multiset(expected_members)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(session):
    rng = random.Random(1)
    first_text = generate_text(rng, 200)
    second_text = generate_text(rng, 200)
    expected = [
        (3, first_text, "en", "a"),
        (5, second_text, None, None),
        (5, "same id", "de", "b"),
        (6, None, "en", "a"),
    ]
    expected += [(7, None, "en", "a"), (None, "no id", "en", "a")]
    input_df = table(
        session,
        [
            *expected,
            (4, apply_random_edits(rng, first_text, 2), "en", "b"),
            (None, first_text),
            expected[1],
            (9, f"{second_text} "),
        ],
    )
    result_df = drop_near_duplicates(input_df, similarity=0.3)
    assert result_df.columns == input_df.columns and to_multiset(
        result_df
    ) == to_multiset(table(session, expected))


def test_empty_input_returns_no_groups(session):
    assert find_similar_groups(table(session, [])).isEmpty()


def test_shingle_sets_are_independent_of_row_order_for_task_retries(session, rows):
    def collect_shingle_sets(ordered_rows):
        texts_df = frame(session, "doc_id long, text string", ordered_rows).selectExpr(
            "*", "xxhash64(text) AS variant"
        )
        sets = build_shingle_sets(texts_df.repartition(3, "variant"), 4)
        return to_multiset(sets.members), to_multiset(
            sets.shared.selectExpr("node", "sort_array(shingles)")
        )

    assert collect_shingle_sets(rows) == collect_shingle_sets(rows[::-1])
