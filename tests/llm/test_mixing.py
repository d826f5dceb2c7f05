"""Test token allocation against hand-computed budgets, and check that sampling fills them."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pinfold.llm.mixing import Mixture, mix, plan_mixture
from tests.llm.corpus import table
from tests.support import to_multiset

TOKEN_COUNTS = {
    ("en", "blog"): 10,
    ("en", "news"): 1000,
    ("de", "news"): 1000,
    ("en", "novel"): 100,
    ("fr", "novel"): 500,
}
MIXTURE = Mixture(
    weights={("web",): 3, ("web", "en"): 2, ("books", "fr"): 0},
    domains={"novel": "books"},
    default_domain="web",
    max_epochs=2,
)


def make_corpus(session):
    rng, rows = random.Random(0), []
    for leaf, remaining in TOKEN_COUNTS.items():
        while remaining:
            size = min(rng.randint(1, 9), remaining)
            rows.append((len(rows), "word " * size, *leaf))
            remaining -= size
    return table(session, rows)


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        # The blog supplies only 20 of its 100 tokens. English news covers the shortfall; other nodes are unaffected.
        (400, [20, 180, 100, 100, 0]),
        # English and books both reach capacity, so their shortfalls go to German and web respectively.
        (4000, [20, 2000, 1780, 200, 0]),
        (10**12, [20, 2000, 2000, 200, 0]),
        (7, [2, 1, 2, 2, 0]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_first(session, tokens, budgets):
    plan = plan_mixture(make_corpus(session), replace(MIXTURE, tokens=tokens))
    expected = [
        (*leaf, size, budget)
        for (leaf, size), budget in zip(TOKEN_COUNTS.items(), budgets)
    ]
    assert to_multiset(plan, "lang", "source", "tokens", "budget") == to_multiset(
        expected
    )


def test_each_leaf_samples_full_epochs_then_shortest_prefix_that_fills_budget(session):
    def sample_mixture(documents, **overrides):
        rows = mix(
            documents, replace(MIXTURE, **{"tokens": 2600, **overrides})
        ).toPandas()
        return rows.sort_values(["lang", "source", "epoch", "draw"]), set(
            zip(rows.doc_id, rows.epoch)
        )

    rows, sampled_keys = sample_mixture(make_corpus(session))
    budgets = {
        ("en", "blog"): 20,
        ("en", "news"): 1580,
        ("de", "news"): 800,
        ("en", "novel"): 200,
    }
    assert len(sampled_keys) == len(rows) and set(zip(rows.lang, rows.source)) == set(
        budgets
    )
    for leaf, leaf_rows in rows.groupby(["lang", "source"]):
        assert leaf_rows.n_tokens[:-1].sum() < budgets[leaf] <= leaf_rows.n_tokens.sum()
        assert (
            leaf_rows.groupby("epoch").n_tokens.sum()[:-1] == TOKEN_COUNTS[leaf]
        ).all()
    assert (
        sampled_keys
        < sample_mixture(make_corpus(session).repartition(5), tokens=3000)[1]
    )
    assert sampled_keys != sample_mixture(make_corpus(session), seed=1)[1]


def reference_allocation(budget, capacities, weights, path=()):
    """Allocate a budget recursively by weight, redistributing any excess over a node's capacity to its siblings."""
    if len(path) == 3:
        return {path: budget}
    child_capacities = Counter()
    for leaf, capacity in capacities.items():
        child_capacities[leaf[: len(path) + 1]] += capacity * (
            leaf[: len(path)] == path
        )
    allocated = dict.fromkeys(+child_capacities, Fraction())
    while (remaining := budget - sum(allocated.values())) and (
        unfilled := [
            child for child in allocated if allocated[child] < child_capacities[child]
        ]
    ):
        for node in unfilled:
            share = remaining * Fraction(
                weights.get(node, 1),
                sum(weights.get(sibling, 1) for sibling in unfilled),
            )
            allocated[node] = min(allocated[node] + share, child_capacities[node])
    return {
        leaf: share
        for node in allocated
        for leaf, share in reference_allocation(
            allocated[node], capacities, weights, node
        ).items()
    }


@pytest.mark.parametrize("share", [0.6, 2.2])
def test_random_tree_matches_reference_allocation_and_sequential_sampling(
    session, share
):
    rng = random.Random(1)
    domains = {"a": "web", "b": "web", "c": "books", "d": "books", "e": "code"}
    leaves = [
        (domain, lang, source)
        for source, domain in domains.items()
        for lang in ("en", "de", "fr")
    ]
    doc_leaves = rng.choices(leaves, [rng.random() ** 2 for _ in leaves], k=400)
    sizes = [rng.randint(1, 30) for _ in doc_leaves]
    weights = {
        leaf[:depth]: rng.randint(1, 6) for leaf in leaves for depth in (1, 2, 3)
    }
    mixture = Mixture(weights, domains, share=share, max_epochs=3)
    documents = table(
        session,
        [
            (doc_id, "w " * size, *leaf[1:])
            for doc_id, (size, leaf) in enumerate(zip(sizes, doc_leaves))
        ],
    )

    capacities = {
        leaf: 3
        * sum(size for size, doc_leaf in zip(sizes, doc_leaves) if doc_leaf == leaf)
        for leaf in set(doc_leaves)
    }
    budgets = {row[:3]: row[4] for row in to_multiset(plan_mixture(documents, mixture))}
    assert budgets == pytest.approx(
        reference_allocation(round(share * sum(sizes)), capacities, weights), abs=3
    )
    assert sum(budgets.values()) == round(share * sum(sizes))
    expected = []
    for epoch, _, doc_id in sorted(
        to_multiset(
            mix(documents, replace(mixture, share=3)), "epoch", "draw", "doc_id"
        )
    ):
        expected += [(doc_id, epoch)] * (budgets[doc_leaves[doc_id]] > 0)
        budgets[doc_leaves[doc_id]] -= sizes[doc_id]
    assert to_multiset(mix(documents, mixture), "doc_id", "epoch") == to_multiset(
        expected
    )


def test_duplicate_rows_respect_budget_and_output_columns_overwrite_existing_ones(
    session,
):
    duplicates = table(session, [(1, "a b c d e", None, "a")] * 1000)
    documents = duplicates.selectExpr(
        "*", "map('a', 1) AS tags", "0 AS Domain", "'many' AS n_tokens", "'' AS draw"
    )
    for tokens, epochs in ((10, [0, 0]), (5011, [0] * 1000 + [1] * 3)):
        sampled = mix(documents, Mixture(tokens=tokens))
        assert to_multiset(sampled, "domain", "n_tokens", "epoch") == to_multiset(
            [("other", 5, epoch) for epoch in epochs]
        )
    assert sampled.columns == [
        *duplicates.drop("epoch").columns,
        "tags",
        "domain",
        "n_tokens",
        "epoch",
        "draw",
    ]


def test_handles_edge_case_rows_and_column_name_collisions(session):
    eligible_rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "w " * 1_500_000, "en", None),
    ]
    documents = table(
        session, [*eligible_rows, (2, None, "en", "a"), (3, " ", None, "a")]
    )
    result = mix(documents, Mixture(share=5, max_epochs=2))
    assert result.columns == [
        *documents.drop("epoch").columns,
        "domain",
        "n_tokens",
        "epoch",
        "draw",
    ]
    assert to_multiset(
        result, "doc_id", "text", "lang", "source", "odd.name", "epoch"
    ) == to_multiset(
        [(*row, "extra", epoch) for row in eligible_rows for epoch in (0, 1)]
    )


def test_token_counts_can_come_from_a_column(session):
    plan = plan_mixture(
        table(session, [(7, None, "en", "a")]), Mixture(), tokens=F.col("doc_id")
    )
    assert to_multiset(plan) == to_multiset([("other", "en", "a", 7, 7)])


def test_empty_table_produces_empty_mixture(session):
    assert mix(table(session, []), MIXTURE).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture(weights={("web",): -1})
