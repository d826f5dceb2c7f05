"""Test the filter audit against a brute-force reference that applies every filter order to each document."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pinfold.llm.filter_audit import audit_filters, count_orders
from pinfold.llm.jobs import audit_text_filters
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, tokenize
from tests.support import to_multiset, records

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
FLAGS_SCHEMA = "part string, short boolean, loud boolean, stale boolean"


def get_failed_filters(doc_id, text, rows):
    words = tokenize(text)
    duplicate_ids = [
        row[0] for row in rows if (row[1] or "") == text and row[0] is not None
    ]
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(duplicate_ids) < doc_id,
    }
    return {name for name, fails in failure_flags.items() if fails}


def expected_steps(rows, labels):
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    evaluated_rows = [
        (source or "", doc_id, get_failed_filters(doc_id, text or "", rows))
        for doc_id, text, _, source in rows
    ]
    steps, shapley = [], Counter()
    for group in {row[0] for row in evaluated_rows}:
        documents = [row[1:] for row in evaluated_rows if row[0] == group]
        for order in permutations("ABCDE"):
            remaining = documents
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    document for document in remaining if name not in document[1]
                ]
                failure_sets = [failed for _, failed in documents if name in failed]
                removed_by_label = [
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (quality_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                    *removed_by_label,
                )
                steps.append((group, "".join(order), step, *counts))
                shapley[group, name] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps]


def test_counts_filter_orders_per_state():
    prefix_counts, suffix_counts = count_orders(6)
    assert (
        prefix_counts
        == [math.factorial(state.bit_count()) for state in range(64)]
        == suffix_counts[::-1]
    )


def test_audit_steps_match_brute_force_for_all_filter_orders(session):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(200)]
    boundary_texts = [
        *map(" ".join, [distinct_words, distinct_words[1:], distinct_words[:100] * 2]),
        "A" + "é" * 49,
        "A" + "é" * 48,
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(rng, 100_000)]
    for _ in range(60):
        body = f"{generate_text(rng, rng.choice([20, 300]))} " * rng.choice([1, 3])
        texts.append(body + rng.choice(["", "LOUD" * 90]) + rng.choice(["", " | "]))
    texts += rng.choices(texts, k=40)
    rows = [
        (doc_id, text, "en", rng.choice(["a", "b", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[20],
        rows[-1],
        (None, texts[21], None, "a"),
        (900, " ".join(reversed(distinct_words)), "en", "spotless"),
    ]
    labels = [
        (rng.choice([None, *range(130)]), *rng.choices([0, 1, None], k=2))
        for _ in range(150)
    ]
    audit_df = audit_text_filters(
        table(session, rows), table(session, labels, LABELS_SCHEMA)
    )
    assert to_multiset(audit_df) == to_multiset(expected_steps(rows, labels))


def test_shares_split_each_removed_row_across_failed_filters(session):
    rows = [
        ("a", True, True, None),
        ("a", True, False, False),
        ("a", True, True, True),
        (None, False, None, False),
    ]
    fail_conditions = {name: F.col(name) for name in ("short", "loud", "stale")}
    audit = audit_filters(
        table(session, rows, FLAGS_SCHEMA), fail_conditions, F.col("part")
    )
    shares = {
        (row["part"], row["filter"]): row["share"] for row in records(audit.shares())
    }
    expected = {
        ("a", "short"): 1 + 1 / 2 + 1 / 3,
        ("a", "loud"): 1 / 2 + 1 / 3,
        ("a", "stale"): 1 / 3,
    }
    assert shares == pytest.approx(
        expected | {(None, name): 0 for name in fail_conditions}
    )
    steps_df = audit.steps([["stale", "short"]], separator=">").where("part = 'a'")
    expected = [("stale>short", 1, 2, 1), ("stale>short", 2, 0, 2)]
    assert to_multiset(
        steps_df, "filter_order", "step", "kept", "removed"
    ) == to_multiset(expected)
    with pytest.raises(ValueError):
        audit.steps([["short", "short"]])


def test_empty_input_returns_empty_audit(session):
    assert audit_text_filters(
        table(session, []), table(session, [], LABELS_SCHEMA)
    ).isEmpty()
