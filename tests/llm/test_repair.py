"""Test conversation repair against a brute-force search over edit scripts. All turns are synthetic."""

import hashlib
import heapq
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from pinfold.llm import auction
from pinfold.llm.edit_lattice import ANSWERED, EMPTY, END, EditCosts
from pinfold.llm.jobs import audit_repairs
from pinfold.llm.repair import COUNTS, repair_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import to_multiset, records

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")
SOUND_SO_FAR = re.compile("s?(ua)*u?")


def reference_faults(rows):
    for i, (_, role, text) in enumerate(rows):
        stripped = text.rstrip(" \t\n\v\f\r")
        is_duplicate = (role, text) in [row[1:] for row in rows[:i]]
        yield (
            "blank"
            if not stripped
            else (
                "duplicate"
                if is_duplicate
                else None if stripped[-1] in ".!?" else "truncated"
            )
        )


def brute_force_edit_script(rows, faults, costs):
    """Find the minimum-cost script that consumes all rows into a valid conversation, breaking ties alphabetically."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, n_consumed, turns = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if (
            not SOUND_SO_FAR.fullmatch(role_initials)
            or (n_consumed, role_initials[-1:], script[-1:] == "I") in visited
        ):
            continue
        if n_consumed == len(rows) and SOUND.fullmatch(role_initials):
            return cost, script, turns
        visited.add((n_consumed, role_initials[-1:], script[-1:] == "I"))
        edits = [("I", costs.insert, [(role, "")]) for role in ("user", "assistant")]
        if n_consumed < len(rows):
            edits.append(("D", costs.delete, []))
            if faults[n_consumed] in (None, "truncated"):
                (_, original_role, text), penalty = rows[
                    n_consumed
                ], costs.truncated * bool(faults[n_consumed])
                edits.append(("K", penalty, [(original_role, text)]))
                edits += [
                    ("R", costs.rerole + penalty, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for op, edit_cost, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + op,
                    n_consumed + (op != "I"),
                    (*turns, *new_turns),
                ),
            )


def expected_repairs(input_rows, costs=EditCosts()):
    """Return the expected digest rows and repaired turns."""
    digests, repaired = [], []
    for conv_id in {row[0] for row in input_rows}:
        rows = [
            (turn, role or "", text or "")
            for row_conv_id, turn, role, text in input_rows
            if row_conv_id == conv_id
        ]
        rows.sort(
            key=lambda row: (
                row[0] is not None,
                row[0] or 0,
                row[1].encode(),
                row[2].encode(),
            )
        )
        faults, turn_numbers = list(reference_faults(rows)), {
            row[0] for row in rows
        } - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in itertools.pairwise(rows)
        )
        cost, script, turns = brute_force_edit_script(rows, faults, costs)
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        fault_counts = [
            faults.count(name) for name in ("blank", "duplicate", "truncated")
        ]
        digests.append(
            (
                conv_id,
                n_gaps,
                *fault_counts,
                n_invalid_transitions,
                cost,
                script,
                digest,
            )
        )
        repaired += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(turns)
        ]
    return digests, repaired


def generate_malformed_rows(rng, conv_id, n_rows):
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    )
    texts = [
        "Yes.",
        "No!\n",
        " ",
        None,
        *(f"Point {i}{suffix}" for i in range(n_rows) for suffix in ("?", ".", "")),
    ]
    turns = [None, *range(-2, 2 * n_rows)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), rng.choice(texts))
        for _ in range(n_rows)
    ]


def test_auction_finds_first_shortest_path_with_prices_that_certify_optimality():
    rng = random.Random(0)
    for _ in range(300):
        layers = [
            [
                [
                    (target, rng.randint(0, 3))
                    for target in rng.sample(range(3), rng.randint(0, 3))
                ]
                for _ in range(3)
            ]
            for _ in range(rng.randint(1, 5))
        ]
        paths = [(0, [], 0)]
        for layer in layers:
            paths = [
                (cost + arc[1], [*route, (rank, arc)], arc[0])
                for cost, route, state in paths
                for rank, arc in enumerate(layer[state])
            ]
        cost, route, _ = min(
            (path for path in paths if path[2] == 1), default=(math.inf, [], 1)
        )
        prices = auction.converged_prices(layers, 0, 1)
        assert auction.shortest_path(layers, 0, 1) == route and prices[0][0] == cost
        for layer, layer_prices, next_prices in zip(layers, prices, prices[1:]):
            assert all(
                layer_prices[state] <= arc_cost + next_prices[target]
                for state in range(3)
                for target, arc_cost in layer[state]
            )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=1, insert=1, truncated=0)]
)
def test_edit_script_matches_brute_force_for_all_short_sequences(costs):
    for size in range(1, 5):
        for turn_codes in map("".join, itertools.product("suaxSUA-", repeat=size)):
            faults = [
                "blank" if code == "-" else "truncated" if code.isupper() else None
                for code in turn_codes
            ]
            _, expected_script, _ = brute_force_edit_script(
                [(0, code.lower(), "") for code in turn_codes], faults, costs
            )
            assert (
                "".join(
                    edit for edit, *_ in costs.script(turn_codes + END, EMPTY, ANSWERED)
                )
                == expected_script
            )


def test_repair_matches_hand_computed_example(session):
    rows = [
        (1, 0, "assistant", "Hello."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "user", "Becau"),
    ]
    repairs = repair_conversations(table(session, rows, CONVERSATIONS_SCHEMA))
    assert to_multiset(repairs.report()) == to_multiset([(1, 2, 0, 1, 1, 2, 13)])
    edits = records(repairs.edits().orderBy("step"))
    assert [(row["edit"], row["turn"], row["fault"]) for row in edits] == [
        ("I", None, None),
        ("K", 0, None),
        ("K", 1, None),
        ("D", 1, "duplicate"),
        ("R", 4, "truncated"),
    ]
    expected_turns = [
        (1, 0, "user", ""),
        (1, 1, "assistant", "Hello."),
        (1, 2, "user", "Why?"),
        (1, 3, "assistant", "Becau"),
    ]
    assert to_multiset(repairs.turns()) == to_multiset(expected_turns)


@pytest.mark.parametrize("piece_rows", [4, 1000])
def test_chunk_size_does_not_affect_repairs(session, piece_rows):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in [None, *range(120)]
        for row in generate_malformed_rows(rng, conv_id, rng.randint(1, 18))
    ]
    rows += [
        *generate_malformed_rows(rng, 500, 150),
        *rows[:9],
        *[(501, 1, "user", "Again.")] * 40,
    ]
    rows += [
        (503, turn, "user", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 10**5])
    ]
    rows += [(504, turn, "system", "Be brief." * (turn == 9)) for turn in range(20)] + [
        (505, None, None, None)
    ] * 6
    digests, turns = expected_repairs(rows)
    repairs = repair_conversations(
        table(session, rows, CONVERSATIONS_SCHEMA), piece_rows=piece_rows
    )
    assert to_multiset(repairs.digests()) == to_multiset(digests) and to_multiset(
        repairs.turns()
    ) == to_multiset(turns)
    assert to_multiset(repairs.report()) == to_multiset(
        [row[: 1 + len(COUNTS)] for row in digests]
    )
    assert (
        repairs.pieces.agg(F.max(F.size(F.array_remove("edits.edit", "I")))).first()[0]
        <= piece_rows
    )


def test_expected_conversation_without_rows_is_reported_as_empty(session):
    empty_df = table(session, [], CONVERSATIONS_SCHEMA)
    expected_conversations = table(session, [(7,), (7,), (None,)], CONVERSATIONS_SCHEMA)
    assert repair_conversations(empty_df).turns().isEmpty()
    empty_digest = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert to_multiset(audit_repairs(empty_df, expected_conversations)) == to_multiset(
        [(7, *empty_digest), (None, *empty_digest)]
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
