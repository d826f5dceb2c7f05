"""Test partitioned ordered scans against a sequential loop over each group."""

import operator
import random

import pytest
from pyspark.sql import functions as F

from pinfold.scale.ordering import (
    with_as_of_aggregates,
    max_aggregate,
    min_aggregate,
    with_row_number,
    with_running_aggregates,
    total,
)
from tests.support import to_multiset, frame


@pytest.fixture(params=["one slice", "many slices"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled",
        str(request.param == "one slice"),
    )
    return session


def generate_skewed_rows(seed, count, generate_positions):
    rng = random.Random(seed)
    keys = ["hot"] * 8 + ["a", "b", "z", None]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(-5, 9)]))
        for position in generate_positions(rng, count)
    ]


def test_running_aggregates_include_preceding_rows_across_partitions(session):
    rows = generate_skewed_rows(
        1, 300, lambda rng, count: rng.sample(range(10_000), count)
    )
    value = F.col("value")
    result = with_running_aggregates(
        frame(session, "key string, position int, value int", rows),
        ["key"],
        [F.desc("position")],
        sum=total(value),
        most=max_aggregate(value),
        least=min_aggregate(value),
    )
    expected = []
    for key, position, row_value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                row_value,
                sum(preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )
    assert to_multiset(result) == to_multiset(expected)


def test_row_numbers_are_consecutive_in_byte_order(session):
    names = [
        f"{prefix}{i}"
        for prefix in ("a", "B", "é", "\U0001f41d", "～")
        for i in range(40)
    ]
    result = with_row_number(
        frame(session, "name string", [(name,) for name in names]), ["name"], "place"
    )
    assert to_multiset(result, "place", "name") == to_multiset(
        list(enumerate(sorted(names, key=str.encode), 1))
    )


@pytest.mark.parametrize(
    ("comparison", "holds"),
    [("<", operator.lt), ("<=", operator.le), (">", operator.gt), (">=", operator.ge)],
)
def test_as_of_aggregates_handle_ties(session, comparison, holds):
    rows, events = (
        generate_skewed_rows(
            seed, 150, lambda rng, count: rng.choices(range(4), k=count)
        )
        for seed in (2, 3)
    )
    result = with_as_of_aggregates(
        frame(session, "key string, asked int, own int", rows),
        frame(session, "key string, happened int, value int", events),
        ["key"],
        ("happened", comparison, "asked"),
        sum=total(F.col("value")),
    )
    expected = [
        (
            *row,
            sum(
                v or 0
                for k, event_time, v in events
                if k == row[0] and holds(event_time, row[1])
            ),
        )
        for row in rows
    ]
    assert to_multiset(result) == to_multiset(expected)
