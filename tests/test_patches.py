"""Test that patches are minimal and reproduce the new file when applied."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pinfold.functions.diffs import diff_lines
from pinfold.plans.updates import review_patches
from tests.support import records, run_reference_sql

FILE_LINES_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "c", "", "@@ -1 +1 @@", "-a", "é\r"]), max_size=40
)


def lcs_length(old, new):
    row = [0] * (len(new) + 1)
    for old_line in old:
        prev_row, row = row, [0]
        for i, new_line in enumerate(new):
            row.append(
                prev_row[i] + 1
                if old_line == new_line
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def apply_patch(old, patch):
    new, position = [], 0
    for hunk in re.split(r"(?m)^(?=@@)", patch)[1:]:
        header, *body = hunk.split("\n")[:-1]
        old_start, old_size, new_start, new_size = map(int, re.findall(r"\d+", header))
        before, after = (
            [line[1:] for line in body if line[0] != prefix] for prefix in "+-"
        )
        assert re.fullmatch(
            r" {0,3}[-+](?: {0,6}[-+])* {0,3}", "".join(line[0] for line in body)
        )
        start = old_start - bool(old_size)
        new += old[position:start]
        assert start >= position and old[start : start + old_size] == before
        assert (len(new), len(after)) == (new_start - bool(new_size), new_size)
        new, position = new + after, start + old_size
    return new + old[position:]


def check(old, new, n_removed, n_added, patch):
    n_unchanged = lcs_length(old, new)
    assert (n_removed, n_added) == (len(old) - n_unchanged, len(new) - n_unchanged)
    assert (n_removed, n_added) == tuple(
        len(re.findall(f"(?m)^[{prefix}]", patch)) for prefix in "-+"
    )
    assert apply_patch(old, patch) == new


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(FILE_LINES_STRATEGY, FILE_LINES_STRATEGY)
def test_diff_is_minimal_and_round_trips(old, new):
    check(old, new, *diff_lines(old, new))


def test_diff_handles_large_reordered_file():
    old = [f"line {i}" for i in range(20_000)]
    new = random.Random(0).sample(old, len(old))
    assert apply_patch(old, diff_lines(old, new)[2]) == new
    assert diff_lines(old, old[::-1])[:2] == (19_999, 19_999)


def test_review_patches_covers_every_changed_file(cluster_like, awkward_folder):
    patches = {
        (row["name"], row["path"]): row
        for row in records(review_patches(cluster_like, awkward_folder))
    }
    changes = records(run_reference_sql(awkward_folder, "changed_lines"))
    assert len(patches) == len(changes) > 0
    for change in changes:
        row = patches[change["name"], change["path"]]
        result = row["n_removed"], row["n_added"], row["patch"]
        assert row["change"] == change["change"]
        if change["old_lines"] is None or change["new_lines"] is None:
            assert result == (None, None, None)
        else:
            check(change["old_lines"], change["new_lines"], *result)
