"""Test the most error-prone business rules on cases small enough to verify by hand."""

from pinfold.plans import (
    admission,
    builds,
    catalog,
    dependencies,
    fleet,
    removal,
    updates,
)
from tests.support import to_multiset, june_timestamp

URL = "https://forge.test/zoo/all.git"


def make_request(seq, kind, argument, approved=None, offered=None):
    return seq, seq, kind, argument, offered, approved, None, june_timestamp(seq)


def installed(host, explicit, *implicit):
    return [
        (host, june_timestamp(), f"{name} 1-1", name in explicit, june_timestamp())
        for name in (*explicit, *implicit)
    ]


def make_requirement_lines(**requirements):
    return [
        (line_no, f"local {name} 1-1", deps)
        for line_no, (name, deps) in enumerate(requirements.items())
    ]


def test_only_accepted_request_makes_later_requests_duplicates(spark, inputs):
    folder = inputs(
        requests=[
            make_request(seq, "add", "Ant", approved)
            for seq, approved in enumerate([False, None, True, False], 1)
        ],
        registry_replies=[
            (1, "Ant", '{"results":[{"PackageBase":"hill"}]}', june_timestamp())
        ],
        head_fetches=[(1, "https://registry.test/hill.git", "r1", june_timestamp())],
        tree_files=[
            ("https://registry.test/hill.git", "r1", "PKGBUILD", b"pkgbase=hill")
        ],
    )
    statuses = ["declined", "pending", "added", "duplicate"]
    assert to_multiset(admission.admit_requests(spark, folder)) == to_multiset(
        [(seq, "ant", s) for seq, s in enumerate(statuses, 1)]
    )


def test_split_recipe_requires_hint_and_hint_requires_existing_recipe(spark, inputs):
    folder = inputs(
        requests=[
            make_request(seq, "add", URL + suffix)
            for seq, suffix in enumerate(["", "!Foo", "#lost!Foo", "#computed"], 1)
        ],
        head_fetches=[(1, URL, "r1", june_timestamp())],
        tree_files=[
            (URL, "r1", "PKGBUILD", b"pkgbase=b\npkgname=a"),
            (URL, "r1", "computed/PKGBUILD", b"pkgname=$a"),
        ],
    )
    assert to_multiset(
        admission.resolve_requests(spark, folder), "seq", "name", "error"
    ) == to_multiset(
        [
            (1, None, "split_needs_hint"),
            (2, "foo", None),
            (3, None, "recipe_missing"),
            (4, None, "name_unknown"),
        ]
    )


def test_lookalikes_match_edit_distance_one_but_not_transpositions(spark, inputs):
    requested = ["LARK", "lak", "larks", "lärk", "LÄRK#x", "lrak", "", f"{URL}!larx"]
    folder = inputs(
        packages=[("lark", URL, "PKGBUILD")],
        requests=[make_request(seq, "add", arg) for seq, arg in enumerate(requested)],
    )
    assert to_multiset(
        admission.lookalike_requests(spark, folder), "requested", "n_requests"
    ) == to_multiset([("lak", 1), ("larks", 1), ("lärk", 2)])


def test_build_with_higher_version_than_recipe_is_stale(spark, inputs):
    folder = inputs(
        packages=[
            (name, URL, "PKGBUILD", "r1")
            for name in ("same", "newer", "absent", "moving-git")
        ],
        tree_files=[(URL, "r1", "PKGBUILD", b"pkgver=1.0\npkgrel=1")],
        repo_lines=[
            (1, "local same 1.0-1"),
            (2, "local newer 1.0-9"),
            (3, "local moving-git 1.0-1"),
        ],
    )
    assert to_multiset(
        builds.plan_builds(spark, folder), "name", "action"
    ) == to_multiset(
        [
            ("same", "up_to_date"),
            ("newer", "stale"),
            ("absent", "unbuilt"),
            ("moving-git", "unknown_version"),
        ]
    )


def test_review_includes_only_changes_in_recipe_directory(spark, inputs):
    paths = ["pkgs/p1/fix.patch", "pkgs/p151/PKGBUILD", "README"]
    folder = inputs(
        packages=[
            ("nested", URL, "pkgs/p1/PKGBUILD", "r1"),
            ("root", URL, "PKGBUILD", "r1"),
        ],
        head_fetches=[(1, URL, "r2", june_timestamp())],
        tree_files=[
            (URL, rev, path, text)
            for path in paths
            for rev, text in (("r1", b"a\nb"), ("r2", b"b\na"))
        ],
    )
    expected = [
        ("nested", paths[0], "reordered"),
        *(("root", path, "reordered") for path in paths),
    ]
    assert to_multiset(
        updates.review_lines(spark, folder), "name", "path", "side"
    ) == to_multiset(expected)


def test_stale_approval_is_ignored_and_declined_recipe_allows_vcs_update(spark, inputs):
    folder = inputs(
        packages=[
            (name, URL, "PKGBUILD", "r1")
            for name in ("lapsed", "regretted", "moving-git")
        ],
        head_fetches=[(1, URL, "r3", june_timestamp())],
        tree_files=[(URL, rev, "PKGBUILD", rev.encode()) for rev in ("r1", "r3")],
        recipe_probes=[(1, "moving-git", "r1", "9-1")],
        requests=[
            make_request(1, "recipe", "lapsed", True, "r2"),
            make_request(2, "recipe", "regretted", True, "r3"),
            make_request(3, "recipe", "regretted", False, "r3"),
            make_request(4, "recipe", "regretted", None, "r3"),
            make_request(5, "recipe", "moving-git", False, "r3"),
            make_request(6, "vcs", "moving-git", True, "9-1"),
        ],
    )
    assert to_multiset(
        updates.plan_updates(spark, folder), "name", "action", "target"
    ) == to_multiset(
        [
            ("lapsed", "pending", None),
            ("regretted", "declined", None),
            ("moving-git", "vcs_update", "9-1"),
        ]
    )


def test_pin_lag_starts_after_last_matching_head_and_failed_fetches_only_add_time(
    spark, inputs
):
    heads = ["r1", "r2", "r1", None, "r3", "r2", "r3", None]
    folder = inputs(
        packages=[(rev, URL, "PKGBUILD", rev) for rev in ("r0", "r1", "r3")],
        head_fetches=[
            (day, URL, head, june_timestamp(day)) for day, head in enumerate(heads, 1)
        ],
    )
    assert to_multiset(updates.pin_lag(spark, folder)) == to_multiset(
        [
            ("r0", "unseen", None, None, None),
            ("r1", "behind", 2, june_timestamp(5), 3),
            ("r3", "current", 0, None, 0),
        ]
    )


def test_partial_failure_allows_install_for_upgrade_but_not_build(spark, inputs):
    steps = [(2, "cat", 1), (0, "bee", 2), (1, "ant", 0), (0, "bee", 2)]
    runs = [
        (run, pos, command, name, code)
        for run, command in enumerate(["build", "upgrade"])
        for pos, name, code in steps
    ]
    summary = builds.summarize_runs(spark, inputs(run_results=runs))
    assert to_multiset(summary, "command", "n", "failed", "may_install") == to_multiset(
        [("build", 3, ("bee", "cat"), False), ("upgrade", 3, ("bee", "cat"), True)]
    )


def test_purge_includes_all_versions_but_excludes_prefix_matches_and_signatures(
    spark, inputs
):
    purged_paths = [
        "/p/stress-ng-0.12-1-any.pkg.tar.zst",
        "/p/stress-ng-2:0.13-2-any.pkg.tar.zst",
    ]
    retained_paths = [
        "/p/stress-ng-docs-1-1-any.pkg.tar.zst",
        purged_paths[0] + ".sig",
        "/q" + purged_paths[0],
    ]
    folder = inputs(
        requests=[make_request(1, "remove", "stress-ng")],
        repo_lines=[(1, "local stress-ng 0.12-1")],
        recipe_probes=[
            (1, "stress-ng", "r1", None, purged_paths[:1]),
            (2, "stress-ng", "r2", None, []),
        ],
        artifacts=[(path,) for path in purged_paths + retained_paths],
    )
    assert to_multiset(
        removal.artifacts_to_purge(spark, folder), "path"
    ) == to_multiset([(path,) for path in purged_paths])


def test_removal_retains_explicit_shared_and_cyclic_dependencies(spark, inputs):
    folder = inputs(
        requests=[make_request(1, "remove", "b")],
        repo_lines=make_requirement_lines(
            a=["b"], b=["c", "d", "e", "x"], c=["c", "f"], g=["e"], x=["y"], y=["x"]
        ),
        inventory_lines=installed("one", "ad", *"bcefgxy") + installed("two", "a", "c"),
    )
    assert to_multiset(removal.removal_impact(spark, folder)) == to_multiset(
        [
            ("one", "b", "target"),
            ("one", "a", "dependent"),
            ("one", "c", "orphan"),
            ("one", "f", "orphan"),
        ]
    )


def test_build_waves_group_cycles_and_use_longest_path(spark, inputs):
    folder = inputs(
        packages=[(name, URL, "PKGBUILD") for name in "abcde"],
        repo_lines=make_requirement_lines(
            a=["b", "d"], b=["c"], c=["b", "d"], d=["d", "outside"], outside=["a"]
        ),
    )
    assert to_multiset(dependencies.build_waves(spark, folder)) == to_multiset(
        [("a", "a", 2), ("b", "b", 1), ("c", "b", 1), ("d", "d", 0), ("e", "e", 0)]
    )


def test_pin_history_interval_spans_unchanged_pin_and_ends_at_removal(spark, inputs):
    entries = [
        ("add", "r1"),
        ("update", "r1"),
        ("update", "r2"),
        ("remove", None),
        ("remove", None),
        ("add", "r2"),
    ]
    journal = [
        (seq, "ant", op, URL, None, rev, june_timestamp(9 - seq), june_timestamp(9))
        for seq, (op, rev) in enumerate(entries, 1)
    ]
    history = catalog.pin_history(spark, inputs(catalog_journal=journal * 2))
    assert to_multiset(history, "from_seq", "to_seq", "pinned_rev") == to_multiset(
        [(1, 3, "r1"), (3, 4, "r2"), (6, None, "r2")]
    )


def test_empty_dump_marks_all_packages_uninstalled(spark, inputs):
    lines = [
        ("one", june_timestamp(day), line)
        for day, line in [(1, "ant 1-1"), (2, "ant 2-1"), (2, "ant 10-1"), (3, "junk")]
    ]
    changes = fleet.inventory_changes(spark, inputs(inventory_lines=lines))
    assert to_multiset(
        changes, "captured_at", "change", "old_version", "new_version"
    ) == to_multiset(
        [
            (june_timestamp(2), "changed", "1-1", "2-1"),
            (june_timestamp(3), "uninstalled", "2-1", None),
        ]
    )
