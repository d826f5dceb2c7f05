"""Test report jobs on small, hand-computed cases that cover every status. Logs and keys are synthetic."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from pinfold.jobs import all_jobs
from tests.support import to_multiset, june_timestamp, write_tables

KEY = "00112233AABBCCDD"
OTHER_KEY = "99887766FFEEDDCC"
MISSING_KEY_ERROR = "One or more PGP signatures could not be verified: unknown key "
CASES = {}


def case(job, expected, **tables):
    CASES[job] = expected, tables


def make_pinned_packages(*names, rev="r1"):
    return [(name, "u", f"{name}/PKGBUILD", rev) for name in names]


def recipes(rev, **contents):
    return [
        ("u", rev, f"{name.replace('_', '-')}/PKGBUILD", text.encode())
        for name, text in contents.items()
    ]


def version(pkgver, *lines):
    return "\n".join([f"pkgver={pkgver}", "pkgrel=1", *lines, ""])


def listing(*entries):
    return [
        (index, *([entry, []] if isinstance(entry, str) else entry))
        for index, entry in enumerate(entries)
    ]


def make_dump(host, *lines, at=june_timestamp(), explicit=None):
    return [(host, at, line, explicit, at) for line in lines]


def asked(
    seq,
    kind,
    name,
    offered=None,
    approved=None,
    call=None,
    forced=None,
    at=june_timestamp(),
):
    return seq, call or seq, kind, name, offered, approved, forced, at


def step(
    run_id, name, exit_code=0, made=(), log=None, host=None, command="build", at=None
):
    return (
        run_id,
        0,
        command,
        name,
        exit_code,
        log,
        [f"/p/{stem}-any.zst" for stem in made],
        host,
        at or june_timestamp(run_id),
    )


def entry(seq, name, op, rev="r1", day=None, pushed=None):
    pin_fields = [None] * 3 if op == "remove" else ["u", "PKGBUILD", rev]
    return (
        seq,
        name,
        op,
        *pin_fields,
        june_timestamp(day or seq),
        june_timestamp(pushed or day or seq),
    )


HEAD_FETCHES = [(1, "u", "r2", june_timestamp())]

case(
    "ingest_heads",
    [
        ("up", "b", "b", june_timestamp(1), 0),
        ("down", None, "a", june_timestamp(3), 2),
        ("dead", None, None, None, 1),
    ],
    head_fetches=[
        (1, "up", "a", june_timestamp(9)),
        (2, "up", "b", june_timestamp(1)),
        (3, "down", "a", june_timestamp(3)),
        *(
            (fetch_id, url, None, june_timestamp())
            for fetch_id, url in enumerate(["down", "down", "dead"], 4)
        ),
    ],
)
case(
    "ingest_depends",
    [
        ("ant", "lib", True),
        ("ant", "ant", True),
        ("ant", "Lib", False),
        ("lib", "late", False),
    ],
    repo_lines=listing(
        ("local ant 1", ["lib>=1", "lib<2", "ant", "Lib", None, "=1"]),
        ("core ant 2", ["outranked"]),
        ("core lib 1", ["early"]),
        ("extra lib 1", ["late"]),
        ("too short", ["lib"]),
    ),
)
case(
    "select_targets",
    [
        ("build", "ant", 2, True, "u", "a/b/PKGBUILD", "a/b"),
        ("install", "bee", 1, True, "u", "PKGBUILD", "."),
        ("remove", "Ant", 1, False, None, None, None),
    ],
    packages=[("ant", "u", "a/b/PKGBUILD"), ("bee", "u", "PKGBUILD")],
    requests=[
        asked(1, "build", "ant"),
        asked(2, "build", "ant"),
        asked(3, "install", "bee"),
        asked(4, "remove", "Ant"),
        asked(5, "vcs", "ant"),
    ],
)
case(
    "source_usage",
    [("u", 3, True, 1), ("U", 0, False, 0), ("old", 0, False, 0)],
    packages=make_pinned_packages("ant", "bee") + make_pinned_packages("cat", rev=None),
    head_fetches=[(1, "U", None, june_timestamp())],
    tree_files=[("old", "r1", "PKGBUILD", b"")],
)
case(
    "removal_collateral",
    [("docs", 2, True, "ant", 1), ("gui", 1, False, "bee", 0)],
    requests=[asked(1, "remove", "bee"), asked(2, "remove", "ant")],
    repo_lines=listing(
        *(f"local {name} 2-1" for name in ("ant", "bee", "docs", "gui"))
    ),
    recipe_probes=[
        (1, "ant", "r1", None, ["/p/ant-2-1-x", "/p/docs-2-1-x"], june_timestamp()),
        (
            2,
            "bee",
            "r1",
            None,
            ["/p/docs-2-1-x", "/p/gui-2-1-x", "/p/unbuilt-2-1-x"],
            june_timestamp(),
        ),
    ],
    artifacts=[
        (f"/p/{stem}-x",)
        for stem in ("ant-2-1", "docs-1-1", "docs-2-1", "gui-1-1", "unbuilt-1-1")
    ],
    inventory_lines=make_dump("one", "docs 1-1"),
)
case(
    "reconcile_package_states",
    [
        ("changed", 1, "1-1", None, 0, 0, "approval"),
        ("stale", 0, "1-1", "9-1", 0, 0, "build"),
        ("behind", 0, "1-1", "1-1", 2, 1, "install"),
        ("lost", None, None, "1-1", 0, 0, "unknown"),
        ("fine", 0, "1-1", "1-1", 1, 1, "none"),
    ],
    packages=make_pinned_packages("changed", "stale", "behind", "fine")
    + make_pinned_packages("lost", rev=None),
    head_fetches=HEAD_FETCHES,
    tree_files=[
        row
        for rev in (1, 2)
        for row in recipes(
            f"r{rev}",
            changed=version(rev),
            stale=version(1),
            behind=version(1),
            fine=version(1),
        )
    ],
    repo_lines=listing(
        "local stale 9-1", "local behind 1-1", "local lost 1-1", "local fine 1-1"
    ),
    inventory_lines=make_dump("one", "behind 1-1", "fine 1-1")
    + make_dump("two", "behind 0-1"),
)
case(
    "fleet_drift_rollup",
    [
        ("host", "one", 1, 1, 0, 1, 1, 0.5),
        ("host", "two", 1, 1, 0, 0, 2, 0.0),
        ("host", "silent", 1, 1, 2, 0, 0, None),
        ("site", "lab", 2, 2, 0, 1, 3, 0.25),
        ("site", "", 1, 1, 2, 0, 0, None),
        ("fleet", "all", 3, 3, 2, 1, 3, 0.25),
    ],
    packages=make_pinned_packages("ant", "bee", "unbuilt"),
    repo_lines=listing("local ant 1", "local bee 1"),
    fleet_hosts=[("one", "lab"), ("two", "lab"), ("silent", None)],
    inventory_lines=make_dump("one", "ant 1", "bee 2")
    + make_dump("two", "ant 1", "bee 1")
    + make_dump("guest", "ant 0"),
)
case(
    "unapproved_installs",
    [
        ("one", name, "1", reason)
        for name, reason in zip(
            "abcd", ["removed", "journal_only", "built_only", "foreign"]
        )
    ],
    packages=make_pinned_packages("approved"),
    repo_lines=listing("local a 1", "local c 1", "Local outside 1"),
    catalog_journal=[
        entry(2, "a", "remove"),
        entry(1, "a", "add"),
        entry(3, "b", "remove"),
        entry(4, "b", "add"),
    ],
    inventory_lines=make_dump(
        "one", "a 1", "b 1", "c 1", "d 1", "approved 1", "outside 1"
    ),
)
case(
    "version_spread",
    [("ant", 2, 2, "10", 0.5, 1), ("bee", 1, 1, "1", 1.0, 0)],
    inventory_lines=make_dump("a", "ant 9", explicit=True)
    + make_dump("b", "ant 10", "bee 1")
    + make_dump("b", "old 1", at=june_timestamp(0)),
)
case(
    "rollout_lag",
    [
        ("ant", "1-1", june_timestamp(1), 4, 0, 1, 60),
        ("ant", "2-1", june_timestamp(3), 0, None, None, None),
    ],
    run_results=[
        step(1, "ant", made=["ant-1-1"]),
        step(2, "ant", made=["ant-1-1"]),
        step(3, "ant", made=["ant-2-1"]),
    ],
    inventory_lines=[
        row
        for host, seconds in [
            ("early", -1),
            ("a", 0),
            ("b", 1.9),
            ("b", 500),
            ("c", 30),
            ("d", 60),
        ]
        for row in make_dump(host, "ant 1-1", at=june_timestamp(seconds=seconds))
    ],
)
case(
    "install_provenance",
    [
        ("one", "docs", "1-1", 5, 0, "ant", "r2", "traced"),
        ("one", "bee", "1-1", 4, 0, "bee", None, "no_pin"),
        ("one", "cat", "1-1", None, None, None, None, "no_build"),
    ],
    packages=make_pinned_packages("docs", "bee", "cat"),
    inventory_lines=make_dump(
        "one", "docs 1-1", "bee 1-1", "cat 1-1", "foreign 1-1", at=june_timestamp(5)
    ),
    run_results=[
        *(step(run_id, "ant", made=["docs-1-1"]) for run_id in (2, 5, 6)),
        step(4, "bee", made=["bee-1-1"]),
    ],
    catalog_journal=[
        *(
            entry(1, "ant", "add"),
            entry(5, "ant", "update", "r2"),
            entry(6, "ant", "update", "r3"),
        ),
        *(entry(2, "bee", "add"), entry(3, "bee", "remove")),
    ],
)
case(
    "broken_dependencies",
    [
        ("one", "ant", "own", "local"),
        ("one", "ant", "lib", "other_repository"),
        ("one", "ant", "lost", "unlisted"),
    ],
    repo_lines=listing(
        ("local ant 1", ["own", "lib", "lost", "here>=5", "ant"]),
        "local own 1",
        "core lib 1",
    ),
    inventory_lines=make_dump("one", "ant 1", "here 1") + make_dump("two", "lib 1"),
)
case(
    "shadowed_packages",
    [
        ("ant", "core", "3", "1", 1),
        ("ant", "Local", "1", "1", 0),
        ("bee", "core", "1", None, 1),
    ],
    packages=make_pinned_packages("ant", "bee"),
    repo_lines=listing(
        "local ant 1",
        "core ant 4",
        "core ant 3",
        "Local ant 1",
        "core bee 1",
        "core other 1",
    ),
    inventory_lines=make_dump("one", "ant 3", "bee 1") + make_dump("two", "ant 1"),
)
case(
    "journal_anomalies",
    [
        (2, "add_while_live", "ant", 1),
        (3, "pin_unchanged", "ant", 2),
        (3, "clock_backwards", "ant", 2),
        (5, "remove_while_absent", "ant", 4),
        (6, "update_while_absent", "bee", None),
        (6, "missing_values", "bee", None),
        (7, "unknown_op", "bee", 6),
    ],
    catalog_journal=[
        *(
            entry(1, "ant", "add"),
            entry(1, "ant", "add"),
            entry(2, "ant", "add"),
            entry(3, "ant", "update", day=1),
        ),
        *(entry(4, "ant", "remove"), entry(5, "ant", "remove")),
        *(entry(6, "bee", "update", None), entry(7, "bee", "Add")),
    ],
)
case(
    "catalog_daily_churn",
    [
        (june_timestamp(1).date(), 2, 1, 0, 2),
        (june_timestamp(2).date(), 0, 0, 0, 2),
        (june_timestamp(3).date(), 0, 0, 1, 1),
    ],
    catalog_journal=[
        *(
            entry(1, "ant", "add"),
            entry(1, "ant", "add"),
            entry(2, "ant", "add", day=1),
        ),
        *(
            entry(3, "bee", "update", day=1),
            entry(4, "ant", "remove", day=3),
            entry(5, "ant", "remove", day=3),
        ),
    ],
)
case(
    "pin_approvals",
    [
        (11, "ok", "r2", june_timestamp(3), june_timestamp(2), "approved"),
        (12, "late", "r2", june_timestamp(3), june_timestamp(25), "approved_late"),
        (13, "slow clock", "r2", june_timestamp(1), june_timestamp(2), "approved"),
        (14, "regretted", "r2", june_timestamp(3), june_timestamp(1), "withdrawn"),
        (15, "refused", "r2", june_timestamp(3), None, "declined"),
        (16, "ok", "r3", june_timestamp(4), None, "unanswered"),
    ],
    catalog_journal=[
        *(
            entry(1, "ok", "add"),
            entry(11, "ok", "update", "r2", 3),
            entry(12, "late", "update", "r2", 3),
        ),
        *(
            entry(13, "slow clock", "update", "r2", 1, pushed=2),
            entry(14, "regretted", "update", "r2", 3),
        ),
        *(
            entry(15, "refused", "update", "r2", 3),
            entry(16, "ok", "add", "r3", 4),
            entry(17, "ok", "update", "r3"),
        ),
    ],
    requests=[
        asked(seq, "recipe", name, "r2", approved, at=june_timestamp(day))
        for seq, (name, approved, day) in enumerate(
            [
                ("ok", True, 2),
                ("ok", False, 9),
                ("late", False, 2),
                ("late", True, 25),
                ("slow clock", True, 2),
            ]
            + [("regretted", True, 1), ("regretted", False, 2), ("refused", False, 2)]
        )
    ],
)

# Four recipes changed upstream, "still" is unchanged, and the VCS package has no build at its probed version.
UPDATE_OFFER_TABLES = {
    "packages": make_pinned_packages("ant", "bee", "cat", "dog", "still", "eel-git"),
    "head_fetches": HEAD_FETCHES,
    "tree_files": [
        *recipes(
            "r1",
            ant=version(1),
            bee=version(1),
            cat=version(1),
            dog=version(1),
            still="",
            eel_git="",
        ),
        *recipes(
            "r2",
            ant=version(2, "a"),
            bee=version(2),
            cat=version(2),
            dog=version(2),
            still="",
            eel_git="",
        ),
        ("u", "r2", "ant/icon", b"\0"),
    ],
    "recipe_probes": [(1, "eel-git", "r1", "7-1", None, june_timestamp())],
}
case(
    "review_queue",
    [
        ("ant", 2, 2, 1, 1, 1),
        ("eel-git", 0, 0, 0, 0, 2),
        ("bee", 1, 1, 1, 0, 3),
        ("cat", 1, 1, 1, 0, 4),
    ],
    requests=[asked(1, "recipe", "dog", "r2", False)],
    inventory_lines=make_dump("one", "ant 1-1"),
    **UPDATE_OFFER_TABLES,
)
case(
    "record_update_answers",
    [
        (1, "recipe", "Ant", None, "not_found", None, None, None),
        (2, "recipe", "still", None, "no_offer", None, None, None),
        (3, "recipe", "ant", "r2", "lapsed", None, None, None),
        (4, "recipe", "ant", "r2", "superseded", 2, 2, 1),
        (5, "recipe", "ant", "r2", "declined", 2, 2, 1),
        (6, "recipe", "ant", "r2", "unanswered", 2, 2, 1),
        (7, "vcs", "eel-git", "7-1", "approved", None, None, None),
        (8, "vcs", "ant", None, "no_offer", None, None, None),
    ],
    requests=[
        *(
            asked(1, "recipe", "Ant", "r2", True),
            asked(2, "recipe", "still", "r2", True),
        ),
        *(asked(3, "recipe", "ant", None, True), asked(4, "recipe", "ant", "r2", True)),
        *(asked(5, "recipe", "ant", "r2", False), asked(6, "recipe", "ant", "r2")),
        *(
            asked(7, "vcs", "eel-git", "7-1", True),
            asked(8, "vcs", "ant", "r2", True),
            asked(9, "build", "ant"),
        ),
    ],
    **UPDATE_OFFER_TABLES,
)
case(
    "settle_calls",
    [
        (1, "build", 4, 1, 0, ("nobody", "bee", "nobody"), "partial"),
        (2, "build", 2, 0, 1, ("bee",), "waiting"),
        (2, "upgrade", 0, 0, 0, (), "no_updates"),
        (3, "upgrade", 1, 1, 0, (), "all"),
        (4, "upgrade", 1, 0, 0, ("eel-git",), "none"),
    ],
    requests=[
        *(
            asked(seq, "build", name, call=1)
            for seq, name in enumerate(["nobody", "bee", "ant", "nobody"], 1)
        ),
        *(asked(5, "build", "bee", call=2), asked(6, "build", "cat", call=2)),
        *(
            asked(7, "recipe", "dog", "r2", True, call=2),
            asked(8, "recipe", "dog", "r2", True, call=3),
        ),
        asked(9, "vcs", "eel-git", "7-1", True, call=4),
    ],
    run_results=[
        *(step(1, "ant"), step(2, "bee", 1)),
        *(step(3, "dog", command="upgrade"), step(4, "eel-git", 1, command="upgrade")),
    ],
    **UPDATE_OFFER_TABLES,
)
case(
    "source_host_changes",
    [("ant", "known.test", "r2", 1), ("ant", "new.test", "r2", 0)],
    packages=make_pinned_packages("ant", "bee"),
    head_fetches=HEAD_FETCHES,
    tree_files=[
        *recipes("r1", ant="x://old.test/a", bee="x://known.test"),
        *recipes(
            "r2",
            ant="x://OLD.test x://Known.test/b x://new.test:1 # x://remark.test",
            bee="x://known.test",
        ),
    ],
)
case(
    "registry_drift",
    [
        ("a", "base", "base", "same"),
        ("b", "base", "Base", "moved"),
        ("c", "base", None, "gone"),
        ("d", "base", None, "unknown"),
        ("e", "base", None, "never_checked"),
    ],
    packages=[
        *((name, "https://registry.test/base.git", "PKGBUILD") for name in "abcde"),
        *make_pinned_packages("elsewhere"),
    ],
    registry_replies=[
        (1, "a", '{"results":[{"PackageBase":"base"}]}', june_timestamp()),
        (2, "b", '{"results":[{"PackageBase":"Base"}]}', june_timestamp()),
        (3, "c", '{"results":[{"PackageBase":"base"}]}', june_timestamp(9)),
        (4, "c", '{"results":[]}', june_timestamp()),
        (5, "d", "<html>", june_timestamp()),
    ],
)
case(
    "split_pin_conflicts",
    [("u", "x/PKGBUILD", ("a", "b", "c", "d"), 3, 1)],
    packages=[
        *(
            (name, "u", "x/PKGBUILD", rev)
            for name, rev in zip("dcba", ["r1", "r2", "lost", None])
        ),
        *(
            (name, "u", "y/PKGBUILD", rev)
            for name, rev in zip("efg", ["r1", "r1", None])
        ),
    ],
    tree_files=recipes("r1", x="same") + recipes("r2", x="same"),
)
case(
    "static_version_audit",
    [
        ("ant", "r1", "1-1", "1-1", "agrees"),
        ("ant", "r2", "3-1", "2-1", "differs"),
        ("ant", "r3", "3-1", None, "not_static"),
    ],
    packages=make_pinned_packages("ant", "eel-git"),
    tree_files=recipes("r1", ant=version(1))
    + recipes("r2", ant=version(2))
    + recipes("r3", ant=version("$x")),
    recipe_probes=[
        (probe_id, name, rev, probed_version, None, june_timestamp())
        for probe_id, (name, rev, probed_version) in enumerate(
            [
                ("ant", "r1", "0-1"),
                ("ant", "r1", "1-1"),
                ("ant", "r1", ""),
                ("ant", "r2", "3-1"),
            ]
            + [("ant", "r3", "3-1"), ("ant", "r4", None), ("eel-git", "r1", "7-1")]
        )
    ],
)
case(
    "missing_signing_keys",
    [(KEY, 3, 3, 1, june_timestamp(1), june_timestamp(4))],
    run_results=[
        *[step(1, "blocked", 1, log=MISSING_KEY_ERROR + KEY.lower())] * 2,
        *(
            step(
                2,
                "recovered",
                1,
                log=f"{MISSING_KEY_ERROR}{KEY} {MISSING_KEY_ERROR}{KEY}",
            ),
            step(3, "recovered"),
        ),
        *(
            step(4, "warned", 0, log=MISSING_KEY_ERROR + KEY),
            step(5, "too long", 1, log=MISSING_KEY_ERROR + KEY + "0"),
        ),
    ],
)
case(
    "required_signing_keys",
    [(KEY, 2, june_timestamp(2)), (OTHER_KEY, 1, None)],
    packages=make_pinned_packages("ant", "bee", "cat"),
    tree_files=recipes(
        "r1",
        ant=f"validpgpkeys=('{'F' * 24}{KEY}'\n  {OTHER_KEY})",
        bee=f"validpgpkeys+=({KEY.lower()})",
        cat=f"# validpgpkeys=({OTHER_KEY})",
    ),
    run_results=[
        step(run_id, "ant", 1, log=MISSING_KEY_ERROR + KEY) for run_id in (1, 2)
    ],
)
case(
    "build_failure_streaks",
    [
        ("ant", 1, 0, june_timestamp(1), 3, 2, june_timestamp(4)),
        ("ant", 6, 0, june_timestamp(6), 1, 0, None),
    ],
    run_results=[
        *(
            step(1, "ant", 1, host="a"),
            step(2, "ant", 2, host="b", command="upgrade"),
            *[step(3, "ant", 1)] * 2,
        ),
        *(
            step(4, "ant"),
            step(5, "ant", 1, command="install"),
            step(6, "ant", 1),
            step(7, "bee"),
        ),
    ],
)
case(
    "frequent_failure_lines",
    [("line 0 failed", 992), ("on the threshold", 5)],
    run_results=[
        *[
            step(
                1,
                "ant",
                1,
                log="\x1b[31m line 12 failed\r\n\n" * 992
                + "on the threshold\n" * 5
                + "rare\n" * 3,
            )
        ]
        * 2,
        step(2, "bee", 0, log="fine\n" * 50),
    ],
)

# "app" depends on "lib" transitively via "fine", which is up to date. "left" and "right" form a dependency cycle.
DEPENDENCY_INPUTS = {
    "packages": make_pinned_packages(
        "app", "fine", "lib", "left", "right", "odd", "lost"
    ),
    "tree_files": recipes(
        "r1",
        app=version(
            1,
            "_x=fine",
            'depends=("$_x>=1" $_x  # no',
            "  $_x '=1')",
            "package() {",
            "  depends+=(no)",
            "}",
        ),
        fine=version(1, "makedepends=lib"),
        lib=version(1),
        left=version(1, "depends=(right app)"),
        right=version(1, "checkdepends=(left sh)"),
        odd=version("$(date)", "depends=(unread)"),
    ),
    "repo_lines": listing(
        "local fine 1-1", ("core sh 1", ["void"]), ("core odd 1", ["lost"])
    ),
}
case(
    "recipe_depends",
    [
        ("app", "depends", "fine", ">=1", True, True),
        ("app", "depends", "fine", "", True, True),
        ("fine", "makedepends", "lib", "", True, False),
        ("left", "depends", "right", "", True, False),
        ("left", "depends", "app", "", True, False),
        ("right", "checkdepends", "left", "", True, False),
        ("right", "checkdepends", "sh", "", False, True),
    ],
    **DEPENDENCY_INPUTS,
)
case(
    "schedule_builds",
    [
        ("lib", "unbuilt", 0, None, "scheduled"),
        ("app", "unbuilt", 1, None, "scheduled"),
        ("left", "unbuilt", 2, "void", "blocked"),
        ("right", "unbuilt", 2, "void", "blocked"),
        ("lost", "unbuilt", 0, None, "no_recipe"),
        ("odd", "unbuilt", 1, "lost", "blocked"),
    ],
    **DEPENDENCY_INPUTS,
)
case(
    "install_transactions",
    [
        ("bare", 1, "ant", "target", "local", "1", 1, None),
        ("bare", 1, "left", "requirement", "core", "2", 0, None),
        ("bare", 1, "right", "requirement", "core", "3", 0, None),
        ("bare", 2, "bee", "target", "local", "1", 1, "left"),
        ("bare", 2, "void", "requirement", None, None, 0, "left"),
        ("bare", 2, "left", "target", None, None, 0, "left"),
        ("full", 2, "bee", "target", "local", "1", 0, "left"),
        ("full", 2, "left", "target", None, None, 0, "left"),
    ],
    requests=[
        *(asked(1, "install", "ant"), asked(3, "install", "ant", call=1)),
        *(asked(2, "install", "bee", forced=True), asked(4, "install", "left", call=2)),
    ],
    repo_lines=listing(
        ("local ant 1", ["left"]),
        ("local bee 1", ["void"]),
        ("core left 2", ["right"]),
        ("core right 3", ["left"]),
    ),
    fleet_hosts=[("bare",), ("full",)],
    inventory_lines=make_dump("full", "ant 1", "bee 1", "void 0"),
)
case(
    "confirm_host_orders",
    [
        ("prompt", "ant", 2, "install", "2", june_timestamp(5), "confirmed"),
        ("prompt", "bee", 3, "remove", None, june_timestamp(6), "confirmed"),
        ("fickle", "ant", 2, "install", "2", None, "open"),
        ("fickle", "bee", 3, "remove", None, june_timestamp(5), "undone"),
        ("silent", "ant", 2, "install", "2", None, "unreported"),
        ("silent", "bee", 3, "remove", None, None, "unreported"),
    ],
    requests=[
        asked(seq, kind, name, at=june_timestamp(5))
        for seq, (kind, name) in enumerate(
            zip(["remove", "install"] * 2, ["ant", "ant", "bee", "bee"]), 1
        )
    ],
    repo_lines=listing("local ant 2"),
    fleet_hosts=[("prompt",), ("fickle",), ("silent",)],
    inventory_lines=[
        *make_dump("prompt", "ant 2", "bee 1", at=june_timestamp(5)),
        *make_dump("prompt", "ant 2", at=june_timestamp(6)),
        *make_dump("prompt", "ant 2", at=june_timestamp(7)),
        *make_dump("fickle", None, at=june_timestamp(5)),
        *make_dump("fickle", "ant 2", "ant 3", "bee 1", at=june_timestamp(6)),
        *make_dump("silent", "ant 2", at=june_timestamp(4)),
    ],
)
DIRECTORY_CHECKSUM_MANIFEST = f"{hashlib.sha256(b'text').hexdigest()} PKGBUILD\n{hashlib.sha256(b'').hexdigest()} sub/empty\n"
case(
    "export_pinned_sources",
    [
        *(
            (
                name,
                "r1",
                "exported",
                2,
                4,
                hashlib.sha256(DIRECTORY_CHECKSUM_MANIFEST.encode()).hexdigest(),
            )
            for name in ("ant", "root")
        ),
        ("lost", "r1", "recipe_missing", None, None, None),
        ("loose", None, "no_pin", None, None, None),
    ],
    packages=[
        *make_pinned_packages("ant", "lost"),
        *make_pinned_packages("loose", rev=None),
        ("root", "v", "PKGBUILD", "r1"),
    ],
    tree_files=[
        *recipes("r1", ant="text", ant_docs="beside it") * 2,
        *(
            ("u", "r1", "ant/sub/empty", b""),
            ("u", "r2", "ant/newer", b"x"),
            ("u", "r1", "lost/patch", b"x"),
        ),
        *(("v", "r1", "PKGBUILD", b"text"), ("v", "r1", "sub/empty", b"")),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since small jobs spend most of their time waiting."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        job: write_tables(tmp_path_factory.mktemp("case"), **CASES[job][1])
        for job in selected_jobs
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(
                lambda job=job: all_jobs()[job](spark, input_dirs[job]).toArrow()
            )
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert to_multiset(results[job].result()) == to_multiset(CASES[job][0])
