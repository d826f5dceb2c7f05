"""Tests for each command's committed state, crash recovery and idempotency."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from pinfold.commands.add import add
from pinfold.commands.build import build, schedule
from pinfold.commands.bundle import CorruptBundleError, read_bundle, write_bundle
from pinfold.commands.confirm import confirm
from pinfold.commands.init import InvalidCatalog, init, create_dry_run
from pinfold.commands.install import install, install_with_requirements
from pinfold.commands.merge import merge, unmerged_days
from pinfold.commands.publish import publish
from pinfold.commands.remove import drop, remove
from pinfold.commands.restore import restore, sync
from pinfold.commands.review import Answer, review
from pinfold.commands.run import Run, Selection, UsageError
from pinfold.commands.update import update
from pinfold.commands.upgrade import upgrade
from pinfold.operators.journal import catalog_at
from pinfold.operators.listings import NoRequirementsError
from pinfold.operators.upstream import get_package_changes
from pinfold.sources.store import Replace, Store, StoreError
from tests.support import to_multiset, frame, june_timestamp

URL = "https://forge.test/zoo/all.git"
ALL = Selection(everything=True, since=june_timestamp())
NO_REQUIREMENTS_OPTIONS = {"requirements": False}


def entry(name, rev="r1"):
    return name, URL, f"{name}/PKGBUILD", rev


def package_file(name, version):
    return f"/p/{name}-{version}-any.pkg.tar.zst"


def step(run_id, command, name, version=None, log=None):
    """Return a run_results row: a successful build if a version is given, otherwise a failed one."""
    files = [package_file(name, version)] if version else []
    return (
        run_id,
        0,
        command,
        name,
        0 if version else 2,
        log,
        files,
        "builder",
        june_timestamp(20),
        1000,
    )


def approval(seq, name):
    return seq, seq, "recipe", name, "r2", True, None, june_timestamp(10)


# ant, bee and cat are pinned at r1 and have upstream changes. ant depends on bee, which depends on lib.
# owl is not in the catalog yet.
TABLES = {
    "packages": [entry("ant"), entry("bee"), entry("cat")],
    "tree_files": [
        (
            URL,
            f"r{version}",
            f"{name}/PKGBUILD",
            f"pkgname={name}\npkgver={version}\npkgrel=1\n".encode(),
        )
        for name in ("ant", "bee", "cat", "owl")
        for version in (1, 2)
    ],
    "head_fetches": [(1, URL, "r2", june_timestamp())],
    "repo_lines": [(1, "local ant 1-1", ["bee"]), (2, "local bee 0-1", ["lib>=1"])],
    "fleet_hosts": [("one",), ("two",)],
    "inventory_lines": [
        *(
            ("one", june_timestamp(), line, line.startswith("ant"), june_timestamp())
            for line in ("ant 1-1", "bee 0-0", "lib 1-1")
        ),
        ("guest", june_timestamp(), "bee 0-0", True, june_timestamp()),
    ],
    "recipe_probes": [
        (1, "bee", "r0", None, [package_file("bee", "0-1")], june_timestamp())
    ],
    "artifacts": [(package_file(name, "0-0"), 1) for name in ("bee", "bee-docs")],
}


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def start(spark, inputs):
    """Return a factory that creates a run on a new store from TABLES, with optional table overrides."""
    return lambda **overrides: create_dry_run(
        spark, inputs(**{**TABLES, **overrides}), catalog=True, index=True
    )


@pytest.fixture
def later(inputs):
    """Return a factory that creates a subsequent run on the same store with updated inputs."""
    return lambda run, **overrides: Run(run.store, inputs(**{**TABLES, **overrides}))


def crash_after_commits(max_commits, command):
    """Run a command and simulate a crash when it attempts more than max_commits commits."""
    remaining_commits = iter(range(max_commits))
    original_commit = Store.commit

    def commit_or_crash(*args):
        if next(remaining_commits, None) is None:
            raise SimulatedCrash
        return original_commit(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Store, "commit", commit_or_crash)
        command()


def changes_since_init(state):
    assert to_multiset(catalog_at(state.read("journal")).drop("seq")) == to_multiset(
        state.read("catalog")
    )
    return to_multiset(
        state.read("journal").where("seq > 0"), "op", "name", "pinned_rev"
    )


@pytest.mark.parametrize(
    "arguments",
    [{}, {"names": []}, {"names": ["ant"], "everything": True}, {"names": "ant"}],
)
def test_selection_rejects_invalid_arguments(arguments):
    with pytest.raises(UsageError):
        Selection(**arguments)


@pytest.mark.parametrize(
    "row",
    [entry("ant", "r2"), (None, "u", "p"), ("bee", None, "p"), ("bee", "u", None)],
)
def test_init_rejects_invalid_catalog_without_creating_store(spark, tmp_path, row):
    with pytest.raises(InvalidCatalog):
        init(spark, str(tmp_path), frame(spark, "packages", [entry("ant"), row]))
    assert not list(tmp_path.iterdir())


def test_init_rejects_existing_store_without_modifying_it(spark, tmp_path):
    init(spark, str(tmp_path), frame(spark, "packages", [entry("ant", None)]))
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(StoreError):
        init(spark, str(tmp_path), frame(spark, "packages", [entry("bee")]))
    assert sorted(tmp_path.rglob("*")) == files_before


def test_phase_resumes_with_own_result_after_concurrent_stream_commit(spark, start):
    run = start()

    def compute_with_concurrent_commit(_):
        run.store.commit(run.store.latest(), {"of_a_stream": Replace(spark.range(1))})
        return {"of_the_phase": Replace(spark.range(2))}

    assert run.phase("step", compute_with_concurrent_commit).version == 2
    assert (
        run.phase("step", compute_with_concurrent_commit).read("of_the_phase").count()
        == 2
    )
    assert run.store.latest().version == 2


@pytest.mark.parametrize(
    "answer", [{}, {"approved": True, "revision": "r1"}], ids=["none", "lapsed"]
)
def test_add_stays_pending_without_valid_approval(start, answer):
    run = start()
    with pytest.raises(UsageError):
        add(run, [])
    locators = [f"{URL}#owl", f"{URL}#ant", "nobody"]
    state = add(run, locators, **answer)
    assert to_multiset(state.read("pending_requests"), "recipe_text") == to_multiset(
        [("pkgname=owl\npkgver=2\npkgrel=1\n",)]
    )
    assert to_multiset(
        state.read("refused_requests"), "argument", "reason"
    ) == to_multiset([(f"{URL}#ant", "duplicate"), ("nobody", "registry_error")])
    assert not changes_since_init(state)


def test_add_is_idempotent(start, later):
    run, locators = start(), [f"{URL}#owl", f"{URL}#owl!OWL"]
    for _ in range(2):
        assert changes_since_init(
            add(later(run), locators, approved=True)
        ) == to_multiset([("add", "owl", "r2")])


def test_add_resumes_at_build_phase_and_retains_unbuilt_packages(start):
    run = start()
    crash_after_commits(
        1,
        lambda: add(
            run, [f"{URL}#owl"], approved=True, install=True, **NO_REQUIREMENTS_OPTIONS
        ),
    )
    state = add(run, [f"{URL}#owl"], approved=True, install=True)
    assert changes_since_init(state) == to_multiset([("add", "owl", "r2")])
    assert to_multiset(state.read("work_list").drop("requested_at")) == to_multiset(
        [(*entry("owl", "r2"), False, 0)]
    )
    assert to_multiset(state.read("install_plan"), "host", "action") == to_multiset(
        [("one", "blocked"), ("two", "blocked")]
    )


def test_update_changes_only_selected_approved_pins_and_is_idempotent(start, later):
    requests = [approval(1, "ant"), approval(2, "bee")]
    run = start(requests=requests)
    selection = Selection(["ant", "cat", "nobody"])
    state = update(run, selection)
    assert to_multiset(
        state.read("open_offers"), "name", "offered", "path"
    ) == to_multiset([("cat", "r2", "cat/PKGBUILD")])
    assert to_multiset(
        state.read("patches"), "name", "n_added", "n_removed"
    ) == to_multiset([("cat", 1, 1)])
    assert to_multiset(state.read("unknown_names")) == to_multiset([("nobody",)])
    assert to_multiset(
        get_package_changes(run.estate().comparison), "name"
    ) == to_multiset([("bee",), ("cat",)])
    rerun_state = update(later(run, requests=requests), selection)
    assert (
        changes_since_init(state)
        == changes_since_init(rerun_state)
        == to_multiset([("update", "ant", "r2")])
    )


def test_build_installs_only_after_all_selected_packages_are_built(start, later):
    results = [
        step(1, "build", "bee", "1-1"),
        step(2, "build", "cat", log="One or more PGP signatures could not be verified"),
    ]
    run = start(run_results=results)
    state = build(run, ALL, install=True, **NO_REQUIREMENTS_OPTIONS)
    assert to_multiset(state.read("build_outcomes"), "name", "outcome") == to_multiset(
        [("ant", "skipped"), ("bee", "built"), ("cat", "failed")]
    )
    assert (
        to_multiset(state.read("blocked_calls"), "name")
        == to_multiset(state.read("signature_failures"), "name")
        == to_multiset([("cat",)])
    )
    assert to_multiset(state.read("index"), "name", "version") == to_multiset(
        [("ant", "1-1"), ("bee", "1-1")]
    )
    assert state.read("install_list").isEmpty()

    retry = later(run, run_results=[*results, step(3, "build", "cat", "1-1")])
    crash_after_commits(
        1, lambda: build(retry, ALL, install=True, **NO_REQUIREMENTS_OPTIONS)
    )
    state = build(retry, ALL, install=True, **NO_REQUIREMENTS_OPTIONS)
    assert to_multiset(state.read("published_steps"), "run_id") == to_multiset(
        [(1,), (3,)]
    )
    assert to_multiset(
        state.read("install_list").where("host = 'one'"), "name", "action"
    ) == to_multiset([("bee", "replace"), ("cat", "install")])


def test_install_upserts_fleet_and_is_idempotent(start, later):
    run, names = start(), ["bee", "cat"]
    state = install(run, Selection(names))
    expected_fleet = [
        ("one", "ant", "1-1", True),
        ("one", "bee", "0-1", False),
        ("one", "lib", "1-1", False),
    ]
    expected_fleet += [("two", "bee", "0-1", True), ("guest", "bee", "0-0", True)]
    assert to_multiset(state.read("fleet")) == to_multiset(expected_fleet)
    assert to_multiset(state.read("unavailable")) == to_multiset([("cat",)])
    assert install(later(run), Selection(names)).read("install_list").isEmpty()
    forced_state = install(later(run), Selection(names, force=True))
    assert to_multiset(forced_state.read("install_list"), "action") == to_multiset(
        [("reinstall",)] * 2
    )
    assert to_multiset(forced_state.read("fleet")) == to_multiset(expected_fleet)


def test_new_inventory_dump_overrides_orders_for_its_host_only(start, later):
    run = start()
    install(run, Selection(["bee"]))
    lines = [
        *TABLES["inventory_lines"],
        ("two", june_timestamp(2), "ant 1-1", True, june_timestamp(2)),
        ("guest", june_timestamp(2), "", None, june_timestamp(2)),
    ]
    state = install(later(run, inventory_lines=lines), Selection(["bee"]))
    assert to_multiset(state.read("install_list"), "host", "action") == to_multiset(
        [("two", "install")]
    )
    assert state.read("fleet").where("host = 'guest'").isEmpty()


def test_upgrade_installs_successful_builds_and_tracks_pending_builds(start, later):
    requests = [approval(seq, name) for seq, name in enumerate(["ant", "bee", "cat"])]
    results = [step(1, "upgrade", "ant"), step(2, "upgrade", "bee", "2-1")]
    run = start(requests=requests, run_results=results)
    crash_after_commits(1, lambda: upgrade(run, ALL, **NO_REQUIREMENTS_OPTIONS))
    state = upgrade(run, ALL, **NO_REQUIREMENTS_OPTIONS)
    assert changes_since_init(state) == to_multiset(
        [("update", name, "r2") for name in ("ant", "bee", "cat")]
    )
    assert to_multiset(state.read("failed_upgrades"), "name") == to_multiset([("ant",)])
    assert to_multiset(state.read("work_list"), "name", "pinned_rev") == to_multiset(
        [("cat", "r2")]
    )
    assert to_multiset(state.read("install_list"), "name", "version") == to_multiset(
        [("bee", "2-1")] * 2
    )

    results.append(step(3, "upgrade", "cat", "2-1"))
    state = upgrade(
        later(run, requests=requests, run_results=results),
        ALL,
        **NO_REQUIREMENTS_OPTIONS,
    )
    assert to_multiset(state.read("install_list"), "name", "version") == to_multiset(
        [("cat", "2-1")] * 2
    )
    assert state.read("awaiting_upgrade").isEmpty()


def test_remove_lists_files_to_purge_cascades_and_is_journaled_once(start, later):
    run = start()
    install(run, Selection(["ant"]), **NO_REQUIREMENTS_OPTIONS)
    state = remove(run, Selection(["bee", "bee", "nobody"]))
    assert to_multiset(
        state.read("removals"), "name", "status", "n_hosts"
    ) == to_multiset([("bee", "removed", 2), ("nobody", "not_found", 0)])
    assert to_multiset(state.read("purge_list"), "path") == to_multiset(
        [(package_file("bee", "0-0"),)]
    )
    assert to_multiset(state.read("uninstall_list")) == to_multiset(
        [
            ("one", "bee", "target"),
            ("one", "ant", "dependent"),
            ("one", "lib", "orphan"),
            ("guest", "bee", "target"),
        ]
    )
    assert to_multiset(state.read("fleet"), "host", "name") == to_multiset(
        [("two", "ant")]
    )
    assert remove(run, Selection(["bee"])).version == state.version
    assert changes_since_init(drop(later(run), Selection(["bee"]))) == to_multiset(
        [("remove", "bee", None)]
    )
    assert run.store.at(0).read("catalog").count() == 3


def test_publish_ignores_dropped_packages_and_stale_late_results(start, later):
    results = [
        step(5, "build", "ant", "1-5"),
        step(6, "build", "bee", "1-6"),
        step(7, "build", "cat", ""),
    ]
    results[-1] = (*results[-1][:4], 0, None, ["junk", None], *results[-1][7:])
    run = start(run_results=results)
    publish(run)
    drop(run, Selection(["bee"]))
    state = publish(later(run, run_results=[*results, step(4, "build", "ant", "9-9")]))
    assert to_multiset(state.read("index"), "name", "version") == to_multiset(
        [("ant", "1-5")]
    )
    assert to_multiset(state.read("malformed_files"), "path") == to_multiset(
        [("junk",), (None,)]
    )


def make_feed_entry(seq, name, op, day, rev="r2"):
    return (
        seq,
        name,
        op,
        *(entry(name, rev)[1:] if op != "remove" else [None] * 3),
        june_timestamp(day),
        june_timestamp(day),
    )


def test_restore_and_sync_journal_only_changed_entries(start, later):
    feed = [
        make_feed_entry(1, "ant", "add", 1, "r1"),
        make_feed_entry(2, "owl", "add", 1, "lost"),
        make_feed_entry(3, "owl", "remove", 5),
    ]
    run = start(catalog_journal=feed)
    state = restore(run, june_timestamp(3))
    assert to_multiset(state.read("restore_rebuilds")) == to_multiset([entry("ant")])
    assert to_multiset(state.read("unrecoverable"), "name") == to_multiset([("owl",)])
    expected = [
        ("remove", "bee", None),
        ("remove", "cat", None),
        ("add", "owl", "lost"),
        ("remove", "owl", None),
    ]
    for _ in range(2):
        assert changes_since_init(
            sync(later(run, catalog_journal=feed))
        ) == to_multiset(expected)


def test_merge_resumes_and_late_lower_seq_entry_does_not_undo_removal(start, later):
    feed = [
        make_feed_entry(9, "ant", "remove", 1),
        make_feed_entry(5, "ant", "update", 2),
        make_feed_entry(6, "owl", "add", 3),
    ]
    run = start(catalog_journal=feed)
    crash_after_commits(1, lambda: merge(run, commits=3))
    assert unmerged_days(run.estate()) == [
        june_timestamp(2).date(),
        june_timestamp(3).date(),
    ]
    state = merge(run)
    assert to_multiset(state.read("catalog")) == to_multiset(
        [entry("bee"), entry("cat"), entry("owl", "r2")]
    )
    assert merge(run).version == state.version
    state = merge(
        later(run, catalog_journal=[*feed, make_feed_entry(10, "bee", "remove", 3)])
    )
    assert changes_since_init(state) == to_multiset(
        [("remove", "ant", None), ("add", "owl", "r2"), ("remove", "bee", None)]
    )


def test_removed_package_is_republished_only_by_newer_build(start, later):
    results = [step(5, "build", "bee", "1-5")]
    run = start(run_results=results)
    remove(run, Selection(["bee"]))
    results.append(step(4, "build", "bee", "1-4"))
    build_state = build(
        later(run, run_results=results), Selection(["ant"]), **NO_REQUIREMENTS_OPTIONS
    )
    assert to_multiset(build_state.read("index"), "name") == to_multiset([("ant",)])
    state = publish(later(run, run_results=[*results, step(6, "build", "bee", "1-6")]))
    assert to_multiset(state.read("index"), "name", "version") == to_multiset(
        [("ant", "1-1"), ("bee", "1-6")]
    )


def test_add_defers_install_until_build_is_reported(start, later):
    run = start()
    assert (
        add(run, [f"{URL}#owl"], approved=True, install=True, **NO_REQUIREMENTS_OPTIONS)
        .read("install_list")
        .isEmpty()
    )
    results = [(*step(1, "build", "owl", "2-1")[:8], datetime.now(UTC))]
    state = add(
        later(run, run_results=results),
        [f"{URL}#owl", f"{URL}#owl!chick"],
        approved=True,
        install=True,
    )
    assert to_multiset(state.read("install_list"), "host", "name") == to_multiset(
        [("one", "owl"), ("two", "owl")]
    )
    assert (
        to_multiset(state.read("awaiting_install"), "name")
        == to_multiset(state.read("work_list"), "name")
        == to_multiset([("chick",)])
    )


def test_orders_stay_open_until_confirmed_by_inventory_or_superseded(start, later):
    def get_open_orders(state):
        return to_multiset(
            state.read("open_orders").where("host = 'two'"), "name", "kind"
        )

    run = start()
    install(run, Selection(["ant"]), **NO_REQUIREMENTS_OPTIONS)
    assert get_open_orders(install(later(run), Selection(["bee"]))) == to_multiset(
        [("ant", "install"), ("bee", "install")]
    )
    lines = [("two", datetime.now(UTC), "ant 1-1", True, datetime.now(UTC))]
    assert get_open_orders(confirm(later(run, inventory_lines=lines))) == to_multiset(
        [("bee", "install")]
    )
    requests = [(1, 1, "remove", "bee", None, None, None, datetime.now(UTC))]
    for _ in range(2):
        assert get_open_orders(
            confirm(later(run, requests=requests), queued=True)
        ) == to_multiset([("bee", "remove")])


def test_confirmed_queued_order_stays_closed_after_being_superseded(start, later):
    def confirm_with_inventory(line):
        lines = [
            (host, datetime.now(UTC), line, True, datetime.now(UTC))
            for host in ("one", "two")
        ]
        return confirm(
            later(run, requests=requests, inventory_lines=lines), queued=True
        ).read("open_orders")

    run = start()
    requests = [(1, 1, "remove", "ant", None, None, None, june_timestamp())]
    assert confirm_with_inventory("lib 1-1").isEmpty()
    assert (
        install(later(run), Selection(["ant"], force=True), **NO_REQUIREMENTS_OPTIONS)
        .read("open_orders")
        .count()
        == 2
    )
    assert (
        confirm_with_inventory("ant 1-1").isEmpty()
        and confirm_with_inventory("ant 1-1").isEmpty()
    )


def test_scheduled_builds_persist_across_commands_until_reported(start, later):
    recipe = (URL, "r1", "cat/PKGBUILD", b"pkgver=1\npkgrel=1\ndepends=(bee)\n")
    run = start(
        tree_files=[
            *(row for row in TABLES["tree_files"] if row[:3] != recipe[:3]),
            recipe,
        ]
    )
    assert to_multiset(
        schedule(run, ALL).read("work_list"), "name", "wave"
    ) == to_multiset([("bee", 0), ("cat", 1)])
    state = upgrade(
        later(
            run,
            requests=[approval(1, "ant")],
            run_results=[step(1, "build", "bee", "1-1")],
        ),
        ALL,
    )
    assert to_multiset(state.read("work_list"), "name", "wave") == to_multiset(
        [("ant", 0), ("cat", 1)]
    )


def test_review_answer_is_stored_once_and_applied_by_next_update(start, later):
    run = start(requests=[approval(1, "bee")])
    selection = Selection(["ant", "bee"])
    answers = [
        Answer("recipe", *fields)
        for fields in [("ant", "r2", True), ("ant", "r0", False), ("bee", "r2", False)]
    ]
    state = review(run, selection, answers)
    assert to_multiset(state.read("patches"), "name") == to_multiset(
        [("ant",), ("bee",)]
    ) and not changes_since_init(state)
    assert to_multiset(
        state.read("refused_answers"), "argument", "reason"
    ) == to_multiset([("ant", "lapsed")])
    assert to_multiset(review(later(run), selection).read("answers")) == to_multiset(
        state.read("answers")
    )
    assert changes_since_init(update(run, ALL)) == to_multiset(
        [("update", "ant", "r2")]
    )


def test_install_transaction_is_atomic_and_lists_dependencies_first(start, later):
    run = start()
    state = install_with_requirements(run, Selection(["ant"]))
    assert to_multiset(
        state.read("blocked_transactions"), "host", "name"
    ) == to_multiset([("two", "lib")])
    assert state.read("open_orders").isEmpty()
    run_with_dependency = later(
        run, repo_lines=[*TABLES["repo_lines"], (3, "core lib 1-1")]
    )
    state = install_with_requirements(run_with_dependency, Selection(["ant"]))
    (table_path,) = state.locations("transactions")
    assert pq.read_table(f"{table_path}/for_host=two".removeprefix("file:"))[
        "name"
    ].to_pylist() == ["lib", "bee", "ant"]
    assert to_multiset(
        state.read("fleet").where("host = 'two' AND is_explicit"), "name"
    ) == to_multiset([("ant",)])


@pytest.mark.parametrize("command", [install_with_requirements, remove])
def test_listing_without_dependency_metadata_raises(start, command):
    with pytest.raises(NoRequirementsError):
        command(start(repo_lines=[(1, "local ant 1-1")]), Selection(["ant"]))


def test_bundle_reports_unexported_packages_and_detects_missing_or_modified_files(
    spark, start, tmp_path
):
    write_bundle(start().estate(), Selection(["ant", "bee", "nobody"]), str(tmp_path))
    bundle = Store(spark, str(tmp_path))
    files_df = bundle.latest().read("files")
    assert to_multiset(files_df, "rev", "path") == to_multiset(
        [("r1", "ant/PKGBUILD"), ("r1", "bee/PKGBUILD")]
    )
    assert to_multiset(bundle.latest().read("not_exported")) == to_multiset(
        [("nobody", "not_found")]
    )
    for corrupted_df in (
        files_df.where("path != 'ant/PKGBUILD'"),
        files_df.withColumn("content", files_df.path.cast("binary")),
    ):
        bundle.commit(bundle.latest(), {"files": Replace(corrupted_df)})
        with pytest.raises(CorruptBundleError, match="ant"):
            read_bundle(spark, str(tmp_path))
