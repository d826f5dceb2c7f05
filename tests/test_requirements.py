"""Test build and install dependency resolution against hand-computed cases and a reference graph traversal."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow.parquet as pq
import pytest

from pinfold.commands.add import add
from pinfold.commands.build import schedule, schedule_builds
from pinfold.commands.init import create_dry_run
from pinfold.commands.install import install
from pinfold.commands.queue import work_queue
from pinfold.commands.requirements import provision_builds, roll_out_with_requirements
from pinfold.commands.run import Run, Selection
from pinfold.commands.upgrade import upgrade
from pinfold.operators import recipes
from pinfold.operators.installs import INSTALL_ACTIONS
from pinfold.sources.tables import read_table
from tests import test_commands as zoo
from tests.support import to_multiset, frame, june_timestamp, records, run_reference_sql


def reached(roots, graph, excluded=()):
    visited = list(dict.fromkeys(roots))
    for name in visited:
        visited += [
            dep for dep in graph[name] if dep not in excluded and dep not in visited
        ]
    return set(visited)


def reference_waves(names, graph):
    reachable = {name: reached([name], graph) for name in names}
    waves = {}
    for name in sorted(names, key=lambda name: len(reachable[name])):
        waves[name] = 1 + max(
            (
                waves[dep]
                for dep in reachable[name] & names
                if name not in reachable[dep]
            ),
            default=-1,
        )
    return waves


class SampleReference:
    """Expected results for the sample tables, computed with reference SQL. Only recipe parsing uses the library."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.rows = cache(lambda name: records(run_reference_sql(folder, name)))
        self.graph = cache(self._graph)
        self.held = defaultdict(set)
        for row in self.rows("ingest_installed"):
            self.held[row["host"]].add(row["name"])

    def _graph(self, catalog):
        """Return the build dependencies, runtime dependencies and available package names for a catalog."""
        packages = self.spark.createDataFrame(run_reference_sql(self.folder, catalog))
        packages = packages.select("name", "git_url", "pkgbuild_path", "pinned_rev")
        dep_lists = recipes.read_requirement_lists(
            packages, read_table(self.spark, self.folder, "tree_files")
        ).toArrow()
        resolved = {row["name"] for row in records(dep_lists) if row["is_resolved"]}
        edges = [
            row for row in self.rows("ingest_depends") if row["name"] not in resolved
        ]
        build_deps = defaultdict(set)
        runtime_deps = defaultdict(set)
        for edge in edges + records(
            recipes.recipe_requirements(self.spark.createDataFrame(dep_lists))
        ):
            for graph in (
                [build_deps, runtime_deps]
                if edge.get("kind", "depends") == "depends"
                else [build_deps]
            ):
                graph[edge["name"]].add(edge["requirement"])
        with_recipe = {
            row["name"]
            for row in records(dep_lists)
            if row["resolution"] != "recipe_missing"
        }
        return (
            build_deps,
            runtime_deps,
            with_recipe | {row["name"] for row in self.rows("listing_entries")},
        )


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return SampleReference(spark, sample_folder)


@pytest.fixture(scope="module")
def result(spark, sample_folder):
    """Yield a function that returns a job's result. Small jobs mostly wait, so they run concurrently."""
    with ThreadPoolExecutor() as pool:
        jobs = schedule_builds, provision_builds, roll_out_with_requirements
        futures = {job: pool.submit(job, spark, sample_folder) for job in jobs}
        yield lambda job: futures[job].result()


def test_schedule_builds_matches_reference_traversal(result, sample):
    due = {
        row["name"]: row["action"]
        for row in sample.rows("plan_builds")
        if row["action"] != "up_to_date"
    }
    build_deps, _, available = sample.graph("catalog_scan")
    waves = reference_waves(due.keys(), build_deps)
    missing_deps = {
        name: reached(build_deps[name], build_deps) - available for name in due
    }
    expected = [
        (name, due[name], waves[name], min(missing_deps[name], default=None))
        for name in due
    ]
    assert to_multiset(result(schedule_builds).drop("status")) == to_multiset(expected)


def test_provision_builds_matches_reference_traversal(result, sample):
    builds = {
        row["name"]
        for row in sample.rows("build_packages")
        if row["action"] not in ("not_found", "up_to_date")
    }
    upgrades = {row["name"] for row in sample.rows("plan_upgrade")}
    builders = set(
        pq.read_table(f"{sample.folder}/run_results.parquet")["host"]
        .drop_null()
        .to_pylist()
    )
    expected = []
    for command, catalog, names in (
        ("build", "catalog_scan", builds),
        ("upgrade", "update_packages", upgrades),
    ):
        build_deps, runtime_deps, available = sample.graph(catalog)
        for name, wave in reference_waves(names, build_deps).items():
            for host in builders:
                excluded = sample.held[host] | {name}
                required = reached(build_deps[name] - excluded, runtime_deps, excluded)
                expected.append(
                    (
                        command,
                        host,
                        name,
                        wave,
                        tuple(sorted(required)),
                        tuple(sorted(required - available)),
                    )
                )
    assert any(row[3] > 1 for row in expected) and any(row[5] for row in expected)
    assert to_multiset(result(provision_builds)) == to_multiset(expected)


def test_rollout_matches_reference_traversal(result, sample):
    entries = sorted(
        sample.rows("listing_entries"),
        key=lambda row: (row["repository"] == "local", row["line_no"]),
    )
    candidates = {row["name"]: (row["repository"], row["version"]) for row in entries}
    candidates |= {
        row["name"]: ("local", row["version"]) for row in sample.rows("publish_builds")
    }
    commands = {
        "upgrade": ("upgrade_packages", "update_packages"),
        "build": ("build_and_install", "catalog_scan"),
        "add": ("add_and_install", "add_packages"),
    }
    expected = []
    for command, (plan, catalog) in commands.items():
        runtime_deps, installs = sample.graph(catalog)[1], [
            row for row in sample.rows(plan) if row["action"] in INSTALL_ACTIONS
        ]
        for host in {row["host"] for row in installs}:
            targets = {row["name"] for row in installs if row["host"] == host}
            names = reached(targets, runtime_deps, sample.held[host])
            for name, wave in reference_waves(
                names, {name: runtime_deps[name] & names for name in names}
            ).items():
                role = "target" if name in targets else "requirement"
                expected.append(
                    (
                        command,
                        host,
                        name,
                        role,
                        *candidates.get(name, (None, None)),
                        wave,
                    )
                )
    assert {row[0] for row in expected if row[3] == "requirement"} == commands.keys()
    assert to_multiset(result(roll_out_with_requirements)) == to_multiset(expected)


@pytest.fixture
def run(spark, inputs):
    """Create a dry run in which the new `ant` and `owl` recipes have dependencies.

    Both require `bee` and `gone` at runtime and `make` at build time. Only `gone` is unavailable.
    """
    dep_declarations = b"depends=(bee gone)\nmakedepends=(make)\n"
    extra_content = {
        ("r2", "ant/PKGBUILD"): dep_declarations,
        ("r2", "owl/PKGBUILD"): dep_declarations,
        ("r1", "bee/PKGBUILD"): b"depends=lib\n",
    }
    tables = {
        **zoo.TABLES,
        "tree_files": [
            (*file[:3], file[3] + extra_content.get(file[1:3], b""))
            for file in zoo.TABLES["tree_files"]
        ],
        "repo_lines": [
            *zoo.TABLES["repo_lines"],
            (3, "core lib 1-1"),
            (4, "core make 4", ["sh"]),
            (5, "core sh 5"),
        ],
        "inventory_lines": [
            *zoo.TABLES["inventory_lines"],
            ("builder", june_timestamp(), "lib 1-1", True, june_timestamp()),
        ],
        "requests": [
            zoo.approval(1, "ant"),
            (2, 2, "add", f"{zoo.URL}#owl", None, True, None, june_timestamp()),
        ],
        "run_results": [
            zoo.step(1, "upgrade", "ant", "2-1"),
            zoo.step(2, "build", "owl", "2-1"),
        ],
    }
    tables["requests"].append(
        (3, 3, "install", "ant", None, None, None, june_timestamp())
    )
    return create_dry_run(spark, inputs(**tables), catalog=True, index=True)


@pytest.mark.parametrize("name", ["ant", "owl"])
def test_updated_or_new_pin_includes_recipe_dependencies_by_default(run, name):
    state = (
        upgrade(run, zoo.ALL)
        if name == "ant"
        else add(run, run.estate()["requests"], install=True)
    )
    required = ("bee", "gone", "make", "sh")
    assert to_multiset(state.read("provisions")) == to_multiset(
        [("builder", name, 0, required, ("gone",), ("bee", "make", "sh"))]
    )
    assert to_multiset(state.read("doubtful_builds")) == to_multiset(
        [(name, "lacking", "gone")]
    )
    assert to_multiset(state.read("install_list"), "name") == to_multiset([(name,)] * 2)
    (folder,) = state.locations("rollout_plan")
    host_plan = pq.read_table(f"{folder}/for_host=two".removeprefix("file:"))
    assert host_plan["name"].to_pylist() == ["gone", "lib", "bee", name] and host_plan[
        "wave"
    ].to_pylist() == [0, 0, 1, 2]
    assert to_multiset(state.read("unsupplied")) == to_multiset(
        [("one", "gone"), ("two", "gone")]
    )
    expected_installed = [
        (name, "2-1", True),
        ("bee", "0-1", False),
        ("lib", "1-1", False),
    ]
    assert to_multiset(
        state.read("fleet").where("host = 'two'").drop("host")
    ) == to_multiset(expected_installed)


@pytest.mark.parametrize(
    "command",
    [lambda run: install(run, Selection(["ant"])), work_queue],
    ids=["call", "queue"],
)
def test_install_creates_orders_for_dependencies_in_listing(run, command):
    state = command(run)
    assert to_multiset(state.read("install_list"), "host", "name") == to_multiset(
        [("two", "ant")]
    )
    assert to_multiset(state.read("open_orders"), "name", "wanted") == to_multiset(
        [("ant", "1-1"), ("bee", "0-1"), ("lib", "1-1")]
    )


def test_refresh_parses_only_new_updated_or_previously_missing_recipes(
    spark, monkeypatch
):
    def refresh_lists(pins, exported_revs, dependency, previous=None):
        """Refresh with ``dependency`` as every recipe's only dependency, so it identifies the call that parsed it."""
        content = f"pkgver=1\npkgrel=1\ndepends=({dependency})\n".encode()
        packages = frame(
            spark,
            "packages",
            [(name, zoo.URL, "PKGBUILD", rev) for name, rev in pins.items()],
        )
        files = frame(
            spark,
            "tree_files",
            [(zoo.URL, rev, "PKGBUILD", content) for rev in exported_revs],
        )
        return spark.createDataFrame(
            recipes.refresh_requirement_lists(packages, files, previous).toArrow()
        )

    def get_deps_by_name(df):
        return {row["name"]: row["depends"] for row in records(df)}

    pins = {"same": "r1", "moved": "r1", "late": "r2", "unpinned": None}
    first = refresh_lists(pins | {"removed": "r1"}, ["r1"], "first")
    pins |= {"moved": "r2", "added": "r1"}
    all_reparsed = dict.fromkeys(pins, ["second"]) | {"unpinned": None}
    second = refresh_lists(pins, ["r1", "r2"], "second", first)
    assert get_deps_by_name(second) == all_reparsed | {
        "same": ["first"]
    } and second.count() == len(pins)
    monkeypatch.setattr(recipes, "READER_VERSION", recipes.READER_VERSION + 1)
    assert (
        get_deps_by_name(refresh_lists(pins, ["r1", "r2"], "second", first))
        == all_reparsed
    )


def test_store_persists_requirement_lists_parsed_by_command(run, inputs):
    expected = to_multiset(run.estate().requirement_lists)
    schedule(run, zoo.ALL)
    without_files = Run(run.store, inputs()).estate().requirement_lists
    assert to_multiset(without_files) == expected and ("bee", ("lib",)) in to_multiset(
        without_files, "name", "depends"
    )
