"""Test set-based queue processing against the individual commands and a sequential reference model."""

import random

import pytest

from pinfold.commands.add import add
from pinfold.commands.build import build
from pinfold.commands.init import create_dry_run
from pinfold.commands.install import install
from pinfold.commands.publish import publish
from pinfold.commands.queue import work_queue
from pinfold.commands.remove import remove
from pinfold.commands.run import Run, Selection
from pinfold.commands.update import update
from pinfold.operators import cascades, rollouts
from pinfold.scale import spreading, walks
from tests import test_commands as zoo
from tests.support import to_multiset, frame, june_timestamp, records

URL = "https://forge.test/zoo/all.git"
HOSTS = ["one", "two", "three"]

# Recipe folder for each package. Split packages share a folder, and the recipe in "still" never changes.
FOLDERS = {
    "ant": "a",
    "ant-docs": "a",
    "ant-gui": "a",
    "bee": "still",
    "cat-git": "c",
    "eel-git": "e",
    "owl": "o",
}
OBSERVED_VERSIONS = {("cat-git", "r1"): "7-1", ("cat-git", "r2"): "8-1"}
PINS = {
    "ant": "r1",
    "ant-docs": "r2",
    "ant-gui": "r1",
    "bee": "r1",
    "cat-git": "r1",
    "eel-git": None,
}
INDEX = {"ant": "1-1", "ant-docs": "2-1", "cat-git": "6-1"}
FLEET = {
    ("one", "ant"): "1-1",
    ("two", "ant"): "0-1",
    ("two", "owl"): "2-1",
    ("guest", "ant"): "0-1",
}
FLEET |= {
    (host, name): "0-1" for host in ("two", "guest") for name in ("app", "lib", "libc")
}
REQUIRES = {
    "app": ["ant"],
    "ant-gui": ["ant", "bee"],
    "ant": ["lib", "ant"],
    "lib": ["libc"],
    "owl": ["libc"],
}


def text_version(folder, rev):
    return 1 if folder == "still" else int(rev[1:])


class QueueReferenceModel:
    """Reference implementation of the queue that applies one request at a time."""

    def __init__(self, steps):
        self.pins = dict(PINS)
        self.index = dict(INDEX)
        self.fleet = dict(FLEET)
        self.steps = steps
        self.explicit = set()

    def wanted(self, name):
        if name.endswith("-git"):
            return OBSERVED_VERSIONS.get((name, self.pins[name]))
        return f"{text_version(FOLDERS[name], self.pins[name])}-1"

    def add(self, name, request):
        if name in self.pins:
            return "duplicate", 0
        if request["approved"]:
            self.pins[name] = "r2"
        return self.answer(request, "added")

    def recipe(self, name, request):
        if (
            self.pins.get(name) != "r1"
            or FOLDERS[name] == "still"
            or request["offered"] != "r2"
        ):
            return "lapsed" if name in self.pins else "not_found", 0
        if request["approved"]:
            self.pins[name] = "r2"
        return self.answer(request, "recipe_update")

    def vcs(self, name, request):
        if name not in self.pins:
            return "not_found", 0
        is_applicable = name.endswith("-git") and request["offered"] == self.wanted(
            name
        ) != self.index.get(name)
        return self.answer(request, "vcs_update") if is_applicable else ("lapsed", 0)

    def build(self, name, request):
        if name not in self.pins:
            return "not_found", 0
        if (
            not request["forced"]
            and name in self.index
            and self.index[name] == self.wanted(name)
        ):
            return "skipped", 0
        step = next(
            (
                s
                for s in self.steps
                if s["name"] == name and s["started_at"] >= request["requested_at"]
            ),
            None,
        )
        if step is None or step["exit_code"]:
            return "failed" if step else "waiting", 0
        self.index |= dict.fromkeys(get_siblings(name), step["version"])
        return "built", 0

    def install(self, name, request):
        if name not in self.index:
            return "unavailable", 0
        target_hosts = [
            host
            for host in HOSTS
            if request["forced"] or self.fleet.get((host, name)) != self.index[name]
        ]
        self.explicit |= {
            (host, name) for host in target_hosts if (host, name) not in self.fleet
        }
        self.fleet |= {(host, name): self.index[name] for host in target_hosts}
        return "installed" if target_hosts else "skipped", len(target_hosts)

    def remove(self, name, _):
        outcome = "removed" if name in self.pins or name in self.index else "not_found"
        self.pins.pop(name, None)
        self.index.pop(name, None)
        affected_hosts = [host for host, package in self.fleet if package == name]
        for host in affected_hosts:
            self.cascade(host, {name})
        return outcome, len(affected_hosts)

    def cascade(self, host, removed):
        def get_requirements(names):
            return {
                requirement
                for name in names
                for requirement in REQUIRES.get(name, [])
                if requirement != name
            }

        installed = {name for fleet_host, name in self.fleet if fleet_host == host}
        while frontier := {
            name for name in installed - removed if get_requirements([name]) & removed
        }:
            removed |= frontier
        auto_installed = {
            name for name in installed if (host, name) not in self.explicit
        }
        while frontier := (
            auto_installed - removed - get_requirements(installed - removed)
        ) & get_requirements(removed):
            removed |= frontier
        for name in removed:
            del self.fleet[host, name]
            self.explicit.discard((host, name))

    @staticmethod
    def answer(request, approved_outcome):
        return {True: approved_outcome, False: "declined", None: "pending"}[
            request["approved"]
        ], 0

    def apply(self, request):
        name = request["argument"].rpartition("!")[2]
        prior_state = self.pins.get(name), self.index.get(name)
        outcome, n_hosts = getattr(self, request["kind"])(name, request)
        return (
            request["seq"],
            request["call_id"],
            request["kind"],
            name,
            outcome,
            *prior_state,
            n_hosts,
        )


def get_siblings(name):
    return [other for other, folder in FOLDERS.items() if folder == FOLDERS[name]]


def random_request(rng, seq):
    kind = rng.choices(
        ["add", "recipe", "vcs", "build", "install", "remove"],
        [3, 3, 3, 9, 4, seq // 80],
    )[0]
    name = rng.choice(list(FOLDERS))
    return {
        "seq": seq,
        "call_id": seq,
        "kind": kind,
        "argument": f"{URL}#{FOLDERS[name]}!{name}" if kind == "add" else name,
        "offered": rng.choice(["r2", "r0"] if kind == "recipe" else ["7-1", "8-1"]),
        "approved": rng.choice([True, True, False, None]),
        "forced": rng.choice([True, False, False, None, None]),
        "requested_at": june_timestamp(minutes=seq),
    }


def random_step(rng, run_id):
    name = rng.choice(list(FOLDERS))
    version = rng.choice(["1-1", "2-1", f"{run_id}-9"])
    return {
        "version": version,
        "run_id": run_id,
        "pos": 0,
        "command": "build",
        "name": name,
        "exit_code": rng.choice([0, 0, 0, 1]),
        "files": [
            f"/p/{sibling}-{version}-any.pkg.tar.zst" for sibling in get_siblings(name)
        ]
        + [None, "junk"],
        "started_at": june_timestamp(minutes=4 * run_id),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_queue_matches_sequential_reference_model(spark, inputs, seed):
    rng = random.Random(seed)
    requests = [random_request(rng, seq) for seq in range(240)]
    steps = [random_step(rng, run_id) for run_id in range(55)]
    tables = {
        "packages": [
            (name, URL, f"{FOLDERS[name]}/PKGBUILD", pin) for name, pin in PINS.items()
        ],
        "tree_files": [
            (
                URL,
                rev,
                f"{folder}/PKGBUILD",
                f"pkgver={text_version(folder, rev)}\npkgrel=1".encode(),
            )
            for folder in FOLDERS.values()
            for rev in ("r1", "r2")
        ],
        "head_fetches": [(1, URL, "r2", june_timestamp())],
        "recipe_probes": [
            (i, *key, version)
            for i, (key, version) in enumerate(OBSERVED_VERSIONS.items())
        ],
        "repo_lines": [
            (
                i,
                f"local {name} {INDEX[name]}" if name in INDEX else f"core {name} 0-1",
                REQUIRES.get(name),
            )
            for i, name in enumerate({**INDEX, **REQUIRES})
        ],
        "fleet_hosts": [(host,) for host in HOSTS],
        "inventory_lines": [
            (host, june_timestamp(), f"{name} {version}")
            for (host, name), version in FLEET.items()
        ],
        "run_results": steps + steps[:9],
    }
    run = create_dry_run(
        spark, inputs(requests=requests[:150], **tables), catalog=True, index=True
    )
    work_queue(run, **zoo.NO_REQUIREMENTS_OPTIONS)
    state = work_queue(
        Run(run.store, inputs(requests=requests, **tables)),
        **zoo.NO_REQUIREMENTS_OPTIONS,
    )

    model = QueueReferenceModel(steps)
    assert to_multiset(state.read("queue_outcomes")) == to_multiset(
        [model.apply(request) for request in requests]
    )
    assert to_multiset(state.read("catalog"), "name", "pinned_rev") == to_multiset(
        list(model.pins.items())
    )
    assert to_multiset(state.read("index"), "name", "version") == to_multiset(
        list(model.index.items())
    )
    assert to_multiset(state.read("fleet"), "host", "name", "version") == to_multiset(
        [(*key, v) for key, v in model.fleet.items()]
    )


def test_queue_state_matches_running_commands_sequentially(spark, inputs):
    calls = [
        ("add", f"{zoo.URL}#owl", None),
        ("build", "owl", "7-7"),
        ("recipe", "cat", None),
        ("build", "cat", "7-7"),
        ("install", "cat", None),
        ("remove", "bee", None),
        ("remove", "owl", None),
        ("build", "cat", None),
    ]
    requests = [
        (seq, seq, *call[:2], "r2", True, None, june_timestamp(2, hours=seq))
        for seq, call in enumerate(calls)
    ]
    steps = [
        (*zoo.step(seq, *call)[:8], june_timestamp(2, hours=seq))
        for seq, call in enumerate(calls)
        if call[2]
    ]
    owl_artifact = zoo.package_file("owl", "7-7")
    tables = {**zoo.TABLES, "artifacts": [*zoo.TABLES["artifacts"], (owl_artifact, 1)]}
    tables["recipe_probes"] = [
        *tables["recipe_probes"],
        (2, "owl", "r2", None, [owl_artifact], june_timestamp()),
    ]

    folder = inputs(**tables, requests=requests, run_results=steps)
    run = create_dry_run(spark, folder, catalog=True, index=True)
    queue_state = work_queue(run)
    store = create_dry_run(spark, folder, catalog=True, index=True).store
    expected_lists = {}
    for seq, (kind, argument, _) in enumerate(calls):
        command_run = Run(
            store,
            inputs(
                **tables,
                requests=requests,
                run_results=[step for step in steps if step[0] <= seq],
            ),
        )
        command = {
            "recipe": update,
            "build": build,
            "install": install,
            "remove": remove,
        }.get(kind)
        command_state = (
            command(
                command_run, Selection([argument], since=june_timestamp(2, hours=seq))
            )
            if command
            else add(command_run, [argument], True)
        )
        for table in {
            "install": ["install_list"],
            "remove": ["uninstall_list", "purge_list"],
        }.get(kind, []):
            expected_lists[table] = expected_lists.get(
                table, to_multiset([])
            ) + to_multiset(command_state.read(table))

    for table in ("catalog", "index", "fleet", "published_steps", "work_list"):
        assert to_multiset(queue_state.read(table)) == to_multiset(
            command_state.read(table)
        ), table
    assert {
        table: to_multiset(queue_state.read(table)) for table in expected_lists
    } == expected_lists
    assert to_multiset(
        queue_state.read("open_orders").drop("ordered_at")
    ) == to_multiset(command_state.read("open_orders").drop("ordered_at"))
    queue_journal, command_journal = (
        state.read("journal").where("seq > 0").sort("seq").select("op", "name")
        for state in (queue_state, command_state)
    )
    assert records(queue_journal) == records(
        command_journal
    ) and zoo.changes_since_init(queue_state) == zoo.changes_since_init(command_state)
    assert to_multiset(publish(run).read("index"), "name", "version") == to_multiset(
        [("ant", "1-1"), ("cat", "7-7")]
    )


INSTALLED_SCHEMA = "host string, name string, version string, is_explicit boolean"


def host_changes(spark, requests, installed, requirements):
    return rollouts.compute_ordered_changes(
        frame(spark, "seq long, name string, version string, forced boolean", requests),
        frame(spark, "fleet_hosts", zip(HOSTS)),
        frame(spark, INSTALLED_SCHEMA, installed),
        frame(spark, "name string, requirement string", requirements),
    )


def replay_changes_sequentially(host, requests, installed, requirements):
    state = {name: rest for row_host, name, *rest in installed if row_host == host}
    for seq, name, version, forced in requests:
        if version and host in HOSTS:
            old_version, is_explicit = state.get(name, (None, True))
            if old_version != version or forced:
                state[name] = version, is_explicit
                yield host, seq, name, {None: "install", version: "reinstall"}.get(
                    old_version, "replace"
                ), *state[name]
        elif not version and name in state:
            removed = {name: "target"}
            while (
                frontier := {
                    dependent
                    for dependent, requirement in requirements
                    if requirement in removed and dependent in state
                }
                - removed.keys()
            ):
                removed |= dict.fromkeys(frontier, "dependent")
            while frontier := {
                requirement
                for dependent, requirement in requirements
                if dependent in removed
                and requirement in state.keys() - removed.keys()
                and not state[requirement][1]
                if all(
                    src in removed or src not in state
                    for src, dst in requirements
                    if dst == requirement != src
                )
            }:
                removed |= dict.fromkeys(frontier, "orphan")
            yield from (
                (host, seq, package, reason, None, None)
                for package, reason in removed.items()
            )
            state = {
                package: entry
                for package, entry in state.items()
                if package not in removed
            }


def test_grouped_replay_and_safe_installs_match_full_host_replay(spark, monkeypatch):
    monkeypatch.setattr(rollouts, "UNSPLIT_PACKAGES", 12)
    rng = random.Random(3)
    names = [f"p{i}" for i in range(60)]
    hosts = [*HOSTS, "guest", "visitor"]
    requirements = sorted({(rng.choice(names), rng.choice(names)) for _ in range(70)})
    installed = [
        (host, name, "1", rng.choice([True, False, None]))
        for host in hosts
        for name in rng.sample(names, 35)
    ]
    requests = [
        (
            (seq, rng.choice(names[:9]), None, None)
            if seq % 6 == 0
            else (
                seq,
                rng.choice(names),
                rng.choice("112"),
                rng.choice([True, False, None]),
            )
        )
        for seq in range(1, 200)
    ]
    expected = [
        change
        for host in hosts
        for change in replay_changes_sequentially(
            host, requests, installed, requirements
        )
    ]
    assert len({change[3] for change in expected}) == 6
    assert to_multiset(
        host_changes(spark, requests, installed, requirements)
    ) == to_multiset(expected)


def test_large_host_replay_uses_small_groups_and_skips_safe_installs(
    spark, monkeypatch
):
    replay_inputs = []
    original_replay = rollouts._replay
    monkeypatch.setattr(rollouts, "UNSPLIT_PACKAGES", 50)
    monkeypatch.setattr(
        rollouts,
        "_replay",
        lambda df: replay_inputs.append(df.toPandas()) or original_replay(df),
    )
    requirements = [
        (f"app{i}", requirement)
        for i in range(1000)
        for requirement in (f"lib{i}", "libc")
    ]
    installed = [
        ("one", name, "1", name.startswith("app"))
        for name in set(sum(requirements, ()))
    ]
    requests = [(i, f"app{i}", None if i < 100 else "2", None) for i in range(1000)]
    actions = to_multiset(
        host_changes(spark, requests, installed, requirements).where("host = 'one'"),
        "action",
    )
    assert actions == {("target",): 100, ("orphan",): 100, ("replace",): 900}
    assert (
        len(replay_inputs[0]) == 300
        and replay_inputs[0].groupby(["host", "group"]).size().max() == 3
    )


def test_oversized_groups_match_sequential_replay(spark, monkeypatch):
    replay_inputs = []
    original_replay = rollouts._replay
    monkeypatch.setattr(rollouts, "GROUP_ROWS", 100)
    monkeypatch.setattr(
        rollouts,
        "_replay",
        lambda df: replay_inputs.append(df.toPandas()) or original_replay(df),
    )
    # Use many small, dense subgraphs to cover combinations of cycles, orphans and installs after removals.
    rng = random.Random(4)
    subgraphs = [[f"{letter}{i}" for letter in "abcde"] for i in range(400)]
    names = [name for subgraph in subgraphs for name in subgraph]
    requirements = sorted(
        {
            (rng.choice(subgraph), rng.choice(subgraph))
            for subgraph in subgraphs
            for _ in range(7)
        }
    )
    sizes = {"one": 1800, "two": 1000, "three": 0, "guest": 1600, "visitor": 50}
    installed = [
        (host, name, "1", rng.choice([True, False, False, None]))
        for host, size in sizes.items()
        for name in rng.sample(names, size)
    ]
    requests = [
        (
            seq,
            rng.choice(names),
            rng.choice(["1", "2", None]),
            rng.choice([True, False, None]),
        )
        for seq in range(-5, 4000)
    ]
    expected = []
    for subgraph in map(set, subgraphs):
        subgraph_inputs = [
            [row for row in rows if row[1] in subgraph]
            for rows in (requests, installed, requirements)
        ]
        expected += [
            change
            for host in sizes
            for change in replay_changes_sequentially(host, *subgraph_inputs)
        ]
    assert len({change[3] for change in expected}) == 6
    assert to_multiset(
        host_changes(spark, requests, installed, requirements)
    ) == to_multiset(expected)
    assert set(replay_inputs[0].host) == {"visitor"}


def test_shared_dependency_is_scanned_in_balanced_partitions_and_few_iterations(
    cluster_like, monkeypatch
):
    scans = []
    original_timelines = cascades._timelines
    monkeypatch.setattr(
        cascades,
        "_timelines",
        lambda intervals: scans.append(original_timelines(intervals)) or scans[-1],
    )
    app_rows = [("one", f"app{i}", None, "1", True, ["libc"]) for i in range(3000)]
    library_rows = [
        ("one", "libc", None, "1"),
        *(("one", "libc", seq, "1" if seq % 2 else None) for seq in range(3000)),
    ]
    base_schema = "host string, name string, seq long, version string, is_explicit boolean, requires array<string>"
    input_df = frame(
        cluster_like,
        f"{base_schema}, forced boolean, kept_from long",
        app_rows + library_rows,
    )
    actions = to_multiset(cascades.compute_changes_with_joins(input_df), "action")
    assert actions == {("target",): 1500, ("install",): 1500, ("dependent",): 3000}
    # Three events per app (interval start, end and removal) plus 1,500 library removals: a sum, not a cross product.
    assert len(scans) == 2 and scans[-1].count() == 3 * 3000 + 1500
    assert all(scans[-1].where(f"_slice = {i}").count() < 4500 for i in range(3))


def test_removal_candidates_on_large_host_are_found_without_pairwise_expansion(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "BATCH_ROWS", 100)
    monkeypatch.setattr(
        walks,
        "growing_strides",
        lambda *_: pytest.fail("a whole host was walked in strides"),
    )
    rng = random.Random(5)
    layers = [[f"l{depth}n{i}" for i in range(40)] for depth in range(4)]
    requirements = [
        (name, requirement)
        for layer, next_layer in zip(layers, layers[1:])
        for name in layer
        for requirement in rng.sample(next_layer, 2)
    ]
    names = sum(layers, [])
    sizes = {"one": 150, "two": 120, "three": 0, "guest": 140, "visitor": 20}
    installed = [
        (host, name, "1", rng.random() < 0.2)
        for host in sizes
        for name in rng.sample(names, sizes[host])
    ]
    requests = [
        (seq, rng.choice(names), rng.choice([None, "1", "2"]), None)
        for seq in range(60)
    ]
    expected = [
        change
        for host in sizes
        for change in replay_changes_sequentially(
            host, requests, installed, requirements
        )
    ]
    assert {"target", "dependent", "orphan"} <= {change[3] for change in expected}
    assert to_multiset(
        host_changes(spark, requests, installed, requirements)
    ) == to_multiset(expected)
