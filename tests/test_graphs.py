"""Test graph algorithms against brute-force references, below and above each size threshold."""

import random
from collections import Counter

import pandas as pd
import pytest

from pinfold.operators import dependencies, transactions
from pinfold.scale import spreading, walks, waves
from pinfold.scale.components import (
    find_connected_components,
    find_strongly_connected_components,
)
from pinfold.scale.pagerank import pagerank
from pinfold.scale.spreading import (
    Needs,
    propagate,
    propagate_each_with_barriers,
    propagate_with_barriers,
)
from tests.support import to_multiset, frame, records

EDGES_SCHEMA = "src string, dst string"


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return sorted(
        {
            (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
            for _ in range(num_edges)
        }
    )


def chain(prefix, length):
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)]


def reference_distances(edges, sources, barriers=()):
    distances, depth = dict.fromkeys(sources, 0), 0
    while frontier := {
        dst
        for src, dst in edges
        if src in distances and dst not in distances and dst not in barriers
    }:
        depth += 1
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture(
    params=["strides double", "strides are too costly", "strides stop at hubs"]
)
def any_budget(request, monkeypatch):
    if request.param != "strides double":
        monkeypatch.setattr(walks, "ALWAYS_AFFORDABLE_ROWS", 0)
        monkeypatch.setattr(walks, "MAX_ROWS_PER_EDGE", 0)
    if request.param == "strides stop at hubs":
        monkeypatch.setattr(walks, "MAX_ROWS_PER_EDGE", 1.7)
        monkeypatch.setattr(walks, "MAX_HUB_SHARE", 0.9)


def test_shortest_paths_pick_nearest_then_smallest_source(spark, any_budget):
    edges = random_edges(1, 30, 55)
    sources = ["n1", "n2", "n3", "alone"]
    result = walks.find_shortest_paths(
        frame(spark, "node string, cause string", [*zip(sources, sources)]),
        frame(spark, EDGES_SCHEMA, edges),
    )
    paths = sorted(
        (
            (depth, source, node)
            for source in sources
            for node, depth in reference_distances(edges, [source]).items()
        ),
        reverse=True,
    )
    assert to_multiset(result, "node", "depth", "cause") == to_multiset(
        [*{node: (node, depth, source) for depth, source, node in paths}.values()]
    )


@pytest.mark.parametrize(
    "session", ["spark", "cluster_like"], ids=["carried along", "left behind"]
)
def test_shortest_paths_include_searches_ending_at_different_depths(
    request, session, any_budget
):
    spark = request.getfixturevalue(session)
    edges = chain("c", 9) + [("c9", "c7")]
    sources = ["c0", "c4", "c8", "alone"]
    searches = frame(spark, "search string, node string", [*zip(sources, sources)])
    expected = [
        (source, *item)
        for source in sources
        for item in reference_distances(edges, [source]).items()
    ]
    assert to_multiset(
        walks.find_shortest_paths(
            searches, frame(spark, EDGES_SCHEMA, edges), per=["search"]
        )
    ) == to_multiset(expected)


def test_hub_does_not_cause_row_explosion_or_slow_deep_traversal(spark):
    spokes = [f"s{i}" for i in range(600)]
    edges = frame(
        spark,
        EDGES_SCHEMA,
        chain("c", 400)
        + [edge for spoke in spokes for edge in ((spoke, "c9"), ("c9", spoke))],
    )
    *_, stride = walks.growing_strides(edges)
    assert stride.reach >= 64 and stride.pairs.rows <= walks.ALWAYS_AFFORDABLE_ROWS
    result = walks.find_shortest_paths(frame(spark, "node string", [("c0",)]), edges)
    assert to_multiset(result) == to_multiset(
        [(f"c{depth}", depth) for depth in range(401)]
        + [(spoke, 10) for spoke in spokes]
    )


def test_longest_paths_ignore_shortcuts(spark, any_budget):
    edges = chain("c", 7) + [("c0", "c7"), ("c1", "c5"), ("side", "c3")]
    assert to_multiset(
        walks.find_longest_paths(frame(spark, EDGES_SCHEMA, edges))
    ) == to_multiset([("side", 0), *((f"c{n}", n) for n in range(8))])


def test_strongly_connected_components_match_mutual_reachability(spark, any_budget):
    cycles = (
        chain("a", 2)
        + [("a2", "a0"), ("a1", "b0")]
        + chain("b", 1)
        + [("b1", "b0"), ("b1", "n0"), ("z", "z")]
    )
    edges = random_edges(4, 14, 22) + cycles
    reachable = {
        node: reference_distances(edges, [node]) for edge in edges for node in edge
    }
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert to_multiset(
        find_strongly_connected_components(frame(spark, EDGES_SCHEMA, edges))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "edges", [random_edges(5, 20, 35), chain("c", 2)], ids=["cyclic", "shallow"]
)
def test_pagerank_matches_power_iteration(spark, edges):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        base_score = (
            0.15 + 0.85 * sum(scores[node] for node in nodes - set(out_degree))
        ) / len(nodes)
        scores = {
            node: base_score
            + 0.85 * sum(scores[s] / out_degree[s] for s, d in edges if d == node)
            for node in nodes
        }
    result = {
        row["node"]: row["score"]
        for row in records(pagerank(frame(spark, EDGES_SCHEMA, edges), 7, 0.85))
    }
    assert result == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize("needs", Needs)
@pytest.mark.parametrize(
    "batch_rows", [10_000, 30], ids=["all hosts fit a task", "one host is too large"]
)
def test_propagation_is_scoped_to_each_host(spark, monkeypatch, needs, batch_rows):
    monkeypatch.setattr(spreading, "BATCH_ROWS", batch_rows)
    graphs = {
        "large": random_edges(6, 30, 45),
        "small": random_edges(7, 8, 10),
        "line": chain("n", 9),
        "bare": [],
    }
    seeds = ["n0", "n1", "n2"]
    quantifier = any if needs is Needs.ANY else all
    expected = []
    for host, edges in graphs.items():
        depths = dict.fromkeys(seeds, 0)
        while frontier := {
            node
            for _, node in edges
            if quantifier(s in depths for s, d in edges if d == node)
        } - set(depths):
            depths |= dict.fromkeys(frontier, max(depths.values()) + 1)
        expected += [(host, name, depth) for name, depth in depths.items()]
    result = propagate(
        frame(
            spark,
            "host string, name string",
            [(host, seed) for host in graphs for seed in seeds],
        ),
        frame(
            spark,
            "host string, " + EDGES_SCHEMA,
            [(host, *edge) for host, edges in graphs.items() for edge in edges],
        ),
        needs,
    )
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(
    "batch_rows", [10_000, 3], ids=["all hosts fit a task", "all hosts are too large"]
)
def test_propagation_stops_at_per_host_barriers(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(spreading, "BATCH_ROWS", batch_rows)
    edges = chain("c", 7) + [("c0", "x"), ("x", "c4"), ("c7", "c0")]
    barriers = {"a": ["c2", "c0"], "b": ["x"], "c": ["c1", "x"]}
    result = propagate_with_barriers(
        frame(spark, "host string, name string", [(host, "c0") for host in barriers]),
        frame(spark, EDGES_SCHEMA, edges),
        frame(
            spark,
            "host string, name string",
            [(host, name) for host in barriers for name in barriers[host]],
        ),
    )
    expected = [
        (host, *item)
        for host in barriers
        for item in reference_distances(edges, ["c0"], barriers[host]).items()
    ]
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(
    ("batch_rows", "share_seeds"),
    [(10_000, 10_000), (10_000, 40), (25, 10_000)],
    ids=[
        "several passes in a task",
        "a host in several tasks",
        "one host is too large",
    ],
)
def test_searches_on_same_host_are_independent(
    spark, monkeypatch, batch_rows, share_seeds
):
    monkeypatch.setattr(spreading, "BATCH_ROWS", batch_rows)
    monkeypatch.setattr(spreading, "SHARE_SEEDS", share_seeds)
    rng = random.Random(3)
    edges = random_edges(8, 30, 40)
    names = [f"n{i}" for i in range(32)]
    barriers = {"empty": [], "half": names[::2], "full": names}
    calls = {
        (host, 2**60 + i): rng.choices(names, k=3)
        for host in barriers
        for i in range(150)
    }
    result = propagate_each_with_barriers(
        frame(
            spark,
            "host string, call long, name string",
            [(*call, name) for call in calls for name in calls[call]],
        ),
        "call",
        frame(spark, EDGES_SCHEMA, edges),
        frame(
            spark,
            "host string, name string",
            [(host, name) for host in barriers for name in barriers[host]],
        ),
    )
    expected = [
        (*call, name)
        for call, seeds in calls.items()
        for name in reference_distances(edges, seeds, barriers[call[0]])
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_batched_searches_isolate_hosts_and_bound_output_batch_size(monkeypatch):
    monkeypatch.setattr(spreading, "BATCH_ROWS", 640)
    graphs = {
        "b": chain("n", 40),
        "\u00e4": random_edges(9, 20, 30),
        "A": chain("n", 1),
        "": chain("n", 3),
    }
    seeds = [
        (host, f"n{i % 7}", str(i))
        for host in graphs
        for i in range(3 * len(graphs[host]) + 9)
    ]
    edge_rows = [
        (host, dst, None, src) for host, edges in graphs.items() for src, dst in edges
    ]
    input_pdf = pd.DataFrame(
        edge_rows + [(*seed, None) for seed in seeds],
        columns=["host", "name", "search", "src"],
    )
    batches = list(spreading._search_in_batch(iter([input_pdf[::2], input_pdf[1::2]])))
    expected = [
        (host, name, search)
        for host, seed, search in seeds
        for name in reference_distances(graphs[host], [seed])
    ]
    assert Counter(
        pd.concat(batches).itertuples(index=False, name=None)
    ) == to_multiset(expected)
    assert max(map(len, batches)) <= 640 < len(expected)


def test_skewed_host_is_sharded_evenly_without_splitting_searches(spark):
    rows = [("hot", dst, src, None, 8) for src, dst in chain("c", 5)]
    rows += [
        ("hot", seed, None, str(i), 8) for i in range(2000) for seed in ("c0", "c1")
    ]
    input_df = frame(
        spark,
        "host string, name string, src string, search string, n_shares long",
        rows,
    )
    sharded_rows = records(spreading._shard_searches(input_df))
    assert max(Counter(row["share"] for row in sharded_rows).values()) < len(rows) / 6
    assert (
        len({(row["search"], row["share"]) for row in sharded_rows if row["search"]})
        == 2000
    )
    assert Counter(row["share"] for row in sharded_rows if row["src"]) == dict.fromkeys(
        range(8), 5
    )


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(2)
    chain_nodes = rng.sample(range(60), 60)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((150, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    roots = {
        node: min(
            reference_distances([*edges, *(edge[::-1] for edge in edges)], [node])
        )
        for node in range(400)
    }
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert to_multiset(
        find_connected_components(frame(spark, "a long, b long", edges))
    ) == to_multiset(expected)


def test_min_label_propagates_regardless_of_distance(spark, any_budget):
    edges = random_edges(5, 30, 45)
    sources = [("n1", "c"), ("n2", "b"), ("n2", "d"), ("n3", "a"), ("alone", "e")]
    candidates = sorted(
        (
            (label, node)
            for source, label in sources
            for node in reference_distances(edges, [source])
        ),
        reverse=True,
    )
    result = walks.propagate_min_labels(
        frame(spark, "node string, label string", sources),
        frame(spark, EDGES_SCHEMA, edges),
    )
    assert to_multiset(result) == to_multiset(
        list({node: label for label, node in candidates}.items())
    )


def test_traversable_edges_exclude_edges_unreachable_from_seeds(spark, monkeypatch):
    monkeypatch.setattr(spreading, "BATCH_ROWS", 1000)
    edges = chain("c", 3) + [(f"other{i}", "c3") for i in range(2000)]
    seeds = frame(
        spark, "host string, name string", [(f"h{host}", "c0") for host in range(24)]
    )
    assert (
        spreading.get_traversable_edges(
            seeds, frame(spark, EDGES_SCHEMA, edges), seeds.limit(0)
        ).count()
        == 24 * 3
    )


def reference_waves(edges, counts=lambda node: True):
    """Compute the wave of each node selected by the `counts` predicate.

    A node's wave is one more than the highest wave among the selected nodes it reaches
    outside its strongly connected component, or 0 if there are none.
    """
    reachable = {
        node: reference_distances(edges, [node])
        for edge in edges
        for node in edge
        if counts(node)
    }
    wave_by_node = {}
    for node in sorted(reachable, key=lambda node: len(reachable[node])):
        prerequisites = [
            other
            for other in reachable[node]
            if counts(other) and node not in reachable[other]
        ]
        wave_by_node[node] = 1 + max(
            (wave_by_node[other] for other in prerequisites), default=-1
        )
    return wave_by_node


@pytest.mark.parametrize(
    "batch_edges", [100_000, 25], ids=["in batches", "the large ones by joins"]
)
def test_waves_are_computed_per_graph(spark, monkeypatch, batch_edges):
    monkeypatch.setattr(waves, "BATCH_EDGES", batch_edges)
    graphs = {
        f"g{size}": [
            edge for edge in random_edges(size, 25, size) if len(set(edge)) > 1
        ]
        for size in range(40)
    }
    rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    expected = [
        (graph, *item)
        for graph, edges in graphs.items()
        for item in reference_waves(edges).items()
    ]
    assert to_multiset(
        waves.compute_waves_per_graph(
            frame(spark, f"graph string, {EDGES_SCHEMA}", rows)
        )
    ) == to_multiset(expected)


def test_build_waves_skip_packages_not_due_but_preserve_transitive_order(
    spark, monkeypatch, any_budget
):
    monkeypatch.setattr(dependencies, "UNCUT_EDGES", 0)
    edges = [(src, dst) for src, dst in random_edges(7, 24, 130) if src < dst] + [
        ("n12", "n11"),
        ("n3", "n23"),
    ]
    expected = reference_waves(edges, counts=lambda node: int(node[1:]) % 2)
    due = frame(spark, "name string", zip(expected))
    requirements = frame(spark, "name string, requirement string", edges)
    assert max(expected.values()) > 2 and to_multiset(
        dependencies.transitive_build_waves(due, requirements)
    ) == to_multiset([*expected.items()])


@pytest.fixture
def stored_rows(spark, monkeypatch):
    """Record the row count of each checkpointed DataFrame."""
    counts, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_count)
    return counts


def layered_edges(seed, num_layers, width):
    """Generate edges from each node to two nodes in the next layer, plus a few back edges from the second layer."""
    rng = random.Random(seed)
    positions = [(layer, i) for layer in range(num_layers - 1) for i in range(width)]
    edges = [
        (f"l{layer}n{src}", f"l{layer + 1}n{dst}")
        for layer, src in positions
        for dst in rng.sample(range(width), 2)
    ]
    return edges + [edge[::-1] for edge in edges[:3]]


def test_large_rollout_plan_does_not_replicate_graph_per_host(
    spark, monkeypatch, stored_rows
):
    monkeypatch.setattr(spreading, "BATCH_ROWS", 100)
    monkeypatch.setattr(waves, "BATCH_EDGES", 100)
    monkeypatch.setattr(dependencies, "COPIED_NAMES", 50, raising=False)
    rng = random.Random(1)
    edges = layered_edges(1, 4, 40)
    names = sorted(set(sum(edges, ())))
    targets = {f"h{i}": rng.sample(names[:40], 30 if i else 2) for i in range(70)}
    installed = {host: rng.sample(names, 10) for host in targets}
    expected = []
    for host in targets:
        distances = reference_distances(edges, targets[host], installed[host])
        wave_by_node = reference_waves(
            [edge for edge in edges if set(edge) <= distances.keys()]
        )
        expected += [
            (
                host,
                name,
                "requirement" if depth else "target",
                wave_by_node.get(name, 0),
            )
            for name, depth in distances.items()
        ]
    plan = transactions.plan_rollout(
        frame(
            spark,
            "host string, name string",
            [(host, name) for host in targets for name in targets[host]],
        ),
        frame(
            spark,
            "name string, repository string, version string",
            [(name, "main", "1") for name in names],
        ),
        frame(spark, "name string, requirement string", edges),
        frame(
            spark,
            "host string, name string",
            [(host, name) for host in installed for name in installed[host]],
        ),
    )
    assert to_multiset(plan, "host", "name", "role", "wave") == to_multiset(expected)
    assert max(stored_rows) <= len(expected)


def test_nonzero_waves_handle_long_chains_and_cycles_in_large_subgraphs(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "BATCH_ROWS", 10)
    monkeypatch.setattr(waves, "BATCH_EDGES", 5)
    edges = [*chain("c", 24), ("c24", "c18"), ("top", "c14")]
    subgraphs = {"whole": set(sum(edges, ())), "open": set(sum(edges, ())) - {"c24"}}
    waves_by_graph = {
        graph: reference_waves([edge for edge in edges if set(edge) <= nodes])
        for graph, nodes in subgraphs.items()
    }
    members = frame(
        spark,
        "graph string, node string",
        [(graph, node) for graph in subgraphs for node in subgraphs[graph]],
    )
    expected = [
        (graph, node, wave)
        for graph in subgraphs
        for node, wave in waves_by_graph[graph].items()
        if wave
    ]
    assert to_multiset(
        waves.compute_nonzero_waves(members, frame(spark, EDGES_SCHEMA, edges))
    ) == to_multiset(expected)


def test_searches_on_large_graph_use_only_reachable_edges(spark, monkeypatch):
    monkeypatch.setattr(spreading, "BATCH_ROWS", 300)
    monkeypatch.setattr(spreading, "SHARE_SEEDS", 20)
    monkeypatch.setattr(
        walks,
        "growing_strides",
        lambda *_: pytest.fail("the whole graph was walked in strides"),
    )
    chains = {f"b{i}": chain(f"b{i}n", 4) for i in range(200)}
    barriers = {"new": [], "old:1": [f"b{i}n3" for i in range(0, 200, 3)]}
    seeds = [(host, build, f"{build}n0") for host in barriers for build in chains]
    result = propagate_each_with_barriers(
        frame(spark, "host string, build string, name string", seeds),
        "build",
        frame(spark, EDGES_SCHEMA, sum(chains.values(), [])),
        frame(
            spark,
            "host string, name string",
            [(host, name) for host in barriers for name in barriers[host]],
        ),
    )
    expected = [
        (host, build, name)
        for host, build, seed in seeds
        for name in reference_distances(chains[build], [seed], barriers[host])
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_find_orphans_bounds_intermediate_rows_on_large_hosts(
    spark, monkeypatch, stored_rows
):
    monkeypatch.setattr(spreading, "BATCH_ROWS", 200)
    rng = random.Random(2)
    edges = layered_edges(2, 6, 40)
    names = sorted(set(sum(edges, ())))
    packages_by_host = {
        host: rng.sample(names, size)
        for host, size in {"large": 230, "other": 200, "small": 30}.items()
    }
    expected = []
    for host, packages in packages_by_host.items():
        host_edges = [edge for edge in edges if set(edge) <= set(packages)]
        orphans = set(packages) - reference_distances(host_edges, packages[:10]).keys()
        expected += [
            (host, name, all(dst != name for _, dst in host_edges)) for name in orphans
        ]
    rows = [
        (host, name, "1", name in packages[:10])
        for host, packages in packages_by_host.items()
        for name in packages
    ]
    installed = frame(
        spark, "host string, name string, version string, is_explicit boolean", rows
    )
    result = dependencies.find_orphans(
        installed, frame(spark, "name string, requirement string", edges)
    )
    assert to_multiset(result, "host", "name", "is_leaf") == to_multiset(expected)
    assert max(stored_rows) <= sum(
        10 + sum(src in packages for src, _ in edges)
        for packages in packages_by_host.values()
    )


INSTALLED_SCHEMA = "host string, name string, version string, is_explicit boolean"


@pytest.mark.parametrize("batch_rows", [250_000, 100], ids=["in batches", "in lanes"])
def test_find_orphans_does_not_replicate_edges_per_host(
    spark, monkeypatch, stored_rows, batch_rows
):
    monkeypatch.setattr(spreading, "BATCH_ROWS", batch_rows)
    hosts = [f"h{i}" for i in range(70)]
    names = [f"n{i:02}" for i in range(20)]
    edges = [(src, dst) for src in names for dst in names if src < dst]
    rows = [
        (host, name, host, name == names[i % 5])
        for i, host in enumerate(hosts)
        for name in names
    ]
    result = dependencies.find_orphans(
        frame(spark, INSTALLED_SCHEMA, rows),
        frame(spark, "name string, requirement string", edges),
    )
    expected = [
        (host, name, host, name == "n00")
        for i, host in enumerate(hosts)
        for name in names[: i % 5]
    ]
    assert to_multiset(result) == to_multiset(expected)
    assert max(stored_rows) <= len(rows)


@pytest.mark.parametrize(
    "batch_rows", [250_000, 5], ids=["in batches", "the large ones in lanes"]
)
def test_find_orphans_handles_cycles_missing_packages_nulls_and_duplicates(
    spark, monkeypatch, batch_rows
):
    monkeypatch.setattr(spreading, "BATCH_ROWS", batch_rows)
    edges = [
        ("app", "lib"),
        ("lib", "base"),
        ("app", "absent"),
        ("absent", "beyond"),
        ("app", None),
        (None, "self"),
    ]
    edges += [("ring", "gnir"), ("gnir", "ring"), ("ring", "lib"), ("self", "self")]
    required = [
        ("one", "app", "1", True),
        ("one", "app", "2", False),
        ("one", "lib", "1", False),
        ("one", "base"),
    ]
    leaf_orphans = [
        ("one", "beyond", None, None),
        ("one", "self", "1", False),
        ("one", "self", "1", False),
    ]
    leaf_orphans += [("idle", "lib", "1", False)]
    leaf_orphans += [
        ("one", None, "1", True),
        (None, "app", "1", True),
        (None, "lib", "1", None),
    ]
    non_leaf_orphans = [
        ("one", "ring", "1", False),
        ("one", "gnir", "2", False),
        ("idle", "base", "3", False),
    ]
    installed = frame(
        spark, INSTALLED_SCHEMA, required + leaf_orphans + non_leaf_orphans
    )
    result = dependencies.find_orphans(
        installed, frame(spark, "name string, requirement string", edges)
    )
    assert to_multiset(result) == to_multiset(
        [(*row[:3], row in leaf_orphans) for row in leaf_orphans + non_leaf_orphans]
    )
