"""Test near-duplicate embedding groups against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from pinfold.llm import embedding_dedup
from pinfold.llm.cross_polytope import CrossPolytopeIndex, hadamard
from pinfold.llm.embedding_dedup import drop_near_embeddings, near_embedding_groups
from tests.llm.corpus import table
from tests.support import to_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_randomly(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def generate_cluster(rng, size, cosine, width=64):
    return rotate_randomly(
        rng, np.tile(normalize_vectors(rng.normal(size=width)), (size, 1)), cosine
    )


def as_rows(vectors, labels):
    return [
        (vec_id, vector.tolist(), int(label))
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]


def brute_force_duplicate_groups(vectors, labels):
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = np.arange(len(vectors))
    previous = None
    while not np.array_equal(components, previous):
        previous = components
        components = np.where(adjacency, components, len(vectors)).min(axis=1)
    return list(
        zip(
            range(len(vectors)),
            (adjacency.sum(axis=1) - 1).tolist(),
            components.tolist(),
        )
    )


def test_fast_hadamard_transform_matches_matrix_multiplication():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    values = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard(values.copy()) == pytest.approx(matrix @ values)


@pytest.mark.parametrize(
    ("n_vectors", "width"), [(100, 3), (10**4, 64), (10**9, 64), (10**6, 700)]
)
def test_lsh_meets_target_recall_and_orthogonal_vectors_rarely_collide(
    n_vectors, width
):
    rng = np.random.default_rng(1)
    index = CrossPolytopeIndex.planned(n_vectors, 0.93, 0.99, n_probes=4, seed=0)
    vectors = normalize_vectors(rng.normal(size=(1000, width)))
    groups = np.zeros(1000, np.int64)
    keys = index.keys(vectors, groups)

    def collision_rate(other_vectors, groups=groups):
        return (
            (keys[:, :, None] == index.keys(other_vectors, groups)[:, None])
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(rotate_randomly(rng, vectors, 0.93)) >= 0.975
    assert (
        collision_rate(rotate_randomly(rng, vectors, 0.0)) <= max(2 / n_vectors, 0.002)
        and collision_rate(vectors, groups + 1) == 0
    )
    assert all(len(set(row)) == len(row) for row in keys.tolist())


def test_more_probes_need_fewer_tables():
    single_probe, multi_probe = (
        CrossPolytopeIndex.planned(10**4, 0.93, 0.99, n_probes, seed=0)
        for n_probes in (1, 4)
    )
    assert (
        single_probe.n_hashes == multi_probe.n_hashes
        and 4 * multi_probe.n_tables < single_probe.n_tables
    )


def test_clusters_chains_and_duplicates_match_brute_force_with_small_tiles(session):
    rng = np.random.default_rng(2)
    chain = [normalize_vectors(rng.normal(size=64))]
    for _ in range(30):
        chain.append(rotate_randomly(rng, chain[-1], 0.95))
    loose_cluster = generate_cluster(rng, 200, rng.uniform(0.93, 1, (200, 1)))
    unrelated_vectors = rng.normal(size=(90, 64))
    vectors = np.concatenate(
        [
            generate_cluster(rng, 150, 0.999),
            loose_cluster,
            loose_cluster[:20],
            3 * loose_cluster[:9],
            chain,
            unrelated_vectors,
        ]
    )
    labels = (np.arange(len(vectors)) % 3 == 0) & (np.arange(len(vectors)) < 350)
    order = rng.permutation(len(vectors))
    vectors, labels = vectors[order], labels[order]
    input_df = table(session, as_rows(vectors, labels), EMBEDDINGS_SCHEMA)
    groups_df = near_embedding_groups(
        input_df, within="label", recall=1 - 1e-7, tile_rows=32
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_duplicate_groups(vectors, labels)
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(session):
    rng = np.random.default_rng(3)
    originals = normalize_vectors(rng.normal(size=(1000, 48)))
    vectors = np.concatenate(
        [
            originals,
            rotate_randomly(
                rng, originals, np.repeat([0.930001, 0.929999], 500)[:, None]
            ),
        ]
    )
    groups_pdf = near_embedding_groups(
        table(session, as_rows(vectors, np.arange(2000)), EMBEDDINGS_SCHEMA)
    ).toPandas()
    n_links = groups_pdf.sort_values("vec_id").n_links.to_numpy().reshape(2, 2, 500)
    assert (
        n_links[:, 0].mean() >= 0.97 and n_links.max() == 1 and not n_links[:, 1].any()
    )


@pytest.fixture
def copies(monkeypatch):
    """Record how many vector copies each run sends to pairwise verification."""
    counts = []
    original_verified = embedding_dedup._verified

    def verified_spy(nodes_df, tiles_df, *args):
        counts.append(tiles_df.groupBy().sum("n_partners").first()[0] or 0)
        return original_verified(nodes_df, tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "_verified", verified_spy)
    return counts


def test_non_clique_cluster_is_compared_once_across_buckets(session, copies):
    rng = np.random.default_rng(5)
    labels = np.zeros(1500)
    vectors = np.concatenate(
        [generate_cluster(rng, 1200, 0.967), rng.normal(size=(300, 64))]
    )
    groups_df = near_embedding_groups(
        table(session, as_rows(vectors, labels), EMBEDDINGS_SCHEMA), tile_rows=100
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_duplicate_groups(vectors, labels)
    )
    assert copies[0] < 2 * 1200 * (1200 // 100)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(session, copies):
    rows = as_rows(
        generate_cluster(np.random.default_rng(4), 3000, 0.995), np.zeros(3000)
    )
    groups_df = near_embedding_groups(
        table(session, rows, EMBEDDINGS_SCHEMA), tile_rows=32
    )
    assert to_multiset(groups_df) == to_multiset(
        [(vec_id, 2999, 0) for vec_id in range(3000)]
    ) and copies == [0]


def test_groups_and_deduplicates_edge_case_rows(session):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0]) for row in rows]
    rows += [
        (30, [1e-300, 0.0], 1),
        *[(31, [1e300, -0.0], 1)] * 2,
        (31, [0.0, 1.0], 1),
        (32, [0.0, 2.0], 1),
    ]
    rows += [
        (40, [1.0] * 5000, 1),
        (41, [1.0] * 4999 + [0.0], 1),
        (50, [4.0, 3.0], 2),
        (51, [1.0, 0.0], 2),
    ]
    linked = [
        (30, 2, 30),
        (31, 2, 30),
        (31, 2, 30),
        (31, 1, 30),
        (32, 1, 30),
        (40, 1, 40),
        (41, 1, 40),
    ]
    input_df = table(session, rows, EMBEDDINGS_SCHEMA)
    settings = {"cosine": 0.8, "within": "label", "recall": 0.999999}
    assert to_multiset(near_embedding_groups(input_df, **settings)) == to_multiset(
        [*singletons, *linked, (50, 1, 50), (51, 1, 50)]
    )
    deduplicated_df = drop_near_embeddings(input_df, **settings)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(deduplicated_df, "vec_id") == to_multiset(
        [row[:1] for row in singletons] + [(30,), (40,), (50,)]
    )


def test_float32_vector_validation_is_independent_of_sign(session):
    invalid_vectors = [
        [-0.0, -0.0],
        [None, None],
        [None, math.nan],
        [-1.0, None],
        [math.nan, -1.0],
        [-math.inf, -1.0],
    ]
    valid_vectors = [
        [-1.0, 0.0],
        [-1.0, -0.0],
        [-1.0, 0.0],
        [-1e-40, 0.0],
        [-3e38, -1e30],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(valid_vectors + 2 * invalid_vectors)
    ]
    groups_df = near_embedding_groups(
        table(session, rows, EMBEDDINGS_SCHEMA.replace("double", "float")),
        within="label",
    )
    assert to_multiset(groups_df) == to_multiset(
        [(i, 4, 0) if i < len(valid_vectors) else (i, 0, i) for i in range(len(rows))]
    )


def test_empty_input_returns_no_rows(session):
    assert near_embedding_groups(
        table(session, [], EMBEDDINGS_SCHEMA), within="label"
    ).isEmpty()
