import numpy as np
import pytest

from closebook.llm.cross_polytope import (
    CrossPolytope,
    hadamard,
    mark_near_duplicate_vectors,
)
from closebook.llm.queries import embedding_dedup
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_and_check_passthrough,
    components,
    min_component_ids,
    read_table,
)
from tests.support import assert_same_rows, make_df


def vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * np.sum(
        unit_vectors * orthogonal, axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_dedup(rows):
    valid_indices = [
        n
        for n, (_, vector) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    ]
    edges = []
    for dimension in {len(rows[n][1]) for n in valid_indices}:
        indices = np.array([n for n in valid_indices if len(rows[n][1]) == dimension])
        unit_vectors = np.array([rows[n][1] for n in indices])
        unit_vectors /= np.abs(unit_vectors).max(axis=1, keepdims=True)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        edges += indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
        ].tolist()
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    component_ids = min_component_ids(ids, components(len(rows), edges))
    return [
        (i, degree, root, i == root)
        for i, degree, root in zip(ids, degrees, component_ids)
    ]


def run_dedup(spark, rows, method=CrossPolytope()):
    df = make_df(spark, "vec_id bigint, embedding array<double>", rows).coalesce(3)
    df = df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
    result = collect_and_check_passthrough(
        mark_near_duplicate_vectors(df, method), "kept"
    )
    return [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result]


@pytest.fixture(scope="module")
def vectors():
    """Build a chain, a near-threshold cluster, duplicates, mixed dimensions and invalid vectors."""
    rng = np.random.default_rng(3)
    chain = np.zeros((12, 64))
    chain[:, 0], chain[:, 1] = np.cos(0.25 * np.arange(12)), np.sin(
        0.25 * np.arange(12)
    )
    centre = rng.normal(size=(1, 64))
    high_dim = rng.normal(size=(10, 100))
    cluster = vectors_at_cosine(np.repeat(centre, 120, axis=0), 0.974, rng)
    groups = [chain, cluster, np.repeat(centre, 30, axis=0), 1e200 * centre, -centre]
    groups += [
        rng.normal(size=(100, 64)),
        high_dim,
        vectors_at_cosine(high_dim, 0.97, rng),
    ]
    embeddings = [vector.tolist() for group in groups for vector in group] + [
        [1.0],
        [2.0],
        [-1.0],
    ]
    embeddings += 2 * [None, [], [0.0] * 64, [1.0, None], [1.0, np.nan], [1.0, -np.inf]]
    rows = list(zip(rng.permutation(len(embeddings)).tolist(), embeddings))
    return [*rows, rows[0], (None, embeddings[1]), (None, [1.0, 2.0, 3.0])]


def test_edges_and_components_match_brute_force(spark, vectors):
    assert_same_rows(
        run_dedup(spark, vectors, CrossPolytope(miss=1e-7)), reference_dedup(vectors)
    )


def test_small_tiles_and_salted_joins_count_each_edge_once(
    spark, vectors, tight_limits
):
    method = CrossPolytope(miss=1e-7, tile_rows=16)
    assert_same_rows(run_dedup(spark, vectors, method), reference_dedup(vectors))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(1200, 64))
    above = vectors_at_cosine(base_vectors[:1000], 0.95001, rng)
    below = vectors_at_cosine(base_vectors[1000:], 0.94999, rng)
    result = run_dedup(
        spark, list(enumerate(np.vstack((base_vectors, above, below)).tolist()))
    )
    degrees = np.array([n_links for _, n_links, _, _ in sorted(result)])
    assert (
        degrees[:1000].mean() >= 0.995
        and degrees.max() == 1
        and not degrees[1000:1200].any()
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix, values = np.ones((1, 1)), np.eye(8)
    for _ in range(3):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    hadamard(values)
    assert np.array_equal(values, matrix)


def test_handles_empty_input(spark):
    assert run_dedup(spark, []) == []


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table(sample_dir, "embeddings")
    ]
    assert_same_rows(
        embedding_dedup(spark, sample_dir).collect(), reference_dedup(rows)
    )
