import math

import numpy as np
import pandas as pd
import pytest

from closebook.similarity import queries
from closebook.similarity.blocks import map_near_blocks
from closebook.similarity.clusters import families
from closebook.similarity.profiles import Profiles, recent_series
from closebook.similarity.search import HyperplaneLSH, similar_pairs
from closebook.similarity.watchlists import correlation_matrices
from closebook.sources.folder import InputFolder
from tests.support import (
    TODAY,
    assert_matches_spec,
    assert_same_rows,
    make_df,
    run_spec,
)

WIDTH = 40


@pytest.fixture(scope="module")
def vectors():
    """Return shuffled unit vectors: a chain, a dense cluster, duplicates, a negation and noise."""
    rng = np.random.default_rng(4)
    chain = np.zeros((8, WIDTH))
    chain[:, 0], chain[:, 1] = np.cos(0.44 * np.arange(8)), np.sin(0.44 * np.arange(8))
    cluster = rng.standard_normal(WIDTH) + 0.3 * rng.standard_normal((60, WIDTH))
    duplicates = np.repeat(cluster[:1], 20, axis=0)
    stacked = np.vstack(
        [chain, cluster, duplicates, -cluster[:1], rng.standard_normal((50, WIDTH))]
    )
    return rng.permutation(stacked / np.linalg.norm(stacked, axis=1, keepdims=True))


@pytest.fixture(scope="module")
def profiles(spark, vectors):
    rows = [(name(n), list(vector)) for n, vector in enumerate(vectors)]
    return Profiles(make_df(spark, "ticker string, profile array<double>", rows), WIDTH)


def name(index):
    return f"T{index:03}"


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_clusters_match_brute_force(profiles, vectors, block_rows):
    adjacency = reachable = vectors @ vectors.T >= 0.9
    for _ in range(8):
        reachable = reachable @ reachable
    expected = [
        (
            name(n),
            name(reachable[n].argmax()),
            reachable[n].sum(),
            adjacency[n].sum() - 1,
        )
        for n in range(len(vectors))
    ]
    assert_same_rows(families(profiles, block_rows=block_rows).collect(), expected)


def test_lsh_has_high_recall_and_no_duplicate_pairs(profiles, vectors):
    similarities = vectors @ vectors.T
    pair_indices = np.argwhere(np.triu(abs(similarities) >= 0.9, 1))
    expected = {(name(a), name(b)): similarities[a, b] for a, b in pair_indices}
    actual = similar_pairs(profiles, block_rows=16).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected)
    assert all(row.similarity == pytest.approx(expected[row[:2]]) for row in actual)
    assert any(row.similarity < 0 for row in actual)


def test_lsh_pair_detection_is_independent_of_other_tickers(profiles):
    coarse_lsh = HyperplaneLSH(miss_chance=0.5)
    subset_filter = f"< '{name(50)}'"
    subset_pairs = similar_pairs(
        Profiles(profiles.rows.where(f"ticker {subset_filter}"), WIDTH),
        hashing=coarse_lsh,
    )
    full_run_pairs = similar_pairs(profiles, hashing=coarse_lsh).where(
        f"ticker_b {subset_filter}"
    )
    assert_same_rows(subset_pairs.collect(), full_run_pairs.collect())


def test_block_pairs_from_distant_clusters_are_pruned(spark):
    rng = np.random.default_rng(1)
    vectors = (
        np.repeat(rng.choice([-1, 1], (3, WIDTH)), 20, axis=0)
        + rng.random((60, WIDTH)) / 9
    )
    rows = [
        (name(n), list(v / np.linalg.norm(v)), n // 20) for n, v in enumerate(vectors)
    ]
    df = make_df(spark, "ticker string, profile array<double>, family int", rows)

    def count_clusters(left, right):
        return pd.DataFrame({"families": [len({*left["family"], *right["family"]})]})

    assert (
        map_near_blocks(df, 0.9, 10, count_clusters, "families int").collect()
        == [(1,)] * 9
    )


def test_tiled_watchlist_correlation_matrix_matches_spec(spark, sample_dir):
    inputs = InputFolder(spark, sample_dir)
    series = recent_series(inputs.price_history, TODAY)
    matrices = correlation_matrices(series, inputs.asset_registry, block_rows=2)
    assert_matches_spec(matrices, "watchlist_correlation_matrix", sample_dir)


def assert_nearly_all_pairs(spark, data_dir):
    approx_pairs = queries.approx_correlated_pairs(spark, data_dir).collect()
    _, exact_pairs = run_spec("all_correlated_pairs", data_dir)
    approx_keys = {row[:2] for row in approx_pairs}
    assert_same_rows(
        approx_pairs, [pair for pair in exact_pairs if pair[:2] in approx_keys]
    )
    assert len(exact_pairs) - len(approx_pairs) <= math.ceil(len(exact_pairs) / 50)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_correlated_pairs_and_market_factor_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_nearly_all_pairs(spark, data_dir)

    columns, rows = run_spec("profile_weights", data_dir)
    weights = pd.DataFrame(rows, columns=columns)
    matrix = weights.pivot(
        index="ticker", columns="price_date", values="weight"
    ).fillna(0)
    loadings = matrix @ np.linalg.svd(matrix, full_matrices=False).Vh[0]
    loadings *= np.sign(loadings.sum())
    expected = [
        (ticker, value, (loadings**2).mean()) for ticker, value in loadings.items()
    ]
    assert_same_rows(queries.market_factor(spark, data_dir).collect(), expected)
