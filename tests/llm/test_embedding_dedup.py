"""Test sorted-projection embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from paystrata.llm import queries
from paystrata.llm.embedding_dedup import find_near_duplicate_vectors
from paystrata.llm.projection_passes import estimate_required_passes
from paystrata.sources.inputs import read_input_with_inferred_schema
from tests.brute_force import components
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, {"vec_id": "bigint", "embedding": "array<double>"}, rows)
    )


def brute_force_dedup(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    np.fill_diagonal(adjacency, False)
    component_ids = components(np.argwhere(np.triu(adjacency)).tolist())
    roots = [component_ids.get(vec_id, vec_id) for vec_id in range(len(matrix))]
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def rotate_vectors(unit_vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_clusters_exceeding_window_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    tight_cluster, loose_cluster = (
        rng.normal(size=24) + rng.normal(0, std, (150, 24)) for std in (0.05, 0.25)
    )
    angles = np.arange(40) * 0.1
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 22)]
    )
    matrix = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            chain,
            rng.normal(size=(200, 24)),
            3 * loose_cluster[:9],
        ]
    )
    matrix = rng.permutation(np.vstack([matrix, matrix[[200] * 600], matrix[::7]]))
    df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    assert collect_sorted_rows(
        find_near_duplicate_vectors(df, window=32, tile=50)
    ) == brute_force_dedup(matrix)


def test_recalls_pairs_just_above_threshold_and_links_none_below(spark):
    rng = np.random.default_rng(2)
    unit_vectors = rng.normal(size=(1000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    above = rotate_vectors(unit_vectors[:500], 0.901, rng)
    below = rotate_vectors(unit_vectors[500:], 0.899, rng)
    matrix = np.vstack([unit_vectors, above, below])
    df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    link_counts = [
        row[1]
        for row in collect_sorted_rows(
            find_near_duplicate_vectors(df, window=16, recall=0.95)
        )
    ]
    assert sum(link_counts[:500]) >= 0.93 * 500
    assert sum(link_counts[500:1000]) == 0


@pytest.mark.parametrize("slab", [6000, 300])
def test_recalls_pairs_in_dense_region_even_when_it_exceeds_slab_size(spark, slab):
    rng = np.random.default_rng(4)
    dense_cluster = rotate_vectors(
        np.tile(np.eye(64)[0], (1700, 1)), math.sqrt(0.8), rng
    )
    near_duplicates = np.vstack(
        [
            rotate_vectors(dense_cluster[n:300:3], 0.901 + 0.009 * n, rng)
            for n in range(3)
        ]
    )
    matrix = np.vstack([near_duplicates, dense_cluster, rng.normal(size=(4000, 64))])
    df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(df, window=16, recall=0.95, slab_bytes=slab * 64)
    )
    assert sum(row[1] > 0 for row in actual[:300]) >= 0.95 * 300
    assert all(
        row[1] <= exact_row[1]
        for row, exact_row in zip(actual, brute_force_dedup(matrix), strict=True)
    )


def test_clusters_exceeding_slab_size_and_pairs_within_quantization_error_are_exact(
    spark,
):
    rng = np.random.default_rng(3)
    unit_vectors = rng.normal(size=(80, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    above = rotate_vectors(unit_vectors[:40], 0.9 + 1e-7, rng)
    below = rotate_vectors(unit_vectors[40:], 0.9 - 1e-7, rng)
    cluster = rng.normal(size=64) + rng.normal(0, 0.1, (400, 64))
    matrix = np.vstack([unit_vectors, above, below, cluster])
    df = make_embeddings_df(spark, [*enumerate(matrix.tolist())] * 2)
    result_df = find_near_duplicate_vectors(
        df, window=16, recall=0.9999, slab_bytes=100 * 64
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(matrix)


def test_invalid_vectors_and_mismatched_dimensions_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3, 4]),
        (21, [3e300, 4e300]),
        (22, [3e-320, 4e-320]),
    ]
    rows += [(23, [3, 4, 0]), (24, [-3, -4]), (20, [3, 4]), (None, [3, 4])]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 23, 24)
    ]
    expected = sorted(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(make_embeddings_df(spark, rows))
        )
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(make_embeddings_df(spark, []), threshold=0)


def test_required_passes_increase_with_vector_count():
    passes = [
        estimate_required_passes(size, 0.9, 256, 0.995)
        for size in (1, 200, 10**4, 10**6, 10**9)
    ]
    assert passes[:2] == [0, 1] and passes == sorted(set(passes)) and passes[-1] < 200


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_input_with_inferred_schema(spark, sample_dir, "embeddings").select(
            "vec_id", "embedding"
        )
    )
    expected = brute_force_dedup(np.array([embedding for _, embedding in rows]))
    assert (
        collect_sorted_rows(queries.embedding_duplicates(spark, sample_dir)) == expected
    )
