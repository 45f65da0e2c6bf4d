from __future__ import annotations

import math

import numpy as np
import pytest

from playmart.llm.binary_codes import Quantizer
from playmart.llm.embedding_dedup import (
    compute_required_bands,
    choose_band_bits,
    find_near_duplicate_vectors,
)
from playmart.llm.queries import embedding_dedup
from tests.llm.support import (
    assert_matches_sql,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, create_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, num_pairs: int, dimensions: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    left, noise = np.random.default_rng(0).standard_normal((2, num_pairs, dimensions))
    left = l2_normalize(left)
    orthogonal = l2_normalize(noise - left * np.vecdot(left, noise)[:, None])
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal


def test_cosine_estimate_is_unbiased_across_rotations():
    left, right = make_pairs_with_cosine(0.6, 1, 16)
    quantizers = (Quantizer(16, seed) for seed in range(500))
    estimates = [
        q.estimates(q.encode(left), q.encode(right)).item() for q in quantizers
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.006)


def test_bounds_keep_pairs_at_threshold_and_prune_dissimilar_pairs():
    quantizer = Quantizer(64, 0)

    def compute_pass_rate(cosine: float) -> float:
        left, right = map(quantizer.encode, make_pairs_with_cosine(cosine, 2000))
        return quantizer.may_reach(left, right, 0.93, 5e-5).diagonal().mean()

    assert compute_pass_rate(0.93) >= 0.999 and compute_pass_rate(0.7) == 0


def test_lsh_banding_limits_candidate_pairs_for_large_label_groups():
    assert choose_band_bits(1000, 0.93, 5e-5) == 0
    band_bits = choose_band_bits(10**9, 0.93, 5e-5)
    assert compute_required_bands(band_bits, 0.93, 5e-5) / 2**band_bits < 1e-3


@pytest.mark.parametrize(("band_bits", "block_vectors"), [(0, 1024), (0, 16), (8, 32)])
def test_neighbor_counts_and_components_match_brute_force(
    unusual_spark, band_bits, block_vectors
):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, 24))[
        np.r_[np.zeros(130, int), rng.integers(40, size=270)]
    ]
    vectors = centroids + rng.standard_normal((400, 24)) * rng.uniform(
        0.1, 0.4, (400, 1)
    )
    vectors[100:150] = vectors[rng.integers(5, size=50)] * 4
    labels = (rng.random(400) < 0.2).astype(int)
    ids = rng.permutation(400)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )

    embeddings_df = create_df(
        unusual_spark, SCHEMA, zip(ids.tolist(), vectors.tolist(), labels.tolist())
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, band_bits=band_bits, block_vectors=block_vectors
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    assert_rows(
        result_df,
        [
            (n, degree, component_ids[n], component_ids[n] == n)
            for n, degree in zip(ids.tolist(), degrees)
        ],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (24, [-1.0, -1.0], 1), (None, [1.0, 1.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 9e-301], 1),
    ]
    rows += [(40, [1.0] * 600, 1), (41, [1.0] * 599 + [0.0], 1)]
    duplicates = [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]
    duplicates += [(40, 1, 40, True), (41, 1, 40, False)]
    assert_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_df(spark, SCHEMA, rows))
        ),
        singletons + duplicates,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicate_vectors(create_df(spark, SCHEMA, [])), [])


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.001")
    assert_matches_sql(
        embedding_dedup(spark, data_dir).toArrow(), "embedding_dedup", data_dir
    )
