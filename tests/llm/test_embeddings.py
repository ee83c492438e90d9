"""Test binary quantization, its error bounds, and near-duplicate search against brute force."""

import numpy as np
import pytest

from tests.llm.corpora import reference_components, with_conflicting_columns
from tillscope.llm.embeddings import SearchConfig, near_duplicate_vectors
from tillscope.llm.quantization import Cells, Quantizer, unit_rows

SCHEMA = "vec_id long, embedding array<float>"


def make_vector_pairs(
    cosine: float, count: int, dim: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    base, direction = map(
        unit_rows, np.random.default_rng(count).standard_normal((2, count, dim))
    )
    direction = unit_rows(
        direction - base * (base * direction).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * direction


def test_estimates_are_unbiased_for_one_hot_vector():
    one_hot = np.eye(64)[:1]
    query = unit_rows(np.eye(64)[:1] + np.eye(64)[1:2])
    quantizers = map(Quantizer, range(600))
    estimates = [q.estimate(*q.encode(one_hot), query).item() for q in quantizers]
    assert np.mean(estimates) == pytest.approx(np.sqrt(0.5), abs=0.01)


def test_error_bound_keeps_similar_pairs_and_prunes_almost_all_others():
    left, right = make_vector_pairs(0.9, 2000)
    candidate_mask = Quantizer().may_reach(*Quantizer().encode(left), right, 0.9, 1e-6)
    assert candidate_mask.diagonal().all()
    # The bound is 4.3 standard deviations above the estimate for unrelated vectors.
    assert candidate_mask[~np.eye(2000, dtype=bool)].mean() < 1e-5


@pytest.mark.parametrize("count", [0, 300, 100_000])
def test_pairs_at_threshold_share_a_cell_regardless_of_cell_count(count):
    left, right = map(Cells.plan(count, 0.9, 0.99).of, make_vector_pairs(0.9, 3000))
    assert (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean() > 0.975


def test_neighbor_counts_and_clusters_match_brute_force_when_cells_are_split(spark):
    rng = np.random.default_rng(0)
    cluster = rng.standard_normal(64) + 0.15 * rng.standard_normal((400, 64))
    chain = np.cumsum(
        [3 * rng.standard_normal(64), *0.6 * rng.standard_normal((40, 64))], 0
    )
    groups = [
        cluster,
        cluster[:5],
        2 * cluster[:5],
        chain,
        *make_vector_pairs(0.9001, 60),
        *make_vector_pairs(0.8999, 61),
    ]
    vectors = rng.permutation(np.vstack(groups)).astype(np.float32)
    adjacency = unit_rows(vectors) @ unit_rows(vectors).T >= 0.9
    labels = reference_components(len(vectors), zip(*np.nonzero(adjacency)))
    expected = [
        (i, adjacency[i].sum() - 1, label, i == label) for i, label in enumerate(labels)
    ]

    vectors_df = with_conflicting_columns(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    )
    result_df = near_duplicate_vectors(
        vectors_df, SearchConfig(vectors_per_cell=32, block_size=100)
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_invalid_vectors_have_no_neighbors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid * 2),
        (20, [3e38, 3e38]),
        (21, [1e-40, 1e-40]),
        (22, [1.0]),
        (22, [1.0]),
    ]
    vectors_df = spark.createDataFrame([*rows, (None, [1.0])], SCHEMA)
    actual = near_duplicate_vectors(vectors_df).sort("vec_id").collect()
    assert list(map(tuple, actual)) == [
        (None, 0, None, True),
        *[(i, 0, i, True) for i in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(22, 1, 22, True)] * 2,
    ]
    assert near_duplicate_vectors(vectors_df.limit(0)).isEmpty()
