"""Tests for market basket analysis and the co-purchase graph against brute-force references."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.building import make_dataframe, write_tables
from tests.comparing import assert_same_rows, run_reference_sql
from tillscope import Dataset
from tillscope.operators import baskets, network
from tillscope.queries import mining


def make_check_rows(sku_baskets: list[list[int]]) -> list[tuple]:
    return [
        (receipt_id, sku, 1, 1, 1, 0)
        for receipt_id, skus in enumerate(sku_baskets)
        for sku in skus
    ]


def group_into_baskets(
    checks: list[tuple], item_key=lambda sku: sku
) -> list[list[int]]:
    items_by_receipt = defaultdict(set)
    for receipt_id, sku, quantity, *_ in checks:
        if quantity > 0 and item_key(sku) is not None:
            items_by_receipt[receipt_id].add(item_key(sku))
    return [sorted(items) for items in items_by_receipt.values()]


def reference_ranks(checks: list[tuple]) -> list[tuple]:
    multi_item_baskets = [
        items for items in group_into_baskets(checks) if len(items) > 1
    ]
    products = sorted({sku for items in multi_item_baskets for sku in items})
    incidence = np.array(
        [[sku in items for sku in products] for items in multi_item_baskets],
        dtype=float,
    )
    weights = incidence.T @ incidence * (1 - np.eye(len(products)))
    coefficients = np.eye(len(products)) - 0.85 * weights / weights.sum(0)
    scores = np.linalg.solve(coefficients, np.full(len(products), 0.15 / len(products)))
    return list(zip(products, (weights > 0).sum(0).tolist(), scores.tolist()))


def test_pair_lift_is_exact_when_large_baskets_are_tiled_separately(spark, awkward):
    pairs = baskets.sku_pair_lift(
        Dataset.from_parquet(spark, awkward)["checks"], tile_items=2
    )
    assert_same_rows(pairs, run_reference_sql(awkward, "sku_pair_lift"))


def test_retains_pair_found_only_in_largest_baskets(spark):
    checks = make_dataframe(
        spark, "checks", make_check_rows([[1, 2, 3]] * 4 + [[1, 2, 4]])
    )
    assert_same_rows(
        baskets.sku_pair_lift(checks, tile_items=2), [(1, 2, 5, 1.0, 1.0, 1.0)]
    )


@pytest.mark.parametrize(
    "min_baskets, min_support", [(20, "0.002"), (1, "0.01"), (5000, "0")]
)
def test_frequent_group_sets(spark, awkward, awkward_rows, min_baskets, min_support):
    group_by_sku = {sku: group for sku, _, group in awkward_rows["sku"]}
    group_baskets = group_into_baskets(awkward_rows["checks"], group_by_sku.get)
    counts = Counter(
        itemset
        for items in group_baskets
        for size in range(2, 9)
        for itemset in combinations(items, size)
    )
    data = Dataset.from_parquet(spark, awkward)
    assert_same_rows(
        baskets.frequent_group_sets(
            data["checks"], data["sku"], min_baskets, min_support
        ),
        [
            (
                ",".join(map(str, itemset)),
                len(itemset),
                count,
                count / len(group_baskets),
            )
            for itemset, count in counts.items()
            if count >= max(min_baskets, float(min_support) * len(group_baskets))
        ],
    )


@pytest.mark.parametrize("large", [2, 256])
def test_copurchase_rank_matches_exact_pagerank(spark, awkward_rows, large):
    # Add a disconnected chain of products and extreme IDs to the well-connected graph.
    extra_baskets = [
        [-(2**63), 2**63 - 1, -1],
        [-1, 700],
        [700, 701],
        [900, 901],
        [950],
    ]
    checks = awkward_rows["checks"] + [
        (-n - 1, *rest) for n, *rest in make_check_rows(extra_baskets)
    ]
    ranks = network.copurchase_rank(
        make_dataframe(spark, "checks", checks), large=large
    )
    assert_same_rows(ranks, reference_ranks(checks))


def test_recovers_planted_communities(spark):
    rng, hub_sku = Random(0), 999
    communities = [list(range(start, start + 12)) for start in range(0, 600, 100)]
    sku_baskets = [
        [
            hub_sku,
            *rng.sample(rng.choice(communities), 4),
            rng.choice(rng.choice(communities)),
        ]
        for _ in range(1500)
    ]
    oversized_basket = [
        hub_sku,
        *[sku for community in communities for sku in community],
    ]
    checks = make_dataframe(
        spark, "checks", make_check_rows([*sku_baskets, oversized_basket, [777]])
    )
    assignments = {
        row.sku_id: row
        for row in network.sku_communities(checks, tile_items=20).collect()
    }
    assert set(assignments) == set(oversized_basket)
    for community in communities:
        assert {assignments[sku].community_id for sku in community} == {community[0]}
        assert all(
            assignments[sku].community_size in (12, 13) and assignments[sku].lift > 2
            for sku in community
        )


def test_communities_are_locally_optimal_and_independent_of_tiling(spark):
    rng = Random(1)
    sku_baskets = [
        [(start + rng.randrange(12)) % 90 for _ in range(rng.randrange(2, 9))]
        for start in rng.choices(range(90), k=500)
    ]
    checks = make_dataframe(spark, "checks", make_check_rows(sku_baskets))
    untiled, tiled = (
        sorted(network.sku_communities(checks, tile_items=n).collect())
        for n in (256, 3)
    )
    assert_same_rows(tiled, untiled)

    incidence = np.array(
        [[row.sku_id in items for row in untiled] for items in sku_baskets], float
    )
    weights = incidence.T @ incidence * (1 - np.eye(len(untiled)))
    weights /= weights.sum()
    labels = np.array([row.community_id for row in untiled])
    membership = labels[:, None] == np.unique(labels)
    modularity_matrix = (
        membership.T @ (weights - np.outer(weights.sum(0), weights.sum(0))) @ membership
    )
    assert np.trace(modularity_matrix) > 0.5
    assert np.triu(modularity_matrix, 1).max() <= 1e-4


@pytest.mark.parametrize(
    "job",
    [
        mining.sku_pair_lift,
        mining.frequent_group_sets,
        mining.sku_copurchase_rank,
        mining.sku_communities,
    ],
)
def test_empty_sales_produce_no_patterns(spark, job, tmp_path):
    assert job(spark, write_tables(tmp_path, {})).isEmpty()
