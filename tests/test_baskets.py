"""Tests for frequent itemsets, connected components and nearest neighbors against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from patronlens.operators.components import connected_components
from patronlens.operators.cooccurrence import (
    Baskets,
    find_frequent_itemsets,
    find_frequent_pairs,
)
from patronlens.operators.neighbors import find_nearest_sets
from patronlens.plans.baskets import similar_customers
from tests.helpers import assert_same_rows, create_df, collect_sorted_rows, run_sql


def create_baskets_df(spark, baskets):
    rows = [(owner, item) for owner, items in enumerate(baskets) for item in items]
    return create_df(spark, rows, "owner bigint, item int")


def generate_random_sets(sizes, item_count):
    rng = random.Random(1)
    return [rng.sample(range(item_count), size) for size in sizes]


def count_subsets(baskets, size):
    return Counter(
        subset for items in baskets for subset in combinations(sorted(items), size)
    )


@pytest.mark.parametrize("large_baskets", [0, 2, 6])
def test_pair_counts_are_exact_for_any_basket_size(spark, large_baskets):
    baskets = generate_random_sets([1, 2, 3, 5, 7] * 12 + [30] * large_baskets, 40)
    baskets += [{20, item % 45} for item in range(120)]
    item_counts = Counter(item for items in baskets for item in items)
    with_duplicates = [
        [*items] * (1 if i % 10 else 5) for i, items in enumerate(baskets)
    ]
    assert_same_rows(
        find_frequent_pairs(
            Baskets.of(create_baskets_df(spark, with_duplicates), array_limit=8), 3
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in count_subsets(baskets, 2).items()
            if n >= 3
        ],
    )


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    # Every item is frequent, so expanding the first basket would generate 1.8 billion pairs.
    basket_id = explode(
        array(lit(-1), F.expr("id div 2 * 2"), F.expr("id div 2 * 2 + 1"))
    )
    baskets = Baskets.of(spark.range(60_000).select(basket_id, "id"))
    assert_same_rows(
        find_frequent_pairs(baskets, 3),
        [(n, n + 1, 3, 3, 3) for n in range(0, 60_000, 2)],
    )


def test_multiple_large_baskets_are_counted_without_pair_explosion(spark):
    # Expanding these ten baskets of 20,000 frequent items each would generate two billion pairs.
    basket_ids = [
        F.expr(expr)
        for expr in ("-1 - id div 20000", "id div 2 * 2", "id div 2 * 2 + 1")
    ]
    items_df = spark.range(200_000).select(explode(array(*basket_ids)), "id")
    grouped_pairs = find_frequent_pairs(Baskets.of(items_df), 3).groupBy(
        col("item_a") % 2, col("item_b") - col("item_a"), "shared"
    )
    assert_same_rows(grouped_pairs.count(), [(0, 1, 3, 100_000)])


@pytest.mark.parametrize("min_count", [1, 2, 5, 12])
def test_overlapping_large_baskets_match_brute_force_at_any_threshold(spark, min_count):
    baskets = generate_random_sets(
        [2, 4, 6] * 10 + [9, 9, 12, 15, 20, 20, 25, 28] * 3, 30
    )
    pairs_df = find_frequent_pairs(
        Baskets.of(create_baskets_df(spark, baskets), array_limit=8), min_count
    )
    assert_same_rows(
        pairs_df.select("item_a", "item_b", "shared"),
        [(*pair, n) for pair, n in count_subsets(baskets, 2).items() if n >= min_count],
    )


def test_frequent_itemsets_respect_max_size(spark):
    baskets = (
        generate_random_sets([1, 3, 5, 7] * 15, 14) + [range(12)] * 3 + [range(25)]
    )
    counts = count_subsets(baskets, 3) + count_subsets(baskets, 4)
    assert_same_rows(
        find_frequent_itemsets(
            Baskets.of(create_baskets_df(spark, baskets), array_limit=8), 5, max_size=4
        ),
        [(list(subset), n) for subset, n in counts.items() if n >= 5],
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(300), 300)
    star = range(1000, 1200)
    edges = [
        *pairwise(chain),
        *((1100, node) for node in star),
        (5001, 5000),
        (5000, 5001),
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "one int, other int")),
        [
            (node, min(nodes), len(nodes))
            for nodes in (chain, star, (5000, 5001))
            for node in nodes
        ],
    )


def assert_neighbors_accurate(neighbors, sets):
    """Assert exact similarities and ranks, and at least 80% of the true top-5 total similarity."""

    def jaccard(left, right):
        return len(sets[left] & sets[right]) / len(sets[left] | sets[right])

    neighbors = collect_sorted_rows(neighbors)
    expected, optimal_total = [], 0
    for owner in sets:
        ranked_ids = sorted(
            sets.keys() - {owner}, key=lambda other: (-jaccard(owner, other), other)
        )
        optimal_total += sum(jaccard(owner, other) for other in ranked_ids[:5])
        returned_ids = {
            neighbor for row_owner, _, neighbor, _ in neighbors if row_owner == owner
        }
        for rank, other in enumerate(
            [other for other in ranked_ids if other in returned_ids][:5], 1
        ):
            expected.append((owner, rank, other, jaccard(owner, other)))
    assert_same_rows(neighbors, expected)
    assert all(row[3] > 0 for row in neighbors)
    assert sum(row[3] for row in neighbors) >= 0.8 * optimal_total


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_similar_customers_approximate_exact_nearest_neighbors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    products_sql = """
        SELECT customer_id, list(DISTINCT stock_code) AS codes FROM user_purchase
        WHERE quantity > 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL
        GROUP BY customer_id HAVING len(codes) >= 5"""
    product_sets = {
        customer: set(codes)
        for customer, codes in collect_sorted_rows(run_sql(products_sql, data_dir))
    }
    assert_neighbors_accurate(similar_customers(spark, data_dir), product_sets)


def test_neighbor_search_handles_duplicate_and_large_sets_across_blocks(spark):
    rng = random.Random(3)
    baskets = [rng.sample(range(n % 20 * 10, n % 20 * 10 + 16), 7) for n in range(200)]
    baskets += [range(5)] * 100 + [range(200), range(20, 210)]
    neighbors_df = find_nearest_sets(
        create_baskets_df(spark, baskets), 5, block_size=32, gather_limit=64
    )
    assert_same_rows(
        neighbors_df,
        find_nearest_sets(create_baskets_df(spark, baskets), 5, block_size=32),
    )
    assert_neighbors_accurate(
        neighbors_df.select("owner", "rank", "neighbor", "similarity"),
        dict(enumerate(map(set, baskets))),
    )


@pytest.mark.parametrize("joins", ["spark", "nothing_broadcast"])
def test_neighbor_search_stays_accurate_when_pass_limit_is_reached(
    spark, request, joins
):
    request.getfixturevalue(joins)
    baskets = generate_random_sets([6] * 120, 60)
    neighbors_df = find_nearest_sets(
        create_baskets_df(spark, baskets), 5, most_passes=1, block_size=2
    )
    assert_neighbors_accurate(
        neighbors_df.select("owner", "rank", "neighbor", "similarity"),
        dict(enumerate(map(set, baskets))),
    )
