"""Test that the number of overlap-counting tasks scales with pair count rather than input size."""

from itertools import combinations

from basketlens.graph.similarity import (
    find_similar_customer_pairs,
    find_similar_products,
)
from basketlens.operators import parallel
from basketlens.sources.scratch import materialize
from tests.brute_force import jaccard_pairs
from tests.skew import measure_max_task_shuffle_rows
from tests.support import assert_rows_equal, create_purchase_edges, collect_sorted_rows


def test_pair_counting_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(parallel, "TASK_ROWS", 300)
    pairs_df = find_similar_customer_pairs(
        create_purchase_edges(spark, {user: {user % 10: 1} for user in range(400)})
    )
    assert measure_max_task_shuffle_rows(spark, lambda: materialize(pairs_df)) < 1000
    expected = [
        (a, b, 1, 1.0) for a, b in combinations(range(400), 2) if a % 10 == b % 10
    ]
    assert_rows_equal(pairs_df, expected)


def test_pairs_from_hub_products_are_not_shuffled(spark):
    baskets = {
        u: {0: 1, 10 + u // 2: 1} | ({1: 1} if u % 8 else {}) for u in range(320)
    }
    pairs_df = find_similar_customer_pairs(create_purchase_edges(spark, baskets))
    assert measure_max_task_shuffle_rows(spark, lambda: materialize(pairs_df)) < 3000
    assert collect_sorted_rows(pairs_df) == sorted(
        row for row in jaccard_pairs(baskets) if row[0] < row[1]
    )
