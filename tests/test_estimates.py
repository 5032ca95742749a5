"""Test approximate and iterative algorithms against exact solutions."""

import math
from collections import defaultdict

import numpy as np
import pytest

from basketlens.plans import graph, recommend
from tests.support import run_sql_with_shared_terms, collect_sorted_rows


@pytest.fixture(params=["odd_shop", "market"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


class DenseGraph:
    """Dense matrix form of the purchase graph, used to solve the random walk equations exactly."""

    def __init__(self, tables: str):
        users, products, counts = zip(
            *run_sql_with_shared_terms(
                tables, "SELECT * EXCLUDE (reorder_count) FROM bought"
            )
        )
        self.users, user_indices = np.unique(users, return_inverse=True)
        self.products, product_indices = np.unique(products, return_inverse=True)
        self.weights = np.zeros((len(self.users), len(self.products)))
        self.weights[user_indices, product_indices] = counts
        self.to_product = 0.85 * self.weights / self.weights.sum(axis=1, keepdims=True)
        to_user = 0.85 * (self.weights / self.weights.sum(axis=0)).T
        self.revisits = np.linalg.inv(
            np.eye(len(self.products)) - to_user @ self.to_product
        )


def test_pagerank_matches_exact_solution(spark, tables):
    dense = DenseGraph(tables)
    teleport_prob = 0.15 / (len(dense.users) + len(dense.products))
    exact_scores = teleport_prob * (1 + dense.to_product.sum(axis=0)) @ dense.revisits
    scores = dict(collect_sorted_rows(graph.product_pagerank(spark, tables)))
    assert scores == pytest.approx(
        dict(zip(dense.products.tolist(), exact_scores)), rel=0.001, abs=0
    )


def test_random_walk_recommendations_are_within_tolerance(spark, tables):
    dense = DenseGraph(tables)
    exact_scores = 0.15 * dense.to_product @ dense.revisits
    recommendations = defaultdict(dict)
    for user, product, score, rank in collect_sorted_rows(
        recommend.random_walk_recommendations(spark, tables)
    ):
        recommendations[user][rank] = product, score
    landing_users = {
        user
        for (user,) in run_sql_with_shared_terms(
            tables, "SELECT user_id FROM asked WHERE page = 'landing'"
        )
    }
    assert set(recommendations) <= landing_users
    for user_index, user in enumerate(dense.users.tolist()):
        if user not in landing_users:
            continue
        entries = [
            recommendations[user][rank]
            for rank in range(1, len(recommendations[user]) + 1)
        ]
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))[:10]
        unpurchased_mask = dense.weights[user_index] == 0
        remaining_scores = dict(
            zip(
                dense.products[unpurchased_mask].tolist(),
                exact_scores[user_index, unpurchased_mask],
            )
        )
        for product, score in entries:
            exact_score = remaining_scores.pop(product)
            assert exact_score > 0 and abs(score - exact_score) <= 0.0005
        cutoff_score = entries[-1][1] if len(entries) == 10 else 0
        assert max(remaining_scores.values(), default=0) <= cutoff_score + 0.001


def test_approximate_landing_recall_is_at_least_90_percent(spark, tables):
    scores = {
        row[:2]: row[2]
        for row in run_sql_with_shared_terms(tables, "FROM landing_scores")
    }
    exact_stats = run_sql_with_shared_terms(
        tables, "SELECT user_id, min(score), count(*) FROM landing_lists GROUP BY ALL"
    )
    cutoff_scores = {user: score for user, score, _ in exact_stats}
    recommendations = collect_sorted_rows(recommend.approx_landing(spark, tables))
    num_hits = sum(
        scores[user, product] >= cutoff_scores[user]
        for user, product, _ in recommendations
    )
    assert num_hits >= 0.9 * sum(length for *_, length in exact_stats)
    assert {user for user, _, rank in recommendations if rank == 1} == set(
        cutoff_scores
    )
