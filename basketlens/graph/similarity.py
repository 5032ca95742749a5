"""User-user similarity by basket overlap and item-item similarity by customer overlap.

Input purchase and interaction edges must have one row per `user_id` and `product_id`. They are
scanned several times, so they should be materialized.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from basketlens.operators.overlap import COSINE, JACCARD, Overlaps, best_partners
from basketlens.operators.parallel import shuffles_sized_for
from basketlens.sources.scratch import materialize, materialize_with_cleanup

# Minimum Jaccard score for a similarity edge, and maximum number of outgoing edges per node.
SIMILARITY_CUTOFF = 0.1
MAX_PEERS = 3


def build_basket_overlaps(edges: DataFrame) -> Overlaps:
    """Represent each customer as a set of products for set similarity comparisons."""
    return Overlaps(edges.selectExpr("user_id AS id", "product_id AS item"))


def build_audience_overlaps(edges: DataFrame) -> Overlaps:
    """Represent each product as a set of customers for set similarity comparisons."""
    return Overlaps(edges.selectExpr("product_id AS id", "user_id AS item"))


def find_similar_customers(
    purchases: DataFrame, cutoff: float = SIMILARITY_CUTOFF, k: int = MAX_PEERS
) -> DataFrame:
    """Return edges from each customer to their top `k` neighbours by basket Jaccard similarity."""
    top_neighbours = _materialize_comparison(
        purchases,
        lambda: build_basket_overlaps(purchases).top_partners(JACCARD, cutoff, k),
    )
    return _to_similarity_edges(top_neighbours)


def find_similar_customer_pairs(
    purchases: DataFrame, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Return unique customer pairs with a Jaccard score of at least `cutoff`, lower id first."""
    return (
        build_basket_overlaps(purchases)
        .all_pairs(JACCARD, cutoff)
        .withColumnRenamed("id", "user_id")
    )


def find_similar_products(
    purchases: DataFrame, cutoff: float = SIMILARITY_CUTOFF, k: int = MAX_PEERS
) -> DataFrame:
    """Return each product's top `k` neighbours by the Jaccard similarity of their buyer sets."""
    top_neighbours = _materialize_comparison(
        purchases,
        lambda: build_audience_overlaps(purchases).top_partners(JACCARD, cutoff, k),
    )
    return top_neighbours.withColumnsRenamed(
        {"id": "product_id", "shared": "shared_buyers"}
    )


def compute_product_cosine_similarity(
    interactions: DataFrame, cutoff: float = 0.3
) -> DataFrame:
    """Return product pairs whose customer sets have a cosine similarity of at least `cutoff`."""
    # Allow for floating-point error: the square root can push an exact match just below the cutoff.
    pairs = build_audience_overlaps(interactions).all_pairs(COSINE, cutoff - 1e-12)
    return pairs.selectExpr("id AS product_id", "other_id", "score AS cosine")


def summarize_similarity(
    similarity_edges: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return a single row with the customer count, edge count and score statistics.

    Scores are ratios of small integers, so their low cardinality keeps the exact percentile cheap.
    """
    scores = similarity_edges.select("score").union(
        customers.selectExpr("CAST(NULL AS DOUBLE)")
    )
    return scores.selectExpr(
        "count_if(score IS NULL) AS nodes",
        "count(score) AS similarity_pairs",
        "min(score) AS min_score",
        "max(score) AS max_score",
        "avg(score) AS mean_score",
        "percentile(score, 0.75) AS p75_score",
    )


def refresh_similar_customers(
    existing_edges: DataFrame,
    purchases: DataFrame,
    changed_users: DataFrame,
    cutoff: float = SIMILARITY_CUTOFF,
    k: int = MAX_PEERS,
) -> DataFrame:
    """Incrementally update `existing_edges` to reflect the new baskets of `changed_users`.

    A score changes only if one of its two baskets does. Neighbours are recomputed for changed
    customers and those with an edge to one. All others keep their existing neighbours unless a
    changed customer outranks them.
    """
    changed_users = changed_users.selectExpr("user_id AS id")
    existing_edges = existing_edges.selectExpr("user_id AS id", "other_id", "score")
    dependent_users = existing_edges.join(
        changed_users.selectExpr("id AS other_id"), "other_id", "semi"
    ).select("id")
    affected_users = materialize(changed_users.union(dependent_users).distinct())
    recomputed_edges = _materialize_comparison(
        purchases,
        lambda: build_basket_overlaps(purchases).partner_candidates(
            JACCARD, cutoff, k, affected_users
        ),
    )
    candidates = recomputed_edges.unionByName(
        existing_edges.join(affected_users, "id", "anti"), allowMissingColumns=True
    )
    return _to_similarity_edges(best_partners(candidates, k))


def diff_edges(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return added, removed and rescored similarity edges, ignoring rank-only changes."""
    join_keys = ["user_id", "other_id"]
    change_type_sql = (
        "if(old_score IS NULL, 'added', if(new_score IS NULL, 'removed', 'rescored'))"
    )
    return (
        old_edges.selectExpr(*join_keys, "score AS old_score")
        .join(new_edges.selectExpr(*join_keys, "score AS new_score"), join_keys, "full")
        .filter("old_score IS DISTINCT FROM new_score")
        .selectExpr(
            *join_keys, f"{change_type_sql} AS change", "old_score", "new_score"
        )
    )


def _materialize_comparison(
    edges: DataFrame, compare: Callable[[], DataFrame]
) -> DataFrame:
    """Run `compare` with shuffles sized for a self-join of `edges`, persisting only the result."""
    with shuffles_sized_for(edges, times=2):
        return materialize_with_cleanup(edges.sparkSession, compare)


def _to_similarity_edges(neighbours: DataFrame) -> DataFrame:
    return neighbours.selectExpr("id AS user_id", "other_id", "score", "rank")
