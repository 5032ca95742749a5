"""Item-based collaborative filtering and product embeddings, built from purchase edges only."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.graph.counts import USER_PRODUCT
from basketlens.graph.model import get_distinct_customers, with_degrees
from basketlens.operators.parallel import shuffles_sized_for, allow_skew_join_split
from basketlens.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from basketlens.recommend.best_sellers import (
    backfill_with_best_sellers,
    rank_products_by_sales,
)
from basketlens.recommend.landing import landing_lists
from basketlens.session import run_concurrently
from basketlens.sources.scratch import materialize
from basketlens.sources.store import Store

log = logging.getLogger(__name__)

# Down-weight popular products and high-volume customers, whose co-purchases are weaker preference
# signals (Cooper et al., 2014). Weights are scaled to integers so that sums are exact.
EDGE_WEIGHT_SQL = "1 / (pow(buyers, 0.85) * sqrt(size))"
WEIGHT_SCALE = 10**9

DIMENSIONS = 32


def train_and_recommend(
    purchases: DataFrame, holdout: DataFrame, store: Store, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend `k` unpurchased products per customer with an item-item nearest-neighbour model.

    The `model` table stores one weight per purchase edge. The affinity of one product for another
    is the total weight of its edges to their common buyers, and a candidate's score is the sum of
    its affinities from the customer's products. Short lists are backfilled with best sellers, which
    get negative scores. `holdout` is used only for the hit rates in the store's `quality` metadata.
    """
    edge_weights, sales_ranks = run_concurrently(
        store.spark,
        [
            lambda: store.publish("model", _compute_edge_weights(purchases)),
            lambda: rank_products_by_sales(purchases, by="buyers"),
        ],
    )
    top_candidates = landing_lists(
        edge_weights.withColumnRenamed("weight", "total_order"),
        k=k,
        exclude_owned=True,
        in_blocks=True,
    ).selectExpr(*USER_PRODUCT, f"score / {WEIGHT_SCALE} AS score")

    def backfill_and_rank(candidates: DataFrame, users: DataFrame) -> DataFrame:
        backfilled = backfill_with_best_sellers(
            candidates, users, purchases, sales_ranks, k
        )
        scored = backfilled.selectExpr(
            *USER_PRODUCT, "coalesce(score, -position) AS score"
        )
        return top_k_per_group(scored, "user_id", "score DESC, product_id", k)

    with shuffles_sized_for(purchases):
        recommendations = materialize(
            backfill_and_rank(top_candidates, get_distinct_customers(purchases))
        )
        ground_truth = materialize(
            _get_newly_purchased_candidates(holdout, purchases, sales_ranks)
        )
        # The best-seller baseline can only hit products in the top `k` after excluding owned ones.
        baseline_users = get_distinct_customers(
            ground_truth.filter(f"position <= size + {k:d}")
        )
        metrics = _compute_hit_rates(
            recommendations,
            backfill_and_rank(top_candidates.limit(0), baseline_users),
            ground_truth,
        )
    store.commit({}, {"quality": metrics})
    log.info("saved a model in %s with held-out quality %s", store.root, metrics)
    return recommendations


def compute_product_embeddings(
    purchases: DataFrame,
    min_buyers: int = 5,
    dimensions: int = DIMENSIONS,
    smoothing_steps: int = 1,
) -> DataFrame:
    """Compute a unit-length embedding for each product with at least `min_buyers` buyers.

    Uses random projection: each customer gets a deterministic pseudo-random vector and each product
    the sum of its buyers' vectors, so products with common buyers have similar embeddings. These
    are then propagated to the buyers and back `smoothing_steps` times (Chen et al., 2019).
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    edges = purchases.select(*USER_PRODUCT)
    squared_norm_sql = " + ".join(f"{dim_col} * {dim_col}" for dim_col in dim_cols)
    norm_sql = f"sqrt({squared_norm_sql}) AS length"

    def sum_vectors(df: DataFrame, node_col: str, divisor_sql: str) -> DataFrame:
        sum_exprs = (
            expr(f"sum({dim_col} / ({divisor_sql})) AS {dim_col}")
            for dim_col in dim_cols
        )
        node_vectors = df.groupBy(node_col).agg(expr("count(*) AS degree"), *sum_exprs)
        return allow_skew_join_split(node_vectors.selectExpr("*", norm_sql))

    random_exprs = (
        f"xxhash64(user_id, {seed}) AS {dim_col}"
        for seed, dim_col in enumerate(dim_cols)
    )
    product_vectors = sum_vectors(
        edges.selectExpr("product_id", *random_exprs), "product_id", "pow(2, 63)"
    )
    for _ in range(smoothing_steps):
        # Down-weight popular products, which carry little signal about any individual buyer.
        user_vectors = sum_vectors(
            edges.join(product_vectors, "product_id"),
            "user_id",
            "length * sqrt(degree)",
        )
        product_vectors = sum_vectors(
            edges.join(user_vectors, "user_id"), "product_id", "length"
        )
    normalized_sql = ", ".join(f"{dim_col} / length" for dim_col in dim_cols)
    return product_vectors.filter(f"degree >= {min_buyers:d}").selectExpr(
        "product_id", "degree AS buyers", f"array({normalized_sql}) AS vector"
    )


def _compute_edge_weights(purchases: DataFrame) -> DataFrame:
    weight_sql = f"ceil({WEIGHT_SCALE}D * {EDGE_WEIGHT_SQL}) AS weight"
    return with_degrees(purchases).selectExpr(*USER_PRODUCT, weight_sql)


def _get_newly_purchased_candidates(
    holdout: DataFrame, purchases: DataFrame, sales_ranks: DataFrame
) -> DataFrame:
    """Return holdout purchases of products that the customer had not bought before.

    Adds the product's sales rank (`position`) and the customer's distinct product count (`size`).
    """
    basket_sizes = allow_skew_join_split(
        purchases.groupBy("user_id").agg(expr("count(*) AS size"))
    )
    new_purchases = holdout.join(purchases, USER_PRODUCT, "anti")
    return new_purchases.join(basket_sizes, "user_id").join(sales_ranks, "product_id")


def _compute_hit_rates(
    recommendations: DataFrame, best_sellers: DataFrame, ground_truth: DataFrame
) -> dict:
    """Compute model and best-seller hit rates over customers who later ordered a candidate."""
    user_hits = (
        ground_truth.join(recommendations, USER_PRODUCT, "left")
        .join(
            best_sellers.selectExpr(*USER_PRODUCT, "rank AS sales_rank"),
            USER_PRODUCT,
            "left",
        )
        .groupBy("user_id")
        .agg(
            expr("sign(count(rank)) AS by_model"),
            expr("sign(count(sales_rank)) AS by_sales"),
        )
    )
    hit_rates = user_hits.selectExpr(
        "count(*) AS users",
        "avg(by_model) AS model_hit_rate",
        "avg(by_sales) AS best_seller_hit_rate",
    )
    return hit_rates.first().asDict()
