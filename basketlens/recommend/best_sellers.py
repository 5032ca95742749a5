"""Best-seller rankings, per category and as a fallback for short recommendation lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.graph.counts import USER_PRODUCT
from basketlens.graph.model import aggregate_product_sales
from basketlens.operators.ranking import (
    DEFAULT_TOP_K,
    with_global_rank,
    top_k_per_group,
)
from basketlens.sources.scratch import materialize


def category_best_sellers(
    purchases: DataFrame, products: DataFrame, aisles: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` most purchased products in each category and their share of its purchases."""
    sales = aggregate_product_sales(purchases).join(products, "product_id")
    category_totals = sales.groupBy("category_id").agg(
        expr("sum(product_total_order) AS category_total")
    )
    top_products = top_k_per_group(
        sales, "category_id", "product_total_order DESC, product_id", k
    )
    return top_products.join(
        category_totals.join(aisles, "category_id"), "category_id"
    ).selectExpr(
        "category_id",
        "category_name",
        "product_id",
        "product_name",
        "product_total_order",
        "buyers",
        "product_total_order / category_total AS category_share",
        "rank",
    )


def rank_products_by_sales(
    purchases: DataFrame, by: str = "product_total_order"
) -> DataFrame:
    """Return each purchased product's 1-based `position`, ranked by purchase count or `buyers`."""
    sales = aggregate_product_sales(purchases).select("product_id", by)
    return materialize(with_global_rank(sales, by, "product_id").drop(by))


def backfill_with_best_sellers(
    recommendations: DataFrame,
    users: DataFrame,
    purchases: DataFrame,
    sales_ranks: DataFrame,
    k: int,
) -> DataFrame:
    """Backfill recommendations with best sellers until each user has `k` unpurchased products.

    `users` must be deduplicated. Backfill rows only populate `user_id`, `product_id` and
    `position`, and may exceed the number needed. For a user with n purchased products, the top
    n + k best sellers contain enough candidates, so only those are considered.
    """
    recommended_pairs = recommendations.select(*USER_PRODUCT)
    filled_users = (
        recommended_pairs.groupBy("user_id").count().filter(f"count >= {k:d}")
    )
    users_to_backfill = materialize(users.join(filled_users, "user_id", "anti"))
    purchased_pairs = materialize(
        purchases.join(users_to_backfill, "user_id", "semi").select(*USER_PRODUCT)
    )
    candidates = (
        users_to_backfill.join(
            purchased_pairs.groupBy("user_id").count(), "user_id", "left"
        )
        .selectExpr(
            "user_id", f"explode(sequence(1L, coalesce(count, 0) + {k:d})) AS position"
        )
        .join(sales_ranks, "position")
        .join(
            purchased_pairs.union(
                recommended_pairs.join(users_to_backfill, "user_id", "semi")
            ),
            USER_PRODUCT,
            "anti",
        )
    )
    return recommendations.unionByName(candidates, allowMissingColumns=True)
