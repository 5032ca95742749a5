"""Item-to-item recommendations from the same-category activity of a seed product's buyers.

Recommendations depend only on the seed, so they are computed once and shared across requests.
Candidates are ranked by total purchases across all customers. `peer_count` is the number of the
seed's buyers who contributed the candidate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.graph.model import Graph, aggregate_product_sales
from basketlens.operators.parallel import (
    salted_join,
    shuffles_sized_for,
    allow_skew_join_split,
)
from basketlens.operators.ranking import DEFAULT_TOP_K, with_group_rank, top_k_per_group
from basketlens.sources.scratch import materialize

RECOMMENDATION_COLUMNS = [
    "seed_product_id",
    "product_id",
    "peer_count",
    "product_total_order",
    "rank",
]

_SALES_SORT_ORDER = "product_total_order DESC NULLS LAST, product_id"
_USER_CATEGORY_KEY = ["user_id", "category_id"]

# Expected recommendation rows per purchase edge, used to size tasks. Exceeding it only causes spill.
_ENTRIES_PER_EDGE = 4


def view_lists(graph: Graph, seeds: DataFrame | None = None) -> DataFrame:
    """Rank all same-category products that each seed's buyers interacted with.

    `seeds` must have a `seed_product_id` column. If omitted, every product is used as a seed.
    """
    with shuffles_sized_for(graph.purchases, _ENTRIES_PER_EDGE):
        edges = graph.purchases.join(graph.belongs_to, "product_id")
        seed_buyers = materialize(_get_seed_buyers(edges, _USER_CATEGORY_KEY, seeds))
        buyer_interactions = graph.interactions_among(
            seed_buyers.select("user_id").distinct()
        )
        interacted_products = buyer_interactions.join(
            graph.belongs_to, "product_id"
        ).select(*_USER_CATEGORY_KEY, "product_id")
        candidates = (
            salted_join(
                seed_buyers,
                interacted_products,
                _USER_CATEGORY_KEY,
                split_by="seed_product_id",
            )
            .groupBy("seed_product_id", "product_id")
            .agg(expr("count(*) AS peer_count"))
            .join(
                allow_skew_join_split(aggregate_product_sales(graph.purchases)),
                "product_id",
                "left",
            )
        )
        return materialize(
            with_group_rank(candidates, "seed_product_id", _SALES_SORT_ORDER).select(
                *RECOMMENDATION_COLUMNS
            )
        )


def cart_lists(
    graph: Graph, seeds: DataFrame | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` other products in each seed's category that its buyers purchased."""
    return cart_lists_from(
        graph.purchases.join(graph.belongs_to, "product_id"), seeds, k
    )


def cart_lists_from(
    edges: DataFrame,
    seeds: DataFrame | None = None,
    k: int = DEFAULT_TOP_K,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build cart recommendations for each `per` group from purchase edges with a `category_id`.

    All seeds share one sort order, so a recommended product is always among each contributing
    buyer's top `k + 1` products in the category. Joining seeds to only those products keeps the
    cost linear, even for a customer who bought an entire category.
    """
    join_keys = [*per, *_USER_CATEGORY_KEY]
    sales = edges.groupBy(*per, "product_id").agg(
        expr("sum(total_order) AS product_total_order")
    )
    top_buyer_products = top_k_per_group(
        edges.join(allow_skew_join_split(sales), [*per, "product_id"]),
        ", ".join(join_keys),
        _SALES_SORT_ORDER,
        k + 1,
    ).select(*join_keys, "product_id", "product_total_order")
    candidates = (
        _get_seed_buyers(edges, join_keys, seeds)
        .join(allow_skew_join_split(top_buyer_products), join_keys)
        .filter("seed_product_id <> product_id")
        .groupBy(*per, "seed_product_id", "product_id", "product_total_order")
        .agg(expr("count(*) AS peer_count"))
    )
    recs = top_k_per_group(
        candidates, ", ".join([*per, "seed_product_id"]), _SALES_SORT_ORDER, k
    )
    return recs.select(*per, *RECOMMENDATION_COLUMNS)


def find_related_seeds(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return seeds sharing a buyer and category with any of `products`, including those products."""
    product_edges = edges.join(products, "product_id", "semi")
    related_edges = edges.join(product_edges, _USER_CATEGORY_KEY, "semi")
    return related_edges.selectExpr("product_id AS seed_product_id").distinct()


def find_seeds_with_recommendations(graph: Graph, page: str) -> DataFrame:
    """Return seeds that have recommendations for `page`, without computing the recommendations."""
    candidate_edges, min_products = (
        (graph.interactions, 1) if page == "view" else (graph.purchases, 2)
    )
    product_counts = (
        candidate_edges.join(graph.belongs_to, "product_id")
        .groupBy(*_USER_CATEGORY_KEY)
        .count()
    )
    edges = graph.purchases.join(graph.belongs_to, "product_id")
    eligible_edges = edges.join(
        allow_skew_join_split(product_counts.filter(f"count >= {min_products}")),
        _USER_CATEGORY_KEY,
        "semi",
    )
    return eligible_edges.selectExpr("product_id AS seed_product_id").distinct()


def page_lists(graph: Graph) -> DataFrame:
    """Build view and cart recommendations for every product, labeled by a `page` column."""
    view_recs = view_lists(graph).selectExpr("'view' AS page", "*")
    with shuffles_sized_for(graph.purchases, _ENTRIES_PER_EDGE):
        return view_recs.union(
            materialize(cart_lists(graph)).selectExpr("'cart' AS page", "*")
        )


def _get_seed_buyers(
    edges: DataFrame, key_columns: Sequence[str], seeds: DataFrame | None
) -> DataFrame:
    buyers = edges.selectExpr(*key_columns, "product_id AS seed_product_id")
    return (
        buyers
        if seeds is None
        else buyers.join(allow_skew_join_split(seeds), seeds.columns, "semi")
    )
