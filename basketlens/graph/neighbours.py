"""Co-purchase neighbours with the highest weight in a customer's landing page recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.operators.hubs import HUB_SIZE, HubGroups, mark_hubs
from basketlens.operators.parallel import fanout_join
from basketlens.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from basketlens.sources.scratch import materialize


def find_copurchase_neighbours(
    purchases: DataFrame, k: int = DEFAULT_TOP_K, hub_size: int = HUB_SIZE
) -> DataFrame:
    """Return each customer's top `k` neighbours by the neighbour's purchases of shared products.

    The full self-join covers only non-hub products. Top neighbours who share only hubs (high-degree
    products) are always among the top buyers of some combination of the customer's hubs.
    """
    edges, has_hubs = mark_hubs(purchases, "product_id", hub_size)
    collect_hubs_sql = "sort_array(collect_list(struct(product_id, total_order)) FILTER (WHERE hub)) AS held"
    profiles = materialize(
        edges.groupBy("user_id")
        .agg(expr(collect_hubs_sql))
        .selectExpr("user_id AS id", "held.product_id AS hubs", "held")
    )
    non_hub_edges = edges.filter("NOT hub")
    neighbour_edges = non_hub_edges.selectExpr(
        "product_id", "user_id AS other_id", "total_order AS weight"
    )
    candidates = fanout_join(
        non_hub_edges.select("user_id", "product_id"), neighbour_edges, ["product_id"]
    )
    if has_hubs:
        candidates = candidates.unionByName(
            _find_hub_neighbours(profiles, k, hub_size), allowMissingColumns=True
        )
    neighbours = (
        candidates.filter("user_id <> other_id")
        .groupBy("user_id", "other_id")
        .agg(
            expr("count(product_id) AS shared"),
            expr("coalesce(sum(weight), 0) AS weight"),
        )
        .join(profiles.selectExpr("id AS user_id", "hubs AS own_hubs"), "user_id")
        .join(profiles.withColumnRenamed("id", "other_id"), "other_id")
        .selectExpr(
            "user_id",
            "other_id",
            "shared + size(array_intersect(own_hubs, hubs)) AS shared_products",
            f"weight + {_hub_purchases_sql('held', 'own_hubs')} AS weight",
        )
    )
    return top_k_per_group(neighbours, "user_id", "weight DESC, other_id", k)


def _find_hub_neighbours(profiles: DataFrame, k: int, hub_size: int) -> DataFrame:
    hub_buyers = profiles.filter("size(hubs) > 0")
    candidate_profiles = materialize(
        top_k_per_group(hub_buyers, "held", "id", k + 1).drop("rank")
    )
    groups = HubGroups.grow(
        hub_buyers.selectExpr("*", "1 AS needs"), candidate_profiles, hub_size
    )
    pairs = groups.candidates(
        f"{_hub_purchases_sql('other.held', 'combo')} DESC, other.id", k + 1
    )
    return pairs.selectExpr("own.id AS user_id", "other.id AS other_id")


def _hub_purchases_sql(purchases_column: str, hubs_column: str) -> str:
    """Return SQL that sums a profile's purchase counts for the products in `hubs_column`."""
    purchase_count_sql = f"if(array_contains({hubs_column}, edge.product_id), coalesce(edge.total_order, 0), 0)"
    return f"aggregate({purchases_column}, 0L, (total, edge) -> total + {purchase_count_sql})"
