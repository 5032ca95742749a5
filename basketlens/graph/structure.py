"""Graph structure metrics: neighbourhood sizes, degree distributions and the k-core."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.events import IS_INTERACTION
from basketlens.graph.model import Graph, filter_to_catalog
from basketlens.operators.parallel import union_all
from basketlens.sources.scratch import materialize, materialize_with_metrics, release


def build_customer_profiles(
    purchase_lines: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each customer's orders, purchases, and distinct products bought and interacted with."""
    purchase_stats = purchase_lines.groupBy("user_id").agg(
        expr("count(DISTINCT order_id) AS order_count"),
        expr("count(*) AS purchase_count"),
        expr("count(DISTINCT product_id) AS products_bought"),
    )
    interaction_stats = (
        filter_to_catalog(events.filter(IS_INTERACTION), products)
        .groupBy("user_id")
        .agg(expr("count(DISTINCT product_id) AS products_interacted"))
    )
    return purchase_stats.join(interaction_stats, "user_id", "left").fillna(
        {"products_interacted": 0}
    )


def build_baskets(purchase_lines: DataFrame) -> DataFrame:
    """Collect each customer's distinct products into a sorted array, bounded by catalog size."""
    return (
        purchase_lines.select("user_id", "product_id")
        .distinct()
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_products"),
            expr("sort_array(collect_list(product_id)) AS product_ids"),
        )
    )


def compute_degree_distribution(graph: Graph) -> DataFrame:
    """Count customer and product nodes by edge type and degree, including degree 0."""
    endpoints_sql = (
        "stack(2, 'customer', user_id, 'product', product_id) AS (node_type, id)"
    )
    node_occurrences = union_all(
        [
            graph.purchases.selectExpr(endpoints_sql, "true AS purchase"),
            graph.interactions.selectExpr(endpoints_sql, "true AS interaction"),
            graph.products.selectExpr("'product' AS node_type", "product_id AS id"),
        ]
    )
    return (
        node_occurrences.groupBy("node_type", "id")
        .agg(
            expr("count(purchase) AS purchases"),
            expr("count(interaction) AS interactions"),
        )
        .selectExpr(
            "node_type",
            "stack(2, 'purchase', purchases, 'interaction', interactions) AS (edge_type, degree)",
        )
        .groupBy("node_type", "edge_type", "degree")
        .agg(expr("count(*) AS node_count"))
    )


def compute_k_core(purchases: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the k-core: the largest purchase subgraph with all degrees at least `min_degree`.

    Each iteration prunes nodes below the threshold and decrements their neighbours' degrees. Only
    the degree table is rewritten; the edges are filtered once, at the end.
    """
    node_keys = ["is_user", "id"]
    low_degree_sql = f"degree < {min_degree:d}"
    adjacency = purchases.selectExpr(
        "stack(2, true, user_id, product_id, false, product_id, user_id) AS (is_user, id, other_id)"
    )
    degrees, metrics = materialize_with_metrics(
        adjacency.groupBy(*node_keys).agg(expr("count(*) AS degree")),
        weak=f"count_if({low_degree_sql})",
    )
    while metrics["weak"]:
        pruned_nodes = materialize(degrees.filter(low_degree_sql).select(*node_keys))
        previous_degrees = degrees
        decrements = adjacency.join(pruned_nodes, node_keys, "semi").selectExpr(
            "NOT is_user", "other_id", "-1L"
        )
        # Pruned nodes have only decrements, so their sum is negative and they are filtered out.
        degrees, metrics = materialize_with_metrics(
            previous_degrees.filter(f"NOT {low_degree_sql}")
            .union(decrements)
            .groupBy(*node_keys)
            .agg(expr("sum(degree) AS degree"))
            .filter("degree > 0"),
            weak=f"count_if({low_degree_sql})",
        )
        release(pruned_nodes, previous_degrees)
    users = degrees.filter("is_user").selectExpr("id AS user_id")
    products = degrees.filter("NOT is_user").selectExpr("id AS product_id")
    core_edges = purchases.join(users, "user_id", "semi").join(
        products, "product_id", "semi"
    )
    return core_edges.select("user_id", "product_id", "total_order")
