"""Queries for graph relations, nodes, edges and algorithms."""

from pyspark.sql import DataFrame, SparkSession

from basketlens.graph import (
    communities,
    counts,
    model,
    neighbours,
    similarity,
    structure,
    walks,
)
from basketlens.plans.context import load_shop_graph
from basketlens.sources.shop import Shop


def purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines and reorders per user and product, including uncatalogued products."""
    shop = Shop(spark, data_dir)
    return counts.count_purchases(
        counts.join_order_lines(shop.orders, shop.order_lines)
    )


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user, product and event type."""
    return counts.count_events(Shop(spark, data_dir).events)


def product_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its category name, where available."""
    shop = Shop(spark, data_dir)
    return model.with_category_names(shop.products, shop.aisles)


def category_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories used in the catalogue, with their names and product counts."""
    shop = Shop(spark, data_dir)
    return model.build_category_nodes(shop.products, shop.aisles)


def customer_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer nodes with their purchase and interaction degrees."""
    graph = load_shop_graph(spark, data_dir)
    return structure.build_customer_profiles(
        graph.purchase_lines, graph.shop.events, graph.products
    )


def purchase_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per customer and catalogued product."""
    return counts.count_purchases(load_shop_graph(spark, data_dir).purchase_lines)


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, add-to-cart events and transactions per customer and catalogued product."""
    return load_shop_graph(spark, data_dir).interactions


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's set of purchased products."""
    return structure.build_baskets(load_shop_graph(spark, data_dir).purchase_lines)


def graph_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution of customers and products, including isolated nodes."""
    return structure.compute_degree_distribution(load_shop_graph(spark, data_dir))


def purchase_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the purchase graph's 5-core, where every node has degree 5 or more."""
    return structure.compute_k_core(load_shop_graph(spark, data_dir).purchases)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's three nearest neighbours without comparing all overlapping baskets."""
    return similarity.find_similar_customers(load_shop_graph(spark, data_dir).purchases)


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all customer pairs whose baskets have a Jaccard similarity of at least 0.1."""
    return similarity.find_similar_customer_pairs(
        load_shop_graph(spark, data_dir).purchases
    )


def similar_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer count, similarity edge count and similarity score distribution."""
    graph = load_shop_graph(spark, data_dir)
    edges = similarity.find_similar_customers(graph.purchases)
    return similarity.summarize_similarity(edges, graph.customers)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's three most similar products by buyer overlap."""
    return similarity.find_similar_products(load_shop_graph(spark, data_dir).purchases)


def product_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between products from customer interactions."""
    return similarity.compute_product_cosine_similarity(
        load_shop_graph(spark, data_dir).interactions
    )


def copurchase_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten co-purchasers contributing most to each customer's landing recommendations."""
    return neighbours.find_copurchase_neighbours(
        load_shop_graph(spark, data_dir).purchases
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by high basket similarity."""
    return communities.find_similarity_components(
        load_shop_graph(spark, data_dir).purchases
    )


def customer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customer communities by label propagation over the similarity edges."""
    graph = load_shop_graph(spark, data_dir)
    edges = similarity.find_similar_customers(graph.purchases)
    return communities.propagate_community_labels(edges, graph.customers)


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the purchase graph."""
    return walks.product_pagerank(load_shop_graph(spark, data_dir).purchases)
