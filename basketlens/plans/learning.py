"""Queries that train a model, save it with its evaluation metrics, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from basketlens.learning import (
    categories,
    conversion,
    reorders,
    reranking,
    segments,
    tastes,
)
from basketlens.plans.context import create_temp_store, load_shop_graph
from basketlens.sources.shop import Shop


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer using learned product affinities."""
    graph = load_shop_graph(spark, data_dir)
    return tastes.train_and_recommend(
        graph.purchases, graph.held_out, create_temp_store(spark)
    )


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-dimensional embedding per product for nearest-neighbour search."""
    embeddings = tastes.compute_product_embeddings(
        load_shop_graph(spark, data_dir).purchases
    )
    return create_temp_store(spark).publish("product_vectors", embeddings)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by their purchase distribution across categories."""
    graph = load_shop_graph(spark, data_dir)
    return segments.segment_customers(
        graph.purchases, graph.belongs_to, create_temp_store(spark)
    )


def reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each purchased product is in the customer's next order."""
    return reorders.predict_reorders(
        load_shop_graph(spark, data_dir), create_temp_store(spark)
    )


def cart_conversion_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each add-to-cart event converts within a day."""
    return conversion.predict_conversions(
        Shop(spark, data_dir), create_temp_store(spark)
    )


def landing_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each customer's landing recommendations with a trained model."""
    return reranking.rerank_landing_lists(
        load_shop_graph(spark, data_dir), create_temp_store(spark)
    )


def category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names so uncategorised products can get recommendations."""
    shop = Shop(spark, data_dir)
    return categories.predict_categories(
        shop.products, shop.aisles, create_temp_store(spark)
    )
