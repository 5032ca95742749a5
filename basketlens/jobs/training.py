"""Train a model on the shop tables and persist it with its predictions and evaluation metrics."""

from typing import Literal

from pyspark.sql import SparkSession

from basketlens.graph.model import ShopGraph
from basketlens.learning.categories import predict_categories
from basketlens.learning.conversion import predict_conversions
from basketlens.learning.reorders import predict_reorders
from basketlens.learning.reranking import rerank_landing_lists
from basketlens.learning.segments import segment_customers
from basketlens.learning.tastes import train_and_recommend, compute_product_embeddings
from basketlens.sources.shop import Shop
from basketlens.sources.store import Store

MODELS = {
    "tastes": lambda graph, store: train_and_recommend(
        graph.purchases, graph.held_out, store
    ),
    "vectors": lambda graph, store: compute_product_embeddings(graph.purchases),
    "segments": lambda graph, store: segment_customers(
        graph.purchases, graph.belongs_to, store
    ),
    "reorders": predict_reorders,
    "conversions": lambda graph, store: predict_conversions(graph.shop, store),
    "landing-order": rerank_landing_lists,
    "categories": lambda graph, store: predict_categories(
        graph.products, graph.shop.aisles, store
    ),
}


def train_model(
    spark: SparkSession, name: Literal[*MODELS], tables: str, output: str
) -> Store:
    """Train the named model and publish its output to the store's `predictions` table."""
    store = Store(spark, output)
    store.publish("predictions", MODELS[name](ShopGraph(Shop(spark, tables)), store))
    return store
