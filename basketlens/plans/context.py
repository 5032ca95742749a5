"""Shared setup helpers for the named queries."""

from pyspark.sql import SparkSession

from basketlens.graph.model import ShopGraph
from basketlens.sources.scratch import new_scratch_path
from basketlens.sources.shop import Shop
from basketlens.sources.store import Store


def load_shop_graph(spark: SparkSession, data_dir: str) -> ShopGraph:
    """Return the shop graph backed by the tables in `data_dir`."""
    return ShopGraph(Shop(spark, data_dir))


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty table store that lasts for the lifetime of the Spark application."""
    return Store(spark, new_scratch_path(spark))
