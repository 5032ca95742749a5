"""Queries that stream all available files in the shop's tables and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans.context import create_temp_store
from basketlens.sources.shop import Shop
from basketlens.streaming import browsing, carts, events, orders


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user, product and event type."""
    return events.event_counts(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log and drop incomplete events."""
    return events.clean_log(Shop(spark, data_dir), create_temp_store(spark)).catch_up()


def stream_interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interaction edge with its latest event timestamp."""
    return events.interactions(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()


def stream_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase relation from separate order and order line streams."""
    return orders.purchase_counts(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()


def stream_cart_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart recommendations for every product."""
    return carts.current_cart_lists(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()


def stream_cart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response for each cart request."""
    return carts.cart_answers(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited products per category and week."""
    return browsing.trending_products(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()


def stream_browse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize browsing events and return each session's counts and last product."""
    return browsing.browse_sessions(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events that did not convert within a day."""
    return browsing.abandoned_carts(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()


def stream_recently_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's ten most recently viewed products."""
    return browsing.recently_viewed(
        Shop(spark, data_dir), create_temp_store(spark)
    ).catch_up()
