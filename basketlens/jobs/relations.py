"""Jobs that aggregate delivered orders and events into the relations used to load the graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlens.graph.counts import (
    COMBINED_COLUMNS,
    join_order_lines,
    count_events,
    count_purchases,
)
from basketlens.sources import feeds
from basketlens.sources.delivery import Delivery, read_lines
from basketlens.sources.scratch import materialize
from basketlens.sources.store import Changes, Replace, Store


def build_relations(spark: SparkSession, delivery: str, output: str) -> Store:
    """Write a delivery's joined order lines, purchase relation and event relation as CSV."""
    source = Delivery(spark, delivery)
    store = Store(spark, output)
    purchase_lines = materialize(
        get_delivered_order_lines(source).select(*COMBINED_COLUMNS)
    )
    store.commit(
        {
            "combined": Replace(purchase_lines, csv=True),
            **purchase_relation(purchase_lines),
            **event_relation(source.rows(feeds.EVENTS)),
        }
    )
    return store


def count_event_files(spark: SparkSession, files: Sequence[str], output: str) -> Store:
    """Aggregate event files into one event relation. An empty file list writes an empty table."""
    store = Store(spark, output)
    events = feeds.EVENTS.good_rows(read_lines(spark, feeds.EVENTS, files))
    store.commit(event_relation(events))
    return store


def get_delivered_order_lines(delivery: Delivery) -> DataFrame:
    """Join a delivery's order lines to its purchase history orders, adding each line's user."""
    return join_order_lines(
        delivery.rows(feeds.ORDERS), delivery.rows(feeds.ORDER_LINES)
    )


def purchase_relation(purchase_lines: DataFrame) -> Changes:
    return {"purchase_relation": Replace(count_purchases(purchase_lines), csv=True)}


def event_relation(events: DataFrame) -> Changes:
    return {"event_relation": Replace(count_events(events), csv=True)}
