"""Streaming jobs that maintain event counts, the cleaned event log and interaction edges."""

from pyspark.sql import DataFrame

from basketlens.functions.events import INTERACTION_EVENTS, HAS_REQUIRED_FIELDS
from basketlens.graph.counts import USER_PRODUCT, count_events
from basketlens.graph.model import (
    ShopGraph,
    get_distinct_customers,
    build_interaction_edges,
)
from basketlens.operators.merging import accumulate, unseen
from basketlens.operators.parallel import repartition_for_fanout
from basketlens.sources.scratch import materialize
from basketlens.sources.shop import Shop
from basketlens.sources.store import Append, Changes, Store
from basketlens.streaming.runner import StreamJob


def event_counts(shop: Shop, store: Store) -> StreamJob:
    """Count events per user, product and event type."""

    def merge_batch(events: DataFrame) -> Changes:
        key_cols = [*USER_PRODUCT, "event"]
        events = repartition_for_fanout(events, *key_cols, becoming=events.count())
        counts = accumulate(
            store, "event_counts", count_events(events), key_cols, event_count="sum"
        )
        return {"event_counts": counts}

    return StreamJob(
        store,
        shop.stream("shop_events"),
        merge_batch,
        lambda: store.read("event_counts"),
    )


def clean_log(shop: Shop, store: Store) -> StreamJob:
    """Append deduplicated events to `clean_log`, and rows missing required fields to `rejected`."""
    is_valid = f"{HAS_REQUIRED_FIELDS} AND event IS NOT NULL"

    def merge_batch(events: DataFrame) -> Changes:
        valid_events = events.filter(is_valid).drop("log_day").distinct()
        return {
            "clean_log": Append(
                unseen(store, "clean_log", valid_events, valid_events.columns)
            ),
            "rejected": Append(events.filter(f"NOT ({is_valid})")),
        }

    return StreamJob(
        store, shop.stream("shop_events"), merge_batch, lambda: store.read("clean_log")
    )


def interactions(shop: Shop, store: Store) -> StreamJob:
    """Merge new events into the interaction edges between the shop's customers and products."""
    customers = materialize(get_distinct_customers(ShopGraph(shop).purchase_lines))

    def merge_batch(events: DataFrame) -> Changes:
        edges = build_interaction_edges(events, shop.products, customers, dated=True)
        aggregations = {
            **dict.fromkeys(INTERACTION_EVENTS, "sum"),
            "last_event_at": "max",
        }
        return {
            "interactions": accumulate(
                store, "interactions", edges, USER_PRODUCT, **aggregations
            )
        }

    return StreamJob(
        store,
        shop.stream("shop_events"),
        merge_batch,
        lambda: store.read("interactions"),
    )
