"""Clickstream jobs: sessions, recently viewed products, trending products and abandoned carts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.analytics.browsing import (
    SESSION_GAP_INTERVAL,
    merge_sessions,
    build_partial_sessions,
)
from basketlens.functions.events import IS_INTERACTION, HAS_REQUIRED_FIELDS
from basketlens.functions.times import week_start
from basketlens.graph.counts import USER_PRODUCT
from basketlens.graph.model import ShopGraph, filter_to_catalog
from basketlens.operators.merging import accumulate, fold_into, unseen
from basketlens.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from basketlens.operators.timelines import flag_event_within_next_day
from basketlens.sources.scratch import materialize
from basketlens.sources.shop import Shop
from basketlens.sources.store import Append, Changes, Replace, Store, Upsert
from basketlens.streaming.runner import StreamJob


def browse_sessions(shop: Shop, store: Store) -> StreamJob:
    """Sessionize events. A late event can extend a stored session or merge two sessions."""

    def process_batch(events: DataFrame) -> Changes:
        partial_sessions = materialize(build_partial_sessions(events))
        earliest_starts = partial_sessions.groupBy("user_id").agg(
            expr("min(started_at) AS earliest")
        )
        affected_sessions = (
            store.read_or_empty(
                "sessions", like=partial_sessions, near=partial_sessions
            )
            .join(earliest_starts, "user_id")
            .filter(f"ended_at + {SESSION_GAP_INTERVAL} >= earliest")
            .drop("earliest")
        )
        sessions = merge_sessions(partial_sessions.unionByName(affected_sessions))
        return {
            "sessions": Upsert(
                sessions, ["user_id", "started_at"], affected_sessions, by=["user_id"]
            )
        }

    return StreamJob(
        store, shop.stream("shop_events"), process_batch, lambda: store.read("sessions")
    )


def recently_viewed(shop: Shop, store: Store, k: int = DEFAULT_TOP_K) -> StreamJob:
    """Track each visitor's last `k` viewed products. Only a newer view restores an evicted one."""

    def get_latest_views(views: DataFrame) -> DataFrame:
        latest_views = views.groupBy(*USER_PRODUCT).agg(
            expr("max(viewed_at) AS viewed_at")
        )
        return top_k_per_group(latest_views, "user_id", "viewed_at DESC, product_id", k)

    def process_batch(events: DataFrame) -> Changes:
        views = filter_to_catalog(
            events.filter(f"{HAS_REQUIRED_FIELDS} AND event = 'view'"), shop.products
        )
        new_views = views.selectExpr(*USER_PRODUCT, "ts AS viewed_at")
        return {
            "recent_views": fold_into(
                store, "recent_views", new_views, ["user_id"], get_latest_views
            )
        }

    return StreamJob(
        store,
        shop.stream("shop_events"),
        process_batch,
        lambda: store.read("recent_views"),
    )


def trending_products(shop: Shop, store: Store, k: int = DEFAULT_TOP_K) -> StreamJob:
    """Rank products within each category by weekly distinct visitors.

    Visits are deduplicated against `weekly_visits`, so counts stay exact when data arrives late.
    """
    belongs_to = ShopGraph(shop).belongs_to
    key = ["week_start", "product_id"]

    def process_batch(events: DataFrame) -> Changes:
        visits = events.filter(
            f"{HAS_REQUIRED_FIELDS} AND {IS_INTERACTION}"
        ).selectExpr(f"{week_start('ts')} AS week_start", "product_id", "user_id")
        new_visits = materialize(
            unseen(store, "weekly_visits", visits.distinct(), visits.columns)
        )
        visitor_deltas = new_visits.groupBy(*key).agg(expr("count(*) AS visitors"))
        return {
            "weekly_visits": Append(new_visits),
            "weekly_visitors": accumulate(
                store, "weekly_visitors", visitor_deltas, key, visitors="sum"
            ),
        }

    def rank_products() -> DataFrame:
        weekly_counts = store.read("weekly_visitors")
        previous_counts = weekly_counts.selectExpr(
            "week_start + 7 AS week_start", "product_id", "visitors AS before"
        )
        top_products = top_k_per_group(
            weekly_counts.join(belongs_to, "product_id"),
            "week_start, category_id",
            "visitors DESC, product_id",
            k,
        )
        return top_products.join(previous_counts, key, "left").selectExpr(
            "week_start",
            "category_id",
            "product_id",
            "visitors",
            "coalesce(before, 0) AS previous_visitors",
            "rank",
        )

    return StreamJob(store, shop.stream("shop_events"), process_batch, rank_products)


def abandoned_carts(shop: Shop, store: Store) -> StreamJob:
    """Track add-to-cart events with no matching transaction in the next 24 hours.

    An add is 'pending' until the maximum event time is over 24 hours past it, then 'abandoned'.
    A late-arriving transaction still removes it, and late adds are matched against `payments`.
    """
    key = [*USER_PRODUCT, "added_at"]

    def flag_paid_adds(cart_adds: DataFrame, payments: DataFrame) -> DataFrame:
        return flag_event_within_next_day(
            cart_adds, "added_at", payments, USER_PRODUCT, same_time=True
        )

    def process_batch(events: DataFrame) -> Changes:
        events = events.filter(HAS_REQUIRED_FIELDS)
        cart_adds = events.filter("event = 'addtocart'").selectExpr(
            *USER_PRODUCT, "ts AS added_at"
        )
        payments = events.filter("event = 'transaction'").select(*USER_PRODUCT, "ts")
        stored_payments = store.read_or_empty("payments", like=payments, near=cart_adds)
        candidate_payments = payments.unionByName(
            stored_payments.join(cart_adds, USER_PRODUCT, "semi")
        )
        unpaid_adds = flag_paid_adds(cart_adds.distinct(), candidate_payments).filter(
            "NOT followed"
        )
        stored_adds = store.read_or_empty("unpaid_adds", like=cart_adds, near=payments)
        paid_adds = flag_paid_adds(
            stored_adds.join(payments, USER_PRODUCT, "semi"), payments
        ).filter("followed")
        event_times = events.select("ts")
        max_event_time = event_times.union(
            store.read_or_empty("clock", like=event_times)
        ).selectExpr("max(ts) AS ts")
        return {
            "unpaid_adds": Upsert(
                unpaid_adds.select(*key), key, delete=paid_adds, by=USER_PRODUCT
            ),
            "payments": Append(payments, by=USER_PRODUCT),
            "clock": Replace(max_event_time),
        }

    def read_cart_statuses() -> DataFrame:
        unpaid_adds = store.read("unpaid_adds").withColumn(
            "now", store.read("clock").scalar()
        )
        status_expr = (
            "if(now > added_at + INTERVAL 24 HOURS, 'abandoned', 'pending') AS status"
        )
        return unpaid_adds.selectExpr(*key, status_expr)

    return StreamJob(
        store, shop.stream("shop_events"), process_batch, read_cart_statuses
    )
