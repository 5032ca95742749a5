"""Funnels, view transitions and sessionization for all visitors, including non-customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.events import (
    INTERACTION_EVENTS,
    IS_INTERACTION,
    HAS_REQUIRED_FIELDS,
)
from basketlens.functions.times import SECONDS_PER_HOUR, time_bucket
from basketlens.graph.counts import USER_PRODUCT
from basketlens.graph.model import filter_to_catalog
from basketlens.operators.parallel import union_all
from basketlens.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from basketlens.sources.scratch import materialize

# Inactivity longer than this ends a session.
SESSION_GAP_SECONDS = 30 * 60
SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"

_TIME_BUCKET_SECONDS = 6 * SECONDS_PER_HOUR


def compute_product_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count the users who viewed each product, then added it to the cart, then paid for it."""
    funnel_events = events.filter(f"{HAS_REQUIRED_FIELDS} AND {IS_INTERACTION}")
    viewers = materialize(
        funnel_events.filter("event <> 'addtocart'")
        .groupBy(*USER_PRODUCT)
        .agg(
            expr("min(if(event = 'view', ts, NULL)) AS viewed_at"),
            expr("max(if(event = 'transaction', ts, NULL)) AS last_paid_at"),
        )
        .filter("viewed_at IS NOT NULL")
    )
    add_to_cart_users = (
        funnel_events.filter("event = 'addtocart'")
        .join(viewers, USER_PRODUCT)
        .filter("ts >= viewed_at")
        .groupBy(*USER_PRODUCT)
        .agg(expr("bool_or(ts <= last_paid_at) IS TRUE AS paid"))
    )
    funnel = (
        union_all([viewers, add_to_cart_users])
        .groupBy("product_id")
        .agg(
            expr("count(viewed_at) AS viewers"),
            expr("count(paid) AS carters"),
            expr("count_if(paid) AS converters"),
        )
    )
    return filter_to_catalog(funnel, products).selectExpr(
        "*", "converters / viewers AS conversion"
    )


def get_top_next_views(
    events: DataFrame, products: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each product's top `k` next-viewed products within a session, by distinct users.

    The window is partitioned by user and time bucket to avoid skew from crawlers. A view within
    the session gap of its bucket's start is replicated into the previous bucket, where it can
    only be the destination of a transition.
    """
    views = filter_to_catalog(
        events.filter(f"{HAS_REQUIRED_FIELDS} AND event = 'view'"), products
    )
    bucket_sql = time_bucket("ts", _TIME_BUCKET_SECONDS)
    lookback_bucket_sql = time_bucket(
        f"ts - {SESSION_GAP_INTERVAL}", _TIME_BUCKET_SECONDS
    )
    over_clause = "OVER (PARTITION BY user_id, stretch ORDER BY ts, product_id)"
    transitions = (
        views.selectExpr(
            "user_id",
            "product_id",
            "ts",
            f"{bucket_sql} AS own",
            f"{lookback_bucket_sql} AS reach",
        )
        .selectExpr("*", "explode(sequence(reach, own)) AS stretch")
        .selectExpr("user_id", "product_id", "ts", "stretch", "stretch <> own AS lent")
        .distinct()
        .selectExpr(
            "*",
            f"lead(product_id) {over_clause} AS next_product_id",
            f"lead(ts) {over_clause} AS next_ts",
        )
        .filter(
            f"NOT lent AND next_product_id <> product_id AND next_ts <= ts + {SESSION_GAP_INTERVAL}"
        )
        .groupBy("product_id", "next_product_id")
        .agg(expr("count(DISTINCT user_id) AS users"), expr("count(*) AS step_count"))
    )
    return top_k_per_group(
        transitions, "product_id", "users DESC, step_count DESC, next_product_id", k
    )


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's interactions into tumbling windows as long as the session gap.

    A user's events in one window always belong to the same session. This leaves at most 48 rows
    per user per day to sort, regardless of event volume.
    """
    return (
        events.filter(f"{HAS_REQUIRED_FIELDS} AND {IS_INTERACTION}")
        .groupBy("user_id", expr(f"{time_bucket('ts', SESSION_GAP_SECONDS)} AS period"))
        .agg(
            expr("min(ts) AS started_at"),
            expr("max(ts) AS ended_at"),
            *(
                expr(f"count_if(event = '{event_type}') AS {column}")
                for column, event_type in INTERACTION_EVENTS.items()
            ),
            expr(f"{_last_product_sql('product_id', 'ts')} AS last_product_id"),
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most the session gap apart."""
    window_spec = "PARTITION BY user_id ORDER BY started_at"
    max_previous_end_sql = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.selectExpr(
            "*",
            f"started_at > {max_previous_end_sql} + {SESSION_GAP_INTERVAL} AS starts_visit",
        )
        .selectExpr("*", f"count_if(starts_visit) OVER ({window_spec}) AS visit")
        .groupBy("user_id", "visit")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            *(expr(f"sum({column}) AS {column}") for column in INTERACTION_EVENTS),
            expr(
                f"{_last_product_sql('last_product_id', 'ended_at')} AS last_product_id"
            ),
        )
        .drop("visit")
    )


def _last_product_sql(product_column: str, timestamp_column: str) -> str:
    """Return SQL for the product with the latest timestamp, breaking ties by lowest id.

    Bitwise NOT (`~`) reverses the id ordering without overflow.
    """
    return f"max_by({product_column}, struct({timestamp_column}, ~{product_column}))"
