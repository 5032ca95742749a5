"""Data quality audits for input rows that are excluded from the graph or distort its counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.events import IS_INTERACTION, HAS_REQUIRED_FIELDS
from basketlens.graph.counts import HISTORY_EVAL_SET, USER_PRODUCT
from basketlens.operators.parallel import allow_skew_join_split
from basketlens.operators.timelines import join_nearest_event_within_day
from basketlens.sources.scratch import materialize

_LINE_OUTCOME_SQL = f"""CASE
    WHEN product_id IS NULL THEN 'null_id'
    WHEN known_order IS NULL THEN 'unknown_order'
    WHEN eval_set IS DISTINCT FROM '{HISTORY_EVAL_SET}' THEN 'not_prior'
    WHEN user_id IS NULL THEN 'no_user'
    WHEN known_product IS NULL THEN 'unknown_product'
    ELSE 'loaded' END"""

_EVENT_OUTCOME_SQL = """CASE
    WHEN user_id IS NULL OR product_id IS NULL THEN 'null_id'
    WHEN is_interaction IS NOT TRUE THEN 'other_event'
    WHEN known_product IS NULL THEN 'unknown_product'
    WHEN is_customer IS NULL THEN 'not_customer'
    ELSE 'loaded' END"""


def count_inputs_by_drop_reason(
    orders: DataFrame, order_lines: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    """Count order lines and events by outcome: the first matching drop reason, or 'loaded'."""
    catalog = products.selectExpr("product_id", "true AS known_product")
    # Null order ids bypass the join to avoid skew: they would all hash to one partition.
    null_order_lines = order_lines.filter("order_id IS NULL").selectExpr(
        "NULL", "'null_id'"
    )
    line_outcomes = materialize(
        order_lines.filter("order_id IS NOT NULL")
        .join(catalog, "product_id", "left")
        .join(orders.selectExpr("*", "true AS known_order"), "order_id", "left")
        .selectExpr("user_id", f"{_LINE_OUTCOME_SQL} AS outcome")
        .union(null_order_lines)
        .groupBy("user_id", "outcome")
        .count()
    )
    customers = line_outcomes.filter("outcome = 'loaded'").selectExpr(
        "user_id", "true AS is_customer"
    )
    event_outcomes = (
        events.groupBy(*USER_PRODUCT, expr(f"{IS_INTERACTION} AS is_interaction"))
        .count()
        .join(catalog, "product_id", "left")
        .join(customers, "user_id", "left")
        .selectExpr(
            "'shop_events' AS source", f"{_EVENT_OUTCOME_SQL} AS outcome", "count"
        )
    )
    return (
        event_outcomes.union(
            line_outcomes.selectExpr("'order_products'", "outcome", "count")
        )
        .groupBy("source", "outcome")
        .agg(expr("sum(count) AS row_count"))
        .selectExpr(
            "*", "row_count / sum(row_count) OVER (PARTITION BY source) AS share"
        )
    )


def find_invalid_reorder_flags(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return order-product pairs whose `reordered` flag is null or contradicts the order history.

    Only orders with a user and a timestamp are checked.
    """
    order_products = materialize(
        order_lines.filter("product_id IS NOT NULL")
        .groupBy("order_id", "product_id")
        .agg(expr("max(reordered) AS flagged"))
        .join(
            orders.filter("user_id IS NOT NULL AND ordered_at IS NOT NULL"), "order_id"
        )
        .drop("eval_set")
    )
    first_orders = order_products.groupBy(*USER_PRODUCT).agg(
        expr("min(struct(ordered_at, order_id)).order_id AS first_order_id")
    )
    return (
        order_products.join(allow_skew_join_split(first_orders), USER_PRODUCT)
        .selectExpr(
            "order_id",
            "product_id",
            "user_id",
            "flagged",
            "if(order_id = first_order_id, 0, 1) AS expected",
            "first_order_id",
        )
        .filter("flagged IS DISTINCT FROM expected")
    )


def audit_event_log(events: DataFrame) -> DataFrame:
    """Count incomplete, late-arriving, future-dated and duplicate rows per daily log file.

    Each distinct event is attributed to the first day it arrives, so a day's `resent_rows` is
    its row count minus the number of events first seen that day.
    """
    logged_events = events.filter("log_day IS NOT NULL")
    days_late_sql = "datediff(log_day, CAST(ts AS DATE))"
    daily_stats = logged_events.groupBy("log_day").agg(
        expr("count(*) AS row_count"),
        expr(
            f"count_if(event IS NULL OR NOT ({HAS_REQUIRED_FIELDS})) AS incomplete_rows"
        ),
        expr(f"count_if({days_late_sql} > 0) AS late_rows"),
        expr(f"count_if({days_late_sql} < 0) AS future_rows"),
        expr(f"greatest(max({days_late_sql}), 0) AS max_days_late"),
    )
    first_seen_counts = (
        logged_events.groupBy("ts", "user_id", "event", "product_id")
        .agg(expr("min(log_day) AS log_day"))
        .groupBy("log_day")
        .count()
    )
    return daily_stats.join(first_seen_counts, "log_day", "left").selectExpr(
        *daily_stats.columns, "row_count - coalesce(count, 0) AS resent_rows"
    )


def match_transactions_to_orders(
    events: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Match each distinct transaction to the user's nearest order of that product within a day.

    If none matches, `outcome` is 'no_line' when the user did order within a day, else 'no_order'.
    """
    transactions = events.filter("event = 'transaction'").selectExpr(
        *USER_PRODUCT, "ts AS paid_at"
    )
    valid_orders = orders.filter(
        "user_id IS NOT NULL AND ordered_at IS NOT NULL"
    ).selectExpr(
        "order_id", "user_id", "ordered_at AS ts", "struct(order_id, eval_set) AS value"
    )
    order_products = valid_orders.join(
        order_lines.select("order_id", "product_id").dropna().distinct(), "order_id"
    )
    distinct_transactions = transactions.dropna().distinct()
    with_nearest_order = join_nearest_event_within_day(
        distinct_transactions, "paid_at", valid_orders, ["user_id"], "nearby"
    )
    return join_nearest_event_within_day(
        with_nearest_order, "paid_at", order_products, USER_PRODUCT, "hit"
    ).selectExpr(
        *transactions.columns,
        "if(hit IS NOT NULL, 'matched', if(nearby IS NULL, 'no_order', 'no_line')) AS outcome",
        "hit.order_id",
        "hit.eval_set",
    )
