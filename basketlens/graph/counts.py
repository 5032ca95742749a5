"""Aggregation of orders and events into the count relations used to load the graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# `eval_set` values for the purchase history and for each user's last order, held out as labels.
HISTORY_EVAL_SET = "prior"
HOLDOUT_EVAL_SET = "train"

USER_PRODUCT = ["user_id", "product_id"]
COMBINED_COLUMNS = ["order_id", "user_id", "product_id", "reordered"]


def join_order_lines(
    orders: DataFrame, order_lines: DataFrame, eval_set: str = HISTORY_EVAL_SET
) -> DataFrame:
    """Join order lines to orders in `eval_set`, adding user and timestamp and excluding guests."""
    user_orders = orders.filter(orders.eval_set == eval_set).filter(
        "user_id IS NOT NULL"
    )
    return (
        order_lines.filter("product_id IS NOT NULL")
        .join(user_orders, "order_id")
        .select(*COMBINED_COLUMNS, "ordered_at")
    )


def count_purchases(purchase_lines: DataFrame, dated: bool = False) -> DataFrame:
    """Build the purchase relation by counting order lines and reorders per user and product.

    If `dated` is true, include the latest order timestamp.
    """
    agg_exprs = [
        "count(*) AS total_order",
        "coalesce(sum(reordered), 0) AS reorder_count",
    ]
    if dated:
        agg_exprs.append("max(ordered_at) AS last_ordered_at")
    return purchase_lines.groupBy(*USER_PRODUCT).agg(*map(expr, agg_exprs))


def count_events(events: DataFrame) -> DataFrame:
    """Build the event relation: counts of all event types per user, product and raw `event`."""
    return (
        events.filter("user_id IS NOT NULL AND product_id IS NOT NULL AND event <> ''")
        .groupBy(*USER_PRODUCT, "event")
        .agg(expr("count(*) AS event_count"))
    )
