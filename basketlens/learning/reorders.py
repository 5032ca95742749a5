"""Predict whether a customer's next order will include a previously purchased product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.times import days_between
from basketlens.graph.counts import (
    HOLDOUT_EVAL_SET,
    HISTORY_EVAL_SET,
    USER_PRODUCT,
    count_purchases,
)
from basketlens.graph.model import ShopGraph
from basketlens.learning.classifier import (
    fit_logistic,
    holdout_split_sql,
    evaluate_holdout,
    save_model,
)
from basketlens.operators.parallel import allow_skew_join_split
from basketlens.sources.scratch import materialize
from basketlens.sources.store import Store

_IDLE_DAYS_SQL = days_between("last_ordered_at", "user_last_at")

# Order count is informative for short histories but barely matters for long ones, so its feature
# decays exponentially. Given the raw share of orders, a linear model would extrapolate from
# households to accounts with thousands of orders and predict that they never reorder.
FEATURES = {
    "times_bought": "log1p(total_order)",
    "short_history": "pow(0.5, orders)",
    "idle_days": f"coalesce(log1p({_IDLE_DAYS_SQL}), 0)",
    "in_last_order": "(last_ordered_at = user_last_at) IS TRUE",
    "product_repeats": "(repeat_buyers + 1) / (buyers + 2)",
}


def summarize_order_history(orders: DataFrame) -> DataFrame:
    """Summarize each user's historical orders (count, latest time) and flag any holdout order."""
    return orders.groupBy("user_id").agg(
        expr(f"count_if(eval_set = '{HISTORY_EVAL_SET}') AS orders"),
        expr(
            f"max(if(eval_set = '{HISTORY_EVAL_SET}', ordered_at, NULL)) AS user_last_at"
        ),
        expr(f"bool_or(eval_set = '{HOLDOUT_EVAL_SET}') AS labelled"),
    )


def predict_reorders(graph: ShopGraph, store: Store) -> DataFrame:
    """Return a reorder probability per purchase edge, with a label if the next order is known.

    Features use only the purchase history; holdout orders supply only the labels.
    """
    edges = materialize(count_purchases(graph.purchase_lines, dated=True))
    product_stats = edges.groupBy("product_id").agg(
        expr("count(*) AS buyers"), expr("count_if(total_order > 1) AS repeat_buyers")
    )
    examples = (
        edges.join(allow_skew_join_split(product_stats), "product_id")
        .join(
            allow_skew_join_split(summarize_order_history(graph.shop.orders)), "user_id"
        )
        .join(graph.held_out.selectExpr("*", "1 AS again"), USER_PRODUCT, "left")
        .selectExpr(
            "*",
            holdout_split_sql("user_id"),
            "if(labelled, coalesce(again, 0), NULL) AS label",
        )
    )
    model, scored = fit_logistic(examples, FEATURES)
    save_model(store, model, evaluate_holdout(scored), features=FEATURES)
    return scored.select(*USER_PRODUCT, "held_out", "label", "probability")
