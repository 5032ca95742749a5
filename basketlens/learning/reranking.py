"""Rerank each customer's landing list with a logistic regression model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.events import INTERACTION_EVENTS
from basketlens.graph.counts import HOLDOUT_EVAL_SET, USER_PRODUCT
from basketlens.graph.model import ShopGraph, build_interaction_edges
from basketlens.learning.classifier import fit_logistic, holdout_split_sql, save_model
from basketlens.learning.reorders import summarize_order_history
from basketlens.operators.parallel import shuffles_sized_for, allow_skew_join_split
from basketlens.operators.ranking import with_group_rank
from basketlens.recommend.landing import landing_lists
from basketlens.sources.scratch import materialize
from basketlens.sources.store import Store

FEATURES = {
    "landing_score": "ln(score)",
    "landing_rank": "ln(base_rank)",
    "owned": "total_order IS NOT NULL",
    "times_bought": "log1p(coalesce(total_order, 0))",
    "times_reordered": "log1p(greatest(reorder_count, 0))",
    "order_share": "least(coalesce(total_order, 0) / orders, 1)",
    "user_orders": "ln(orders)",
    **{
        f"log_{count_col}": f"log1p(coalesce({count_col}, 0))"
        for count_col in INTERACTION_EVENTS
    },
}


def rerank_landing_lists(graph: ShopGraph, store: Store) -> DataFrame:
    """Rerank landing lists by the probability that a product is in the customer's next order."""
    examples = (
        landing_lists(graph.purchases, in_blocks=True)
        .withColumnRenamed("rank", "base_rank")
        .join(summarize_order_history(graph.shop.orders), "user_id")
        .join(graph.purchases, USER_PRODUCT, "left")
        .join(_get_pre_holdout_interactions(graph), USER_PRODUCT, "left")
        .join(graph.held_out.selectExpr("*", "1 AS hit"), USER_PRODUCT, "left")
        .selectExpr(
            "*",
            holdout_split_sql("user_id"),
            "if(labelled, coalesce(hit, 0), NULL) AS label",
        )
    )
    output_cols = [*USER_PRODUCT, "score", "base_rank", "held_out", "rank"]
    with shuffles_sized_for(graph.shop.events):
        model, scored = fit_logistic(examples, FEATURES)
        reranked = materialize(
            with_group_rank(scored, "user_id", "probability DESC, base_rank").select(
                *output_cols, "label"
            )
        )
    metrics = reranked.filter("held_out AND label = 1").selectExpr(
        "count(*) AS hits",
        "avg(1 / base_rank) AS base_mrr",
        "avg(1 / rank) AS learned_mrr",
    )
    save_model(store, model, metrics, features=FEATURES)
    return reranked.select(*output_cols)


def _get_pre_holdout_interactions(graph: ShopGraph) -> DataFrame:
    """Build interaction edges, excluding events that could leak holdout labels.

    For users with a holdout order, drop events from one day before that order onward, and any
    that cannot be shown to be earlier because a timestamp is null.
    """
    next_orders = (
        graph.shop.orders.filter(f"eval_set = '{HOLDOUT_EVAL_SET}'")
        .groupBy("user_id")
        .agg(
            expr("min(ordered_at) AS next_at"),
            expr("every(ordered_at IS NOT NULL) AS dated"),
        )
    )
    events = graph.shop.events.join(
        allow_skew_join_split(next_orders), "user_id", "left"
    ).filter("dated IS NULL OR (dated AND ts < next_at - INTERVAL 1 DAY)")
    return build_interaction_edges(events, graph.products, graph.customers)
