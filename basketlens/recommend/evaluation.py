"""Recommendation evaluation: holdout metrics, backtesting, eligibility and catalog coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.events import HAS_REQUIRED_FIELDS
from basketlens.functions.times import month_start
from basketlens.graph.counts import USER_PRODUCT
from basketlens.graph.model import Graph, aggregate_product_sales
from basketlens.operators.parallel import (
    shuffles_sized_for,
    allow_skew_join_split,
    repartition_for_fanout,
)
from basketlens.operators.ranking import DEFAULT_TOP_K
from basketlens.operators.timelines import flag_event_within_next_day
from basketlens.recommend.landing import landing_lists
from basketlens.recommend.product_pages import cart_lists, cart_lists_from
from basketlens.sources.scratch import materialize, materialize_with_metrics

_REQUEST_OUTCOME = """CASE
    WHEN page IS NULL OR page NOT IN ('landing', 'view', 'cart') THEN 'other_page'
    WHEN is_customer IS NULL THEN 'not_customer'
    WHEN page = 'landing' THEN 'eligible'
    WHEN has_touched IS NULL THEN 'no_interaction'
    WHEN category_id IS NULL THEN 'no_category'
    ELSE 'eligible' END"""


def holdout_metrics(
    purchases: DataFrame, holdout: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute hit rate, precision, recall and MRR for landing recommendations and best sellers.

    All customers with a product in `holdout` are evaluated, even if they get no recommendations.
    """
    with shuffles_sized_for(purchases, times=2):
        return materialize(_holdout_metrics(purchases, holdout, k))


def _holdout_metrics(purchases: DataFrame, holdout: DataFrame, k: int) -> DataFrame:
    ground_truth = materialize(holdout.join(purchases, "user_id", "semi"))
    landing_recs = landing_lists(
        purchases, ground_truth.select("user_id"), k, in_blocks=True
    )
    sales_order = "product_total_order DESC, product_id"
    best_sellers = (
        aggregate_product_sales(purchases)
        .orderBy(["product_total_order", "product_id"], ascending=[False, True])
        .limit(k)
        .selectExpr(
            "product_id", f"row_number() OVER (ORDER BY {sales_order}) AS sales_rank"
        )
    )
    user_metrics = (
        ground_truth.join(landing_recs, USER_PRODUCT, "left")
        .join(best_sellers, "product_id", "left")
        .selectExpr(
            "user_id",
            "stack(2, 'landing', rank, 'best_sellers', sales_rank) AS (method, rank)",
        )
        .groupBy("method", "user_id")
        .agg(
            expr("count(rank) AS hits"),
            expr("min(rank) AS first_hit"),
            expr("count(*) AS wanted"),
        )
    )
    return user_metrics.groupBy("method").agg(
        expr("count(*) AS users"),
        expr("avg(if(hits > 0, 1, 0)) AS hit_rate"),
        expr(f"avg(hits) / {k} AS precision_at_{k}"),
        expr(f"avg(hits / wanted) AS recall_at_{k}"),
        expr("avg(coalesce(1 / first_hit, 0)) AS mrr"),
    )


def cart_backtest(
    requests: DataFrame,
    purchase_lines: DataFrame,
    belongs_to: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Compute, per rank, how often a cart recommendation was added or purchased within a day.

    Each request is replayed using only purchases made before its calendar month.
    """
    cart_requests = materialize(
        requests.filter(
            "page = 'cart' AND user_id IS NOT NULL AND requested_at IS NOT NULL"
        )
        .distinct()
        .join(belongs_to, "product_id")
        .selectExpr(
            "user_id",
            "requested_at",
            "category_id",
            "product_id AS seed_product_id",
            f"{month_start('requested_at')} AS month",
        )
    )
    monthly_purchases = purchase_lines.groupBy(
        *USER_PRODUCT, expr(f"{month_start('ordered_at')} AS ordered_in")
    )
    request_months = cart_requests.groupBy("category_id").agg(
        expr("collect_set(month) AS months")
    )
    history, metrics = materialize_with_metrics(
        monthly_purchases.count().join(
            belongs_to.join(allow_skew_join_split(request_months), "category_id"),
            "product_id",
        ),
        copies="coalesce(sum(size(months)), 0)",
    )
    prior_purchases = materialize(
        repartition_for_fanout(history, *USER_PRODUCT, becoming=metrics["copies"])
        .selectExpr("*", "explode(months) AS month")
        .filter("ordered_in < month")
        .groupBy("month", "category_id", *USER_PRODUCT)
        .agg(expr("sum(count) AS total_order"))
    )
    seed_key = ["month", "seed_product_id"]
    recs = cart_lists_from(
        prior_purchases, cart_requests.select(*seed_key), per=["month"]
    )
    impressions = cart_requests.join(allow_skew_join_split(recs), seed_key).select(
        *USER_PRODUCT, "requested_at", "rank"
    )
    conversions = events.filter(
        f"event IN ('addtocart', 'transaction') AND {HAS_REQUIRED_FIELDS}"
    )
    return (
        flag_event_within_next_day(
            impressions, "requested_at", conversions, USER_PRODUCT, same_time=False
        )
        .groupBy("rank")
        .agg(expr("count(*) AS shown"), expr("count_if(followed) AS followed"))
        .selectExpr("*", "followed / shown AS follow_rate")
    )


def request_outcomes(graph: Graph, requests: DataFrame) -> DataFrame:
    """Count distinct requests by page and outcome: eligible, or the reason for ineligibility."""
    interactions = graph.interactions.join(
        graph.belongs_to, "product_id", "left"
    ).selectExpr(*USER_PRODUCT, "category_id", "true AS has_touched")
    return (
        requests.distinct()
        .join(
            graph.customers.selectExpr("user_id", "true AS is_customer"),
            "user_id",
            "left",
        )
        .join(interactions, USER_PRODUCT, "left")
        .groupBy("page", expr(f"{_REQUEST_OUTCOME} AS outcome"))
        .agg(expr("count(*) AS request_count"))
    )


def cart_coverage(graph: Graph) -> DataFrame:
    """Count, per category, products with cart recommendations and products that are recommended."""
    product_counts = (
        cart_lists(graph)
        .selectExpr(
            "stack(2, seed_product_id, true, product_id, false) AS (product_id, is_seed)"
        )
        .groupBy("product_id")
        .agg(
            expr("count_if(is_seed) AS entries"),
            expr("count_if(NOT is_seed) AS appearances"),
        )
    )
    return (
        graph.belongs_to.join(product_counts, "product_id", "left")
        .groupBy("category_id")
        .agg(
            expr("count(*) AS product_count"),
            expr("count_if(entries > 0) AS with_list"),
            expr("count_if(appearances > 0) AS suggested"),
            expr("coalesce(sum(entries), 0) AS slots"),
        )
        .selectExpr("*", "suggested / product_count AS coverage")
    )
