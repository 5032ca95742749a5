"""Serve recommendation requests for each page type. Retried requests are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from basketlens.graph.model import Graph
from basketlens.operators.parallel import (
    salted_join,
    shuffles_sized_for,
    allow_skew_join_split,
    union_all,
)
from basketlens.recommend.landing import landing_lists
from basketlens.recommend.product_pages import (
    RECOMMENDATION_COLUMNS,
    cart_lists,
    find_seeds_with_recommendations,
    view_lists,
)
from basketlens.sources.scratch import materialize

REQUEST_COLUMNS = ["request_id", "user_id", "seed_product_id"]
PAGE_RECOMMENDERS = {"view": view_lists, "cart": cart_lists}


def get_page_requests(requests: DataFrame, page: str) -> DataFrame:
    """Return distinct requests for `page`, with `product_id` renamed to `seed_product_id`."""
    page_requests = requests.filter(requests.page == page)
    return page_requests.selectExpr(
        "request_id", "user_id", "product_id AS seed_product_id"
    ).distinct()


def get_landing_visitors(requests: DataFrame) -> DataFrame:
    """Return the distinct users who opened the landing page."""
    return (
        requests.filter("page = 'landing' AND user_id IS NOT NULL")
        .select("user_id")
        .distinct()
    )


def get_interacted_seeds(interactions: DataFrame) -> DataFrame:
    """Return eligible user-seed pairs. Product page recommendations require an interaction."""
    return interactions.selectExpr("user_id", "product_id AS seed_product_id")


def with_product_names(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Insert `product_name` after `product_id`."""
    columns = list(recs.columns)
    columns.insert(columns.index("product_id") + 1, "product_name")
    return recs.join(
        products.select("product_id", "product_name"), "product_id"
    ).select(*columns)


def answer_landing(graph: Graph, requests: DataFrame) -> DataFrame:
    """Join each landing request to its user's landing recommendations."""
    recs = landing_lists(
        graph.purchases, get_landing_visitors(requests), in_blocks=True
    )
    responses = get_page_requests(requests, "landing").join(recs, "user_id")
    return with_product_names(
        responses.select("request_id", "user_id", "product_id", "score", "rank"),
        graph.products,
    )


def answer_view(graph: Graph, requests: DataFrame) -> DataFrame:
    """Join each eligible product-view request to its product's view recommendations."""
    return _serve_product_page_requests(
        graph, get_page_requests(requests, "view"), "view"
    )


def answer_cart(graph: Graph, requests: DataFrame) -> DataFrame:
    """Join each eligible add-to-cart request to its product's cart recommendations."""
    return _serve_product_page_requests(
        graph, get_page_requests(requests, "cart"), "cart"
    )


def serve_requests(graph: Graph, requests: DataFrame) -> DataFrame:
    """Serve requests for all page types. On product pages, `score` is the purchase count."""
    sales_expr = "coalesce(product_total_order, 0)"
    page_handlers = [
        ("landing", answer_landing, "score"),
        ("view", answer_view, sales_expr),
        ("cart", answer_cart, sales_expr),
    ]
    return union_all(
        handler(graph, requests).selectExpr(
            "request_id",
            f"'{page}' AS page",
            "product_id",
            "product_name",
            f"{score_expr} AS score",
            "rank",
        )
        for page, handler, score_expr in page_handlers
    )


def recommend_per_interaction(graph: Graph, recs: DataFrame) -> DataFrame:
    """Return view or cart recommendations for every eligible user-seed pair."""
    user_seeds = get_interacted_seeds(graph.interactions)
    # Each join task sorts both sides, and the product name dominates a recommendation's row size.
    with shuffles_sized_for(user_seeds, times=3):
        return _join_seed_recommendations(graph, user_seeds, recs)


def recommend_for_user_product(
    graph: Graph, page: str, user_id: int | None, product_id: int | None
) -> DataFrame:
    """Return `page` recommendations for one user and product, or no rows without an interaction."""
    request = graph.products.filter(graph.products.product_id == product_id).select(
        lit(user_id).cast("BIGINT").alias("user_id"), "product_id"
    )
    return _serve_product_page_requests(graph, request.toDF(*REQUEST_COLUMNS[1:]), page)


def get_latest_servable_request(
    graph: Graph, requests: DataFrame, page: str
) -> tuple[int | None, int | None]:
    """Return the user and product IDs of the page's latest servable request, or `(None, None)`."""
    eligible_requests = _filter_eligible_requests(
        graph, get_page_requests(requests, page)
    )
    servable_requests = eligible_requests.join(
        allow_skew_join_split(find_seeds_with_recommendations(graph, page)),
        "seed_product_id",
        "semi",
    )
    latest_exprs = (f"max_by({column}, request_id)" for column in REQUEST_COLUMNS[1:])
    return tuple(servable_requests.selectExpr(*latest_exprs).first())


def _filter_eligible_requests(graph: Graph, requests: DataFrame) -> DataFrame:
    interactions = graph.interactions_among(
        requests.selectExpr("user_id", "seed_product_id AS product_id")
    )
    return requests.join(
        get_interacted_seeds(interactions), REQUEST_COLUMNS[1:], "semi"
    ).select(*requests.columns)


def _serve_product_page_requests(
    graph: Graph, requests: DataFrame, page: str
) -> DataFrame:
    eligible_requests = materialize(_filter_eligible_requests(graph, requests))
    recs = PAGE_RECOMMENDERS[page](
        graph, eligible_requests.select("seed_product_id").distinct()
    )
    return _join_seed_recommendations(graph, eligible_requests, recs)


def _join_seed_recommendations(
    graph: Graph, requests: DataFrame, recs: DataFrame
) -> DataFrame:
    """Join requests to their seed's recommendations, salting to handle skew from popular seeds."""
    named_recs = with_product_names(
        recs.select(*RECOMMENDATION_COLUMNS), graph.products
    )
    responses = salted_join(
        requests, named_recs, ["seed_product_id"], requests.columns[0], store_sides=True
    )
    return responses.select(*requests.columns, *named_recs.columns[1:])
