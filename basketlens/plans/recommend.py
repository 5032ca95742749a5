"""Queries that generate and evaluate product recommendations."""

from pyspark.sql import DataFrame, SparkSession

from basketlens.graph.counts import count_purchases
from basketlens.graph.similarity import find_similar_customers
from basketlens.plans.context import load_shop_graph
from basketlens.recommend import best_sellers, evaluation, landing, personal, requests
from basketlens.recommend.product_pages import cart_lists, view_lists


def landing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products by co-purchase score for each landing request."""
    graph = load_shop_graph(spark, data_dir)
    return requests.answer_landing(graph, graph.shop.requests)


def view_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve view requests with same-category products that the product's buyers interacted with."""
    graph = load_shop_graph(spark, data_dir)
    return requests.answer_view(graph, graph.shop.requests)


def cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten co-purchased products from the same category for each cart request."""
    graph = load_shop_graph(spark, data_dir)
    return requests.answer_cart(graph, graph.shop.requests)


def view_lists_per_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view recommendations for every customer-product pair with an interaction."""
    graph = load_shop_graph(spark, data_dir)
    return requests.recommend_per_interaction(graph, view_lists(graph))


def cart_lists_per_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart recommendations for every customer-product pair with an interaction."""
    graph = load_shop_graph(spark, data_dir)
    return requests.recommend_per_interaction(graph, cart_lists(graph))


def landing_one_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations for only the customer with the latest landing request."""
    graph = load_shop_graph(spark, data_dir)
    landing_requests = graph.shop.requests.filter("page = 'landing'").join(
        graph.purchases, "user_id", "semi"
    )
    user_id = landing_requests.selectExpr("max_by(user_id, request_id)").first()[0]
    recommendations = landing.landing_list_of(graph.purchases, user_id).drop("paths")
    return requests.with_product_names(recommendations, graph.products)


def view_one_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations for only the latest servable view request."""
    return _recommend_for_latest_request(spark, data_dir, "view")


def cart_one_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations for only the latest servable cart request."""
    return _recommend_for_latest_request(spark, data_dir, "cart")


def landing_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per landing visitor, backfilled with best sellers."""
    graph = load_shop_graph(spark, data_dir)
    visitors = requests.get_landing_visitors(graph.shop.requests)
    return landing.new_product_lists(graph.purchases, visitors)


def landing_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing visitor's recommendations with a 'because you bought' product."""
    graph = load_shop_graph(spark, data_dir)
    recommendations = landing.landing_lists(
        graph.purchases, requests.get_landing_visitors(graph.shop.requests)
    )
    return landing.explain_lists(recommendations, graph.purchases)


def approx_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate landing recommendations from truncated candidate lists, with recall >= 0.9."""
    purchases = load_shop_graph(spark, data_dir).purchases
    # Slightly longer first-pass lists usually meet the recall target, avoiding a second pass
    # over much longer lists.
    recommendations = landing.landing_lists(purchases, recall=0.9, head_length=56)
    return recommendations.select("user_id", "product_id", "rank")


def similar_customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unpurchased products bought by each customer's three nearest neighbours."""
    purchases = load_shop_graph(spark, data_dir).purchases
    return personal.peer_lists(find_similar_customers(purchases), purchases)


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per landing visitor using purchase graph random walks."""
    graph = load_shop_graph(spark, data_dir)
    visitors = requests.get_landing_visitors(graph.shop.requests)
    return personal.random_walk_lists(graph.purchases, visitors)


def buy_again_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ten most reordered products."""
    purchase_lines = load_shop_graph(spark, data_dir).purchase_lines
    return personal.buy_again_lists(count_purchases(purchase_lines, dated=True))


def browsed_not_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products each customer engaged with most but did not purchase."""
    graph = load_shop_graph(spark, data_dir)
    return personal.reminder_lists(graph.interactions, graph.purchases)


def category_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most purchased products in each category."""
    graph = load_shop_graph(spark, data_dir)
    return best_sellers.category_best_sellers(
        graph.purchases, graph.products, graph.shop.aisles
    )


def landing_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate landing recommendations and a best-seller baseline on the holdout orders."""
    graph = load_shop_graph(spark, data_dir)
    return evaluation.holdout_metrics(graph.purchases, graph.held_out)


def cart_request_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest cart recommendations on logged requests and report the hit rate per rank."""
    graph = load_shop_graph(spark, data_dir)
    return evaluation.cart_backtest(
        graph.shop.requests, graph.purchase_lines, graph.belongs_to, graph.shop.events
    )


def request_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests per page can be served and why the rest return no results."""
    graph = load_shop_graph(spark, data_dir)
    return evaluation.request_outcomes(graph, graph.shop.requests)


def cart_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalogue coverage of cart recommendations per category."""
    return evaluation.cart_coverage(load_shop_graph(spark, data_dir))


def _recommend_for_latest_request(
    spark: SparkSession, data_dir: str, page: str
) -> DataFrame:
    graph = load_shop_graph(spark, data_dir)
    user_id, product_id = requests.get_latest_servable_request(
        graph, graph.shop.requests, page
    )
    return requests.recommend_for_user_product(graph, page, user_id, product_id)
