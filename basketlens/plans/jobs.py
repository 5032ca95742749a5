"""Queries that run a batch job end to end in scratch storage and return its output.

Jobs that ingest a delivery read the archived delivery, restored as CSV files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketlens.graph.counts import (
    COMBINED_COLUMNS,
    HOLDOUT_EVAL_SET,
    USER_PRODUCT,
    join_order_lines,
    count_events,
    count_purchases,
)
from basketlens.graph.model import ShopGraph, with_category_names
from basketlens.jobs import (
    catalog,
    edges,
    end_to_end,
    refresh,
    relations,
    serving,
    similarity,
)
from basketlens.jobs.purchase_merge import merge_purchases
from basketlens.jobs.quarantine import validate_lines
from basketlens.operators.parallel import repartition_for_fanout
from basketlens.plans.context import create_temp_store, load_shop_graph
from basketlens.session import run_concurrently
from basketlens.sources import feeds
from basketlens.sources.delivery import Delivery
from basketlens.sources.relations import write_relation
from basketlens.sources.scratch import new_scratch_path
from basketlens.sources.shop import Shop
from basketlens.sources.store import Replace, Store


def combined_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical order lines joined to their buyers, the input to the purchase counts."""
    shop = Shop(spark, data_dir)
    combined = join_order_lines(shop.orders, shop.order_lines).select(*COMBINED_COLUMNS)
    return create_temp_store(spark).publish("combined", combined)


def batch_relations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregation job on the delivery and return the purchase relation."""
    delivery = _restore_delivery(
        spark, data_dir, feeds.ORDERS, feeds.ORDER_LINES, feeds.EVENTS
    )
    store = relations.build_relations(spark, delivery.root, new_scratch_path(spark))
    return store.read("purchase_relation")


def event_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event relation from the list of all delivered event files."""
    files = _restore_delivery(spark, data_dir, feeds.EVENTS).files(feeds.EVENTS)
    return relations.count_event_files(spark, files, new_scratch_path(spark)).read(
        "event_relation"
    )


def catalog_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered catalogue and return each product with its category name."""
    delivery = _restore_delivery(spark, data_dir, feeds.PRODUCTS, feeds.AISLES)
    store = catalog.load_catalog(spark, delivery.root, new_scratch_path(spark))
    return with_category_names(store.read("products"), store.read("categories"))


def purchase_edges_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchase edges from a CSV export of the historical purchase relation."""
    graph = load_shop_graph(spark, data_dir)
    relation_dir = _export_relation(
        count_purchases(join_order_lines(graph.shop.orders, graph.shop.order_lines))
    )
    store = edges.load_purchases(
        spark, relation_dir, _write_graph_to_store(graph, "products").root
    )
    return store.read("purchases")


def interaction_edges_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load interaction edges from a CSV export of the historical event relation."""
    graph = load_shop_graph(spark, data_dir)
    relation_dir = _export_relation(count_events(graph.shop.events))
    store = edges.load_interactions(
        spark, relation_dir, _write_graph_to_store(graph, "products", "customers").root
    )
    return store.read("interactions")


def similar_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer similarity edges to the graph store and return them."""
    graph_store = _write_graph_to_store(
        load_shop_graph(spark, data_dir), "purchases", "customers"
    )
    return similarity.link_customers(spark, graph_store.root).read("similar")


def graph_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph and return all four edge types, with one weight per edge."""
    return end_to_end.all_edges(
        end_to_end.build_graph(spark, data_dir, new_scratch_path(spark))
    )


def serve_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all landing, view and cart requests from the stored graph."""
    graph = load_shop_graph(spark, data_dir)
    graph_store = _write_graph_to_store(
        graph, "products", "belongs_to", "customers", "purchases", "interactions"
    )
    requests_path = graph.shop.path("rec_requests")
    store = serving.serve_requests(
        spark, graph_store.root, requests_path, new_scratch_path(spark)
    )
    return store.read("answers")


def landing_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landing recommendations for every customer."""
    graph = load_shop_graph(spark, data_dir)
    store = create_temp_store(spark)
    store.commit(serving.landing_table(graph.purchases, graph.products))
    return store.read("landing_lists")


def product_page_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish view and cart recommendations for every product."""
    store = create_temp_store(spark)
    store.commit(serving.page_table(load_shop_graph(spark, data_dir)))
    return store.read("page_lists")


def csv_to_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every customer's landing recommendations from only the order and product feeds."""
    delivery = _restore_delivery(
        spark, data_dir, feeds.ORDERS, feeds.ORDER_LINES, feeds.PRODUCTS
    )
    store = end_to_end.delivery_to_landing(
        spark, delivery.root, new_scratch_path(spark)
    )
    return store.read("landing_lists").select(*USER_PRODUCT, "score", "rank")


def csv_to_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph from only the five delivered feeds and serve all requests from it."""
    delivery = _restore_delivery(spark, data_dir, *feeds.ALL)
    requests_path = Shop(spark, data_dir).path("rec_requests")
    store = end_to_end.delivery_to_answers(
        spark, delivery.root, requests_path, new_scratch_path(spark)
    )
    return store.read("answers")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid line in the five feeds, with its location and rejection reason."""
    shop = Shop(spark, data_dir)
    store = create_temp_store(spark)
    validate_lines(store, {feed: shop.read(feed.archive_table) for feed in feeds.ALL})
    return store.read("quarantine")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered products and return the catalogue with each row's change status."""
    delivery = _restore_delivery(spark, data_dir, feeds.PRODUCTS)
    graph_store = _write_graph_to_store(load_shop_graph(spark, data_dir), "products")
    store = catalog.upsert_catalog(spark, delivery.root, graph_store.root)
    return _with_change_status(
        store.read("products"), store.read("product_changes"), ["product_id"]
    )


def purchase_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the historical purchase counts and return totals and increments."""
    shop = Shop(spark, data_dir)
    history_store = create_temp_store(spark)
    history_store.publish(
        "purchase_counts",
        count_purchases(join_order_lines(shop.orders, shop.order_lines)),
    )
    delivery = _restore_delivery(spark, data_dir, feeds.ORDERS, feeds.ORDER_LINES)
    store = merge_purchases(spark, delivery.root, history_store.root)
    increments = store.read("added_purchases").selectExpr(
        *USER_PRODUCT, "total_order AS added_orders"
    )
    merged = store.read("purchase_counts").join(increments, USER_PRODUCT, "left")
    return merged.fillna({"added_orders": 0})


def interaction_edges_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered counts into the historical interaction edges, overwriting on match."""
    delivery = _restore_delivery(spark, data_dir, feeds.EVENTS)
    graph_store = _write_graph_to_store(
        load_shop_graph(spark, data_dir), "products", "customers", "interactions"
    )
    store = edges.upsert_interactions(spark, delivery.root, graph_store.root)
    return _with_change_status(
        store.read("interactions"), store.read("interaction_changes"), USER_PRODUCT
    )


def similar_customers_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity edges that change after adding each customer's latest order."""
    graph = load_shop_graph(spark, data_dir)
    graph_store = _write_graph_to_store(graph, "products", "purchases", "customers")
    store = similarity.link_customers(spark, graph_store.root)
    orders = graph.shop.orders
    order_lines = graph.shop.order_lines
    purchase_counts = count_purchases(
        join_order_lines(orders, order_lines).union(
            join_order_lines(orders, order_lines, HOLDOUT_EVAL_SET)
        )
    )
    store.commit(edges.purchase_tables(store, purchase_counts))
    return similarity.refresh_links(spark, store.root).read("similarity_changes")


def graph_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full delivery to the historical graph and return all four edge types."""
    graph_store = end_to_end.build_graph(spark, data_dir, new_scratch_path(spark))
    delivery = _restore_delivery(spark, data_dir, *feeds.ALL)
    return end_to_end.all_edges(
        refresh.refresh_graph(spark, delivery.root, graph_store.root)
    )


def landing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landing recommendation scores and ranks before and after the delivered orders."""
    graph = load_shop_graph(spark, data_dir)
    old_store = _write_graph_to_store(graph, "products", "purchases")
    old_store.commit(serving.landing_table(graph.purchases, graph.products))
    delivery = _restore_delivery(spark, data_dir, feeds.ORDERS, feeds.ORDER_LINES)
    new_store = refresh.refresh_landing(spark, delivery.root, old_store.root)
    old_df, new_df = (
        store.read("landing_lists").selectExpr(
            *USER_PRODUCT, f"score AS {prefix}_score", f"rank AS {prefix}_rank"
        )
        for prefix, store in (("old", old_store), ("new", new_store))
    )
    return old_df.join(new_df, USER_PRODUCT, "full")


def _restore_delivery(
    spark: SparkSession, data_dir: str, *wanted: feeds.Feed
) -> Delivery:
    shop = Shop(spark, data_dir)
    delivery = Delivery(spark, new_scratch_path(spark))
    run_concurrently(
        spark,
        [
            partial(delivery.restore, feed, shop.read(feed.archive_table))
            for feed in wanted
        ],
    )
    return delivery


def _write_graph_to_store(graph: ShopGraph, *tables: str) -> Store:
    store = create_temp_store(graph.shop.spark)
    store.commit({table: Replace(getattr(graph, table)) for table in tables})
    return store


def _export_relation(relation: DataFrame) -> str:
    output_dir = new_scratch_path(relation.sparkSession)
    write_relation(repartition_for_fanout(relation, *USER_PRODUCT), output_dir)
    return output_dir


def _with_change_status(df: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    return df.join(changes.select(*key, "status"), key, "left").fillna(
        {"status": "kept"}
    )
