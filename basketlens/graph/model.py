"""The graph data model, represented as node and edge tables.

    customer --purchase / interaction--> product --belongs_to--> category

A customer is a user who has purchased a catalog product. Only customers have interaction edges.
"""

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.events import INTERACTION_EVENTS, IS_INTERACTION
from basketlens.graph.counts import (
    HOLDOUT_EVAL_SET,
    USER_PRODUCT,
    join_order_lines,
    count_purchases,
)
from basketlens.operators.parallel import (
    shuffles_sized_for,
    allow_skew_join_split,
    repartition_for_fanout,
)
from basketlens.sources.scratch import materialize
from basketlens.sources.shop import Shop
from basketlens.sources.store import Store


def filter_to_catalog(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose product is in the catalog."""
    return df.join(products, "product_id", "semi").select(*df.columns)


def build_category_edges(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Build `belongs_to` edges from each product to its category, if that is a known aisle."""
    return products.join(aisles, "category_id", "semi").select(
        "product_id", "category_id"
    )


def build_category_nodes(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Return the aisles that contain at least one product, with their product counts."""
    product_counts = products.groupBy("category_id").agg(
        expr("count(*) AS product_count")
    )
    return aisles.join(product_counts, "category_id")


def with_category_names(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Add `category_name`, which is null for a product without a known category."""
    return products.join(aisles, "category_id", "left").select(
        *products.columns, "category_name"
    )


def get_distinct_customers(purchases: DataFrame) -> DataFrame:
    return allow_skew_join_split(purchases.select("user_id").distinct())


def build_interaction_edges(
    events: DataFrame, products: DataFrame, customers: DataFrame, dated: bool = False
) -> DataFrame:
    """Build one edge per customer and catalog product, with a count for each interaction type.

    `events` may be raw events or pre-aggregated rows with an `event_count`. The count is null for
    a type that never occurred. If `dated` is true, include the latest event timestamp.
    """
    weight_sql = "event_count" if "event_count" in events.columns else "1"
    agg_exprs = [
        f"sum(if(event = '{event_type}', {weight_sql}, NULL)) AS {column}"
        for column, event_type in INTERACTION_EVENTS.items()
    ]
    if dated:
        agg_exprs.append("max(ts) AS last_event_at")
    edges = (
        events.filter(IS_INTERACTION).groupBy(*USER_PRODUCT).agg(*map(expr, agg_exprs))
    )
    return filter_to_catalog(edges.join(customers, "user_id", "semi"), products)


def aggregate_product_sales(purchases: DataFrame) -> DataFrame:
    """Compute the total purchases and buyer count for each purchased product."""
    return purchases.groupBy("product_id").agg(
        expr("sum(total_order) AS product_total_order"), expr("count(*) AS buyers")
    )


def with_degrees(purchases: DataFrame) -> DataFrame:
    """Add the customer degree (`size`) and product degree (`buyers`) to each purchase edge."""
    customer_degrees = purchases.groupBy("user_id").agg(expr("count(*) AS size"))
    product_degrees = purchases.groupBy("product_id").agg(expr("count(*) AS buyers"))
    return purchases.join(allow_skew_join_split(customer_degrees), "user_id").join(
        allow_skew_join_split(product_degrees), "product_id"
    )


class Graph(Protocol):
    """The node and edge tables used to generate recommendations."""

    products: DataFrame
    belongs_to: DataFrame
    customers: DataFrame
    purchases: DataFrame
    interactions: DataFrame

    def interactions_among(self, keys: DataFrame) -> DataFrame:
        """Return the interaction edges matching the users, products or pairs in `keys`."""


class StoredGraph:
    """A graph backed by the tables written by the load jobs."""

    def __init__(self, store: Store):
        self.products = store.read("products")
        self.belongs_to = store.read("belongs_to")
        self.customers = store.read("customers")
        self.purchases = store.read("purchases")
        self.interactions = store.read("interactions")

    def interactions_among(self, keys: DataFrame) -> DataFrame:
        return self.interactions.join(keys, keys.columns, "semi")


class ShopGraph:
    """A graph derived from the shop's source tables. Edges are computed lazily and cached."""

    def __init__(self, shop: Shop):
        self.shop = shop
        self.products = shop.products

    @cached_property
    def belongs_to(self) -> DataFrame:
        return build_category_edges(self.products, self.shop.aisles)

    @cached_property
    def purchase_lines(self) -> DataFrame:
        """The order lines that the purchase edges aggregate."""
        return filter_to_catalog(
            join_order_lines(self.shop.orders, self.shop.order_lines), self.products
        )

    @cached_property
    def purchases(self) -> DataFrame:
        purchase_counts = count_purchases(
            join_order_lines(self.shop.orders, self.shop.order_lines)
        )
        with shuffles_sized_for(self.shop.order_lines):
            return materialize(filter_to_catalog(purchase_counts, self.products))

    @cached_property
    def customers(self) -> DataFrame:
        return get_distinct_customers(self.purchases)

    @cached_property
    def interactions(self) -> DataFrame:
        purchases = self.purchases
        events = self.shop.events
        with shuffles_sized_for(events):
            return materialize(
                build_interaction_edges(
                    events, self.products, get_distinct_customers(purchases)
                )
            )

    def interactions_among(self, keys: DataFrame) -> DataFrame:
        events = self.shop.events.join(
            allow_skew_join_split(keys), keys.columns, "semi"
        )
        # Repartition so the few tasks sorting events for the join don't hold all aggregation state.
        events = repartition_for_fanout(
            events, *USER_PRODUCT, becoming=self._logged_events
        )
        return build_interaction_edges(events, self.products, self.customers)

    @cached_property
    def _logged_events(self) -> int:
        return self.shop.events.count()

    @cached_property
    def held_out(self) -> DataFrame:
        """The distinct user-product pairs in the holdout orders, limited to catalog products."""
        holdout_lines = join_order_lines(
            self.shop.orders, self.shop.order_lines, HOLDOUT_EVAL_SET
        )
        return filter_to_catalog(
            holdout_lines.select(*USER_PRODUCT).distinct(), self.products
        )
