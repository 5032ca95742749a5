"""Streaming jobs that maintain cart recommendation lists and serve cart page requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.graph.counts import USER_PRODUCT, join_order_lines, count_purchases
from basketlens.graph.model import Graph, ShopGraph
from basketlens.operators.merging import accumulate, unseen
from basketlens.recommend.product_pages import (
    cart_lists,
    cart_lists_from,
    find_related_seeds,
)
from basketlens.recommend.requests import (
    REQUEST_COLUMNS,
    get_page_requests,
    get_interacted_seeds,
)
from basketlens.sources.scratch import materialize
from basketlens.sources.shop import Shop
from basketlens.sources.store import Append, Changes, Store, Upsert
from basketlens.streaming.runner import StreamJob


def current_cart_lists(shop: Shop, store: Store) -> StreamJob:
    """Incrementally update each product's cart recommendations as order lines arrive.

    A purchase can change a product's rank in every list it is a candidate for. Those lists are
    recomputed and fully overwritten, which also removes stale entries. Each list depends on a
    single category, so the edges are stored by category.
    """
    product_categories = ShopGraph(shop).belongs_to
    key_cols = ["category_id", *USER_PRODUCT]

    def merge_batch(order_lines: DataFrame) -> Changes:
        counts = count_purchases(join_order_lines(shop.orders, order_lines)).join(
            product_categories, "product_id"
        )
        new_counts = materialize(counts.select(*key_cols, "total_order"))
        totals = accumulate(
            store, "purchases", new_counts, key_cols, total_order="sum"
        ).rows
        upsert = Upsert(materialize(totals), key_cols, by=["category_id"])
        edges = upsert.applied_to(
            store.read_or_empty("purchases", like=new_counts, near=new_counts)
        )
        updated_lists = cart_lists_from(
            edges, materialize(find_related_seeds(edges, new_counts))
        )
        return {
            "purchases": upsert,
            "cart_lists": Upsert(updated_lists, ["seed_product_id"]),
        }

    return StreamJob(
        store,
        shop.stream("order_products"),
        merge_batch,
        lambda: store.read("cart_lists"),
    )


def cart_answers(shop: Shop, store: Store, graph: Graph | None = None) -> StreamJob:
    """Serve each cart request once, using a stored `graph` or falling back to the shop's tables.

    The response is the seed product's ranked cart list, or an empty array if the user is not
    eligible or the product has no list.
    """
    graph = graph or ShopGraph(shop)
    join_keys = ["user_id", "seed_product_id"]
    eligible_seeds = get_interacted_seeds(graph.interactions).selectExpr(
        "*", "true AS admitted"
    )
    ranked_lists = materialize(
        cart_lists(graph)
        .groupBy("seed_product_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, product_id))).product_id AS list"
            )
        )
    )

    def merge_batch(requests: DataFrame) -> Changes:
        new_requests = unseen(
            store, "answers", get_page_requests(requests, "cart"), ["request_id"]
        )
        responses = (
            new_requests.join(
                eligible_seeds.join(new_requests, join_keys, "semi"), join_keys, "left"
            )
            .join(ranked_lists, "seed_product_id", "left")
            .selectExpr(
                *REQUEST_COLUMNS,
                "if(admitted, nvl(list, array()), array()) AS product_ids"
            )
        )
        return {"answers": Append(responses)}

    return StreamJob(
        store, shop.stream("rec_requests"), merge_batch, lambda: store.read("answers")
    )
