"""Streaming job that maintains purchase counts as orders and order lines arrive independently."""

from pyspark.sql import DataFrame

from basketlens.graph.counts import USER_PRODUCT, join_order_lines, count_purchases
from basketlens.operators.merging import accumulate
from basketlens.operators.parallel import union_all
from basketlens.sources.scratch import materialize
from basketlens.sources.shop import Shop
from basketlens.sources.store import Append, Changes, Store, Upsert
from basketlens.streaming.runner import StreamJob


def purchase_counts(shop: Shop, store: Store) -> StreamJob:
    """Count each order line once its order is available, regardless of arrival order or delay.

    Unmatched lines are buffered in `waiting_lines` until their order arrives. A stream-stream join
    would retain every line in state indefinitely, since it cannot know that orders are unique.
    """
    order_stream = shop.stream("shop_orders")
    line_stream = shop.stream("order_products")
    combined_stream = union_all(
        [
            order_stream.selectExpr("*", "true AS is_order"),
            line_stream.selectExpr("*", "false AS is_order"),
        ]
    )

    def merge_batch(batch_df: DataFrame) -> Changes:
        new_orders = batch_df.filter("is_order").select(*order_stream.columns)
        new_lines = batch_df.filter(
            "NOT is_order AND order_id IS NOT NULL AND product_id IS NOT NULL"
        ).select(*line_stream.columns)
        batch_order_ids = materialize(batch_df.select("order_id").dropna().distinct())
        pending_lines = store.read_or_empty(
            "waiting_lines", like=new_lines, near=batch_order_ids
        )
        retry_lines = pending_lines.join(batch_order_ids, "order_id", "semi")
        stored_orders = store.read_or_empty(
            "orders", like=new_orders, near=batch_order_ids
        )
        lines = new_lines.unionByName(retry_lines)
        orders = new_orders.unionByName(
            stored_orders.join(batch_order_ids, "order_id", "semi")
        )
        new_counts = count_purchases(join_order_lines(orders, lines), dated=True)
        aggregations = {
            "total_order": "sum",
            "reorder_count": "sum",
            "last_ordered_at": "max",
        }
        totals = accumulate(
            store, "purchase_counts", new_counts, USER_PRODUCT, **aggregations
        )
        return {
            "orders": Append(new_orders, by=["order_id"]),
            "waiting_lines": Upsert(
                lines.join(orders, "order_id", "anti"), ["order_id"], retry_lines
            ),
            "purchase_counts": totals,
        }

    return StreamJob(
        store, combined_stream, merge_batch, lambda: store.read("purchase_counts")
    )
