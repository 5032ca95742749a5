"""Streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from basketlens.plans import streams
from basketlens.sources.shop import Shop
from basketlens.sources.store import Store
from basketlens.streaming import browsing, carts, events, orders
from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_rows_equal,
    write_shop,
)

NOON = datetime(2025, 3, 8, 12)
EVENTS = ["shop_events"]

STREAMS = [
    (events.event_counts, streams.stream_event_counts, EVENTS),
    (events.clean_log, streams.stream_event_dedup, EVENTS),
    (events.interactions, streams.stream_interaction_edges, EVENTS),
    (browsing.browse_sessions, streams.stream_browse_sessions, EVENTS),
    (browsing.recently_viewed, streams.stream_recently_viewed, EVENTS),
    (browsing.trending_products, streams.stream_trending_products, EVENTS),
    (browsing.abandoned_carts, streams.stream_abandoned_carts, EVENTS),
    (
        orders.purchase_counts,
        streams.stream_purchase_counts,
        ["shop_orders", "order_products"],
    ),
    (carts.current_cart_lists, streams.stream_cart_lists, ["order_products"]),
    (carts.cart_answers, streams.stream_cart_requests, ["rec_requests"]),
]


class CrashingStore(Store):
    """Fails after committing the second batch but before Spark checkpoints it, forcing a replay."""

    def commit(self, changes, metadata=None):
        super().commit(changes, metadata)
        if metadata["batch_id"] == 1:
            raise RuntimeError("stopped")


@pytest.mark.parametrize(
    "job, query, streamed", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, tmp_path, job, query, streamed
):
    tables = generate_edge_case_tables(seed=2)
    for table in streamed:
        random.Random(table).shuffle(tables[table])
    first_batch = {table: tables[table][::3] for table in streamed}
    shop_dir = write_shop(tmp_path / "shop", **(tables | first_batch))
    shop = Shop(spark, shop_dir, files_per_batch=1)

    for table in streamed:
        append_table_file(shop_dir, table, tables[table][1::3])
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(shop, CrashingStore(spark, tmp_path / "store")).catch_up()

    for table in streamed:
        append_table_file(shop_dir, table, tables[table][2::3])
    store = Store(spark, tmp_path / "store")
    assert_matches_sql(job(shop, store).catch_up(), query, shop_dir)
    assert store.note("batch_id") == 2


@pytest.fixture
def arrive(spark, store, tmp_path):
    """Append (minutes after noon, event type) events for one user and product, then run a stream."""

    def append_and_run(job, *event_specs):
        rows = [
            (NOON + timedelta(minutes=minutes), 1, event, 2, None)
            for minutes, event in event_specs
        ]
        append_table_file(tmp_path, "shop_events", rows)
        return job(Shop(spark, str(tmp_path)), store).catch_up()

    return append_and_run


def test_late_event_merges_two_sessions(arrive):
    assert arrive(browsing.browse_sessions, (0, "view"), (60, "view")).count() == 2
    merged_df = arrive(browsing.browse_sessions, (30, "addtocart"))
    assert_rows_equal(merged_df, [(1, NOON, NOON + timedelta(hours=1), 2, 1, 0, 2)])


def test_cart_add_is_pending_then_abandoned_then_retracted_by_late_purchase(arrive):
    day_minutes = 24 * 60
    job = browsing.abandoned_carts
    assert_rows_equal(
        arrive(job, (0, "addtocart"), (day_minutes, "view")), [(1, 2, NOON, "pending")]
    )
    assert_rows_equal(
        arrive(job, (day_minutes + 1, "share")), [(1, 2, NOON, "abandoned")]
    )
    assert_rows_equal(arrive(job, (day_minutes, "transaction")), [])
    assert_rows_equal(arrive(job, (0, "addtocart")), [])


def test_incomplete_events_are_quarantined(arrive, store):
    assert_rows_equal(
        arrive(events.clean_log, (0, ""), (0, ""), (0, None)), [(NOON, 1, "", 2)]
    )
    assert_rows_equal(store.read("rejected"), [(NOON, 1, None, 2, None)])
