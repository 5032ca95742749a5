"""Test that counting selected users' interactions keeps task size independent of event log size."""

from basketlens.operators import parallel
from basketlens.plans.context import load_shop_graph
from basketlens.sources.scratch import materialize
from tests.skew import measure_max_task_shuffle_rows
from tests.support import assert_rows_equal, write_shop


def test_large_event_log_aggregation_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parallel, "TASK_ROWS", 200)
    pairs = [(user, product) for user in range(60) for product in range(50)]
    data_dir = write_shop(
        tmp_path,
        products=[(product, "tea", 1) for product in range(50)],
        shop_orders=[(user, user, "prior") for user in range(60)],
        order_products=[(user, 0, 1, 0) for user in range(60)],
        shop_events=[(None, user, "view", product) for user, product in pairs],
    )
    graph = load_shop_graph(spark, data_dir)
    edges_df = graph.interactions_among(materialize(graph.customers))
    assert measure_max_task_shuffle_rows(spark, lambda: materialize(edges_df)) < 400
    assert_rows_equal(
        edges_df.select("user_id", "product_id", "view_count"), [(*p, 1) for p in pairs]
    )
