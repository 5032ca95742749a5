"""Rows per task stay bounded even when the session has few shuffle partitions."""

import pytest

from basketlens.operators import parallel
from basketlens.plans import graph, jobs, recommend
from basketlens.sources.scratch import materialize
from tests.skew import measure_max_task_shuffle_rows
from tests.support import assert_matches_sql, write_shop


@pytest.fixture
def assert_small_tasks(spark, tmp_path, monkeypatch, set_conf):
    """Check a query's task sizes on 3000 edges, where the session default would give 1000 per partition."""
    edges = [
        (user, user // 2 * 2 + offset) for user in range(1500) for offset in range(2)
    ]
    shop_dir = write_shop(
        tmp_path,
        aisles=[(1, "drinks")],
        products=[(product, "tea", 1) for product in range(1500)],
        shop_orders=[(user, user, "prior") for user in range(1500)]
        + [(-1, 0, "train")],
        order_products=[(user, product, 1, 0) for user, product in [*edges, (-1, 1)]],
        shop_events=[(None, user, "view", product) for user, product in edges],
    )
    monkeypatch.setattr(parallel, "TASK_ROWS", 400)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def check_query(query) -> None:
        results = []
        max_rows = measure_max_task_shuffle_rows(
            spark, lambda: results.append(materialize(query(spark, shop_dir)))
        )
        assert max_rows < 900 and parallel.get_shuffle_partitions(results[0]) == 3
        assert_matches_sql(results[0], query, shop_dir)

    return check_query


def test_product_page_lists_task_size_is_bounded(assert_small_tasks):
    assert_small_tasks(jobs.product_page_lists)


def test_landing_holdout_metrics_task_size_is_bounded(assert_small_tasks):
    assert_small_tasks(recommend.landing_holdout_metrics)


def test_similar_customers_task_size_is_bounded(assert_small_tasks):
    assert_small_tasks(graph.similar_customers)
