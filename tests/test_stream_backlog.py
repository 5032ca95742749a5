"""Rows per task stay bounded while a stream processes a backlog."""

from basketlens.operators import parallel
from basketlens.sources.scratch import materialize
from basketlens.sources.shop import Shop
from basketlens.streaming.events import event_counts
from tests.skew import measure_max_task_shuffle_rows
from tests.support import assert_rows_equal, write_shop


def test_large_batch_aggregation_is_split_across_tasks(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(parallel, "TASK_ROWS", 200)
    events = [(None, user_id, "view", 7) for user_id in range(1500)] * 2
    shop = Shop(spark, write_shop(tmp_path / "shop", shop_events=events))
    job = event_counts(shop, store)
    counts_df = job.merge(shop.events)["event_counts"].rows
    assert measure_max_task_shuffle_rows(spark, lambda: materialize(counts_df)) < 400
    assert_rows_equal(
        job.catch_up(), [(user_id, 7, "view", 2) for user_id in range(1500)]
    )
