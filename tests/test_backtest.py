"""Test that a backtest's monthly histories are split across tasks, even within one category."""

from datetime import datetime

from pyspark.sql.functions import input_file_name

from basketlens.operators import parallel
from basketlens.plans.recommend import cart_request_backtest
from basketlens.recommend import evaluation
from tests.support import assert_matches_sql, write_shop


def test_monthly_history_aggregation_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    data_dir = write_shop(
        tmp_path,
        aisles=[(1, "tea")],
        products=[(product, "tea", 1) for product in range(5)],
        shop_orders=[
            (user, user, "prior", datetime(2024, 1, 5)) for user in range(100)
        ],
        order_products=[
            (user, product, 1, 0) for user in range(100) for product in range(5)
        ],
        rec_requests=[
            (month, datetime(2024, month, 9), "cart", 1, 0) for month in range(2, 8)
        ],
    )
    rows_per_task = []
    original_cart_lists_from = evaluation.cart_lists_from

    def spy_cart_lists_from(history_df, *args, **kwargs):
        rows_per_task.extend(
            count
            for _, count in history_df.groupBy(input_file_name()).count().collect()
        )
        return original_cart_lists_from(history_df, *args, **kwargs)

    monkeypatch.setattr(parallel, "TASK_ROWS", 200)
    monkeypatch.setattr(evaluation, "cart_lists_from", spy_cart_lists_from)
    assert_matches_sql(
        cart_request_backtest(spark, data_dir), cart_request_backtest, data_dir
    )
    assert sum(rows_per_task) == 3000 and max(rows_per_task) < 400
