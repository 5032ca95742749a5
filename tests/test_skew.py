"""Test per-task shuffle skew with a third of the rows on one hot key and broadcast joins disabled."""

import pytest
from basketlens.recommend.product_pages import cart_lists_from
from basketlens.sources.scratch import materialize
from tests.skew import measure_max_task_shuffle_rows

HOT_KEY_ROWS = 10_000


def count_buyers_per_product(edges_df):
    return edges_df.groupBy("product_id").count().withColumnRenamed("count", "buyers")


@pytest.fixture(scope="module")
def edges(spark):
    return materialize(
        spark.range(3 * HOT_KEY_ROWS, numPartitions=8).selectExpr(
            "xxhash64(id) AS user_id",
            "if(id % 3 = 0, 0, id DIV 9 + 1) AS product_id",
            "1L AS category_id",
            "1L AS total_order",
        )
    )


def test_plain_join_shuffles_hot_key_to_single_task(spark, edges, large_tables):
    joined_df = edges.join(count_buyers_per_product(edges), "product_id")
    assert (
        measure_max_task_shuffle_rows(spark, lambda: materialize(joined_df))
        >= HOT_KEY_ROWS
    )
