"""Test physical plan properties that matter only on large tables."""

import pytest
from pyspark.sql import DataFrame

from basketlens.graph.counts import join_order_lines, count_purchases
from basketlens.plans.context import load_shop_graph
from basketlens.recommend.product_pages import cart_lists
from basketlens.sources.shop import Shop


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_purchase_counts_use_predicate_pushdown_and_column_pruning(
    spark, odd_shop, plan_of
):
    shop = Shop(spark, odd_shop)
    plan = plan_of(count_purchases(join_order_lines(shop.orders, shop.order_lines)))
    assert "EqualTo(eval_set,prior)" in plan and "partial_count" in plan
    assert "ordered_at" not in plan and "add_to_cart_order" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark, odd_shop, plan_of):
    plan = plan_of(cart_lists(load_shop_graph(spark, odd_shop)))
    assert "row_number(), 11, Partial" in plan and "row_number(), 10, Partial" in plan
