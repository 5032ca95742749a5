"""Test the ML models for correct rows and labels, held-out quality, and data leakage."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from basketlens.learning.categories import apply_category_model, predict_categories
from basketlens.learning.reorders import predict_reorders
from basketlens.learning.reranking import rerank_landing_lists
from basketlens.learning.segments import segment_customers
from basketlens.learning.tastes import train_and_recommend
from basketlens.plans import learning
from basketlens.plans.context import load_shop_graph
from basketlens.sources.shop import Shop
from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    run_sql_with_shared_terms,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    write_shop,
)


def roc_area(predictions: pd.DataFrame) -> float:
    is_positive = predictions.label == 1
    ranks = predictions.probability.rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_recommends_ten_unpurchased_products_or_all_available(spark, odd_shop):
    recommendations = collect_sorted_rows(
        learning.learned_recommendations(spark, odd_shop)
    )
    purchases = set(
        run_sql_with_shared_terms(odd_shop, "SELECT user_id, product_id FROM bought")
    )
    for user in {user for user, _ in purchases}:
        candidates = {
            product for _, product in purchases if (user, product) not in purchases
        }
        entries = sorted(
            (-score, product, rank)
            for u, product, score, rank in recommendations
            if u == user
        )
        assert [rank for *_, rank in entries] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len({product for _, product, _ in entries} & candidates) == len(entries)


def test_recommendations_outperform_best_seller_baseline(spark, market, store):
    graph = load_shop_graph(spark, market)
    recommendations_df = train_and_recommend(graph.purchases, graph.held_out, store)
    recommended_pairs = {row[:2] for row in collect_sorted_rows(recommendations_df)}
    held_out_purchases = run_sql_with_shared_terms(
        market,
        """SELECT user_id, product_id, place <= 10 FROM next_bought JOIN (
            SELECT *,
                row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, product_id) AS place
            FROM basket_sizes JOIN sales ON true ANTI JOIN bought USING (user_id, product_id)
        ) USING (user_id, product_id)""",
    )
    num_users = len({user for user, *_ in held_out_purchases})
    model_hit_rate = (
        len(
            {
                user
                for user, product, _ in held_out_purchases
                if (user, product) in recommended_pairs
            }
        )
        / num_users
    )
    baseline_hit_rate = (
        len({user for user, _, is_best_seller in held_out_purchases if is_best_seller})
        / num_users
    )
    assert model_hit_rate >= 1.2 * baseline_hit_rate
    assert store.note("quality") == pytest.approx(
        {
            "users": num_users,
            "model_hit_rate": model_hit_rate,
            "best_seller_hit_rate": baseline_hit_rate,
        }
    )


def write_skewed_shop(source_dir: str, output_dir: Path, giant: int) -> str:
    """Copy the product and order tables, reassigning a third of all orders to user `giant`."""
    user_id_expr = f"if(order_id % 3 = 0, {giant}, user_id) AS user_id"
    orders = run_sql_with_shared_terms(
        source_dir, f"SELECT * REPLACE ({user_id_expr}) FROM shop_orders"
    )
    unchanged_tables = {
        table: run_sql_with_shared_terms(source_dir, f"FROM {table}")
        for table in ("products", "order_products")
    }
    return write_shop(output_dir, shop_orders=orders, **unchanged_tables)


@pytest.fixture
def market_with_a_giant_buyer(market, tmp_path) -> str:
    return write_skewed_shop(market, tmp_path, giant=1)


@pytest.mark.parametrize("shop", ["market", "market_with_a_giant_buyer"])
def test_products_with_common_buyers_have_similar_embeddings(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    products, buyer_counts, embeddings = zip(
        *collect_sorted_rows(learning.product_vectors(spark, data_dir))
    )
    expected = run_sql_with_shared_terms(
        data_dir, "SELECT product_id, buyers FROM sales WHERE buyers >= 5"
    )
    assert list(zip(products, buyer_counts)) == sorted(expected)
    embeddings = np.array(embeddings)
    assert embeddings.shape[1] == 32 and np.allclose(
        np.linalg.norm(embeddings, axis=1), 1
    )

    edges_pdf = pd.DataFrame(
        run_sql_with_shared_terms(data_dir, "SELECT product_id, user_id, 1 FROM bought")
    )
    purchase_matrix = (
        edges_pdf.pivot(index=0, columns=1, values=2)
        .fillna(0)
        .loc[list(products)]
        .to_numpy()
    )
    pair_indices = np.triu_indices(len(products), 1)
    common_buyers = (purchase_matrix @ purchase_matrix.T)[pair_indices]
    similarities = (embeddings @ embeddings.T)[pair_indices]
    pairs_pdf = pd.DataFrame({"label": common_buyers >= 3, "probability": similarities})
    assert roc_area(pairs_pdf[(common_buyers == 0) | (common_buyers >= 3)]) >= 0.8


@pytest.mark.parametrize("shop", ["odd_shop", "market"])
def test_segments_converge_with_lower_inertia_than_single_cluster(
    spark, store, request, shop
):
    data_dir = request.getfixturevalue(shop)
    graph = load_shop_graph(spark, data_dir)
    segments_pdf = segment_customers(
        graph.purchases, graph.belongs_to, store
    ).toPandas()
    segments_pdf = segments_pdf.sort_values("user_id").set_index("user_id")
    categories_sql = "SELECT user_id, category_id FROM purchase_lines JOIN shelved USING (product_id)"
    lines_pdf = pd.DataFrame(run_sql_with_shared_terms(data_dir, categories_sql))
    profiles_pdf = pd.crosstab(lines_pdf[0], lines_pdf[1], normalize="index")
    assert list(segments_pdf.index) == list(profiles_pdf.index)
    centroids_pdf = profiles_pdf.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids_pdf.index) == list(range(8))
    assert np.allclose(
        segments_pdf.distance,
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment],
    )
    assert (
        segments_pdf.distance <= squared_distances.min(axis=1) + 1e-12
    ).mean() >= 0.98
    assert (
        segments_pdf.distance.sum()
        <= 0.9 * ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
    )
    for segment, size, centroid in store.read("segments").collect():
        assert size == (segments_pdf.segment == segment).sum()
        assert centroid == pytest.approx(centroids_pdf.loc[segment].to_dict())


def test_reorder_rows_and_labels(spark, odd_shop):
    predictions_df = learning.reorder_prediction(spark, odd_shop)
    expected = run_sql_with_shared_terms(
        odd_shop,
        """SELECT user_id, product_id, user_id % 5 = 0,
            CASE WHEN user_id IN (SELECT user_id FROM shop_orders WHERE eval_set = 'train')
            THEN (again IS NOT NULL)::INT END
        FROM bought
        LEFT JOIN (SELECT *, 1 AS again FROM next_bought) USING (user_id, product_id)""",
    )
    assert_rows_equal(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        expected,
    )


def test_reorder_model_is_accurate_calibrated_and_saved(spark, market, store):
    predictions_df = predict_reorders(load_shop_graph(spark, market), store)
    held_out_pdf = predictions_df.where("held_out AND label IS NOT NULL").toPandas()
    assert roc_area(held_out_pdf) >= 0.66
    assert held_out_pdf.probability.mean() == pytest.approx(
        held_out_pdf.label.mean(), abs=0.05
    )
    assert store.note("quality")["roc_area"] == pytest.approx(
        roc_area(held_out_pdf), abs=0.001
    )
    saved_model = GeneralizedLinearRegressionModel.load(
        f"{store.root}/{store.note('model')}"
    )
    assert saved_model.numFeatures == len(store.note("features"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_reorder_model_stays_calibrated_with_high_volume_held_out_user(
    spark, data_root, tmp_path, scale
):
    data_dir = write_skewed_shop(str(data_root / scale), tmp_path, giant=5)
    predictions_df = learning.reorder_prediction(spark, data_dir)
    held_out_pdf = predictions_df.where("held_out AND label IS NOT NULL").toPandas()
    assert roc_area(held_out_pdf) >= 0.66
    assert held_out_pdf.probability.mean() == pytest.approx(
        held_out_pdf.label.mean(), abs=0.05
    )


def test_held_out_orders_do_not_leak_into_reorder_model(spark, odd_shop, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    held_out_orders = {
        order
        for order, user, eval_set, _ in tables["shop_orders"]
        if eval_set == "train" and user is not None and user % 5 == 0
    }
    tables["order_products"] = [
        line for line in tables["order_products"] if line[0] not in held_out_orders
    ]
    without_held_out_df = learning.reorder_prediction(
        spark, write_shop(tmp_path, **tables)
    )
    with_held_out_df = learning.reorder_prediction(spark, odd_shop)
    assert held_out_orders and collect_sorted_rows(
        without_held_out_df
    ) != collect_sorted_rows(with_held_out_df)
    assert_rows_equal(
        without_held_out_df.drop("label"),
        collect_sorted_rows(with_held_out_df.drop("label")),
    )


def test_conversion_rows_and_labels(spark, odd_shop):
    predictions_df = learning.cart_conversion_prediction(spark, odd_shop)
    expected = run_sql_with_shared_terms(
        odd_shop,
        """SELECT DISTINCT user_id, product_id, ts, ts > max(ts) OVER () - INTERVAL 28 DAYS,
        EXISTS (
            FROM shop_events paid
            WHERE paid.user_id = added.user_id AND paid.product_id = added.product_id
                AND paid.event = 'transaction'
                AND paid.ts BETWEEN added.ts AND added.ts + INTERVAL 24 HOURS
        )::INT FROM traceable_events added WHERE event = 'addtocart'""",
    )
    assert_rows_equal(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        expected,
    )


def test_conversion_model_is_accurate(spark, market):
    held_out_pdf = (
        learning.cart_conversion_prediction(spark, market).where("held_out").toPandas()
    )
    assert roc_area(held_out_pdf) >= 0.7


def test_conversion_model_handles_empty_training_set(spark, tmp_path):
    added_at = datetime(2025, 1, 1)
    data_dir = write_shop(tmp_path, shop_events=[(added_at, 1, "addtocart", 2, None)])
    predictions_df = learning.cart_conversion_prediction(spark, data_dir)
    assert_rows_equal(predictions_df, [(1, 2, added_at, True, 0, 0.5)])


def test_reranking_permutes_lists_and_improves_mrr(spark, market, store):
    reranked_df = rerank_landing_lists(load_shop_graph(spark, market), store)
    expected = run_sql_with_shared_terms(
        market, "SELECT * EXCLUDE (paths), user_id % 5 = 0 FROM landing_lists"
    )
    assert_rows_equal(reranked_df.drop("rank"), expected)
    assert collect_sorted_rows(
        reranked_df.select("user_id", "rank")
    ) == collect_sorted_rows(reranked_df.select("user_id", "base_rank"))
    next_purchases = set(run_sql_with_shared_terms(market, "FROM next_bought"))
    hits = [
        row
        for row in reranked_df.where("held_out").collect()
        if row[:2] in next_purchases
    ]
    base_mrr, learned_mrr = np.mean(
        [(1 / hit.base_rank, 1 / hit.rank) for hit in hits], axis=0
    )
    assert learned_mrr > base_mrr
    assert store.note("quality") == pytest.approx(
        {"hits": len(hits), "base_mrr": base_mrr, "learned_mrr": learned_mrr}
    )


def test_events_near_held_out_orders_do_not_leak_into_reranker(
    spark, odd_shop, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    held_out_purchases = run_sql_with_shared_terms(
        odd_shop,
        """SELECT ordered_at, user_id, product_id
        FROM shop_orders JOIN order_products USING (order_id) WHERE eval_set = 'train'""",
    )
    tables["shop_events"] += [
        (ts, user, event, product, None)
        for ordered_at, user, product in held_out_purchases * 3
        for ts in (None, ordered_at, ordered_at and ordered_at - timedelta(days=1))
        for event in ("view", "addtocart", "transaction")
    ]
    with_extra_events_df = learning.landing_reranker(
        spark, write_shop(tmp_path, **tables)
    )
    assert held_out_purchases and collect_sorted_rows(
        with_extra_events_df
    ) == collect_sorted_rows(learning.landing_reranker(spark, odd_shop))


def test_predicts_categories_from_product_names(spark, market, store):
    shop = Shop(spark, market)
    predictions_pdf = predict_categories(shop.products, shop.aisles, store).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="known_category_id")
    held_out_pdf = labelled_pdf[labelled_pdf.held_out]
    accuracy = (
        held_out_pdf.predicted_category_id == held_out_pdf.known_category_id
    ).mean()
    assert accuracy >= 0.6 and store.note("quality")["accuracy"] == pytest.approx(
        accuracy
    )
    assert set(predictions_pdf.predicted_category_id) <= set(
        labelled_pdf[~labelled_pdf.held_out].known_category_id
    )

    name_variants = enumerate(["Bulk Pears", "  BULK   pears "])
    unseen_df = create_df(
        spark, name_variants, "product_id BIGINT, product_name STRING"
    )
    (_, first_category), (_, second_category) = collect_sorted_rows(
        apply_category_model(unseen_df, store)
    )
    assert first_category == second_category is not None


@pytest.mark.parametrize("category, guess", [(None, None), (1, 1)])
def test_category_model_handles_zero_or_one_training_example(
    spark, tmp_path, category, guess
):
    products = [(1, "Tea", category), (5, "x", 1), (6, "500 特選", 1), (7, None, 1)]
    predictions_df = learning.category_from_name(
        spark, write_shop(tmp_path, products=products, aisles=[(1, "tea")])
    )
    assert_rows_equal(
        predictions_df, [(1, category, False, guess), (5, 1, True, guess)]
    )
