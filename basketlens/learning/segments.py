"""Segment customers by the distribution of their purchases across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.sources.scratch import materialize, materialize_with_metrics
from basketlens.sources.store import Store

NUM_SEGMENTS = 8


def segment_customers(
    purchases: DataFrame,
    product_categories: DataFrame,
    store: Store,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each customer's k-means `segment` and squared `distance` to its centroid.

    Customers are clustered on their profile: each category's share of their purchases. Each
    segment's size and centroid (a map from category to share) are written to the `segments` table.
    """
    # The number of aisles does not grow with the data, so their ids are safe to collect.
    category_totals, metrics = materialize_with_metrics(
        purchases.join(product_categories, "product_id")
        .groupBy("user_id", "category_id")
        .agg(expr("sum(total_order) AS amount")),
        categories="sort_array(collect_set(category_id))",
    )
    category_ids_sql = (
        f"CAST(array({', '.join(map(str, metrics['categories']))}) AS ARRAY<BIGINT>)"
    )
    profiles = materialize(
        category_totals.groupBy("user_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(category_id, amount))) AS amounts"
            ),
            expr("sum(amount) AS total"),
        )
        .selectExpr(
            "user_id",
            f"transform({category_ids_sql}, axis -> coalesce(amounts[axis], 0) / total) AS profile",
        )
    )
    if metrics["categories"]:
        featurized = profiles.withColumn("features", array_to_vector(profiles.profile))
        kmeans = KMeans(
            predictionCol="segment", k=num_segments, maxIter=100, tol=1e-3, seed=1
        )
        assignments = kmeans.fit(featurized).transform(featurized)
    else:
        assignments = profiles.selectExpr("*", "0 AS segment")
    centroids = store.publish(
        "segments", _compute_centroids(assignments, category_ids_sql)
    )
    squared_diffs_sql = (
        "zip_with(profile, map_values(centre), (own, mean) -> pow(own - mean, 2))"
    )
    return assignments.join(centroids, "segment").selectExpr(
        "user_id",
        "segment",
        f"aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square) AS distance",
    )


def _compute_centroids(assignments: DataFrame, category_ids_sql: str) -> DataFrame:
    return (
        assignments.selectExpr("segment", "posexplode(profile) AS (axis, share)")
        .groupBy("segment", "axis")
        .agg(expr("avg(share) AS share"), expr("count(*) AS size"))
        .groupBy("segment", "size")
        .agg(
            expr(
                f"map_from_entries(sort_array(collect_list(({category_ids_sql}[axis], share)))) AS centre"
            )
        )
    )
