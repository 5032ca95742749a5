"""Sketch-based approximations of aggregates that need a large shuffle to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.events import IS_INTERACTION, HAS_REQUIRED_FIELDS
from basketlens.functions.times import month_start
from basketlens.graph.counts import USER_PRODUCT
from basketlens.operators.timelines import compute_gaps_in_days

# 2^14 HyperLogLog (HLL) registers: at most 8 KB per sketch, with a standard error below 1%.
VISITOR_SKETCH_BITS = 14

# Pre-merge sketches in this many groups so a large scan does not bottleneck on a single task.
MERGE_TASKS = 256

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
GAP_PERCENTILES = (25, 50, 75, 95)


def build_monthly_reach_sketches(events: DataFrame, belongs_to: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of users per category, event type and month."""
    return (
        events.filter(f"{HAS_REQUIRED_FIELDS} AND {IS_INTERACTION}")
        .join(belongs_to, "product_id")
        .groupBy("category_id", "event", expr(f"{month_start('ts')} AS month"))
        .agg(
            expr("count(*) AS event_count"),
            expr(f"hll_sketch_agg(user_id, {VISITOR_SKETCH_BITS}) AS sketch"),
        )
    )


def estimate_reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up sketches into event counts and estimated unique visitors per month and for 'all'."""
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("category_id", "event", "period")
        .agg(
            expr("sum(event_count) AS event_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS visitors"),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate which products and users account for at least `min_share` of the events.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It
    is sized for an error below `min_share` / 4 and reports ids from 0.75 * `min_share`, so there
    are no false negatives and no id with a true share below `min_share` / 2 is returned.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(16 / min_share)
    return (
        events.selectExpr(
            "stack(2, 'product', product_id, 'user', user_id) AS (kind, id)",
            f"spark_partition_id() % {MERGE_TASKS} AS merger",
        )
        .filter("id IS NOT NULL")
        .groupBy("kind", "merger")
        .agg(
            expr("count(*) AS total"),
            expr(f"approx_top_k_accumulate(id, {max_items_tracked}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            expr("sum(total) AS total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS top"),
        )
        .selectExpr("kind", "total", f"inline(approx_top_k_estimate(top, {top_k}))")
        .filter(f"count >= {0.75 * min_share}D * total")
        .selectExpr("kind", "item AS id", "count AS estimated_count")
    )


def estimate_repurchase_intervals(
    purchase_lines: DataFrame, belongs_to: DataFrame
) -> DataFrame:
    """Estimate per-category percentiles of the days between a customer's purchases of a product."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in GAP_PERCENTILES)
    return (
        compute_gaps_in_days(purchase_lines, USER_PRODUCT, "ordered_at")
        .join(belongs_to, "product_id")
        .groupBy("category_id")
        .agg(
            expr("count(*) AS gap_count"),
            expr(
                f"percentile_approx(gap, array({quantiles_sql}), {QUANTILE_ACCURACY}) AS days"
            ),
        )
        .selectExpr(
            "category_id",
            "gap_count",
            *(
                f"days[{i}] AS p{percentile}_days"
                for i, percentile in enumerate(GAP_PERCENTILES)
            ),
        )
    )
