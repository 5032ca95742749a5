"""Ranking and top-k operators. `order_by` is a SQL string and should end in an id tiebreaker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.ids import ROW_IN_PARTITION
from basketlens.operators.parallel import get_shuffle_partitions
from basketlens.sources.scratch import materialize

# Number of products shown on a page.
DEFAULT_TOP_K = 10


def with_group_rank(df: DataFrame, group_by: str, order_by: str) -> DataFrame:
    """Add a 1-based `rank` within each group."""
    window = f"PARTITION BY {group_by} ORDER BY {order_by}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS rank")


def top_k_per_group(df: DataFrame, group_by: str, order_by: str, k: int) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark applies the group limit before the shuffle, so no task receives a large group in full.
    """
    if k < 1:
        raise ValueError(f"a top list needs at least one row, not {k}")
    return with_group_rank(df, group_by, order_by).filter(f"rank <= {k:d}")


def with_global_rank(df: DataFrame, sort_col: str, tiebreaker: str) -> DataFrame:
    """Add a 1-based global `position`, ordered by `sort_col` descending, then by `tiebreaker`.

    The sort is distributed. Only the per-partition row counts go through a single task.
    """
    sorted_df = materialize(
        df.orderBy([sort_col, tiebreaker], ascending=[False, True]).selectExpr(
            "*", "spark_partition_id() AS part", f"{ROW_IN_PARTITION} AS row_in_part"
        )
    )
    partition_offsets = (
        sorted_df.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count + 1 AS start")
    )
    return sorted_df.join(partition_offsets, "part").selectExpr(
        *df.columns, "start + row_in_part AS position"
    )


def with_cumulative_offset(
    df: DataFrame, group_by: str, sort_col: str, tiebreaker: str, amount: str
) -> DataFrame:
    """Add `before`, the running sum of `amount` within each group, excluding the current row.

    Rows are ordered by `sort_col`, then by `tiebreaker`. `sort_col` should be distributed across
    the BIGINT range, like a hash. Its high bits split each group into buckets that are summed in
    parallel, so only the bucket totals are combined in one task. `df` is read twice.
    """
    low_bits = 64 - get_shuffle_partitions(df).bit_length()
    bucketed = df.selectExpr("*", f"shiftright({sort_col}, {low_bits}) AS run")
    bucket_offsets = (
        bucketed.groupBy(group_by, "run")
        .agg(expr(f"sum({amount}) AS total"))
        .selectExpr(
            group_by,
            "run",
            f"sum(total) OVER (PARTITION BY {group_by} ORDER BY run) - total AS origin",
        )
    )
    window = f"PARTITION BY {group_by}, run ORDER BY {sort_col}, {tiebreaker} ROWS UNBOUNDED PRECEDING"
    return bucketed.join(bucket_offsets, [group_by, "run"]).selectExpr(
        *df.columns, f"origin + sum({amount}) OVER ({window}) - {amount} AS before"
    )
