"""Partitioning and join helpers for handling data skew and row fan-out."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame

from basketlens.sources.scratch import materialize

# Target rows per task. Grouping or sorting this many narrow rows takes a few hundred megabytes.
TASK_ROWS = 1_500_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))


def choose_partition_count(rows: DataFrame, count: int) -> int:
    """Return a partition count sized for `count` rows, no lower than the session's setting."""
    return max(get_shuffle_partitions(rows), count // TASK_ROWS)


@contextmanager
def shuffles_sized_for(table: DataFrame, times: int = 1) -> Iterator[None]:
    """Temporarily size shuffle partitions for `times` the row count of a materialized `table`.

    Unlike `repartition_for_fanout`, this still allows broadcast joins and skew join splitting.
    The setting is session-wide, so these contexts may be nested but should not run concurrently.
    """
    conf = table.sparkSession.conf
    original_partitions = get_shuffle_partitions(table)
    conf.set(
        _SHUFFLE_PARTITIONS_KEY, choose_partition_count(table, times * table.count())
    )
    try:
        yield
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def repartition_for_fanout(rows: DataFrame, *keys: str, becoming: int = 0) -> DataFrame:
    """Hash-partition `rows` by `keys` ahead of a step that multiplies the row count.

    Adaptive query execution (AQE) sizes a stage by its input, so it would coalesce a small input
    into one task regardless of fan-out. An explicit partition count prevents that. Pass the
    expected output row count as `becoming` to target about `TASK_ROWS` rows per partition.
    """
    return rows.repartition(choose_partition_count(rows, becoming), *keys)


def allow_skew_join_split(table: DataFrame) -> DataFrame:
    """Prepare an aggregated or windowed `table` for a join whose other side may be skewed.

    Spark only splits a skewed join when both sides come directly from a shuffle. A table already
    partitioned by the join key skips that shuffle, so all rows of a hot key would go to one task.
    Coalescing hides the partitioning from the planner without moving any data, and a small table
    can still be broadcast.
    """
    return table.coalesce(get_shuffle_partitions(table))


def fanout_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner join whose output is far larger than its input but has no hot keys."""
    return repartition_for_fanout(left, *keys).join(
        repartition_for_fanout(right, *keys).hint("merge"), list(keys)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    split_by: str,
    slice_rows: int = 256,
    store_sides: bool = False,
) -> DataFrame:
    """Run a many-to-many inner join, salting the hot keys.

    AQE skew handling misses keys with a small input but a large output. The left rows of each hot
    key are hashed on `split_by` into salt buckets of about `slice_rows` rows, and its right rows
    are replicated to every bucket. Set `store_sides` to materialize both salted sides eagerly,
    leaving only the join to be evaluated lazily.
    """
    keys = list(keys)
    hot_keys = allow_skew_join_split(
        left.groupBy(*keys).count().filter(f"count > {slice_rows}")
    )
    num_salts_expr = f"coalesce(count DIV {slice_rows} + 1, 1)"
    salted = left.join(hot_keys, keys, "left").selectExpr(
        *left.columns, f"pmod(xxhash64({split_by}), {num_salts_expr}) AS slice"
    )
    replicated = right.join(hot_keys, keys, "left").selectExpr(
        *right.columns, f"explode(sequence(0L, {num_salts_expr} - 1)) AS slice"
    )
    if store_sides:
        salted = materialize(salted)
        replicated = materialize(replicated)
    return fanout_join(salted, replicated, [*keys, "slice"]).drop("slice")


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, split_by: str
) -> DataFrame:
    """Left join potentially skewed `rows` to a lookup `table` with one row per `key`.

    Rows are salted by the hash of `split_by`, and each lookup row is replicated to the salts
    present for its key. `rows` is read twice, so it should be materialized.
    """
    salt_expr = f"pmod(xxhash64({split_by}), {get_shuffle_partitions(rows)})"
    salted = rows.selectExpr("*", f"CAST({salt_expr} AS INT) AS salt")
    replicated = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
