"""Time-series lookback and lookahead operators that avoid sorting a key's full history.

A crawler or a front-page product can account for a third of the event log. To handle that skew,
each operator partitions by key and day, and only combines daily summary rows across days.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.functions.times import SECONDS_PER_DAY, days_between, time_bucket
from basketlens.operators.parallel import (
    allow_skew_join_split,
    repartition_for_fanout,
    union_all,
)


def flag_event_within_next_day(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    keys: Sequence[str],
    same_time: bool,
) -> DataFrame:
    """Add `followed`, true if an event with the same keys occurs up to 24 hours after `time_col`.

    `same_time` controls whether an event whose `ts` equals the row's timestamp counts. Only the
    last event of the row's day and the first of the next day affect the result, so each row joins
    to at most one daily summary.
    """
    day_expr = time_bucket("ts", SECONDS_PER_DAY)
    daily_bounds = (
        events.selectExpr(
            *keys,
            f"stack(2, {day_expr}, ts, NULL, {day_expr} - 1, NULL, ts) AS (day, today, tomorrow)",
        )
        .groupBy(*keys, "day")
        .agg(expr("max(today) AS last_today"), expr("min(tomorrow) AS first_tomorrow"))
    )
    comparison_op = ">=" if same_time else ">"
    followed_expr = f"last_today {comparison_op} {time_col} OR first_tomorrow <= {time_col} + INTERVAL 24 HOURS"
    return (
        df.selectExpr("*", f"{time_bucket(time_col, SECONDS_PER_DAY)} AS day")
        .join(allow_skew_join_split(daily_bounds), [*keys, "day"], "left")
        .selectExpr(*df.columns, f"({followed_expr}) IS TRUE AS followed")
    )


def join_nearest_event_within_day(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the `value` of the event with the same keys and the nearest `ts`.

    The result is null if no event is within 24 hours, and ties resolve to the smallest value.
    The only candidates are events on the same day, the last event of the previous day and the
    first event of the next day.
    """
    deduplicated_events = (
        events.groupBy(
            *keys, expr(f"{time_bucket('ts', SECONDS_PER_DAY)} AS day"), "ts"
        )
        .agg(expr("min(value) AS value"))
        .selectExpr(*keys, "day", "struct(ts, value) AS event")
    )
    boundary_events = (
        deduplicated_events.groupBy(*keys, "day")
        .agg(expr("min(event) AS opening"), expr("max(event) AS closing"))
        .selectExpr(
            *keys, "stack(2, day - 1, opening, day + 1, closing) AS (day, event)"
        )
    )
    timeline = union_all(
        [
            df.selectExpr(
                "*",
                f"{time_bucket(time_col, SECONDS_PER_DAY)} AS day",
                f"{time_col} AS moment",
            ),
            deduplicated_events.union(boundary_events).selectExpr(
                "*", "event.ts AS moment"
            ),
        ]
    )

    def build_adjacent_event_expr(direction: str) -> str:
        order_by = f"moment {direction}, event IS NULL ROWS UNBOUNDED PRECEDING"
        return f"last(event, true) OVER (PARTITION BY {', '.join(keys)}, day ORDER BY {order_by})"

    candidates_expr = "transform(sides, side -> struct(abs(side.ts - moment) AS gap, side.value AS value))"
    nearest_expr = f"array_min(filter({candidates_expr}, offer -> offer.gap <= INTERVAL 24 HOURS)).value"
    return (
        timeline.selectExpr(
            "*",
            f"array({build_adjacent_event_expr('ASC')}, {build_adjacent_event_expr('DESC')}) AS sides",
        )
        .filter("event IS NULL")
        .selectExpr(*df.columns, f"{nearest_expr} AS {output_col}")
    )


def compute_prior_totals(
    df: DataFrame,
    keys: Sequence[str],
    amount_cols: Collection[str],
    prefix: str,
    wanted: str,
    row_count: int = 0,
) -> DataFrame:
    """Return one row per key and `ts`, with each amount summed over strictly earlier rows.

    `<prefix>_<amount>` covers all prior history; `<prefix>_<amount>_today` covers the same day
    only. Only timestamps whose own summed amounts satisfy the SQL predicate `wanted` are returned.
    Pass the `row_count` of `df`, if known, to keep partitions small.
    """
    sum_exprs = [expr(f"sum({column}) AS {column}") for column in amount_cols]
    # The per-timestamp totals, running sums and daily totals all reuse one shuffle.
    bucketed = df.selectExpr("*", f"{time_bucket('ts', SECONDS_PER_DAY)} AS day")
    timestamp_totals = (
        repartition_for_fanout(bucketed, *keys, "day", becoming=row_count)
        .groupBy(*keys, "day", "ts")
        .agg(*sum_exprs)
    )

    def build_prior_sum_expr(
        column: str, partition_cols: Sequence[str], order_by: str
    ) -> str:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
        return f"sum({column}) OVER ({window}) - {column}"

    intraday_totals = timestamp_totals.selectExpr(
        "*",
        *(
            f"{build_prior_sum_expr(column, [*keys, 'day'], 'ts')} AS {prefix}_{column}_today"
            for column in amount_cols
        ),
    )
    daily_totals = timestamp_totals.groupBy(*keys, "day").agg(
        *sum_exprs, expr(f"bool_or({wanted}) AS needed")
    )
    prior_days_totals = daily_totals.selectExpr(
        *keys,
        "day",
        "needed",
        *(
            f"{build_prior_sum_expr(column, keys, 'day')} AS {column}"
            for column in amount_cols
        ),
    )
    filtered = intraday_totals.filter(wanted).drop(*amount_cols)
    return filtered.join(prior_days_totals.filter("needed"), [*keys, "day"]).selectExpr(
        *keys,
        "ts",
        *(f"{prefix}_{column}_today" for column in amount_cols),
        *(
            f"{column} + {prefix}_{column}_today AS {prefix}_{column}"
            for column in amount_cols
        ),
    )


def compute_gaps_in_days(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the `gap` in days between each pair of consecutive distinct timestamps per key."""
    partition_by = ", ".join(keys)
    timestamps = df.filter(f"{time_col} IS NOT NULL").select(*keys, time_col).distinct()
    bucketed = timestamps.selectExpr(
        "*", f"{time_bucket(time_col, SECONDS_PER_DAY)} AS day"
    )
    intraday_pairs = bucketed.selectExpr(
        *keys,
        f"lag({time_col}) OVER (PARTITION BY {partition_by}, day ORDER BY {time_col}) AS previous",
        time_col,
    )
    cross_day_pairs = (
        bucketed.groupBy(*keys, "day")
        .agg(expr(f"min({time_col}) AS earliest"), expr(f"max({time_col}) AS latest"))
        .selectExpr(
            *keys,
            f"lag(latest) OVER (PARTITION BY {partition_by} ORDER BY day)",
            "earliest",
        )
    )
    return (
        intraday_pairs.union(cross_day_pairs)
        .filter(f"previous < {time_col}")
        .selectExpr(*keys, f"{days_between('previous', time_col)} AS gap")
    )
