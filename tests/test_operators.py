"""Test core operators against brute force, with thresholds low enough to cover every branch."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from basketlens.graph.neighbours import find_copurchase_neighbours
from basketlens.graph.similarity import find_similar_customer_pairs
from basketlens.graph.structure import compute_k_core
from basketlens.operators.components import connected_components
from basketlens.operators.parallel import salted_join, salted_lookup_join
from basketlens.operators.ranking import (
    with_cumulative_offset,
    with_global_rank,
    top_k_per_group,
)
from basketlens.operators.timelines import (
    flag_event_within_next_day,
    compute_prior_totals,
)
from tests.support import (
    assert_rows_equal,
    create_purchase_edges,
    create_df,
    collect_sorted_rows,
)

NOON = datetime(2025, 3, 8, 12)
TICK = timedelta(microseconds=1)


def make_staple_baskets():
    """Build baskets that mostly overlap only on three popular products, producing many ties."""
    rng = random.Random(1)
    return {
        user: dict.fromkeys(rng.sample(range(3), rng.randint(1, 3)), 1)
        | dict.fromkeys(rng.sample(range(10, 900), rng.randint(0, 8)), 1)
        for user in range(120)
    }


def make_dense_baskets():
    """Build baskets that each contain all but one of a large set of popular products."""
    rng = random.Random(2)
    return {
        user: dict.fromkeys(set(range(68)) - {rng.randrange(68)}, 1)
        for user in range(80)
    }


def make_popular_baskets(num_customers: int, num_products: int):
    """Build mostly distinct baskets of about six products each, where every product is popular."""
    rng = random.Random(num_products)
    baskets = {
        user: {
            p: rng.randint(1, 3)
            for p in range(num_products)
            if rng.random() < 6 / num_products
        }
        for user in range(num_customers)
    }
    return {user: basket for user, basket in baskets.items() if basket}


HUB_CASES = {
    "staples": make_staple_baskets(),
    "crowded": make_dense_baskets(),
    "40 popular": make_popular_baskets(500, 40),
    "200 popular": make_popular_baskets(700, 200),
}


@pytest.mark.parametrize("case", ["staples", "40 popular"])
def test_neighbours_with_hub_products_match_brute_force(spark, case):
    baskets, expected = HUB_CASES[case], []
    for user, basket in baskets.items():
        shared_counts = {
            other: [b[p] for p in basket if p in b] for other, b in baskets.items()
        }
        del shared_counts[user]
        ranked = sorted(
            (-sum(counts), other, len(counts))
            for other, counts in shared_counts.items()
        )
        ranked = [entry for entry in ranked if entry[2]]
        expected += [
            (user, o, n, -w, rank) for rank, (w, o, n) in enumerate(ranked[:4], 1)
        ]
    assert_rows_equal(
        find_copurchase_neighbours(
            create_purchase_edges(spark, baskets), 4, hub_size=14
        ),
        expected,
    )


def test_jaccard_threshold_is_inclusive(spark):
    baskets = {1: range(0, 5), 2: range(4, 10), 3: range(9, 15)}
    edges_df = create_purchase_edges(
        spark, {user: dict.fromkeys(ids, 1) for user, ids in baskets.items()}
    )
    assert_rows_equal(find_similar_customer_pairs(edges_df), [(1, 2, 1, 0.1)])


def test_salted_join_returns_all_matches_and_splits_hot_key(spark):
    left = [(0, i) for i in range(60)] + [(1, 0), (2, 0)]
    right = [(0, i) for i in range(7)] + [(1, 5), (3, 5)]
    joined_df = salted_join(
        create_df(spark, left, "key BIGINT, a BIGINT"),
        create_df(spark, right, "key BIGINT, b BIGINT"),
        ["key"],
        split_by="a",
        slice_rows=4,
    )
    assert_rows_equal(
        joined_df,
        [(key, a, b) for key, a in left for right_key, b in right if key == right_key],
    )
    assert (
        joined_df.filter("key = 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_salted_lookup_join_keeps_each_row_exactly_once(spark):
    rows = [(0, i) for i in range(40)] + [(1, 0), (1, 0), (2, None), (None, 3)]
    lookup_df = create_df(
        spark, [(0, "hot"), (1, "twice"), (9, "unused")], "key BIGINT, name STRING"
    )
    joined_df = salted_lookup_join(
        create_df(spark, rows, "key BIGINT, a BIGINT"), lookup_df, "key", split_by="a"
    )
    assert_rows_equal(
        joined_df, [(key, a, {0: "hot", 1: "twice"}.get(key)) for key, a in rows]
    )


def test_cumulative_offsets_are_contiguous(spark):
    rng = random.Random(5)
    rows = [(i % 2, rng.randint(-3, 3) << 61, i, rng.randrange(4)) for i in range(60)]
    df = create_df(spark, rows, "team INT, place BIGINT, id INT, size BIGINT")
    offsets = [sum(x[3] for x in rows if x[0] == row[0] and x < row) for row in rows]
    expected = [(*row, offset) for row, offset in zip(rows, offsets)]
    assert_rows_equal(
        with_cumulative_offset(df, "team", "place", "id", "size"), expected
    )


def test_global_ranks_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(item, item % 7) for item in range(200)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    ranked_df = with_global_rank(
        create_df(spark, rows, "item BIGINT, sold BIGINT"), "sold", "item"
    )
    assert_rows_equal(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_top_k_rejects_zero_k(spark):
    with pytest.raises(ValueError):
        top_k_per_group(spark.range(1), "id", "id", 0)


def test_components_of_chain_star_and_clique(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((100, leaf) for leaf in range(101, 150))]
    edges += [*combinations(range(200, 210), 2), (300, 301), (301, 300)]
    roots = collect_sorted_rows(
        connected_components(create_df(spark, edges, "id BIGINT, other_id BIGINT"))
    )
    assert all(node // 100 == root // 100 for node, root in roots)
    assert sorted(Counter(root for _, root in roots).values()) == [2, 10, 50, 100]


def test_k_core_prunes_entire_dangling_chain(spark):
    cycle = {1: {1: 3, 2: 1}, 2: {1: 1, 2: 1}}
    chain = {user: {user - 1: 1, user: 1} for user in range(3, 9)}
    core_df = compute_k_core(create_purchase_edges(spark, cycle | chain), min_degree=2)
    assert_rows_equal(core_df, [(1, 1, 3), (1, 2, 1), (2, 1, 1), (2, 2, 1)])


@pytest.mark.parametrize("same_time", [True, False])
def test_next_day_window_ends_after_exactly_24_hours(spark, same_time):
    day = timedelta(days=1)
    expected_by_delay = {
        -TICK: False,
        0 * TICK: same_time,
        TICK: True,
        day: True,
        day + TICK: False,
    }
    schema = "key BIGINT, ts TIMESTAMP_NTZ"
    df = create_df(
        spark, [(key, NOON) for key in range(len(expected_by_delay) + 1)], schema
    )
    events_df = create_df(
        spark,
        [(key, NOON + delay) for key, delay in enumerate(expected_by_delay)],
        schema,
    )
    flagged_df = flag_event_within_next_day(df, "ts", events_df, ["key"], same_time)
    assert_rows_equal(
        flagged_df.drop("ts"), enumerate([*expected_by_delay.values(), False])
    )


def test_prior_totals_include_only_strictly_earlier_rows(spark):
    rng = random.Random(4)
    rows = [
        (
            rng.randrange(2),
            NOON + timedelta(hours=6 * rng.randrange(12)),
            rng.randrange(3),
        )
        for _ in range(60)
    ]
    expected = []
    for key, ts in {(key, ts) for key, ts, amount in rows if amount}:
        prior_rows = [
            (row_ts, amount)
            for row_key, row_ts, amount in rows
            if row_key == key and row_ts < ts
        ]
        same_day_total = sum(
            amount for row_ts, amount in prior_rows if row_ts.date() == ts.date()
        )
        expected.append(
            (key, ts, same_day_total, sum(amount for _, amount in prior_rows))
        )
    activity_df = create_df(spark, rows, "key BIGINT, ts TIMESTAMP_NTZ, amount INT")
    assert_rows_equal(
        compute_prior_totals(activity_df, ["key"], ["amount"], "past", "amount > 0"),
        expected,
    )
