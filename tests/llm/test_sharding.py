import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketlens.llm import sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import create_df, collect_sorted_rows


def test_largest_differencing_matches_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(
        sharding.partition_by_largest_differencing(sizes, 2), sizes
    ).tolist() == [16, 14]
    assert np.bincount(
        sharding.partition_by_largest_differencing(sizes, 3), sizes
    ).tolist() == [11, 11, 8]
    assert sharding.partition_by_largest_differencing([3, 3], 8).tolist() == [0, 1]


def test_largest_differencing_balances_better_than_greedy():
    sizes = random.Random(1).choices(range(10**4, 10**6), k=500)
    greedy_loads = np.zeros(8)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert 10 * np.ptp(
        np.bincount(sharding.partition_by_largest_differencing(sizes, 8), sizes)
    ) < np.ptp(greedy_loads)


@pytest.mark.parametrize("giant", [0, 60_000, 1_000_000])
def test_balances_shards_with_skewed_group_sizes(spark, giant):
    sizes = [giant, *random.Random(2).choices(range(1, 1000), k=3000)]
    items = create_df(spark, list(enumerate(sizes)), "item BIGINT, size BIGINT")
    assignments = collect_sorted_rows(sharding.balance_shards(items, 8, pool_items=200))
    assert [item for item, _ in assignments] == list(range(len(sizes)))
    loads = np.sort(np.bincount([shard for _, shard in assignments], sizes))
    if giant > sum(sizes) / 8:
        assert loads[-1] == giant
        loads = loads[:-1]
    assert np.ptp(loads) < 0.001 * loads.mean()


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 150, n % 150) for n in range(400)),
        *["copy"] * 200,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "copy")]
    assignments = collect_sorted_rows(
        sharding.assign_shards(create_documents_df(spark, rows), 8, pool_items=40)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    shards_by_checksum = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for _, _, checksum, shard, slot in assignments:
        shards_by_checksum[checksum].add(shard)
        slots_by_shard[shard].append(slot)
    assert all(len(shards) == 1 for shards in shards_by_checksum.values()) and set(
        slots_by_shard
    ) == set(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_write_shards_round_trips_all_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "another"),
        (None, "no id"),
    ]
    docs = create_documents_df(spark, rows)
    sharding.write_shards(docs, sharding.assign_shards(docs, 3), tmp_path / "shards")
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(collect_sorted_rows(written.select("doc_id", "text"))) == Counter(
        rows
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(create_documents_df(spark, []), 8).count() == 0
