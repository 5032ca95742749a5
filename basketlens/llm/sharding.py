"""Size-balanced sharding that co-locates identical texts (Karmarkar and Karp, 1982).

A single task can run largest differencing on only a limited number of items, so the method is
applied recursively. Items are hash-partitioned into pools, each pool is split into one bundle per
shard, and the bundles become the next level's items. One pool is always passed on unbundled: its
small items correct imbalances that whole bundles cannot, such as skew from one very large group of
duplicates.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.operators.parallel import salted_lookup_join
from basketlens.operators.ranking import with_cumulative_offset
from basketlens.sources.scratch import materialize, materialize_with_metrics

ITEMS_PER_POOL = 16_384

_TEXT_BYTES_SQL = "CAST(coalesce(text, '') AS BINARY)"

# (total size, item indices)
Part = tuple[int, list[int]]


def assign_shards(
    docs: DataFrame, num_shards: int, pool_items: int = ITEMS_PER_POOL
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    Slots are contiguous from 0 within each shard. The size is the text's UTF-8 byte length plus one
    for a separator. The checksum lets shard readers verify a text. Null texts are treated as empty,
    and duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError(f"documents need at least one shard, not {num_shards}")
    doc_sizes = materialize(
        docs.selectExpr("doc_id", f"{_TEXT_BYTES_SQL} AS bytes").selectExpr(
            "doc_id",
            "length(bytes) + 1L AS size",
            "crc32(bytes) AS text_crc32",
            "xxhash64(bytes) AS item",
        )
    )
    group_sizes = doc_sizes.groupBy("item").agg(expr("sum(size) AS size"))
    group_shards = balance_shards(group_sizes, num_shards, pool_items)
    assignments = materialize(
        salted_lookup_join(doc_sizes, group_shards, "item", split_by="doc_id")
    )
    return with_cumulative_offset(
        assignments, "shard", "xxhash64(doc_id, item)", "doc_id", "1L"
    ).selectExpr("doc_id", "size", "text_crc32", "shard", "before AS slot")


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write `doc_id`, `slot` and `text` to new `shard=<n>` partitions, ordered by slot.

    `assignments` is the output of `assign_shards` for `docs`. Each shard spans multiple files so
    that tasks can write it in parallel.
    """
    join_key = "struct(doc_id, text_crc32) AS document"
    texts = docs.selectExpr("doc_id", "text", f"crc32({_TEXT_BYTES_SQL}) AS text_crc32")
    distinct_texts = texts.groupBy(expr(join_key)).agg(expr("max(text) AS text"))
    joined = assignments.selectExpr("*", join_key).join(distinct_texts, "document")
    sorted_rows = joined.select("doc_id", "shard", "slot", "text").orderBy(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(str(output_dir))


def balance_shards(
    items: DataFrame, num_shards: int, pool_items: int = ITEMS_PER_POOL
) -> DataFrame:
    """Assign each distinct BIGINT `item` to a `shard`, balancing total `size` across shards."""
    items, metrics = materialize_with_metrics(items, items="count(*)")
    num_pools = math.ceil(metrics["items"] / max(pool_items, 4 * num_shards))

    def assign_pool_to_shards(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("item")
        part_ids = partition_by_largest_differencing(
            pool["size"].to_pylist(), num_shards
        )
        return pa.table({"item": pool["item"], "shard": part_ids})

    def assign_pool_to_bundles(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("item")
        part_ids = partition_by_largest_differencing(
            pool["size"].to_pylist(), num_shards
        )
        _, first_indices, inverse = np.unique(
            part_ids, return_index=True, return_inverse=True
        )
        return pool.drop_columns("pool").append_column(
            "bundle", pool["item"].take(first_indices[inverse])
        )

    if num_pools <= 2:
        final_pool = items.selectExpr("*", "0 AS pool").groupBy("pool")
        return final_pool.applyInArrow(assign_pool_to_shards, "item BIGINT, shard INT")
    # Salt the hash per level; otherwise the unbundled items would always land in the same pool.
    pooled = items.selectExpr(
        "*",
        f"CAST(pmod(xxhash64(item, {metrics['items']}L), {num_pools}) AS INT) AS pool",
    )
    bundled = materialize(
        pooled.filter("pool > 0")
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(assign_pool_to_bundles, "item BIGINT, size BIGINT, bundle BIGINT")
        .union(pooled.filter("pool = 0").select("item", "size", "item"))
    )
    bundles = bundled.groupBy(expr("bundle AS item")).agg(expr("sum(size) AS size"))
    bundle_shards = balance_shards(bundles, num_shards, pool_items).withColumnRenamed(
        "item", "bundle"
    )
    return bundled.join(bundle_shards, "bundle").select("item", "shard")


def partition_by_largest_differencing(
    sizes: Sequence[int], num_parts: int
) -> np.ndarray:
    """Return the part index for each size, with the largest part numbered 0.

    Each item starts as a partition with one non-empty part. The two partitions with the largest
    spread are merged, pairing the largest parts with the smallest, until one partition remains.
    """
    empty_part = (0, [])
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        num_nonempty = min(len(left) + len(right), num_parts)
        descending = left + [empty_part] * (num_nonempty - len(left))
        ascending = [empty_part] * (num_nonempty - len(right)) + right[::-1]
        merged = sorted(
            map(_merge_parts, descending, ascending), key=lambda part: -part[0]
        )
        min_size = merged[-1][0] if num_nonempty == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], tiebreaker, merged))
    part_ids = np.zeros(len(sizes), np.int32)
    for part_id, (_, members) in enumerate(heap[0][2] if heap else []):
        part_ids[members] = part_id
    return part_ids


def _merge_parts(one: Part, other: Part) -> Part:
    """Merge two parts, extending the longer member list in place."""
    shorter, longer = sorted((one[1], other[1]), key=len)
    longer.extend(shorter)
    return one[0] + other[0], longer
