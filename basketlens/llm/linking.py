"""Clustering near duplicates within candidate buckets of any size.

Buckets are split into tiles to bound task memory. Each tile emits a spanning forest (at most one
edge per member) instead of all matching pairs, and already connected members are not compared.

A large bucket is usually dominated by one cluster of near duplicates. Comparing within random
slices of the bucket connects that cluster in linear time. To avoid missing edges, a second pass
compares only the members outside the bucket's largest component against all other members.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketlens.operators.components import connected_components
from basketlens.operators.parallel import (
    salted_lookup_join,
    allow_skew_join_split,
    repartition_for_fanout,
)
from basketlens.sources.scratch import materialize, materialize_with_metrics

# Takes two arrays of row indices and returns a boolean mask of the pairs that are similar.
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

SLICE_ROWS = 512


def find_near_duplicate_components(
    members: DataFrame,
    attach_values: Callable[[DataFrame], DataFrame],
    test_for: Callable[[pa.Array], SimilarityPredicate],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the connected component `root` of each `id` with a near duplicate in its `bucket`.

    `attach_values` adds the `value` for each row's `id`. `test_for` builds a similarity predicate
    from a batch of those values.
    """
    bucket_sizes = allow_skew_join_split(
        members.groupBy("bucket").count().filter("count > 1")
    )
    sized_members, metrics = materialize_with_metrics(
        members.join(bucket_sizes, "bucket"), sliced=f"count_if(count > {slice_rows:d})"
    )
    edges = _spanning_links(
        attach_values(_slice_buckets(sized_members, slice_rows)), test_for
    )
    components = materialize(connected_components(edges))
    if not metrics["sliced"]:
        return components
    member_roots = sized_members.filter(f"count > {slice_rows:d}").join(
        components, "id", "left"
    )
    member_roots = materialize(
        member_roots.selectExpr("bucket", "id", "coalesce(root, id) AS root")
    )
    tiled = attach_values(_build_comparison_tiles(member_roots, slice_rows)).selectExpr(
        "tile", "root AS id", "value"
    )
    root_mapping = connected_components(_spanning_links(tiled, test_for)).selectExpr(
        "id AS root", "root AS merged"
    )
    remapped = salted_lookup_join(components, root_mapping, "root", split_by="id")
    remapped = remapped.selectExpr("id", "coalesce(merged, root) AS root")
    return materialize(remapped.union(root_mapping).distinct())


def _slice_buckets(sized_members: DataFrame, slice_rows: int) -> DataFrame:
    """Assign one `tile` per small bucket, and split large buckets twice so their slices overlap."""
    split_pass_sql = f"explode(sequence(0, CAST(count > {slice_rows:d} AS INT))) AS way"
    slice_index_sql = f"pmod(xxhash64(bucket, way, id), ceil(count / {slice_rows:d}))"
    return sized_members.selectExpr("*", split_pass_sql).selectExpr(
        f"xxhash64(bucket, way, {slice_index_sql}) AS tile", "id"
    )


def _build_comparison_tiles(member_roots: DataFrame, slice_rows: int) -> DataFrame:
    """Build a `tile` pairing each slice outside the largest component with each slice of its bucket."""
    bucket_stats = (
        member_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(root, struct(count, root)) AS largest"),
            expr(f"ceil(max(count) / {slice_rows:d}) AS inside"),
            expr(f"ceil((sum(count) - max(count)) / {slice_rows:d}) AS outside"),
        )
    )
    slice_index_sql = "if(root = largest, outside + pmod(xxhash64(id), inside), pmod(xxhash64(id), outside))"
    paired_slices_sql = "sequence(0L, outside - 1 + if(root = largest, 0, inside))"
    return (
        member_roots.join(
            allow_skew_join_split(bucket_stats.filter("outside > 0")), "bucket"
        )
        .selectExpr(
            "*", f"{slice_index_sql} AS own", f"explode({paired_slices_sql}) AS other"
        )
        .selectExpr(
            "xxhash64(bucket, sort_array(array(own, other))) AS tile", "id", "root"
        )
    )


def _spanning_links(
    tiled: DataFrame, test_for: Callable[[pa.Array], SimilarityPredicate]
) -> DataFrame:
    """Return the (`id`, `other_id`) edges of a spanning forest of each `tile`'s similarity graph."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            ids = batch["id"].to_numpy()
            roots = ids[
                _find_component_roots(
                    batch["tile"].to_numpy(), ids, test_for(batch["value"])
                )
            ]
            yield pa.record_batch(
                {"id": roots[roots != ids], "other_id": ids[roots != ids]}
            )

    sorted_tiles = repartition_for_fanout(tiled, "tile").sortWithinPartitions(
        "tile", "id"
    )
    return sorted_tiles.mapInArrow(
        generate_edges, "id BIGINT, other_id BIGINT"
    ).distinct()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _find_component_roots(
    tile_ids: np.ndarray, ids: np.ndarray, is_similar: SimilarityPredicate
) -> np.ndarray:
    """Return each row's lowest connected row index, using union-find vectorised across all tiles."""
    left = np.arange(len(tile_ids))
    roots = np.maximum.accumulate(np.where(ids != np.roll(ids, 1), left, 0))
    rows_after = np.searchsorted(tile_ids, tile_ids, side="right") - left - 1
    for offset in range(1, rows_after.max(initial=0) + 1):
        left = left[rows_after[left] >= offset]
        candidates = left[roots[left] != roots[left + offset]]
        matches = candidates[is_similar(candidates, candidates + offset)]
        while len(matches):
            lower, higher = np.sort([roots[matches], roots[matches + offset]], axis=0)
            np.minimum.at(roots, higher, lower)
            while (roots != roots[roots]).any():
                roots = roots[roots]
            matches = matches[roots[matches] != roots[matches + offset]]
    return roots
