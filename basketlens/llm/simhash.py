"""Near-duplicate detection with SimHash (Charikar, 2002) and blocking (Manku et al., 2007).

The 64 bits are split into `b` blocks. By the pigeonhole principle, fingerprints that differ in at
most `d` bits match on `b - d` whole blocks, so they share a bucket for at least one combination of
blocks. Candidate pairs in each bucket are verified by Hamming distance. There are no false
negatives, and identical fingerprints are processed once regardless of how many documents share them.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from basketlens.llm.linking import (
    SLICE_ROWS,
    SimilarityPredicate,
    find_near_duplicate_components,
)
from basketlens.llm.texts import hash_shingles, iter_utf8_bytes
from basketlens.operators.parallel import salted_lookup_join, allow_skew_join_split
from basketlens.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Shuffling a row costs about as much as this many comparisons within a bucket.
_COMPARISONS_PER_ROW = 2

# Composite key that distinguishes documents with null or duplicate IDs. Null IDs sort last.
_ROW_KEY_EXPRS = [
    "doc_id IS NULL AS unnamed",
    "coalesce(doc_id, 0) AS id",
    "xxhash64(text) AS digest",
]


def compute_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a BIGINT SimHash from the bits that are set in over half of the shingle hashes.

    A null text, or one without words, has fingerprint 0.
    """

    @arrow_udf("BIGINT")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
        for row, text_bytes in enumerate(iter_utf8_bytes(texts)):
            hashes = hash_shingles(text_bytes, shingle_words)
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, dtype=np.uint32)
            )
            majority_bits[row] = bit_counts > len(hashes) // 2
        return pa.array(np.packbits(majority_bits).view(np.int64))

    return simhash_udf(text).alias("fingerprint")


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the `doc_id` and `fingerprint` of each row."""
    return docs.select("doc_id", compute_fingerprint("text", shingle_words))


def assign_component_ids(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add `component_id`, the minimum `doc_id` in each connected component of near duplicates.

    Rows with a null `doc_id` are linked like any other, but never supply the component ID.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    roots = materialize(
        _find_fingerprint_roots(fingerprints, "doc_id", max_distance, slice_rows)
    )
    component_ids = roots.groupBy("root").agg(expr("min(lowest) AS component_id"))
    component_lookup = roots.join(allow_skew_join_split(component_ids), "root").select(
        "fingerprint", "component_id"
    )
    joined = salted_lookup_join(
        fingerprints, component_lookup, "fingerprint", split_by="doc_id"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the lowest ID and all columns.

    Duplicates are determined by text only. Dissimilar texts that share an ID are all kept, and a
    row with a null ID is kept only if none of its duplicates has an ID. Texts without words are
    duplicates of each other.
    """
    fingerprints = docs.select(
        *map(expr, _ROW_KEY_EXPRS), compute_fingerprint("text", shingle_words)
    )
    roots = _find_fingerprint_roots(
        fingerprints, "struct(unnamed, id, digest)", max_distance, SLICE_ROWS
    )
    canonical_keys = materialize(
        roots.groupBy("root").agg(expr("min(lowest) AS first")).select("first.*")
    )
    # Top-level key columns, unlike a struct, let the join and deduplication share one text shuffle.
    return (
        docs.selectExpr(*_ROW_KEY_EXPRS, "struct(*) AS document")
        .join(canonical_keys, canonical_keys.columns, "semi")
        .dropDuplicates(canonical_keys.columns)
        .select("document.*")
    )


def choose_block_count(num_distinct_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost block count. More blocks mean more buckets but fewer collisions."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"a distance must be from 0 to {FINGERPRINT_BITS - 1} bits, not {max_distance}"
        )

    def estimate_cost(num_blocks: int) -> float:
        collisions = num_distinct_fingerprints / 2 ** (
            FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
        )
        return math.comb(num_blocks, max_distance) * (_COMPARISONS_PER_ROW + collisions)

    return min(range(max_distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)


def build_block_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Build a signed 64-bit mask for each combination that omits `max_distance` blocks."""
    bits = [
        *(1 << bit for bit in range(FINGERPRINT_BITS - 1)),
        -(1 << FINGERPRINT_BITS - 1),
    ]
    block_masks = [sum(bits[block::num_blocks]) for block in range(num_blocks)]
    return [
        sum(selected)
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]


def _find_fingerprint_roots(
    fingerprints: DataFrame, key: str, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return each distinct `fingerprint`, its minimum `key` as `lowest`, and its component `root`."""
    nodes, metrics = materialize_with_metrics(
        fingerprints.groupBy(expr("fingerprint AS id")).agg(
            expr(f"min({key}) AS lowest")
        ),
        nodes="count(*)",
    )
    masks = build_block_masks(
        choose_block_count(metrics["nodes"], max_distance), max_distance
    )
    node_masks = nodes.selectExpr(
        "id", f"explode(array({', '.join(f'{m}L' for m in masks)})) AS mask"
    )
    buckets = node_masks.selectExpr("xxhash64(mask, id & mask) AS bucket", "id")

    def build_hamming_predicate(values: pa.Array) -> SimilarityPredicate:
        bits = values.to_numpy().view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(bits[left] ^ bits[right])
            <= max_distance
        )

    roots = find_near_duplicate_components(
        buckets,
        lambda df: df.selectExpr("*", "id AS value"),
        build_hamming_predicate,
        slice_rows,
    )
    return nodes.join(roots, "id", "left").selectExpr(
        "id AS fingerprint", "lowest", "coalesce(root, id) AS root"
    )
