"""MinHash signatures (Broder, 1997) and near-duplicate detection.

For each of 120 universal hash permutations, a signature stores 16 bits of the minimum hash over
the text's shingles. The fraction of matching positions in two signatures estimates their Jaccard
similarity.

After exact deduplication, near duplicates are found in three steps:

1. Signatures are bucketed by locality-sensitive hashing (LSH), using 24 bands of five hashes. A
   pair with similarity 0.8 shares a band with probability 0.9999.
2. Bucket members whose full signatures are similar enough form candidate clusters.
3. Only the texts in candidate clusters are fetched and linked by exact Jaccard similarity.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from basketlens.llm.linking import (
    SLICE_ROWS,
    SimilarityPredicate,
    find_near_duplicate_components,
)
from basketlens.llm.texts import hash_shingles, iter_utf8_bytes
from basketlens.operators.parallel import salted_lookup_join, allow_skew_join_split
from basketlens.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
NUM_BANDS = 24
HASHES_PER_BAND = 5
NUM_HASHES = NUM_BANDS * HASHES_PER_BAND

_HASH_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 512

# Pairs estimated up to this many standard errors below the threshold still get the exact check.
_MARGIN = 5

# Maximum number of 64-bit words in the broadcast bitmap of candidate ids (2 MB).
_BITMAP_WORDS = 1 << 18


def compute_signature(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the BINARY MinHash signature of a text, ignoring ASCII case.

    A text shorter than a shingle counts as one shingle. All texts without words share a signature.
    """
    coefficients = np.array(
        [[xxhash.xxh32_intdigest(b"", seed)] for seed in range(2 * NUM_HASHES)],
        np.uint32,
    )
    multipliers = coefficients[:NUM_HASHES] | np.uint32(1)
    offsets = coefficients[NUM_HASHES:]

    @arrow_udf("BINARY")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        min_hashes = np.full(
            (len(texts), NUM_HASHES), np.iinfo(np.uint32).max, np.uint32
        )
        for row, content in zip(min_hashes, iter_utf8_bytes(texts)):
            hashes = hash_shingles(content, shingle_words).astype(np.uint32)
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE] + offsets
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return pa.array(
            [row.tobytes() for row in min_hashes.astype(_HASH_DTYPE)], pa.binary()
        )

    return compute_minhash(text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching positions in two signatures. Both must be non-null."""

    @arrow_udf("DOUBLE")
    def compute_match_ratio(
        left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        return pa.array(
            (
                _decode_signatures(left_signatures)
                == _decode_signatures(right_signatures)
            ).mean(axis=1)
        )

    return compute_match_ratio(left, right)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, the lowest id in its near-duplicate cluster.

    Clusters are the connected components of pairs with Jaccard similarity of at least `threshold`.
    Texts without words form one cluster, and rows with a null id belong to none. Different texts
    with the same id are treated as versions of one document, so their clusters are merged.
    """

    def make_approximate_predicate(signatures: pa.Array) -> SimilarityPredicate:
        min_hashes = _decode_signatures(signatures)
        min_estimate = threshold - _MARGIN * math.sqrt(
            threshold * (1 - threshold) / NUM_HASHES
        )
        return (
            lambda left, right: (min_hashes[left] == min_hashes[right]).mean(axis=1)
            >= min_estimate
        )

    def make_exact_predicate(texts: pa.Array) -> SimilarityPredicate:
        shingle_sets = [
            np.unique(hash_shingles(text, shingle_words))
            for text in iter_utf8_bytes(texts)
        ]
        return lambda left, right: np.array(
            [
                _jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
                for i, j in zip(left, right)
            ],
            bool,
        )

    def build_clusters() -> DataFrame:
        digest = expr(
            "if(doc_id IS NULL, NULL, unhex(sha2(coalesce(text, ''), 256))) AS digest"
        )
        hashed_docs = materialize(
            docs.select(
                "doc_id",
                digest,
                compute_signature("text", shingle_words).alias("value"),
            )
        )
        unique_docs = materialize(
            hashed_docs.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(expr("min(doc_id) AS id"), expr("any_value(value) AS value"))
        )
        signatures = unique_docs.drop("digest")
        candidates = find_near_duplicate_components(
            _explode_lsh_bands(signatures),
            lambda df: df.join(signatures, "id"),
            make_approximate_predicate,
            slice_rows,
        ).withColumnRenamed("root", "bucket")
        texts = docs.selectExpr("doc_id AS id", "text AS value")
        candidate_texts = materialize(_prefilter_by_ids(texts, candidates))
        components = find_near_duplicate_components(
            candidates,
            lambda df: df.join(candidate_texts, "id"),
            make_exact_predicate,
            slice_rows,
        )
        min_ids = allow_skew_join_split(
            components.groupBy("root").agg(expr("min(id) AS lowest"))
        )
        clusters = unique_docs.join(
            components.join(min_ids, "root"), "id", "left"
        ).selectExpr("digest", "coalesce(lowest, id) AS class_id")
        clustered_docs = salted_lookup_join(
            hashed_docs.drop("value"), clusters, "digest", split_by="doc_id"
        )
        return clustered_docs.select("doc_id", "class_id")

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def _explode_lsh_bands(signatures: DataFrame) -> DataFrame:
    band_bytes = HASHES_PER_BAND * _HASH_DTYPE.itemsize
    band_keys = (
        f"xxhash64({band}, substring(value, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(NUM_BANDS)
    )
    return signatures.selectExpr(
        f"explode(array({', '.join(band_keys)})) AS bucket", "id"
    )


def _prefilter_by_ids(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter by a bitmap of candidate ids to avoid shuffling other rows. May keep false positives."""
    word_index_sql = f"pmod(shiftright(xxhash64(id), 6), {_BITMAP_WORDS}) AS word"
    bit_mask_sql = "shiftleft(1L, CAST(xxhash64(id) & 63 AS INT))"
    bitmap = candidates.groupBy(expr(word_index_sql)).agg(
        expr(f"bit_or({bit_mask_sql}) AS bits")
    )
    with_bitmap = df.selectExpr("*", word_index_sql).join(broadcast(bitmap), "word")
    return with_bitmap.filter(f"bits & {bit_mask_sql} <> 0").select(*df.columns)


def _decode_signatures(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), _HASH_DTYPE).reshape(
        -1, NUM_HASHES
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    union_size = len(left) + len(right) - intersection_size
    return intersection_size / union_size if union_size else 1.0
