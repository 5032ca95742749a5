import io
import random
import re
from contextlib import redirect_stdout

import pytest
import xxhash

from basketlens.llm import linking, simhash
from basketlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    brute_force_components,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    set_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def test_fingerprints_match_reference_implementation(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(1, 5), generate_text(2, 700)])
    )
    result_df = simhash.fingerprint_documents(create_documents_df(spark, rows))
    assert_rows_equal(
        result_df, [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("slice_rows", [5, 512])
def test_components_match_brute_force(spark, small_batches, slice_rows):
    rng = random.Random(1)
    fingerprints = [0, 0, 0b1111, 0b11111 << 59]
    for _ in range(150):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            rng.choice([*fingerprints[-20:], rng.getrandbits(64)]) ^ flip_mask
        )
    fingerprints.append(1 << 3)
    indices = range(len(fingerprints))
    component_ids = brute_force_components(
        indices, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    doc_ids = [*indices[:-1], None]
    expected = [
        (doc_ids[i], to_signed_int64(fingerprints[i]), component_ids[i])
        for i in [*indices, 2]
    ]
    fingerprints_df = create_df(spark, expected, "doc_id BIGINT, fingerprint BIGINT")
    assert 10 < len(set(component_ids.values())) < 100
    assert_rows_equal(
        simhash.assign_component_ids(fingerprints_df, slice_rows=slice_rows), expected
    )


@pytest.mark.parametrize("prints", [0, 10**3, 10**6, 10**9, 10**11])
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(prints):
    masks = simhash.build_block_masks(simhash.choose_block_count(prints, 4), 4)
    rng = random.Random(2)
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)
    assert prints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 10


def test_large_cluster_scales_linearly_and_keeps_leaf_nodes(spark, monkeypatch):
    tile_sizes = []
    original_spanning_links = linking._spanning_links

    def spy_spanning_links(tiled_df, make_predicate):
        tile_sizes.extend(
            size for _, size in collect_sorted_rows(tiled_df.groupBy("tile").count())
        )
        return original_spanning_links(tiled_df, make_predicate)

    def make_similarity_predicate(values):
        """Return a predicate matching positive IDs to each other and any ID to its negation."""
        ids = values.to_numpy()
        return lambda a, b: (ids[a] > 0) & (ids[b] > 0) | (ids[a] == -ids[b])

    monkeypatch.setattr(linking, "_spanning_links", spy_spanning_links)
    members_df = spark.range(-9, 10_000).selectExpr("1L AS bucket", "id")
    components_df = linking.find_near_duplicate_components(
        members_df,
        lambda df: df.withColumn("value", df.id),
        make_similarity_predicate,
        slice_rows=50,
    )
    assert collect_sorted_rows(components_df.groupBy("root").count().drop("root")) == [
        (10_008,)
    ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 4 * 10_000


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = generate_text(3, 3000)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 1)),
        (9, text.upper()),
        (3, generate_text(4, 50)),
    ]
    rows += [rows[-1], (7, None), (8, ""), (None, generate_text(5, 50))]
    docs_df = create_documents_df(spark, rows)
    deduped_df = simhash.without_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [rows[1], rows[3], (7, None), rows[-1]]
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_null_and_duplicate_ids_do_not_drop_clusters(spark, set_conf, broadcast_bytes):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    a, b, c, d, e = (generate_text(seed, 50) for seed in range(5))
    expected = [(1, a), (2, b), (2, c), (None, d), (None, e)]
    duplicates = [(2, a), (3, b), (None, c), (None, d), (1, a)]
    deduped_df = simhash.without_near_duplicates(
        create_documents_df(spark, duplicates + expected)
    )
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_texts_are_shuffled_once(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = materialize(
        create_documents_df(spark, [(n, generate_text(n, 20)) for n in range(30)])
    )
    with redirect_stdout(io.StringIO()) as plan:
        simhash.without_near_duplicates(docs_df).explain()
    assert plan.getvalue().count("Exchange") == 2, plan.getvalue()


def test_empty_input_returns_no_rows(spark):
    assert simhash.without_near_duplicates(create_documents_df(spark, [])).count() == 0
