import pytest

from basketlens.llm import minhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    brute_force_components,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_minhash_approximates_jaccard_similarity(spark):
    text = generate_text(1, 1500)
    pairs = [
        (text, apply_random_edits(text, edits, edits))
        for edits in (0, 10, 40, 100, 300)
    ]
    pairs += [
        (text, generate_text(2, 1500)),
        (None, ""),
        (" ", "word"),
        ("Two words", "two  words"),
    ]
    signatures = [minhash.compute_signature(name) for name in ("one", "other")]
    pairs_df = create_df(spark, pairs, "one STRING, other STRING")
    for left, right, estimate in collect_sorted_rows(
        pairs_df.select("*", minhash.estimate_jaccard(*signatures))
    ):
        exact = jaccard(shingles(left), shingles(right))
        assert estimate == pytest.approx(exact, abs=0.13 if 0 < exact < 1 else 0)


@pytest.mark.parametrize("slice_rows", [4, 512])
def test_clusters_match_brute_force(spark, small_batches, slice_rows):
    shared_prefix = generate_text(0, 60)
    base_words = generate_text(9, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{shared_prefix} {generate_text(seed, 30)}" for seed in range(1, 15)),
    ]
    texts += [
        apply_random_edits(generate_text(20 + n % 3, 200), n, n % 7) for n in range(60)
    ]
    # The two slices score exactly 0.8 and just below against the full text, and far less as a pair.
    texts += [
        " ".join(words) for words in (base_words, base_words[:84], base_words[21:])
    ]
    shingle_sets = list(map(shingles, texts))
    components = brute_force_components(
        range(len(texts)), lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    docs = create_documents_df(
        spark, [*enumerate(texts), (30, texts[30]), (None, texts[30])]
    )
    expected = [*components.items(), (30, components[30]), (None, None)]
    assert_rows_equal(
        minhash.cluster_near_duplicates(docs, slice_rows=slice_rows), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.cluster_near_duplicates(create_documents_df(spark, [])).count() == 0
