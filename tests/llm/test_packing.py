import os
import random
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketlens.llm import packing, recipe
from basketlens.llm.bin_completion import (
    pack_best_fit_decreasing,
    pack_by_bin_completion,
    compute_bin_lower_bound,
)
from basketlens.llm.tokens import TOKEN_DTYPE, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_records,
)
from tests.support import assert_rows_equal, create_df


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def reference_chunks(tokenizer_path: str, rows, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        ):
            start = max(end - max_length, 0)
            token_bytes = np.array(ids[start:end], TOKEN_DTYPE).tobytes()
            pieces.append((doc_id, piece_index, start, end - start, token_bytes))
    return pieces


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30) | st.integers(5, 14), max_size=10),
    st.sampled_from([7, 10**6]),
)
def test_bin_completion_is_valid_and_optimal_with_enough_steps(lengths, steps):
    bins = pack_by_bin_completion(lengths, 30, steps)
    min_bins = brute_force_min_bins(lengths, 30)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        sum(items) <= 30 for items in bins
    )
    assert (
        compute_bin_lower_bound(lengths, 30)
        <= min_bins
        <= len(bins)
        <= len(pack_best_fit_decreasing(lengths, 30))
    )
    assert steps == 7 or len(bins) == min_bins


@pytest.mark.parametrize("seed", range(8))
def test_bin_completion_finds_perfect_packing_missed_by_best_fit(seed):
    rng, lengths = random.Random(seed), []
    for _ in range(8):
        first = rng.randint(380, 490)
        second = rng.randint(257, 275)
        lengths += [first, second, 1024 - first - second]
    assert (
        len(pack_by_bin_completion(lengths, 1024, 10**6))
        == 8
        < len(pack_best_fit_decreasing(lengths, 1024))
    )


@pytest.mark.parametrize("steps", [0, 30, 300, 3000])
def test_step_limited_search_preserves_all_items(steps):
    lengths = random.Random(steps).choices(range(150, 500), k=300)
    assert sorted(chain(*pack_by_bin_completion(lengths, 1024, steps))) == sorted(
        lengths
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, small_batches, vocabulary):
    fragments = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "'s",
        "'",
    ]
    fragments += ["a", "é", "1", "…", "<|endoftext|>", "я", "😀"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(200)),
    ]
    texts += [*[None] * 40, " a" * 15, " a" * 16]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    assert_rows_equal(
        tokenize_into_pieces(create_documents_df(spark, rows), tokenizer_path, 2, 16),
        reference_chunks(tokenizer_path, rows, 16),
    )


def test_packing_is_near_optimal_and_preserves_all_pieces(spark):
    rng = random.Random(2)
    rows = [(n % 500, generate_text(n % 500, rng.randrange(300))) for n in range(600)]
    packed = packing.pack_pieces(
        recipe.tokenize_documents(create_documents_df(spark, rows)),
        1024,
        pool_pieces=400,
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(packing.assemble_sequences(packed))
    }
    pieces = collect_records(packed)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        assert sequences[piece["sequence_id"]][4 * piece["offset"] :].startswith(
            piece["ids"]
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    lower_bound = compute_bin_lower_bound([piece["length"] for piece in pieces], 1024)
    assert (
        max(sequence_lengths.values()) <= 1024
        and len(sequence_lengths) <= 1.01 * lower_bound
    )
    assert Counter(p["doc_id"] for p in pieces if p["piece"] == 0) == Counter(
        n for n, _ in rows
    )


def test_packing_plan_includes_checksums(spark):
    plan = recipe.build_packing_plan(create_documents_df(spark, [(1, None)]))
    assert_rows_equal(plan, [(1, 0, 0, 1, zlib.crc32(b"\2\0\0\0"), 0, 0)])
    assert recipe.build_packing_plan(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(create_df(spark, [(length,)], "length BIGINT"), 8)
