"""Executor-side helpers for words and shingles. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, so `split` uses ASCII whitespace and `lower` affects only A-Z."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_word_ngrams(words: Sequence[bytes], n: int) -> Iterator[tuple[bytes, ...]]:
    """Yield every sequence of `n` consecutive words."""
    return zip(*(words[offset:] for offset in range(n)))


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each lowercased word shingle, including duplicates.

    A text with fewer than `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(b" ".join, iter_word_ngrams(words, min(shingle_words, len(words))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def iter_text_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive whole texts in batches of about `batch_bytes` to bound task memory."""
    batch_ids = (
        np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // batch_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    for start, end in pairwise(boundaries):
        yield texts[start:end]
        pa.default_memory_pool().release_unused()
