"""Hashed character n-gram features, stored as sparse text-to-word and word-to-bucket matrices."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUCKET_BITS = 20
NUM_BUCKETS = 1 << BUCKET_BITS
NGRAM_LENGTHS = range(3, 7)

_WORD_BATCH_SIZE = 20_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’“”„…"


@dataclass(frozen=True)
class Averages:
    """A sparse mean-pooling matrix. Row `i` averages over the next `counts[i]` indices in `columns`."""

    counts: np.ndarray
    columns: np.ndarray
    width: int

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return each row's mean of `values`, or 0 for an empty row."""
        return self._sums(values) / np.maximum(self.counts, 1)

    def back(self, values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `of`, distributing each row's value evenly across its columns."""
        return self.totals(values / np.maximum(self.counts, 1))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each column, sum the values of the rows that reference it."""
        totals = np.zeros(self.width, np.float32)
        np.add.at(
            totals, self.columns, np.repeat(values.astype(np.float32), self.counts)
        )
        return totals

    def restricted(self, column_mask: np.ndarray) -> tuple["Averages", np.ndarray]:
        """Return the submatrix selected by `column_mask` and the fraction of each row retained."""
        counts = self._sums(column_mask.astype(np.int32))
        columns = (np.cumsum(column_mask, dtype=np.int32) - 1)[
            self.columns[column_mask[self.columns]]
        ]
        return Averages(counts, columns, int(column_mask.sum())), counts / np.maximum(
            self.counts, 1
        )

    def _sums(self, values: np.ndarray) -> np.ndarray:
        is_nonempty = self.counts > 0
        starts = (np.cumsum(self.counts) - self.counts)[is_nonempty]
        sums = np.zeros(len(self.counts), values.dtype)
        sums[is_nonempty] = np.add.reduceat(
            values[self.columns], starts, dtype=values.dtype
        )
        return sums


def subword_bags(texts: pa.Array) -> tuple[Averages, Averages]:
    """Build matrices that average each text's words and each distinct word's n-gram buckets."""
    tokens = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    raw_words = tokens.flatten().dictionary_encode()
    words = pc.utf8_trim(
        pc.utf8_lower(raw_words.dictionary), _PUNCTUATION
    ).dictionary_encode()
    text_pooling = Averages(
        pc.list_value_length(tokens).to_numpy(),
        words.indices.take(raw_words.indices).to_numpy(),
        len(words.dictionary),
    )
    batch_starts = range(0, max(text_pooling.width, 1), _WORD_BATCH_SIZE)
    counts, buckets = zip(
        *(
            _hash_ngrams(words.dictionary.slice(start, _WORD_BATCH_SIZE))
            for start in batch_starts
        )
    )
    return text_pooling, Averages(
        np.concatenate(counts), np.concatenate(buckets), NUM_BUCKETS
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram count per `<word>` and the flattened buckets, including the whole word."""
    delimited = "".join(f"<{word}>" for word in words.to_pylist())
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    starts = np.cumsum(lengths) - lengths
    remaining_chars = np.repeat(starts + lengths, lengths) - np.arange(len(code_points))

    buckets = np.full((len(code_points), len(NGRAM_LENGTHS) + 1), -1, np.int32)
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        ngram_hashes = _mix_hash_bits(ngram_hashes + np.roll(code_points, 1 - length))
        if length in NGRAM_LENGTHS:
            column = NGRAM_LENGTHS.index(length)
            buckets[:, column] = np.where(
                remaining_chars >= length, _hash_to_bucket(ngram_hashes), -1
            )
    positional_hashes = _mix_hash_bits(
        _mix_hash_bits(
            code_points + (remaining_chars.astype(np.uint64) << np.uint64(32))
        )
    )
    buckets[starts, -1] = _hash_to_bucket(np.add.reduceat(positional_hashes, starts))
    counts = 1 + sum(np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS)
    return counts, buckets[buckets >= 0]


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
