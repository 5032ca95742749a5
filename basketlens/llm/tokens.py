"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketlens.llm.texts import iter_text_batches

# Storage format of token IDs in a BINARY column.
TOKEN_DTYPE = np.dtype("<u4")

_BATCH_BYTES = 48_000_000
_WORDS_PER_CALL = 100

# UTF-8 bytes that cannot start a whitespace character.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `eos_token_id` is appended to each document, so a null or empty text yields only that token.
    Only documents longer than `max_length` tokens are split, and every piece after the first is
    full length. The tokenizer file is read on the driver and sent to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so extra threads would only add per-thread caches.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_byte_lengths = _get_token_byte_lengths(tokenizer)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_batches(
                pc.fill_null(batch["text"], ""), _BATCH_BYTES
            ):
                token_ids, end_offsets = _encode(
                    tokenizer, token_byte_lengths, texts.cast(pa.string())
                )
                lengths = np.diff(end_offsets, prepend=0) + 1
                yield _split_into_pieces(
                    doc_ids,
                    np.insert(token_ids, end_offsets, eos_token_id),
                    lengths,
                    max_length,
                )
                doc_ids = doc_ids[len(texts) :]

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        tokenize_partition,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by token ID.

    Return None unless the tokenizer always splits before a space that is followed by a word.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_space_tokens = any(
        " " in token.content or token.lstrip or token.rstrip
        for token in added_tokens.values()
    )
    if not is_supported or has_space_tokens or tokenizer.normalizer is not None:
        return None
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    token_byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return token_byte_lengths


def _encode(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray | None, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of all texts and each text's end offset.

    With `token_byte_lengths`, each distinct word is encoded only once, which is several times faster.
    """
    if token_byte_lengths is None:
        return _encode_full_texts(tokenizer, texts)
    offsets, data = _get_offsets_and_data(texts)
    is_boundary = _find_word_starts(data)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = _array_from_buffers(pa.string(), word_offsets, data).dictionary_encode()
    encoded = _encode_words(tokenizer, token_byte_lengths, words.dictionary)
    id_offsets, id_bytes = _get_offsets_and_data(encoded.take(words.indices))
    return (
        id_bytes.view(TOKEN_DTYPE),
        id_offsets[np.searchsorted(word_offsets, offsets[1:])] // TOKEN_DTYPE.itemsize,
    )


def _encode_words(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return each word's token IDs.

    Words that start at a guaranteed token boundary are concatenated to reduce tokenizer calls.
    """
    offsets, data = _get_offsets_and_data(words)
    joins_previous = _find_word_starts(data)[offsets] & (np.diff(offsets, append=0) > 1)
    joins_previous[::_WORDS_PER_CALL] = False
    token_ids, _ = _encode_full_texts(
        tokenizer, _array_from_buffers(pa.string(), offsets[~joins_previous], data)
    )
    return _to_binary_array(
        np.searchsorted(
            np.cumsum(token_byte_lengths[token_ids]), offsets, side="right"
        ),
        token_ids,
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, end_offsets = array("I"), []
    for text in texts:
        token_ids.extend(
            tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[0].ids
        )
        end_offsets.append(len(token_ids))
    return np.asarray(token_ids, TOKEN_DTYPE), np.array(end_offsets)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including the end offset, marking spaces that precede a word."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & _IS_WORD_START_BYTE[data[1:]]
    return is_word_start


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    doc_index = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * max_length
    start = np.maximum(end - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": _to_binary_array(np.append(0, np.cumsum(end - start)), token_ids),
        }
    )


def _to_binary_array(offsets: np.ndarray, token_ids: np.ndarray) -> pa.Array:
    return _array_from_buffers(
        pa.binary(),
        offsets * TOKEN_DTYPE.itemsize,
        token_ids.astype(TOKEN_DTYPE, copy=False),
    )


def _array_from_buffers(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to 0, and the data bytes of an Arrow string or binary array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
