"""Quality filtering: two fixed rules, then a decision list learned from labelled documents."""

from collections import Counter
from collections.abc import Sequence
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from basketlens.llm.decision_lists import Rule, first_matching_rule_sql, learn_rules
from basketlens.llm.texts import iter_utf8_bytes, iter_word_ngrams

REPEAT_NGRAM_SIZE = 5
FAILS_BASE_FILTER = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Maximum number of labelled documents used to learn rules.
MAX_EXAMPLES = 50_000

# Features available to the rules, expressed as ratios to normalise for text length.
FEATURES = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}

# `word_chars` counts code points by excluding whitespace and UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": bytes(set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0))),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
}
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ]
)


class TextStatistics(NamedTuple):
    """Counts for a single text. Lines are split on line feeds, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `TextStatistics` columns, which are all 0 for null or empty text."""

    @arrow_udf(", ".join(f"{name} BIGINT" for name in TextStatistics._fields))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.int64()) for name in TextStatistics._fields])
        return pa.array(
            [_measure_text(text) for text in iter_utf8_bytes(texts)], struct_type
        )

    return docs.select("doc_id", compute_statistics("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


def fit(
    text_stats: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that predict `labels.quality` 0 for documents that pass the fixed rules.

    Labels other than 0 and 1 are ignored, and a document with both is treated as high quality.
    Returns an empty list unless both classes have examples.
    """
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    sample = (
        text_stats.filter(f"NOT ({FAILS_BASE_FILTER})")
        .join(labels_by_doc.agg(expr("max(quality) = 0 AS poor")), "doc_id")
        .selectExpr(
            "doc_id", "poor", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
        )
        .orderBy(expr("xxhash64(doc_id)"), *FEATURES)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in FEATURES}
    return learn_rules(features, sample["poor"].to_numpy())


def apply_quality_rules(text_stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed`, `kept`, and `rule` (the first learned rule that rejects the document)."""
    return (
        text_stats.withColumns({name: expr(sql) for name, sql in FEATURES.items()})
        .selectExpr(
            "*",
            f"{FAILS_BASE_FILTER} AS base_failed",
            f"{first_matching_rule_sql(rules)} AS rule",
        )
        .selectExpr(
            *text_stats.columns,
            "base_failed",
            "NOT base_failed AND rule IS NULL AS kept",
            "rule",
        )
    )


def _measure_text(text: bytes) -> TextStatistics:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    byte_class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return TextStatistics(
        n_words=len(words),
        n_distinct_words=len(set(words)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        **dict(zip(_BYTE_CLASSES, byte_class_counts.tolist())),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(iter_word_ngrams(words, REPEAT_NGRAM_SIZE))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), int) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_NGRAM_SIZE))))
