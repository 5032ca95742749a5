import re

import numpy as np

from basketlens.llm import quality
from basketlens.llm.decision_lists import Condition, Rule, learn_rules
from basketlens.llm.recipe import read_table
from basketlens.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def reference_statistics(text: str) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = text.split("\n")
    ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(word_pattern.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngrams.count(ngram) > 1
                for n in range(5)
            }
        ),
    )


def test_text_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<b>#1</b> & 5% | $*",
        "a " * 6,
        generate_text(1, 400, vocabulary=4),
    ]
    rows = list(enumerate(texts))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    actual = quality.compute_text_statistics(
        create_documents_df(spark, rows * 2)
    ).select("doc_id", *stat_cols)
    assert_rows_equal(
        actual,
        [(doc_id, *reference_statistics(text or "")) for doc_id, text in rows * 2],
    )


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    assert sorted({c.feature for c in rule.conditions} for rule in rules) in (
        [{"a"}, {"b", "c"}],
        [{"b", "c"}, {"a"}],
    )
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


def test_learns_no_rules_from_inseparable_examples():
    assert learn_rules({"a": np.ones(40)}, np.arange(40) % 2 == 0) == []
    assert learn_rules({"a": np.arange(40.0)}, np.ones(40, bool)) == []


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Condition(name, True, 0.5),))
        for name in ("symbols_per_word", "capital_share")
    ]
    clean_text = generate_text(2, 40)
    texts = [clean_text, clean_text.upper(), clean_text.upper().replace(" ", "# ")]
    texts += ["too short", f"{clean_text} {clean_text}", None]
    predictions = quality.apply_quality_rules(
        quality.compute_text_statistics(
            create_documents_df(spark, list(enumerate(texts)))
        ),
        rules,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            predictions.select("doc_id", "base_failed", "kept", "rule")
        )
    ] == [
        (False, True, None),
        (False, False, "capital_share > 0.5"),
        (False, False, "symbols_per_word > 0.5"),
        *[(True, False, None)] * 3,
    ]


def test_learns_no_rules_without_usable_labels(spark):
    labels = create_df(
        spark, [(1, None), (None, 0), (2, 0)], "doc_id BIGINT, quality INT"
    )
    for rows in ([], [(1, generate_text(1, 30))]):
        text_stats = quality.compute_text_statistics(create_documents_df(spark, rows))
        assert quality.fit(text_stats, labels) == []
        assert quality.apply_quality_rules(text_stats, []).filter(
            "kept"
        ).count() == len(rows)


def test_rules_generalize_to_held_out_documents(spark, market):
    text_stats = materialize(
        quality.compute_text_statistics(read_table(spark, market, "documents"))
    )
    labels = read_table(spark, market, "labels")
    predictions = quality.apply_quality_rules(
        text_stats, quality.fit(text_stats, labels.filter("doc_id % 3 > 0"))
    )
    held_out = predictions.join(labels.filter("doc_id % 3 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    keep_flags = held_out.selectExpr("quality", "CAST(kept AS INT) AS kept")
    keep_rates = dict(collect_sorted_rows(keep_flags.groupBy("quality").avg("kept")))
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.2
