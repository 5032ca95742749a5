"""All names, addresses and numbers in this file are synthetic test data."""

import random
import re

import numpy as np
import pytest

from basketlens.llm import personal_data
from basketlens.llm.recipe import read_table
from basketlens.llm.weak_labels import fit_label_model
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, collect_records
from tests.support import assert_rows_equal


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


BASE_PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]

REDACTIONS = {
    "write to kim.9@mail.example.com, 😀 or 10.0.0.255!": "write to [EMAIL], 😀 or [IP]!",
    "\ufeff+4111 1111 1111 9\ufeff": "\ufeff[PHONE]\ufeff",
    "4111-1111-1111-1111 but 4111-1111-1111-1112": "[CARD] but 4111-1111-1111-1112",
    "Dear Maria Schmidt, call (415) 555-0132 today": "Dear [NAME], call [PHONE] today",
    "my ssn is 219-09-9999": "my ssn is [SSN]",
    "bank account DE89 3704 0044 0532 0130 00.": "bank account [IBAN].",
    "she lives at 12 Green Apple Street, Exampleton": "she lives at [ADDRESS], Exampleton",
    "contact kim [at] example [dot] org": "contact [EMAIL]",
    "a@b.cd é " * 600: "[EMAIL] é " * 600,
}
NON_PII_TEXTS = [
    "order 000-12-3456",
    "under the Apache License",
    "Und Und Und",
    "the Blue Mountains",
]


def test_base_spans_match_regex_reference(spark):
    fragments = ["1", "25", "256", "007", "4111", *"..- +()@", "a.b", "😀", "\n"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(300)]
    texts += ["".join(rng.choices(fragments[:9], k=150)) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS[:-1], "a@b.c_d@e.f+g@h.i", "1 " * 50_000]
    texts += ["1.2.3.99999999999 1.2.3.4.5.6.7.8"]
    docs = create_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    detections = collect_records(
        personal_data.detect_pii(docs, personal_data.fit(docs))
    )
    assert len(detections) == len(texts) + 1
    for row in detections:
        assert [
            (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"]
        ] == [
            (kind, *match.span())
            for kind, regex, is_valid in BASE_PII_RULES
            for match in re.finditer(regex, texts[row["doc_id"]] or "")
            if is_valid(match[0])
        ]
    assert {s["kind"] for row in detections for s in row["spans"]} >= {
        kind for kind, *_ in BASE_PII_RULES
    }


@pytest.mark.parametrize("learn_from_corpus", [False, True])
def test_redacts_pii_and_preserves_other_text(spark, market, learn_from_corpus):
    expected = REDACTIONS | {
        text: text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, "a" * 300_000 + "@"]
    }
    docs = create_documents_df(spark, list(enumerate(expected)))
    corpus = read_table(spark, market, "documents").filter(str(learn_from_corpus))
    model = personal_data.fit(docs.select("text").union(corpus.select("text")))
    redacted = personal_data.redact_pii(docs, model)
    assert redacted.columns == docs.columns
    assert_rows_equal(redacted.select("doc_id", "text"), enumerate(expected.values()))


def test_detects_no_additional_spans_in_pii_free_text(spark, market):
    docs = read_table(spark, market, "documents")
    detections = personal_data.detect_pii(docs, personal_data.fit(docs))
    assert detections.filter("exists(spans, s -> NOT s.base)").count() == 0


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = true_labels * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
    vote_patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    model = fit_label_model(vote_patterns, np.zeros(len(vote_patterns), int), counts)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert personal_data.detect_pii(docs, personal_data.fit(docs)).count() == 0
