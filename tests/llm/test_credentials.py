"""All credentials in this file are synthetic test data and grant no access."""

import random
import re
from string import ascii_letters, digits

from basketlens.llm import credentials
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, collect_records

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
CREDENTIAL_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, regex, group, min_length) in enumerate(CREDENTIAL_RULES)
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def generate_fake_token(seed: int) -> str:
    return "glpat-7" + "".join(
        random.Random(seed).choices(ascii_letters + digits, k=20)
    )


def test_base_spans_match_regex_reference(spark):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ]
    fragments += ["😀", "é", "AKIA", "ABCDEFG", "0123abcd", "9f", "x", "password="]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=90)) for _ in range(300)),
    ]
    texts += [
        "é 0123456789abcdef" * 700,
        "AKIA" + "7" * 13,
        "AKIA" + "7" * 14,
        "f" * 200_000,
    ]
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]
    actual = [
        (
            row["doc_id"],
            [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"]],
        )
        for row in collect_records(credentials.scan(create_documents_df(spark, rows)))
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, reference_spans(t or "")) for n, t in rows), key=str
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    example_token, private_token, forked_token = (
        generate_fake_token(seed) for seed in range(3)
    )
    rows = [
        (n, f"see {example_token} or token = {example_token}", f"owner {n}")
        for n in range(3)
    ]
    rows += [(n, f"use {private_token}", None) for n in range(10, 30)]
    rows += [
        (40, forked_token, "a"),
        (41, forked_token, "b"),
        (50, "glpat-" + "x" * 20 + "1", "a"),
    ]
    rows += [(60, "password: changeme-123456", "a")]
    fields = ("kind", "verdict", "owners", "repositories")
    spans_by_doc = {
        row["doc_id"]: [tuple(map(span.get, fields)) for span in row["spans"]]
        for row in collect_records(credentials.scan(create_documents_df(spark, rows)))
    }
    assert spans_by_doc[0] == [("assign", "example", 3, 3)]
    assert spans_by_doc[10] == [("vendor", "live", 1, 20)]
    assert spans_by_doc[40] == [("vendor", "live", 2, 2)]
    assert spans_by_doc[50] == []
    assert spans_by_doc[60] == [("assign", "placeholder", 1, 1)]


def test_detects_additional_secret_types(spark):
    blob = "".join(random.Random(4).choices(ascii_letters + digits, k=40))
    texts = {
        "jwt": f"eyJ{blob[:12]}.{blob[12:24]}.{blob[24:]}",
        "private_key": f"-----BEGIN TEST PRIVATE KEY-----\n{blob}\n-----END TEST PRIVATE KEY-----",
        "url_password": f"db://admin:{blob[:20]}@host.invalid/",
        "random": f"key {blob}",
    }
    for row in collect_records(
        credentials.scan(create_documents_df(spark, list(enumerate(texts.values()))))
    ):
        assert row["spans"][0]["kind"] == list(texts)[row["doc_id"]]


def test_empty_input_returns_no_rows(spark):
    assert credentials.scan(create_documents_df(spark, [])).count() == 0
