"""Tests for PII detection and redaction. All names, numbers, addresses and passwords are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from ticklane.llm import queries
from ticklane.llm.pii import fit_label_model, find_pii, fit_pii, redact_spans
from ticklane.llm.pii_candidates import _find_candidates

REDACTIONS = {
    "write to ann.lee@mail.example.com today": "write to [EMAIL] today",
    "write to ann [at] example [dot] org": "write to [EMAIL]",
    "😀 from 10.20.30.40, card 4111 1111 1111 1111": "😀 from [IP], card [CARD]",
    "call +1 (415) 555-0132 or phone 415-555-0199": "call [PHONE] or phone [PHONE]",
    "amex 378282246310005, ssn 219-09-9999": "amex [CARD], ssn [NATIONAL_ID]",
    "iban GB82 WEST 1234 5698 7654 32": "iban [IBAN]",
    "Dear John Smith, born 1980-02-03": "Dear [PERSON], born [BIRTH_DATE]",
    "lives at 12 Maple Grove Street, password=hunter2hunter": "lives at [ADDRESS], password=[CREDENTIAL]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "order 4111 1111 1111 1112 shipped on 2024-05-06",
    "build 300.1.2.999, colour=turquoise",
    "The Quick Brown Fox",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*REDACTIONS, *NON_PII_TEXTS] * 10
    return fit_pii(
        documents(
            spark,
            [f"{generate_text(seed, 5)} {text}" for seed, text in enumerate(texts)],
        )
    )


def reference_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"ab@._+- (019é",
                "1.2.3",
                "256",
                "a@b.c",
                "+1234567",
                "4111 1111 1111 1111",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        candidate[:3] for candidate in _find_candidates(text) if candidate[-1]
    ] == reference_base_spans(text)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < accuracy, true_labels, -true_labels) * (
        rng.random((40_000, 4)) < 0.8
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.personal_share == pytest.approx(0.3, abs=0.02)
    assert [*label_model.sensitivity, *label_model.specificity] == pytest.approx(
        [*accuracy, *accuracy], abs=0.03
    )


def test_redacts_pii_without_false_positives(spark, model):
    result = find_pii(documents(spark, [*REDACTIONS, *NON_PII_TEXTS]), model)
    redacted_docs = result.withColumn(
        "text", redact_spans(F.col("text"), F.col("spans"))
    )
    assert collect_column_by_id(redacted_docs, "text") == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_base_span_is_kept_regardless_of_classifier_score(spark, model):
    (spans,) = collect_column_by_id(
        find_pii(documents(spark, ["version 1.2.3.4"]), model, threshold=1.0), "spans"
    )
    assert [span[:4] for span in spans] == [("ip", 8, 15, True)]


def test_detects_pii_after_long_repeated_sequences(spark, model):
    texts = [f"{pattern * 200_000} | a@b.org" for pattern in ("a", "7", "1 ", "+1")]
    spans_per_doc = collect_column_by_id(
        find_pii(documents(spark, texts), model), "spans"
    )
    assert [[span[:3] for span in spans] for spans in spans_per_doc] == [
        [("email", len(t) - 7, len(t))] for t in texts
    ]


def test_edge_case_rows_and_empty_tables(spark):
    untrained_model = fit_pii(documents(spark, []))
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), *[(None, "John Smith a@b.org")] * 2]),
        "spans",
    )
    result = find_pii(docs, untrained_model).withColumn("spans", F.col("spans.kind"))
    assert collect_rows(result, "doc_id", "spans") == [
        (1, []),
        (2, []),
        (None, ["email"]),
        (None, ["email"]),
    ]
    assert find_pii(documents(spark, []), untrained_model).isEmpty()


def test_query_checksums_and_counts_match_reference_spans(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for row in queries.personal_data(spark, data_dir).join(docs, "doc_id").collect():
        expected = [":".join(map(str, span)) for span in reference_base_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(","))
