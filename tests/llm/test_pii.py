"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from farehouse.llm import pii, queries
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows
from tests.support import assert_rows_equal

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SAMPLE_SECRET = "9f3c1b7e5d2a48c6b0e9d7f1a3c5e8b2d4f6a1c3"

REDACTION_CASES = {
    "😀 write to ann.lee@example.com or 203.0.113.7": "😀 write to [EMAIL] or [IP]",
    "card 4111 1111 1111 1111, call +1 (202) 555-0143.": "card [CARD], call [PHONE].",
    "visa 4111-1111-1111-1111 0127 737": "visa [CARD_AMONG_DIGITS] 0127 737",
    f'token = "{SAMPLE_SECRET}"': 'token = "[SECRET]"',
    "Dear Maria Schmidt, your SSN is 219-09-9999": "Dear [NAME], your SSN is [SSN]",
    "IBAN DE89 3704 0044 0532 0130 00; phone (202) 555-0143": "IBAN [IBAN]; phone [LOCAL_PHONE]",
    "x@203.0.113.7.example": "[EMAIL]",
}
NON_PII_TEXTS = [
    f"commit {SAMPLE_SECRET}",
    "order 4111111111111112",
    "version 300.1.2.3",
    "The New Park",
    "Ha Ha Ha",
    "Green Tea",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_base_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module", params=["untrained", "trained"])
def model(request, spark):
    texts = [
        f"{generate_text(n, 5)} {text} {generate_text(-n, 5)}"
        for n in range(30)
        for text in [*REDACTION_CASES, *NON_PII_TEXTS]
    ]
    return pii.train(
        documents(spark, list(enumerate(texts)) if request.param == "trained" else [])
    )


def test_base_spans_match_reference_regexes_on_random_texts(model):
    rng = random.Random(0)
    fragments = [
        *"0129.. -+(@a_é",
        "255",
        "256",
        "1.2.3",
        "007.",
        "4111111111111111",
        "a@b.c",
        "+1 202 555",
        "0" * 7,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)]
    actual = [
        [(s.kind, s.start, s.end) for s in spans if s.is_base]
        for spans in model.spans(pa.array(texts))
    ]
    assert actual == [find_base_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == BASE_PATTERNS.keys()


def test_long_repetitive_inputs_take_linear_time(model):
    texts = [
        f"{unit * 300_000} @ 1 Ab Cd"
        for unit in ("1", "a", "a.", "1-", "+1", "A", "Ab")
    ]
    assert model.spans(pa.array([*texts, "9" * 10_000 + ".1.1.1"])) == [[]] * 8


def test_redaction_replaces_only_pii(spark, model):
    rows = [*enumerate([*REDACTION_CASES, *NON_PII_TEXTS]), *edge_case_rows()]
    docs_df = documents(spark, rows)
    redacted_df = pii.redact(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(doc_id, REDACTION_CASES.get(text, text)) for doc_id, text in rows],
    )


def test_edge_case_rows_and_empty_tables_have_no_spans(spark, model):
    assert_rows_equal(
        pii.find_pii(documents(spark, edge_case_rows()), model).select("pii"),
        [([],)] * len(edge_case_rows()),
    )
    assert pii.find_pii(documents(spark, []), model).isEmpty()


def test_weak_supervision_recovers_reliabilities_and_learns_informative_feature():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.65, 0.8, 0.7, 0.9, 0.62])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 6)) < accuracy, 1, -1)
        * (rng.random((50_000, 6)) < 0.6)
    )
    counts = np.ones(len(votes))
    reliabilities, posteriors = pii.estimate_reliabilities(votes, counts)
    assert np.abs(reliabilities - accuracy).max() < 0.02
    assert np.mean((posteriors > 0.5) == (true_labels.ravel() > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (true_labels.ravel() > 0)
    )

    features = np.column_stack([true_labels > 0, rng.random(50_000) < 0.5])
    *_, signal_weight, noise_weight = pii.fit_classifier(
        votes, features, posteriors, counts, reliabilities
    )
    assert signal_weight > 3 * abs(noise_weight)


def test_spans_are_invariant_to_scaling_training_counts(spark, monkeypatch):
    # Synthetic card numbers: valid ones, look-alikes, and valid ones that a labeling function votes against.
    counts_by_text = {
        "4929817360254810": 80,
        "9929817360254810": 78,
        "4929817360254814": 164,
        "9929817360254813": 12,
        "order 4929817360254814": 1,
        "2024 4929817360254814": 2,
    }
    docs_df = documents(
        spark,
        list(
            enumerate(
                text for text, count in counts_by_text.items() for _ in range(count)
            )
        ),
    )
    texts = pa.array([*counts_by_text, *REDACTION_CASES, *NON_PII_TEXTS])
    baseline_spans = pii.train(docs_df).spans(texts)

    original_map_batches = pii.map_batches
    monkeypatch.setattr(
        pii,
        "map_batches",
        lambda *args: original_map_batches(*args).withColumn(
            "count", expr("count * 1000")
        ),
    )
    scaled_spans = pii.train(docs_df).spans(texts)
    assert [span[:3] for span in scaled_spans[len(counts_by_text) - 1]] == [
        (5, 21, "card_among_digits")
    ]
    assert scaled_spans == baseline_spans


def test_frequent_hard_negatives_do_not_override_unopposed_labeling_function(spark):
    # Synthetic person names, mixed with many places that are named after people.
    texts = [*["Maria Hospital"] * 100, *["Central Park"] * 300, "Maria Quillfeather"]
    model = pii.train(documents(spark, list(enumerate(texts))))
    actual = model.spans(pa.array(["Maria Quillfeather", "Maria Hospital"]))
    assert [[span.kind for span in spans] for spans in actual] == [["name"], []]


def test_sample_data_matches_reference_regexes_and_secret_counts(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        spans = find_base_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        secret_count = len(re.findall('(?i)token = "[0-9a-f]{40}"', text))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                secret_count,
            )
        )
    result_df = queries.personal_data(spark, sample_dir)
    assert_rows_equal(
        result_df.selectExpr("* EXCEPT (spans)", "regexp_count(spans, 'secret')"),
        expected,
    )
