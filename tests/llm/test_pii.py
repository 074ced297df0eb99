"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from longshore.llm import pii_candidates
from longshore.llm.boosting import fit_boosted_trees
from longshore.llm.jobs import personal_data_report
from longshore.llm.pii import find_personal_data, fit_span_model, redact
from longshore.llm.pii_examples import generate_synthetic_examples
from longshore.sources.tables import read_table
from tests.building import get_physical_plan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_patterns(spark, model):
    rng = random.Random(4)
    fragments = [
        *"@.+- ()a_😀\n07",
        "a@b.c",
        "10.0.0.0255",
        "256",
        "4111 1111 1111 1111",
        "+49 301234",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(600)]
    detected_kinds = set()
    for row in find_personal_data(
        make_numbered_documents(spark, texts), model
    ).collect():
        assert [span[:3] for span in row.spans if span.certain] == reference_spans(
            row.text
        )
        detected_kinds |= {span.kind for span in row.spans if span.certain}
        for model_span in (span for span in row.spans if not span.certain):
            assert [
                s
                for s in row.spans
                if s.start < model_span.end and model_span.start < s.end
            ] == [model_span]
    assert detected_kinds == REFERENCE_RULES.keys()


def test_redaction_depends_on_format_and_context(spark, model):
    expected_redactions = {
        "😀 Mail ann@example.org or bob [at] example [dot] com.": "😀 Mail <EMAIL> or <EMAIL>.",
        "Please call 555-0142 or (202) 555-0188": "Please call <PHONE> or <PHONE>",
        "+1 (202) 555-0188 192.0.2.17": "<PHONE> <IP>",
        "from 2001:db8:85a3:8d3:1319:8a2e:370:7348 today": "from <IP> today",
        "4111111111111111 4111111111111112": "<CARD> <CARD>",
        "SSN: 078-05-1120, born 1984-03-12": "SSN: <SSN>, born <BIRTHDATE>",
        "pay to DE89370400440532013000.": "pay to <IBAN>.",
        'token = "9f14a7029c8514dfe98aba92898d3231"': 'token = "<SECRET>"',
        "root@192.0.2.1 said": "<EMAIL> said",
    }
    non_pii_texts = [
        "In 1999-2004 we sold 12 345 items, at 10:30:15 on 2020-01-02.",
        "Version 1.2.3000.4 computes 3.1415926535897932.",
        "commit 9f14a7029c8514dfe98aba92898d3231",
        "Your order 4111111111111112 has shipped.",
    ]
    texts = [*expected_redactions, *non_pii_texts]
    rows = (
        redact(make_numbered_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [*expected_redactions.values(), *non_pii_texts]


def test_context_cue_applies_to_later_list_items(spark, model):
    expected_redactions = {
        "call 555-0142 or 555-0143": "call <PHONE> or <PHONE>",
        "Fax 555-0142, 555-0143, 555-0144.": "Fax <PHONE>, <PHONE>, <PHONE>.",
        "202-555-0142,202-555-0143,202-555-0144": "<PHONE>,<PHONE>,<PHONE>",
        "call 555-0142,555-0143": "call <PHONE>,<PHONE>",
        "078-05-1120,078-05-1121": "<SSN>,<SSN>",
        "4111111111111112,4111111111111113": "<CARD>,<CARD>",
    }
    rows = (
        redact(make_numbered_documents(spark, list(expected_redactions)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == list(expected_redactions.values())


def test_candidate_context_matches_surrounding_text(spark, monkeypatch):
    monkeypatch.setattr(pii_candidates, "_features", lambda match: match)
    rng = random.Random(5)
    context_chars = pii_candidates.CONTEXT_CHARS
    fragments = ["555-0142", "a@b.c", "1.2.3.4", " ", ",", "😀", " or ", "é" * 45]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(50)] + [
        "a@b.c " * 100
    ]
    candidates = F.inline(pii_candidates.find_candidate_spans(F.col("text")))
    rows = make_numbered_documents(spark, texts).select("text", candidates).collect()
    assert len(rows) > 300
    for row in rows:
        assert row.features.before == row.text[: row.start][-context_chars:]
        assert row.features.after == row.text[row.end :][:context_chars]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = (
        generate_synthetic_examples(spark, 7500)
        .offset(6000)
        .withColumnRenamed("spans", "truth")
    )
    rows = find_personal_data(held_out_df, model).collect()
    predicted = {
        (row.text, *span[:3]) for row in rows for span in row.spans if not span.certain
    }
    expected = {
        (row.text, *span)
        for row in rows
        for span in row.truth
        if not reference_spans(row.text)
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected)) > 400


def test_boosted_trees_learn_feature_interaction_and_score_in_spark(spark):
    features = np.random.default_rng(0).integers(0, 10, (900, 3))
    labels = ((features[:, 0] > 6) ^ (features[:, 1] > 2)).astype(int)
    trees = fit_boosted_trees(features[:600], labels[:600], n_trees=8, depth=2)
    trees = trees.calibrated(features[600:], labels[600:])
    df = spark.createDataFrame(pa.table({"features": features.tolist()}))
    probabilities = [
        row[0] for row in df.select(trees.probability(F.col("features"))).collect()
    ]
    assert np.allclose(probabilities, trees.probabilities(features))
    assert np.allclose(probabilities, labels, atol=0.05)


def test_long_and_adversarial_texts_are_fully_scanned(spark, model):
    long_prefixes = [
        LONG_TEXT,
        "a" * 200_000,
        "1" * 200_000,
        "1 " * 50_000,
        "x@" + "a." * 50_000,
    ]
    texts = [
        f"{prefix} z@example.org" for prefix in [*long_prefixes, "é@ a@b.co " * 5000]
    ]
    rows = (
        redact(make_numbered_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.spans[-1].end for row in rows] == list(map(len, texts))
    assert rows[-1].text == "é@ <EMAIL> " * 5000 + " <EMAIL>"


def test_handles_edge_cases_and_empty_input(spark, model):
    rows = redact(make_edge_case_documents(spark), model).collect()
    assert [(row.text, row.spans) for row in rows] == [
        (row[1], []) for row in EDGE_CASE_ROWS
    ]
    assert find_personal_data(make_numbered_documents(spark, []), model).count() == 0


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    redacted_df = redact(
        make_numbered_documents(spark, ["call 555-0142, ann@example.org"]),
        untrained_model,
    )
    assert redacted_df.first().text == "call 555-0142, <EMAIL>"


def test_job_uses_single_native_scan_and_matches_reference(spark, data_dir):
    report_df = personal_data_report(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Exchange|ExistingRDD", get_physical_plan(report_df)
    )
    texts_by_id = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = report_df.collect()
    assert len(rows) == len(texts_by_id)
    for row in rows:
        spans = reference_spans(texts_by_id[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
