"""Test PII detection against a regex reference implementation. All PII here is synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
)
from wordgrove.llm import pii, queries
from wordgrove.llm.pii_candidates import VALIDATED_KINDS
from wordgrove.llm.pii_examples import generate_annotated_examples


@pytest.fixture(scope="module")
def model(spark):
    return queries.span_model(spark)


def test_validated_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    parts = [
        *"0123456789" * 2,
        *"....  -+@()a😀é\n",
        "255",
        "256",
        "007",
        "a@b.c",
        "4111 1111 " * 2,
    ]
    texts = [
        "".join(rng.choices(parts, k=80)) + " 4111 1111 1111 1111" for _ in range(300)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.999.1.2.3.4",
        "0" * 400 + "1.2.3.4",
        "+1 (555) 010-0199.",
    ]
    texts += ["1 " * 30_000, "x@" + "a." * 20_000]
    texts += [" ".join(f"é 10.0.{i % 300}.1" for i in range(5_000))]
    rows = [*edge_case_rows(), *enumerate(texts)]
    result = pii.detect_pii(documents(spark, rows, clashing=True), model).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_preserved(result)
    for row in result:
        validated_spans = [
            span[:3] for span in row.spans if span.kind in VALIDATED_KINDS
        ]
        assert validated_spans == brute_force.find_validated_pii(row.text)
    assert {span.kind for row in result for span in row.spans} >= set(VALIDATED_KINDS)


def test_handles_long_runs_without_matches(spark, model):
    texts = ["a" * 500_000 + " @ ( 1", "7" * 500_000, "A" * 500_000]
    result = pii.detect_pii(documents(spark, enumerate(texts)), model).collect()
    assert not [
        span for row in result for span in row.spans if span.kind in VALIDATED_KINDS
    ]


def test_redaction_depends_on_format_and_context(spark, model):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    redactions = {
        "Write to ana@example.org or call 555-010-0199.": "Write to [EMAIL] or call [TELEPHONE].",
        "😀 paid with 4111-1111-1111-1111, é": "😀 paid with [CARD], é",
        "my card 4111111111111112 failed": "my card [ACCOUNT] failed",
        f'token = "{key}"': 'token = "[SECRET]"',
        "Ask Dr. Mara Quill, born 1980-02-11.": "Ask Dr. [PERSON], born [BIRTHDATE].",
        "SSN 000-12-3456": "SSN [IDENTITY]",
        "at +1 192.0.2.77 now": "at [PHONE] now",
    }
    unchanged = [
        f"commit {key}",
        "order 4111111111111112",
        "in New Harbour",
        "released on 1980-02-11",
    ]
    expected = redactions | {text: text for text in [*unchanged, "", None]}
    redacted_df = pii.redact(documents(spark, enumerate(expected)), model)
    assert_rows(redacted_df, enumerate(expected.values()))
    assert "Python" not in redacted_df._jdf.queryExecution().executedPlan().toString()
    assert pii.redact(documents(spark, []), model).collect() == []


def test_high_precision_and_recall_on_unseen_examples(spark, model):
    examples_df = generate_annotated_examples(spark, 40, seed=1).withColumnRenamed(
        "spans", "true"
    )
    result = pii.detect_pii(examples_df, model).collect()
    expected = {
        (i, span.start, span.end) for i, row in enumerate(result) for span in row.true
    }
    predicted = {
        (i, span.start, span.end) for i, row in enumerate(result) for span in row.spans
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_single_class_training_falls_back_to_validated_spans(spark):
    negatives_df = generate_annotated_examples(spark, 2).withColumn(
        "spans", F.slice("spans", 1, 0)
    )
    assert pii.fit_span_model(negatives_df) == pii.SpanModel()
    docs = documents(spark, [(1, "call 555-010-0199 or a@example.org")])
    assert_rows(
        pii.redact(docs, pii.SpanModel()), [(1, "call 555-010-0199 or [EMAIL]")]
    )


def test_query_counts_and_hashes_validated_spans(spark, sample, sample_texts):
    result = queries.personal_data_spans(spark, sample).collect()
    assert len(result) == len(sample_texts)
    for row in result:
        validated_spans = brute_force.find_validated_pii(sample_texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in validated_spans]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in validated_spans) for kind in VALIDATED_KINDS
        )
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        assert row.spans.split(",")[: len(serialized)] == serialized
