"""Tests for PII detection against reference regexes and on formats that require the model.

All addresses and numbers in this file are synthetic.
"""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendtrail.llm import pii_candidates
from spendtrail.llm.pii import redact_spans, train_detector
from spendtrail.llm.pii_candidates import (
    PII_KINDS,
    LOOSE_PATTERNS,
    find_candidate_spans,
    features,
)
from spendtrail.llm.pii_examples import generate_synthetic_examples
from spendtrail.storage import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)
from tests.support import values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "📦 write to kim.9@mail.example.org.": "📦 write to [EMAIL].",
    "write to kim [at] example [dot] org today": "write to [EMAIL] today",
    "from 198.51.100.7 and 2001:db8::1f": "from [IP] and [IP]",
    "seen at 203[.]0[.]113[.]9, twice": "seen at [IP], twice",
    "paid with 4111 1111 1111 1111 there": "paid with [CARD] there",
    "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
    "my card number: 4111111111111112": "my card number: [CARD]",
    "or (212) 555-0188 at night": "or [PHONE] at night",
    "phone 2125550188 now": "phone [PHONE] now",
    "so +1 (212) 555-0188 198.51.100.77 then": "so [PHONE] [IP] then",
    "\N{ZERO WIDTH NO-BREAK SPACE}a@b.cd": "\N{ZERO WIDTH NO-BREAK SPACE}[EMAIL]",
}
NON_PII_TEXTS = [
    "the lot 4111111111111112 was sold",
    "order 2125550188 shipped on 2024-03-17",
    "about 3 500 000 people, 1990-2015, pi is 3.14159265",
    "available at example.com",
    "no such thing as 999.12.1.300",
    "sha 9f3a2125550188c07be2",
]


def _is_valid(kind, value):
    digits = [int(d) for d in re.findall("[0-9]", value)]
    passes_luhn = (
        sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits)))
        % 10
        == 0
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    """Return ``(kind, start, end)`` for each valid regex match, sorted by start and kind."""
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_patterns(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"a@b.c _d@e.f @ x.y 1.2.3.4 255.0.0255.1 256 4111111111111111 0000000 +1 +49 (30)".split(),
        *["555-0188", " ", " ", ".", "-", "0", "📦", "é", "\n"],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    rows = values(detector.detect(documents(spark, texts)), "text", "spans")
    for text, spans in rows:
        assert [span[:3] for span in spans if span.is_strict] == find_reference_spans(
            text
        ), text
    assert {span.kind for _, spans in rows for span in spans if span.is_strict} == set(
        PII_KINDS
    )


def test_prefilters_do_not_drop_candidates(spark, monkeypatch):
    at_variants = ["@", " @ ", " at ", " AT ", "[at]", " (at) ", "{At} ", " <at>"]
    dot_variants = [".", " dot ", " DOT ", " [dot] ", "(dot)", "{Dot} ", " <dot>"]
    docs = documents(
        spark,
        [
            f"kim.lee{at}example{dot}org"
            for at, dot in product(at_variants, dot_variants)
        ],
    )
    prefiltered = find_candidate_spans(F.col("text"))
    monkeypatch.setattr(
        pii_candidates, "_SIGNS", dict.fromkeys(pii_candidates._SIGNS, "")
    )
    for text, actual, expected in docs.select(
        "text", prefiltered, find_candidate_spans(F.col("text"))
    ).collect():
        assert expected and actual == expected, text


def test_redaction_depends_on_context_and_format(spark, detector):
    redacted = detector.redact(documents(spark, [*REDACTIONS, *NON_PII_TEXTS]))
    assert [text for _, text in sorted(values(redacted))] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]
    assert_no_python_udfs(redacted)


def test_detects_held_out_examples_with_calibrated_probabilities(spark, detector):
    held_out = generate_synthetic_examples(
        spark, 3_000, first=10**6
    ).withColumnRenamed("spans", "truth")
    rows = values(detector.detect(materialize(held_out)), "truth", "spans")
    was_detected = [
        true_span in [span[:3] for span in spans]
        for truth, spans in rows
        for true_span in truth
    ]
    model_predictions = [
        (s[:3] in truth, s.probability)
        for truth, spans in rows
        for s in spans
        if not s.is_strict
    ]
    precision, confidence = np.mean(model_predictions, axis=0)
    assert np.mean(was_detected) > 0.9 and precision > 0.93
    assert confidence == pytest.approx(precision, abs=0.04)


def test_column_expression_matches_fitted_tree_probabilities(spark, detector):
    features_df = documents(spark, [*REDACTIONS, *NON_PII_TEXTS]).select(
        F.explode(
            F.transform(find_candidate_spans(F.col("text"), LOOSE_PATTERNS), features)
        ).alias("features")
    )
    vectors, probabilities = zip(
        *features_df.select(
            "*", detector.model.probability(features_df.features)
        ).collect()
    )
    assert probabilities == pytest.approx(
        detector.model.probabilities(np.array(vectors))
    )


def test_overlapping_spans_merge_into_one_placeholder(spark):
    spans_sql = "array(('ip', 1, 5), ('card', 2, 3), ('card', 4, 7), ('email', 7, 8))"
    spans = F.expr(
        f"CAST({spans_sql} AS array<struct<kind string, start int, end int>>)"
    )
    assert (
        spark.range(1).select(redact_spans(F.lit("é23456789"), spans)).first()[0]
        == "é[IP][EMAIL]9"
    )


def test_edge_case_rows_are_unchanged(spark, detector):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 50_000,
        "x" * 200_000 + "@",
        "+1" + "(" * 50_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS + repetitive_texts), "spans found features"
    )
    redacted = detector.redact(docs.union(docs))
    assert sorted(redacted.collect()) == sorted(docs.collect() * 2)
    assert values(detector.detect(docs), "spans") == [[]] * (
        len(EDGE_CASE_TEXTS) + len(repetitive_texts)
    )
    assert detector.redact(documents(spark, [])).isEmpty()


def test_long_text_is_fully_redacted(spark, detector):
    texts = ["é kim@example.org " * 3_000, "kim@" + "a." * 20_000 + "org"]
    redacted = sorted(values(detector.redact(documents(spark, texts))))
    assert redacted == [(0, "é [EMAIL] " * 3_000), (1, "[EMAIL]")]
