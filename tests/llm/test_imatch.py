"""Tests that I-Match fingerprints are equal exactly when texts have the same lexicon terms."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendtrail.llm.imatch import (
    build_lexicon,
    compute_fingerprints,
    estimate_jaccard_similarity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import values

TEXTS = [f"the {generate_prose(random.Random(seed), 150)}" for seed in range(243)]


def _extract_terms(text):
    return set(re.findall(r"[^\W_]+", text.lower()))


# Document frequency bounds: 243 ** 0.2 = 3 and 243 ** 0.8 = 81.
MID_FREQUENCY_TERMS = {
    t
    for t, n in Counter(t for text in TEXTS for t in _extract_terms(text)).items()
    if 3 <= n <= 81
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        with_conflicting_columns(documents(spark, TEXTS), "term count")
    )


def _compute_fingerprints(spark, lexicon, texts):
    return values(
        compute_fingerprints(documents(spark, texts), lexicon).sort("doc_id"),
        "fingerprint",
    )


def test_lexicon_frequency_bounds_are_inclusive(spark, lexicon):
    expected_terms = table(spark, "word string", zip(MID_FREQUENCY_TERMS)).select(
        F.xxhash64("word").alias("term")
    )
    assert sorted(values(lexicon, "term")) == sorted(values(expected_terms, "term"))
    result = compute_fingerprints(documents(spark, TEXTS), lexicon).sort("doc_id")
    assert values(result, "n_terms") == [
        len(_extract_terms(text) & MID_FREQUENCY_TERMS) for text in TEXTS
    ]
    assert_no_python_udfs(result)


def test_fingerprint_depends_only_on_lexicon_terms(spark, lexicon):
    lexicon_terms = sorted(_extract_terms(TEXTS[0]) & MID_FREQUENCY_TERMS)
    variants = [
        TEXTS[0],
        f"{TEXTS[0].upper()} the serial 8841",
        ", ".join(lexicon_terms),
        " ".join(lexicon_terms[1:]),
    ]
    *unchanged, changed = _compute_fingerprints(spark, lexicon, variants)
    assert len(set(unchanged)) == 1
    key_matches = [
        a == b
        for a, b in zip(unchanged[0].split("-"), changed.split("-"), strict=True)
        if a
    ]
    assert not key_matches[0] and sum(key_matches) > len(key_matches) / 2


def test_similarity_estimate_approximates_jaccard(spark, lexicon):
    def replace_words(n, n_replaced):
        return " ".join(
            TEXTS[n].split()[n_replaced:] + TEXTS[n + 1].split()[:n_replaced]
        )

    replacement_counts = (0, 3, 20, 75, 151)
    fingerprints = _compute_fingerprints(
        spark,
        lexicon,
        [replace_words(n, count) for count in replacement_counts for n in range(40)],
    )
    rows = [
        (i // 40, fingerprints[i % 40], fingerprint)
        for i, fingerprint in enumerate(fingerprints)
    ]
    grouped = table(spark, "step int, a string, b string", rows).groupBy("step")
    similarities = values(
        grouped.agg(F.avg(estimate_jaccard_similarity("a", "b")).alias("mean")).sort(
            "step"
        ),
        "mean",
    )
    assert similarities == sorted(set(similarities), reverse=True)
    for count, estimate in zip(replacement_counts, similarities):
        pairs = [
            (
                _extract_terms(TEXTS[n]) & MID_FREQUENCY_TERMS,
                _extract_terms(replace_words(n, count)) & MID_FREQUENCY_TERMS,
            )
            for n in range(40)
        ]
        jaccard = sum(len(a & b) / len(a | b) for a, b in pairs) / 40
        assert estimate == pytest.approx(jaccard, abs=0.1 if count else 0)


def test_fingerprints_distinguish_edge_case_rows(spark, lexicon):
    docs = table(
        spark,
        "doc_id long, text string",
        [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "y")],
    )
    rows = compute_fingerprints(
        with_conflicting_columns(docs.union(docs), "terms term digest key_0"), lexicon
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    blank_fingerprints = {row.fingerprint for row in rows if row.doc_id in (0, 1, 2)}
    assert (
        len(blank_fingerprints) == 1
        and len({row.fingerprint for row in rows}) == len(rows) - 2
    )


def test_empty_corpus_has_empty_lexicon(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert (
        empty_lexicon.isEmpty()
        and compute_fingerprints(documents(spark, []), empty_lexicon).isEmpty()
    )
    assert (
        len(
            set(
                _compute_fingerprints(
                    spark, empty_lexicon, ["one text", "Text, one", "another"]
                )
            )
        )
        == 2
    )
