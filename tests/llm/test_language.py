"""Tests that each language signal applies when the others are absent, and long text overrides them."""

import random

import pytest

from spendtrail.llm.language import identify_languages, train_text_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import values

PAGES_SCHEMA = "page_id long, url string, html string"
SYLLABLES = {
    "de": "sch ung keit ei ü ber".split(),
    "en": "th ing ly wh ea ed".split(),
    "fr": "eau é oi que ment aux".split(),
}


def _generate_text(language, n_words=40, seed=0):
    return generate_prose(random.Random(seed), n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, _generate_text(language, 300, seed))
        for language in SYLLABLES
        for seed in (1, 2)
    ]
    return train_text_model(
        table(spark, "lang string, text string", [*rows, (None, "x"), ("it", None)])
    )


def test_combines_text_markup_and_url_signals(spark, model):
    background_pages = [
        *[("https://big.example.com/", _generate_text("en"))] * 150,
        *[("https://kiosk.example.com/", _generate_text("de"))] * 30,
        *[("https://www.journal.com/", f"<html lang=fr>{_generate_text('fr')}")] * 30,
    ]
    hidden_html = f"<script>{_generate_text('en', 500)}</script><!-- {_generate_text('en', 500)} -->"
    cases = [
        (
            "https://big.example.com/",
            f'<html lang="fr">{hidden_html}{_generate_text("de")}',
            "de",
        ),
        ("https://new.net/", "<HTML class=a xml:lang='FR-ca'>123", "fr"),
        (
            "https://other.net/",
            '<meta content="fr" http-equiv="Content-Language">',
            "fr",
        ),
        ("https://user@KIOSK.example.com:8080/", "<p>2025</p>", "de"),
        ("https://unseen.journal.com/", '<html lang="fr">', "fr"),
        ("https://unseen.example.com/", None, "en"),
        ("https://neu.de/", '<html lang="xx">', "de"),
        (None, None, "en"),
    ]
    rows = [
        *((None, *page) for page in background_pages),
        *((n, *case[:2]) for n, case in enumerate(cases)),
    ]
    results = identify_languages(table(spark, PAGES_SCHEMA, rows), model).collect()
    case_results = sorted(row for row in results if row.page_id is not None)
    assert [row.language for row in case_results] == [case[2] for case in cases]
    assert (case_results[0].text_language, case_results[0].declared) == ("de", "fr")
    assert case_results[0].confidence > 0.99 > case_results[-1].confidence
    assert len(results) == len(rows)


def test_page_is_excluded_from_its_own_host_prior(spark, model):
    rows = [(0, "https://only.org/", "ei"), (1, None, "ei")]
    with_host, without_host = values(
        identify_languages(table(spark, PAGES_SCHEMA, rows), model), "confidence"
    )
    assert with_host == pytest.approx(without_host)


def test_assigns_language_to_all_edge_case_pages(spark, model):
    texts = [*EDGE_CASE_TEXTS, "<script>" * 20_000, "<a " * 20_000, "<html " * 20_000]
    rows = [(n, f"://{text}", text) for n, text in enumerate(texts)]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "host vote declared language"
    )
    results = values(identify_languages(pages, model), "language", "confidence")
    assert len(results) == len(rows)
    assert all(
        language in SYLLABLES and 1 / 3 <= confidence <= 1
        for language, confidence in results
    )


def test_handles_ties_and_empty_input(spark, model):
    blank_page = table(spark, PAGES_SCHEMA, [(1, None, None)])
    assert values(
        identify_languages(blank_page, model), "language", "text_language"
    ) == [("de", None)]
    untrained = train_text_model(table(spark, "lang string, text string", []))
    assert untrained.languages == ("und",)
    assert identify_languages(table(spark, PAGES_SCHEMA, []), untrained).isEmpty()
