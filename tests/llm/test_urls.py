"""Test URL segmentation against brute force, and classification on synthetic URLs."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from spendtrail.llm import urls
from spendtrail.llm.queries import URL_RULES
from spendtrail.storage import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import values

PAGES_SCHEMA = "page_id long, url string"
BENIGN_WORDS = "river stone maple cloud paper tiger".split()


@pytest.fixture(scope="module")
def words(spark):
    corpus = [" ".join(BENIGN_WORDS), "Lucky lucky spin, spins and pins", None]
    return urls.train_word_model(documents(spark, corpus))


@pytest.fixture(scope="module")
def classifier(spark, words):
    benign_urls = [
        f"https://{a}{b}.com/news" for a, b in product(BENIGN_WORDS, repeat=2)
    ]
    blocked_urls = [
        f"https://lucky{word}spins.com/win"
        for word in ("casino", "poker", "bets", "slots")
    ]
    crawl_urls = [
        *benign_urls,
        *blocked_urls,
        *["https://rivercasino.com/news"] * 500,
        None,
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, enumerate(crawl_urls)), "is_blocked token host"
    )
    return urls.train_url_classifier(urls.generate_weak_labels(pages, words), words)


def _classify_urls(spark, classifier, page_urls, *columns):
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, enumerate(page_urls)), "host path rule block_score"
    )
    return values(classifier.judge(pages, URL_RULES).sort("page_id"), *columns)


def _enumerate_segmentations(text):
    if not text:
        return [[]]
    return [
        [text[:n], *rest]
        for n in range(1, len(text) + 1)
        for rest in _enumerate_segmentations(text[n:])
    ]


def test_segmentation_maximizes_likelihood(words):
    rng = random.Random(1)
    assert words.segment("freecasinobets") == ["free", "casino", "bets"]
    for _ in range(40):
        text = "".join(rng.choices(["spin", "s", "bet", "ads", "zq", "top"], k=3))
        max_log_prob = max(
            sum(map(words.log_chance, split))
            for split in _enumerate_segmentations(text)
        )
        assert "".join(words.segment(text)) == text
        assert sum(map(words.log_chance, words.segment(text))) == pytest.approx(
            max_log_prob
        )


def test_classifies_unseen_hosts_by_tokens(spark, classifier):
    expected = {
        "http://bestroulettegames.net/": "block",
        "http://luckyspins.net/": "block",
        "http://lucky.net/win": "block",
        "http://alphabets.net/": "allow",
        "http://sussexroads.net/downloads": "allow",
        "http://rivergarden.com/news": "allow",
    }
    assert _classify_urls(spark, classifier, expected, "verdict") == list(
        expected.values()
    )


def test_longest_matching_rule_takes_precedence(spark, classifier):
    cases = {
        "http://casino.ORG/x?q=/es/": ("casino.org", "/x", "org/", "allow"),
        "http://casino.org": ("casino.org", "", None, "block"),
        "http://m.Example.org/es/#a": (
            "m.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://Ä.com/de/\n://b": ("Ä.com", "/de/\n://b", "com/de/", "block"),
        "http://river.com/DE/": ("river.com", "/DE/", None, "allow"),
        "river.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = _classify_urls(spark, classifier, cases, "host", "path", "rule", "verdict")
    assert actual == list(cases.values())


def test_scores_all_edge_case_and_duplicate_urls(spark, classifier):
    page_urls = [f"://{text}/{text}" for text in EDGE_CASE_TEXTS] * 2 + [
        "://" + "casino" * 2_000
    ]
    scores = _classify_urls(spark, classifier, page_urls, "block_score")
    assert len(scores) == len(page_urls) and all(0 <= score <= 1 for score in scores)


def test_classifies_by_keywords_without_training_data(spark):
    word_model = urls.train_word_model(documents(spark, []))
    classifier = urls.train_url_classifier(
        urls.generate_weak_labels(table(spark, PAGES_SCHEMA, []), word_model),
        word_model,
    )
    page_urls = ["http://mycasino.net/", "http://mygarden.net/"]
    assert _classify_urls(spark, classifier, page_urls, "verdict") == ["block", "allow"]
    assert _classify_urls(spark, classifier, [], "verdict") == []


def _generate_distinct_words(spark, n_words):
    """Generate distinct words by mapping zero-padded six-digit IDs to the letters a-j."""
    word_col = F.translate(F.format_string("%06d", "id"), "0123456789", "abcdefghij")
    return spark.range(n_words).select(word_col.alias("text"))


def test_rare_word_in_large_vocabulary_is_not_split(spark):
    corpus = _generate_distinct_words(spark, 100_001).union(
        table(spark, "text string", [("casinoq",)])
    )
    word_model = urls.train_word_model(corpus)
    pages = table(
        spark, PAGES_SCHEMA, enumerate(["http://casinoq.net/", "http://casinoz.net/"])
    )
    assert values(
        urls.generate_weak_labels(pages, word_model).sort("url"), "is_blocked"
    ) == [False, True]
    assert word_model.log_chance("casinoq") == pytest.approx(math.log(0.9 / 100_002))


def test_rare_token_in_large_vocabulary_keeps_its_weight(spark):
    words_df = _generate_distinct_words(spark, 100_001)
    labelled_df = words_df.select(
        F.format_string("://%s/%s", "text", "text").alias("url"),
        F.col("text").rlike("[a-e]$").alias("is_blocked"),
    )
    classifier = urls.train_url_classifier(
        labelled_df, urls.train_word_model(words_df, [])
    )
    page_urls = ["://ajjjja", "://ajjjjj", ":///ajjjja", ":///ajjjjj"]
    scores = _classify_urls(spark, classifier, page_urls, "block_score")
    assert scores == pytest.approx([21 / 22, 1 / 22] * 2, abs=1e-4)


def test_sort_merge_join_scores_match_local_lookups(spark, classifier, monkeypatch):
    monkeypatch.setattr(urls, "lookup_table", lambda df: materialize(df).hint("merge"))
    weights = dict(classifier.weights.collect())
    segment = classifier.words.segment
    url_parts = [*product(["luckyspins", "riverriver", "zq"], ["winnews", ""])] * 2
    expected = []
    for host, path in url_parts:
        tokens = segment(host) + [f"/{word}" for word in segment(path)]
        log_odds = classifier.prior + sum(weights.get(token, 0) for token in tokens)
        expected.append(1 / (1 + math.exp(-log_odds)))
    page_urls = [f"http://{host}/{path}" for host, path in url_parts]
    assert _classify_urls(spark, classifier, page_urls, "block_score") == pytest.approx(
        expected
    )
