"""Tests that positional index matches agree with a brute-force scan."""

import random
import re

from spendtrail.llm.decontamination import (
    find_benchmark_matches,
    compute_contamination,
    drop_contaminated,
)
from spendtrail.llm.postings import PositionalIndex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import values

ITEMS_SCHEMA = "item_id long, text string"


def _words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _brute_force_contamination(text, items, width, slop):
    words = _words(text)
    hit_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item_words in ((n, _words(item_text)) for n, item_text in items):
        for ngram in (
            item_words[n : n + width]
            for n in range(max(len(item_words) - width + 1, bool(item_words)))
        ):
            for start in (n for n, word in enumerate(words) if word == ngram[0]):
                search_window = iter(words[start : start + len(ngram) + slop])
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    exact_ids.add(item_id)
                elif all(word in search_window for word in ngram):
                    near_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(exact_ids - {None}),
        sorted(near_ids - exact_ids - {None}),
    )


def test_exact_and_near_matches_agree_with_brute_force(spark):
    rng = random.Random(1)

    def generate_text(max_words):
        words = rng.choices(
            ["a", "A", "b", "c", "é", "É", "d1"], k=rng.randint(3, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    edge_case_items = [
        (20, None),
        (21, "?!"),
        (22, "WORDS"),
        (23, "again and " * 4),
        (None, "many spaces"),
    ]
    items = [
        *((n, generate_text(9)) for n in range(12)),
        (0, generate_text(9)),
        *edge_case_items,
        *edge_case_items,
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(150) for _ in range(80))]
    docs = with_conflicting_columns(documents(spark, texts), "term position version")
    benchmark = with_conflicting_columns(
        table(spark, ITEMS_SCHEMA, items), "words terms start"
    )
    result = compute_contamination(
        PositionalIndex.build(docs.union(docs)), benchmark, 5, slop=2
    )
    expected = [
        (n, *_brute_force_contamination(text, items, 5, 2))
        for n, text in enumerate(texts)
    ]
    assert sorted(values(result.drop("version"))) == expected
    assert any(row[3] for row in expected) and any(row[4] for row in expected)
    assert_no_python_udfs(result)


def test_saved_index_returns_match_positions(spark, tmp_path):
    index_path = str(tmp_path / "index")
    PositionalIndex.build(
        documents(spark, ["x one two three; one two or three"]), index_path
    )
    index = PositionalIndex(spark.read.parquet(index_path))
    matches = find_benchmark_matches(
        index, table(spark, ITEMS_SCHEMA, [(7, "One, two, three!")]), slop=1
    )
    assert sorted(values(matches, "item_id", "first", "last", "gaps")) == [
        (7, 1, 3, 0),
        (7, 4, 7, 1),
    ]


def test_drops_only_rows_with_full_ngram_match(spark):
    words = [f"w{n}" for n in range(12)]
    ten_words = " ".join(words[2:])
    nine_words = " ".join(words[:9])
    clean_rows = [
        (1, nine_words),
        (1, nine_words),
        (None, "other"),
        (3, None),
        (4, f"{nine_words} or w9"),
    ]
    df = table(
        spark,
        "doc_id long, text string",
        [*clean_rows, (1, f"so {ten_words}"), (None, ten_words.upper())],
    )
    docs = with_conflicting_columns(df, "version")
    result = drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [(1, " ".join(words))]))
    assert result.columns == docs.columns
    assert sorted(values(result, "doc_id", "text"), key=str) == sorted(
        clean_rows, key=str
    )


def test_empty_benchmark_has_no_matches(spark):
    result = compute_contamination(
        PositionalIndex.build(documents(spark, ["a b"])), table(spark, ITEMS_SCHEMA, [])
    )
    assert values(result.drop("version")) == [(0, 2, 0, [], [])]
