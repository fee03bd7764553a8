"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import base64
import random
from pathlib import Path

import pytest
import tiktoken

from spendtrail.llm.runtime import get_tokenizer_path
from spendtrail.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    TokenCounter,
    apply_edits,
    attach_edits,
    build_trees,
)
from spendtrail.storage import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import values

RANKS_FILE = "byte_bpe_50k.tiktoken"
EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"
TEXT_FRAGMENTS = [
    "the",
    " the",
    "'",
    "s",
    "ll",
    " ",
    "  ",
    "\n",
    "12",
    ".",
    "é",
    "漢",
    "。",
    "📦",
    "\x1c",
]


@pytest.fixture(scope="module")
def count():
    lines = map(
        bytes.split, Path(get_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def _run_edits(spark, trees, counter, edits):
    return materialize(
        apply_edits(attach_edits(trees, table(spark, EDITS_SCHEMA, edits)), counter)
    )


def test_counts_tokens_for_edge_case_and_duplicate_rows(spark, count):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens char_sums edits"
    )
    counter = TokenCounter(get_tokenizer_path(RANKS_FILE))
    token_counts = values(build_trees(docs.union(docs), counter), "doc_id", "n_tokens")
    assert sorted(token_counts) == sorted(
        list(enumerate(map(count, EDGE_CASE_TEXTS))) * 2
    )
    assert _run_edits(
        spark, build_trees(documents(spark, []), counter), counter, []
    ).isEmpty()


@pytest.mark.parametrize("leaf_chars", [1, 8])
def test_counts_and_tree_sums_are_correct_after_successive_edits(
    spark, count, leaf_chars
):
    rng = random.Random(leaf_chars)

    def generate_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [generate_text(80) for _ in range(300)]
    counter = TokenCounter(get_tokenizer_path(RANKS_FILE), leaf_chars)
    trees = build_trees(documents(spark, texts), counter)
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = range(len(text) + 1)
            end_limit = len(text)
            for start in sorted(
                rng.sample(offsets, min(len(offsets), doc_id % 4)), reverse=True
            ):
                end = min(start + rng.choice([0, 1, 3, 500]), end_limit)
                edits.append(
                    (doc_id, start, end, generate_text(rng.choice([0, 1, 30])))
                )
                text = text[:start] + edits[-1][3] + text[end:]
                end_limit = start
            texts[doc_id] = text
        trees = _run_edits(spark, trees, counter, edits)
        for row in trees.collect():
            assert (row.text, row.n_tokens) == (texts[row.doc_id], count(row.text))
            assert row.char_sums[1] == len(row.text)
            for sums in (row.char_sums, row.token_sums):
                assert all(
                    sums[n] == sum(sums[2 * n : 2 * n + 2])
                    for n in range(1, len(sums) // 2)
                )


def test_reencodes_only_edited_region_of_long_text(spark, count):
    text = generate_prose(random.Random(1), 50_000)
    counter = TokenCounter(get_tokenizer_path(RANKS_FILE))
    trees = build_trees(documents(spark, [text, text]), counter)
    edited, unedited = sorted(
        _run_edits(spark, trees, counter, [(0, 99_000, 99_010, "new")]).collect()
    )
    assert edited.token_change == count(edited.text) - count(text)
    assert 0 < edited.n_chars_encoded < 300
    assert (unedited.token_change, unedited.n_chars_encoded) == (0, 0)


def test_handles_duplicate_null_overlapping_and_out_of_range_edits(spark):
    counter = TokenCounter(get_tokenizer_path(RANKS_FILE))
    edits = [
        *[(0, 1, None, "+")] * 3,
        (0, 1, 1, "*"),
        (0, None, 2, "lost"),
        (1, -5, 3, "<"),
        (1, 2, 4, None),
        (1, 50, 60, ">"),
        (2, 0, 9, "from nothing"),
        (None, 0, 1, "lost"),
        (9, 0, 1, "lost"),
    ]
    trees = build_trees(documents(spark, ["abcdef", "abcdef", None]), counter)
    edited = values(_run_edits(spark, trees, counter, edits).sort("doc_id"), "text")
    assert edited == ["a*+bcdef", "<ef>", "from nothing"]
