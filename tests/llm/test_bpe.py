"""Encoding and decoding equal those of the tokenizers library."""

import json
import random
import tracemalloc
from pathlib import Path
from string import ascii_lowercase
from unittest.mock import patch

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendtrail.llm import bpe
from spendtrail.llm.runtime import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return bpe.BpeTokenizer(path), Tokenizer.from_file(path)


def _generate_edge_case_texts():
    dice = random.Random(1)
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    pieces = [
        *"aaeeln'st.!1",
        "ll",
        "Σ",
        "<|endoftext|>",
        "\N{COMBINING RING ABOVE}",
        *spaces,
    ]
    code_points = [*range(0xD800), *range(0x10000, 0x20000)]
    letters = [*filter(str.isalpha, map(chr, range(0x600))), *" " * 300, *".,!?" * 20]
    return [
        *(generate_prose(dice, 200) for _ in range(20)),
        *("".join(dice.choices(pieces, k=60)) for _ in range(300)),
        *("".join(map(chr, dice.choices(code_points, k=40))) for _ in range(200)),
        *("".join(dice.choices(letters, k=100)) for _ in range(200)),
        *(unit * n for unit in ("a", "!", "ha", "0", " ") for n in range(1, 40)),
    ]


def test_ids_and_decoded_texts_are_those_of_the_library(spark, both):
    vocabulary, library = both
    texts = EDGE_CASE_TEXTS + _generate_edge_case_texts()
    docs = with_conflicting_columns(documents(spark, texts), "ids decoded")
    rows = bpe.decode(bpe.encode(docs.union(docs), vocabulary), vocabulary).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, texts[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row["a.b c"] == "theirs"


def test_the_blocks_of_a_partition_do_not_show_in_the_result(both):
    vocabulary, library = both
    texts = _generate_edge_case_texts()[:60]
    batches = iter(pa.table({"text": texts}).to_batches(max_chunksize=7))
    with patch.multiple(bpe, _BLOCK_CHUNKS=300, _FILED_AT_ONCE=101):
        encoded = pa.Table.from_batches(bpe._encode_partition(batches, vocabulary))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert encoded["ids"].to_pylist() == [one.ids for one in expected]


@pytest.mark.parametrize("cut_at_once", [1, 4, 5, 1000])
def test_words_keep_their_ids_across_portions_and_batches_without_words(
    both, cut_at_once
):
    vocabulary, library = both
    groups = [
        [],
        [None, ""],
        ["one Two two, three"],
        [],
        ["THREE one. four Two", ""],
        [" one"],
    ]
    batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in groups
    )
    with patch.object(bpe, "_CUT_AT_ONCE", cut_at_once):
        encoded = [
            batch["ids"].to_pylist()
            for batch in bpe._encode_partition(batches, vocabulary)
        ]
    for texts, ids in zip(groups, encoded, strict=True):
        assert ids == [
            library.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_a_block_takes_little_memory_for_each_distinct_word():
    vocabulary = bpe.BpeTokenizer(get_tokenizer_path("word_bpe_49k.json"))
    dice = random.Random(2)
    # Random letters, made up so that hardly any word repeats.
    words = ["".join(dice.choices(ascii_lowercase, k=6)) for _ in range(150_000)]
    texts = [" ".join(words[start::150]) for start in range(150)]
    batches = iter(pa.table({"text": texts}).to_batches(max_chunksize=10))
    at_start = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        held = [
            pa.total_allocated_bytes()
            for _ in bpe._encode_partition(batches, vocabulary)
        ]
        outside_arrow = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (outside_arrow + max(held) - at_start) / len(words) < 300


def test_a_block_lets_go_of_the_texts_that_it_has_read(both):
    vocabulary, _ = both
    batch = pa.record_batch(
        {"doc_id": range(10), "text": [f" {'again' * 20}" * 100] * 10}
    )
    held = []

    def as_received():
        for _ in range(20):
            held.append(pa.total_allocated_bytes())
            yield pa.ipc.read_record_batch(batch.serialize(), batch.schema)

    encoded = pa.Table.from_batches(bpe._encode_partition(as_received(), vocabulary))
    assert encoded["doc_id"].to_pylist() == [*range(10)] * 20
    assert held[-1] - held[0] < 3 * batch.nbytes


def test_unknown_ids_null_lists_and_empty_tables(spark, both):
    vocabulary, library = both
    lists = table(
        spark, "n int, ids array<int>", enumerate([None, [], [-7, 70, None, 10**6, 71]])
    )
    decoded = values(bpe.decode(lists, vocabulary).sort("n"), "decoded")
    assert decoded == ["", "", library.decode([70, 71])]
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_a_tokenizer_that_would_be_encoded_wrongly_is_refused(tmp_path):
    spec = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_bytes())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        bpe.BpeTokenizer(str(tmp_path / "other.json"))
