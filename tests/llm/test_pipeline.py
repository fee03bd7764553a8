"""End-to-end pipeline tests on a small synthetic corpus with injected test cases."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from spendtrail.llm.queries import VOCABULARY_FILE
from spendtrail.llm.runtime import get_tokenizer_path
from tests.llm.samples import generate_prose

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(
            ["score", "fingerprint", "version", "spans", "ids"], pa.string()
        ),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def _folder(path, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), path / f"{name}.parquet"
        )
    return str(path)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: generate_prose(rng, 80) for n in [*range(40), None]} | {
        40: generate_prose(rng, 30_000)
    }
    low_quality = {
        n: " | ".join(generate_prose(rng, 80).upper().split()) for n in range(50, 65)
    }
    benchmark_text = generate_prose(rng, 25)
    injected = {
        70: clean[1],
        71: f"{clean[40]} ba",
        72: f"{generate_prose(rng, 60)} {benchmark_text}",
        74: "",
    }
    pii_text = f"{generate_prose(rng, 60)} kim@example.org"
    rows = [
        *(clean | low_quality | injected | {73: None, 75: pii_text}).items(),
        (2, clean[2]),
    ]
    input_dir = _folder(
        tmp_path,
        documents=[(n, text, text and len(text) or None, "theirs") for n, text in rows],
        labels=[*((n, 1) for n in [*clean, 73, 74]), *((n, 0) for n in low_quality)],
        benchmark=[(1, benchmark_text)],
    )
    result = corpus_pipeline.run(spark, input_dir).collect()

    reference = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    expected = clean | {73: None, 75: pii_text.replace("kim@example.org", "[EMAIL]")}
    assert sorted((row.doc_id for row in result), key=str) == sorted(expected, key=str)
    for row in result:
        text = expected[row.doc_id]
        assert row.ids == reference.encode(text or "", add_special_tokens=False).ids
        assert (row.n_chars, row.score) == (text and len(text), "theirs")


def test_empty_input_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, _folder(tmp_path))
    assert result.isEmpty() and {"doc_id", "ids", "n_tokens"} <= set(result.columns)
