"""Tests for the built-in corpus queries on the sample tables, against reference implementations."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spendtrail.llm import queries
from spendtrail.llm.runtime import get_tokenizer_path
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_rows_equal, data_dir, values


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def _read_column_by_id(folder, table_name, column):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def _sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_quality_is_predicted_for_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = _read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_pii_digests_and_counts_match_reference(spark, folder):
    texts = _read_column_by_id(folder, "documents", "text")
    rows = queries.personal_data(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == _sha256(",".join(spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_all_pages_round_trip_through_archives(spark, folder):
    pages = _read_column_by_id(folder, "pages", "html")
    digests = values(queries.archived_pages(spark, folder), "page_id", "payload_digest")
    assert sorted(digests) == sorted(
        (page_id, _sha256(html or "")) for page_id, html in pages.items()
    )


def test_detected_languages_match_declared_languages(spark, folder):
    rows = values(
        queries.page_languages(spark, folder), "text_language", "language", "declared"
    )
    assert sum(len(set(row)) == 1 for row in rows) >= 0.9 * len(
        _read_column_by_id(folder, "pages", "url")
    )


def test_token_digests_match_reference_tokenizer(spark, folder):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY_FILE))
    expected = []
    for doc_id, text in _read_column_by_id(folder, "documents", "text").items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        digest_inputs = struct.pack(f"<{len(ids)}I", *ids), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append((doc_id, len(ids), *map(_sha256, digest_inputs)))
    assert_rows_equal(queries.token_round_trip(spark, folder).collect(), expected)


def test_fingerprints_are_formatted_as_hex(spark, folder):
    texts = _read_column_by_id(folder, "documents", "text")
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert {row[:2] for row in rows} == {
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()
    }
    assert any(row.component_id < row.doc_id for row in rows)


def test_hosts_are_blocked_by_keyword_when_no_rule_matches(spark):
    rows = (
        queries.url_verdicts(spark, data_dir("sf0.01")).filter("rule IS NULL").collect()
    )
    blocked_keywords = ("casino", "bets", "pills", "adult", "spam", "ads-")
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all(
        (row.verdict == "block") == any(w in row.host for w in blocked_keywords)
        for row in rows
    )


def test_contamination_matches_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL)
        actual = queries.benchmark_contamination(spark, folder).drop("n_near_items")
        assert actual.columns == expected.columns
        assert_rows_equal(actual.collect(), expected.fetchall())
