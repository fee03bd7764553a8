"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The input tables are ``documents (doc_id, text, lang)``, ``labels (doc_id, quality)``, ``benchmark
(item_id, text)`` and ``pages (page_id, url, html)``. Long outputs are reported as SHA-256 digests
so that runs can be compared cheaply.
"""

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm import bpe, language, pii, quality, simhash, urls, warc
from spendtrail.llm.columns import strip_html
from spendtrail.llm.decontamination import compute_contamination
from spendtrail.llm.pii_candidates import PII_KINDS
from spendtrail.llm.pii_examples import generate_synthetic_examples
from spendtrail.llm.postings import PositionalIndex
from spendtrail.llm.runtime import (
    read_corpus_table,
    apply_corpus_defaults,
    get_tokenizer_path,
)
from spendtrail.storage import make_work_folder

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
WINDOW_WORDS = 10
VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)

# Brute-force DuckDB version of `benchmark_contamination`: compares all document and item n-grams.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def build_quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Train a classifier on ``labels.quality``, holding out a fixed third of ids for evaluation."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~_is_held_out())
    docs = read_corpus_table(spark, sf_dir, "documents")
    return quality.train_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(apply_corpus_defaults(spark), sf_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = build_quality_model(spark, sf_dir).score(docs)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the strict matches."""
    docs = read_corpus_table(apply_corpus_defaults(spark), sf_dir, "documents")
    detections = pii.train_detector(generate_synthetic_examples(spark)).detect(docs)
    strict_spans = F.filter("spans", lambda span: span["is_strict"])

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage and read back their inventory."""
    pages = read_corpus_table(apply_corpus_defaults(spark), sf_dir, "pages")
    folder = make_work_folder(spark, "archives")
    warc.write_warc(warc.build_page_records(pages, datetime.now(UTC)), folder)
    return warc.read_page_inventory(spark, folder)


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on all labelled documents."""
    model = language.train_text_model(
        read_corpus_table(apply_corpus_defaults(spark), sf_dir, "documents")
    )
    return language.identify_languages(read_corpus_table(spark, sf_dir, "pages"), model)


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with token ``ids``, the token count and a digest of the decoded text."""
    tokenizer = bpe.BpeTokenizer(get_tokenizer_path(VOCABULARY_FILE))
    decoded = bpe.decode(
        bpe.encode(docs, tokenizer), tokenizer, output="decoded_sha256"
    )
    return decoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "decoded_sha256": F.sha2("decoded_sha256", 256),
        }
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus_table(apply_corpus_defaults(spark), sf_dir, "documents").select(
        "doc_id", "text"
    )

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (ids.astype("<u4") for ids in token_ids.to_numpy(zero_copy_only=False))
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    return encode_and_decode(docs).select(
        "doc_id",
        "n_tokens",
        hash_token_ids("ids").alias("ids_sha256"),
        "decoded_sha256",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_corpus_table(apply_corpus_defaults(spark), sf_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained on the crawl."""
    pages = read_corpus_table(apply_corpus_defaults(spark), sf_dir, "pages")
    word_model = urls.train_word_model(pages.select(strip_html("html").alias("text")))
    classifier = urls.train_url_classifier(
        urls.generate_weak_labels(pages, word_model), word_model
    )
    classified = classifier.judge(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    index = PositionalIndex.build(
        read_corpus_table(apply_corpus_defaults(spark), sf_dir, "documents")
    )
    overlaps = compute_contamination(
        index, read_corpus_table(spark, sf_dir, "benchmark"), WINDOW_WORDS
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
