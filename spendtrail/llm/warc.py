"""Write web pages to WARC files with payload deduplication, and read archives as DataFrames."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendtrail.llm.columns import empty_if_null
from spendtrail.llm.runtime import lookup_table, ship_package
from spendtrail.llm.warc_source import SCHEMA, WarcDataSource
from spendtrail.session import apply_defaults
from spendtrail.storage import qualify_path

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_MAX_BROADCAST_DIGESTS = 500_000


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` available to this thread.

    Spark 4.1 reuses the filters last pushed down to a loaded Python source in all its later scans.
    Reload the source for each query, or use ``read_warc``, whose result is safe to reuse.
    """
    ship_package(spark)
    apply_defaults(spark, {"spark.sql.python.filterPushdown.enabled": "true"})
    # Python formats are looked up in the thread's active session, which a new thread lacks.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(SCHEMA.names),
    where: Column | str | None = None,
    max_partition_bytes: int = 32 << 20,
) -> DataFrame:
    """Read a WARC file or directory tree, optionally filtered by a predicate on ``columns``.

    Predicates in ``where`` on the record type and other headers are evaluated before a record's
    block is read, and blocks are decoded only if ``columns`` includes ``payload`` or ``http_head``.
    Missing headers are null, a directory without archives gives no rows, and a corrupt file raises
    an error.
    """
    register(spark)
    reader = spark.read.format("warc").schema(
        StructType([SCHEMA[name] for name in columns])
    )
    records = reader.option("maxPartitionBytes", max_partition_bytes).load(
        qualify_path(spark, path)
    )
    filtered = records if where is None else records.filter(where)
    # observe() blocks pushdown of later filters, so every scan gets the same pushed filters.
    return filtered.observe(f"warc-{uuid.uuid4().hex}", F.count("*").alias("n_records"))


def _format_record_id(page_id_col: str) -> Column:
    return F.format_string("<urn:sha256:%s:page:%s>", "digest", page_id_col)


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, ":page:(.*)>$", 1).try_cast("long")


def build_page_records(
    pages: DataFrame, archived_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one WARC record per ``(page_id, url, html)`` row, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response, and the others become revisits that reference it and have no payload. The
    aggregation shuffles digests rather than payloads.

    Null HTML is treated as empty, a null URL gives no target URI, and line breaks in a URL are
    percent-encoded. Rows tied for the lowest ID are all responses, as are rows with a null ID.
    Other columns are ignored. Payloads are never truncated, and empty input gives no records.
    """
    payload = empty_if_null("html").cast("binary")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "n_bytes": F.length("payload")}
    )
    duplicates = (
        hashed_pages.filter(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id"))
        .filter("original_id < last_id")
    )
    is_revisit = F.col("page_id") > F.col("original_id")
    length = F.col("n_bytes").cast("string")
    profile = F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE)
    extra_headers = F.create_map(
        F.lit("WARC-Profile"), profile, F.lit("Payload-Length"), length
    )
    return hashed_pages.join(
        lookup_table(duplicates, _MAX_BROADCAST_DIGESTS), "digest", "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _format_record_id("page_id").alias("record_id"),
        F.lit(f"{archived_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias(
            "target_uri"
        ),
        F.when(is_revisit, _format_record_id("original_id")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        extra_headers.alias("headers"),
        F.concat(F.lit(_HTTP_HEAD), length).alias("http_head"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )


def write_warc(
    records: DataFrame, output_dir: str, max_file_bytes: int = 128 << 20
) -> None:
    """Append records with any subset of the ``read_warc`` columns to a directory of WARC files."""
    register(records.sparkSession)
    writer = (
        records.write.format("warc")
        .option("maxFileBytes", max_file_bytes)
        .mode("append")
    )
    writer.save(qualify_path(records.sparkSession, output_dir))


def read_page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """List archived ``build_page_records`` output with each page's full payload size and SHA-256.

    These are computed from the stored payload for responses, and read from headers for revisits.
    """
    common_cols = ["record_id", "record_type", "refers_to", "target_uri"]
    responses = read_warc(
        spark, path, [*common_cols, "payload"], "record_type = 'response'"
    ).select(
        *common_cols,
        F.length("payload").cast("long").alias("n"),
        F.sha2("payload", 256).alias("digest"),
    )
    header_exprs = [
        "bigint(headers['payload-length'])",
        "substring_index(payload_digest, ':', -1)",
    ]
    revisits = read_warc(
        spark,
        path,
        [*common_cols, "payload_digest", "headers"],
        "record_type = 'revisit'",
    ).selectExpr(*common_cols, *header_exprs)
    return responses.union(revisits).select(
        _parse_page_id("record_id").alias("page_id"),
        F.col("n").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
