"""Test WARC round trips, format compliance, column pruning and filter pushdown."""

import gzip
import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as ds

from spendtrail.llm import warc_format
from spendtrail.llm.warc import (
    read_page_inventory,
    build_page_records,
    read_warc,
    write_warc,
)
from spendtrail.llm.warc_source import SCHEMA, WarcReader
from tests.llm.samples import table, with_conflicting_columns
from tests.support import values

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_DATE = datetime(2025, 3, 1, 12, tzinfo=UTC)
NESTED_WARC_RECORD = (
    "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
# Synthetic records that mimic the output of a third-party WARC writer.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Length: 23\r\nContent-Type: application/http\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/\r\n"
    + f"Content-Length: {len(NESTED_WARC_RECORD)}\r\n\r\n{NESTED_WARC_RECORD}\r\n\r\n".encode(),
]


def _read_directly(path, columns, *filters):
    reader = WarcReader(
        {"path": str(path)}, type(SCHEMA)([SCHEMA[name] for name in columns])
    )
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        *((n, f"http://a.example/{n}", large_html) for n in (7, 3, 3, 9, None)),
        *(
            (n, None, html)
            for n, html in enumerate(
                [small_html, small_html, None, "", NESTED_WARC_RECORD], start=10
            )
        ),
        (20, "http://b.example/\r\nWARC-Type: forged", "📦\x00\r\n\r\n" * 300_000),
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "digest payload original_id"
    )
    write_warc(build_page_records(pages, WARC_DATE), str(tmp_path), max_file_bytes=1000)

    def expected_row(page_id, _, html):
        payload = (html or "").encode()
        dedup_fields = ("revisit", 3) if page_id in (7, 9) else ("response", None)
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields

    inventory = values(read_page_inventory(spark, str(tmp_path)).drop("url"))
    assert sorted(inventory, key=str) == sorted(
        (expected_row(*row) for row in rows), key=str
    )
    files = [gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()]
    assert len(files) > 2 and all(
        file.startswith(b"WARC/1.1\r\nWARC-Type: re") for file in files
    )
    assert b"".join(files).count(large_html.encode()) == 3
    assert b"".join(files).count(b"\r\nWARC-Date: 2025-03-01T12:00:00Z\r\n") == len(
        rows
    )


def test_empty_table_round_trips_in_background_thread(spark, tmp_path):
    def round_trip():
        write_warc(
            build_page_records(table(spark, PAGES_SCHEMA, []), WARC_DATE),
            str(tmp_path / "new folder"),
        )
        return read_page_inventory(spark, str(tmp_path / "new folder")).collect()

    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(round_trip).result() == []


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        b"".join(map(warc_format.sized_member, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "a member each", "sized members"],
)
def test_reads_third_party_archives_and_rejects_truncated_files(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    rows = _read_directly(tmp_path, ["record_type", "http_head", "payload", "headers"])
    assert [row[:3] for row in rows] == [
        ("warcinfo", None, b"hi"),
        ("response", "HTTP/1.1 200 OK", b"body"),
        ("resource", None, NESTED_WARC_RECORD.encode()),
    ]
    assert ("x-note", "one two") in rows[0][3]
    non_http_filter = ds.Not(ds.StringStartsWith(("target_uri",), "http"))
    assert _read_directly(tmp_path, ["record_type"], non_http_filter) == [("resource",)]

    (tmp_path / "a.warc").write_bytes(content[:-20])
    with pytest.raises(ValueError, match="a.warc is damaged"):
        _read_directly(tmp_path, ["record_type"])


def test_filtered_or_pruned_payload_is_not_decompressed(tmp_path):
    member = warc_format.sized_member(
        warc_format.serialize({"WARC-Type": "request"}, b"z" * 9000)
    )
    # Corrupt the checksum, which is only verified when the whole gzip member is decompressed.
    corrupt_member = member[:-8] + bytes(8)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + warc_format.sized_member(THIRD_PARTY_RECORDS[1])
    )
    type_filter = ds.In(("record_type",), ("response", "revisit"))
    assert _read_directly(tmp_path, ["payload"], type_filter) == [(b"body",)]
    assert _read_directly(tmp_path, ["content_length"]) == [(9000,), (23,)]
    with pytest.raises(ValueError, match="damaged"):
        _read_directly(tmp_path, ["payload"])


def test_partitions_files_by_size_and_skips_uncommitted_files(tmp_path):
    for name, megabytes in {
        "a.warc": 4,
        "b.warc": 1,
        "c.warc.gz": 0,
        "d.warc.gz.open": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(megabytes << 20))
    reader = WarcReader(
        {"path": tmp_path.as_uri(), "maxpartitionbytes": 3 << 20}, SCHEMA
    )
    names = [
        [path.rpartition("/")[2] for path in partition.paths]
        for partition in reader.partitions()
    ]
    assert names == [["a.warc"], ["b.warc", "c.warc.gz"]]


def test_header_filters_are_pushed_down_and_dataframe_is_reusable(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    condition = "record_type <> 'warcinfo' AND content_length > 2"
    records = read_warc(spark, str(tmp_path), where=condition)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan and "BatchScan warc" in plan
    branches = [
        records.filter(records.record_type == record_type)
        for record_type in ("response", "resource")
    ]
    assert values(branches[0].union(branches[1]), "record_type") == [
        "response",
        "resource",
    ]
    assert records.count() == 2
