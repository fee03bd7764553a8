"""Python data source that provides the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Files are accessed through ``pyarrow.fs``, so a path may point to a shared mount, HDFS, S3 or GCS.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from spendtrail.llm import warc_format
from spendtrail.llm.warc_format import BLANK_LINE

# Standard headers with a dedicated column. All headers are also available in `headers`.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in COLUMN_TO_HEADER),
        StructField("content_length", LongType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("file", StringType()),
        StructField("http_head", StringType()),
        StructField("payload", BinaryType()),
    ]
)

_PUSHDOWN_COLUMNS = {*COLUMN_TO_HEADER, "content_length", "file"}
_BLOCK_COLUMNS = {"http_head", "payload"}
_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, values: value in values or (None if None in values else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_DEFAULT_BYTES = 128 << 20
_OPEN_COST_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def _resolve_path(options: Mapping[str, str]) -> tuple[fs.FileSystem, str]:
    if not (path := options.get("path")):
        raise ValueError("The warc format needs one path, of a file or a folder")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def _can_push_down(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _can_push_down(predicate.child)
    is_supported = type(predicate) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
    return is_supported and ".".join(predicate.attribute) in _PUSHDOWN_COLUMNS


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a pushed filter with SQL three-valued logic: comparing with null returns None."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class WarcPartition(ds.InputPartition):
    """The WARC files read by one task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Parses each record's headers, and its block only if projected and the filters match."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        if unknown_cols := set(schema.names) - set(SCHEMA.names):
            raise ValueError(f"WARC records have no columns {sorted(unknown_cols)}")
        self._options = dict(options)
        self._schema = schema
        self._conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down supported header filters, and return the rest for Spark to evaluate."""
        self._conditions = [
            predicate for predicate in filters if _can_push_down(predicate)
        ]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[WarcPartition]:
        """Bin-pack whole files, largest first, into partitions of up to ``maxPartitionBytes``.

        Files are not splittable: a payload may itself contain an archive, so record boundaries
        cannot be detected from an arbitrary offset.
        """
        file_system, root = _resolve_path(self._options)
        files = [file_system.get_file_info(root)]
        if not files[0].is_file:
            files = [
                file
                for file in file_system.get_file_info(
                    fs.FileSelector(root, recursive=True)
                )
                if file.is_file
                and file.path.endswith((".warc", ".warc.gz", ".wet.gz", ".wat.gz"))
            ]
        max_bytes = int(self._options.get("maxpartitionbytes", _DEFAULT_BYTES))
        partitions = [WarcPartition([])]
        partition_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if partition_bytes and partition_bytes + file.size > max_bytes:
                partitions.append(WarcPartition([]))
                partition_bytes = 0
            partitions[-1].paths.append(file.path)
            partition_bytes += file.size + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records in Arrow batches of bounded size."""
        schema = to_arrow_schema(self._schema)
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        file_system, _ = _resolve_path(self._options)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for headers, read_block in warc_format.iter_records(file):
                    row = _extract_header_columns(headers) | {"file": path}
                    if all(
                        _evaluate_filter(predicate, row)
                        for predicate in self._conditions
                    ):
                        yield (
                            row | _extract_block_columns(row, read_block())
                            if needs_block
                            else row
                        )
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _extract_header_columns(headers: dict[str, str]) -> dict:
    standard_cols = {
        column: headers.get(name.lower()) for column, name in COLUMN_TO_HEADER.items()
    }
    return standard_cols | {
        "content_length": int(headers["content-length"]),
        "headers": headers,
    }


def _extract_block_columns(row: dict, block: bytes) -> dict:
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    http_head, _, payload = block.partition(BLANK_LINE)
    return {"http_head": http_head.decode(errors="replace"), "payload": payload}


def _serialize_row(row: dict) -> bytes:
    standard = {name: row.get(column) for column, name in COLUMN_TO_HEADER.items()}
    reserved = {"content-length", *map(str.lower, standard)}
    extra = {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved
    }
    headers = {
        name: value for name, value in (standard | extra).items() if value is not None
    }
    http_head = (
        b"" if row.get("http_head") is None else row["http_head"].encode() + BLANK_LINE
    )
    return warc_format.serialize(headers, http_head + (row.get("payload") or b""))


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The final paths of the uncommitted files written by one task attempt."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes one gzip member per record, and rolls over to a new file after ``maxFileBytes``.

    Files end in ``.open`` until the job commits them, so readers never see the output of an attempt
    that failed, was lost with its executor or ran twice.
    """

    def __init__(self, options: Mapping[str, str]):
        self._options = dict(options)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        """Write one partition."""
        file_system, output_dir = _resolve_path(self._options)
        file_system.create_dir(output_dir)
        max_bytes = int(self._options.get("maxfilebytes", _DEFAULT_BYTES))
        rows = (row for batch in iterator for row in batch.to_pylist())
        members = map(warc_format.sized_member, map(_serialize_row, rows))
        paths = []
        for first_member in members:
            paths.append(f"{output_dir}/{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                f"{paths[-1]}.open", None, _BUFFER_BYTES
            ) as file:
                bytes_written = 0
                for member in chain([first_member], members):
                    bytes_written += file.write(member)
                    if bytes_written >= max_bytes:
                        break
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        """Rename the files from successful task attempts to their final paths."""
        file_system, output_dir = _resolve_path(self._options)
        file_system.create_dir(output_dir)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            file_system.move(f"{path}.open", path)


class WarcDataSource(ds.DataSource):
    """Exposes one row per WARC record, with the columns of ``SCHEMA`` or a requested subset.

    The block of an HTTP message is split into ``http_head`` and ``payload``; any other block is the
    payload. Payloads are returned as archived, without decoding transfer or content encodings.
    """

    @classmethod
    def name(cls) -> str:
        """Return the short name to pass to ``format``."""
        return "warc"

    def schema(self) -> StructType:
        """Return the full record schema."""
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        """Create a reader for the requested schema."""
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        """Create an append-only writer that adds files to a directory."""
        if overwrite:
            raise ValueError("Archives are only ever added to; use mode('append')")
        return WarcWriter(self.options)
