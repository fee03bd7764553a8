"""Read and write CSV files with headers, preserving whitespace, quotes and embedded newlines.

Multiline CSV is not splittable, so each file is read by a single task. Large tables should be
delivered as many files.
"""

import csv
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendtrail import storage
from spendtrail.functions.parsing import build_format_sql, build_parse_sql
from spendtrail.primitives.frames import create_local_df


class Header(NamedTuple):
    """A file's lower-cased column names, and whether its lines end in CRLF."""

    names: tuple[str, ...]
    is_crlf: bool = False


FilesByHeader = dict[Header, list[storage.FileInfo]]

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    # The default is NUL, which would drop any NUL character that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    # Fail on unescaped quotes, as on a field count mismatch: rows may have been merged.
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_BATCH_OPTIONS = _READ_OPTIONS | {"header": True, "mode": "FAILFAST"}
# Spark normalizes a quoted CRLF to LF when CRLF is the line separator, so use LF instead and strip
# the trailing CR from the last field. Blank lines then start with CR and are skipped as comments.
_CRLF_OPTIONS = {"lineSep": "\n", "comment": "\r"}
# By default, the file stream source skips files more than a week older than the newest file.
_STREAM_OPTIONS = _READ_OPTIONS | {"maxFileAge": "36500d", "recursiveFileLookup": True}
_HEADER_READER_THREADS = 32


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write dates as ``yyyy-MM-dd``, booleans as ``True`` or ``False`` and nulls as empty."""
    string_df = df.selectExpr(
        *(f"{build_format_sql(field)} AS `{field.name}`" for field in df.schema)
    )
    string_df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def _read_header(spark: SparkSession, file: storage.FileInfo) -> Header:
    line = storage.read_first_line(spark, file.path)
    return Header(
        tuple(name.lower() for name in next(csv.reader([line]))), line.endswith("\r\n")
    )


def group_files_by_header(
    spark: SparkSession, files: Iterable[storage.FileInfo]
) -> FilesByHeader:
    """Group CSV files by their header. Only the first line of each is read."""
    files = sorted(files)
    groups = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        for file, header in zip(files, pool.map(partial(_read_header, spark), files)):
            if header.names:
                groups[header].append(file)
    return dict(groups)


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _positions(count: int) -> list[str]:
    return [f"field_{index}" for index in range(count)]


def _fail_on_unclosed_quotes(df: DataFrame, fields: list[str]) -> DataFrame:
    """Fail the read if the last field appears to have an unclosed quote.

    Such a field absorbs subsequent rows without changing the field count, so FAILFAST misses it.
    """
    has_embedded_row = F.col(fields[-1]).rlike(
        rf"\n(?:[^,\n]*+,){{{max(len(fields) - 1, 1)}}}"
    )
    error_message = F.format_string(
        "A quote in the last column of %s is not closed", "file_path"
    )
    checked_path = F.when(has_embedded_row, F.raise_error(error_message)).otherwise(
        F.col("file_path")
    )
    return df.filter(checked_path.isNotNull())


def read_fields(
    spark: SparkSession, files: FilesByHeader, columns: list[str], trusted: bool = False
) -> DataFrame:
    """Read ``columns`` as strings, plus ``file_path``, from ``group_files_by_header`` output.

    Spark resolves CSV columns by position, so each distinct header is scanned separately. Missing
    columns are null, and duplicate column names resolve to the first occurrence. Unless the files
    are ``trusted``, the read fails if the last field appears to contain embedded rows.
    """

    def scan_files(header: Header) -> DataFrame:
        fields = _positions(len(header.names))
        reader = spark.read.options(
            **_BATCH_OPTIONS, **(_CRLF_OPTIONS if header.is_crlf else {})
        )
        paths = [storage.escape_glob(file.path) for file in files[header]]
        df = (
            reader.schema(_build_string_schema(fields))
            .csv(paths)
            .select("*", "_metadata.file_path")
        )
        if not trusted:
            df = _fail_on_unclosed_quotes(df, fields)
        if header.is_crlf:
            last_field = F.regexp_replace(fields[-1], r"\r\z", "")
            df = df.withColumn(fields[-1], F.nullif(last_field, F.lit("")))
        field_by_name = dict(zip(reversed(header.names), reversed(fields)))
        select_exprs = (
            f"{field_by_name.get(name, 'string(NULL)')} AS `{name}`" for name in columns
        )
        return df.selectExpr(*select_exprs, "file_path")

    if not files:
        return create_local_df(spark, _build_string_schema([*columns, "file_path"]))
    return reduce(DataFrame.union, map(scan_files, files))


def stream_fields(
    spark: SparkSession,
    folder: str,
    columns: list[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``columns`` as strings from CSV files arriving in a folder, resolved by header name.

    A stream's schema is fixed before its files are known, so fields are read by position, header
    rows included, and each task resolves them against each file's first row. The stream fails if a
    file lacks a column or has it beyond twice the column count known at startup.
    """
    storage.make_folder(spark, folder)
    sample_file = next(storage.list_data_files(spark, folder), None)
    max_fields = 2 * max(
        len(columns), len(_read_header(spark, sample_file).names) if sample_file else 0
    )

    def resolve_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_path, column_indices = None, []
        for batch in batches:
            run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
            for start, end in pairwise([0, *run_ends]):
                *names, run_path = batch.slice(start, 1).to_pylist()[0].values()
                if run_path != current_path:
                    current_path, start, names = (
                        run_path,
                        start + 1,
                        [(n or "").lower() for n in names],
                    )
                    if missing := [name for name in columns if name not in names]:
                        raise ValueError(
                            f"{current_path} lacks the columns {', '.join(missing)}"
                        )
                    column_indices = [names.index(name) for name in columns]
                yield batch[start:end].select(column_indices).rename_columns(columns)

    reader = spark.readStream.options(**_STREAM_OPTIONS).schema(
        _build_string_schema(_positions(max_fields))
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.csv(storage.escape_glob(folder)).select("*", "_metadata.file_path")
    return df.mapInArrow(resolve_columns, _build_string_schema(columns))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, resolving columns by name. Unparseable values become null."""
    files = group_files_by_header(spark, storage.list_data_files(spark, path))
    string_df = read_fields(spark, files, schema.names, trusted=True)
    return string_df.selectExpr(
        *(f"{build_parse_sql(field)} AS `{field.name}`" for field in schema)
    )
