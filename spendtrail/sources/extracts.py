"""Read delivered CSV extracts into typed DataFrames.

A *raw* extract has ``row_no`` and ``extracted_on``, then every business field as a raw string.
A *typed* extract has the same columns cast to their target types.
"""

import hashlib
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail import storage
from spendtrail.functions.parsing import build_parse_sql
from spendtrail.primitives.frames import create_local_df
from spendtrail.sources import csv_files
from spendtrail.sources.schemas import ARRIVAL_COLUMNS, EXTRACTS, TableLayout

log = logging.getLogger(__name__)

# Alternative file names for extracts named after their source tables.
_SOURCE_FILE_NAMES = {
    "order_extract": "EKKO_EKPO.csv",
    "requisition_extract": "EBAN.csv",
    "receipt_extract": "MSEG.csv",
    "invoice_extract": "RBKP_RSEG.csv",
}
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_MAX_ROWS_PER_FILE = 1 << 33


def cast_extract(raw_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Cast a raw extract to its target types. Empty and unparseable fields become null."""
    return raw_df.selectExpr(
        *ARRIVAL_COLUMNS,
        *(f"{build_parse_sql(field)} AS {field.name}" for field in layout.schema),
    )


def _with_arrival_from_columns(string_df: DataFrame, layout: TableLayout) -> DataFrame:
    error_expr = f"raise_error('A row of {layout.name} has no readable row_no')"
    return string_df.selectExpr(
        f"coalesce(try_cast(row_no AS bigint), {error_expr}) AS row_no",
        "try_cast(extracted_on AS date) AS extracted_on",
        *layout.columns,
    )


def _with_arrival_from_file_metadata(
    string_df: DataFrame, layout: TableLayout, files: list[storage.FileInfo]
) -> DataFrame:
    """Derive ``row_no`` from path and row order, and ``extracted_on`` from the file's mtime."""
    file_offsets_df = create_local_df(
        string_df.sparkSession,
        "file_path string, first_row_no bigint, file_date date",
        [
            (
                path,
                index * _MAX_ROWS_PER_FILE,
                datetime.fromtimestamp(modified_ms / 1000, UTC).date(),
            )
            for index, (path, _, modified_ms) in enumerate(sorted(files))
        ],
    )
    indexed_df = string_df.withColumns(
        {
            "position": F.monotonically_increasing_id() % _MAX_ROWS_PER_FILE,
            # Spark reports the path as a URI, where "+" is literal and must not decode to a space.
            "file_path": F.expr("url_decode(replace(file_path, '+', '%2B'))"),
        }
    )
    numbered_df = indexed_df.join(file_offsets_df, "file_path", "left").selectExpr(
        "first_row_no + position AS row_no",
        "file_date AS extracted_on",
        *layout.columns,
    )
    return _with_arrival_from_columns(numbered_df, layout)


class Delivery:
    """Reader for the extracts in a delivery folder. Files are listed once, on construction.

    An extract is a folder of CSV files or a single file, named after the extract or its source
    tables. If several of these paths exist, all of them are read.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self._spark = spark
        self._raw_dir = raw_dir
        self._files: dict[str, csv_files.FilesByHeader] = {}
        for name in EXTRACTS:
            candidates = (
                f"{raw_dir}/{n}"
                for n in (name, f"{name}.csv", _SOURCE_FILE_NAMES[name])
            )
            if paths := [path for path in candidates if storage.exists(spark, path)]:
                files = (
                    file
                    for path in paths
                    for file in storage.list_data_files(spark, path)
                )
                self._files[name] = csv_files.group_files_by_header(spark, files)

    def digest(self) -> str:
        """Hash the delivered files' paths, sizes and modification times for change detection."""
        return hashlib.sha256(repr(self._files).encode()).hexdigest()

    def numbered(self) -> "Delivery":
        """Require ``row_no`` in every file, as file order is not comparable across deliveries."""
        for files_by_header in self._files.values():
            for header, files in files_by_header.items():
                if "row_no" not in header.names:
                    raise ValueError(
                        f"{files[0].path} needs row_no to be loaded incrementally"
                    )
        return self

    def raw_extracts(self) -> dict[str, DataFrame]:
        """Read all raw extracts, skipping missing ones with a warning."""
        if not self._files:
            raise FileNotFoundError(
                f"{self._raw_dir} has none of {', '.join(EXTRACTS)}"
            )
        for name in EXTRACTS:
            if name not in self._files:
                log.warning(
                    "Extract %s is missing from %s and is skipped", name, self._raw_dir
                )
        return {name: self._raw(EXTRACTS[name]) for name in self._files}

    def extracts(self) -> dict[str, DataFrame]:
        """Read all extracts as typed tables."""
        return {
            name: cast_extract(df, EXTRACTS[name])
            for name, df in self.raw_extracts().items()
        }

    def extract(self, layout: TableLayout) -> DataFrame:
        """Read one extract as a typed table, raising ``FileNotFoundError`` if it is missing."""
        if layout.name not in self._files:
            raise FileNotFoundError(f"{self._raw_dir} has no {layout.name}")
        return cast_extract(self._raw(layout), layout)

    def _raw(self, layout: TableLayout) -> DataFrame:
        """Read a raw extract, resolving each file's columns by case-insensitive header name.

        Cleansing deduplicates by keeping the first row per key, so arrival order matters. It comes
        from the ``row_no`` column if present, and otherwise from file and line order.
        """
        files_by_header = self._files[layout.name]
        for header, files in files_by_header.items():
            if missing := ", ".join(
                name for name in layout.columns if name not in header.names
            ):
                log.warning(
                    "%s lacks columns, which read as null: %s", files[0].path, missing
                )
        string_df = csv_files.read_fields(
            self._spark, files_by_header, [*ARRIVAL_COLUMNS, *layout.columns]
        )
        if any("row_no" in header.names for header in files_by_header):
            return _with_arrival_from_columns(string_df, layout)
        return _with_arrival_from_file_metadata(
            string_df,
            layout,
            [file for files in files_by_header.values() for file in files],
        )


def read_raw_extracts(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Read the raw extracts from a delivery folder."""
    return Delivery(spark, raw_dir).raw_extracts()


def read_extracts(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Read the extracts from a delivery folder as typed tables."""
    return Delivery(spark, raw_dir).extracts()


def read_extract(spark: SparkSession, raw_dir: str, layout: TableLayout) -> DataFrame:
    """Read one extract from a delivery folder as a typed table."""
    return Delivery(spark, raw_dir).extract(layout)


def stream_extract(
    spark: SparkSession,
    raw_dir: str,
    layout: TableLayout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream typed rows from CSV files in the extract's folder. Files must include ``row_no``."""
    columns = [*ARRIVAL_COLUMNS, *layout.columns]
    string_df = csv_files.stream_fields(
        spark, f"{raw_dir}/{layout.name}", columns, files_per_batch
    )
    return cast_extract(_with_arrival_from_columns(string_df, layout), layout)
