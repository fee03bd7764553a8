"""Runtime helpers for corpus operators: session defaults, code distribution and bounded lookups."""

import io
import os
import zipfile
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendtrail.session import SQL_DEFAULTS, apply_defaults
from spendtrail.storage import (
    materialize,
    scratch_scope,
    get_table_size_bytes,
    make_work_folder,
    write_bytes,
)

CORPUS_DEFAULTS = SQL_DEFAULTS | {
    # Each row holds a full document, so default-sized batches would take hundreds of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2MB",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
# Spark reuses Python workers, so memory retained by one task stays allocated in later stages.
WORKER_DEFAULTS = {
    # Arrow's default allocator retains freed pages, so numpy and Python cannot reuse them.
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_SHIP_PACKAGE_LOCK = Lock()


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def apply_corpus_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``CORPUS_DEFAULTS`` and ``WORKER_DEFAULTS`` where unset, and return the session."""
    for name, value in WORKER_DEFAULTS.items():
        spark.sparkContext.environment.setdefault(name, value)
    return apply_defaults(spark, CORPUS_DEFAULTS)


def release_memory() -> None:
    """Release a worker's unused Arrow memory to the OS after a memory-intensive operation."""
    pa.default_memory_pool().release_unused()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per application, unless it was loaded from an archive."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if _PACKAGE_DIR.is_dir() and _ARCHIVE_NAME not in map(
            os.path.basename, sc.listFiles
        ):
            path = f"{make_work_folder(spark, 'code')}/{_ARCHIVE_NAME}"
            write_bytes(spark, path, _zip_package())
            sc.addPyFile(path)


def get_tokenizer_path(name: str) -> str:
    """Return the path to a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lookup_table(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize ``df`` for a join, with a broadcast hint if it fits the row and byte limits."""
    materialized = materialize(df)
    can_broadcast = (
        get_table_size_bytes(materialized) <= MAX_BROADCAST_BYTES
        and materialized.count() <= max_rows
    )
    return F.broadcast(materialized) if can_broadcast else materialized


def collect_most_frequent(df: DataFrame, count_expr: str, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` top rows by ``count_expr``, keeping or dropping ties as a group.

    The cutoff comes from a histogram of the counts, which has at most ``sqrt(2 * sum(counts))``
    entries. This avoids a sort, in which every partition would send its own top ``max_rows`` rows.
    """
    with scratch_scope(df.sparkSession):
        materialized = materialize(df)
        histogram = sorted(
            materialized.groupBy(F.expr(count_expr)).count().collect(), reverse=True
        )
        running_totals = accumulate(n_rows for _, n_rows in histogram)
        cutoff = next(
            (
                row[0]
                for row, n_rows in zip(histogram, running_totals)
                if n_rows > max_rows
            ),
            0,
        )
        return sorted(materialized.filter(F.expr(count_expr) > cutoff).collect())


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over a batch of texts as bytes, treating nulls as empty."""
    return (text or b"" for text in texts.cast(pa.large_binary()).to_pylist())


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over a batch as strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))
