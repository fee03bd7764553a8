"""Utilities for small files and scratch directories on Spark's configured Hadoop file system."""

import re
import tempfile
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_LINE_CHUNK_SIZE = 4096
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time."""

    path: str
    size: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths in a directory that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])


def list_data_files(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Recursively yield the files at or under a path, skipping hidden and empty ones."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        if entry_path.rpartition("/")[2].startswith((".", "_")):
            continue
        if status.isDirectory():
            yield from list_data_files(spark, entry_path)
        elif size := status.getLen():
            yield FileInfo(entry_path, size, status.getModificationTime())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first non-empty line, with its line ending, of a possibly compressed UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = (
        None
        if path.endswith(".csv")
        else codec_factory(fs.getConf()).getCodec(hadoop_path)
    )
    raw_stream, buffer = fs.open(hadoop_path), b""
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        # Read at least one byte past the line break to distinguish CR from CRLF.
        while not re.search(rb"[\r\n].", buffer, re.DOTALL):
            if not (chunk := bytes(stream.readNBytes(_LINE_CHUNK_SIZE + len(buffer)))):
                break
            buffer = (buffer + chunk).removeprefix(BOM_UTF8).lstrip(b"\r\n")
    return next(iter(buffer.splitlines(keepends=True)), b"").decode(errors="replace")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    if (
        folder := spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendtrail-"))
    return spark.sparkContext.getCheckpointDir()


def make_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique scratch directory in shared storage that is deleted on application exit."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(
    rows: DataFrame,
    reader: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Evaluate a DataFrame once by writing it to Parquet in shared storage and reading it back.

    This truncates the lineage in a way that survives executor loss. Readers benefit from column
    pruning, and the planner gets accurate size statistics before choosing a join strategy. The
    files are deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    spark = reader or rows.sparkSession
    folder = make_work_folder(spark, "rows")
    if (scratch_paths := _scoped_paths.get()) is not None:
        scratch_paths.append(folder)
    rows.write.mode("append").options(**(options or {})).parquet(
        folder, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(folder)


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files backing a stored table."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the directories that ``materialize`` created inside the block.

    Yields a ``materialize`` bound to the outer scope, for results that must outlive the block.
    """
    scratch_paths: list[str] = []
    outer_context = copy_context()
    token = _scoped_paths.set(scratch_paths)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_paths.reset(token)
        for folder in scratch_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
