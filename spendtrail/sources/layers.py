"""A data layer: a directory of named tables written by one job and read by others."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendtrail import storage
from spendtrail.primitives.frames import (
    to_struct_type,
    run_concurrently,
    create_local_df,
)
from spendtrail.sources import csv_files

FORMATS = ("parquet", "csv")


class IncompleteLayerError(RuntimeError):
    """Raised when reading a layer that has not been completely written."""


class Layer:
    """A set of tables, each stored as a subdirectory of Parquet files or CSV files with headers.

    Writes overwrite an existing table only if a layer created it. A full rebuild records its
    progress in a manifest so that readers can reject a partially written layer. Tables that the
    rebuild no longer produces are truncated to prevent stale reads.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        if file_format not in FORMATS:
            raise ValueError(
                f"The file format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self._manifest_path = self.path("_manifest.json")

    def path(self, name: str) -> str:
        """Return the path of a table in this layer."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        """Write a table in the layer's format, overwriting the output of any previous run."""
        self._claim(name)
        if self.file_format == "csv":
            csv_files.write_csv(df, self.path(name), mode="overwrite")
        else:
            df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table, detecting its file format. Malformed CSV values become null."""
        path = self.path(name)
        if self._is_parquet(name):
            return self.spark.read.schema(schema).parquet(storage.escape_glob(path))
        return csv_files.read_csv(self.spark, path, to_struct_type(schema))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        self.write(name, df)
        return self.read(name, df.schema)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def read_all(self, schemas: Mapping[str, StructType | str]) -> dict[str, DataFrame]:
        """Read the requested tables, skipping any that are not in the layer."""
        manifest = self._manifest()
        if manifest is None:
            available = [
                name for name in schemas if storage.exists(self.spark, self.path(name))
            ]
        elif manifest["complete"]:
            available = [name for name in schemas if name in manifest["tables"]]
        else:
            raise IncompleteLayerError(
                f"The layer in {self.folder} was not written to the end"
            )
        return {name: self.read(name, schemas[name]) for name in available}

    @contextmanager
    def rebuilding(
        self, tables: Sequence[str], source: str | None = None
    ) -> Iterator[None]:
        """Mark the layer as incomplete until the ``with`` block that writes its tables succeeds."""
        previous_tables = set((self._manifest() or {}).get("tables", ()))
        self._record(complete=False, tables=sorted(previous_tables.union(tables)))
        yield
        self.retire(previous_tables.difference(tables))
        self._record(
            complete=True, tables=list(tables), source=source, format=self.file_format
        )

    def retire(self, names: Iterable[str]) -> None:
        """Truncate the named tables, skipping any that this layer did not write."""
        for name in names:
            path = self.path(name)
            if self._is_own(name) and any(
                storage.glob_paths(self.spark, path, "part-*")
            ):
                stored_format = "parquet" if self._is_parquet(name) else "csv"
                df = self.spark.read.load(
                    storage.escape_glob(path), stored_format, header=True
                )
                self.write(name, create_local_df(self.spark, df.schema))

    def is_built_from(self, source: str) -> bool:
        """Return whether the layer is complete, uses this format and was built from ``source``."""
        expected = {"complete": True, "source": source, "format": self.file_format}
        manifest = self._manifest() or {}
        return all(manifest.get(key) == value for key, value in expected.items())

    def _claim(self, name: str) -> None:
        """Mark a table as owned by this layer, so a mistyped path cannot overwrite other data."""
        if not self._is_own(name):
            if storage.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is no output of these jobs, and is kept"
                )
            storage.make_folder(self.spark, self.path(f"_own/{name}"))

    def _is_own(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(f"_own/{name}"))

    def _is_parquet(self, name: str) -> bool:
        return any(storage.glob_paths(self.spark, self.path(name), "*.parquet"))

    def _record(self, **manifest: object) -> None:
        storage.write_text(self.spark, self._manifest_path, json.dumps(manifest))

    def _manifest(self) -> dict | None:
        if not storage.exists(self.spark, self._manifest_path):
            return None
        try:
            return json.loads(storage.read_text(self.spark, self._manifest_path))
        except json.JSONDecodeError:
            return {"complete": False}
