"""Readers for a directory of Parquet tables, each a ``<name>.parquet`` file or subdirectory."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from spendtrail.sources.schemas import (
    ARRIVAL_COLUMNS,
    EXTRACTS,
    EXTRA_TABLES,
    STAGING_TABLES,
    struct_field,
)

# DataFrames by table name, for operators that read several staging tables. A plain dict works too.
Tables = Mapping[str, DataFrame]


class ParquetFolder(Tables):
    """A mapping that lazily reads each Parquet table with its declared schema."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
    ):
        self._spark = spark
        self._folder = folder
        self._schemas = schemas

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._spark.read.schema(self._schemas[name])
        return reader.parquet(f"{self._folder}/{name}.parquet")

    def __contains__(self, name: object) -> bool:
        return name in self._schemas

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)


def read_staging_tables(spark: SparkSession, folder: str, *extra_names: str) -> Tables:
    """Read the eight normalised staging tables and any requested ``EXTRA_TABLES``."""
    layouts = STAGING_TABLES | {name: EXTRA_TABLES[name] for name in extra_names}
    return ParquetFolder(
        spark, folder, {name: layout.schema for name, layout in layouts.items()}
    )


def read_goods_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the goods document headers as ingested, including ``row_no``."""
    return read_staging_tables(spark, folder, "mkpf")["mkpf"]


def raw_extracts(spark: SparkSession, folder: str) -> Tables:
    """Read the four raw extracts with their business columns as strings."""
    arrival_fields = [struct_field(name) for name in ARRIVAL_COLUMNS]
    schemas = {
        name: StructType(
            arrival_fields + [StructField(c, StringType()) for c in layout.columns]
        )
        for name, layout in EXTRACTS.items()
    }
    return ParquetFolder(spark, folder, schemas)
