"""Helpers to create, union and conform DataFrames, and to run actions concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as names or control totals.

    Building it through Arrow yields a local relation whose size is known to the planner.
    """
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in to_struct_type(schema)
        )
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently to keep the cluster busy."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
