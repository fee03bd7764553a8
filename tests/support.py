"""Helpers for building test DataFrames and comparing them with SQL results or each other."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField, StructType

from spendtrail.primitives.frames import to_struct_type, create_local_df
from spendtrail.sources.csv_files import write_csv
from spendtrail.sources.schemas import EXTRACTS, EXTRA_TABLES, STAGING_TABLES

# Make Spark plan a few thousand rows the way it would plan a large dataset.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=offset)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from dicts. Missing columns are null; decimal columns accept any number."""
    struct = to_struct_type(schema)

    def coerce_value(field: StructField, value: object) -> object:
        is_decimal = isinstance(field.dataType, DecimalType) and value is not None
        return Decimal(str(value)) if is_decimal else value

    def to_record(row: dict) -> list:
        assert row.keys() <= set(struct.names), row.keys() - set(struct.names)
        return [coerce_value(field, row.get(field.name)) for field in struct]

    return create_local_df(spark, struct, map(to_record, rows))


def make_rows(columns: str, *rows: Sequence, **defaults: object) -> list[dict]:
    """Build row dicts from space-separated column names, row values and shared defaults."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_staging_tables(
    spark: SparkSession, **table_rows: Iterable[dict]
) -> dict[str, DataFrame]:
    """Build all eight staging tables (empty by default), plus any extra tables specified."""
    return {
        name: make_df(spark, layout.schema, table_rows.get(name, ()))
        for name, layout in (STAGING_TABLES | EXTRA_TABLES).items()
        if name in STAGING_TABLES or name in table_rows
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, as scalars if one column is specified and as tuples otherwise."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in EXTRACTS | STAGING_TABLES | EXTRA_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key in which floats only break ties, so rounding cannot misalign rows."""
    exact_key = [(type(v).__name__, 0 if isinstance(v, float) else v) for v in row]
    return exact_key, [v for v in row if isinstance(v, float)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return type(one) is type(other) and one == other


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats have a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual.collect(), expected.collect())


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that columns and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result.columns == expected.columns
        ), f"{result.columns} != {expected.columns}"
        rows = result.collect()
        assert_rows_equal(rows, expected.fetchall())
    return len(rows)


def write_extract_csv(raw_dir: object, name: str, df: DataFrame) -> None:
    """Append the DataFrame to an extract's directory as a single CSV file."""
    write_csv(df.coalesce(1), f"{raw_dir}/{name}", mode="append")


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().executedPlan().toString()


def get_completed_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return Spark's metrics for its completed stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = map(
        jvm_sc.statusStore().lastStageAttempt, {n for job in jobs for n in job.stageIds}
    )
    return [stage for stage in stages if stage.numCompleteTasks()]


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows that its scans read."""
    return sum(stage.inputRecords() for stage in get_completed_stages(spark, action))


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_checks_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run a check for each name in a thread pool. Each future holds its result or exception."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in names}


class Interrupted(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(
    owner: object, attribute: str, when: Callable[..., bool]
) -> Iterator[None]:
    """Patch a function to raise ``Interrupted`` if its positional arguments satisfy ``when``."""
    original = getattr(owner, attribute)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise Interrupted
        return original(*args, **kwargs)

    with patch.object(owner, attribute, wrapper):
        yield
