"""Incremental Parquet tables that write each load or micro-batch to its own folder.

The cost of a load scales with its changes rather than the table size, and an interrupted job leaves
the table unchanged. Concurrent writers are not supported. Superseded folders are never read or
listed again, and their cleanup is left to the storage retention policy.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from spendtrail import storage
from spendtrail.primitives.frames import (
    to_struct_type,
    create_local_df,
    conform_to_schema,
)
from spendtrail.primitives.keyed import (
    get_key_range_span,
    get_first_per_key,
    filter_by_keys,
    key_range_id,
    null_safe_join,
)

LOAD_NO = "load_no"
IS_ABSENT = "is_absent"

_COMMIT_MARKER = "_COMMITTED"
_LATEST_POINTER = "_LATEST"
_RANGE_COLUMN = "key_range"


class _LoadStore:
    """Numbered load folders, each committed by a marker file, with a pointer to the latest load."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = to_struct_type(schema)

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed load number, optionally limited to those below ``before``."""
        pointer_path = f"{self.folder}/{_LATEST_POINTER}"
        if not storage.exists(self.spark, pointer_path):
            return None
        pointer_json = storage.read_text(self.spark, pointer_path)
        load_no = (
            json.loads(pointer_json) if pointer_json else self._latest_by_listing()
        )
        while None not in (load_no, before) and load_no >= before:
            load_no = self._marker(load_no)["previous"]
        return load_no

    def _latest_by_listing(self) -> int:
        """Recover the latest load number from commit markers after an interrupted pointer write."""
        markers = storage.glob_paths(
            self.spark, self.folder, f"{LOAD_NO}=*/{_COMMIT_MARKER}"
        )
        return max(int(path.rpartition("=")[2].partition("/")[0]) for path in markers)

    def _path(self, load_no: int) -> str:
        return f"{self.folder}/{LOAD_NO}={load_no}"

    def _marker(self, load_no: int) -> dict:
        return json.loads(
            storage.read_text(self.spark, f"{self._path(load_no)}/{_COMMIT_MARKER}")
        )

    @contextmanager
    def _writing(self, load_no: int) -> Iterator[dict]:
        """Roll back any earlier attempt at a load, yield its metadata to update, then commit."""
        latest = self.latest()
        previous = self.latest(before=load_no)
        if latest not in (previous, load_no):
            raise ValueError(
                f"Load {load_no} comes too late: load {latest} is already stored"
            )
        if latest == load_no:
            self._note(_LATEST_POINTER, previous)
        commit_metadata = {"previous": previous}
        yield commit_metadata
        self._note(f"{LOAD_NO}={load_no}/{_COMMIT_MARKER}", commit_metadata)
        self._note(_LATEST_POINTER, load_no)

    def _note(self, relative_path: str, value: object) -> None:
        storage.write_text(
            self.spark, f"{self.folder}/{relative_path}", json.dumps(value)
        )


class SnapshotTable(_LoadStore):
    """A table that stores a full snapshot for each load."""

    def write(self, load_no: int, df: DataFrame) -> None:
        """Write a snapshot. Load numbers must increase, but the latest load may be retried."""
        with self._writing(load_no):
            conform_to_schema(df, self.schema).write.mode("overwrite").parquet(
                self._path(load_no)
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one before the given load."""
        if (latest := self.latest(before)) is None:
            return create_local_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            storage.escape_glob(self._path(latest))
        )


class Journal(_LoadStore):
    """An append-only log of numbered loads, range-partitioned and sorted by a column.

    Compaction is tiered: once ``loads_per_fold`` folders cover the same number of loads, they are
    merged into one, applying ``reduce`` if given. Read and write amplification therefore grow
    logarithmically with the number of loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        ranged_by: str | None = None,
        loads_per_fold: int = 8,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, folder, schema)
        self._stored = StructType([*self.schema, StructField(LOAD_NO, IntegerType())])
        self._ranged_by = ranged_by or LOAD_NO
        self._loads_per_fold = loads_per_fold
        self._reduce = reduce

    def write(self, load_no: int, df: DataFrame, apart_by: str | None = None) -> None:
        """Append a load, subpartitioned by ``apart_by`` if set. The latest load may be retried."""
        with self._writing(load_no) as commit_metadata:
            span, parts = self._layout()
            while (
                len(smallest_parts := _get_smallest_parts(parts))
                >= self._loads_per_fold
            ):
                n_loads = sum(map(parts.pop, smallest_parts))
                compacted_part = f"_folded/{n_loads}-loads-before-{load_no}"
                self._store(
                    self._reduce(self._scan(smallest_parts)),
                    compacted_part,
                    span,
                    apart_by,
                )
                parts[compacted_part] = n_loads
            new_part = f"{LOAD_NO}={load_no}"
            self._store(
                df.withColumn(LOAD_NO, F.lit(load_no)), new_part, span, apart_by
            )
            commit_metadata.update(span=span, parts=parts | {new_part: 1})

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read rows with their ``load_no`` from all committed loads, or those before a given load.

        If ``near`` is given, its values in the range column are used for partition pruning.
        """
        span, parts = self._layout(before)
        return self._scan_near(list(parts), span, near)

    def rest(self, before: int, near: DataFrame) -> DataFrame:
        """Return the same rows as ``read``, excluding the oldest folder."""
        span, parts = self._layout(before)
        return self._scan_near(list(parts)[1:], span, near)

    def load(self, load_no: int) -> DataFrame:
        """Read the rows written by a single committed load."""
        return self._scan([f"{LOAD_NO}={load_no}"])

    def oldest_and_rest(
        self, before: int | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the same rows as ``read``, split into the oldest folder and the rest, if any."""
        parts = list(self._layout(before)[1])
        return self._scan(parts[:1]), self._scan(parts[1:]) if parts[1:] else None

    def _layout(self, before: int | None = None) -> tuple[int, dict[str, int]]:
        """Return the key range span and a mapping of active folders to their load counts."""
        if (latest := self.latest(before)) is None:
            return get_key_range_span(self.spark), {}
        commit_metadata = self._marker(latest)
        return commit_metadata["span"], commit_metadata["parts"]

    def _scan_near(
        self, parts: Sequence[str], span: int, near: DataFrame | None
    ) -> DataFrame:
        if near is None or not parts:
            return self._scan(parts)
        range_ids = (
            near.select(key_range_id(near, self._ranged_by, span)).distinct().collect()
        )
        return self._scan(parts, "{" + ",".join(str(row[0]) for row in range_ids) + "}")

    def _scan(self, parts: Sequence[str], range_glob: str = "*") -> DataFrame:
        paths = [
            storage.escape_glob(path)
            for part in parts
            for path in storage.glob_paths(
                self.spark, self.folder, f"{part}/{_RANGE_COLUMN}={range_glob}"
            )
        ]
        if not paths:
            return create_local_df(self.spark, self._stored)
        return self.spark.read.schema(self._stored).parquet(
            *paths, recursiveFileLookup=True
        )

    def _store(self, df: DataFrame, part: str, span: int, apart_by: str | None) -> None:
        df = conform_to_schema(df, self._stored)
        is_range_partitioned = self._ranged_by != LOAD_NO
        if (
            is_range_partitioned
            and _is_aqe_enabled(self.spark)
            and not _is_aqe_enabled(df.sparkSession)
        ):
            # Micro-batches of a stateful stream belong to a session with AQE disabled.
            df = storage.materialize(df, self.spark)
        partition_cols = {_RANGE_COLUMN: key_range_id(df, self._ranged_by, span)}
        partition_cols |= {"kind": F.col(apart_by)} if apart_by else {}
        df = df.withColumns(partition_cols)
        if is_range_partitioned:
            df = _repartition_by_key_range(df).sortWithinPartitions(
                *partition_cols, self._ranged_by
            )
        df.write.partitionBy(*partition_cols).mode("overwrite").parquet(
            f"{self.folder}/{part}"
        )


class KeyedTable:
    """A merge-on-read table that exposes the most recently loaded row for each key.

    A row with ``is_absent`` set is a tombstone: it is stored to mark its key as deleted, but hidden
    from reads. The table is range-partitioned by the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        loads_per_fold: int = 8,
    ):
        journal_schema = StructType(
            [*to_struct_type(schema), StructField(IS_ABSENT, BooleanType())]
        )
        self.key = list(key)
        self.changes = Journal(
            spark,
            f"{folder}/changes",
            journal_schema,
            key[0],
            loads_per_fold,
            reduce=self._last,
        )

    def next_load_no(self) -> int:
        """Return the number following the latest committed load, starting from 1."""
        return (self.changes.latest() or 0) + 1

    def upsert(self, load_no: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. ``is_absent`` is optional."""
        self.changes.write(load_no, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those that were current before the given load."""
        df, changes_df = self.changes.oldest_and_rest(before)
        if changes_df is not None:
            updates_df = self._last(changes_df)
            unchanged_df = null_safe_join(
                df, updates_df.select(*self.key), self.key, "left_anti"
            )
            df = unchanged_df.union(updates_df)
        return _drop_tombstones(df)

    def lookup(
        self, load_df: DataFrame, before: int, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest row prior to load ``before`` for each key in a materialized load.

        Tombstones are included. ``join_keys`` defaults to the full key and must be a prefix of it.
        """
        join_keys = list(join_keys) or self.key
        versions_df = self.changes.read(before, near=load_df)
        matched_df = null_safe_join(
            versions_df, load_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        return self._last(matched_df).drop(LOAD_NO)

    def having(
        self,
        load_df: DataFrame,
        column: str,
        before: int,
        output_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the rows that match a materialized load on ``column``.

        Only rows that were current prior to load ``before`` are returned. Pass ``output_cols`` to
        avoid reading unneeded columns.
        """
        output_cols = output_cols or [
            name for name in self.changes.schema.names if name != IS_ABSENT
        ]
        if column == self.key[0]:
            return _drop_tombstones(self.lookup(load_df, before, [column])).select(
                *output_cols
            )
        versions_df = self.changes.read(before).filter(f"{IS_ABSENT} IS NOT TRUE")
        required_cols = dict.fromkeys([*self.key, *output_cols, LOAD_NO])
        matched_df = storage.materialize(
            filter_by_keys(versions_df, load_df, [column]).select(*required_cols)
        )
        # The oldest folder has one row per key, so only the others can hold a newer version.
        changes_df = self.changes.rest(before, near=matched_df)
        latest_load_df = changes_df.groupBy(*self.key).agg(
            F.max(LOAD_NO).alias("_latest")
        )
        joined_df = null_safe_join(matched_df, latest_load_df, self.key, "left")
        return joined_df.filter(f"_latest IS NULL OR _latest = {LOAD_NO}").select(
            *output_cols
        )

    def beside_stored(self, load_df: DataFrame, before: int) -> DataFrame:
        """Add a ``stored`` struct column with each key's ``lookup`` row, or null if unmatched."""
        if self.changes.latest(before) is None:
            return load_df.withColumn("stored", F.lit(None).cast(self.changes.schema))
        load_df = storage.materialize(load_df)
        stored_df = self.lookup(load_df, before).selectExpr(
            *self.key, "struct(*) AS stored"
        )
        return null_safe_join(load_df, stored_df, self.key, "left")

    def _last(self, versions_df: DataFrame) -> DataFrame:
        return get_first_per_key(versions_df, self.key, [F.desc(LOAD_NO)])


def _is_aqe_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"


def _repartition_by_key_range(df: DataFrame) -> DataFrame:
    """Repartition by key range to prevent every task from writing a file to every range.

    The rebalance hint also splits skewed ranges, but Spark ignores it when AQE is disabled.
    """
    if _is_aqe_enabled(df.sparkSession):
        return df.hint("rebalance", _RANGE_COLUMN)
    return df.repartition(_RANGE_COLUMN)


def _get_smallest_parts(parts: dict[str, int]) -> list[str]:
    return [part for part, n_loads in parts.items() if n_loads == min(parts.values())]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"{IS_ABSENT} IS NOT TRUE").drop(IS_ABSENT, LOAD_NO)
