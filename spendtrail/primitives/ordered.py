"""Lag values and running totals within groups of any size.

A plain window processes each group in one task. Here a large group is first split into consecutive
blocks at boundaries sampled by hash. The window runs within each block, and a second window over
one summary row per block carries values across blocks. The boundaries never affect the result.

``order`` is ascending with nulls first, and must be unique within a group. Nulls in ``key``
compare equal, and an empty ``key`` treats the whole table as one group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.numbers import as_column, zero_if_null
from spendtrail.primitives.keyed import null_safe_join
from spendtrail.storage import materialize

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 16
# Limits the size of both broadcast tables: the block boundaries and the block summaries.
_MAX_CUTS = 50_000


def with_count_below(
    df: DataFrame, name: str, sorted_array: str, value: Column | str, max_length: int
) -> DataFrame:
    """Add the count of elements in a sorted array that are less than a value; 0 for a null array.

    This is a binary search, unrolled into one step per bit so that it stays in generated code and
    never copies or scans the array. Each step uses a single-value ``explode``, because the
    optimizer would collapse plain projections at a cost exponential in their number.
    """
    df = df.withColumns({"_sought": as_column(value), name: F.lit(0)})
    for bit in reversed(range(max_length.bit_length())):
        probe = f"{name} + {1 << bit}"
        is_below = f"try_element_at({sorted_array}, {probe}) < _sought"
        df = df.withColumn(
            name, F.expr(f"explode(array(IF({is_below}, {probe}, {name})))")
        )
    return df.drop("_sought")


class _BlockedRows:
    """Rows tagged with their block index within their group."""

    def __init__(
        self, df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
    ):
        materialized = materialize(df if key else df.withColumn("_whole", F.lit(True)))
        self.key = list(key) or ["_whole"]
        self.position = F.struct(
            *(as_column(c).alias(f"_{i}") for i, c in enumerate(order))
        )
        self.within_block = Window.partitionBy(*self.key, "_block").orderBy(*order)
        self.across_blocks = Window.partitionBy(*self.key).orderBy("_block")

        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = min(n_partitions * _BLOCKS_PER_PARTITION, _MAX_CUTS // 2)
        max_boundaries = 2 * n_blocks
        stride = max(1, materialized.count() // (n_blocks * _SAMPLES_PER_BLOCK))
        boundaries = F.broadcast(self._cuts(materialized, stride, max_boundaries))
        joined = null_safe_join(materialized, boundaries, self.key, "left")
        self.rows = with_count_below(
            joined, "_block", "_cuts", self.position, max_boundaries
        )

    def _cuts(self, df: DataFrame, stride: int, max_boundaries: int) -> DataFrame:
        """Select every 16th sampled position per group as a boundary, so small groups get none."""
        sample_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy("_position")
        )
        return (
            df.select(*self.key, self.position.alias("_position"))
            .withColumn("_hash", F.xxhash64(*self.key, "_position"))
            .filter(F.col("_hash") % stride == 0)
            .withColumn("_nth", sample_rank)
            .filter(F.col("_nth") % _SAMPLES_PER_BLOCK == 0)
            .orderBy("_hash", *self.key, "_position")
            .limit(max_boundaries)
            .groupBy(*self.key)
            .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        )

    def with_carry(
        self, summary: Mapping[str, Column], carry: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate each block of the split groups and join the ``carry`` values to its rows."""
        carry_df = (
            self.rows.filter(F.col("_cuts").isNotNull())
            .groupBy(*self.key, "_block")
            .agg(*(value.alias(name) for name, value in summary.items()))
            .select(
                *self.key,
                "_block",
                *(value.alias(name) for name, value in carry.items()),
            )
        )
        block_key = [*self.key, "_block"]
        return null_safe_join(
            self.rows.drop("_cuts"), F.broadcast(carry_df), block_key, "left"
        )


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row in the group; null for the first row."""
    blocks = _BlockedRows(df, key, order)
    values = F.struct(*columns)
    df_with_carry = blocks.with_carry(
        summary={"_last": F.max_by(values, blocks.position)},
        carry={"_carry": F.lag("_last").over(blocks.across_blocks)},
    )
    previous = F.coalesce(F.lag(values).over(blocks.within_block), "_carry")
    return df_with_carry.withColumn("_previous", previous).selectExpr(
        *df.columns, *(f"_previous.{name} AS previous_{name}" for name in columns)
    )


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add cumulative sums per group, including the current row. Summing 1 gives row numbers."""
    blocks = _BlockedRows(df, key, order)
    prior_blocks = blocks.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    running_window = blocks.within_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df_with_carry = blocks.with_carry(
        summary={f"_sum_{name}": F.sum(value) for name, value in totals.items()},
        carry={
            f"_carry_{name}": F.sum(f"_sum_{name}").over(prior_blocks)
            for name in totals
        },
    )
    return df_with_carry.select(
        *df.columns,
        *(
            (
                zero_if_null(F.sum(value).over(running_window))
                + zero_if_null(f"_carry_{name}")
            ).alias(name)
            for name, value in totals.items()
        ),
    )
