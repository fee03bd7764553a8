"""Deduplication, joins and grand totals that do not send a hot key to a single task."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

RANGE_SPAN_SETTING = "spark.spendtrail.keyRangeSpan"
_NUM_KEY_RANGES = 512
# Whole-stage codegen inlines a filter into one method, and the JIT skips methods over 8,000 bytes.
_RANGES_PER_FILTER = 8
_BITMAP_WORDS = 1 << 19


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys compare equal.

    Spark plans this as a window group limit before and after the shuffle. Each task emits only its
    own first row per key, so a hot key is reduced before it reaches a single partition.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on an input that grows with the data, so neither side is broadcast.

    Spark estimates an input by its compressed size, so millions of document numbers can look small
    yet need a hash table of hundreds of megabytes. A sort-merge join can spill instead.
    """
    return df.hint("merge")


def skew_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns so that adaptive query execution can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was
    just aggregated or joined on the same key is not reshuffled, which silently disables skew
    handling. Adding a hash of the key to the join forces a repartition. The key itself stays in the
    condition, so filters on it are still pushed down to both scans. A side that turns out to be
    small is still broadcast. Only an inner join can split the right side, so for other join types
    that side should have few rows per key.
    """
    left, right = (side.withColumn("_route", F.hash(*key)) for side in (left, right))
    return left.join(right, [*key, "_route"], how).drop("_route")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join like ``skew_join``, but with null-safe equality. Keeps the key columns of ``left``."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_may_match(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``may_match``: true if the row's key is in ``lookup_df``, with some false positives.

    This acts as a Bloom filter to prune wide rows before an exact join, without shuffling them.
    Keys are hashed into a fixed-size bitmap, so the broadcast stays small at any key count; only
    the false positive rate grows, by about 3% per million keys. Null keys compare equal.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_expr} & 63))")
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_hit = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.select(*df.columns, is_hit.alias("may_match"))


def get_key_range_span(spark: SparkSession) -> int:
    """Return the key range size in consecutive document numbers. About a week's worth is best."""
    return int(spark.conf.get(RANGE_SPAN_SETTING, "2000"))


def key_range_id(df: DataFrame, column: str, span: int) -> Column:
    """Return a value's range ID, bucketing dates by month and document numbers by ``span``.

    Nulls and non-numeric strings map to -1. Other IDs wrap around, giving at most 513 in total.
    """
    if isinstance(df.schema[column].dataType, DateType):
        bucket = F.year(column) * 12 + F.month(column)
    else:
        bucket = F.expr(f"try_cast({column} AS bigint) DIV {span}")
    return F.coalesce(F.pmod(bucket, F.lit(_NUM_KEY_RANGES)), F.lit(-1))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate covering a batch's value ranges in a column, including null if present.

    Document numbers increase over time, so a batch fills one range and may touch a few older ones.
    The predicate is pushed down to a stored table's Parquet scan, which skips the gaps in between.
    It is evaluated for every scanned row, so only the widest gaps are excluded if there are many.
    This scans ``batch_df`` once.
    """
    value = F.col(column)
    range_id = key_range_id(batch_df, column, get_key_range_span(batch_df.sparkSession))
    stats = (
        batch_df.groupBy(range_id, value.isNull())
        .agg(F.min(value), F.max(value))
        .collect()
    )
    ranges = [(low, high) for _, is_null, low, high in stats if not is_null]
    null_filters = [value.isNull()] if len(ranges) < len(stats) else []
    return any_of(
        [value.between(*bounds) for bounds in _merge_ranges(ranges)] + null_filters
    )


def _merge_ranges(ranges: Sequence[tuple]) -> list[tuple]:
    """Merge possibly overlapping ranges into at most ``_RANGES_PER_FILTER`` disjoint ones."""
    if not ranges:
        return []
    lows, highs = map(sorted, zip(*ranges))
    gaps = [(high, low) for high, low in zip(highs, lows[1:]) if high < low]
    widest_gaps = sorted(gaps, key=_gap_width, reverse=True)[: _RANGES_PER_FILTER - 1]
    starts = sorted([lows[0], *(gap_end for _, gap_end in widest_gaps)])
    ends = sorted([highs[-1], *(gap_start for gap_start, _ in widest_gaps)])
    return list(zip(starts, ends))


def _gap_width(gap: tuple) -> float:
    """Return the distance between two dates or document numbers; infinity for non-numeric text."""
    start, end = gap
    if isinstance(start, date):
        return (end - start).days
    try:
        return abs(int(end) - int(start))
    except ValueError:
        return math.inf


def filter_by_keys(
    history_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large stored table to the keys in a stored batch. Null keys compare equal."""
    candidates = history_df.filter(build_range_filter(batch_df, key[0]))
    return null_safe_join(
        candidates, batch_df.select(*key).distinct(), key, "left_semi"
    )


def grand_total(df: DataFrame, column: str) -> Column:
    """Return a column's sum over all rows as a scalar subquery. This evaluates ``df`` again."""
    return df.agg(F.sum(column)).scalar()
