"""Exact quantiles of a column with more distinct values than one task could hold."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.primitives.ordered import with_running_totals


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Decimal]
) -> list[Decimal] | None:
    """Return the quantiles of a decimal column's non-null values, or None if there are none.

    The quantile for ``p`` is linearly interpolated at the zero-based position ``p * (n - 1)`` of
    the sorted values. Cumulative counts locate it, and only the two adjacent values are collected
    to the driver. ``df`` is evaluated twice.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    count = values.count()
    if not count:
        return None
    positions = [probability * (count - 1) for probability in probabilities]
    indices = sorted(
        {round_fn(p) for p in positions for round_fn in (math.floor, math.ceil)}
    )
    ranked = with_running_totals(
        values.groupBy("value").count(), [], ["value"], {"up_to": "count"}
    )
    order_statistics = ranked.agg(
        *(F.min(F.when(F.col("up_to") > index, F.col("value"))) for index in indices)
    )
    value_by_index = dict(zip(indices, order_statistics.first()))

    def interpolate(position: Decimal) -> Decimal:
        lower = value_by_index[math.floor(position)]
        upper = value_by_index[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return [interpolate(position) for position in positions]
