"""Linear trend forecasts of monthly spend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.dates import month_number, month_start, year_month
from spendtrail.functions.numbers import money_total
from spendtrail.operators.documents import get_active_items
from spendtrail.sources.tables import Tables


def forecast_spend(
    tables: Tables, as_of: date, lookback: int = 24, horizon: int = 3
) -> DataFrame:
    """Extrapolate the least-squares spend trend per plant and material group, floored at 0.

    The trend is fitted to ``lookback`` months of active item spend up to ``as_of``, treating months
    without spend as 0. The closed-form fit needs only two exact sums per series, so all series are
    fitted in one aggregation.
    """
    if lookback < 2:
        raise ValueError("A trend needs at least two months of history")
    month_offset = month_number("bedat", as_of)
    # Double each month's offset from the midpoint of the lookback window to keep it an integer.
    series = (
        get_active_items(tables, "bedat")
        .filter(
            F.col("bedat").between(
                month_start(F.lit(1 - lookback), as_of), F.lit(as_of)
            )
        )
        .groupBy("werks", "matkl")
        .agg(
            money_total("netwr").cast("double").alias("total"),
            money_total(F.col("netwr") * (month_offset * 2 + lookback - 1))
            .cast("double")
            .alias("moment"),
        )
    )
    slope = F.col("moment") * 6 / (lookback * (lookback**2 - 1))
    trend = F.col("total") / lookback + slope * (F.col("ahead") + (lookback - 1) / 2)
    return series.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "werks",
        "matkl",
        year_month(month_start("ahead", as_of)).alias("year_month"),
        F.greatest(trend, F.lit(0.0)).alias("forecast_spend"),
        slope.alias("monthly_slope"),
    )
