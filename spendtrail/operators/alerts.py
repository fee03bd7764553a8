"""Row-level invoice checks that run at ingestion time."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.numbers import exceeds_tolerance, rounded_percent
from spendtrail.operators.anomalies import classify_risk
from spendtrail.primitives.frames import union_by_name, conform_to_schema
from spendtrail.primitives.keyed import skew_join
from spendtrail.primitives.ordered import with_running_totals
from spendtrail.settings import Thresholds

PRICE_ALERT_SCHEMA = """
    row_no bigint, belnr string, lifnr string, ebeln string, matnr string, menge decimal(13,3),
    dmbtr decimal(13,2), netpr decimal(11,2), variance_pct double, risk_level string
"""
DUPLICATE_ALERT_SCHEMA = """
    row_no bigint, belnr string, lifnr string, bldat date, dmbtr decimal(13,2),
    n_matches bigint, first_match_row_no bigint
"""

_MATCH_KEY = ["lifnr", "dmbtr"]
_BUCKET_KEY = [*_MATCH_KEY, "first_day", "last_day"]


def find_price_alerts(
    invoices: DataFrame, orders: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Return typed invoice rows whose amount is outside tolerance of quantity times order price."""
    join_key = ["ebeln", "matnr"]
    expected_amount = F.col("menge") * F.col("netpr")
    variance_pct = rounded_percent(F.col("dmbtr") - expected_amount, expected_amount, 2)
    alerts = (
        invoices.filter("menge > 0")
        .join(orders.select(*join_key, "netpr"), join_key)
        .filter(exceeds_tolerance("dmbtr", expected_amount, limits.price_tolerance))
        .withColumn("variance_pct", variance_pct)
        .withColumn(
            "risk_level",
            classify_risk(F.abs("variance_pct"), limits.price_high_risk_pct),
        )
    )
    return conform_to_schema(alerts, PRICE_ALERT_SCHEMA)


def _assign_date_buckets(invoices: DataFrame, bucket_days: int) -> DataFrame:
    """Assign each invoice to a single-day and a multi-day bucket, keyed by vendor and amount."""
    return invoices.selectExpr(
        *_MATCH_KEY,
        "row_no",
        "unix_date(bldat) AS day",
        f"day - pmod(day, {bucket_days}) AS start",
    ).selectExpr(
        *_MATCH_KEY,
        "row_no",
        f"stack(2, day, day, start, start + {bucket_days - 1}) AS (first_day, last_day)",
    )


def _build_bucket_lookups(
    new_invoices: DataFrame,
    bucket_entries: DataFrame,
    window_days: int,
    bucket_days: int,
) -> DataFrame:
    """Join each new invoice to the disjoint buckets in its window that hold an earlier invoice."""
    period_days = window_days + 1
    buckets = (
        bucket_entries.groupBy(*_BUCKET_KEY)
        .agg(F.min("row_no").alias("first_row_no"))
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumn("period", F.expr(f"floor(first_day / {period_days}) + step"))
    )
    lookups = new_invoices.selectExpr(
        *_MATCH_KEY,
        "row_no",
        "unix_date(bldat) AS day",
        f"floor(day / {period_days}) AS period",
    )

    def in_window(first_day: str, last_day: str) -> str:
        return f"({first_day} >= day - {window_days} AND {last_day} <= day + {window_days})"

    bucket_start = f"first_day - pmod(first_day, {bucket_days})"
    multi_day_bucket_in_window = in_window(
        bucket_start, f"{bucket_start} + {bucket_days - 1}"
    )
    return (
        skew_join(lookups, buckets, [*_MATCH_KEY, "period"])
        .filter(f"first_row_no < row_no AND {in_window('first_day', 'last_day')}")
        .filter(f"first_day < last_day OR NOT {multi_day_bucket_in_window}")
        .selectExpr(*_BUCKET_KEY, "row_no", "first_row_no", "0L AS n")
    )


def find_duplicate_alerts(
    new_invoices: DataFrame,
    prior_invoices: DataFrame,
    window_days: int = Thresholds.duplicate_window_days,
) -> DataFrame:
    """Return new invoices matching an earlier arrival on vendor and amount within the date window.

    Both inputs must have non-null ``row_no``, ``lifnr``, ``bldat`` and ``dmbtr``, and all
    ``prior_invoices`` must have arrived before any ``new_invoices``. To avoid a pairwise self-join,
    dates are grouped into single-day and multi-day buckets, about fifteen of which cover any window
    exactly. A running count in arrival order gives the number of earlier invoices in each bucket.
    """
    bucket_days = math.isqrt(2 * window_days + 1) + 1
    candidates = skew_join(
        prior_invoices,
        new_invoices.select(*_MATCH_KEY).distinct(),
        _MATCH_KEY,
        "left_semi",
    )
    bucket_entries = union_by_name(
        [
            _assign_date_buckets(candidates, bucket_days)
            .groupBy(*_BUCKET_KEY)
            .agg(F.min("row_no").alias("row_no"), F.count("*").alias("n")),
            _assign_date_buckets(new_invoices, bucket_days).withColumn("n", F.lit(1)),
        ]
    )
    # A lookup row has n = 0, so it sorts just before its own invoice's entry and does not count it.
    running_counts = with_running_totals(
        union_by_name(
            [
                bucket_entries,
                _build_bucket_lookups(
                    new_invoices, bucket_entries, window_days, bucket_days
                ),
            ]
        ),
        key=_BUCKET_KEY,
        order=["row_no", "n"],
        totals={"n_before": "n"},
    )
    matches = (
        running_counts.filter("n = 0")
        .groupBy("row_no")
        .agg(
            F.sum("n_before").alias("n_matches"),
            F.min("first_row_no").alias("first_match_row_no"),
        )
    )
    return conform_to_schema(
        new_invoices.join(matches, "row_no"), DUPLICATE_ALERT_SCHEMA
    )
