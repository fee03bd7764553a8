"""Additional purchasing controls, separate from the seven checks in the anomaly report."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.codes import REVERSED, has_status, is_set
from spendtrail.functions.numbers import (
    MONEY_TOTAL,
    exceeds_tolerance,
    decimal_literal,
    money_total,
    percent,
    percent_true,
)
from spendtrail.operators.anomalies import HIGH, MEDIUM, count_at_risk_level
from spendtrail.operators.documents import INVOICE_KEY, ITEM_KEY, get_active_items
from spendtrail.primitives.keyed import skew_join
from spendtrail.primitives.ordered import with_previous, with_running_totals
from spendtrail.primitives.quantiles import exact_quantiles
from spendtrail.settings import Number, Thresholds
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize

IQR_MULTIPLIER = Decimal("1.5")


def split_orders(
    orders: DataFrame,
    approval_limit: Number = Thresholds.approval_limit,
    min_orders: int = 3,
    window_days: int = 7,
) -> DataFrame:
    """Return vendors and dates where orders below the approval limit reach it as a rolling total.

    ``orders`` contains cleansed order lines. The rolling window covers the date and the preceding
    ``window_days``, and must contain at least ``min_orders`` orders. Orders are pre-aggregated by
    day, so the window operates on one row per vendor and date.
    """
    limit = decimal_literal(approval_limit)
    order_key = ["ebeln", "lifnr", "bedat"]
    daily_totals = (
        orders.dropna(subset=order_key)
        .groupBy(*order_key)
        .agg(money_total("netwr").alias("value"))
        .filter(F.col("value") < limit)
        .groupBy("lifnr", "bedat")
        .agg(F.count("*").alias("n_orders"), F.sum("value").alias("total"))
    )
    rolling_window = (
        Window.partitionBy("lifnr")
        .orderBy(F.unix_date("bedat"))
        .rangeBetween(-window_days, 0)
    )
    return daily_totals.select(
        "lifnr",
        "bedat",
        F.sum("n_orders").over(rolling_window).alias("n_orders"),
        F.sum("total").over(rolling_window).cast(MONEY_TOTAL).alias("total"),
    ).filter((F.col("n_orders") >= min_orders) & (F.col("total") >= limit))


def find_iqr_outliers(
    fact: DataFrame, multiplier: Number = IQR_MULTIPLIER
) -> DataFrame:
    """Return order lines valued more than ``multiplier`` IQRs outside the exact quartiles."""
    lines = materialize(
        fact.select("ebeln", "matnr", "lifnr", "vendor_name", "matkl", "netwr")
    )
    # Quartiles are missing only if all values are null, so the fallback fences flag nothing.
    q1, q3 = exact_quantiles(lines, "netwr", [Decimal("0.25"), Decimal("0.75")]) or (
        0,
        0,
    )
    margin = Decimal(str(multiplier)) * (q3 - q1)
    lower, upper = q1 - margin, q3 + margin
    return lines.filter(
        ~F.col("netwr").between(decimal_literal(lower), decimal_literal(upper))
    ).withColumns(
        {"lower_fence": F.lit(float(lower)), "upper_fence": F.lit(float(upper))}
    )


def find_duplicate_invoice_documents(
    tables: Tables, window_days: int = Thresholds.duplicate_window_days
) -> DataFrame:
    """Return unreversed invoices that repeat a vendor and gross amount within ``window_days``."""
    invoices = (
        tables["rbkp"]
        .filter(~has_status(REVERSED))
        .select(*INVOICE_KEY, "lifnr", "bldat", "dmbtr")
        .dropna()
    )
    sort_columns = ["bldat", *INVOICE_KEY]
    return (
        with_previous(
            invoices, key=["lifnr", "dmbtr"], order=sort_columns, columns=sort_columns
        )
        .withColumn("days_since_last", F.datediff("bldat", "previous_bldat"))
        .filter(F.col("days_since_last") <= window_days)
        .drop("previous_bldat")
    )


def find_purchase_price_changes(
    tables: Tables, tolerance: Number = Thresholds.price_tolerance
) -> DataFrame:
    """Return active items priced outside tolerance of the vendor's last price for the material."""
    purchases = (
        get_active_items(tables, "lifnr", "bedat")
        .filter(
            "netpr > 0 AND lifnr IS NOT NULL AND matnr IS NOT NULL AND bedat IS NOT NULL"
        )
        .select(*ITEM_KEY, "lifnr", "matnr", "bedat", "netpr")
    )
    lagged_purchases = with_previous(
        purchases,
        key=["lifnr", "matnr"],
        order=["bedat", *ITEM_KEY],
        columns=["bedat", "netpr"],
    )
    return lagged_purchases.filter(
        exceeds_tolerance("netpr", "previous_netpr", tolerance)
    ).withColumn(
        "change_pct", percent(F.expr("netpr - previous_netpr"), "previous_netpr")
    )


def build_vendor_risk_profile(
    fact: DataFrame, findings: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Rank the vendors in ``fact`` for review by high-risk, then medium-risk finding counts.

    ``findings`` is the anomaly report and ``vendors`` is the vendor master. Ties share a rank, so
    ranks are computed over the distinct pairs of counts and joined back to the vendors.
    """
    rank_columns = ["high_findings", "medium_findings"]
    activity = (
        fact.filter("lifnr IS NOT NULL")
        .groupBy("lifnr")
        .agg(
            F.count("*").alias("n_lines"),
            money_total("netwr").alias("total_spend"),
            percent_true("on_time_delivery").alias("on_time_pct"),
        )
    )
    finding_counts = findings.groupBy("lifnr").agg(
        count_at_risk_level(HIGH).alias("high_findings"),
        count_at_risk_level(MEDIUM).alias("medium_findings"),
        F.countDistinct("anomaly_type").alias("n_anomaly_types"),
    )
    status = (
        F.when(is_set("loevm"), "deleted")
        .when(is_set("sperr"), "blocked")
        .otherwise("active")
    )
    profiles = materialize(
        activity.join(finding_counts, "lifnr", "left")
        .join(vendors.select("lifnr", status.alias("master_status")), "lifnr", "left")
        .fillna(0, [*rank_columns, "n_anomaly_types"])
        .fillna("unknown", ["master_status"])
    )
    ranks = with_running_totals(
        profiles.groupBy(*rank_columns).count(),
        key=[],
        order=[-F.col(name) for name in rank_columns],
        totals={"up_to": "count"},
    ).selectExpr(*rank_columns, "up_to - count + 1 AS risk_rank")
    return skew_join(profiles, ranks, rank_columns).select(
        *profiles.columns, "risk_rank"
    )
