"""The seven anomaly checks on the rollup fact table, and the report that unions their findings."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.numbers import (
    exceeds_tolerance,
    decimal_literal,
    money_total,
    percent,
    ratio,
    rounded_percent,
)
from spendtrail.primitives.frames import union_by_name, conform_to_schema
from spendtrail.primitives.keyed import grand_total
from spendtrail.primitives.ordered import with_previous
from spendtrail.settings import Number, Thresholds

HIGH = "HIGH"
MEDIUM = "MEDIUM"

REPORT_SCHEMA = """
    anomaly_type string, risk_level string, ebeln string, lifnr string, vendor_name string,
    inv_date date, inv_amount decimal(23,2), days_since_last int,
    netwr decimal(23,2), price_dev_pct double,
    matnr string, menge decimal(13,3), gr_qty decimal(23,3), gr_qty_diff_pct double,
    bedat date, matkl string, spend_pct double, gr_date date, days_early int, z_score double
"""

Check = Callable[[DataFrame, Thresholds], DataFrame]

_ENTITY_COLUMNS = ["ebeln", "lifnr", "vendor_name"]


def _label_columns(anomaly_type: str, risk_level: Column | str) -> list[Column]:
    return [
        F.lit(anomaly_type).alias("anomaly_type"),
        F.lit(risk_level).alias("risk_level"),
    ]


def classify_risk(deviation: Column, threshold: Number) -> Column:
    """Return MEDIUM up to the threshold, else HIGH. A null deviation (zero baseline) is HIGH."""
    return F.when(deviation <= float(threshold), MEDIUM).otherwise(HIGH)


def _format_number(number: Number) -> str:
    return f"{float(number):g}"


def duplicate_invoices(fact: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Flag rows invoiced within the duplicate window after a row with the same vendor and amount.

    The check compares order lines, so each additional line of an invoiced order is flagged with a
    gap of 0 days.
    """
    invoiced_lines = fact.dropna(subset=["lifnr", "inv_date", "inv_amount"])
    lagged_lines = with_previous(
        invoiced_lines.select(*_ENTITY_COLUMNS, "matnr", "inv_date", "inv_amount"),
        key=["lifnr", "inv_amount"],
        order=["inv_date", "ebeln", F.isnull("matnr"), "matnr"],
        columns=["inv_date"],
    )
    days_since_last = F.datediff("inv_date", "previous_inv_date")
    return lagged_lines.filter(days_since_last <= limits.duplicate_window_days).select(
        *_ENTITY_COLUMNS,
        "inv_date",
        "inv_amount",
        days_since_last.alias("days_since_last"),
        *_label_columns("Potential Duplicate Invoice", HIGH),
    )


def price_deviations(fact: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Flag rows whose invoiced amount is above or below the order value beyond the tolerance."""
    deviation_pct = rounded_percent(F.expr("inv_amount - netwr"), "netwr", 2)
    return (
        fact.filter(exceeds_tolerance("inv_amount", "netwr", limits.price_tolerance))
        .select(
            *_ENTITY_COLUMNS,
            "netwr",
            "inv_amount",
            deviation_pct.alias("price_dev_pct"),
        )
        .select(
            "*",
            *_label_columns(
                f"Invoice Price Deviation > {_format_number(limits.price_tolerance * 100)}%",
                classify_risk(F.abs("price_dev_pct"), limits.price_high_risk_pct),
            ),
        )
    )


def quantity_mismatches(
    fact: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Flag rows whose received and ordered quantities differ by more than the tolerance."""
    difference_pct = rounded_percent(F.expr("abs(gr_qty - menge)"), "menge", 2)
    return (
        fact.filter(exceeds_tolerance("gr_qty", "menge", limits.quantity_tolerance))
        .select(
            *_ENTITY_COLUMNS,
            "matnr",
            "menge",
            "gr_qty",
            difference_pct.alias("gr_qty_diff_pct"),
        )
        .select(
            "*",
            *_label_columns(
                f"GR/IR Quantity Mismatch > {_format_number(limits.quantity_tolerance * 100)}%",
                classify_risk(F.col("gr_qty_diff_pct"), limits.quantity_high_risk_pct),
            ),
        )
    )


def maverick_orders(fact: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Flag order lines with no requisition date. ``limits`` is unused."""
    return fact.filter("pr_date IS NULL").select(
        *_ENTITY_COLUMNS,
        "bedat",
        "netwr",
        "matkl",
        *_label_columns("Maverick Buying — No PR Found", MEDIUM),
    )


def vendor_concentration(
    fact: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Flag vendors above the spend share threshold. Total spend includes rows with no vendor."""
    vendor_spend = fact.groupBy("lifnr", "vendor_name").agg(
        money_total("netwr").alias("netwr")
    )
    total_spend = F.col("all_spend")
    excess = (
        F.col("netwr") * 100 - decimal_literal(limits.concentration_pct) * total_spend
    )
    return (
        vendor_spend.withColumn("all_spend", grand_total(vendor_spend, "netwr"))
        .filter(F.col("lifnr").isNotNull() & (F.sign(excess) * F.sign(total_spend) > 0))
        .select(
            "lifnr",
            "vendor_name",
            "netwr",
            percent("netwr", total_spend).alias("spend_pct"),
            *_label_columns("Vendor Concentration Risk", HIGH),
        )
    )


def invoice_before_receipt(
    fact: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Flag lines of orders invoiced before their first goods receipt. ``limits`` is unused."""
    return fact.filter("inv_date < gr_date").select(
        *_ENTITY_COLUMNS,
        "gr_date",
        "inv_date",
        "inv_amount",
        F.datediff("gr_date", "inv_date").alias("days_early"),
        *_label_columns("Invoice Posted Before GR", HIGH),
    )


def zscore_outliers(fact: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Flag rows whose value has an absolute z-score (population stddev) above the threshold."""
    # Floating-point error must not give identical values a nonzero standard deviation or push a
    # z-score over the threshold.
    stddev = F.when(F.min("netwr") < F.max("netwr"), F.stddev_pop("netwr"))
    mean = ratio(F.sum("netwr"), F.count("netwr"))
    moments = fact.agg(F.struct(mean.alias("mean"), stddev.alias("spread"))).scalar()
    return (
        fact.withColumn("moments", moments)
        .withColumn(
            "z_score", F.expr("try_divide(abs(netwr - moments.mean), moments.spread)")
        )
        .filter(F.col("z_score") > float(limits.z_score) + 1e-12)
        .select(
            *_ENTITY_COLUMNS,
            "netwr",
            "matkl",
            "z_score",
            *_label_columns(
                f"Statistical Outlier PO Value (Z-score > {_format_number(limits.z_score)})",
                MEDIUM,
            ),
        )
    )


CHECKS: tuple[Check, ...] = (
    duplicate_invoices,
    price_deviations,
    quantity_mismatches,
    maverick_orders,
    vendor_concentration,
    invoice_before_receipt,
    zscore_outliers,
)
# All fact table columns read by the checks.
CHECKED_COLUMNS = """
    ebeln lifnr vendor_name matnr matkl bedat menge netwr pr_date gr_date gr_qty inv_date inv_amount
""".split()


def union_findings(findings: Iterable[DataFrame]) -> DataFrame:
    """Union check results into ``REPORT_SCHEMA``. A row may be flagged by multiple checks."""
    return conform_to_schema(union_by_name(findings), REPORT_SCHEMA)


def run_all_checks(fact: DataFrame, limits: Thresholds = Thresholds()) -> DataFrame:
    """Return the findings of all checks. Each one rescans ``fact``, so materialize it first."""
    return union_findings(check(fact, limits) for check in CHECKS)


def count_at_risk_level(risk_level: str) -> Column:
    """Return an aggregate expression that counts findings at the given risk level."""
    return F.count_if(F.col("risk_level") == risk_level)


def counts_by_risk() -> list[Column]:
    """Return aggregate expressions for the total, high-risk and medium-risk finding counts."""
    return [
        F.count("*").alias("total_findings"),
        count_at_risk_level(HIGH).alias("high_findings"),
        count_at_risk_level(MEDIUM).alias("medium_findings"),
    ]


def count_anomalies(findings: DataFrame) -> DataFrame:
    """Return a single-row DataFrame of the ``counts_by_risk`` aggregates."""
    return findings.agg(*counts_by_risk())
