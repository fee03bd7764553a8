"""Scorecards, headline KPIs and dashboard series over the rollup fact.

Counts and rates are based on fact rows (order lines), not distinct orders. Rates use all rows as
the denominator, whether or not they were received or invoiced.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.numbers import (
    mean_amount,
    money_total,
    zero_if_null,
    percent,
    percent_true,
    ratio,
    rounded_percent,
)
from spendtrail.settings import Number, Targets

SCORECARD_SCHEMA = """
    lifnr string, vendor_name string, total_pos bigint, total_spend decimal(23,2),
    avg_po_value decimal(13,2), on_time_delivery_rate double, avg_delivery_delay double,
    invoice_match_rate double, blocked_invoice_rate double, avg_pr_to_po_days double
"""
GROUP_SPEND_SCHEMA = "matkl string, total_spend decimal(23,2), po_count bigint"


def _rounded_rate(flag: str) -> Column:
    return rounded_percent(F.count_if(flag), F.count(flag), 1)


def vendor_scorecard(fact: DataFrame) -> DataFrame:
    """Aggregate spend, delivery and invoice KPIs per vendor number and name variant."""
    return (
        fact.filter("lifnr IS NOT NULL")
        .groupBy("lifnr", "vendor_name")
        .agg(
            F.count("ebeln").alias("total_pos"),
            money_total("netwr").alias("total_spend"),
            mean_amount(F.sum("netwr"), F.count("netwr")).alias("avg_po_value"),
            _rounded_rate("on_time_delivery").alias("on_time_delivery_rate"),
            F.avg("delivery_delay_days").alias("avg_delivery_delay"),
            _rounded_rate("price_match").alias("invoice_match_rate"),
            percent_true("has_blocked_inv").alias("blocked_invoice_rate"),
            F.avg("pr_to_po_days").alias("avg_pr_to_po_days"),
        )
        .orderBy(F.desc("total_spend"), "lifnr", "vendor_name")
    )


def spend_by_group(fact: DataFrame) -> DataFrame:
    """Return spend and order line count per material group, sorted by spend descending."""
    return (
        fact.groupBy("matkl")
        .agg(
            money_total("netwr").alias("total_spend"),
            F.count("ebeln").alias("po_count"),
        )
        .orderBy(F.desc("total_spend"), "matkl")
    )


def compute_headline_kpis(fact: DataFrame) -> DataFrame:
    """Return one row of eleven unrounded volume, spend, cycle time, delivery and invoice KPIs."""
    return fact.agg(
        F.count("*").alias("total_pos"),
        money_total("netwr").alias("total_spend"),
        ratio(F.sum("netwr"), F.count("netwr")).alias("avg_po_value"),
        F.avg("pr_to_po_days").alias("avg_pr_to_po_days"),
        # The exact median keeps one counter per distinct value; day counts have low cardinality.
        F.median("pr_to_po_days").alias("median_pr_to_po"),
        F.avg("gr_to_inv_days").alias("avg_gr_to_inv_days"),
        percent_true("on_time_delivery").alias("on_time_delivery_rate"),
        F.avg("delivery_delay_days").alias("avg_delivery_delay"),
        percent_true("price_match").alias("invoice_match_rate"),
        percent_true("has_blocked_inv").alias("blocked_invoice_rate"),
        percent_true("gr_posted").alias("gr_posted_rate"),
    )


def _grade(
    value: Column, target: Number, warning: Number, higher_is_better: bool = True
) -> Column:
    def meets_threshold(threshold: Number) -> Column:
        return (
            value >= float(threshold) if higher_is_better else value <= float(threshold)
        )

    return (
        F.when(meets_threshold(target), "good")
        .when(meets_threshold(warning), "warning")
        .otherwise("bad")
    )


def grade_kpis(headline_kpis: DataFrame, targets: Targets = Targets()) -> DataFrame:
    """Grade three rates from ``compute_headline_kpis`` as good, warning or bad.

    A null rate is graded bad.
    """
    thresholds = {
        "on_time_delivery_rate": (
            targets.on_time_pct,
            targets.on_time_warning_pct,
            True,
        ),
        "invoice_match_rate": (targets.match_pct, targets.match_warning_pct, True),
        "blocked_invoice_rate": (
            targets.blocked_pct,
            targets.blocked_warning_pct,
            False,
        ),
    }
    graded = (
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.col(kpi).alias("value"),
            F.lit(float(target)).alias("target"),
            _grade(F.col(kpi), target, warning, higher_is_better).alias("grade"),
        )
        for kpi, (target, warning, higher_is_better) in thresholds.items()
    )
    return headline_kpis.select(F.inline(F.array(*graded)))


def get_top_groups(group_spend: DataFrame, n: int = 6) -> DataFrame:
    """Return the top ``n`` groups from ``spend_by_group`` by spend, in millions."""
    return (
        group_spend.orderBy(F.desc("total_spend"), "matkl")
        .limit(n)
        .select("matkl", ratio("total_spend", F.lit(1_000_000)).alias("spend_millions"))
    )


def compute_status_distribution(fact: DataFrame) -> DataFrame:
    """Return the count and percentage of fact rows per lifecycle status, largest first."""
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    return (
        fact.groupBy("lifecycle_status")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("pct", percent("n_rows", total_rows))
        .orderBy(F.desc("n_rows"), "lifecycle_status")
    )


def aggregate_status_by_group(fact: DataFrame) -> DataFrame:
    """Return row count, spend, on-time and match rates per material group and lifecycle status."""
    return fact.groupBy("matkl", "lifecycle_status").agg(
        F.count("*").alias("n_rows"),
        money_total("netwr").alias("total_spend"),
        percent_true("on_time_delivery").alias("on_time_delivery_rate"),
        percent_true("price_match").alias("invoice_match_rate"),
    )


def grade_vendor_delivery(
    scorecard: DataFrame, targets: Targets = Targets()
) -> DataFrame:
    """Grade each scorecard row's on-time rate, worst first. Null rates become 0 and sort last."""
    rate = zero_if_null("on_time_delivery_rate")
    sorted_scorecard = scorecard.orderBy(
        F.asc_nulls_last("on_time_delivery_rate"), "lifnr", "vendor_name"
    )
    return sorted_scorecard.select(
        "lifnr",
        "vendor_name",
        rate.alias("on_time_delivery_rate"),
        _grade(rate, targets.on_time_pct, targets.on_time_warning_pct).alias("band"),
    )


def pipeline_summary(fact: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Summarise a load in one row: volume, spend, progress rates and the top vendor by spend."""
    top_vendor = (
        scorecard.orderBy(F.desc("total_spend"), "lifnr", "vendor_name")
        .limit(1)
        .select(F.struct("vendor_name", "total_spend"))
        .scalar()
    )
    totals = fact.agg(
        F.count("*").alias("total_pos"),
        money_total("netwr").alias("total_spend"),
        percent_true("gr_posted").alias("gr_posted_rate"),
        percent_true("inv_posted").alias("inv_posted_rate"),
        percent_true("on_time_delivery").alias("on_time_delivery_rate"),
        F.avg("pr_to_po_days").alias("avg_pr_to_po_days"),
    )
    return totals.withColumns(
        {
            "top_vendor_name": top_vendor["vendor_name"],
            "top_vendor_spend": top_vendor["total_spend"],
        }
    )


def count_cycle_time_breaches(
    fact: DataFrame, targets: Targets = Targets()
) -> DataFrame:
    """Count measured order lines and those over the cycle time target, per vendor and stage."""
    stages = {
        "pr_to_po": ("pr_to_po_days", targets.requisition_to_order_days),
        "gr_to_invoice": ("gr_to_inv_days", targets.receipt_to_invoice_days),
    }
    stage_counts = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(target).alias("target_days"),
            F.count(days_column).alias("n_measured"),
            F.count_if(F.col(days_column) > target).alias("n_over"),
        )
        for stage, (days_column, target) in stages.items()
    )
    return (
        fact.filter("lifnr IS NOT NULL")
        .groupBy("lifnr")
        .agg(F.array(*stage_counts).alias("stages"))
        .select("lifnr", F.inline("stages"))
        .withColumn("within_pct", percent(F.expr("n_measured - n_over"), "n_measured"))
    )
