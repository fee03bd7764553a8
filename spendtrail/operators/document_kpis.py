"""Vendor, month and category KPIs over the document fact.

Each function takes the fact in weighted form: ``build_weighted_items`` of the staging tables, or
``with_unit_weights`` of a stored fact. Rounding is half away from zero, on the exact value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.codes import AWAITING_RECEIPT, COMPLETE, INVOICE_BLOCKED
from spendtrail.functions.dates import year_month
from spendtrail.functions.numbers import (
    MONEY_TOTAL,
    mean_amount,
    mean_days,
    rounded_percent,
)

MONTHLY_KPIS_SCHEMA = """
    year_month string, po_count bigint, total_spend decimal(23,2), avg_po_value decimal(13,2),
    unique_vendors bigint, avg_pr_to_po_days double, on_time_delivery_pct double,
    invoice_match_pct double, completed_cycles bigint, open_pos bigint, blocked_invoices bigint
"""


def _weighted_count_sql(condition: str) -> str:
    return f"sum(IF({condition}, weight, 0))"


# Base aggregates from which every KPI is derived. The optimizer prunes the unused ones.
_AGGREGATE_EXPRS = {
    "orders": "count(DISTINCT po_number)",
    "spend": "sum(po_value * weight)",
    "n_values": _weighted_count_sql("po_value IS NOT NULL"),
    "pr_days": "sum(pr_days)",
    "n_pr_days": "sum(n_pr_days)",
    "delay_days": "sum(delivery_delay_days * weight)",
    "n_delay_days": _weighted_count_sql("delivery_delay_days IS NOT NULL"),
    "billing_days": "sum(gr_to_invoice_days * weight)",
    "n_billing_days": _weighted_count_sql("gr_to_invoice_days IS NOT NULL"),
    "n_rows": "sum(weight)",
    "n_received": _weighted_count_sql("gr_posting_date IS NOT NULL"),
    "n_on_time": _weighted_count_sql("on_time_delivery"),
    "n_invoiced": _weighted_count_sql("invoice_number IS NOT NULL"),
    "n_matched": _weighted_count_sql("price_matched"),
    "n_blocked": _weighted_count_sql("invoice_blocked"),
    "completed_cycles": _weighted_count_sql(f"lifecycle_status = '{COMPLETE}'"),
    "open_pos": _weighted_count_sql(f"lifecycle_status = '{AWAITING_RECEIPT}'"),
    "blocked_invoices": _weighted_count_sql(f"lifecycle_status = '{INVOICE_BLOCKED}'"),
}


def _aggregate_columns(*names: str) -> list[Column]:
    return [F.expr(f"{_AGGREGATE_EXPRS[name]} AS {name}") for name in names]


def _spend_columns() -> list[Column]:
    return [
        F.col("spend").cast(MONEY_TOTAL).alias("total_spend"),
        mean_amount("spend", "n_values").alias("avg_po_value"),
    ]


def vendor_kpis(weighted: DataFrame) -> DataFrame:
    """Compute performance KPIs per vendor, sorted by spend descending.

    The on-time rate is computed over all rows, so goods not yet received count against the vendor.
    The match and block rates are computed over invoiced rows.
    """
    return (
        weighted.groupBy("vendor_number", "vendor_name")
        .agg(*_aggregate_columns(*_AGGREGATE_EXPRS))
        .select(
            "vendor_number",
            "vendor_name",
            F.col("orders").alias("total_pos"),
            *_spend_columns(),
            rounded_percent("n_on_time", "n_rows", 1).alias("on_time_delivery_pct"),
            mean_days("delay_days", "n_delay_days").alias("avg_delay_days"),
            rounded_percent("n_matched", "n_invoiced", 1).alias("invoice_match_pct"),
            rounded_percent("n_blocked", "n_invoiced", 1).alias("blocked_invoice_pct"),
            mean_days("pr_days", "n_pr_days").alias("avg_pr_to_po_days"),
            mean_days("billing_days", "n_billing_days").alias("avg_gr_to_inv_days"),
        )
        .orderBy(F.desc("total_spend"), "vendor_number")
    )


def monthly_kpis(weighted: DataFrame) -> DataFrame:
    """Compute KPIs per order month.

    Unlike in ``vendor_kpis``, the on-time rate is computed over received rows only.
    """
    # An order has one month and one vendor, so the distinct order count is additive across vendors.
    per_vendor = weighted.groupBy(
        year_month("po_date").alias("year_month"), "vendor_number"
    ).agg(*_aggregate_columns(*_AGGREGATE_EXPRS))
    return (
        per_vendor.groupBy("year_month")
        .agg(
            F.count("vendor_number").alias("unique_vendors"),
            *(F.expr(f"sum({name}) AS {name}") for name in _AGGREGATE_EXPRS),
        )
        .select(
            "year_month",
            F.col("orders").alias("po_count"),
            *_spend_columns(),
            "unique_vendors",
            mean_days("pr_days", "n_pr_days").alias("avg_pr_to_po_days"),
            rounded_percent("n_on_time", "n_received", 1).alias("on_time_delivery_pct"),
            rounded_percent("n_matched", "n_invoiced", 1).alias("invoice_match_pct"),
            "completed_cycles",
            "open_pos",
            "blocked_invoices",
        )
        .orderBy(F.asc_nulls_last("year_month"))
    )


def category_spend(weighted: DataFrame) -> DataFrame:
    """Aggregate spend per material group and type, sorted by spend descending.

    Includes distinct material and vendor counts and each category's share of total spend.
    """
    categories = weighted.groupBy("material_group", "material_type").agg(
        *_aggregate_columns("orders", "spend", "n_values"),
        F.countDistinct("material_number").alias("unique_materials"),
        F.countDistinct("vendor_number").alias("unique_vendors"),
    )
    # Groups and types are low-cardinality codes, so this unpartitioned window stays small
    # regardless of the size of the fact.
    overall_spend = F.sum("spend").over(Window.partitionBy())
    return (
        categories.withColumn("all_spend", overall_spend)
        .select(
            "material_group",
            "material_type",
            F.col("orders").alias("po_count"),
            "unique_materials",
            "unique_vendors",
            *_spend_columns(),
            rounded_percent("spend", "all_spend", 2).alias("spend_pct"),
        )
        .orderBy(F.desc("total_spend"), "material_group", "material_type")
    )
