"""The rollup fact table: cleansed order lines joined to order-level totals of related documents.

The extracts have no item numbers, so the order number is the only join key. Every line of an order
is therefore compared with the receipts and invoices of the whole order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import is_true, lifecycle_status
from spendtrail.functions.numbers import decimal_literal, percent
from spendtrail.primitives.frames import union_by_name, conform_to_schema
from spendtrail.primitives.keyed import skew_join
from spendtrail.settings import Number, Thresholds

FACT_SCHEMA = """
    ebeln string, lifnr string, vendor_name string, matnr string, txz01 string, matkl string,
    bedat date, eindt date, menge decimal(13,3), netpr decimal(11,2), netwr decimal(13,2),
    ekgrp string,
    pr_date date, pr_to_po_days int,
    gr_date date, gr_qty decimal(23,3), gr_amount decimal(23,2), delivery_delay_days int,
    on_time_delivery boolean, gr_coverage_pct double, gr_posted boolean,
    inv_date date, inv_amount decimal(23,2), inv_count bigint, blocked_count bigint,
    gr_to_inv_days int, price_match boolean, inv_posted boolean, has_blocked_inv boolean,
    lifecycle_status string
"""
FACT_KEY = ["ebeln", "matnr"]
CYCLE_MEASURES = ["pr_to_po_days", "delivery_delay_days", "gr_to_inv_days"]


def build_requisition_entries(requisitions: DataFrame) -> DataFrame:
    """Map cleansed requisitions to input rows for ``aggregate_order_totals``."""
    return requisitions.selectExpr("ebeln", "badat AS pr_date")


def build_receipt_entries(receipts: DataFrame) -> DataFrame:
    """Map cleansed receipts to input rows for ``aggregate_order_totals``."""
    return receipts.selectExpr(
        "ebeln",
        "budat AS gr_date",
        "menge AS gr_qty",
        "coalesce(dmbtr, 0) AS gr_amount",
    )


def build_invoice_entries(invoices: DataFrame) -> DataFrame:
    """Map cleansed invoices to input rows for ``aggregate_order_totals``."""
    return invoices.selectExpr(
        "ebeln",
        "bldat AS inv_date",
        "coalesce(dmbtr, 0) AS inv_amount",
        "IF(belnr IS NULL, 0L, 1L) AS inv_count",
        "IF(is_blocked, 1L, 0L) AS blocked_count",
    )


def aggregate_order_totals(entries: DataFrame) -> DataFrame:
    """Aggregate by order, taking the minimum of date columns and the sum of all other columns.

    The output is also valid input, so existing totals can be unioned with new entries and
    re-aggregated. All document types are aggregated in a single shuffle.
    """
    return (
        entries.filter("ebeln IS NOT NULL")
        .groupBy("ebeln")
        .agg(
            *(
                F.expr(f"{'min' if dtype == 'date' else 'sum'}({name}) AS {name}")
                for name, dtype in entries.dtypes
                if name != "ebeln"
            )
        )
    )


def _delivery_measures() -> dict[str, Column]:
    delay_days = F.datediff("gr_date", "eindt")
    coverage_pct = percent("gr_qty", "menge")
    return {
        "delivery_delay_days": delay_days,
        "on_time_delivery": is_true(delay_days <= 0),
        "gr_coverage_pct": F.when(F.expr("gr_qty >= menge"), 100.0).otherwise(
            coverage_pct
        ),
        "gr_posted": F.expr("gr_date IS NOT NULL"),
    }


def _invoice_measures(price_tolerance: Number) -> dict[str, Column]:
    # The variance is relative to the signed line value, so a negative line matches any invoice.
    signed_variance = F.expr("abs(inv_amount - netwr) * IF(netwr < 0, -1, 1)")
    return {
        "gr_to_inv_days": F.datediff("inv_date", "gr_date"),
        "price_match": is_true(
            signed_variance < decimal_literal(price_tolerance) * F.abs("netwr")
        ),
        "inv_posted": F.expr("inv_date IS NOT NULL"),
        "has_blocked_inv": F.expr("coalesce(blocked_count > 0, false)"),
    }


def with_lifecycle_status(fact: DataFrame) -> DataFrame:
    """Set ``lifecycle_status`` from the receipt, invoice and block flags."""
    status = lifecycle_status(
        F.col("gr_posted"), F.col("inv_posted"), F.col("has_blocked_inv")
    )
    return fact.withColumn("lifecycle_status", status)


def rollup_fact(
    orders: DataFrame,
    requisitions: DataFrame | None = None,
    receipts: DataFrame | None = None,
    invoices: DataFrame | None = None,
    price_tolerance: Number = Thresholds.price_tolerance,
) -> DataFrame:
    """Build the fact table, with exactly one ``FACT_SCHEMA`` row per cleansed order line.

    If a document type is omitted, its columns are null, including flags, to distinguish "unknown"
    from "did not occur". Rates computed from those flags are also null.
    """
    entries, measures = [], {}
    if requisitions is not None:
        entries.append(build_requisition_entries(requisitions))
        measures["pr_to_po_days"] = F.datediff("bedat", "pr_date")
    if receipts is not None:
        entries.append(build_receipt_entries(receipts))
        measures |= _delivery_measures()
    if invoices is not None:
        entries.append(build_invoice_entries(invoices))
        measures |= _invoice_measures(price_tolerance)
    if entries:
        orders = skew_join(
            orders, aggregate_order_totals(union_by_name(entries)), ["ebeln"], "left"
        )
    return with_lifecycle_status(
        conform_to_schema(orders, FACT_SCHEMA).withColumns(measures)
    )
