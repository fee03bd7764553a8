"""Three-way matching of orders, receipts and invoices, and extract-to-staging reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import BLOCKED, REVERSED, has_status, is_not_deleted
from spendtrail.functions.dates import year_month
from spendtrail.functions.numbers import (
    exceeds_tolerance,
    decimal_literal,
    money_total,
    percent,
)
from spendtrail.operators.documents import (
    INVOICE_KEY,
    ITEM_KEY,
    get_invoice_lines,
    get_active_orders,
    get_order_receipts,
)
from spendtrail.primitives.keyed import skew_join
from spendtrail.settings import Targets, Thresholds
from spendtrail.sources.tables import Tables


def three_way_match(tables: Tables, limits: Thresholds = Thresholds()) -> DataFrame:
    """Check that each order item was invoiced for the received quantity at the ordered price.

    Reversed invoices are excluded. Receipt reversals are not netted.
    """
    received = (
        get_order_receipts(tables)
        .groupBy(*ITEM_KEY)
        .agg(F.expr("sum(coalesce(menge, 0)) AS gr_qty"))
    )
    invoiced = (
        get_invoice_lines(tables)
        .filter(~has_status(REVERSED))
        .groupBy(*ITEM_KEY)
        .agg(
            F.expr("sum(coalesce(menge, 0)) AS inv_qty"),
            F.expr("sum(coalesce(dmbtr, 0)) AS inv_amount"),
        )
    )
    price_mismatch = exceeds_tolerance(
        "inv_amount", F.expr("inv_qty * netpr"), limits.price_tolerance
    )
    verdict = (
        F.when(F.isnull("gr_qty"), "no_receipt")
        .when(F.isnull("inv_qty"), "no_invoice")
        .when(
            exceeds_tolerance("inv_qty", "gr_qty", limits.quantity_tolerance),
            "quantity_mismatch",
        )
        .when(F.isnull("netpr") | price_mismatch, "price_mismatch")
        .otherwise("matched")
    )
    return (
        tables["ekpo"]
        .select(*ITEM_KEY, "menge", "netpr")
        .join(received, ITEM_KEY, "left")
        .join(invoiced, ITEM_KEY, "left")
        .withColumn("verdict", verdict)
    )


def first_pass_match_rate(
    tables: Tables, targets: Targets = Targets(), limits: Thresholds = Thresholds()
) -> DataFrame:
    """Compute match and block rates of non-reversed invoices per company and posting month.

    An invoice matches if it is not blocked, has lines, and every line's item passes the three-way
    match.
    """
    matched_items = (
        three_way_match(tables, limits)
        .filter("verdict = 'matched'")
        .select(*ITEM_KEY, "verdict")
    )
    invoice_matches = (
        skew_join(tables["rseg"], matched_items, ITEM_KEY, "left")
        .groupBy(*INVOICE_KEY)
        .agg(F.expr("count(verdict) = count(*) AS all_lines_match"))
    )
    n_invoices = F.col("n_invoices")
    meets_match_target = (
        F.col("n_matched") * 100 >= decimal_literal(targets.match_pct) * n_invoices
    )
    meets_blocked_target = (
        F.col("n_blocked") * 100 <= decimal_literal(targets.blocked_pct) * n_invoices
    )
    return (
        tables["rbkp"]
        .filter(~has_status(REVERSED))
        .join(invoice_matches, INVOICE_KEY, "left")
        .groupBy("bukrs", year_month("budat").alias("year_month"))
        .agg(
            F.count("*").alias("n_invoices"),
            F.count_if(F.col("all_lines_match") & ~has_status(BLOCKED)).alias(
                "n_matched"
            ),
            F.count_if(has_status(BLOCKED)).alias("n_blocked"),
        )
        .withColumns(
            {
                "match_pct": percent("n_matched", n_invoices),
                "blocked_pct": percent("n_blocked", n_invoices),
                "meets_targets": meets_match_target & meets_blocked_target,
            }
        )
    )


def _aggregate_order_lines(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.groupBy("ebeln").agg(
        F.count("*").alias(f"{prefix}_lines"),
        money_total("netwr").alias(f"{prefix}_value"),
    )


def reconcile_sources(orders: DataFrame, tables: Tables) -> DataFrame:
    """Reconcile cleansed order lines with the active staging items, per order."""
    extract = _aggregate_order_lines(orders.filter("ebeln IS NOT NULL"), "extract")
    staging = _aggregate_order_lines(
        tables["ekpo"].filter(is_not_deleted()), "staging"
    ).join(get_active_orders(tables).select("ebeln"), "ebeln")
    return extract.join(staging, "ebeln", "full").selectExpr(
        "ebeln",
        "coalesce(extract_lines, 0) AS extract_lines",
        "coalesce(staging_lines, 0) AS staging_lines",
        "extract_value",
        "staging_value",
        """CASE
            WHEN staging_value IS NULL THEN 'extract_only'
            WHEN extract_value IS NULL THEN 'staging_only'
            WHEN extract_lines <> staging_lines THEN 'lines_differ'
            WHEN extract_value <> staging_value THEN 'value_differs'
            ELSE 'equal'
        END AS verdict""",
    )
