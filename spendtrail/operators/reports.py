"""The seven operational reports over the staging tables.

``as_of`` is the reference date for age calculations; it does not filter out later documents. Each
sort ends in a unique key, which makes the output deterministic and spreads ties across tasks.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import (
    BLOCKED,
    POSTED,
    has_status,
    is_not_deleted,
    is_set,
    is_true,
)
from spendtrail.functions.dates import age_in_days, months_before, year_month
from spendtrail.functions.numbers import (
    MONEY_TOTAL,
    exceeds_tolerance,
    mean_amount,
    mean_days,
    rounded_percent,
)
from spendtrail.operators.documents import (
    INVOICE_KEY,
    ITEM_KEY,
    MOVEMENT_KEY,
    get_earliest_date_per_order,
    get_invoice_lines,
    get_active_orders,
    get_order_receipts,
    aggregate_order_values,
    get_vendor_names,
)
from spendtrail.primitives.keyed import grand_total, hint_shuffle_join, skew_join
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize

CLEARING_GRACE_DAYS = 30


def top_vendors(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` known vendors by active item spend, with their share of such spend."""
    vendor_spend = materialize(
        aggregate_order_values(tables["ekpo"].filter(is_not_deleted()))
        .join(hint_shuffle_join(get_active_orders(tables)), "ebeln")
        .groupBy("lifnr")
        .agg(
            F.count("*").alias("total_pos"),
            F.sum("value").cast(MONEY_TOTAL).alias("total_spend"),
            F.sum("n_values").alias("n_values"),
        )
        .join(hint_shuffle_join(get_vendor_names(tables)), "lifnr")
    )
    overall_spend = grand_total(vendor_spend, "total_spend")
    return (
        vendor_spend.orderBy(F.desc_nulls_last("total_spend"), "lifnr")
        .limit(n)
        .select(
            F.col("lifnr").alias("vendor_number"),
            "vendor_name",
            "total_pos",
            "total_spend",
            mean_amount("total_spend", "n_values").alias("avg_po_value"),
            rounded_percent("total_spend", overall_spend, 2).alias("spend_pct"),
        )
    )


def cycle_times(tables: Tables) -> DataFrame:
    """Compute days between process steps, per active, received order and requisition date."""
    first_receipts = get_earliest_date_per_order(
        get_order_receipts(tables), "budat", "first_gr_date"
    ).dropna()
    first_invoices = get_earliest_date_per_order(
        get_invoice_lines(tables), "budat", "first_inv_date"
    )
    requisition_dates = (
        tables["eban"].filter("ebeln IS NOT NULL").select("ebeln", "badat").distinct()
    )
    return (
        get_active_orders(tables)
        .join(hint_shuffle_join(tables["ekpo"].select("ebeln").distinct()), "ebeln")
        .join(hint_shuffle_join(first_receipts), "ebeln")
        .join(hint_shuffle_join(first_invoices), "ebeln", "left")
        .join(hint_shuffle_join(requisition_dates), "ebeln", "left")
        .selectExpr(
            "ebeln AS po_number",
            "lifnr AS vendor",
            "badat AS pr_date",
            "bedat AS po_date",
            "first_gr_date",
            "first_inv_date",
            "datediff(bedat, badat) AS pr_to_po_days",
            "datediff(first_gr_date, bedat) AS po_to_gr_days",
            "datediff(first_inv_date, first_gr_date) AS gr_to_inv_days",
            "datediff(first_inv_date, badat) AS total_days",
        )
        .orderBy(F.desc_nulls_last("total_days"), "po_number", "pr_date")
    )


def vendor_on_time(tables: Tables) -> DataFrame:
    """Compute the on-time delivery rate of active orders for each known vendor.

    An order is on time if its first receipt is on or before its earliest due date. Orders with no
    receipt count as not on time and are excluded from the average delay.
    """
    delay_days = F.datediff("received", "due")
    on_time_count = F.count_if(delay_days <= 0)
    due_dates = get_earliest_date_per_order(tables["ekpo"], "eindt", "due")
    first_receipts = get_earliest_date_per_order(
        get_order_receipts(tables), "budat", "received"
    )
    return (
        get_active_orders(tables)
        .join(hint_shuffle_join(due_dates), "ebeln")
        .join(hint_shuffle_join(first_receipts), "ebeln", "left")
        .groupBy("lifnr")
        .agg(
            F.count("*").alias("total_pos"),
            on_time_count.alias("on_time_count"),
            rounded_percent(on_time_count, F.count("*"), 1).alias("on_time_pct"),
            mean_days(F.sum(delay_days), F.count(delay_days)).alias("avg_delay_days"),
        )
        .join(hint_shuffle_join(get_vendor_names(tables)), "lifnr")
        .selectExpr(
            "lifnr AS vendor_number", "vendor_name", "* EXCEPT (lifnr, vendor_name)"
        )
        .orderBy(F.desc("on_time_pct"), "vendor_number")
    )


def open_order_aging(tables: Tables, as_of: date) -> DataFrame:
    """Return the open items of active orders with no receipts, most overdue first."""
    unreceived_orders = (
        get_active_orders(tables)
        .select("ebeln", "lifnr")
        .join(
            hint_shuffle_join(get_order_receipts(tables).select("ebeln").distinct()),
            "ebeln",
            "left_anti",
        )
        .join(hint_shuffle_join(get_vendor_names(tables)), "lifnr")
    )
    open_items = tables["ekpo"].filter(is_not_deleted() & ~is_set("elikz"))
    days_overdue = age_in_days("eindt", as_of)
    bucket = (
        F.when(days_overdue > 60, "CRITICAL (>60 days)")
        .when(days_overdue > 30, "HIGH (31-60 days)")
        .when(days_overdue > 0, "MEDIUM (1-30 days)")
        .otherwise("Not Yet Due")
    )
    return (
        skew_join(open_items, hint_shuffle_join(unreceived_orders), ["ebeln"])
        .withColumns({"days_overdue": days_overdue, "aging_bucket": bucket})
        .orderBy(F.desc_nulls_last("days_overdue"), *ITEM_KEY)
        .selectExpr(
            "ebeln AS po_number",
            "lifnr AS vendor_number",
            "vendor_name",
            "matnr AS material",
            "txz01 AS description",
            "eindt AS expected_delivery",
            "days_overdue",
            "menge AS ordered_qty",
            "netwr AS po_value",
            "aging_bucket",
        )
    )


def blocked_invoices(tables: Tables, as_of: date) -> DataFrame:
    """Return one row per blocked invoice line, by ascending posting date with nulls first.

    The variance and the inferred block reason compare the invoice total with the line's order item.
    """
    blocked = tables["rbkp"].filter(has_status(BLOCKED))
    headers = blocked.join(hint_shuffle_join(get_vendor_names(tables)), "lifnr")
    is_priced = F.col("netwr") > 0
    reason = (
        F.when(
            is_priced & exceeds_tolerance("dmbtr", "netwr", Decimal("0.10")),
            "Price > 10% Variance",
        )
        .when(
            is_priced & exceeds_tolerance("dmbtr", "netwr", Decimal("0.05")),
            "Price > 5% Variance",
        )
        .otherwise("Quantity Mismatch / Other")
    )
    return (
        tables["rseg"]
        .select(*INVOICE_KEY, "buzei", *ITEM_KEY)
        .join(hint_shuffle_join(headers), INVOICE_KEY)
        .join(hint_shuffle_join(tables["ekpo"].select(*ITEM_KEY, "netwr")), ITEM_KEY)
        .orderBy(F.asc_nulls_first("budat"), *INVOICE_KEY, "buzei")
        .select(
            F.col("belnr").alias("invoice_number"),
            F.col("lifnr").alias("vendor_number"),
            "vendor_name",
            F.col("bldat").alias("invoice_date"),
            F.col("dmbtr").alias("invoice_amount"),
            F.col("netwr").alias("po_value"),
            rounded_percent(F.expr("dmbtr - netwr"), "netwr", 2).alias(
                "price_variance_pct"
            ),
            age_in_days("budat", as_of).alias("days_blocked"),
            reason.alias("block_reason"),
        )
    )


def monthly_spend(tables: Tables, as_of: date, months: int = 12) -> DataFrame:
    """Sum active order spend by month since ``months`` before ``as_of``, including deleted items."""
    recent_orders = get_active_orders(tables).filter(
        F.col("bedat") >= months_before(as_of, months)
    )
    return (
        recent_orders.join(
            hint_shuffle_join(aggregate_order_values(tables["ekpo"])), "ebeln"
        )
        .groupBy(year_month("bedat").alias("year_month"))
        .agg(
            F.count("*").alias("po_count"),
            F.sum("value").cast(MONEY_TOTAL).alias("total_spend"),
            mean_amount(F.sum("value"), F.sum("n_values")).alias("avg_po_value"),
            F.countDistinct("lifnr").alias("unique_vendors"),
        )
        .orderBy("year_month")
    )


def clearing_backlog(
    tables: Tables, as_of: date, grace_days: int = CLEARING_GRACE_DAYS
) -> DataFrame:
    """Return receipts past the grace period whose order has no posted invoice, oldest first."""
    invoice_status = (
        get_invoice_lines(tables)
        .groupBy("ebeln")
        .agg(
            F.bool_or(has_status(POSTED)).alias("is_posted"),
            F.bool_or(has_status(BLOCKED)).alias("is_blocked"),
        )
    )
    uncleared_orders = (
        tables["ekko"]
        .select("ebeln", "lifnr")
        .join(hint_shuffle_join(invoice_status), "ebeln", "left")
        .filter("is_posted IS NOT TRUE")
        .join(hint_shuffle_join(get_vendor_names(tables)), "lifnr")
    )
    overdue_receipts = get_order_receipts(tables).filter(
        F.col("budat") < F.date_sub(F.lit(as_of), grace_days)
    )
    return (
        skew_join(
            overdue_receipts.drop("lifnr"),
            hint_shuffle_join(uncleared_orders),
            ["ebeln"],
        )
        .orderBy("budat", *MOVEMENT_KEY)
        .select(
            F.col("ebeln").alias("po_number"),
            F.col("lifnr").alias("vendor"),
            "vendor_name",
            F.col("matnr").alias("material"),
            F.col("budat").alias("gr_posting_date"),
            F.col("dmbtr").alias("gr_amount"),
            age_in_days("budat", as_of).alias("days_uncleared"),
            F.lit("No Invoice Posted").alias("clearing_issue"),
            is_true(F.col("is_blocked")).alias("has_blocked_invoice"),
        )
    )
