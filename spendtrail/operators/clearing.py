"""Goods receipt/invoice receipt (GR/IR) clearing for period close."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.codes import (
    GOODS_RECEIPT,
    POSTED,
    RECEIPT_REVERSAL,
    RETURN_TO_VENDOR,
    REVERSED,
    has_status,
    is_receipt,
)
from spendtrail.functions.dates import (
    DAYS_IN_CALENDAR,
    month_number,
    month_start,
    year_month,
)
from spendtrail.functions.numbers import MONEY_TOTAL, QUANTITY, money_total
from spendtrail.operators.documents import (
    INVOICE_KEY,
    ITEM_KEY,
    MOVEMENT_KEY,
    get_earliest_date_per_order,
    get_invoice_lines,
    get_order_receipts,
)
from spendtrail.operators.reports import CLEARING_GRACE_DAYS
from spendtrail.primitives.frames import union_by_name
from spendtrail.primitives.graphs import connected_components, build_star_edges
from spendtrail.primitives.keyed import skew_join
from spendtrail.primitives.ordered import with_count_below, with_running_totals
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize


def build_clearing_backlog_history(
    tables: Tables, as_of: date, months: int = 24, grace_days: int = CLEARING_GRACE_DAYS
) -> DataFrame:
    """Return the month-end clearing backlog per company, through the month of ``as_of``.

    A receipt is in the backlog from the month its grace period expires through the month before
    its order's first posted invoice. Only that range is exploded into monthly rows.
    """
    first_overdue_month = month_number(F.date_add("budat", grace_days + 1), as_of)
    receipts = (
        get_order_receipts(tables)
        .filter("budat IS NOT NULL")
        .groupBy(
            "ebeln",
            F.greatest(first_overdue_month, F.lit(1 - months)).alias("first_month"),
        )
        .agg(
            F.count("*").alias("n_receipts"),
            F.sum("dmbtr").alias("amount"),
            F.min("budat").alias("oldest"),
        )
    )
    posted_lines = get_invoice_lines(tables).filter(has_status(POSTED))
    last_month = F.least(month_number("cleared_on", as_of) - 1, F.lit(0))
    orders = (
        tables["ekko"]
        .join(
            get_earliest_date_per_order(posted_lines, "budat", "cleared_on"),
            "ebeln",
            "left",
        )
        .select("ebeln", "bukrs", last_month.alias("last_month"))
    )
    return (
        receipts.join(orders, "ebeln")
        .filter("first_month <= last_month")
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .withColumn("month_end", F.last_day(month_start("month", as_of)))
        .groupBy("month_end", "bukrs")
        .agg(
            F.sum("n_receipts").alias("n_receipts"),
            F.countDistinct("ebeln").alias("n_orders"),
            money_total("amount").alias("backlog_amount"),
            F.max(F.datediff("month_end", "oldest")).alias("oldest_days"),
        )
    )


def compute_monthly_clearing_balance(tables: Tables) -> DataFrame:
    """Return receipts net of returns, posted invoices and running balance per vendor and month."""
    amount = F.col("dmbtr")
    movements = (
        tables["mseg"]
        .filter(F.col("bwart").isin(GOODS_RECEIPT, RECEIPT_REVERSAL, RETURN_TO_VENDOR))
        .select(
            "ebeln",
            "budat",
            F.when(is_receipt(), amount).otherwise(-amount).alias("received"),
        )
    )
    posted_lines = (
        get_invoice_lines(tables)
        .filter(has_status(POSTED))
        .select("ebeln", "budat", amount.alias("invoiced"))
    )
    cumulative_window = Window.partitionBy("lifnr").orderBy("year_month")
    return (
        union_by_name([movements, posted_lines])
        .filter("budat IS NOT NULL")
        .join(tables["ekko"].select("ebeln", "lifnr"), "ebeln")
        .groupBy("lifnr", year_month("budat").alias("year_month"))
        .agg(
            money_total("received").alias("received"),
            money_total("invoiced").alias("invoiced"),
        )
        .withColumn(
            "balance",
            F.sum(F.expr("received - invoiced"))
            .over(cumulative_window)
            .cast(MONEY_TOTAL),
        )
    )


def _build_cumulative_billing_arrays(invoice_lines: DataFrame) -> DataFrame:
    """Build sorted arrays of invoice posting dates and cumulative billed quantities per item.

    The arrays have one element per posting date, regardless of the item's line count. Quantities
    are positive, so the two arrays stay aligned when sorted independently.
    """
    cumulative_window = Window.partitionBy(*ITEM_KEY).orderBy("budat")
    return (
        invoice_lines.groupBy(*ITEM_KEY, "budat")
        .agg(F.sum("menge").alias("billed"))
        .withColumn("billed", F.sum("billed").over(cumulative_window))
        .groupBy(*ITEM_KEY)
        .agg(
            F.sort_array(F.collect_list("budat")).alias("billing_days"),
            F.sort_array(F.collect_list("billed")).alias("billed_by_day"),
            F.max("billed").alias("billed"),
        )
    )


def receipt_invoice_allocation(tables: Tables) -> DataFrame:
    """Allocate each item's posted invoice quantity to its receipts in FIFO order.

    ``cleared_on`` is the date on which invoices fully covered the receipt and all earlier ones.
    """
    is_allocatable = F.expr("ebelp IS NOT NULL AND budat IS NOT NULL AND menge > 0")
    columns = [*MOVEMENT_KEY, *ITEM_KEY, "budat", "menge"]
    receipts = with_running_totals(
        get_order_receipts(tables).filter(is_allocatable).select(*columns),
        key=ITEM_KEY,
        order=["budat", *MOVEMENT_KEY],
        totals={"received": "menge"},
    )
    billing_arrays = _build_cumulative_billing_arrays(
        get_invoice_lines(tables).filter(has_status(POSTED) & is_allocatable)
    )
    indexed_receipts = with_count_below(
        skew_join(receipts, billing_arrays, ITEM_KEY, "left"),
        name="days_short",
        sorted_array="billed_by_day",
        value="received",
        max_length=DAYS_IN_CALENDAR,
    )
    open_qty = "least(menge, greatest(received - coalesce(billed, 0), 0))"
    return indexed_receipts.selectExpr(
        *columns,
        f"CAST(menge - {open_qty} AS {QUANTITY}) AS cleared_qty",
        f"CAST({open_qty} AS {QUANTITY}) AS open_qty",
        "get(billing_days, days_short) AS cleared_on",
    )


def compute_clearing_group_balances(tables: Tables) -> DataFrame:
    """Compute the balance of each connected component of orders linked by shared invoices.

    An unreversed invoice that spans multiple orders can only be cleared against all of them. The
    group ID is the smallest order number in the group.
    """
    invoiced_amounts = materialize(
        get_invoice_lines(tables)
        .filter(~has_status(REVERSED))
        .groupBy(*INVOICE_KEY, "ebeln")
        .agg(F.sum("dmbtr").alias("invoiced"))
    )
    components = connected_components(
        build_star_edges(invoiced_amounts, "ebeln", INVOICE_KEY)
    )
    # Assign each invoice to just one of its orders so that it is counted once in the group.
    invoices = invoiced_amounts.groupBy(*INVOICE_KEY).agg(F.min("ebeln").alias("ebeln"))
    postings = union_by_name(
        [
            invoiced_amounts.selectExpr("ebeln", "invoiced", "true AS is_billed"),
            invoices.selectExpr("ebeln", "true AS is_invoice"),
            get_order_receipts(tables).selectExpr("ebeln", "dmbtr AS received"),
        ]
    )
    order_totals = postings.groupBy("ebeln").agg(
        F.bool_or("is_billed").alias("is_billed"),
        F.count("is_invoice").alias("n_invoices"),
        F.sum("invoiced").alias("invoiced"),
        F.sum("received").alias("received"),
    )
    return (
        order_totals.filter("is_billed")
        .join(components.withColumnRenamed("node", "ebeln"), "ebeln", "left")
        .groupBy(F.coalesce("component", "ebeln").alias("group_id"))
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("n_invoices").alias("n_invoices"),
            money_total("invoiced").alias("invoiced"),
            money_total("received").alias("received"),
        )
        .withColumn("balance", F.expr("received - invoiced").cast(MONEY_TOTAL))
    )
