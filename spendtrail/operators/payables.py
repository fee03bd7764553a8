"""Accounts payable: payment matching, invoice settlement, aging and purchase-to-payment times."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.codes import BLOCKED, POSTED
from spendtrail.functions.dates import month_number, month_start
from spendtrail.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    zero_if_null,
    ratio,
    rounded_ratio,
)
from spendtrail.operators.documents import (
    INVOICE_KEY,
    get_earliest_date_per_order,
    get_active_orders,
)
from spendtrail.primitives.keyed import skew_join
from spendtrail.sources.tables import Tables

APPLIED = "applied"

_IS_PAYABLE = f"rbstat IN ('{POSTED}', '{BLOCKED}') AND dmbtr > 0"


def get_payable_invoices(tables: Tables) -> DataFrame:
    """Return positive posted or blocked invoices, with ``due_on`` from terms such as ``D030``."""
    term_days = F.regexp_extract("zterm", r"\AD([0-9]{3})\z", 1).try_cast("int")
    return (
        tables["rbkp"]
        .filter(_IS_PAYABLE)
        .withColumn("due_on", F.date_add("bldat", term_days))
    )


def _get_complete_payments(tables: Tables) -> DataFrame:
    return tables["payments"].select(*INVOICE_KEY, "paid_on", "amount").dropna()


def classify_payments(tables: Tables) -> DataFrame:
    """Add an ``outcome`` to each payment: ``applied``, or the reason it cannot be applied."""
    invoices = tables["rbkp"].selectExpr(
        *INVOICE_KEY, f"({_IS_PAYABLE}) IS TRUE AS is_payable"
    )
    outcome_sql = f"""CASE
        WHEN belnr IS NULL OR gjahr IS NULL THEN 'no_invoice_named'
        WHEN is_payable IS NULL THEN 'unknown_invoice'
        WHEN NOT is_payable THEN 'invoice_not_payable'
        WHEN paid_on IS NULL THEN 'no_date'
        WHEN amount IS NULL THEN 'no_amount'
        ELSE '{APPLIED}'
    END AS outcome"""
    payments = tables["payments"]
    return payments.join(invoices, INVOICE_KEY, "left").selectExpr(
        *payments.columns, outcome_sql
    )


def compute_settlements(tables: Tables) -> DataFrame:
    """Compute the paid amount, status and settlement date of each payable invoice.

    A refund or reversal can reopen an invoice, so ``settled_on`` is the last date on which the
    running total reached the invoice amount from below. Payments are pre-aggregated by day, so the
    window processes one row per invoice and calendar day.
    """
    invoice_columns = [
        *INVOICE_KEY,
        "bukrs",
        "lifnr",
        "bldat",
        "dmbtr",
        "rbstat",
        "due_on",
    ]
    payment_window = Window.partitionBy(*INVOICE_KEY).orderBy("paid_on")
    daily_payments = (
        _get_complete_payments(tables)
        .groupBy(*INVOICE_KEY, "paid_on")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("so_far", F.sum("amount").over(payment_window))
    )
    covered_on_sql = (
        "max(IF(so_far >= dmbtr AND so_far - amount < dmbtr, paid_on, NULL))"
    )
    return (
        get_payable_invoices(tables)
        .join(daily_payments, INVOICE_KEY, "left")
        .groupBy(*invoice_columns)
        .agg(
            money_total("amount").alias("paid"),
            F.expr(f"{covered_on_sql} AS covered_on"),
        )
        .selectExpr(
            *invoice_columns,
            "paid",
            """CASE WHEN paid <= 0 THEN 'unpaid' WHEN paid < dmbtr THEN 'part_paid'
                WHEN paid = dmbtr THEN 'settled' ELSE 'overpaid' END AS status""",
            "IF(paid >= dmbtr, covered_on, NULL) AS settled_on",
            "datediff(settled_on, bldat) AS days_to_pay",
            "datediff(settled_on, due_on) AS days_late",
        )
    )


def compute_payables_aging(tables: Tables, as_of: date, months: int = 24) -> DataFrame:
    """Compute open payables by company and aging bucket at the end of each month up to ``as_of``.

    An invoice is open while its cumulative payments are below its amount. Overpayments do not
    offset other invoices. ``days_payable`` is the open amount divided by that month's average
    daily invoiced amount.
    """
    first_month = 1 - months
    paid_by_month = (
        _get_complete_payments(tables)
        .withColumn(
            "month", F.greatest(month_number("paid_on", as_of), F.lit(first_month))
        )
        .filter("month <= 0")
        .groupBy(*INVOICE_KEY, "month")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*INVOICE_KEY)
        .agg(F.collect_list(F.struct("month", "amount")).alias("payments"))
    )
    paid_to_date_sql = f"""aggregate(
        filter(payments, payment -> payment.month <= month), CAST(0 AS {MONEY_TOTAL}),
        (total, payment) -> CAST(total + payment.amount AS {MONEY_TOTAL}))"""
    monthly_balances = (
        get_payable_invoices(tables)
        .withColumn("posted", month_number("budat", as_of))
        .filter("posted <= 0")
        .join(paid_by_month, INVOICE_KEY, "left")
        .withColumn(
            "month", F.expr(f"explode(sequence(greatest(posted, {first_month}), 0))")
        )
        .withColumn("month_end", F.last_day(month_start("month", as_of)))
        .withColumn(
            "rest", F.expr(f"greatest(dmbtr - coalesce({paid_to_date_sql}, 0), 0)")
        )
    )
    days_overdue = zero_if_null(F.datediff("month_end", "due_on"))
    buckets = {
        "not_due": days_overdue <= 0,
        "overdue_1_30": days_overdue.between(1, 30),
        "overdue_31_60": days_overdue.between(31, 60),
        "overdue_over_60": days_overdue > 60,
    }
    invoiced = F.expr("sum(IF(posted = month, dmbtr, NULL))")
    return (
        monthly_balances.groupBy("month_end", "bukrs")
        .agg(
            F.count_if(F.col("rest") > 0).alias("n_open"),
            money_total("rest").alias("open_amount"),
            *(
                money_total(F.when(cond, F.col("rest"))).alias(name)
                for name, cond in buckets.items()
            ),
            (ratio(F.sum("rest"), invoiced) * F.dayofmonth("month_end")).alias(
                "days_payable"
            ),
        )
        .filter("n_open > 0")
    )


def _allocate_payments_to_orders(tables: Tables) -> DataFrame:
    """Allocate each invoice's paid amount to its orders, pro rata by positive line amount."""
    lines = tables["rseg"].withColumn("positive", F.greatest("dmbtr", F.lit(0)))
    invoice_totals = lines.groupBy(*INVOICE_KEY).agg(F.sum("positive").alias("whole"))
    settlements = compute_settlements(tables).select(*INVOICE_KEY, "paid", "settled_on")
    order_subtotals = lines.groupBy(*INVOICE_KEY, "ebeln").agg(
        F.sum("positive").alias("part")
    )
    return (
        skew_join(
            order_subtotals, settlements.join(invoice_totals, INVOICE_KEY), INVOICE_KEY
        )
        .groupBy("ebeln")
        .agg(
            F.count("*").alias("n_invoices"),
            money_total(rounded_ratio(F.expr("paid * part"), "whole", 2)).alias(
                "paid_amount"
            ),
            F.expr(
                "IF(count(settled_on) = count(*), max(settled_on), NULL) AS paid_on"
            ),
        )
    )


def compute_purchase_to_payment(tables: Tables) -> DataFrame:
    """Compute each active order's stage and days from first requisition to final settlement."""
    return (
        get_active_orders(tables)
        .join(
            get_earliest_date_per_order(tables["eban"], "badat", "pr_date"),
            "ebeln",
            "left",
        )
        .join(_allocate_payments_to_orders(tables), "ebeln", "left")
        .selectExpr(
            "ebeln",
            "lifnr",
            "bedat",
            "pr_date",
            "coalesce(n_invoices, 0) AS n_invoices",
            f"CAST(coalesce(paid_amount, 0) AS {MONEY_TOTAL}) AS paid_amount",
            """CASE WHEN n_invoices IS NULL THEN 'not_invoiced'
                WHEN paid_on IS NULL THEN 'awaiting_payment' ELSE 'paid' END AS stage""",
            "paid_on",
            "datediff(paid_on, bedat) AS po_to_payment_days",
            "datediff(paid_on, pr_date) AS total_days",
        )
    )
