"""Compliance reports for retroactive orders, requisition backlog and vendor returns."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import (
    GOODS_RECEIPT,
    RECEIPT_REVERSAL,
    RETURN_TO_VENDOR,
    REVERSED,
    has_status,
    is_not_deleted,
)
from spendtrail.functions.dates import age_in_days
from spendtrail.functions.numbers import MONEY_TOTAL, money_total, zero_if_null, percent
from spendtrail.operators.documents import (
    get_earliest_date_per_order,
    get_invoice_lines,
    get_active_orders,
    get_order_receipts,
    aggregate_order_values,
)
from spendtrail.settings import Targets
from spendtrail.sources.tables import Tables


def compute_requisition_backlog(
    tables: Tables, as_of: date, targets: Targets = Targets()
) -> DataFrame:
    """Summarize active requisition items with no order yet, by plant and purchasing group.

    Cycle times only measure requisitions that became orders, so they miss the longest waits.
    """
    days_waiting = age_in_days("badat", as_of)
    return (
        tables["eban"]
        .filter(is_not_deleted() & F.isnull("ebeln"))
        .groupBy("werks", "ekgrp")
        .agg(
            F.count("*").alias("n_open"),
            F.count_if(days_waiting > targets.requisition_to_order_days).alias(
                "n_over_target"
            ),
            F.count_if(F.col("lfdat") < F.lit(as_of)).alias("n_past_date_wanted"),
            F.avg(days_waiting).alias("avg_days_waiting"),
            F.max(days_waiting).alias("oldest_days"),
        )
    )


def find_retroactive_orders(
    tables: Tables, loaded_at: datetime | None = None
) -> DataFrame:
    """Return active orders created after a goods receipt or unreversed invoice was posted.

    These purchases were made without an order, which a backdated ``bedat`` hides from other checks.
    Conformed tables fill a missing ``created_at`` with their load time, so pass it as ``loaded_at``
    to exclude those orders.
    """
    orders = get_active_orders(tables)
    if loaded_at:
        orders = orders.filter(
            f"created_at <> TIMESTAMP_NTZ '{loaded_at:%Y-%m-%d %H:%M:%S.%f}'"
        )
    receipts = get_order_receipts(tables)
    invoices = get_invoice_lines(tables).filter(~has_status(REVERSED))
    days_late = F.expr(
        "datediff(date(created_at), least(first_gr_date, first_inv_date))"
    )
    return (
        orders.join(
            get_earliest_date_per_order(receipts, "budat", "first_gr_date"),
            "ebeln",
            "left",
        )
        .join(
            get_earliest_date_per_order(invoices, "budat", "first_inv_date"),
            "ebeln",
            "left",
        )
        .filter(days_late > 0)
        .join(
            aggregate_order_values(tables["ekpo"].filter(is_not_deleted())),
            "ebeln",
            "left",
        )
        .select(
            "ebeln",
            "lifnr",
            "ekgrp",
            "bedat",
            F.to_date("created_at").alias("entered_on"),
            "first_gr_date",
            "first_inv_date",
            days_late.alias("days_late"),
            zero_if_null("value").cast(MONEY_TOTAL).alias("order_value"),
        )
    )


def compute_vendor_return_rates(tables: Tables) -> DataFrame:
    """Compute the received value net of reversals and the percentage returned, by order vendor.

    A reversal corrects a posting error, so it reduces the received value and is not a return.
    """
    movement_type = F.col("bwart")
    amount = F.col("dmbtr")
    net_received = F.when(movement_type == GOODS_RECEIPT, amount).when(
        movement_type == RECEIPT_REVERSAL, -amount
    )
    return (
        tables["mseg"]
        .filter(movement_type.isin(GOODS_RECEIPT, RECEIPT_REVERSAL, RETURN_TO_VENDOR))
        .select("ebeln", "bwart", "dmbtr")
        .join(tables["ekko"].filter("lifnr IS NOT NULL"), "ebeln")
        .groupBy("lifnr")
        .agg(
            F.count_if(movement_type == GOODS_RECEIPT).alias("n_receipts"),
            F.count_if(movement_type == RETURN_TO_VENDOR).alias("n_returns"),
            money_total(net_received).alias("received"),
            money_total(F.when(movement_type == RETURN_TO_VENDOR, amount)).alias(
                "returned"
            ),
        )
        .withColumn(
            "return_pct", F.when(F.col("received") > 0, percent("returned", "received"))
        )
    )
