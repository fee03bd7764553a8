"""Document fact table: items joined to their order's requisitions, first receipt and first invoice.

The grain is one row per item and requisition of its order, so aggregates count an order with
multiple requisitions multiple times. ``build_weighted_items`` represents the same rows without the
join fan-out and is the preferred input for KPIs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import BLOCKED, is_true, lifecycle_status
from spendtrail.functions.numbers import decimal_literal
from spendtrail.operators.documents import (
    get_first_invoice_per_order,
    get_first_receipt_per_order,
    get_active_orders,
)
from spendtrail.primitives.frames import union_by_name
from spendtrail.primitives.keyed import skew_join
from spendtrail.settings import Thresholds
from spendtrail.sources.tables import Tables

COLUMNS = """
    po_number company_code vendor_number vendor_name po_date purch_org purch_group
    po_item material_number material_description material_type material_group plant
    po_quantity uom unit_price po_value planned_delivery_date
    pr_number pr_date pr_to_po_days
    gr_document gr_posting_date gr_quantity gr_amount delivery_delay_days on_time_delivery
    invoice_number invoice_date invoice_amount invoice_status gr_to_invoice_days
    invoice_blocked price_matched lifecycle_status
""".split()

_ORDER_KEY = ["po_number"]


def _orders(tables: Tables, vendor_names: bool, documents: bool) -> DataFrame:
    orders = get_active_orders(tables).selectExpr(
        "ebeln AS po_number",
        "bukrs AS company_code",
        "lifnr AS vendor_number",
        "bedat AS po_date",
        "ekorg AS purch_org",
        "ekgrp AS purch_group",
    )
    if vendor_names:
        vendors = tables["lfa1"].selectExpr(
            "lifnr AS vendor_number", "name1 AS vendor_name"
        )
        orders = orders.join(vendors, "vendor_number", "left")
    if documents:
        receipts = get_first_receipt_per_order(tables).selectExpr(
            "ebeln AS po_number",
            "mblnr AS gr_document",
            "budat AS gr_posting_date",
            "menge AS gr_quantity",
            "dmbtr AS gr_amount",
        )
        invoices = get_first_invoice_per_order(tables).selectExpr(
            "ebeln AS po_number",
            "belnr AS invoice_number",
            "bldat AS invoice_date",
            "budat AS invoice_posting_date",
            "dmbtr AS invoice_amount",
            "rbstat AS invoice_status",
        )
        orders = orders.join(receipts, _ORDER_KEY, "left").join(
            invoices, _ORDER_KEY, "left"
        )
    return orders


def _select_items(tables: Tables, material_types: bool) -> DataFrame:
    items = tables["ekpo"].selectExpr(
        "ebeln AS po_number",
        "ebelp AS po_item",
        "matnr AS material_number",
        "txz01 AS material_description",
        "matkl AS material_group",
        "werks AS plant",
        "menge AS po_quantity",
        "meins AS uom",
        "netpr AS unit_price",
        "netwr AS po_value",
        "eindt AS planned_delivery_date",
    )
    if not material_types:
        return items
    materials = tables["mara"].selectExpr(
        "matnr AS material_number", "mtart AS material_type"
    )
    return items.join(materials, "material_number", "left")


def _select_requisitions(tables: Tables) -> DataFrame:
    return (
        tables["eban"]
        .filter("ebeln IS NOT NULL")
        .selectExpr("ebeln AS po_number", "banfn AS pr_number", "badat AS pr_date")
    )


def _with_document_measures(items: DataFrame) -> DataFrame:
    delay_days = F.datediff("gr_posting_date", "planned_delivery_date")
    is_blocked = F.col("invoice_status").eqNullSafe(BLOCKED)
    # The difference is relative to the signed po_value, so a negative value matches any invoice.
    signed_diff = F.expr("abs(invoice_amount - po_value) * IF(po_value < 0, -1, 1)")
    within_tolerance = signed_diff <= decimal_literal(
        Thresholds.price_tolerance
    ) * F.abs("po_value")
    return items.withColumns(
        {
            "delivery_delay_days": delay_days,
            "on_time_delivery": is_true(delay_days <= 0),
            "gr_to_invoice_days": F.datediff("invoice_posting_date", "gr_posting_date"),
            "invoice_blocked": is_blocked,
            "price_matched": is_true(within_tolerance & (F.col("po_value") != 0)),
            "lifecycle_status": lifecycle_status(
                F.expr("gr_document IS NOT NULL"),
                F.expr("invoice_number IS NOT NULL"),
                is_blocked,
            ),
        }
    )


def document_fact(tables: Tables) -> DataFrame:
    """Return one row per item and requisition of an active order, or per item if it has none."""
    requisitions = _select_requisitions(tables).withColumn("is_requested", F.lit(True))
    orders = (
        _orders(tables, vendor_names=True, documents=True)
        .join(
            requisitions.select(*_ORDER_KEY, "is_requested").distinct(),
            _ORDER_KEY,
            "left",
        )
        .fillna({"is_requested": False})
    )
    # A placeholder row for each order without requisitions lets both joins below be inner joins,
    # so skewed partitions can be split whether the skew comes from items or requisitions. Orders
    # must be on the left side for an order number filter to be pushed down to every scan.
    placeholders = tables["ekko"].selectExpr(
        "ebeln AS po_number", "false AS is_requested"
    )
    order_requisitions = skew_join(
        orders,
        union_by_name([requisitions, placeholders]),
        [*_ORDER_KEY, "is_requested"],
    )
    items = _select_items(tables, material_types=True)
    fact = _with_document_measures(skew_join(order_requisitions, items, _ORDER_KEY))
    return fact.withColumn(
        "pr_to_po_days", F.datediff("po_date", "pr_date")
    ).selectExpr(*COLUMNS)


def build_weighted_items(
    tables: Tables,
    *,
    vendor_names: bool = True,
    material_types: bool = True,
    documents: bool = True,
) -> DataFrame:
    """Build the fact table at item grain, with requisitions aggregated into three columns.

    ``weight`` is the number of fact rows the item represents. ``pr_days`` and ``n_pr_days`` are the
    sum and count of their non-null ``pr_to_po_days``. Setting a flag to False skips its joins and
    omits the vendor name, the material type, or the receipt and invoice columns, respectively.
    """
    requisition_stats = (
        _select_requisitions(tables)
        .groupBy(*_ORDER_KEY)
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("count(pr_date) AS n_pr_days"),
            F.expr("sum(unix_date(pr_date)) AS pr_day_numbers"),
        )
    )
    orders = (
        _orders(tables, vendor_names, documents)
        .join(requisition_stats, _ORDER_KEY, "left")
        .withColumns(
            {
                "weight": F.expr("coalesce(weight, 1)"),
                "pr_days": F.expr("n_pr_days * unix_date(po_date) - pr_day_numbers"),
                "n_pr_days": F.expr("IF(po_date IS NULL, 0, coalesce(n_pr_days, 0))"),
            }
        )
        .drop("pr_day_numbers")
    )
    items = skew_join(_select_items(tables, material_types), orders, _ORDER_KEY)
    return _with_document_measures(items) if documents else items


def with_unit_weights(fact: DataFrame) -> DataFrame:
    """Convert ``document_fact`` rows to the ``build_weighted_items`` format with a weight of 1."""
    return fact.selectExpr(
        "*",
        "1L AS weight",
        "bigint(pr_to_po_days) AS pr_days",
        "IF(pr_to_po_days IS NULL, 0L, 1L) AS n_pr_days",
    )
