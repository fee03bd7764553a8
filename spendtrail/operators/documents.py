"""Base views over the staging tables, shared by many reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import is_not_deleted, is_receipt
from spendtrail.primitives.keyed import get_first_per_key, hint_shuffle_join
from spendtrail.sources.tables import Tables

ITEM_KEY = ["ebeln", "ebelp"]
INVOICE_KEY = ["belnr", "gjahr"]
MOVEMENT_KEY = ["mblnr", "mjahr", "zeile"]


def get_active_orders(tables: Tables) -> DataFrame:
    """Return the order headers that are not deleted."""
    return tables["ekko"].filter(is_not_deleted())


def get_active_items(tables: Tables, *header_columns: str) -> DataFrame:
    """Return the non-deleted items of non-deleted orders, with the given header columns."""
    headers = get_active_orders(tables).select("ebeln", *header_columns)
    return tables["ekpo"].filter(is_not_deleted()).join(headers, "ebeln")


def aggregate_order_values(items: DataFrame) -> DataFrame:
    """Return the sum (``value``) and count (``n_values``) of non-null item values per order.

    The result joins one-to-one to headers, so a row count equals a distinct order count.
    """
    return items.groupBy("ebeln").agg(
        F.sum("netwr").alias("value"), F.count("netwr").alias("n_values")
    )


def get_vendor_names(tables: Tables) -> DataFrame:
    """Return ``lifnr`` and ``vendor_name`` for every vendor."""
    return tables["lfa1"].selectExpr("lifnr", "name1 AS vendor_name")


def get_order_receipts(tables: Tables) -> DataFrame:
    """Return the goods receipt lines that reference an order. Reversals are not netted."""
    return tables["mseg"].filter(is_receipt() & F.col("ebeln").isNotNull())


def get_invoice_lines(tables: Tables) -> DataFrame:
    """Return invoice lines that reference an order, with their header's ``budat`` and ``rbstat``.

    Lines without a header are dropped.
    """
    headers = tables["rbkp"].select(*INVOICE_KEY, "budat", "rbstat")
    return (
        tables["rseg"]
        .filter("ebeln IS NOT NULL")
        .join(hint_shuffle_join(headers), INVOICE_KEY)
    )


def get_earliest_date_per_order(
    df: DataFrame, date_column: str, alias: str
) -> DataFrame:
    """Return the earliest non-null ``date_column`` per ``ebeln``, renamed to ``alias``."""
    return df.groupBy("ebeln").agg(F.min(date_column).alias(alias))


def get_first_receipt_per_order(tables: Tables) -> DataFrame:
    """Return the earliest receipt line of each order, with all its columns.

    Null dates sort last, and ties are broken by movement key.
    """
    return get_first_per_key(
        get_order_receipts(tables),
        ["ebeln"],
        [F.asc_nulls_last("budat"), *MOVEMENT_KEY],
    )


def get_first_invoice_per_order(tables: Tables) -> DataFrame:
    """Return ``ebeln`` and the full header of each order's earliest invoice, of any status."""
    headers = tables["rbkp"]
    invoice_lines = (
        tables["rseg"].filter("ebeln IS NOT NULL").select("ebeln", *INVOICE_KEY)
    )
    return get_first_per_key(
        invoice_lines.join(headers, INVOICE_KEY),
        ["ebeln"],
        [F.asc_nulls_last("budat"), *INVOICE_KEY],
    ).select("ebeln", *headers.columns)
