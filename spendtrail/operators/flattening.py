"""Conversions between the normalised staging tables and the flat extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import (
    BLOCKED,
    FLAG_SET,
    POSTED,
    has_status,
    is_receipt,
    is_set,
    is_true,
)
from spendtrail.operators.documents import INVOICE_KEY, ITEM_KEY, get_vendor_names
from spendtrail.primitives.frames import conform_to_schema
from spendtrail.primitives.ordered import with_running_totals
from spendtrail.sources.schemas import EXTRACTS, STAGING_TABLES
from spendtrail.sources.tables import Tables

LOADED = "loaded"
_ITEM_NUMBER_INCREMENT = 10


def _flatten_order_lines(tables: Tables) -> DataFrame:
    headers = (
        tables["ekko"]
        .withColumnRenamed("loekz", "header_loekz")
        .drop("waers")
        .join(get_vendor_names(tables), "lifnr", "left")
    )
    is_deleted = is_set("loekz") | is_set("header_loekz")
    return (
        tables["ekpo"]
        .join(headers, "ebeln")
        .withColumn("loekz", F.when(is_deleted, FLAG_SET))
    )


def _flatten_receipt_lines(tables: Tables) -> DataFrame:
    return (
        tables["mseg"]
        .filter(is_receipt())
        .join(tables["ekpo"].select(*ITEM_KEY, "eindt"), ITEM_KEY, "left")
        .withColumn("on_time", is_true(F.expr("budat <= eindt")))
    )


def _flatten_invoice_lines(tables: Tables) -> DataFrame:
    headers = tables["rbkp"].filter(F.col("rbstat").isin(POSTED, BLOCKED)).drop("dmbtr")
    return (
        tables["rseg"]
        .join(headers, INVOICE_KEY)
        .withColumn("is_blocked", has_status(BLOCKED))
    )


def build_flat_extracts(tables: Tables) -> dict[str, DataFrame]:
    """Build the typed business fields of the four extracts from the staging tables.

    Rows are not deduplicated. The staging tables record neither the receipt that an invoice line
    refers to nor the variance noted by the clerk, so those two fields are null.
    """
    extracts = {
        "order_extract": _flatten_order_lines(tables),
        "requisition_extract": tables["eban"],
        "receipt_extract": _flatten_receipt_lines(tables),
        "invoice_extract": _flatten_invoice_lines(tables),
    }
    return {
        name: conform_to_schema(df, EXTRACTS[name].schema)
        for name, df in extracts.items()
    }


def with_load_outcome(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add the staging validation ``outcome`` and material ``group_code`` to cleansed order lines."""
    vendors = tables["lfa1"].selectExpr("lifnr", "true AS known_vendor")
    materials = tables["mara"].selectExpr(
        "matnr", "matkl AS group_code", "true AS known_material"
    )
    outcome = (
        F.when(F.isnull("ebeln"), "no_order_number")
        .when(F.isnotnull("lifnr") & F.isnull("known_vendor"), "unknown_vendor")
        .when(F.isnotnull("matnr") & F.isnull("known_material"), "unknown_material")
        .otherwise(LOADED)
    )
    return (
        orders.join(vendors, "lifnr", "left")
        .join(materials, "matnr", "left")
        .select(*orders.columns, "group_code", outcome.alias("outcome"))
    )


def build_order_items(validated_lines: DataFrame) -> DataFrame:
    """Build one item per loaded row of ``with_load_outcome``.

    Items are numbered 10, 20, 30, ... within each order, sorted by ``row_no``.
    """
    loaded = validated_lines.filter(F.col("outcome") == LOADED)
    numbered = with_running_totals(
        loaded, ["ebeln"], ["row_no"], {"item": F.lit(_ITEM_NUMBER_INCREMENT)}
    )
    items = numbered.withColumns(
        {"ebelp": F.format_string("%05d", "item"), "matkl": F.col("group_code")}
    )
    return conform_to_schema(items, STAGING_TABLES["ekpo"].schema.add("row_no", "long"))


def build_order_headers(validated_lines: DataFrame) -> DataFrame:
    """Build one header per order from its first loaded row of ``with_load_outcome``."""
    header = F.struct("bukrs", "bsart", "lifnr", "ekorg", "ekgrp", "bedat")
    first_headers = (
        validated_lines.filter(F.col("outcome") == LOADED)
        .groupBy("ebeln")
        .agg(F.min_by(header, "row_no").alias("header"))
    )
    return conform_to_schema(
        first_headers.select("ebeln", "header.*"), STAGING_TABLES["ekko"].schema
    )
