"""Cleansed extracts and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import cleansing, quality
from spendtrail.plans.etl import store_cleansed
from spendtrail.plans.quarantine import run_quarantine
from spendtrail.queries.inputs import cleansed, load_typed_extract, load_typed_extracts
from spendtrail.session import entry_point
from spendtrail.sources.layers import Layer
from spendtrail.sources.schemas import INVOICES, ORDERS, RECEIPTS, REQUISITIONS
from spendtrail.sources.tables import raw_extracts, read_staging_tables
from spendtrail.storage import make_work_folder


@entry_point
def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleansed order lines, with each value reconciled against quantity times price."""
    return cleansing.clean_orders(load_typed_extract(spark, data_dir, ORDERS))


@entry_point
def clean_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requisition item."""
    return cleansing.clean_requisitions(
        load_typed_extract(spark, data_dir, REQUISITIONS)
    )


@entry_point
def clean_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per goods document line with a positive quantity."""
    return cleansing.clean_receipts(load_typed_extract(spark, data_dir, RECEIPTS))


@entry_point
def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice number and vendor with a positive quantity."""
    return cleansing.clean_invoices(load_typed_extract(spark, data_dir, INVOICES))


@entry_point
def flag_repeated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoice rows, flagging duplicates of an earlier invoice number and vendor."""
    flagged = cleansing.flag_repeated_invoices(
        load_typed_extract(spark, data_dir, INVOICES)
    )
    return flagged.select(
        "row_no", "belnr", "lifnr", "ebeln", "bldat", "dmbtr", "is_duplicate"
    )


@entry_point
def reconcile_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleansed order line's stated value with its quantity times price."""
    return cleansed(spark, data_dir, ORDERS).select(
        "ebeln",
        "matnr",
        "menge",
        "netpr",
        "netwr",
        "netwr_recalc",
        "variance_from_original",
    )


@entry_point
def clean_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all four cleansed extracts as CSV and account for every dropped row."""
    layer = Layer(spark, output_dir or make_work_folder(spark, "cleansed"), "csv")
    return store_cleansed(load_typed_extracts(spark, data_dir), layer)


@entry_point
def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that cleansing drops or cannot fully parse, and list the reasons."""
    folder = output_dir or make_work_folder(spark, "quarantine")
    return run_quarantine(spark, raw_extracts(spark, data_dir), folder)


@entry_point
def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the extracts before cleansing."""
    return quality.profile_extracts(load_typed_extracts(spark, data_dir))


@entry_point
def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the extracts and staging tables for null keys, duplicate keys and overlong strings."""
    tables = {
        **load_typed_extracts(spark, data_dir),
        **read_staging_tables(spark, data_dir),
    }
    return quality.audit_keys(tables)


@entry_point
def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staging tables for orphaned foreign keys."""
    return quality.audit_references(read_staging_tables(spark, data_dir))
