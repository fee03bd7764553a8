"""The two fact tables and their intermediate build steps."""

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import document_fact as staging_fact
from spendtrail.operators import documents, matching
from spendtrail.operators.rollup import FACT_KEY
from spendtrail.queries.inputs import (
    cleansed,
    build_fact_with_documents,
    build_full_fact,
)
from spendtrail.session import entry_point
from spendtrail.sources.schemas import INVOICES, ORDERS, RECEIPTS, REQUISITIONS
from spendtrail.sources.tables import read_staging_tables


@entry_point
def with_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its order's first requisition date and days to order."""
    fact = build_fact_with_documents(spark, data_dir, REQUISITIONS)
    return fact.select(*FACT_KEY, "bedat", "pr_date", "pr_to_po_days")


@entry_point
def with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its order's receipt totals, delivery delay and coverage."""
    totals = ["gr_date", "gr_qty", "gr_amount"]
    measures = [
        "delivery_delay_days",
        "on_time_delivery",
        "gr_coverage_pct",
        "gr_posted",
    ]
    fact = build_fact_with_documents(spark, data_dir, RECEIPTS)
    return fact.select(*FACT_KEY, "menge", "eindt", *totals, *measures)


@entry_point
def with_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its order's invoice totals, price match and block flag."""
    totals = ["inv_date", "inv_amount", "inv_count", "blocked_count"]
    measures = ["gr_to_inv_days", "price_match", "inv_posted", "has_blocked_inv"]
    fact = build_fact_with_documents(spark, data_dir, RECEIPTS, INVOICES)
    return fact.select(*FACT_KEY, "netwr", *totals, *measures)


@entry_point
def with_lifecycle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its order's lifecycle status and the flags that determine it."""
    fact = build_fact_with_documents(spark, data_dir, RECEIPTS, INVOICES)
    return fact.select(
        *FACT_KEY, "gr_posted", "inv_posted", "has_blocked_inv", "lifecycle_status"
    )


@entry_point
def rollup_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the central fact table from the extracts: one row per cleansed order line."""
    return build_full_fact(spark, data_dir)


@entry_point
def first_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest goods receipt line for each order."""
    return documents.get_first_receipt_per_order(read_staging_tables(spark, data_dir))


@entry_point
def first_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest invoice header for each order."""
    return documents.get_first_invoice_per_order(read_staging_tables(spark, data_dir))


@entry_point
def document_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the central fact table from staging tables: one row per order item and requisition."""
    return staging_fact.document_fact(read_staging_tables(spark, data_dir))


@entry_point
def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-order discrepancies between the extracts and the staging tables."""
    orders = cleansed(spark, data_dir, ORDERS)
    return matching.reconcile_sources(orders, read_staging_tables(spark, data_dir))
