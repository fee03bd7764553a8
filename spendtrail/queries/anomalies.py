"""Anomaly checks and additional purchasing controls."""

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import anomalies, controls, near_duplicates
from spendtrail.queries.inputs import (
    cleansed,
    build_fact_with_documents,
    build_full_fact,
)
from spendtrail.session import entry_point
from spendtrail.settings import Thresholds
from spendtrail.sources.schemas import INVOICES, ORDERS, RECEIPTS, REQUISITIONS
from spendtrail.sources.tables import read_staging_tables
from spendtrail.storage import materialize


@entry_point
def duplicate_invoices(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Find order lines invoiced by the same vendor for the same amount within 30 days."""
    return anomalies.duplicate_invoices(
        build_fact_with_documents(spark, data_dir, INVOICES), limits
    )


@entry_point
def price_deviations(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Find order lines whose invoiced amount deviates from their value by more than 5%."""
    return anomalies.price_deviations(
        build_fact_with_documents(spark, data_dir, INVOICES), limits
    )


@entry_point
def quantity_mismatches(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Find order lines whose received quantity deviates from the ordered quantity by over 10%."""
    return anomalies.quantity_mismatches(
        build_fact_with_documents(spark, data_dir, RECEIPTS), limits
    )


@entry_point
def maverick_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines purchased without a requisition."""
    return anomalies.maverick_orders(
        build_fact_with_documents(spark, data_dir, REQUISITIONS)
    )


@entry_point
def vendor_concentration(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Find vendors with more than 40% of total spend."""
    return anomalies.vendor_concentration(
        build_fact_with_documents(spark, data_dir), limits
    )


@entry_point
def invoice_before_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines invoiced before any goods were received."""
    return anomalies.invoice_before_receipt(
        build_fact_with_documents(spark, data_dir, RECEIPTS, INVOICES)
    )


@entry_point
def zscore_outliers(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Find order lines whose value is more than three standard deviations from the mean."""
    order_lines = build_fact_with_documents(spark, data_dir).select(
        "ebeln", "lifnr", "vendor_name", "netwr", "matkl"
    )
    return anomalies.zscore_outliers(materialize(order_lines), limits)


@entry_point
def anomaly_counts(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Count the findings of the seven anomaly checks by risk level."""
    fact = materialize(build_full_fact(spark, data_dir).drop("txz01"))
    return anomalies.count_anomalies(anomalies.run_all_checks(fact, limits))


@entry_point
def split_orders(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Find sequences of small orders to one vendor whose total reaches the approval limit."""
    return controls.split_orders(
        cleansed(spark, data_dir, ORDERS), limits.approval_limit
    )


@entry_point
def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose value is outside the IQR fences, using exact quartiles."""
    return controls.find_iqr_outliers(build_fact_with_documents(spark, data_dir))


@entry_point
def duplicate_invoice_documents(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Find invoices that may have been entered twice under different numbers."""
    tables = read_staging_tables(spark, data_dir)
    return controls.find_duplicate_invoice_documents(
        tables, limits.duplicate_window_days
    )


@entry_point
def near_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pairs of invoices that are likely duplicates despite small differences."""
    return near_duplicates.find_near_duplicate_invoices(
        read_staging_tables(spark, data_dir)
    )


@entry_point
def parked_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parked invoices to hold before posting, each with the invoice it likely duplicates."""
    return near_duplicates.find_parked_duplicates(
        read_staging_tables(spark, data_dir, "parked_invoices")
    )


@entry_point
def purchase_price_changes(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Find items whose unit price changed by over 5% since the last purchase from that vendor."""
    return controls.find_purchase_price_changes(
        read_staging_tables(spark, data_dir), limits.price_tolerance
    )


@entry_point
def vendor_risk_profile(
    spark: SparkSession, data_dir: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Rank vendors for review by their findings, with spend, delivery and master data status."""
    fact = materialize(build_full_fact(spark, data_dir).drop("txz01"))
    vendors = read_staging_tables(spark, data_dir)["lfa1"]
    return controls.build_vendor_risk_profile(
        fact, anomalies.run_all_checks(fact, limits), vendors
    )
