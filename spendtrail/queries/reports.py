"""Operational, spend analysis and period-close queries over the staging tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import (
    clearing,
    compliance,
    master_data,
    matching,
    payables,
    process,
    reports,
    sourcing,
    spend,
)
from spendtrail.queries.inputs import CLOSING_DATE
from spendtrail.session import entry_point
from spendtrail.sources.tables import read_staging_tables


@entry_point
def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by spend, with their share of total spend."""
    return reports.top_vendors(read_staging_tables(spark, data_dir))


@entry_point
def cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from requisition to order, receipt and invoice for each received order."""
    return reports.cycle_times(read_staging_tables(spark, data_dir))


@entry_point
def vendor_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time delivery per vendor, measured at the order level."""
    return reports.vendor_on_time(read_staging_tables(spark, data_dir))


@entry_point
def open_order_aging(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Report order items with no goods receipt, aged by days overdue."""
    return reports.open_order_aging(read_staging_tables(spark, data_dir), as_of)


@entry_point
def blocked_invoices(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return blocked invoice lines with their variance, age and likely block reason."""
    return reports.blocked_invoices(read_staging_tables(spark, data_dir), as_of)


@entry_point
def monthly_spend(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute monthly spend for the last twelve months."""
    return reports.monthly_spend(read_staging_tables(spark, data_dir), as_of)


@entry_point
def clearing_backlog(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Find receipts over 30 days old whose order has no posted invoice."""
    return reports.clearing_backlog(read_staging_tables(spark, data_dir), as_of)


@entry_point
def three_way_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order item against its receipts and invoices."""
    return matching.three_way_match(read_staging_tables(spark, data_dir))


@entry_point
def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by vendor, material group and month, including all subtotals."""
    return spend.spend_cube(read_staging_tables(spark, data_dir))


@entry_point
def vendor_spend_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by spend within each material group, with their cumulative share."""
    return spend.compute_vendor_spend_pareto(read_staging_tables(spark, data_dir))


@entry_point
def material_lineage_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend for each lineage of renumbered materials."""
    return master_data.compute_material_lineage_spend(
        read_staging_tables(spark, data_dir)
    )


@entry_point
def vendor_family_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend across vendor numbers that belong to the same firm."""
    return master_data.compute_vendor_family_spend(read_staging_tables(spark, data_dir))


@entry_point
def process_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sequences of steps that orders follow, with their durations."""
    return process.compute_process_variants(read_staging_tables(spark, data_dir))


@entry_point
def clearing_backlog_history(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute the clearing backlog per company at each of the last 24 month ends."""
    return clearing.build_clearing_backlog_history(
        read_staging_tables(spark, data_dir), as_of
    )


@entry_point
def clearing_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance of goods received but not invoiced, per vendor and month."""
    return clearing.compute_monthly_clearing_balance(
        read_staging_tables(spark, data_dir)
    )


@entry_point
def receipt_invoice_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each receipt has been invoiced, using FIFO allocation."""
    return clearing.receipt_invoice_allocation(read_staging_tables(spark, data_dir))


@entry_point
def clearing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance of each group of orders linked by collective invoices."""
    return clearing.compute_clearing_group_balances(
        read_staging_tables(spark, data_dir)
    )


@entry_point
def requisition_backlog(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Summarize requisitions not yet converted to an order, per plant and buyer group."""
    return compliance.compute_requisition_backlog(
        read_staging_tables(spark, data_dir), as_of
    )


@entry_point
def retroactive_orders(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Find orders that were entered after their first receipt or invoice."""
    return compliance.find_retroactive_orders(
        read_staging_tables(spark, data_dir), loaded_at
    )


@entry_point
def vendor_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's return rate as a share of delivered value."""
    return compliance.compute_vendor_return_rates(read_staging_tables(spark, data_dir))


@entry_point
def payables_aging(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute open payables per company and aging bucket at each of 24 month ends."""
    return payables.compute_payables_aging(
        read_staging_tables(spark, data_dir, "payments"), as_of
    )


@entry_point
def purchase_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each order from requisition to payment, with its share of collective invoices."""
    return payables.compute_purchase_to_payment(
        read_staging_tables(spark, data_dir, "payments")
    )


@entry_point
def sourcing_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that another vendor supplied for over 5% less in the preceding 90 days."""
    return sourcing.find_sourcing_savings(read_staging_tables(spark, data_dir))
