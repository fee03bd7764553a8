"""KPIs over the rollup and document fact tables."""

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import document_kpis, kpis, matching
from spendtrail.operators.document_fact import build_weighted_items
from spendtrail.queries.inputs import build_fact_with_documents, build_full_fact
from spendtrail.session import entry_point
from spendtrail.sources.schemas import INVOICES, RECEIPTS
from spendtrail.sources.tables import read_staging_tables


@entry_point
def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, delivery and invoice performance per vendor from the rollup fact."""
    return kpis.vendor_scorecard(build_full_fact(spark, data_dir))


@entry_point
def spend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and order line counts per material group."""
    return kpis.spend_by_group(build_fact_with_documents(spark, data_dir))


@entry_point
def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven headline KPIs."""
    return kpis.compute_headline_kpis(build_full_fact(spark, data_dir))


@entry_point
def grade_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the on-time, match and block rates against their targets."""
    return kpis.grade_kpis(
        kpis.compute_headline_kpis(
            build_fact_with_documents(spark, data_dir, RECEIPTS, INVOICES)
        )
    )


@entry_point
def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six material groups by spend, in millions."""
    return kpis.get_top_groups(spend_by_group(spark, data_dir))


@entry_point
def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per lifecycle status."""
    return kpis.compute_status_distribution(
        build_fact_with_documents(spark, data_dir, RECEIPTS, INVOICES)
    )


@entry_point
def vendor_delivery_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade vendors as good, warning or bad by on-time delivery rate."""
    return kpis.grade_vendor_delivery(
        kpis.vendor_scorecard(build_fact_with_documents(spark, data_dir, RECEIPTS))
    )


@entry_point
def pipeline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, spend, progress rates and the top vendor in one row."""
    vendor_spend = kpis.vendor_scorecard(build_fact_with_documents(spark, data_dir))
    return kpis.pipeline_summary(build_full_fact(spark, data_dir), vendor_spend)


@entry_point
def cycle_time_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often ordering and invoicing met their cycle time targets, per vendor."""
    return kpis.count_cycle_time_breaches(build_full_fact(spark, data_dir))


@entry_point
def vendor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor performance KPIs from the document fact."""
    tables = read_staging_tables(spark, data_dir)
    return document_kpis.vendor_kpis(build_weighted_items(tables, material_types=False))


@entry_point
def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per order month from the document fact."""
    tables = read_staging_tables(spark, data_dir)
    items = build_weighted_items(tables, vendor_names=False, material_types=False)
    return document_kpis.monthly_kpis(items)


@entry_point
def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and supply base size per material group and type from the document fact."""
    items = build_weighted_items(
        read_staging_tables(spark, data_dir), vendor_names=False, documents=False
    )
    return document_kpis.category_spend(items)


@entry_point
def first_pass_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched and blocked invoices per company and month."""
    return matching.first_pass_match_rate(read_staging_tables(spark, data_dir))
