"""Approximate statistics, predictions and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrail.models import forecast, material_groups, outliers, risk, segments
from spendtrail.operators import sketches
from spendtrail.queries.inputs import (
    CLOSING_DATE,
    TRAINING_CUTOFF,
    cleansed,
    build_fact_with_documents,
    build_full_fact,
)
from spendtrail.session import entry_point
from spendtrail.sources.schemas import INVOICES, ORDERS, RECEIPTS
from spendtrail.sources.tables import read_staging_tables


@entry_point
def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier fences of order values, per material group and overall."""
    return sketches.approx_iqr_fences(cleansed(spark, data_dir, ORDERS))


@entry_point
def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, material and vendor counts per material group and month."""
    return sketches.approx_category_counts(read_staging_tables(spark, data_dir))


@entry_point
def approx_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of cycle times and delivery delay per buyer group."""
    return sketches.approx_cycle_percentiles(build_full_fact(spark, data_dir))


@entry_point
def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for each new order item."""
    return risk.late_delivery_risk(read_staging_tables(spark, data_dir), cutoff)


@entry_point
def invoice_block_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a blocked invoice for each new order."""
    return risk.invoice_block_risk(read_staging_tables(spark, data_dir), cutoff)


@entry_point
def fill_material_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the material group of each free-text or ungrouped item."""
    return material_groups.impute_material_group(
        read_staging_tables(spark, data_dir)["ekpo"]
    )


@entry_point
def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into four segments by volume, delivery and invoice behaviour."""
    return segments.segment_vendors(
        build_fact_with_documents(spark, data_dir, RECEIPTS, INVOICES)
    )


@entry_point
def spend_forecast(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Forecast the spend trend per plant and material group for the next three months."""
    return forecast.forecast_spend(read_staging_tables(spark, data_dir), as_of)


@entry_point
def joint_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that are multivariate outliers in value and timing."""
    return outliers.find_multivariate_outliers(build_full_fact(spark, data_dir))
