"""Shared inputs and defaults for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators.cleansing import RULES
from spendtrail.operators.rollup import rollup_fact
from spendtrail.sources.extracts import cast_extract
from spendtrail.sources.schemas import (
    EXTRACTS,
    INVOICES,
    ORDERS,
    RECEIPTS,
    REQUISITIONS,
    TableLayout,
)
from spendtrail.sources.tables import raw_extracts

# Default as-of date for reports and default training cutoff for the risk models.
CLOSING_DATE = date(2025, 12, 31)
TRAINING_CUTOFF = date(2025, 7, 1)

DOCUMENT_LAYOUTS = (REQUISITIONS, RECEIPTS, INVOICES)


def load_typed_extract(
    spark: SparkSession, data_dir: str, layout: TableLayout
) -> DataFrame:
    """Load one extract from ``data_dir`` and cast it to its target types."""
    return cast_extract(raw_extracts(spark, data_dir)[layout.name], layout)


def load_typed_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load all four extracts from ``data_dir`` and cast them to their target types."""
    return {
        name: cast_extract(raw_df, EXTRACTS[name])
        for name, raw_df in raw_extracts(spark, data_dir).items()
    }


def cleansed(spark: SparkSession, data_dir: str, layout: TableLayout) -> DataFrame:
    """Load and cleanse one extract from ``data_dir``."""
    return RULES[layout.name].cleanse(load_typed_extract(spark, data_dir, layout))


def build_fact_with_documents(
    spark: SparkSession, data_dir: str, *layouts: TableLayout
) -> DataFrame:
    """Build the rollup fact, joining only the given document types to avoid reading the others."""
    documents = {layout: cleansed(spark, data_dir, layout) for layout in layouts}
    return rollup_fact(
        cleansed(spark, data_dir, ORDERS), *map(documents.get, DOCUMENT_LAYOUTS)
    )


def build_full_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollup fact joined with requisitions, receipts and invoices."""
    return build_fact_with_documents(spark, data_dir, *DOCUMENT_LAYOUTS)
