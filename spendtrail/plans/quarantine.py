"""Quarantine job: store extract rows that need manual review in their raw form."""

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators.cleansing import RULES
from spendtrail.operators.quality import find_rejected_rows
from spendtrail.primitives.frames import run_concurrently, union_by_name
from spendtrail.session import entry_point
from spendtrail.sources.layers import Layer
from spendtrail.sources.tables import Tables
from spendtrail.storage import scratch_scope


@entry_point
def run_quarantine(
    spark: SparkSession,
    raw_extracts: Tables,
    quarantine_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write each raw extract's dropped and malformed rows, and return the reason for each row."""
    layer = Layer(spark, quarantine_dir, file_format)

    def write_rejected_rows(name: str) -> DataFrame:
        return layer.store(name, find_rejected_rows(raw_extracts[name], RULES[name]))

    with layer.rebuilding(list(raw_extracts)), scratch_scope(spark):
        rejected_dfs = run_concurrently(spark, write_rejected_rows, raw_extracts)
    return union_by_name(
        df.select(
            "extract_name", "row_no", "reason", "first_row_no", "unreadable_columns"
        )
        for df in rejected_dfs
    )
