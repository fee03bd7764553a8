"""Report pack job: write the seven operational reports for an as-of date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import reports
from spendtrail.operators.quality import compute_control_totals
from spendtrail.primitives.frames import run_concurrently
from spendtrail.session import entry_point
from spendtrail.sources.layers import Layer
from spendtrail.sources.tables import Tables
from spendtrail.storage import scratch_scope

# Control total column for each report, which recipients can sum to verify completeness.
_CONTROL_COLUMNS = {
    "top_vendors": "total_spend",
    "cycle_times": "total_days",
    "vendor_on_time": "on_time_count",
    "open_order_aging": "po_value",
    "blocked_invoices": "invoice_amount",
    "monthly_spend": "total_spend",
    "clearing_backlog": "gr_amount",
}


@entry_point
def run_report_pack(
    spark: SparkSession, tables: Tables, as_of: date, reports_dir: str
) -> DataFrame:
    """Write each report as sorted CSV under ``<reports_dir>/<as_of>``, including empty reports.

    Overwrites existing reports for that date. Returns control totals computed from the written
    files.
    """
    builders = {
        "top_vendors": reports.top_vendors,
        "cycle_times": reports.cycle_times,
        "vendor_on_time": reports.vendor_on_time,
        "open_order_aging": partial(reports.open_order_aging, as_of=as_of),
        "blocked_invoices": partial(reports.blocked_invoices, as_of=as_of),
        "monthly_spend": partial(reports.monthly_spend, as_of=as_of),
        "clearing_backlog": partial(reports.clearing_backlog, as_of=as_of),
    }
    layer = Layer(spark, f"{reports_dir}/{as_of.isoformat()}", "csv")

    def write_report(name: str) -> DataFrame:
        return layer.store(name, builders[name](tables))

    with layer.rebuilding(list(builders)), scratch_scope(spark):
        stored_reports = dict(
            zip(builders, run_concurrently(spark, write_report, builders))
        )
    return compute_control_totals(stored_reports, _CONTROL_COLUMNS, "report_name")
