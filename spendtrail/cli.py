"""Command-line interface with one subcommand per job."""

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators.cleansing import INVOICE_RULE, clean_orders
from spendtrail.operators.quality import profile_columns
from spendtrail.plans import etl, extraction, staging
from spendtrail.plans.anomaly_report import run_anomaly_report
from spendtrail.plans.cases import CaseRegister
from spendtrail.plans.controls import run_controls
from spendtrail.plans.dashboard import run_dashboard
from spendtrail.plans.merging import CleansedTable, OrderLines
from spendtrail.plans.nightly import LOG_FORMAT, run_nightly
from spendtrail.plans.quarantine import run_quarantine
from spendtrail.plans.refresh import (
    IncrementalFact,
    IncrementalMonthlyKpis,
    filter_documents_since,
)
from spendtrail.plans.report_pack import run_report_pack
from spendtrail.plans.warehouse import open_warehouse, run_warehouse
from spendtrail.queries import jobs
from spendtrail.queries.catalog import QUERIES
from spendtrail.session import build_session
from spendtrail.settings import Scope, Settings, Targets, Thresholds
from spendtrail.sources.extracts import Delivery, read_extract, read_raw_extracts
from spendtrail.sources.jdbc import Database
from spendtrail.sources.layers import FORMATS, IncompleteLayerError, Layer
from spendtrail.sources.schemas import INVOICES, ORDERS
from spendtrail.sources.tables import read_staging_tables
from spendtrail.storage import read_text
from spendtrail.streaming.invoices import DuplicateInvoicesStream, PriceAlertsStream
from spendtrail.streaming.orders import MonthlySpendStream, OrderStatusStream
from spendtrail.streaming.receipts import CleanReceiptsStream, UninvoicedReceiptsStream

log = logging.getLogger(__name__)

STREAMS = {
    "clean-receipts": CleanReceiptsStream,
    "monthly-spend": MonthlySpendStream,
    "order-status": OrderStatusStream,
    "duplicate-invoices": DuplicateInvoicesStream,
    "uninvoiced-receipts": UninvoicedReceiptsStream,
}
_MAX_DISPLAY_ROWS = 100

# Argument definitions for all subcommands. Options without a default are required.
_ARGUMENTS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(STREAMS)},
    "statement": {"help": "SQL that names tables and views as <schema>.<name>"},
    "--settings": {"help": "TOML file with folders, targets and thresholds"},
    "--limits-from": {
        "default": None,
        "help": "settings file with the targets and thresholds",
    },
    "--database": {"help": "TOML file with url, schema, batch_size and [properties]"},
    "--tables": {"help": "folder of <name>.parquet tables"},
    "--raw": {"help": "folder of CSV extracts"},
    "--cleansed": {"help": "folder of the cleansed layer"},
    "--analytics": {"help": "folder of the analytics layer"},
    "--reports": {"help": "folder for reports"},
    "--output": {"help": "folder for the job's tables"},
    "--schema": {"help": "name of the catalog schema"},
    "--company": {"help": "company code"},
    "--purchasing-org": {"help": "purchasing organisation"},
    "--plant": {"help": "plant"},
    "--load-no": {"type": int, "help": "number of this load; numbers must rise"},
    "--run-no": {"type": int, "help": "number of this run; numbers must rise"},
    "--months": {
        "type": int,
        "default": 12,
        "help": "months to look back (default: 12)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": None,
        "help": "documents dated from this day on are new (default: all)",
    },
    "--format": {"choices": FORMATS, "default": "parquet", "help": "default: parquet"},
    "--resume": {
        "action": "store_true",
        "default": False,
        "help": "keep finished layers",
    },
    "--save-to": {"default": None, "help": "folder in which to store the whole result"},
    "--interval": {
        "default": None,
        "help": "keep running, e.g. '1 minute' (default: drain once)",
    },
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _limits(
    spark: SparkSession, settings_file: str | None
) -> tuple[Targets, Thresholds]:
    if settings_file is None:
        return Targets(), Thresholds()
    settings = Settings.from_toml(read_text(spark, settings_file))
    return settings.targets, settings.thresholds


@_register_command("nightly", "--settings", "--resume")
def _run_nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the ETL, dashboard and anomaly report jobs in sequence."""
    return run_nightly(spark, args.settings, args.resume)


@_register_command("extract", "--tables", "--raw")
def _run_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten the staging tables into the four CSV extracts."""
    return extraction.run_extraction(
        spark, read_staging_tables(spark, args.tables), args.raw
    )


@_register_command("profile", "--raw")
def _run_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count empty, malformed and distinct values in each column of the raw extracts."""
    return profile_columns(read_raw_extracts(spark, args.raw)).sort(
        "extract_name", "column_name"
    )


@_register_command("quarantine", "--raw", "--output", "--format")
def _run_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine raw rows that cleansing rejects or cannot parse."""
    df = run_quarantine(
        spark, read_raw_extracts(spark, args.raw), args.output, args.format
    )
    return df.groupBy("extract_name", "reason").count().sort("extract_name", "reason")


@_register_command("etl", "--raw", "--cleansed", "--analytics", "--format", "--resume")
def _run_etl(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the cleansed and analytics layers from CSV extracts."""
    return etl.run_etl(
        spark, args.raw, args.cleansed, args.analytics, args.format, args.resume
    )


@_register_command("dashboard", "--analytics", "--reports", "--limits-from")
def _run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the dashboard metrics."""
    targets, _ = _limits(spark, args.limits_from)
    return run_dashboard(spark, args.analytics, args.reports, targets).filter(
        "lifnr IS NULL"
    )


@_register_command("anomalies", "--analytics", "--reports", "--limits-from")
def _run_anomalies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the anomaly report."""
    _, thresholds = _limits(spark, args.limits_from)
    report = run_anomaly_report(spark, args.analytics, args.reports, thresholds)
    return (
        report.groupBy("risk_level", "anomaly_type")
        .count()
        .sort("risk_level", "anomaly_type")
    )


@_register_command("controls", "--settings")
def _run_controls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the eight control checks for each threshold profile and count the findings."""
    return run_controls(spark, args.settings)


@_register_command(
    "track-cases", "--analytics", "--reports", "--output", "--run-no", "--limits-from"
)
def _track_cases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the anomaly report and update the case register with its findings."""
    _, thresholds = _limits(spark, args.limits_from)
    report = run_anomaly_report(spark, args.analytics, args.reports, thresholds)
    register = CaseRegister(spark, args.output)
    register.update(args.run_no, report)
    return register.rows().groupBy("status").count().sort("status")


@_register_command("payables", "--tables", "--output")
def _run_payables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply payments to invoices and store unmatched payments separately."""
    return jobs.payables_run(spark, args.tables, args.output).groupBy("status").count()


@_register_command("warehouse", "--settings")
def _run_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the staging warehouse, publish its views and write its reports."""
    return run_warehouse(spark, args.settings)


@_register_command("sql", "statement", "--settings")
def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the tables and views of a loaded warehouse."""
    open_warehouse(spark, args.settings)
    return spark.sql(args.statement)


@_register_command("reports", "--tables", "--reports", "--as-of")
def _run_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the seven operational reports."""
    return run_report_pack(
        spark, read_staging_tables(spark, args.tables), args.as_of, args.reports
    )


@_register_command("conform", "--tables", "--schema")
def _run_conform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the staging tables into the catalog with their declared column widths and defaults."""
    tables = read_staging_tables(spark, args.tables)
    return staging.conform_tables(spark, tables, args.schema, loaded_at=datetime.now())


@_register_command("transfer", "--tables", "--database")
def _run_transfer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the staging tables into a relational database and verify the copy."""
    database = Database(**tomllib.loads(read_text(spark, args.database)))
    return staging.transfer_tables(
        spark, read_staging_tables(spark, args.tables), database
    )


@_register_command(
    "scope",
    *(
        "--tables",
        "--output",
        "--company",
        "--purchasing-org",
        "--plant",
        "--months",
        "--as-of",
    ),
)
def _run_scope(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy one plant's recent orders and all related documents."""
    scope = Scope(
        args.company, args.purchasing_org, args.plant, args.as_of, args.months
    )
    return (
        jobs.scope_tables(spark, args.tables, args.output, scope)
        .groupBy("table_name")
        .count()
    )


@_register_command("normalise-orders", "--raw", "--tables", "--output")
def _normalise_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the order extract into header and item tables."""
    orders = clean_orders(read_extract(spark, args.raw, ORDERS))
    lines = staging.load_orders_to_staging(
        orders, read_staging_tables(spark, args.tables), args.output
    )
    return lines.groupBy("outcome").count()


@_register_command("merge-invoices", "--raw", "--output", "--load-no")
def _merge_invoices(spark: SparkSession, args: Namespace) -> None:
    """Merge an invoice extract into the cleansed invoices table."""
    table = CleansedTable(spark, args.output, INVOICE_RULE)
    table.merge(args.load_no, read_extract(spark, args.raw, INVOICES))


@_register_command("upsert-orders", "--raw", "--output")
def _upsert_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert an order extract into the current order lines table."""
    OrderLines(spark, args.output).apply(
        Delivery(spark, args.raw).numbered().extract(ORDERS)
    )


@_register_command("refresh-fact", "--raw", "--output")
def _refresh_fact(spark: SparkSession, args: Namespace) -> None:
    """Refresh the fact table from a batch of extracts, recomputing only the affected orders."""
    IncrementalFact(spark, args.output).refresh(
        Delivery(spark, args.raw).numbered().extracts()
    )


@_register_command("publish-fact", "--output", "--analytics", "--format")
def _publish_fact(spark: SparkSession, args: Namespace) -> None:
    """Store the fact that refresh-fact keeps as an analytics layer, for the later jobs."""
    layer = Layer(spark, args.analytics, args.format)
    etl.store_analytics(IncrementalFact(spark, args.output).rows(), layer)


@_register_command("refresh-kpis", "--tables", "--output", "--since")
def _refresh_kpis(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the stored KPIs for months affected by new documents."""
    tables = read_staging_tables(spark, args.tables)
    kpis = IncrementalMonthlyKpis(spark, args.output)
    kpis.refresh(
        tables, filter_documents_since(tables, args.since) if args.since else None
    )
    return kpis.rows().sort("year_month")


@_register_command("stream", "stream", "--raw", "--output", "--interval")
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process extract files as they arrive."""
    STREAMS[args.stream](spark, args.raw, args.output).start(
        args.interval
    ).awaitTermination()


@_register_command(
    "stream-price-alerts", "--raw", "--cleansed", "--output", "--interval"
)
def _stream_price_alerts(spark: SparkSession, args: Namespace) -> None:
    """Check incoming invoices against prices in the cleansed orders table."""
    orders = etl.read_cleansed(Layer(spark, args.cleansed)).get("clean_orders")
    if orders is None:
        raise FileNotFoundError(
            f"{args.cleansed} has no clean_orders; run the ETL job first"
        )
    job = PriceAlertsStream(spark, args.raw, args.output, orders=orders)
    job.start(args.interval).awaitTermination()


@_register_command(
    "query", "query", "--tables", "--as-of", "--limits-from", "--save-to", "--format"
)
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a directory of tables."""
    query = QUERIES[args.query]
    options = {"as_of": args.as_of, "limits": _limits(spark, args.limits_from)[1]}
    supported_params = options.keys() & inspect.signature(query).parameters.keys()
    df = query(spark, args.tables, **{name: options[name] for name in supported_params})
    return (
        Layer(spark, args.save_to, args.format).store(args.query, df)
        if args.save_to
        else df
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("spendtrail", description="Procurement analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            action = subparser.add_argument(argument, **_ARGUMENTS[argument])
            action.required = "default" not in _ARGUMENTS[argument]
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, show the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format=LOG_FORMAT)
    logging.getLogger("spendtrail").setLevel(logging.INFO)
    try:
        result = args.run(build_session(f"spendtrail {args.command}"), args)
    except (FileExistsError, FileNotFoundError, IncompleteLayerError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
