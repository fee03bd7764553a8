"""Build the staging warehouse from a settings file: nine tables, four views and seven reports."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from spendtrail.plans import staging, views
from spendtrail.plans.extraction import scope_tables
from spendtrail.plans.report_pack import run_report_pack
from spendtrail.primitives.frames import union_by_name
from spendtrail.session import entry_point
from spendtrail.settings import Settings
from spendtrail.sources.catalog import StoredSchema
from spendtrail.sources.jdbc import Database
from spendtrail.sources.schemas import GOODS_DOCUMENTS, STAGING_TABLES
from spendtrail.sources.tables import read_goods_headers, read_staging_tables
from spendtrail.storage import read_text, make_work_folder

_LAYOUTS = [*STAGING_TABLES.values(), GOODS_DOCUMENTS]


def _schema(spark: SparkSession, settings: Settings) -> StoredSchema:
    return StoredSchema(spark, settings.warehouse.schema, settings.folders.warehouse)


@entry_point
def run_warehouse(spark: SparkSession, settings_file: str) -> DataFrame:
    """Load the tables, publish the views and write the reports, overwriting existing ones.

    If a scope is configured, only its documents are loaded. If a database is configured, the loaded
    tables are also copied to it. Returns the row count and control total of each stored object.
    """
    settings = Settings.from_toml(read_text(spark, settings_file))
    folders = settings.folders.including("tables", "reports")
    as_of = settings.warehouse.as_of
    tables = read_staging_tables(spark, folders.tables)
    headers = read_goods_headers(spark, folders.tables)
    if settings.scope:
        tables = scope_tables(
            spark, tables, settings.scope, make_work_folder(spark, "scope")
        )
        headers = headers.join(tables["mseg"], GOODS_DOCUMENTS.key, "left_semi")

    schema = _schema(spark, settings)
    loaded_at = datetime.combine(as_of, time.min)
    staging.conform_tables(spark, tables, schema.name, loaded_at, folders.warehouse)
    staging.load_goods_headers(headers, schema)
    loaded_tables = {layout.name: schema.table(layout.name) for layout in _LAYOUTS}
    if settings.database:
        staging.transfer_tables(spark, loaded_tables, Database(**settings.database))
    views.publish_lasting_views(spark, schema.name)
    reports = run_report_pack(spark, loaded_tables, as_of, folders.reports)

    def summarize(
        df: DataFrame, kind: str, name_expr: str, count_expr: str, *total_exprs: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{name_expr} AS object_name", f"'{kind}' AS kind", count_expr, *total_exprs
        )

    view_totals = views.compute_view_totals(spark, schema.name)
    return union_by_name(
        [
            *(
                summarize(df, "table", f"'{name}'", "count(*) AS n_rows")
                for name, df in loaded_tables.items()
            ),
            summarize(
                view_totals,
                "view",
                "view_name",
                "n_rows",
                "total_spend AS control_total",
            ),
            summarize(reports, "report", "report_name", "n_rows", "control_total"),
        ]
    )


@entry_point
def open_warehouse(spark: SparkSession, settings_file: str) -> StoredSchema:
    """Register an existing warehouse in a new session's catalog. No rows are read or written.

    This is unnecessary with a persistent catalog, such as a Hive metastore.
    """
    schema = _schema(spark, Settings.from_toml(read_text(spark, settings_file)))
    for layout in _LAYOUTS:
        schema.attach(layout.name, layout.declaration)
        schema.attach(f"{layout.name}_rejected")
    views.publish_lasting_views(spark, schema.name)
    return schema
