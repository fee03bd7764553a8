"""Publish the document fact and its KPIs as named views for dashboards and ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.numbers import money_total, zero_if_null
from spendtrail.operators.document_fact import document_fact, with_unit_weights
from spendtrail.operators.document_kpis import category_spend, monthly_kpis, vendor_kpis
from spendtrail.plans.view_statements import VIEW_STATEMENTS
from spendtrail.primitives.frames import union_by_name
from spendtrail.session import entry_point
from spendtrail.sources.tables import Tables

# Spend column and order count expression for each view.
_CONTROL_TOTAL_EXPRS = {
    "document_fact": ("po_value", "count(DISTINCT po_number)"),
    "vendor_kpis": ("total_spend", "sum(total_pos)"),
    "monthly_kpis": ("total_spend", "sum(po_count)"),
    "category_spend": ("total_spend", "sum(po_count)"),
}


@entry_point
def publish_kpi_views(spark: SparkSession, tables: Tables) -> None:
    """Create or replace temporary views for the document fact and its three KPI aggregations."""
    document_fact(tables).createOrReplaceTempView("document_fact")
    fact = with_unit_weights(spark.table("document_fact"))
    vendor_kpis(fact).createOrReplaceTempView("vendor_kpis")
    monthly_kpis(fact).createOrReplaceTempView("monthly_kpis")
    category_spend(fact).createOrReplaceTempView("category_spend")


@entry_point
def publish_lasting_views(spark: SparkSession, schema: str) -> None:
    """Create or replace the four permanent views in a catalog schema, over its staging tables."""
    for view, statement in VIEW_STATEMENTS.items():
        # Without schema evolution, Spark casts each varchar column, which blocks filter pushdown.
        query = statement.format(schema=schema)
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{view} WITH SCHEMA EVOLUTION AS {query}"
        )


def compute_view_totals(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """Return each published view's row count, spend and order count. Spend matches across views."""
    return union_by_name(
        spark.table(f"{schema}.{view}" if schema else view).agg(
            F.lit(view).alias("view_name"),
            F.count("*").alias("n_rows"),
            money_total(spend_col).alias("total_spend"),
            zero_if_null(F.expr(order_count_expr)).alias("n_orders"),
        )
        for view, (spend_col, order_count_expr) in _CONTROL_TOTAL_EXPRS.items()
    )
