"""Dashboard job: compute the metrics for each panel from the stored analytics layer."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import kpis
from spendtrail.plans.etl import ANALYTICS_SCHEMAS, read_analytics
from spendtrail.primitives.frames import union_by_name, conform_to_schema
from spendtrail.session import entry_point
from spendtrail.settings import Targets
from spendtrail.sources.layers import Layer

log = logging.getLogger(__name__)

FIGURES_SCHEMA = "panel string, label string, lifnr string, value double, band string"


def _build_kpi_panel(headline_kpis: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', double({name})" for name in headline_kpis.columns
    )
    return headline_kpis.selectExpr(
        "'kpi' AS panel",
        f"stack({len(headline_kpis.columns)}, {stack_args}) AS (label, value)",
    )


def _build_status_panels(fact: DataFrame) -> DataFrame:
    return kpis.compute_status_distribution(fact).selectExpr(
        "lifecycle_status AS label",
        "stack(2, 'status_count', double(n_rows), 'status_pct', pct) AS (panel, value)",
    )


def _build_group_panel(group_spend: DataFrame) -> DataFrame:
    return kpis.get_top_groups(group_spend).selectExpr(
        "'top_group' AS panel", "matkl AS label", "spend_millions AS value"
    )


def _build_vendor_panel(scorecard: DataFrame, targets: Targets) -> DataFrame:
    return kpis.grade_vendor_delivery(scorecard, targets).selectExpr(
        "'vendor_on_time' AS panel",
        "vendor_name AS label",
        "lifnr",
        "on_time_delivery_rate AS value",
        "band",
    )


@entry_point
def run_dashboard(
    spark: SparkSession,
    analytics_dir: str,
    reports_dir: str,
    targets: Targets = Targets(),
) -> DataFrame:
    """Write ``dashboard_figures`` as CSV, one row per metric, and return the stored table.

    Also writes ``headline_kpis``, ``kpi_grades`` and ``cycle_time_targets``. Outputs that depend on
    a missing table are skipped, and cleared if a previous run wrote them.
    """
    tables = read_analytics(Layer(spark, analytics_dir))
    if not tables:
        raise FileNotFoundError(
            f"{analytics_dir} has no analytics tables; run the ETL job first"
        )
    for name in sorted(ANALYTICS_SCHEMAS.keys() - tables.keys()):
        log.warning(
            "%s is missing from %s, and its panels are skipped", name, analytics_dir
        )

    reports = Layer(spark, reports_dir, "csv")
    panels, outputs = [], {}
    if "rollup_fact" in tables:
        headline_kpis = reports.store(
            "headline_kpis", kpis.compute_headline_kpis(tables["rollup_fact"])
        )
        outputs["kpi_grades"] = kpis.grade_kpis(headline_kpis, targets)
        outputs["cycle_time_targets"] = kpis.count_cycle_time_breaches(
            tables["rollup_fact"], targets
        )
        panels += [
            _build_kpi_panel(headline_kpis),
            _build_status_panels(tables["rollup_fact"]),
        ]
    else:
        reports.retire(["headline_kpis", "kpi_grades", "cycle_time_targets"])
    if "spend_by_group" in tables:
        panels.append(_build_group_panel(tables["spend_by_group"]))
    if "vendor_scorecard" in tables:
        panels.append(_build_vendor_panel(tables["vendor_scorecard"], targets))
    outputs["dashboard_figures"] = conform_to_schema(
        union_by_name(panels), FIGURES_SCHEMA
    )
    figures = reports.store_all(outputs)["dashboard_figures"]
    log.info("Wrote the dashboard figures to %s", reports_dir)
    return figures
