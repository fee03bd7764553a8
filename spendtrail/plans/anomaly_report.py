"""The anomaly job: every check over the stored fact, in one report."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendtrail.operators.anomalies import (
    CHECKS,
    HIGH,
    Check,
    union_findings,
    counts_by_risk,
)
from spendtrail.operators.rollup import FACT_SCHEMA
from spendtrail.primitives.frames import run_concurrently
from spendtrail.session import entry_point
from spendtrail.settings import Thresholds
from spendtrail.sources.layers import Layer
from spendtrail.storage import materialize, scratch_scope

log = logging.getLogger(__name__)


def read_rollup_fact(spark: SparkSession, analytics_dir: str) -> DataFrame:
    """The rollup fact of an analytics layer, which must be there."""
    tables = Layer(spark, analytics_dir).read_all({"rollup_fact": FACT_SCHEMA})
    if not tables:
        raise FileNotFoundError(
            f"{analytics_dir} has no rollup_fact; run the ETL job first"
        )
    return tables["rollup_fact"]


def _run_isolated_checks(
    fact: DataFrame, limits: Thresholds, checks: Sequence[Check]
) -> DataFrame:
    """Run each check to its end on its own, so that one which fails takes no other with it."""

    def attempt(check: Check) -> DataFrame | None:
        try:
            counts = Observation()
            counted = check(fact, limits).observe(counts, *counts_by_risk())
            findings = materialize(counted, partition_by="risk_level")
        except Exception:
            log.exception(
                "The check %s failed and is left out of the report", check.__name__
            )
            return None
        log.info(
            "%s: %d found, %d HIGH, %d MEDIUM", check.__name__, *counts.get.values()
        )
        return findings

    outcomes = run_concurrently(fact.sparkSession, attempt, checks)
    findings = [rows for rows in outcomes if rows is not None]
    if not findings:
        raise RuntimeError("Every anomaly check failed; see the log")
    return union_findings(findings)


@entry_point
def run_anomaly_report(
    spark: SparkSession,
    analytics_dir: str,
    reports_dir: str,
    limits: Thresholds = Thresholds(),
    checks: Sequence[Check] = CHECKS,
) -> DataFrame:
    """Write ``anomaly_report`` as CSV, highest risk first, and return it as stored.

    The report is replaced even when nothing is found, so an old one is never taken for today's.
    """
    fact = read_rollup_fact(spark, analytics_dir)
    reports = Layer(spark, reports_dir, "csv")
    counts = Observation()
    with scratch_scope(spark):
        findings = _run_isolated_checks(fact, limits, checks)
        # Files are numbered in the order of a union's parts, which ranks two levels without a sort.
        is_high = F.col("risk_level").eqNullSafe(HIGH)
        ranked = findings.filter(is_high).union(findings.filter(~is_high))
        report = reports.store(
            "anomaly_report", ranked.observe(counts, *counts_by_risk())
        )
    log.info("%d findings: %d HIGH, %d MEDIUM", *counts.get.values())
    return report
