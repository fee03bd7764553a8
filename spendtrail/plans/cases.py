"""Track anomaly cases across runs as new, open, resolved or reopened."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendtrail.operators.anomalies import HIGH, MEDIUM, count_at_risk_level
from spendtrail.primitives.frames import union_by_name
from spendtrail.session import apply_defaults
from spendtrail.sources.journal import SnapshotTable

log = logging.getLogger(__name__)

_CASE_KEY = ["anomaly_type", "ebeln", "lifnr"]
# The only columns the register reads from the findings.
FINDING_COLUMNS = [*_CASE_KEY, "risk_level"]
_SCHEMA = """
    anomaly_type string, ebeln string, lifnr string, first_run int, last_run int,
    n_findings bigint, risk_level string, status string
"""


class CaseRegister:
    """Anomaly cases keyed by anomaly type, order and vendor.

    Key columns may be null, and cases are never deleted. Each run scans the entire fact table and
    can change any case, so each run writes a full snapshot of the register.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._runs = SnapshotTable(apply_defaults(spark), folder, _SCHEMA)

    def update(self, run_no: int, findings: DataFrame) -> None:
        """Merge a run's findings. Run numbers must increase, but the latest run can be rerun."""
        previous_cases = self._runs.read(before=run_no).selectExpr(
            *_CASE_KEY, "struct(*) AS known"
        )
        cases = (
            union_by_name(
                [
                    findings.selectExpr(*FINDING_COLUMNS, "true AS is_finding"),
                    previous_cases,
                ]
            )
            .groupBy(*_CASE_KEY)
            .agg(
                F.count("is_finding").alias("n"),
                count_at_risk_level(HIGH).alias("n_high"),
                F.max("known").alias("known"),
            )
            .selectExpr(
                *_CASE_KEY,
                f"coalesce(known.first_run, {run_no}) AS first_run",
                f"IF(n = 0, known.last_run, {run_no}) AS last_run",
                "IF(n = 0, known.n_findings, n) AS n_findings",
                f"IF(n = 0, known.risk_level, IF(n_high > 0, '{HIGH}', '{MEDIUM}')) AS risk_level",
                """CASE WHEN n = 0 THEN 'resolved' WHEN known IS NULL THEN 'new'
                    WHEN known.status = 'resolved' THEN 'reopened' ELSE 'open' END AS status""",
                "known.status AS previous_status",
            )
        )
        observation = Observation()
        observed_cases = cases.observe(
            observation,
            F.expr("count_if(status = 'new') AS new"),
            F.expr("count_if(status = 'reopened') AS reopened"),
            F.expr(
                "count_if(status = 'resolved' AND previous_status <> 'resolved') AS resolved"
            ),
        )
        self._runs.write(run_no, observed_cases)
        log.info(
            "Run %d: %d new, %d reopened and %d resolved cases",
            run_no,
            *observation.get.values(),
        )

    def rows(self) -> DataFrame:
        """Return every case with its current status and its finding count when last detected."""
        return self._runs.read()
