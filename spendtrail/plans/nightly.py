"""Nightly pipeline: run the ETL, dashboard and anomaly report in order from one settings file."""

import io
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spendtrail import storage
from spendtrail.operators.anomalies import count_anomalies
from spendtrail.plans.anomaly_report import run_anomaly_report
from spendtrail.plans.dashboard import run_dashboard
from spendtrail.plans.etl import run_etl
from spendtrail.session import entry_point
from spendtrail.settings import Settings

log = logging.getLogger(__name__)

LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"


@contextmanager
def _capture_run_log(spark: SparkSession, logs_dir: str) -> Iterator[None]:
    """Write the package's log output from the block to one file, even if the block raises."""
    path = f"{logs_dir}/nightly-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}.log"
    log_buffer = io.StringIO()
    handler = logging.StreamHandler(log_buffer)
    handler.setFormatter(logging.Formatter(LOG_FORMAT))
    package_logger = logging.getLogger("spendtrail")
    original_level = package_logger.level
    package_logger.setLevel(min(package_logger.getEffectiveLevel(), logging.INFO))
    package_logger.addHandler(handler)
    try:
        yield
    except Exception:
        log.exception("The nightly run failed, and its remaining jobs are skipped")
        raise
    finally:
        package_logger.removeHandler(handler)
        package_logger.setLevel(original_level)
        storage.write_text(spark, path, log_buffer.getvalue())


@entry_point
def run_nightly(
    spark: SparkSession, settings_file: str, resume: bool = False
) -> DataFrame:
    """Run the three jobs and return counts of the stored findings by risk level."""
    settings = Settings.from_toml(storage.read_text(spark, settings_file))
    folders = settings.folders.including(
        "raw", "cleansed", "analytics", "reports", "logs"
    )
    with _capture_run_log(spark, folders.logs):
        log.info("Starting the nightly run with %s", settings_file)
        summary = run_etl(
            spark,
            folders.raw,
            folders.cleansed,
            folders.analytics,
            folders.layer_format,
            resume,
        )
        log.info(
            "Loaded %s",
            ", ".join(f"{k}={v}" for k, v in summary.first().asDict().items()),
        )
        run_dashboard(spark, folders.analytics, folders.reports, settings.targets)
        report = run_anomaly_report(
            spark, folders.analytics, folders.reports, settings.thresholds
        )
        log.info("The nightly run is complete")
    return count_anomalies(report)
