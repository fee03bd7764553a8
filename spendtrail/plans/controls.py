"""Controls job: run eight checks per threshold profile to estimate the review workload."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.operators.anomalies import CHECKS, HIGH, count_at_risk_level
from spendtrail.operators.controls import split_orders
from spendtrail.plans.anomaly_report import read_rollup_fact
from spendtrail.primitives.frames import (
    run_concurrently,
    create_local_df,
    union_by_name,
)
from spendtrail.session import entry_point
from spendtrail.settings import Settings, Thresholds
from spendtrail.sources.layers import Layer
from spendtrail.storage import read_text, scratch_scope

log = logging.getLogger(__name__)

_COUNTS_SCHEMA = (
    "profile string, check_name string, n_findings long, n_high long, n_vendors long"
)


def _run_profile(
    fact: DataFrame, profile: str, thresholds: Thresholds, layer: Layer
) -> list[tuple]:
    findings = {check.__name__: check(fact, thresholds) for check in CHECKS}
    findings["split_orders"] = split_orders(fact, thresholds.approval_limit)
    labeled_dfs = (
        df.select(F.lit(name).alias("check_name"), "*") for name, df in findings.items()
    )
    counts_df = (
        layer.store(profile, union_by_name(labeled_dfs))
        .groupBy("check_name")
        .agg(F.count("*"), count_at_risk_level(HIGH), F.count_distinct("lifnr"))
    )
    counts = dict.fromkeys(findings, (0, 0, 0)) | {
        row[0]: row[1:] for row in counts_df.collect()
    }
    return [(profile, name, *check_counts) for name, check_counts in counts.items()]


@entry_point
def run_controls(spark: SparkSession, settings_file: str) -> DataFrame:
    """Check the stored fact table against the base thresholds (``default``) and each profile.

    Each profile's findings overwrite ``controls/<profile>`` in the reports folder. Returns the
    counts of findings, high-risk findings and distinct vendors per profile and check.
    """
    settings = Settings.from_toml(read_text(spark, settings_file))
    folders = settings.folders.including("analytics", "reports")
    fact = read_rollup_fact(spark, folders.analytics)
    profiles = {"default": settings.thresholds, **settings.profiles}
    layer = Layer(spark, f"{folders.reports}/controls", folders.layer_format)
    with layer.rebuilding(list(profiles)), scratch_scope(spark):
        results = run_concurrently(
            spark, lambda item: _run_profile(fact, *item, layer), profiles.items()
        )
    counts = [row for result in results for row in result]
    for row in counts:
        log.info("Profile %s, %s: %d findings, %d HIGH, %d vendors", *row)
    return create_local_df(spark, _COUNTS_SCHEMA, counts)
