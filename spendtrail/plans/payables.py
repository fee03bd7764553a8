"""Payables job: compute invoice settlements and reconcile all payments."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.numbers import money_total
from spendtrail.operators.payables import (
    APPLIED,
    classify_payments,
    compute_settlements,
)
from spendtrail.session import entry_point
from spendtrail.sources.layers import Layer
from spendtrail.sources.tables import Tables

log = logging.getLogger(__name__)


@entry_point
def run_payables(spark: SparkSession, tables: Tables, output_dir: str) -> DataFrame:
    """Overwrite ``settlements`` and ``set_aside_payments``, and return the settlements."""
    is_applied = F.col("outcome") == APPLIED
    observation = Observation()
    payments = classify_payments(tables).observe(
        observation,
        F.count_if(is_applied).alias("n_applied"),
        money_total(F.when(is_applied, F.col("amount"))).alias("applied"),
        F.count_if(~is_applied).alias("n_set_aside"),
        money_total(F.when(~is_applied, F.col("amount"))).alias("set_aside"),
    )
    outputs = {
        "settlements": compute_settlements(tables),
        "set_aside_payments": payments.filter(~is_applied).withColumnRenamed(
            "outcome", "reason"
        ),
    }
    layer = Layer(spark, output_dir)
    with layer.rebuilding(list(outputs)):
        stored_tables = layer.store_all(outputs)
    log.info("%d payments of %s applied, %d of %s set aside", *observation.get.values())
    return stored_tables["settlements"]
