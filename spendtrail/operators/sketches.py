"""Approximate distributions and distinct counts, from mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.dates import year_month
from spendtrail.functions.numbers import decimal_literal
from spendtrail.operators.controls import IQR_MULTIPLIER
from spendtrail.operators.documents import get_active_orders
from spendtrail.operators.rollup import CYCLE_MEASURES
from spendtrail.primitives.keyed import null_safe_join
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000
# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_iqr_fences(orders: DataFrame) -> DataFrame:
    """Compute line value quartiles, IQR fences and outlier counts, per material group and overall.

    The quartiles are approximate. The outliers are counted exactly against the returned fences.
    """
    line_values = materialize(
        orders.select("matkl", "netwr").dropna(subset="netwr")
    ).selectExpr("stack(2, false, matkl, true, NULL) AS (is_total, matkl)", "netwr")
    group_key = ["is_total", "matkl"]
    quartiles = F.percentile_approx("netwr", [0.25, 0.75], _PERCENTILE_ACCURACY)
    fence_offset = decimal_literal(IQR_MULTIPLIER) * F.expr("q3 - q1")
    # Sketch results depend on merge order. Materialize so task retries cannot change the fences.
    fences = materialize(
        line_values.groupBy(*group_key)
        .agg(
            F.count("*").alias("n_values"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .withColumns(
            {
                "lower_fence": (F.col("q1") - fence_offset).cast("decimal(16,3)"),
                "upper_fence": (F.col("q3") + fence_offset).cast("decimal(16,3)"),
            }
        )
    )
    return (
        null_safe_join(line_values, fences, group_key, "inner")
        .groupBy(*fences.columns)
        .agg(
            F.expr("count_if(netwr < lower_fence OR netwr > upper_fence) AS n_outliers")
        )
    )


def approx_cycle_percentiles(fact: DataFrame) -> DataFrame:
    """Compute the range and approximate percentiles of each cycle time measure per buyer group."""
    percentiles = F.percentile_approx("days", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return (
        fact.unpivot("ekgrp", CYCLE_MEASURES, "measure", "days")
        .filter("days IS NOT NULL")
        .groupBy("ekgrp", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.min("days").alias("min_days"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p90"),
            percentiles[2].alias("p99"),
            F.max("days").alias("max_days"),
        )
    )


def approx_category_counts(tables: Tables) -> DataFrame:
    """Estimate distinct orders, materials and vendors per material group and month.

    Items of active orders are aggregated into monthly HyperLogLog sketches, which are then merged
    for the rolling 12-month material and vendor counts.
    """
    sketch_columns = {"orders": "ebeln", "materials": "matnr", "vendors": "lifnr"}
    # Hash the values first: HLL sketches ignore empty strings, which must be counted here.
    monthly_sketches = (
        tables["ekpo"]
        .join(
            get_active_orders(tables)
            .select("ebeln", "lifnr", "bedat")
            .dropna(subset="bedat"),
            "ebeln",
        )
        .groupBy("matkl", F.trunc("bedat", "month").alias("month"))
        .agg(
            F.count("*").alias("n_items"),
            *(
                F.hll_sketch_agg(
                    F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
                ).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    return (
        monthly_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy("matkl", year_month(F.add_months("month", "age")).alias("year_month"))
        .agg(
            F.expr("max(n_items) FILTER (WHERE age = 0) AS n_items"),
            *(
                F.expr(
                    f"max(hll_sketch_estimate({name})) FILTER (WHERE age = 0) AS n_{name}"
                )
                for name in sketch_columns
            ),
            F.hll_sketch_estimate(F.hll_union_agg("materials")).alias(
                "n_materials_12m"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("n_vendors_12m"),
        )
        .filter("n_items IS NOT NULL")
    )
