"""Spend drill-down and vendor concentration analysis for active items of active orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import is_not_deleted
from spendtrail.functions.dates import year_month
from spendtrail.functions.numbers import decimal_literal, money_total, percent
from spendtrail.operators.documents import get_active_items, get_active_orders
from spendtrail.primitives.keyed import null_safe_join
from spendtrail.primitives.ordered import with_running_totals
from spendtrail.settings import Number, Thresholds
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize


def spend_cube(tables: Tables) -> DataFrame:
    """Build a cube of item count, distinct orders and spend by vendor, material group and month.

    ``level_id`` is a bitmask of the rolled-up dimensions: vendor 4, material group 2 and month 1.

    An order has one vendor and one month, so order counts are additive across those dimensions.
    Only material group needs a per-order subtotal, which avoids a distinct count over all eight
    grouping sets.
    """
    order_totals = (
        tables["ekpo"]
        .filter(is_not_deleted())
        .groupingSets([["ebeln", "matkl"], ["ebeln"]], "ebeln", "matkl")
        .agg(
            F.grouping("matkl").alias("all_groups"),
            F.count("*").alias("n_items"),
            F.sum("netwr").alias("spend"),
        )
    )
    group_key = ["all_groups", "matkl"]
    base_totals = (
        order_totals.join(get_active_orders(tables), "ebeln")
        .groupBy(*group_key, "lifnr", year_month("bedat").alias("year_month"))
        .agg(
            F.sum("n_items").alias("n_items"),
            F.count("*").alias("n_orders"),
            F.sum("spend").alias("spend"),
        )
    )
    grouping_sets = [["lifnr", "year_month"], ["lifnr"], ["year_month"], []]
    level_id = (
        F.grouping("lifnr") * 4 + F.col("all_groups") * 2 + F.grouping("year_month")
    )
    return (
        base_totals.groupingSets(
            [group_key + dims for dims in grouping_sets], *group_key, *grouping_sets[0]
        )
        .agg(
            level_id.cast("int").alias("level_id"),
            F.sum("n_items").alias("n_items"),
            F.sum("n_orders").alias("n_orders"),
            money_total("spend").alias("total_spend"),
        )
        .select(
            "level_id",
            "lifnr",
            "matkl",
            "year_month",
            "n_items",
            "n_orders",
            "total_spend",
        )
    )


def compute_vendor_spend_pareto(
    tables: Tables, limit_pct: Number = Thresholds.concentration_pct
) -> DataFrame:
    """Rank vendors with positive spend in each material group and compute cumulative shares."""
    vendor_spend = materialize(
        get_active_items(tables, "lifnr")
        .filter("lifnr IS NOT NULL")
        .groupBy("matkl", "lifnr")
        .agg(F.sum("netwr").alias("spend"))
        .filter("spend > 0")
    )
    group_totals = vendor_spend.groupBy("matkl").agg(
        F.sum("spend").alias("group_spend")
    )
    ranked = with_running_totals(
        null_safe_join(vendor_spend, group_totals, ["matkl"], "inner"),
        key=["matkl"],
        order=[-F.col("spend"), "lifnr"],
        totals={"spend_rank": F.lit(1), "cumulative": "spend"},
    )
    return ranked.select(
        "matkl",
        "lifnr",
        "spend",
        "spend_rank",
        percent("spend", "group_spend").alias("spend_pct"),
        (F.expr("double(cumulative) / double(group_spend)") * 100).alias(
            "cumulative_pct"
        ),
        (
            F.col("spend") * 100 > decimal_literal(limit_pct) * F.col("group_spend")
        ).alias("over_limit"),
    )
