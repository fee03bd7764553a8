"""Spend rolled up across renumbered materials and duplicate vendor records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.numbers import MONEY_TOTAL, money_total, zero_if_null, percent
from spendtrail.operators.documents import get_active_items
from spendtrail.primitives.graphs import (
    find_chain_roots,
    connected_components,
    build_star_edges,
)
from spendtrail.primitives.keyed import grand_total, skew_join
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize


def _with_direct_spend(df: DataFrame, tables: Tables, join_key: str) -> DataFrame:
    spend = (
        get_active_items(tables, "lifnr")
        .groupBy(join_key)
        .agg(F.sum("netwr").alias("own_spend"))
    )
    return df.join(spend, join_key, "left").withColumn(
        "own_spend", zero_if_null("own_spend").cast(MONEY_TOTAL)
    )


def resolve_material_lineages(materials: DataFrame) -> DataFrame:
    """Trace each material through its old numbers to ``root_matnr``, ``depth`` steps away.

    Both are null, and ``in_loop`` is true, if the chain of old numbers contains a cycle.
    """
    material_numbers = materials.select("matnr")
    edges = materials.selectExpr("matnr AS node", "bismt AS parent").join(
        material_numbers.withColumnRenamed("matnr", "parent"), "parent"
    )
    roots = find_chain_roots(edges).selectExpr(
        "node AS matnr", "root", "depth", "true AS is_renumbered"
    )
    return material_numbers.join(roots, "matnr", "left").selectExpr(
        "matnr",
        "IF(is_renumbered, root, matnr) AS root_matnr",
        "int(IF(is_renumbered, depth, 0)) AS depth",
        "is_renumbered IS TRUE AND root IS NULL AS in_loop",
    )


def compute_material_lineage_spend(tables: Tables) -> DataFrame:
    """Return each material's active spend and the total for all materials with the same root."""
    materials = materialize(
        _with_direct_spend(resolve_material_lineages(tables["mara"]), tables, "matnr")
    )
    lineages = materials.groupBy("root_matnr").agg(
        money_total("own_spend").alias("lineage_spend")
    )
    return skew_join(materials, lineages, ["root_matnr"], "left").select(
        *materials.columns, "lineage_spend"
    )


def resolve_vendor_families(vendors: DataFrame) -> DataFrame:
    """Map each ``lifnr`` to ``family_id``, the smallest vendor number of the same entity.

    Two vendors are linked if their phone digits match, or if both name and city match after
    trimming and lowercasing. Links are transitive, so there may be no single attribute that all
    members of a family share.
    """
    match_keys = vendors.selectExpr(
        "lifnr",
        """stack(
            2,
            'telephone', regexp_replace(telf1, '[^0-9]', ''), 'anywhere',
            'name', lower(trim(name1)), lower(trim(ort01))
        ) AS (kind, value, place)""",
    ).filter("value <> '' AND place <> ''")
    families = connected_components(
        build_star_edges(match_keys, "lifnr", ["kind", "value", "place"])
    )
    return (
        vendors.select("lifnr")
        .join(families.withColumnRenamed("node", "lifnr"), "lifnr", "left")
        .selectExpr("lifnr", "coalesce(component, lifnr) AS family_id")
    )


def compute_vendor_family_spend(tables: Tables) -> DataFrame:
    """Return each vendor's active spend and its family's size, spend and share of total spend."""
    vendors = materialize(
        _with_direct_spend(resolve_vendor_families(tables["lfa1"]), tables, "lifnr")
    )
    families = vendors.groupBy("family_id").agg(
        F.count("*").alias("family_size"),
        money_total("own_spend").alias("family_spend"),
    )
    return skew_join(vendors, families, ["family_id"]).select(
        "lifnr",
        "family_id",
        "family_size",
        "own_spend",
        "family_spend",
        percent("family_spend", grand_total(vendors, "own_spend")).alias("family_pct"),
    )
