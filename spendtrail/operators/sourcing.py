"""Potential savings from buying from the vendor with the lowest recent price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.numbers import decimal_literal
from spendtrail.operators.documents import ITEM_KEY, get_active_items
from spendtrail.primitives.keyed import skew_join
from spendtrail.settings import Number, Thresholds
from spendtrail.sources.tables import Tables

_PRODUCT_KEY = ["matnr", "meins"]
_PRODUCT_DAY_KEY = [*_PRODUCT_KEY, "bedat"]


def _cheapest_alternative_offer(vendor: Column) -> Column:
    """Return the first offer from a different vendor in the price-sorted ``offers`` array."""
    return F.get(F.filter("offers", lambda offer: offer["lifnr"] != vendor), 0)


def _get_best_recent_offers(items: DataFrame, window_days: int) -> DataFrame:
    """Return the two cheapest vendors' best prices in the lookback window, per product and day.

    One of the two is the best alternative for any vendor. Each day is first reduced to its top two
    offers, so the window processes one small row per calendar day regardless of purchase volume.
    """
    price_window = Window.partitionBy(*_PRODUCT_DAY_KEY).orderBy("netpr", "lifnr")
    date_window = Window.partitionBy(*_PRODUCT_KEY).orderBy(F.unix_date("bedat"))
    recent_offers = F.collect_list("offers").over(
        date_window.rangeBetween(-window_days, 0)
    )
    best_offer = F.col("offers")[0]
    return (
        items.groupBy(*_PRODUCT_DAY_KEY, "lifnr")
        .agg(F.min("netpr").alias("netpr"))
        .withColumn("place", F.row_number().over(price_window))
        .filter("place <= 2")
        .groupBy(*_PRODUCT_DAY_KEY)
        .agg(F.collect_list(F.struct("netpr", "lifnr")).alias("offers"))
        .withColumn("offers", F.sort_array(F.flatten(recent_offers)))
        .withColumn(
            "offers",
            F.array(best_offer, _cheapest_alternative_offer(best_offer["lifnr"])),
        )
    )


def find_sourcing_savings(
    tables: Tables,
    tolerance: Number = Thresholds.price_tolerance,
    window_days: int = 90,
) -> DataFrame:
    """Find active items priced more than ``tolerance`` above another vendor's recent price."""
    items = (
        get_active_items(tables, "lifnr", "bedat")
        .filter("menge > 0 AND netpr > 0")
        .dropna(subset=[*_PRODUCT_DAY_KEY, "lifnr"])
    )
    return (
        skew_join(items, _get_best_recent_offers(items, window_days), _PRODUCT_DAY_KEY)
        .withColumn("best", _cheapest_alternative_offer(F.col("lifnr")))
        .filter(F.col("netpr") > (1 + decimal_literal(tolerance)) * F.col("best.netpr"))
        .selectExpr(
            *ITEM_KEY,
            "lifnr",
            "matnr",
            "bedat",
            "menge",
            "netpr",
            "best.lifnr AS best_lifnr",
            "best.netpr AS best_netpr",
            "(netpr - best.netpr) * menge AS saving",
        )
    )
