"""Cleansing of typed extracts.

Every extract goes through the same steps, and their order affects the result:

1. drop rows marked as deleted;
2. deduplicate by key, keeping the first row to arrive, so a resent row is never booked twice;
3. drop that row if it is invalid, which excludes its key even if a valid row arrives later.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendtrail.functions.codes import is_set, is_true
from spendtrail.functions.numbers import zero_if_null, ratio
from spendtrail.primitives.frames import create_local_df
from spendtrail.primitives.keyed import get_first_per_key, null_safe_join
from spendtrail.sources.schemas import (
    INVOICES,
    ORDERS,
    RECEIPTS,
    REQUISITIONS,
    TableLayout,
)

# Default values for a missing vendor name or material group.
ORDER_FILL_VALUES = {"vendor_name": "Unknown Vendor", "matkl": "General"}


def reconcile_order_values(orders: DataFrame) -> DataFrame:
    """Add each line's quantity times price and the stated value's fractional deviation from it."""
    recalculated = F.col("menge") * F.col("netpr")
    return orders.withColumns(
        {
            "netwr_recalc": recalculated,
            "variance_from_original": ratio(
                F.abs(F.col("netwr") - recalculated), recalculated
            ),
        }
    )


def _postprocess_orders(orders: DataFrame) -> DataFrame:
    return reconcile_order_values(orders.fillna(ORDER_FILL_VALUES))


def _postprocess_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("is_duplicate", F.lit(False))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, eq=False)
class CleansingRule:
    """Cleansing config for an extract. Override its key or checks with ``dataclasses.replace``."""

    layout: TableLayout
    table: str
    key: Sequence[str]
    deletion_flag: str | None = None
    positive: Sequence[str] = ()
    finish: Callable[[DataFrame], DataFrame] = _identity

    def is_deleted(self) -> Column:
        """Return whether the row is marked as deleted; never null."""
        return is_set(self.deletion_flag) if self.deletion_flag else F.lit(False)

    def is_valid(self) -> Column:
        """Return whether all ``positive`` columns are greater than zero; never null."""
        return is_true(
            F.expr(" AND ".join(f"{name} > 0" for name in self.positive) or "true")
        )

    def first_rows(self, rows: DataFrame) -> DataFrame:
        """Return the first non-deleted row for each key, without validating it."""
        return get_first_per_key(rows.filter(~self.is_deleted()), self.key, ["row_no"])

    def accept(self, deduplicated_rows: DataFrame) -> DataFrame:
        """Drop invalid rows from the deduplicated input and apply post-processing."""
        return self.finish(deduplicated_rows.filter(self.is_valid()))

    def cleanse(self, rows: DataFrame) -> DataFrame:
        """Apply all cleansing steps. This operation is idempotent."""
        return self.accept(self.first_rows(rows))

    def schema(self, spark: SparkSession) -> StructType:
        """Return the schema of the cleansed table."""
        return self.finish(create_local_df(spark, self.layout.arrival_schema)).schema


ORDER_RULE = CleansingRule(
    ORDERS,
    "clean_orders",
    key=("ebeln", "matnr"),
    deletion_flag="loekz",
    positive=("menge", "netpr"),
    finish=_postprocess_orders,
)
REQUISITION_RULE = CleansingRule(
    REQUISITIONS, "clean_requisitions", key=("banfn", "bnfpo")
)
RECEIPT_RULE = CleansingRule(
    RECEIPTS, "clean_receipts", key=("mblnr", "zeile"), positive=("menge",)
)
INVOICE_RULE = CleansingRule(
    INVOICES,
    "clean_invoices",
    key=("belnr", "lifnr"),
    positive=("menge",),
    finish=_postprocess_invoices,
)
RULES = {
    rule.layout.name: rule
    for rule in (ORDER_RULE, REQUISITION_RULE, RECEIPT_RULE, INVOICE_RULE)
}


def clean_orders(orders: DataFrame) -> DataFrame:
    """Return one non-deleted line per order and material, with a positive quantity and price."""
    return ORDER_RULE.cleanse(orders)


def clean_requisitions(requisitions: DataFrame) -> DataFrame:
    """Return one row per requisition item."""
    return REQUISITION_RULE.cleanse(requisitions)


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """Return one row per material document line, of any movement type, with a positive quantity."""
    return RECEIPT_RULE.cleanse(receipts)


def clean_invoices(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice number and vendor, with a positive quantity.

    The extract has no line number, so only the first line of a multi-line invoice is kept.
    """
    return INVOICE_RULE.cleanse(invoices)


def cleanse_and_count(
    rows: DataFrame, rule: CleansingRule, observation: Observation
) -> DataFrame:
    """Cleanse rows as ``rule.cleanse`` does, counting dropped rows by reason in the same pass.

    Per-key counts are shuffled with the key's first row and observed in the final stage, where
    task retries are not double-counted.
    """
    arrival_order = F.when(~rule.is_deleted(), F.col("row_no"))
    key_summary = rows.groupBy(*rule.key).agg(
        F.min_by(F.struct(*rows.columns), arrival_order).alias("first"),
        F.min_by(rule.is_valid(), arrival_order).alias("is_valid"),
        F.count("*").alias("n_rows"),
        F.count(arrival_order).alias("n_live"),
    )
    observed = key_summary.observe(
        observation,
        zero_if_null(F.sum("n_rows")).alias("rows_before"),
        zero_if_null(F.sum("n_rows") - F.sum("n_live")).alias("rows_deleted"),
        zero_if_null(F.sum("n_live") - F.count("is_valid")).alias("rows_repeated"),
        F.count_if(~F.col("is_valid")).alias("rows_not_positive"),
        F.count_if("is_valid").alias("rows_after"),
    )
    return rule.finish(observed.filter("is_valid").select("first.*"))


def find_duplicate_keys(rows: DataFrame, rule: CleansingRule) -> DataFrame:
    """Return the keys shared by multiple non-deleted rows, each with its ``first_row_no``."""
    return (
        rows.filter(~rule.is_deleted())
        .groupBy(*rule.key)
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .drop("n_rows")
    )


def with_first_row_no(
    rows: DataFrame, rule: CleansingRule, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Add ``first_row_no``, linking each non-deleted duplicate to the first occurrence of its key.

    If ``rows`` is a subset of an extract, pass the ``find_duplicate_keys`` result for the full
    extract as ``duplicate_keys``.
    """
    if duplicate_keys is None:
        duplicate_keys = find_duplicate_keys(rows, rule)
    first_row_no = F.col("first_row_no")
    return null_safe_join(rows, duplicate_keys, rule.key, "left").withColumn(
        "first_row_no",
        F.when(~rule.is_deleted() & (F.col("row_no") > first_row_no), first_row_no),
    )


def flag_repeated_invoices(invoices: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: whether an earlier row has the same invoice number and vendor."""
    return (
        with_first_row_no(invoices, INVOICE_RULE)
        .withColumn("is_duplicate", F.col("first_row_no").isNotNull())
        .drop("first_row_no")
    )
