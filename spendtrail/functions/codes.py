"""Purchasing document codes and flags, and the lifecycle status derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAG_SET = "X"

# Goods movement types (bwart).
GOODS_RECEIPT = "101"
RECEIPT_REVERSAL = "102"
RETURN_TO_VENDOR = "122"

# Invoice statuses (rbstat).
POSTED = "A"
BLOCKED = "B"
REVERSED = "R"

# Order line lifecycle statuses, in process order.
AWAITING_RECEIPT = "PO Open — Awaiting GR"
AWAITING_INVOICE = "GR Done — Awaiting Invoice"
INVOICE_BLOCKED = "Invoice Blocked"
COMPLETE = "P2P Complete"


def is_set(flag: str) -> Column:
    """Check whether a flag column is exactly ``X``. Never null, so it is safe to negate."""
    return F.col(flag).eqNullSafe(FLAG_SET)


def is_not_deleted() -> Column:
    """Check that the row is not marked as deleted."""
    return ~is_set("loekz")


def is_receipt() -> Column:
    """Check whether a goods movement is a receipt from a vendor."""
    return F.col("bwart") == GOODS_RECEIPT


def has_status(status: str) -> Column:
    """Check whether an invoice has the given status. Never null, so it is safe to negate."""
    return F.col("rbstat").eqNullSafe(status)


def is_true(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def lifecycle_status(received: Column, invoiced: Column, blocked: Column) -> Column:
    """Derive a purchase's status from its first incomplete step. Null flags count as false."""
    return (
        F.when(~is_true(received), AWAITING_RECEIPT)
        .when(~is_true(invoiced), AWAITING_INVOICE)
        .when(blocked, INVOICE_BLOCKED)
        .otherwise(COMPLETE)
    )
