"""Procurement analytics on Spark: from requisition to order, goods receipt and invoice."""

__version__ = "0.1.0"
