"""Streaming jobs that incrementally update spend totals and order lifecycle statuses."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendtrail.functions.codes import lifecycle_status
from spendtrail.functions.dates import year_month
from spendtrail.functions.numbers import money_total
from spendtrail.operators.cleansing import (
    INVOICE_RULE,
    ORDER_FILL_VALUES,
    ORDER_RULE,
    RECEIPT_RULE,
)
from spendtrail.operators.rollup import (
    build_invoice_entries,
    aggregate_order_totals,
    build_receipt_entries,
)
from spendtrail.primitives.frames import union_by_name
from spendtrail.sources.journal import IS_ABSENT, KeyedTable, SnapshotTable
from spendtrail.sources.schemas import INVOICES, ORDERS, RECEIPTS
from spendtrail.storage import materialize
from spendtrail.streaming.base import (
    StreamJob,
    select_candidates,
    deduplicate_arrivals,
    filter_by_extract,
)


class MonthlySpendStream(StreamJob):
    """Maintains the count and spend of cleansed order lines by order month and material group."""

    @cached_property
    def _totals(self) -> SnapshotTable:
        """The running totals. The table is small, so each micro-batch writes a full snapshot."""
        schema = (
            "year_month string, matkl string, n_lines bigint, total_spend decimal(23,2)"
        )
        return SnapshotTable(self.spark, f"{self.folder}/totals", schema)

    def _writer(self) -> DataStreamWriter:
        orders = self._source(ORDERS).fillna(ORDER_FILL_VALUES)
        order_lines = deduplicate_arrivals(
            select_candidates(orders, ORDER_RULE, ["bedat", "matkl", "netwr"])
        )
        return self._each_batch(order_lines, self._store)

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        increments = batch_df.select(
            year_month("bedat").alias("year_month"),
            "matkl",
            F.lit(1).alias("n_lines"),
            F.col("netwr").alias("total_spend"),
        )
        totals = (
            union_by_name([increments, self._totals.read(before=batch_id)])
            .groupBy("year_month", "matkl")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                money_total("total_spend").alias("total_spend"),
            )
        )
        self._totals.write(batch_id, totals)

    def totals(self) -> DataFrame:
        """Return the totals for all rows processed so far."""
        return self._totals.read()


_STATUS_SCHEMA = """
    ebeln string, n_lines bigint, order_value decimal(23,2), gr_date date, gr_qty decimal(23,3),
    inv_date date, inv_amount decimal(23,2), blocked_count bigint, has_blocked_inv boolean,
    lifecycle_status string
"""


class OrderStatusStream(StreamJob):
    """Maintains each order's totals and lifecycle status as orders, receipts and invoices arrive.

    Documents that arrive before their order are aggregated too, but appear in the output only once
    the order arrives.
    """

    @cached_property
    def _orders(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/orders", _STATUS_SCHEMA, ["ebeln"]
        )

    def _writer(self) -> DataStreamWriter:
        invoice_columns = ["ebeln", "belnr", "bldat", "dmbtr", "is_blocked"]
        arrivals = deduplicate_arrivals(
            select_candidates(self._source(ORDERS), ORDER_RULE, ["ebeln", "netwr"]),
            select_candidates(
                self._source(RECEIPTS),
                RECEIPT_RULE,
                ["ebeln", "budat", "menge", "dmbtr"],
            ),
            select_candidates(self._source(INVOICES), INVOICE_RULE, invoice_columns),
        )
        return self._each_batch(arrivals, self._store)

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        arrivals = materialize(batch_df, self.spark)
        prior_totals = self._orders.lookup(
            arrivals.select("ebeln").distinct(), before=batch_id
        )
        entries = [
            prior_totals.drop("has_blocked_inv", "lifecycle_status", IS_ABSENT),
            filter_by_extract(arrivals, ORDERS).selectExpr(
                "ebeln", "1L AS n_lines", "coalesce(netwr, 0) AS order_value"
            ),
            build_receipt_entries(filter_by_extract(arrivals, RECEIPTS)),
            build_invoice_entries(filter_by_extract(arrivals, INVOICES)),
        ]
        blocked = F.expr("coalesce(blocked_count > 0, false)")
        status = lifecycle_status(
            F.isnotnull("gr_date"), F.isnotnull("inv_date"), blocked
        )
        changes = aggregate_order_totals(union_by_name(entries)).withColumns(
            {
                "has_blocked_inv": blocked,
                "lifecycle_status": status,
                IS_ABSENT: F.isnull("n_lines"),
            }
        )
        self._orders.upsert(batch_id, changes)

    def statuses(self) -> DataFrame:
        """Return one status row per order with at least one cleansed line."""
        return self._orders.read().drop("blocked_count")
