"""Streaming jobs that cleanse goods receipts and match them to invoices."""

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendtrail.functions.codes import POSTED, has_status, is_receipt
from spendtrail.operators.cleansing import INVOICE_RULE, RECEIPT_RULE
from spendtrail.operators.reports import CLEARING_GRACE_DAYS
from spendtrail.plans.merging import CleansedTable
from spendtrail.primitives.frames import union_by_name
from spendtrail.primitives.keyed import hint_shuffle_join, skew_join
from spendtrail.sources.journal import IS_ABSENT, LOAD_NO, Journal, KeyedTable
from spendtrail.sources.schemas import INVOICES, RECEIPTS
from spendtrail.streaming.base import (
    StreamJob,
    select_candidates,
    deduplicate_arrivals,
    filter_by_extract,
)


class CleanReceiptsStream(StreamJob):
    """Appends incoming receipts to a cleansed table and quarantines rejected rows."""

    @cached_property
    def _table(self) -> CleansedTable:
        return CleansedTable(self.spark, f"{self.folder}/receipts", RECEIPT_RULE)

    def _writer(self) -> DataStreamWriter:
        return self._each_batch(self._source(RECEIPTS), self._table.merge)

    def rows(self) -> DataFrame:
        """Return the cleansed receipts, equivalent to ``clean_receipts`` on all input so far."""
        return self._table.rows().drop(LOAD_NO)

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their ``outcome``."""
        return self._table.rejected()


_DOCUMENT_KEY = ["mblnr", "ebeln"]
_RECEIPT_SCHEMA = """
    row_no bigint, mblnr string, zeile string, ebeln string, lifnr string, budat date,
    dmbtr decimal(13,2)
"""
# Resent invoice rows can also match a receipt, so deduplicate only on the match columns.
_INVOICE_MATCH_RULE = replace(INVOICE_RULE, key=(*_DOCUMENT_KEY, "budat"), positive=())


def with_invoice_match_flag(
    receipts: DataFrame, invoices: DataFrame, days: int = CLEARING_GRACE_DAYS
) -> DataFrame:
    """Add ``is_answered``: whether an invoice for the same document is posted within ``days``.

    Dates are binned into periods as wide as a receipt's match window, so each window spans the end
    of one bin and the start of the next. Only the latest invoice in the first bin and the earliest
    in the second matter. Each receipt therefore joins to at most one aggregated row, regardless of
    how many receipts and invoices share its document key.
    """
    bin_size = 2 * days + 1
    invoice_bins = (
        invoices.withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy(
            *_DOCUMENT_KEY,
            F.expr(f"floor(unix_date(budat) / {bin_size}) - step AS period"),
        )
        .agg(
            F.expr("max(budat) FILTER (WHERE step = 0) AS last_in_period"),
            F.expr("min(budat) FILTER (WHERE step = 1) AS first_in_next"),
        )
    )
    min_gap_expr = (
        "least(datediff(budat, last_in_period), datediff(first_in_next, budat))"
    )
    binned_receipts = receipts.withColumn(
        "period", F.expr(f"floor((unix_date(budat) - {days}) / {bin_size})")
    )
    return skew_join(
        binned_receipts,
        hint_shuffle_join(invoice_bins),
        [*_DOCUMENT_KEY, "period"],
        "left",
    ).selectExpr(
        *receipts.columns, f"({min_gap_expr} <= {days}) IS TRUE AS is_answered"
    )


class UninvoicedReceiptsStream(StreamJob):
    """Tracks cleansed receipts that have no matching posted invoice within 30 days.

    An invoice may arrive before its receipt or long after it. A late-arriving match removes the
    receipt from the unmatched table.
    """

    @cached_property
    def _arrivals(self) -> Journal:
        schema = f"extract_name string, bwart string, {_RECEIPT_SCHEMA}"
        return Journal(self.spark, f"{self.folder}/arrivals", schema, ranged_by="mblnr")

    @cached_property
    def _unanswered(self) -> KeyedTable:
        key = ["mblnr", "row_no"]
        return KeyedTable(self.spark, f"{self.folder}/unanswered", _RECEIPT_SCHEMA, key)

    def _writer(self) -> DataStreamWriter:
        receipt_columns = [*_DOCUMENT_KEY, "zeile", "bwart", "lifnr", "budat", "dmbtr"]
        posted_invoices = (
            self._source(INVOICES)
            .filter(has_status(POSTED))
            .dropna(subset=_INVOICE_MATCH_RULE.key)
        )
        arrivals = deduplicate_arrivals(
            select_candidates(self._source(RECEIPTS), RECEIPT_RULE, receipt_columns),
            select_candidates(
                posted_invoices, _INVOICE_MATCH_RULE, _INVOICE_MATCH_RULE.key
            ),
        )
        return self._each_batch(arrivals, self._store)

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        self._arrivals.write(batch_id, batch_df)
        arrivals = self._arrivals.load(batch_id)
        receipts = (
            filter_by_extract(arrivals, RECEIPTS)
            .filter(is_receipt())
            .dropna(subset="budat")
        )
        flagged_new = with_invoice_match_flag(
            receipts, filter_by_extract(self._arrivals.read(near=receipts), INVOICES)
        )
        new_invoices = filter_by_extract(arrivals, INVOICES)
        pending_receipts = self._unanswered.having(
            new_invoices, "mblnr", before=batch_id
        )
        flagged_pending = with_invoice_match_flag(pending_receipts, new_invoices)
        changes = union_by_name(
            [
                flagged_new.filter("NOT is_answered"),
                flagged_pending.filter("is_answered"),
            ]
        )
        self._unanswered.upsert(
            batch_id, changes.withColumnRenamed("is_answered", IS_ABSENT)
        )

    def overdue(self, as_of: date) -> DataFrame:
        """Return unmatched receipts whose invoice was due before ``as_of``, with ``due_on``."""
        due_on = F.date_add("budat", CLEARING_GRACE_DAYS)
        return (
            self._unanswered.read()
            .filter(due_on < F.lit(as_of))
            .withColumn("due_on", due_on)
        )
