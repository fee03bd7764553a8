"""Streaming jobs that raise an alert as soon as a suspicious invoice arrives."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spendtrail.operators.alerts import (
    PRICE_ALERT_SCHEMA,
    DUPLICATE_ALERT_SCHEMA,
    find_price_alerts,
    find_duplicate_alerts,
)
from spendtrail.operators.cleansing import INVOICE_RULE
from spendtrail.primitives.keyed import build_range_filter
from spendtrail.settings import Thresholds
from spendtrail.sources.journal import LOAD_NO, Journal
from spendtrail.sources.schemas import INVOICES
from spendtrail.storage import materialize
from spendtrail.streaming.base import StreamJob, select_candidates, deduplicate_arrivals


class DuplicateInvoicesStream(StreamJob):
    """Alerts on cleansed invoices that match another's vendor and amount within a date window."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        folder: str,
        files_per_batch: int | None = None,
        *,
        limits: Thresholds = Thresholds(),
    ):
        super().__init__(spark, raw_dir, folder, files_per_batch)
        self._limits = limits

    @cached_property
    def _invoices(self) -> Journal:
        schema = (
            "row_no bigint, belnr string, lifnr string, bldat date, dmbtr decimal(13,2)"
        )
        return Journal(self.spark, f"{self.folder}/invoices", schema, ranged_by="bldat")

    @cached_property
    def _alerts(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/alerts", DUPLICATE_ALERT_SCHEMA)

    def _writer(self) -> DataStreamWriter:
        match_columns = ["lifnr", "bldat", "dmbtr"]
        invoices = select_candidates(
            self._source(INVOICES), INVOICE_RULE, ["belnr", *match_columns]
        )
        return self._each_batch(
            deduplicate_arrivals(invoices).dropna(subset=match_columns), self._store
        )

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        self._invoices.write(batch_id, batch_df)
        new_invoices = self._invoices.load(batch_id)
        window_days = self._limits.duplicate_window_days
        dates_expr = (
            f"explode(sequence(bldat - {window_days}, bldat + {window_days})) AS bldat"
        )
        window_dates = new_invoices.select("bldat").distinct().selectExpr(dates_expr)
        prior_invoices = self._invoices.read(before=batch_id, near=window_dates)
        self._alerts.write(
            batch_id, find_duplicate_alerts(new_invoices, prior_invoices, window_days)
        )

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read().drop(LOAD_NO)


class PriceAlertsStream(StreamJob):
    """Alerts on every invoice row, including resent rows, that deviates from the order price.

    ``orders`` holds cleansed order lines. Every micro-batch reads it, so it should be materialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        folder: str,
        files_per_batch: int | None = None,
        *,
        orders: DataFrame,
        limits: Thresholds = Thresholds(),
    ):
        super().__init__(spark, raw_dir, folder, files_per_batch)
        self._orders = orders
        self._limits = limits

    @cached_property
    def _alerts(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/alerts", PRICE_ALERT_SCHEMA)

    def _writer(self) -> DataStreamWriter:
        columns = ["row_no", "belnr", "lifnr", "ebeln", "matnr", "menge", "dmbtr"]
        invoices = self._source(INVOICES).select(*columns).dropna(subset="ebeln")
        return self._each_batch(invoices, self._store)

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        # A stream-static join would shuffle the full order history in every micro-batch.
        invoices = materialize(batch_df, self.spark)
        orders = self._orders.filter(build_range_filter(invoices, "ebeln"))
        self._alerts.write(batch_id, find_price_alerts(invoices, orders, self._limits))

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read().drop(LOAD_NO)
