"""Tests that streams match batch results, even when a written but uncommitted batch is replayed."""

import random
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spendtrail.functions.dates import year_month
from spendtrail.functions.numbers import money_total
from spendtrail.operators.alerts import find_price_alerts, find_duplicate_alerts
from spendtrail.queries.inputs import cleansed, load_typed_extract, build_full_fact
from spendtrail.sources.journal import Journal, SnapshotTable
from spendtrail.sources.schemas import INVOICES, ORDERS, RECEIPTS
from spendtrail.sources.tables import raw_extracts
from spendtrail.streaming.invoices import DuplicateInvoicesStream, PriceAlertsStream
from spendtrail.streaming.orders import MonthlySpendStream, OrderStatusStream
from spendtrail.streaming.receipts import (
    CleanReceiptsStream,
    UninvoicedReceiptsStream,
    with_invoice_match_flag,
)
from tests.support import (
    Interrupted,
    assert_dataframes_equal,
    day,
    write_extract_csv,
    make_df,
    values,
)

BATCH_FILTERS = ["row_no < -7e17", "row_no BETWEEN -7e17 AND 7e17", "row_no > 7e17"]


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "raw"), str(tmp_path / "state")


def _drain_and_stop_before_commit(job, table):
    """Run the job and fail it after the batch is written but before the checkpoint commit."""
    sink_class = SnapshotTable if table == "totals" else Journal
    original_write = sink_class.write

    def write_then_fail(sink, *args, **kwargs):
        original_write(sink, *args, **kwargs)
        if sink.folder.endswith(table):
            raise Interrupted

    with patch.object(sink_class, "write", write_then_fail):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job.drain()


def _run_nightly_loads(job, odd_dir, nightly_loads, fail_after_table=None):
    """For each load, write the next batch of every listed extract and run the job.

    If fail_after_table is set, the second load fails after writing that table and is retried.
    """
    extracts = raw_extracts(job.spark, odd_dir)
    batch_filters = {name: iter(BATCH_FILTERS) for name in extracts}
    for load_index, layouts in enumerate(nightly_loads):
        for name in (layout.name for layout in layouts):
            write_extract_csv(
                job.raw_dir, name, extracts[name].filter(next(batch_filters[name]))
            )
        if load_index == 1 and fail_after_table:
            _drain_and_stop_before_commit(job, fail_after_table)
        job.drain()


def test_each_receipt_is_cleansed_or_rejected_exactly_once(spark, odd_dir, folders):
    job = CleanReceiptsStream(spark, *folders)
    _run_nightly_loads(job, odd_dir, [[RECEIPTS]] * 3, "receipts")
    assert_dataframes_equal(job.rows(), cleansed(spark, odd_dir, RECEIPTS))
    stored_row_numbers = values(job.rows(), "row_no") + values(job.rejected(), "row_no")
    assert sorted(stored_row_numbers) == sorted(
        values(load_typed_extract(spark, odd_dir, RECEIPTS), "row_no")
    )


def test_monthly_spend_deduplicates_redelivered_lines(spark, odd_dir, folders):
    job = MonthlySpendStream(spark, *folders, files_per_batch=1)
    _run_nightly_loads(job, odd_dir, [[ORDERS, ORDERS], [ORDERS]], "totals")
    expected_df = (
        cleansed(spark, odd_dir, ORDERS)
        .groupBy(year_month("bedat").alias("year_month"), "matkl")
        .agg(F.count("*").alias("n_lines"), money_total("netwr").alias("total_spend"))
    )
    assert_dataframes_equal(job.totals(), expected_df)


def test_order_status_handles_documents_arriving_before_their_order(
    spark, odd_dir, folders
):
    job = OrderStatusStream(spark, *folders)
    nightly_loads = [
        [INVOICES, INVOICES, RECEIPTS],
        [ORDERS, RECEIPTS],
        [ORDERS, ORDERS, RECEIPTS, INVOICES],
    ]
    _run_nightly_loads(job, odd_dir, nightly_loads, "orders/changes")
    statuses_df = job.statuses()
    expected_df = (
        build_full_fact(spark, odd_dir)
        .filter("ebeln IS NOT NULL")
        .groupBy(*statuses_df.drop("n_lines", "order_value").columns)
        .agg(F.count("*").alias("n_lines"), money_total("netwr").alias("order_value"))
    )
    assert_dataframes_equal(statuses_df, expected_df.select(*statuses_df.columns))


def test_duplicate_alerts_are_independent_of_batch_boundaries(spark, odd_dir, folders):
    job = DuplicateInvoicesStream(spark, *folders)
    _run_nightly_loads(job, odd_dir, [[INVOICES]] * 3, "alerts")
    invoices_df = cleansed(spark, odd_dir, INVOICES).dropna(
        subset=["lifnr", "bldat", "dmbtr"]
    )
    assert not job.alerts().isEmpty()
    assert_dataframes_equal(
        job.alerts(), find_duplicate_alerts(invoices_df, invoices_df.limit(0))
    )


def test_price_alerts_are_written_exactly_once(spark, odd_dir, folders):
    orders_df = cleansed(spark, odd_dir, ORDERS)
    job = PriceAlertsStream(spark, *folders, orders=orders_df)
    _run_nightly_loads(job, odd_dir, [[INVOICES], [INVOICES], [], [INVOICES]], "alerts")
    assert not job.alerts().isEmpty()
    assert_dataframes_equal(
        job.alerts(),
        find_price_alerts(load_typed_extract(spark, odd_dir, INVOICES), orders_df),
    )


def test_price_variance_uses_invoiced_quantity_at_order_price(spark):
    join_key = {"ebeln": "1", "matnr": "m"}
    orders_df = make_df(
        spark, ORDERS.arrival_schema, [join_key | {"menge": 10, "netpr": 100}]
    )
    invoices = [
        join_key | {"menge": 2, "dmbtr": amount} for amount in (210, 220, 179.99)
    ]
    alerts_df = find_price_alerts(
        make_df(spark, INVOICES.arrival_schema, invoices), orders_df
    )
    assert set(values(alerts_df, "variance_pct", "risk_level")) == {
        (10.0, "MEDIUM"),
        (-10.01, "HIGH"),
    }


def test_overdue_excludes_receipts_matched_by_early_or_late_invoices(spark, folders):
    job = UninvoicedReceiptsStream(spark, *folders)

    def write_batch(layout, first_row_no, fields, **day_offsets):
        rows = [
            {
                "row_no": first_row_no + n,
                "mblnr": receipt_id,
                "ebeln": "1",
                "budat": day(offset),
            }
            | fields
            for n, (receipt_id, offset) in enumerate(day_offsets.items())
        ]
        write_extract_csv(
            job.raw_dir, layout.name, make_df(spark, layout.arrival_schema, rows)
        )

    def get_overdue_receipt_ids():
        return sorted(values(job.overdue(date(2025, 3, 1)), "mblnr"))

    write_batch(INVOICES, 0, {"rbstat": "A"}, early=-30, stale=-31)
    job.drain()
    receipt_fields = {"bwart": "101", "menge": 1}
    write_batch(
        RECEIPTS, 0, receipt_fields, early=0, stale=0, late=0, blocked=0, recent=29
    )
    job.drain()
    assert get_overdue_receipt_ids() == ["blocked", "late", "stale"]
    write_batch(INVOICES, 10, {"rbstat": "A"}, late=30)
    write_batch(INVOICES, 20, {"rbstat": "B"}, blocked=1)
    _drain_and_stop_before_commit(job, "unanswered/changes")
    job.drain()
    assert get_overdue_receipt_ids() == ["blocked", "stale"]


def test_batch_writes_one_file_per_key_range_partition(spark, folders):
    job = UninvoicedReceiptsStream(spark, *folders)
    receipt_fields = {"ebeln": "1", "bwart": "101", "menge": 1, "budat": day(0)}
    receipts = [
        receipt_fields | {"row_no": n, "mblnr": str(n * 25)} for n in range(240)
    ]
    write_extract_csv(
        job.raw_dir, RECEIPTS.name, make_df(spark, RECEIPTS.arrival_schema, receipts)
    )
    job.drain()
    partitions = sorted(
        file.parent.name for file in Path(job.folder, "arrivals").rglob("*.parquet")
    )
    assert partitions == ["key_range=0", "key_range=1", "key_range=2"]
    assert job.overdue(day(31)).count() == len(receipts)


def test_time_bucketed_invoice_matching_equals_brute_force(spark):
    rng = random.Random(2)

    def generate_documents(count):
        offsets = rng.choices(range(-20_500, -19_500), k=count)
        return [
            {"mblnr": rng.choice("abc"), "ebeln": "1", "budat": day(n)} for n in offsets
        ]

    receipts = generate_documents(600)
    invoices = generate_documents(30)
    schema = "mblnr string, ebeln string, budat date"
    result_df = with_invoice_match_flag(
        make_df(spark, schema, receipts), make_df(spark, schema, invoices)
    )
    assert result_df.count() == len(receipts)
    for row in result_df.collect():
        day_diffs = [
            abs(inv["budat"] - row.budat).days
            for inv in invoices
            if inv["mblnr"] == row.mblnr
        ]
        assert row.is_answered == (min(day_diffs) <= 30)


def test_stream_resolves_reordered_columns_by_name_and_fails_on_missing_column(
    spark, odd_dir, folders
):
    job = CleanReceiptsStream(spark, *folders)
    receipts_df = raw_extracts(spark, odd_dir)[RECEIPTS.name]
    reordered_df = receipts_df.selectExpr(
        "1 AS remark", *map(str.upper, reversed(receipts_df.columns))
    )
    write_extract_csv(job.raw_dir, RECEIPTS.name, receipts_df.filter("row_no < 0"))
    write_extract_csv(job.raw_dir, RECEIPTS.name, reordered_df.filter("row_no >= 0"))
    job.drain()
    assert_dataframes_equal(job.rows(), cleansed(spark, odd_dir, RECEIPTS))
    write_extract_csv(job.raw_dir, RECEIPTS.name, receipts_df.drop("menge"))
    with pytest.raises(StreamingQueryException, match="lacks the columns menge"):
        job.drain()
