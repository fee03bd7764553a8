"""Tests for report results on hand-computed staging data, report sort order and query plans."""

import pytest

from spendtrail.operators import clearing, document_kpis, documents, reports
from spendtrail.operators.document_fact import (
    document_fact,
    build_weighted_items,
    with_unit_weights,
)
from spendtrail.queries.catalog import QUERIES
from spendtrail.sources.tables import read_staging_tables
from tests.support import (
    assert_dataframes_equal,
    day,
    get_final_plan,
    sql_settings,
    make_staging_tables,
    values,
)

VENDORS = [{"lifnr": "v", "name1": "Quill"}]
ORDER = {"ebeln": "1", "lifnr": "v", "bedat": day(0)}
ITEM = {"ebeln": "1", "ebelp": "10", "netwr": 1000, "eindt": day(10)}
RECEIPT = {"mblnr": "1", "bwart": "101", "ebeln": "1", "ebelp": "10", "budat": day(10)}
INVOICE = {"belnr": "1", "gjahr": 2025}
INVOICE_LINE = INVOICE | {"ebeln": "1", "ebelp": "10"}


def test_first_receipt_has_smallest_key_among_dated_receipts(spark):
    lines = [
        {"mblnr": "1", "budat": None},
        {"mblnr": "3"},
        {"mblnr": "2"},
        {"bwart": "102"},
    ]
    tables = make_staging_tables(spark, mseg=[RECEIPT | line for line in lines])
    assert values(documents.get_first_receipt_per_order(tables), "mblnr") == ["2"]


def test_second_requisition_duplicates_item_and_five_percent_variance_matches(spark):
    tables = make_staging_tables(
        spark,
        ekko=[ORDER],
        ekpo=[ITEM],
        eban=[{"ebeln": "1", "badat": day(-1)}, {"ebeln": "1", "badat": day(-4)}],
        rbkp=[INVOICE | {"dmbtr": 1050}],
        rseg=[INVOICE_LINE],
    )
    vendor_kpis_df = document_kpis.vendor_kpis(build_weighted_items(tables))
    columns = ["total_pos", "total_spend", "avg_pr_to_po_days", "invoice_match_pct"]
    assert values(vendor_kpis_df, *columns) == [(1, 2000, 2.5, 100.0)]


@pytest.mark.parametrize("name", ["vendor_kpis", "monthly_kpis", "category_spend"])
def test_weighted_item_kpis_match_fanned_out_fact_kpis(spark, odd_dir, name):
    tables = read_staging_tables(spark, odd_dir)
    compute_kpis = getattr(document_kpis, name)
    assert_dataframes_equal(
        compute_kpis(build_weighted_items(tables)),
        compute_kpis(with_unit_weights(document_fact(tables))),
    )


def test_unreceived_order_lowers_vendor_but_not_monthly_on_time_rate(spark):
    second_order_key = {"ebeln": "2"}
    headers = [ORDER, ORDER | second_order_key]
    lines = [ITEM, ITEM | second_order_key]
    tables = make_staging_tables(
        spark, lfa1=VENDORS, ekko=headers, ekpo=lines, mseg=[RECEIPT]
    )
    items_df = build_weighted_items(tables)
    assert values(reports.vendor_on_time(tables), "on_time_pct") == [50.0]
    assert values(document_kpis.vendor_kpis(items_df), "on_time_delivery_pct") == [50.0]
    assert values(document_kpis.monthly_kpis(items_df), "on_time_delivery_pct") == [
        100.0
    ]


def test_aging_bucket_boundaries(spark):
    due_dates = [day(-n) for n in (0, 1, 30, 31, 60, 61)] + [None]
    tables = make_staging_tables(
        spark, lfa1=VENDORS, ekko=[ORDER], ekpo=[ITEM | {"eindt": d} for d in due_dates]
    )
    buckets = values(reports.open_order_aging(tables, day(0)), "aging_bucket")
    assert [
        b.split()[0] for b in buckets
    ] == "CRITICAL HIGH HIGH MEDIUM MEDIUM Not Not".split()


def test_blocked_invoice_does_not_clear_receipt(spark):
    tables = make_staging_tables(
        spark,
        lfa1=VENDORS,
        ekko=[ORDER],
        mseg=[RECEIPT | {"budat": day(-30)}, RECEIPT | {"budat": day(-31)}],
        rbkp=[INVOICE | {"rbstat": "B"}],
        rseg=[INVOICE_LINE],
    )
    backlog_df = reports.clearing_backlog(tables, day(0))
    assert values(backlog_df, "days_uncleared", "has_blocked_invoice") == [(31, True)]


def test_invoices_are_allocated_to_receipts_fifo(spark):
    second_invoice_key = {"belnr": "2"}
    tables = make_staging_tables(
        spark,
        mseg=[
            RECEIPT | {"mblnr": str(n), "budat": day(n), "menge": 4} for n in range(4)
        ],
        rbkp=[
            INVOICE | {"rbstat": "A", "budat": day(5)},
            INVOICE | second_invoice_key | {"rbstat": "A", "budat": day(9)},
        ],
        rseg=[
            INVOICE_LINE | {"menge": 4},
            INVOICE_LINE | second_invoice_key | {"menge": 5},
        ],
    )
    allocation_df = clearing.receipt_invoice_allocation(tables).sort("budat")
    assert values(allocation_df, "cleared_qty", "open_qty", "cleared_on") == [
        (4, 0, day(5)),
        (4, 0, day(9)),
        (1, 3, None),
        (0, 4, None),
    ]


@pytest.mark.parametrize(
    ("name", "column", "descending", "nulls_first"),
    [
        ("vendor_scorecard", "total_spend", True, False),
        ("spend_by_group", "total_spend", True, False),
        ("vendor_kpis", "total_spend", True, False),
        ("monthly_kpis", "year_month", False, False),
        ("category_spend", "total_spend", True, False),
        ("top_vendors", "total_spend", True, False),
        ("cycle_times", "total_days", True, False),
        ("vendor_on_time", "on_time_pct", True, False),
        ("open_order_aging", "days_overdue", True, False),
        ("blocked_invoices", "days_blocked", True, True),
        ("monthly_spend", "year_month", False, False),
        ("clearing_backlog", "days_uncleared", True, False),
    ],
)
def test_reports_have_expected_sort_order(
    spark, odd_dir, name, column, descending, nulls_first
):
    actual = [row[column] for row in QUERIES[name](spark, odd_dir).collect()]
    non_nulls = sorted(
        (value for value in actual if value is not None), reverse=descending
    )
    nulls = [None] * actual.count(None)
    assert len(non_nulls) > 1
    assert actual == (nulls + non_nulls if nulls_first else non_nulls + nulls)


@pytest.mark.parametrize(
    "name",
    [
        "rollup_fact",
        "document_fact",
        "clearing_backlog",
        "zscore_outliers",
        "spend_cube",
    ],
)
def test_plans_have_no_forced_broadcast_cross_join_or_python_udf(spark, odd_dir, name):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(QUERIES[name](spark, odd_dir))
    assert not [
        operator
        for operator in ("Broadcast", "Cartesian", "Python")
        if operator in plan
    ]


def test_monthly_spend_pushes_down_lookback_filter_and_prunes_columns(spark, odd_dir):
    plan = get_final_plan(QUERIES["monthly_spend"](spark, odd_dir))
    assert "GreaterThanOrEqual(bedat,2024-12-31)" in plan
    assert "ReadSchema: struct<ebeln:string,netwr:decimal(13,2)>" in plan
