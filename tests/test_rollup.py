"""Tests for cleansing, the rollup fact and its KPIs, using hand-computed expected values."""

import pytest
from pyspark.sql import Observation

from spendtrail.operators import cleansing, kpis
from spendtrail.operators.rollup import FACT_SCHEMA, rollup_fact
from spendtrail.queries.inputs import load_typed_extract
from spendtrail.sources.schemas import INVOICES, ORDERS, RECEIPTS, REQUISITIONS
from tests.support import assert_dataframes_equal, day, make_df, values

ORDER_LINE = {
    "ebeln": "1",
    "menge": 10,
    "netpr": 100,
    "netwr": 1000,
    "bedat": day(0),
    "eindt": day(10),
}


def extract(spark, layout, *rows):
    return make_df(
        spark, layout.arrival_schema, [{"row_no": n} | r for n, r in enumerate(rows)]
    )


def make_orders_df(spark, *rows):
    return extract(spark, ORDERS, *(ORDER_LINE | row for row in rows))


def test_deletion_flag_requires_exact_match(spark):
    orders_df = make_orders_df(
        spark, *({"matnr": str(flag), "loekz": flag} for flag in (None, " ", "x", "X"))
    )
    assert sorted(values(cleansing.clean_orders(orders_df), "row_no")) == [0, 1, 2]


def test_deduplication_runs_after_deletion_filter_and_before_validation(spark):
    orders_df = make_orders_df(
        spark, {"menge": 0}, {}, {"ebeln": "2", "loekz": "X"}, {"ebeln": "2"}
    )
    cleansed_df = cleansing.clean_orders(orders_df)
    assert values(cleansed_df, "row_no", "vendor_name", "matkl") == [
        (3, "Unknown Vendor", "General")
    ]


def test_same_invoice_number_for_different_vendors_is_not_duplicate(spark):
    invoices_df = extract(
        spark, INVOICES, *({"belnr": "1", "lifnr": v} for v in ("a", None, "a", None))
    )
    flagged_df = cleansing.flag_repeated_invoices(invoices_df).sort("row_no")
    assert values(flagged_df, "is_duplicate") == [False, False, True, True]


@pytest.mark.parametrize("rule", cleansing.RULES.values(), ids=cleansing.RULES)
def test_cleansing_is_idempotent_and_unaffected_by_row_counting(spark, odd_dir, rule):
    extract_df = load_typed_extract(spark, odd_dir, rule.layout)
    cleansed_df = rule.cleanse(extract_df)
    assert_dataframes_equal(rule.cleanse(cleansed_df), cleansed_df)
    assert_dataframes_equal(
        cleansing.cleanse_and_count(extract_df.repartition(7), rule, Observation()),
        cleansed_df,
    )


def test_rollup_aggregates_documents_without_join_fan_out(spark):
    order_key = {"ebeln": "1"}
    fact_df = rollup_fact(
        make_orders_df(spark, {}, {"ebeln": None}),
        extract(
            spark,
            REQUISITIONS,
            order_key | {"badat": day(-4)},
            order_key | {"badat": day(2)},
            {},
        ),
        extract(
            spark,
            RECEIPTS,
            *(order_key | {"menge": 6, "budat": day(n)} for n in (10, 15)),
            {},
        ),
        extract(
            spark, INVOICES, order_key | {"belnr": "9", "dmbtr": 1050, "bldat": day(12)}
        ),
    ).sort("ebeln")
    columns = [
        "pr_to_po_days",
        "gr_qty",
        "gr_coverage_pct",
        "on_time_delivery",
        "price_match",
    ]
    assert values(fact_df, *columns, "lifecycle_status") == [
        (None, None, None, False, False, "PO Open — Awaiting GR"),
        (4, 12, 100.0, True, False, "P2P Complete"),
    ]


def test_match_metrics_are_null_without_invoice_extract(spark):
    receipts_df = extract(spark, RECEIPTS, {"ebeln": "1", "menge": 10, "budat": day(9)})
    fact_df = rollup_fact(make_orders_df(spark, {}), receipts=receipts_df)
    assert values(fact_df, "price_match", "lifecycle_status") == [
        (None, "GR Done — Awaiting Invoice")
    ]
    assert values(
        kpis.grade_kpis(kpis.compute_headline_kpis(fact_df)), "value", "grade"
    ) == [
        (100.0, "good"),
        (None, "bad"),
        (None, "bad"),
    ]


def test_median_averages_middle_two_values_for_even_count(spark):
    fact_df = make_df(
        spark, FACT_SCHEMA, [{"pr_to_po_days": days} for days in (1, 2, 3, 10, None)]
    )
    assert values(
        kpis.compute_headline_kpis(fact_df), "avg_pr_to_po_days", "median_pr_to_po"
    ) == [(4.0, 2.5)]


@pytest.mark.parametrize(
    ("rates", "grade"),
    [((90, 95, 5), "good"), ((75, 85, 10), "warning"), ((74.9, 84.9, 10.1), "bad")],
)
def test_grade_bounds_are_inclusive(spark, rates, grade):
    columns = ["on_time_delivery_rate", "invoice_match_rate", "blocked_invoice_rate"]
    headline_df = make_df(
        spark, ", ".join(f"{c} double" for c in columns), [dict(zip(columns, rates))]
    )
    assert values(kpis.grade_kpis(headline_df), "grade") == [grade] * 3
