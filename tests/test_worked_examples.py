"""Small hand-calculated test cases covering boundary values, ties and nulls."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from spendtrail.models.forecast import forecast_spend
from spendtrail.operators import (
    anomalies,
    clearing,
    compliance,
    controls,
    kpis,
    master_data,
    matching,
    quality,
    reports,
    spend,
)
from spendtrail.operators.documents import get_first_invoice_per_order
from spendtrail.operators.process import compute_process_variants
from spendtrail.operators.rollup import FACT_SCHEMA
from spendtrail.operators.sourcing import find_sourcing_savings
from spendtrail.plans import extraction
from spendtrail.settings import Scope
from spendtrail.sources.schemas import INVOICES, ORDERS
from tests.support import day, make_df, make_rows, make_staging_tables, values

YEAR_END = date(2025, 12, 31)


def _invoices(columns, *rows):
    return make_rows(columns, *rows, gjahr=2025)


def _lines(columns, *rows):
    return make_rows(columns, *rows, gjahr=2025, ebelp="10")


def _make_receipts(columns, *rows):
    return make_rows(columns, *rows, bwart="101", ebelp="10")


def _make_purchase_tables(spark, columns, *rows, **extra_tables):
    """Build staging tables with one single-item purchase order per row, numbered from 00."""
    tables = {"ekko": [], "ekpo": []}
    for number, row in enumerate(make_rows(columns, *rows)):
        header = {name: row.pop(name) for name in ("lifnr", "bedat") if name in row}
        tables["ekko"].append(header | {"ebeln": f"{number:02d}"})
        tables["ekpo"].append(
            {"ebeln": f"{number:02d}", "ebelp": "10", "menge": 2} | row
        )
    return make_staging_tables(spark, **tables, **extra_tables)


def test_three_way_match_verdicts_and_first_pass_rate(spark):
    billed = [
        ("a", 11, 1155),
        ("b", 11.001, 1100),
        ("c", 10, 1050.01),
        ("d", 9, 855),
        ("e", 10, 1),
    ]
    tables = make_staging_tables(
        spark,
        ekpo=make_rows(
            "ebeln netpr",
            *((n, None if n == "e" else 100) for n in "abcdefg"),
            ebelp="10",
        ),
        mseg=_make_receipts("ebeln menge", *((n, 10) for n in "abcdef")),
        rbkp=_invoices(
            "belnr rbstat", *zip("abcdef", [None, "A", "A", "B", "A", "R"]), ("x", "A")
        ),
        rseg=_lines(
            "belnr ebeln menge dmbtr",
            *((b[0], *b) for b in billed),
            ("f", "f", 10, 1000),
        ),
    )
    assert values(matching.three_way_match(tables).sort("ebeln"), "verdict") == [
        *(
            "matched",
            "quantity_mismatch",
            "price_mismatch",
            "matched",
            "price_mismatch",
        ),
        *("no_invoice", "no_receipt"),
    ]
    rate_df = matching.first_pass_match_rate(tables)
    assert values(rate_df, "n_invoices", "n_matched", "n_blocked", "meets_targets") == [
        (6, 1, 1, False)
    ]


def test_block_reason_changes_above_five_and_ten_percent_variance(spark):
    amounts = [105, 105.01, 110, 89.99, None]
    headers = [(str(n), amount, day(n), "B", "v") for n, amount in enumerate(amounts)]
    tables = make_staging_tables(
        spark,
        lfa1=[{"lifnr": "v"}],
        ekpo=[{"ebeln": "1", "ebelp": "10", "netwr": 100}],
        rbkp=_invoices("belnr dmbtr budat rbstat lifnr", *headers),
        rseg=_lines("belnr ebeln", *((str(n), "1") for n in range(5))),
    )
    blocked_df = reports.blocked_invoices(tables, day(10))
    assert values(blocked_df, "days_blocked", "price_variance_pct", "block_reason") == [
        (10, 5.0, "Quantity Mismatch / Other"),
        (9, 5.01, "Price > 5% Variance"),
        (8, 10.0, "Price > 5% Variance"),
        (7, -10.01, "Price > 10% Variance"),
        (6, None, "Quantity Mismatch / Other"),
    ]


def test_top_vendors_breaks_ties_by_number_and_reports_share_of_known_vendor_spend(
    spark,
):
    purchases = [
        ("b", 30),
        ("a", 30),
        ("c", 20),
        ("c", 20.01),
        ("d", None),
        ("unknown", 900),
    ]
    tables = _make_purchase_tables(
        spark, "lifnr netwr", *purchases, lfa1=make_rows("lifnr", *"abcd")
    )
    top_vendors_df = reports.top_vendors(tables, n=2)
    assert values(
        top_vendors_df, "vendor_number", "total_pos", "avg_po_value", "spend_pct"
    ) == [
        ("c", 2, D("20.01"), 40.01),
        ("a", 1, 30, 30.0),
    ]


def test_backlog_includes_receipts_older_than_thirty_days_until_order_is_cleared(spark):
    tables = make_staging_tables(
        spark,
        ekko=[{"ebeln": "1"}],
        mseg=_make_receipts(
            "ebeln budat dmbtr", ("1", day(0), 5), ("1", day(-1), 7), ("1", None, 9)
        ),
        rbkp=_invoices(
            "belnr rbstat budat", ("a", "A", date(2025, 3, 31)), ("b", "B", day(0))
        ),
        rseg=_lines("belnr ebeln", ("a", "1"), ("b", "1")),
    )
    assert sorted(
        values(clearing.build_clearing_backlog_history(tables, YEAR_END))
    ) == [
        (date(2025, 1, 31), None, 1, 1, 7, 31),
        (date(2025, 2, 28), None, 2, 1, 12, 59),
    ]


def test_clearing_balance_nets_reversals_and_posted_invoices(spark):
    movements = [
        ("101", day(0), 100),
        ("102", day(1), 10),
        ("122", day(40), 5),
        ("261", day(0), 1),
    ]
    tables = make_staging_tables(
        spark,
        ekko=[{"ebeln": "1", "loekz": "X"}],
        mseg=make_rows("bwart budat dmbtr", *movements, ebeln="1"),
        rbkp=_invoices("belnr rbstat budat", ("a", "A", day(41)), ("b", "B", day(41))),
        rseg=_lines(
            "belnr ebeln dmbtr", ("a", "1", 95), ("a", "1", None), ("b", "1", 50)
        ),
    )
    assert values(
        clearing.compute_monthly_clearing_balance(tables).sort("year_month")
    ) == [
        (None, "2025-01", 90, 0, 90),
        (None, "2025-02", -5, 95, -10),
    ]


def test_clearing_groups_link_orders_by_collective_invoice_unless_reversed(spark):
    invoice_lines = ["a3", "a2", "b2", "b1", "c1", "c4", "d4"]
    tables = make_staging_tables(
        spark,
        mseg=_make_receipts("ebeln dmbtr", ("2", 25), ("3", None), ("9", 1)),
        rbkp=_invoices("belnr rbstat", ("a", "A"), ("b", None), ("c", "R"), ("d", "B")),
        rseg=_lines("belnr ebeln dmbtr", *((*line, 10) for line in invoice_lines)),
    )
    groups = sorted(values(clearing.compute_clearing_group_balances(tables)))
    assert groups == [("1", 3, 2, 40, 25, -15), ("4", 1, 1, 10, 0, -10)]


def test_first_invoices_cycle_times_and_process_variants(spark):
    tables = make_staging_tables(
        spark,
        ekko=make_rows("ebeln bedat", ("1", day(2)), ("2", day(2))),
        ekpo=make_rows("ebeln", *"12"),
        eban=make_rows("ebeln badat", ("1", day(0)), ("1", day(0)), ("1", day(3))),
        mseg=_make_receipts("ebeln budat", ("1", day(9)), ("1", day(7)), ("2", day(2))),
        rbkp=_invoices("belnr budat", ("a", None), ("c", day(5)), ("b", day(5))),
        rseg=_lines("belnr ebeln", "a1", "b1", "c1", "a2", "z2"),
    )
    assert sorted(values(get_first_invoice_per_order(tables), "ebeln", "belnr")) == [
        ("1", "b"),
        ("2", "a"),
    ]
    duration_columns = [
        "pr_to_po_days",
        "po_to_gr_days",
        "gr_to_inv_days",
        "total_days",
    ]
    expected = [(2, 5, -2, 5), (-1, 5, -2, 2), (None, 0, None, None)]
    assert values(reports.cycle_times(tables), *duration_columns) == expected
    variants = sorted(values(compute_process_variants(tables)))
    assert variants == [("PO>GR", 1, 50, 0, 0), ("PR>PO>IV>GR", 1, 50, 7, 7)]


def test_monthly_spend_uses_exact_twelve_month_lookback(spark):
    purchases = [
        (day(-2), 1),
        (day(-1), 0.01),
        (day(-1), 0.02),
        (day(400), None),
        (None, 1),
    ]
    monthly_df = reports.monthly_spend(
        _make_purchase_tables(spark, "bedat netwr", *purchases), YEAR_END
    )
    assert values(monthly_df) == [
        ("2024-12", 2, D("0.03"), D("0.02"), 0),
        ("2026-02", 1, None, None, 0),
    ]


def test_spend_cube_distinguishes_null_values_from_subtotals(spark):
    cube = values(
        spend.spend_cube(
            _make_purchase_tables(spark, "lifnr netwr", ("v", 3), (None, 4))
        )
    )
    assert {(row[1], row[-1]) for row in cube if row[0] == 3} == {("v", 3), (None, 4)}
    assert (7, None, None, None, 2, 2, 7) in cube and len(cube) == 4 * 2 + 4


def test_vendor_share_of_exactly_forty_percent_is_within_limit(spark):
    tables = _make_purchase_tables(
        spark, "lifnr netwr", ("b", 40), ("a", 40), ("c", 20), ("d", -9), (None, 9)
    )
    pareto_df = spend.compute_vendor_spend_pareto(tables).sort("spend_rank")
    assert values(pareto_df, "lifnr", "cumulative_pct", "over_limit") == [
        ("a", 40, False),
        ("b", 80, False),
        ("c", 100, False),
    ]


def test_declining_forecast_is_clamped_at_zero(spark):
    purchases = [(date(2024 + n // 12, n % 12 + 1, 1), 250 - 10 * n) for n in range(24)]
    forecast_df = forecast_spend(
        _make_purchase_tables(spark, "bedat netwr", *purchases), YEAR_END
    ).sort("year_month")
    amounts, slopes = zip(*values(forecast_df, "forecast_spend", "monthly_slope"))
    assert [*amounts, *slopes] == pytest.approx([10, 0, 0, -10, -10, -10], abs=1e-9)


def test_spend_is_aggregated_by_material_lineage_and_vendor_family(spark):
    # The telephone numbers are made up for this test.
    vendors = [
        ("u", "9-9", "A", "x"),
        ("v", "99", " b", "Y"),
        ("w", "-", "B", "y"),
        ("z", "-", "B", ""),
    ]
    tables = _make_purchase_tables(
        spark,
        "lifnr matnr netwr",
        *[("u", "a", 10), ("w", "c", 20), ("z", "e", 10)],
        mara=make_rows("matnr bismt", "a?", "ba", "cb", "dd", "ed"),
        lfa1=make_rows("lifnr telf1 name1 ort01", *vendors),
    )
    lineages_df = master_data.compute_material_lineage_spend(tables).sort("matnr")
    expected = [("a", 0, 30), ("a", 1, 30), ("a", 2, 30), *[(None, None, None)] * 2]
    assert values(lineages_df, "root_matnr", "depth", "lineage_spend") == expected
    families_df = master_data.compute_vendor_family_spend(tables).sort("lifnr")
    assert values(families_df, "family_id", "family_pct") == [("u", 75)] * 3 + [
        ("z", 25)
    ]


def test_price_changes_are_relative_to_previous_purchase(spark):
    purchases = [
        ("v", "m", day(n), price)
        for n, price in enumerate([100, 105, 0, 99.75, 104.74])
    ]
    tables = _make_purchase_tables(spark, "lifnr matnr bedat netpr", *purchases)
    changes_df = controls.find_purchase_price_changes(tables)
    assert values(changes_df, "ebeln", "previous_netpr") == [("04", D("99.75"))]


def test_savings_require_another_vendor_within_ninety_days_and_price_gap_over_five_percent(
    spark,
):
    purchases = [
        ("b", 0, 100),
        ("a", 0, 100),
        ("a", 5, 120),
        ("c", 90, 105),
        ("c", 90, 106),
        ("c", 96, 500),
    ]
    rows = [
        (vendor, day(offset), price, "m", "EA") for vendor, offset, price in purchases
    ]
    savings_df = find_sourcing_savings(
        _make_purchase_tables(spark, "lifnr bedat netpr matnr meins", *rows)
    )
    assert sorted(values(savings_df, "ebeln", "best_lifnr", "saving")) == [
        ("02", "b", 40),
        ("04", "a", 12),
    ]


def test_finds_duplicate_invoice_documents_within_thirty_days(spark):
    invoices = [("a", 0, "A"), ("b", 30, None), ("c", 45, "R"), ("d", 61, "A")]
    rows = [
        (number, day(offset), status, "v", 5) for number, offset, status in invoices
    ]
    tables = make_staging_tables(
        spark, rbkp=_invoices("belnr bldat rbstat lifnr dmbtr", *rows)
    )
    duplicates_df = controls.find_duplicate_invoice_documents(tables)
    assert values(duplicates_df, "belnr", "previous_belnr", "days_since_last") == [
        ("b", "a", 30)
    ]


def test_iqr_outliers_exclude_boundary_values(spark):
    amounts = [-20.01, -20, 10, 10, 20, 30, 30, 60, 60.01, None]
    outliers_df = controls.find_iqr_outliers(
        make_df(spark, FACT_SCHEMA, make_rows("netwr", *zip(amounts)))
    )
    actual = values(outliers_df, "netwr", "lower_fence", "upper_fence")
    assert sorted(actual) == [(D("-20.01"), -20, 60), (D("60.01"), -20, 60)]


def test_computes_kpis_from_rollup_fact_table(spark):
    columns = (
        "ebeln lifnr netwr on_time_delivery pr_to_po_days lifecycle_status inv_date"
    )
    rows = [
        ("1", "v", 0.01, True, 3, "open", day(0)),
        ("1", "v", 0.02, True, 4, "open", day(-1)),
        (None, "v", None, True, -1, "open", None),
        ("2", "v", None, False, None, "done", None),
        ("3", None, 9, False, 9, "open", day(1)),
    ]
    fact_df = make_df(spark, FACT_SCHEMA, make_rows(columns, *rows, gr_date=day(0)))
    scorecard_df = kpis.vendor_scorecard(fact_df)
    assert values(scorecard_df, "total_pos", "avg_po_value", "avg_pr_to_po_days") == [
        (3, D("0.02"), 2)
    ]
    assert values(kpis.grade_vendor_delivery(scorecard_df)) == [
        ("v", None, 75, "warning")
    ]
    assert values(kpis.compute_status_distribution(fact_df)) == [
        ("open", 4, 80),
        ("done", 1, 20),
    ]
    breaches_df = kpis.count_cycle_time_breaches(fact_df).sort("stage")
    assert values(breaches_df, "target_days", "n_measured", "n_over") == [
        (7, 0, 0),
        (3, 3, 1),
    ]
    assert values(anomalies.invoice_before_receipt(fact_df), "days_early") == [1]


def test_vendors_with_equal_findings_share_a_risk_rank(spark):
    fact_df = make_df(spark, FACT_SCHEMA, make_rows("lifnr", *"abcd"))
    rows = [("a", "MEDIUM"), ("a", "MEDIUM"), ("b", "HIGH"), ("c", "HIGH")]
    findings_df = make_df(
        spark, anomalies.REPORT_SCHEMA, make_rows("lifnr risk_level", *rows)
    )
    vendors_df = make_staging_tables(
        spark, lfa1=make_rows("lifnr loevm sperr", "aXX", "b X", "cxx")
    )["lfa1"]
    profile_df = controls.build_vendor_risk_profile(
        fact_df, findings_df, vendors_df
    ).sort("lifnr")
    expected = [(3, "deleted"), (1, "blocked"), (1, "active"), (4, "unknown")]
    assert values(profile_df, "risk_rank", "master_status") == expected


def test_sources_are_reconciled_by_line_count_then_value(spark):
    extract = [
        ("00", 5),
        ("01", 5.01),
        ("02", 2),
        ("02", 3),
        ("03", None),
        ("09", 1),
        (None, 1),
    ]
    orders_df = make_df(
        spark, ORDERS.arrival_schema, make_rows("ebeln netwr", *extract)
    )
    reconciled_df = matching.reconcile_sources(
        orders_df, _make_purchase_tables(spark, "netwr", *zip([5, 5, 5, 0, 5]))
    )
    assert values(reconciled_df.sort("ebeln"), "verdict") == [
        *(
            "equal",
            "value_differs",
            "lines_differ",
            "equal",
            "staging_only",
            "extract_only",
        )
    ]


def test_audits_and_profile_count_constraint_violations(spark):
    rows = [
        ("1", "v", True),
        ("1", "v", False),
        ("1", None, None),
        ("1", None, None),
        ("x" * 11, "v", False),
    ]
    invoices_df = make_df(
        spark, INVOICES.arrival_schema, make_rows("belnr lifnr is_blocked", *rows)
    )
    findings_df = quality.audit_keys({INVOICES.name: invoices_df})
    assert sorted(values(findings_df, "rule", "value", "n_rows")) == [
        ("null_key", "1/", 2),
        ("repeated_key", "1/v", 2),
        ("too_long", "x" * 11, 1),
    ]
    profile = dict(
        values(
            quality.profile_extracts({INVOICES.name: invoices_df}), "metric", "value"
        )
    )
    assert profile == pytest.approx(
        {"n_rows": 5, "blocked_pct": 100 / 3, "repeated_invoices": 2}
    )
    orders = make_rows("ebeln lifnr", ("1", "v"), ("2", "v "), ("3", "v "), ("4", None))
    orphans_df = quality.audit_references(
        make_staging_tables(spark, lfa1=[{"lifnr": "v"}], ekko=orders)
    )
    assert values(orphans_df) == [("ekko", "lfa1", "v ", None, 2)]


def test_scoped_extraction_includes_only_documents_linked_to_in_scope_items(
    spark, tmp_path
):
    tables = make_staging_tables(
        spark,
        ekko=make_rows(
            "ebeln bedat",
            ("1", day(-1)),
            ("2", day(-2)),
            bukrs="c",
            ekorg="o",
            loekz="X",
        ),
        ekpo=make_rows(
            "ebeln ebelp werks", ("1", "10", "p"), "12q", ("2", "10", "p"), netwr=7
        ),
        rbkp=_invoices("belnr lifnr rbstat", "avB", "bwA"),
        rseg=_lines("belnr ebeln dmbtr", ("a", "1", 3), ("b", "2", 4)),
        lfa1=make_rows("lifnr", *"vw"),
    )
    scoped = extraction.scope_tables(
        spark, tables, Scope("c", "o", "p", YEAR_END), f"{tmp_path}/s"
    )
    keys = sorted(values(extraction.list_keys(scoped), "table_name", "key_1"))
    assert keys == [
        ("ekko", "1"),
        ("ekpo", "1"),
        ("lfa1", "v"),
        ("rbkp", "a"),
        ("rseg", "a"),
    ]
    assert sorted(
        values(extraction.run_extraction(spark, scoped, f"{tmp_path}/raw"))
    ) == [
        ("invoice_extract", 1, 3, 1),
        ("order_extract", 1, 7, 1),
        ("receipt_extract", 0, 0, 0),
        ("requisition_extract", 0, None, None),
    ]


def test_requisition_backlog_retroactive_orders_and_return_rates(spark):
    orders = [
        ("1", datetime(2025, 1, 1, 23, 59)),
        ("2", datetime(2025, 1, 2)),
        ("3", None),
    ]
    movements = [
        ("1", "101", 50),
        ("2", "101", 60),
        ("3", "101", 0),
        ("1", "102", 10),
        ("2", "122", 25),
    ]
    tables = make_staging_tables(
        spark,
        eban=make_rows(
            "badat lfdat ebeln",
            (day(-3), day(0), None),
            (day(-4), day(-1), None),
            (day(-9), None, "1"),
        ),
        ekko=make_rows("ebeln created_at", *orders, lifnr="v"),
        mseg=make_rows("ebeln bwart dmbtr", *movements, budat=day(0)),
    )
    assert values(compliance.compute_requisition_backlog(tables, day(0))) == [
        (None, None, 2, 1, 1, 3.5, 4)
    ]
    assert values(compliance.find_retroactive_orders(tables), "ebeln", "days_late") == [
        ("2", 1)
    ]
    assert values(compliance.compute_vendor_return_rates(tables)) == [
        ("v", 3, 1, 100, 25, 25)
    ]
