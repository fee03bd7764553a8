"""Tests that incrementally loaded tables match a full build, even after replays and interruptions."""

import logging
from datetime import date

import pytest

from spendtrail import storage
from spendtrail.operators.anomalies import REPORT_SCHEMA
from spendtrail.operators.cleansing import INVOICE_RULE
from spendtrail.operators.document_fact import build_weighted_items
from spendtrail.operators.document_kpis import monthly_kpis
from spendtrail.plans.cases import CaseRegister
from spendtrail.plans.merging import CleansedTable, OrderLines
from spendtrail.plans.refresh import (
    IncrementalFact,
    IncrementalMonthlyKpis,
    filter_documents_since,
    filter_documents_by_months,
    detect_fact_changes,
    detect_kpi_changes,
)
from spendtrail.queries.definitions import load_query_sql
from spendtrail.queries.inputs import load_typed_extract, load_typed_extracts
from spendtrail.sources.schemas import INVOICES, ORDERS, RECEIPTS
from spendtrail.sources.tables import read_staging_tables
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_dataframes_equal,
    assert_rows_equal,
    day,
    get_final_plan,
    make_df,
    make_rows,
    count_scanned_rows,
    sql_settings,
    make_staging_tables,
    stopped_at,
    values,
)


def test_invoice_deduplication_prefers_first_load_even_if_rejected(spark, tmp_path):
    def make_batch(*rows):
        records = [dict(zip(("row_no", "belnr", "menge"), row)) for row in rows]
        return make_df(spark, INVOICES.arrival_schema, records)

    table = CleansedTable(spark, str(tmp_path), INVOICE_RULE)
    second_batch = make_batch((1, "kept", 9), (2, "bad", 5), (3, None, 1), (4, None, 2))
    table.merge(1, make_batch((10, "kept", 1), (11, "bad", 0)))
    table.merge(3, second_batch)
    table.merge(3, second_batch)
    assert dict(values(table.rejected(), "row_no", "outcome")) == {
        11: "not_positive",
        **dict.fromkeys([1, 2, 4], "repeated"),
    }
    table.merge(4, second_batch)
    assert sorted(values(table.rows(), "row_no", "load_no")) == [(3, 3), (10, 1)]
    with pytest.raises(ValueError, match="too late"):
        table.merge(2, second_batch)


def test_order_lines_handle_out_of_order_loads(spark, odd_dir, tmp_path):
    extract = load_typed_extract(spark, odd_dir, ORDERS)
    table = OrderLines(spark, str(tmp_path))
    for batch_no in (2, 0, 2, 1):
        table.apply(extract.filter(f"pmod(row_no, 3) = {batch_no}"))
    rows = extract.sort("row_no").collect()
    latest = {(row.ebeln, row.matnr): row for row in rows if row.ebeln}
    assert_rows_equal(
        table.rows().collect(), [row for row in latest.values() if row.loekz != "X"]
    )
    assert_rows_equal(
        table.without_order_number().collect(), [row for row in rows if not row.ebeln]
    )


def test_refreshed_fact_matches_full_build_after_interruption(spark, odd_dir, tmp_path):
    def load_batch(batch_no):
        extracts = load_typed_extracts(spark, odd_dir)
        return {
            name: df.filter(f"pmod(row_no, 2) = {batch_no}")
            for name, df in extracts.items()
        }

    fact = IncrementalFact(spark, str(tmp_path))
    fact.refresh(load_batch(0))
    before = fact.rows().collect()
    interrupt_fact_write = stopped_at(
        storage, "write_text", lambda _, path, text: "rollup_fact" in path
    )
    with pytest.raises(Interrupted), interrupt_fact_write:
        fact.refresh(load_batch(1))
    assert_rows_equal(fact.rows().collect(), before)
    fact.refresh(load_batch(1))
    assert_matches_sql(fact.rows(), load_query_sql("rollup_fact"), odd_dir)
    assert_matches_sql(
        fact.cleansed(ORDERS.name), load_query_sql("clean_orders"), odd_dir
    )


def test_refresh_writes_only_affected_orders(spark, tmp_path):
    def make_orders(*order_numbers):
        rows = [
            {"row_no": int(n), "ebeln": n, "menge": 1, "netpr": 1}
            for n in order_numbers
        ]
        return {ORDERS.name: make_df(spark, ORDERS.arrival_schema, rows)}

    receipt = {"row_no": 1, "mblnr": "1", "ebeln": "2", "menge": 1, "budat": day(0)}
    late_batch = make_orders("3") | {
        RECEIPTS.name: make_df(spark, RECEIPTS.arrival_schema, [receipt])
    }
    fact = IncrementalFact(spark, str(tmp_path))
    fact.refresh(make_orders("1", "2"))
    before = fact.rows()
    fact.refresh(late_batch)
    fact.refresh(late_batch)
    change_kinds = dict(
        values(detect_fact_changes(before, fact.rows()), "ebeln", "change_kind")
    )
    assert change_kinds == {"1": "unchanged", "2": "updated", "3": "inserted"}
    written_df = spark.read.parquet(str(tmp_path / "rollup_fact/changes")).filter(
        "load_no > 1"
    )
    assert sorted(values(written_df, "load_no", "ebeln")) == [(2, "2"), (2, "3")]


def test_initial_load_scans_order_lines_once_and_refresh_removes_invalidated_rows(
    spark, tmp_path
):
    def make_orders(*rows):
        records = make_rows("row_no ebeln menge", *rows, netpr=1)
        return {ORDERS.name: make_df(spark, ORDERS.arrival_schema, records)}

    fact = IncrementalFact(spark, str(tmp_path))
    first_batch = make_orders(
        (10, "1", 1), (10, "1", 1), (11, "2", 0), (12, "3", 0), (13, None, 1)
    )
    assert count_scanned_rows(spark, lambda: fact.refresh(first_batch)) == 4
    assert_rows_equal(
        values(fact.rows(), "ebeln", "matnr"), [("1", None), (None, None)]
    )
    fact.refresh(make_orders((1, "1", 0), (2, "2", 1), (20, "3", 1)))
    assert_rows_equal(
        values(fact.rows(), "ebeln", "matnr"), [("2", None), (None, None)]
    )


def test_restates_only_months_with_changed_orders(spark, tmp_path):
    order_dates = {"january": day(0), "february": day(40), "undated": None}
    headers = [
        {"ebeln": number, "bedat": order_date}
        for number, order_date in order_dates.items()
    ]
    items = [{"ebeln": number, "netwr": 1} for number in order_dates]
    receipts = [
        {"ebeln": n, "bwart": "101", "budat": day(90)} for n in ("january", "undated")
    ]
    kpis = IncrementalMonthlyKpis(spark, str(tmp_path))
    kpis.refresh(make_staging_tables(spark, ekko=headers, ekpo=items))
    before = kpis.rows()

    tables = make_staging_tables(spark, ekko=headers, ekpo=items, mseg=receipts)
    assert set(
        kpis.refresh(tables, filter_documents_since(tables, date(2025, 3, 1)))
    ) == {"2025-01", None}
    change_kinds = dict(
        values(detect_kpi_changes(before, kpis.rows()), "year_month", "change_kind")
    )
    assert change_kinds == {
        "2025-01": "updated",
        "2025-02": "unchanged",
        None: "updated",
    }

    headers[1]["loekz"] = "X"
    tables = make_staging_tables(spark, ekko=headers, ekpo=items, mseg=receipts)
    kpis.refresh(tables, {"ekko": tables["ekko"].filter("loekz = 'X'")})
    assert set(values(kpis.rows(), "year_month")) == {"2025-01", None}

    kpis.refresh(make_staging_tables(spark, ekko=headers[:1], ekpo=items))
    assert values(kpis.rows(), "year_month") == ["2025-01"]


def test_restatement_pushes_down_date_filters_and_reads_only_related_documents(
    spark, odd_dir
):
    tables = read_staging_tables(spark, odd_dir)
    filtered = filter_documents_by_months(tables, ["2024-02", None])
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_filters = get_final_plan(filtered["ekko"].distinct()).partition(
            "PushedFilters"
        )[2]
    assert (
        "GreaterThanOrEqual(bedat,2024-02-01),LessThanOrEqual(bedat,2024-02-29)"
        in pushed_filters
    )
    assert "IsNull(bedat)" in pushed_filters
    order_numbers = set(values(filtered["ekko"], "ebeln"))
    for name in ("ekpo", "eban", "mseg", "rseg"):
        expected = [row for row in tables[name].collect() if row.ebeln in order_numbers]
        assert_rows_equal(
            filtered[name].select(*tables[name].columns).collect(), expected
        )
    assert set(values(filtered["rbkp"], "belnr")) <= set(
        values(filtered["rseg"], "belnr")
    )


def test_restatement_matches_full_build_with_null_and_duplicate_keys(spark, tmp_path):
    order_numbers = ["1", "1", "9000", "", None]
    invoices = make_rows(
        "belnr gjahr", ("7", 2025), ("7", 2025), ("8", None), (None, 2025)
    )
    tables = make_staging_tables(
        spark,
        ekko=[
            {"ebeln": number, "bedat": day(9), "lifnr": number}
            for number in order_numbers
        ],
        ekpo=[
            {"ebeln": number, "netwr": 10, "eindt": day(95)} for number in order_numbers
        ],
        eban=[{"ebeln": number, "badat": day(0)} for number in ("1", "1", "5", None)],
        mseg=make_rows(
            "ebeln", ["1"], ["1"], [""], [None], mblnr="3", bwart="101", budat=day(90)
        ),
        rbkp=[invoice | {"budat": day(91), "dmbtr": 10} for invoice in invoices],
        rseg=[
            invoice | {"ebeln": n}
            for invoice, n in zip(invoices, ["1", None, "", "9000"])
        ],
    )
    kpis = IncrementalMonthlyKpis(spark, str(tmp_path))
    assert kpis.refresh(tables, filter_documents_since(tables, day(90))) == ["2025-01"]
    assert kpis.refresh(tables, filter_documents_since(tables, day(99))) == []
    assert_dataframes_equal(kpis.rows(), monthly_kpis(build_weighted_items(tables)))
    receipts = filter_documents_by_months(tables, ["2025-01"])["mseg"]
    assert sorted(values(receipts, "ebeln")) == ["", "1", "1"]


def test_case_status_is_tracked_across_runs(spark, tmp_path, caplog):
    def make_findings(**risk_levels):
        rows = [
            {"ebeln": case, "risk_level": r}
            for case, levels in risk_levels.items()
            for r in levels.split()
        ]
        return make_df(spark, REPORT_SCHEMA, rows)

    caplog.set_level(logging.INFO, "spendtrail")
    register = CaseRegister(spark, str(tmp_path))
    register.update(1, make_findings(back="HIGH", early="HIGH HIGH", kept="HIGH"))
    register.update(2, make_findings(kept="HIGH", late="MEDIUM"))
    for _ in range(2):
        register.update(
            3, make_findings(back="MEDIUM", fresh="MEDIUM HIGH", kept="MEDIUM")
        )
    assert sorted(values(register.rows().drop("anomaly_type", "lifnr"))) == [
        ("back", 1, 3, 1, "MEDIUM", "reopened"),
        ("early", 1, 1, 2, "HIGH", "resolved"),
        ("fresh", 3, 3, 2, "HIGH", "new"),
        ("kept", 1, 3, 1, "MEDIUM", "open"),
        ("late", 2, 2, 1, "MEDIUM", "resolved"),
    ]
    assert caplog.text.count("Run 3: 1 new, 1 reopened and 1 resolved cases") == 2


def test_update_scans_register_once_and_counts_cases_with_null_keys(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "spendtrail")
    empty_df = make_df(spark, REPORT_SCHEMA, [])
    register = CaseRegister(spark, str(tmp_path))
    register.update(1, empty_df)
    register.update(2, make_df(spark, REPORT_SCHEMA, [{}, {}, {"ebeln": ""}]))
    assert count_scanned_rows(spark, lambda: register.update(3, empty_df)) == 2
    register.update(4, empty_df)
    assert dict(values(register.rows(), "ebeln", "n_findings")) == {None: 2, "": 1}
    assert [message for message in caplog.messages if message.startswith("Run")] == [
        "Run 1: 0 new, 0 reopened and 0 resolved cases",
        "Run 2: 2 new, 0 reopened and 0 resolved cases",
        "Run 3: 0 new, 0 reopened and 2 resolved cases",
        "Run 4: 0 new, 0 reopened and 0 resolved cases",
    ]
