"""Tests for applying payments to invoices, with hand-calculated expected results."""

import logging
from datetime import date
from decimal import Decimal as D

import pytest

from spendtrail.operators.payables import (
    compute_payables_aging,
    compute_purchase_to_payment,
)
from spendtrail.plans.payables import run_payables
from tests.support import day, make_rows, make_staging_tables, values

PAYMENTS = [
    *[("again", day(5), 100), ("again", day(40), -100), ("again", day(70), 100)],
    *[
        ("over", day(9), 60),
        ("over", day(9), 60),
        ("over", day(12), -30),
        ("over", day(12), 30),
    ],
    *[("short", day(1), 99.99), ("short", None, 1), ("short", day(2), None)],
    *[("reversed", day(1), 7), ("unknown", day(1), 8), (None, day(1), 9)],
]


@pytest.fixture(scope="module")
def tables(spark):
    invoices = [
        ("again", "A", "D028"),
        ("over", "B", "D30"),
        ("short", "A", "D029"),
        ("reversed", "R", ""),
    ]
    lines = [
        ("over", "1", 1),
        ("over", None, 15_999),
        ("over", "1", -5),
        ("again", "1", 0),
    ]
    return make_staging_tables(
        spark,
        rbkp=make_rows(
            "belnr rbstat zterm",
            *invoices,
            gjahr=2025,
            dmbtr=100,
            bldat=day(0),
            budat=day(0),
        ),
        rseg=make_rows(
            "belnr ebeln dmbtr",
            *lines,
            ("short", "2", 3),
            ("again", "2", 0),
            gjahr=2025,
        ),
        ekko=make_rows("ebeln", *"123", bedat=day(-10)),
        payments=make_rows("belnr paid_on amount", *PAYMENTS, gjahr=2025),
    )


def test_every_payment_is_applied_or_quarantined(spark, tables, tmp_path, caplog):
    caplog.set_level(logging.INFO, "spendtrail")
    settlements_df = run_payables(spark, tables, str(tmp_path)).sort("belnr")
    assert values(settlements_df, "paid", "status", "settled_on", "days_late") == [
        (100, "settled", day(70), 42),
        (120, "overpaid", day(9), None),
        (D("99.99"), "part_paid", None, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside_payments"))
    assert values(quarantined_df.sort("amount"), "reason") == [
        *(
            "no_amount",
            "no_date",
            "invoice_not_payable",
            "unknown_invoice",
            "no_invoice_named",
        )
    ]
    assert "8 payments of 319.99 applied, 5 of 25.00 set aside" in caplog.text


def test_returned_payment_reopens_invoice_and_overpayment_does_not_offset_others(
    tables,
):
    cent = D("0.01")
    assert sorted(
        values(
            compute_payables_aging(tables, date(2025, 4, 30), months=4).drop("bukrs")
        )
    ) == [
        (date(2025, 1, 31), 1, cent, 0, cent, 0, 0, pytest.approx(0.01 * 31 / 300)),
        (date(2025, 2, 28), 2, 100 + cent, 0, 100 + cent, 0, 0, None),
        (date(2025, 3, 31), 1, cent, 0, 0, cent, 0, None),
        (date(2025, 4, 30), 1, cent, 0, 0, 0, cent, None),
    ]


def test_payments_are_prorated_across_orders_by_positive_line_amounts(tables):
    orders = compute_purchase_to_payment(tables).sort("ebeln")
    assert values(
        orders, "n_invoices", "paid_amount", "stage", "po_to_payment_days"
    ) == [
        (2, D("0.01"), "paid", 80),
        (2, D("99.99"), "awaiting_payment", None),
        (0, 0, "not_invoiced", None),
    ]
