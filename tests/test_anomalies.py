"""Test anomaly checks on hand-computed boundary cases, and alerts against brute force."""

import random
from decimal import Decimal
from itertools import combinations
from unittest.mock import patch

import pytest

from spendtrail.operators import anomalies, controls, near_duplicates
from spendtrail.operators.alerts import find_duplicate_alerts
from spendtrail.operators.near_duplicates import (
    find_near_duplicate_invoices,
    find_parked_duplicates,
)
from spendtrail.operators.rollup import FACT_SCHEMA
from spendtrail.settings import Thresholds
from spendtrail.sources.schemas import INVOICES
from tests.support import day, make_df, make_rows, make_staging_tables, values


def make_fact_df(spark, rows):
    return make_df(
        spark, FACT_SCHEMA, [{"ebeln": f"{n:03d}"} | row for n, row in enumerate(rows)]
    )


def test_flags_duplicates_only_within_thirty_days(spark):
    fact_df = make_fact_df(
        spark,
        [{"lifnr": "v", "inv_amount": 5, "inv_date": day(n)} for n in (0, 30, 61)],
    )
    assert values(
        anomalies.duplicate_invoices(fact_df), "ebeln", "days_since_last"
    ) == [("001", 30)]


def test_price_risk_level_uses_rounded_percentage(spark):
    cases = [
        (1000, 1050),
        (1000, 1100.04),
        (1000, 1100.05),
        (1000, 900),
        (0, 10),
        (0, 0),
    ]
    fact_df = make_fact_df(
        spark,
        [{"netwr": ordered, "inv_amount": invoiced} for ordered, invoiced in cases],
    )
    assert values(
        anomalies.price_deviations(fact_df), "price_dev_pct", "risk_level"
    ) == [
        (10.0, "MEDIUM"),
        (10.01, "HIGH"),
        (-10.0, "MEDIUM"),
        (None, "HIGH"),
    ]


def test_custom_threshold_appears_in_anomaly_type(spark):
    fact_df = make_fact_df(spark, [{"menge": 100, "gr_qty": 103}])
    result = anomalies.quantity_mismatches(
        fact_df, Thresholds(quantity_tolerance=0.025)
    )
    assert values(result, "anomaly_type") == ["GR/IR Quantity Mismatch > 2.5%"]


@pytest.mark.parametrize(
    ("spend", "flagged"),
    [
        ({"a": 40, "b": 40, "c": 20}, []),
        ({"a": 41, None: 59}, ["a"]),
        ({"a": 5, "b": -5}, []),
        ({"a": -70, "b": -30}, ["a"]),
    ],
)
def test_vendor_concentration_flags_share_strictly_above_threshold(
    spark, spend, flagged
):
    fact_df = make_fact_df(
        spark, [{"lifnr": vendor, "netwr": value} for vendor, value in spend.items()]
    )
    assert values(anomalies.vendor_concentration(fact_df), "lifnr") == flagged


@pytest.mark.parametrize(
    ("amounts", "scores"),
    [([100] * 10 + [1000], [10**0.5]), ([0.1] * 9 + [0.7], []), ([0.1] * 50, [])],
)
def test_zscores_use_population_stddev(spark, amounts, scores):
    fact_df = make_fact_df(spark, [{"netwr": amount} for amount in amounts])
    assert values(anomalies.zscore_outliers(fact_df), "z_score") == pytest.approx(
        scores
    )


def test_split_order_window_covers_current_and_previous_seven_days(spark):
    orders = [(0, 20_000), (3, 20_000), (3, 50_000), (7, 10_000), (8, 19_999.99)]
    fact_df = make_fact_df(
        spark, [{"lifnr": "v", "bedat": day(n), "netwr": value} for n, value in orders]
    )
    assert values(controls.split_orders(fact_df)) == [("v", day(7), 3, 50_000)]


@pytest.mark.parametrize("window", [0, 5, 30])
def test_duplicate_counts_are_exact_for_skewed_key(spark, window):
    rng = random.Random(window)
    invoices = [
        {
            "row_no": n,
            "lifnr": "v",
            "dmbtr": rng.choice([1, 1, 1, 2]),
            "bldat": day(offset),
        }
        for n, offset in enumerate(
            rng.choices([*range(120), *range(-20_100, -20_070)], k=700)
        )
    ]
    expected = []
    for new in invoices[300:]:
        matches = [
            old["row_no"]
            for old in invoices[: new["row_no"]]
            if old["dmbtr"] == new["dmbtr"]
            and abs(old["bldat"] - new["bldat"]).days <= window
        ]
        expected += [(new["row_no"], len(matches), matches[0])] if matches else []
    df = make_df(spark, INVOICES.arrival_schema, invoices)
    alerts = find_duplicate_alerts(
        df.filter("row_no >= 300"), df.filter("row_no < 300"), window
    )
    assert (
        sorted(values(alerts, "row_no", "n_matches", "first_match_row_no")) == expected
    )


def _make_invoice(invoice_no, vendor, day_offset, amount, status="A"):
    key = {"belnr": invoice_no, "gjahr": 2025}
    return key | {
        "lifnr": vendor,
        "bldat": day(day_offset),
        "dmbtr": amount,
        "rbstat": status,
    }


def test_duplicate_invoice_under_different_vendor_id_ranks_first(spark):
    # The phone numbers are synthetic.
    vendors = [{"lifnr": "v", "telf1": "+999 1-2"}, {"lifnr": "w", "telf1": "(999) 12"}]
    item = {"gjahr": 2025, "ebeln": "1", "ebelp": "10", "menge": 5}
    tables = make_staging_tables(
        spark,
        lfa1=vendors,
        rbkp=[
            _make_invoice("first", "v", 0, 1000),
            _make_invoice("again", "w", 3, 1001),
            _make_invoice("reversed", "v", 1, 1000, status="R"),
            _make_invoice("stranger", "x", 0, 1000),
            _make_invoice("rent", "v", 0, 500),
            _make_invoice("rent again", "v", 3, 500),
            _make_invoice("old rent", "v", -28, 500),
        ],
        rseg=[item | {"belnr": "first"}, item | {"belnr": "again"}],
    )
    pairs = find_near_duplicate_invoices(tables).sort("pair_rank")
    assert values(
        pairs, "pair_rank", "original_belnr", "belnr", "same_items", "same_firm"
    ) == [
        (1, "first", "again", True, True),
        (2, "rent", "rent again", False, True),
        (3, "old rent", "rent", False, True),
    ]


def test_finds_best_pair_despite_intermediate_amount(spark):
    invoices = [
        _make_invoice("A", "v", 0, 1000),
        _make_invoice("B", "v", 0, 1001),
        _make_invoice("X", "v", 2, 1000.5),
    ]
    pairs = find_near_duplicate_invoices(
        make_staging_tables(spark, rbkp=invoices)
    ).sort("pair_rank")
    assert values(pairs, "original_belnr", "belnr") == [
        ("A", "B"),
        ("B", "X"),
        ("A", "X"),
    ]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    amounts = [
        Decimal(n * sign) / 4
        for n in (*range(195, 210), *range(4000, 4090))
        for sign in (1, -1)
    ]
    invoices = [
        _make_invoice(
            str(n), rng.choice("vw"), rng.randrange(70) // 3 * 3, rng.choice(amounts)
        )
        for n in range(700)
    ]
    item_by_invoice = {
        invoice["belnr"]: rng.choice(["1", "2", None]) for invoice in invoices
    }
    lines = [
        {"belnr": invoice_no, "gjahr": 2025, "ebeln": item}
        for invoice_no, item in item_by_invoice.items()
    ]

    def generate_pairs(block_key, max_days, tolerance_pct):
        originals = {}
        for invoice in sorted(
            filter(block_key, invoices), key=lambda row: (row["bldat"], row["belnr"])
        ):
            original = originals.setdefault(
                (block_key(invoice), invoice["bldat"], invoice["dmbtr"]),
                invoice["belnr"],
            )
            yield from [(original, invoice["belnr"])] * (original != invoice["belnr"])
        for a, b in combinations(originals, 2):
            tolerance = min(abs(a[2]), abs(b[2])) * Decimal(tolerance_pct) / 100
            if (
                a[0] == b[0]
                and (b[1] - a[1]).days <= max_days
                and abs(a[2] - b[2]) <= tolerance
            ):
                yield originals[a], originals[b]

    same_item = set(
        generate_pairs(lambda invoice: item_by_invoice[invoice["belnr"]], 30, "2")
    )
    same_firm = set(generate_pairs(lambda invoice: invoice["lifnr"], 3, "0.5"))
    same_amount = set(generate_pairs(lambda invoice: invoice["lifnr"], 30, "0"))
    result = find_near_duplicate_invoices(
        make_staging_tables(spark, rbkp=invoices, rseg=lines)
    )
    expected = same_item | same_firm | same_amount
    assert sorted(values(result, "original_belnr", "belnr")) == sorted(expected)
    assert same_item - same_firm and same_firm - same_item
    assert same_amount - same_item - same_firm


def test_matches_large_invoices_and_late_duplicates_without_order_lines(spark):
    candidates = [
        (0, 50_005),
        (3, 50_250),
        (30, 50_000),
        (3, 50_250.25),
        (4, 50_005),
        (31, 50_000),
    ]
    invoices = [
        _make_invoice(f"first {n}", str(n), 0, 50_000) for n in range(len(candidates))
    ]
    invoices += [
        _make_invoice(f"second {n}", str(n), *candidate)
        for n, candidate in enumerate(candidates)
    ]
    pairs = find_near_duplicate_invoices(
        make_staging_tables(spark, rbkp=invoices)
    ).sort("belnr")
    expected = [(f"first {n}", f"second {n}") for n in range(3)]
    assert values(pairs, "original_belnr", "belnr") == expected


def test_high_volume_vendor_avoids_quadratic_pair_count(spark):
    invoices = [
        _make_invoice(str(n), "v", n % 5, 100 + n % 3 / 4) for n in range(3_000)
    ]
    assert (
        find_near_duplicate_invoices(make_staging_tables(spark, rbkp=invoices)).count()
        < 3_100
    )


def test_invoice_fan_out_is_bounded_across_blocking_rules(spark):
    invoices = [_make_invoice(str(n), str(n % 7), n, 100 + 3 * n) for n in range(500)]
    lines = [{"belnr": str(n), "gjahr": 2025, "ebeln": str(n)} for n in range(500)]
    with patch.object(
        near_duplicates, "skew_join", wraps=near_duplicates.skew_join
    ) as spy:
        find_near_duplicate_invoices(
            make_staging_tables(spark, rbkp=invoices, rseg=lines)
        )
    row_counts = [
        call.args[1].count() for call in spy.call_args_list if "band" in call.args[2]
    ]
    assert len(row_counts) == 3
    assert sum(row_counts) < 5 * len(invoices)


def test_parked_invoice_matches_most_similar_invoice(spark):
    item = {"ebeln": "1", "ebelp": "10"}
    parked = [
        (1, "w", day(-60), 1050, [item, item, {}]),
        (2, "v", day(0), 1103, [item]),
        (3, "v", day(2), 1102.5, None),
        (4, "v", day(61), 1000, [item]),
        (5, "v", None, 1000, []),
    ]
    tables = make_staging_tables(
        spark,
        rbkp=[
            _make_invoice("booked", "v", 0, 1000),
            _make_invoice("lookalike", "w", -57, 1049),
        ],
        rseg=[item | {"belnr": "booked", "gjahr": 2025}],
        parked_invoices=make_rows("park_no lifnr bldat dmbtr items", *parked),
    )
    result = find_parked_duplicates(tables).sort("park_no")
    matches = values(
        result, "park_no", "original_belnr", "original_park_no", "shares_item"
    )
    assert matches == [(1, "booked", None, True), (3, None, 2, False)]


def test_parked_invoice_without_shared_item_uses_same_tolerances(spark):
    parked = [
        (1, "a", day(4), 1000, None),
        (2, "b", day(60), 1050, []),
        (3, "c", day(-60), 960, [{"ebeln": "1"}, {"ebeln": "2", "ebelp": "10"}]),
        (4, "d", day(61), 1000, None),
        (5, "e", day(0), 1050.25, None),
        (6, "f", day(0), 70, None),
        (7, "f", day(20), 72, None),
    ]
    posted = [_make_invoice(vendor.upper(), vendor, 0, 1000) for vendor in "abcde"]
    tables = make_staging_tables(
        spark,
        rbkp=[*posted, _make_invoice("looser", "a", 3, 1040)],
        parked_invoices=make_rows("park_no lifnr bldat dmbtr items", *parked),
    )
    result = find_parked_duplicates(tables).sort("park_no")
    matches = values(result, "park_no", "original_belnr", "original_park_no")
    assert matches == [(1, "A", None), (2, "B", None), (3, "C", None), (7, None, 6)]


def test_candidate_pruning_preserves_best_matches_for_high_volume_vendor(spark):
    rng = random.Random(7)

    def sample_invoice_fields():
        vendor = rng.choices(["busy", "steady", "quiet"], [90, 8, 2])[0]
        day_offset = rng.randrange(12 if vendor == "busy" else 90)
        return vendor, day_offset, Decimal(rng.randrange(2000, 2200)) / 2

    posted = [_make_invoice(f"{n:04d}", *sample_invoice_fields()) for n in range(2_000)]
    samples = (sample_invoice_fields() for _ in range(400))
    parked = make_rows(
        "park_no lifnr bldat dmbtr",
        *((n, v, day(d), a) for n, (v, d, a) in enumerate(samples)),
    )

    def score_candidates(invoice):
        for candidate in posted + parked[: invoice["park_no"]]:
            low, high = sorted([invoice["dmbtr"], candidate["dmbtr"]])
            days = abs(invoice["bldat"] - candidate["bldat"]).days
            if (
                invoice["lifnr"] == candidate["lifnr"]
                and days <= 60
                and (high - low) * 20 <= low
            ):
                score = (
                    0.3 * (1 - float((high - low) / high) * 20)
                    + 0.15 / (1 + days) ** 0.5
                )
                yield -score, candidate.get("park_no", -1), candidate.get("belnr")

    candidates = {
        invoice["park_no"]: list(score_candidates(invoice)) for invoice in parked
    }
    expected = [
        (park_no, *min(matches)[1:])
        for park_no, matches in candidates.items()
        if matches
    ]
    original_fn = near_duplicates._meetings
    pair_counts = []

    def record_pair_count(*args):
        pairs = original_fn(*args)
        pair_counts.append(pairs.count())
        return pairs

    with patch.object(near_duplicates, "_meetings", record_pair_count):
        result = find_parked_duplicates(
            make_staging_tables(spark, rbkp=posted, parked_invoices=parked)
        )
    result = result.fillna({"original_park_no": -1}).sort("park_no")
    assert values(result, "park_no", "original_park_no", "original_belnr") == expected
    assert sum(pair_counts) < sum(map(len, candidates.values())) / 10
