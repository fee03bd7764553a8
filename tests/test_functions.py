"""Tests for parsing, exact arithmetic and settings."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pytest

from spendtrail.functions.numbers import (
    exceeds_tolerance,
    percent,
    rounded_percent,
    rounded_ratio,
)
from spendtrail.functions.parsing import build_parse_sql, build_is_malformed_sql
from spendtrail.settings import Settings, Targets, Thresholds
from spendtrail.sources.schemas import struct_field
from tests.support import make_df, values

# The strings in each list are intentionally malformed.
FIELD_CASES = {
    "bedat": (
        {"2024-02-29": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)},
        [
            "2025-02-29",
            "1899-12-31",
            "0000-00-00",
            "2025-1-1",
            "2025-01-01 ",
            "2025-01-01\n",
        ],
    ),
    "netpr": (
        {
            "-0.5": Decimal("-0.5"),
            "007": Decimal(7),
            "999999999.99": Decimal("999999999.99"),
        },
        [
            "1000000000",
            "1.005",
            "1.",
            ".5",
            "+1",
            "1e2",
            " 1",
            "1,0",
            "75.00-",
            "١٢",
            "NaN",
        ],
    ),
    "gjahr": ({"2025": 2025, "0999": 999}, ["25", "20250", "-202", "2025.0"]),
    "on_time": (
        {"True": True, "False": False},
        ["true", "TRUE", "1", "True ", "TrueFalse"],
    ),
    "ebeln": ({"0001": "0001", " ": " "}, []),
}
FOLDERS_TOML = (
    '[folders]\nraw = "r"\ncleansed = "c"\nanalytics = "a"\nreports = "o"\nlogs = "l"\n'
)


@pytest.mark.parametrize("name", FIELD_CASES)
def test_parses_only_well_formed_fields(spark, name):
    valid, malformed = FIELD_CASES[name]
    expected = (
        [(text, value, False) for text, value in valid.items()]
        + [(text, None, True) for text in malformed]
        + [("", None, False), (None, None, False)]
    )
    df = make_df(spark, f"{name} string", [{name: text} for text, _, _ in expected])
    field = struct_field(name)
    assert (
        values(
            df.selectExpr(name, build_parse_sql(field), build_is_malformed_sql(field))
        )
        == expected
    )


def test_ratios_round_exact_value_half_away_from_zero(spark):
    rng, large_value = random.Random(0), 10**20
    pairs = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (large_value * 201 // 200 - 1, large_value),
        (large_value, 1),
    ]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([8, 40, 200, 7, -400]))
        for _ in range(300)
    ]
    df = make_df(
        spark, "a decimal(23,2), b decimal(23,2)", [{"a": a, "b": b} for a, b in pairs]
    )

    def round_half_up(exact):
        return Fraction(
            math.floor(abs(exact) * 100 + Fraction(1, 2)), 100 if exact > 0 else -100
        )

    result = values(df.select(rounded_ratio("a", "b", 2).alias("r")), "r")
    assert list(map(Fraction, result)) == [
        round_half_up(Fraction(a, b)) for a, b in pairs
    ]


def test_division_by_zero_is_null(spark):
    df = make_df(spark, "a int, b int", [{"a": 1, "b": 0}])
    assert values(df.select(percent("a", "b"), rounded_percent("a", "b", 1))) == [
        (None, None)
    ]


def test_boundary_value_does_not_exceed_tolerance(spark):
    amounts = [1.05, 0.95, 1.06, 0.94]
    df = make_df(
        spark, "a decimal(13,2), b decimal(13,2)", [{"a": a, "b": 1} for a in amounts]
    )
    result = df.select(exceeds_tolerance("a", "b", 0.05).alias("off"))
    assert values(result, "off") == [False, False, True, True]


def test_example_settings_match_defaults():
    example_path = Path(__file__).parents[1] / "settings.example.toml"
    settings = Settings.from_toml(example_path.read_text())
    assert (settings.targets, settings.thresholds) == (Targets(), Thresholds())


@pytest.mark.parametrize(
    "text", ["", FOLDERS_TOML + "[limits]", FOLDERS_TOML + "[thresholds]\nzscore = 2"]
)
def test_rejects_missing_folders_and_unknown_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text).folders.including("raw")
