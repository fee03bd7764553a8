"""Generate small random tables with nulls, ties, boundary values and malformed text.

All data, including names and phone numbers, is synthetic. Values are sampled from narrow ranges
so that keys collide and amounts fall exactly on thresholds.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from spendtrail.sources.schemas import (
    EXTRACTS,
    EXTRA_TABLES,
    STAGING_TABLES,
    TableLayout,
)

EDGE_CASE_STRINGS = [
    ' padded, "quoted" ',
    "two\nlines\r\nand\rmore",
    "back\\slash\\",
    '""',
    "#not a comment",
    "null",
    "ÄÖÜ जाँच 📦",
    "📦" * 40,
    "x" * 41,
    "long " * 900,
]
_UNPARSEABLE_VALUES = [
    "?",
    "2025-02-30",
    "31.03.2025",
    "1899-12-31",
    "1.250,00",
    "75.00-",
    "1e3",
    "true",
]
_FLAGS = ["", "", "", "", "", "", "X", "x", " ", "XX"]
_COMMON_DATES = [
    *(
        date(2025, 12, 31) - timedelta(days=n)
        for n in (-9, 0, 1, 3, 7, 8, 30, 31, 60, 61, 62)
    ),
    date(2025, 7, 1),
    date(2025, 6, 30),
    date(2025, 6, 1),
    date(2024, 12, 31),
    date(2024, 12, 30),
    date(2024, 2, 29),
    date(2023, 11, 5),
]
_BOUNDARY_DATES = [date(1900, 1, 1), date(1969, 12, 31), date(9999, 12, 31)]
_AMOUNTS = "100 100 100 105 95 110 110.01 104.99 200 0 -100 0.01 333.33 16000 20000 50000".split()


def _skewed_ids(count: int, width: int) -> list[str]:
    """Return IDs skewed toward the first, plus an empty ID and the first with a trailing space."""
    ids = [f"{n:0{width}d}" for n in range(1, count + 1)]
    return [*ids, *ids[:1] * (count // 8), "", f"{ids[0]} "]


_CHOICES_BY_COLUMN = {
    "ebeln": _skewed_ids(120, 10),
    "ebelp": ["00010", "00010", "00020", "00030"],
    "banfn": _skewed_ids(150, 10),
    "bnfpo": ["00010", "00020"],
    "mblnr": _skewed_ids(90, 10),
    "zeile": ["0001", "0002", "1"],
    "belnr": _skewed_ids(170, 10),
    "buzei": ["0001", "0002", "0003"],
    "lifnr": _skewed_ids(16, 10),
    "matnr": _skewed_ids(24, 12),
    "bismt": _skewed_ids(30, 12),
    "bukrs": ["1100", "1100", "1100", "1200"],
    "ekorg": ["B110", "B110", "B110", "b110"],
    "werks": ["W111", "W111", "W111", "W112", "W111 "],
    "matkl": ["CABLE", "VALVE", "valve", "General", "Safety Equipment", "A", "B", ""],
    "bwart": ["101"] * 8 + ["102", "122", "261", "101 "],
    "rbstat": ["A"] * 4 + ["B", "B", "R", "", "a"],
    "vendor_name": [
        "Quill Ltd",
        "Quill Ltd",
        "QUILL LTD",
        "Unknown Vendor",
        *EDGE_CASE_STRINGS[:2],
    ],
    "name1": ["Ärm Ltd", " ÄRM LTD ", "Quill", "\tQuill", " ", "x" * 41],
    "ort01": ["Eastby", "EASTBY ", "Westby", ""],
    "telf1": [
        "+999 1-2",
        "(999)12",
        "-",
        "",
        "٩٩",
        "999 3",
        "999 4",
        "999 5",
        "999 6",
        "999 7",
    ],
    "txz01": ["steel bolt", "copper wire", *EDGE_CASE_STRINGS],
    "usnam": ["clerk", "📦" * 12, "x" * 13],
    "menge": "1 1 1 1 1 2 1.1 0.9 1.25 10 0.001 0 -1".split(),
    "netpr": "100 100 100 100 105 95 105.01 0.01 0 -5".split(),
    **dict.fromkeys(["loekz", "elikz", "repos", "webre", "sperr", "loevm"], _FLAGS),
    **dict.fromkeys(["netwr", "dmbtr", "amount"], _AMOUNTS),
}


def _random_value(field: StructField, rng: random.Random) -> object:
    dtype = field.dataType
    choices = _CHOICES_BY_COLUMN.get(field.name)
    if isinstance(dtype, DecimalType):
        max_value = Decimal(10**dtype.precision - 1).scaleb(-dtype.scale)
        return (
            max_value
            if rng.random() < 0.01
            else Decimal(rng.choice(choices or ["1", "2.5"]))
        )
    if isinstance(dtype, DateType):
        return rng.choice(_BOUNDARY_DATES if rng.random() < 0.02 else _COMMON_DATES)
    if isinstance(dtype, TimestampNTZType):
        return datetime(2024, 3, 31, 2, 30, 59, rng.randrange(10**6))
    if isinstance(dtype, ShortType):
        return rng.choice([2025] * 5 + [2024])
    if isinstance(dtype, ArrayType):
        struct = dtype.elementType
        return [
            {f.name: _random_value(f, rng) for f in struct}
            for _ in range(rng.randrange(3))
        ]
    if isinstance(dtype, LongType):
        return rng.randrange(-(2**61), 2**61)
    if isinstance(dtype, BooleanType):
        return rng.random() < 0.3
    return rng.choice(choices or ["A", "A", "B", "B", "C", ""])


def _random_raw_value(field: StructField, rng: random.Random) -> str | None:
    text = str(_random_value(field, rng))
    draw = rng.random()
    if draw < 0.06:
        return rng.choice([None, ""])
    if draw < 0.1 and not isinstance(field.dataType, StringType):
        return rng.choice(
            [*_UNPARSEABLE_VALUES, f" {text}", f"{text}\n", f"{text}.0001", f"+{text}"]
        )
    return text


def _generate_extract(layout: TableLayout, n_rows: int, rng: random.Random) -> pa.Table:
    metadata_columns = {
        "row_no": pa.array(rng.sample(range(-(2**61), 2**61), n_rows), pa.int64()),
        "extracted_on": pa.array(rng.choices(_COMMON_DATES, k=n_rows), pa.date32()),
    }
    data_columns = {
        field.name: pa.array(
            [_random_raw_value(field, rng) for _ in range(n_rows)], pa.string()
        )
        for field in layout.schema
    }
    return pa.table(metadata_columns | data_columns)


def _generate_staging_table(
    layout: TableLayout, n_rows: int, rng: random.Random
) -> pa.Table:
    rows_by_key, schema = {}, layout.schema
    for _ in range(
        n_rows // 12 if layout.name in ("lfa1", "mara") else n_rows * 3 // 4
    ):
        row = {
            field.name: _random_value(field, rng)
            for field in schema
            if field.name in layout.key or rng.random() > 0.07
        }
        rows_by_key[tuple(row[name] for name in layout.key)] = row
    return pa.Table.from_pylist(list(rows_by_key.values()), to_arrow_schema(schema))


def write_edge_case_tables(output_dir: Path, n_rows: int = 400, seed: int = 1) -> str:
    """Write all tables as Parquet. The only guarantee is that keys are non-null and unique."""
    rng = random.Random(seed)
    for name, layout in EXTRACTS.items():
        pq.write_table(
            _generate_extract(layout, n_rows, rng), output_dir / f"{name}.parquet"
        )
    for name, layout in (STAGING_TABLES | EXTRA_TABLES).items():
        pq.write_table(
            _generate_staging_table(layout, n_rows, rng), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
