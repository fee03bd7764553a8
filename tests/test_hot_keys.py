"""Tests that report joins split skewed partitions when one order holds a third of all rows."""

import pytest

from spendtrail.operators import clearing, matching, reports
from spendtrail.operators.document_fact import document_fact, build_weighted_items
from spendtrail.operators.document_kpis import vendor_kpis
from spendtrail.operators.rollup import rollup_fact
from spendtrail.primitives.frames import conform_to_schema
from spendtrail.sources.schemas import LAYOUTS
from spendtrail.storage import materialize
from tests.support import CLUSTER_LIKE_CONF, day, get_final_plan, sql_settings, values

N_ROWS = 12_000


@pytest.fixture(scope="module")
def crowded(spark):
    """Yield a table factory: one row per order, except named tables get a third of their rows on order 0."""
    base_df = materialize(
        spark.range(N_ROWS, numPartitions=12).selectExpr(
            "id",
            *(
                f"md5(string(id)) AS {name}"
                for name in ("banfn", "mblnr", "belnr", "matnr")
            ),
            "CAST(id AS decimal(13,2)) AS netwr",
            "'v' AS lifnr",
            "'10' AS ebelp",
            "2025S AS gjahr",
            "'101' AS bwart",
            "IF(id = 1, 'A', 'B') AS rbstat",
            "1 AS menge",
            "1 AS netpr",
            "1 AS dmbtr",
            "DATE '2024-01-01' AS budat",
        )
    )

    def make_tables(*skewed_tables):
        def make_table(name):
            order_key_expr = "IF(id % 3 = 0, 0, id)" if name in skewed_tables else "id"
            keyed_df = base_df.selectExpr("*", f"string({order_key_expr}) AS ebeln")
            return conform_to_schema(keyed_df, LAYOUTS[name].schema)

        return {name: make_table(name) for name in LAYOUTS} | {
            "lfa1": make_table("lfa1").distinct()
        }

    with sql_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.files.minPartitionNum": "12"}
    ):
        yield make_tables


@pytest.mark.parametrize(
    ("hot", "report"),
    [
        (
            "order_extract",
            lambda t: rollup_fact(t["order_extract"], receipts=t["receipt_extract"]),
        ),
        ("ekpo", document_fact),
        ("eban", document_fact),
        ("rseg", matching.first_pass_match_rate),
        ("mseg", lambda t: reports.clearing_backlog(t, day(0))),
        ("mseg", clearing.receipt_invoice_allocation),
    ],
)
def test_hot_order_key_triggers_skew_join(crowded, hot, report):
    assert "skew=true" in get_final_plan(report(crowded(hot)))


def test_kpis_avoid_item_requisition_join_fan_out(crowded):
    items = build_weighted_items(crowded("ekpo", "eban"))
    expected_spend = sum(
        value * (N_ROWS // 3 if value % 3 == 0 else 1) for value in range(N_ROWS)
    )
    assert items.count() == N_ROWS
    assert values(vendor_kpis(items), "total_spend") == [expected_spend]
