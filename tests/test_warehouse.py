"""Tests that the warehouse is queryable after a catalog reset and its views match the operators."""

import json
from datetime import date

import pytest

from spendtrail import cli
from spendtrail.operators.compliance import find_retroactive_orders
from spendtrail.operators.document_fact import document_fact, build_weighted_items
from spendtrail.operators.document_kpis import category_spend, monthly_kpis, vendor_kpis
from spendtrail.plans.views import publish_kpi_views
from spendtrail.plans.warehouse import run_warehouse
from spendtrail.sources.catalog import StoredSchema
from spendtrail.sources.schemas import STAGING_TABLES
from spendtrail.sources.tables import read_staging_tables
from tests.support import assert_dataframes_equal, sql_settings, values


def _write_settings_file(folder, tables_dir, schema, extra_toml=""):
    folders = {
        "tables": tables_dir,
        "warehouse": f"{folder}/tables",
        "reports": f"{folder}/reports",
    }
    lines = "".join(f"{name} = {json.dumps(path)}\n" for name, path in folders.items())
    path = folder / "settings.toml"
    path.write_text(
        f'[folders]\n{lines}[warehouse]\nschema = "{schema}"\nas_of = 2025-12-31\n{extra_toml}'
    )
    return str(path)


def _reset_catalog(spark, schema):
    """Drop the schema from the catalog to simulate a new process."""
    spark.sql(f"DROP SCHEMA {schema} CASCADE")


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    settings_path = _write_settings_file(
        tmp_path_factory.mktemp("house"), odd_dir, "house"
    )
    return settings_path, run_warehouse(spark, settings_path).collect()


def test_views_match_operator_results_on_loaded_tables(spark, built):
    tables = {name: spark.table(f"house.{name}") for name in STAGING_TABLES}
    assert_dataframes_equal(spark.table("house.document_fact"), document_fact(tables))
    for compute_kpis in (vendor_kpis, monthly_kpis, category_spend):
        assert_dataframes_equal(
            spark.table(f"house.{compute_kpis.__name__}"),
            compute_kpis(build_weighted_items(tables)),
        )
    summary_rows = built[1]
    assert [row.kind for row in summary_rows] == ["table"] * 9 + ["view"] * 4 + [
        "report"
    ] * 7
    assert len({row.control_total for row in summary_rows if row.kind == "view"}) == 1
    assert ("ekko", "table", tables["ekko"].count(), None) in summary_rows


def test_new_session_queries_views_by_name_without_reloading(spark, built, capsys):
    settings_path, summary_rows = built
    _reset_catalog(spark, "house")
    statement = "SELECT 'months: ' || count(*) FROM house.monthly_kpis"
    assert cli.main(["sql", statement, "--settings", settings_path]) == 0
    (month_count,) = (
        row.n_rows for row in summary_rows if row.object_name == "monthly_kpis"
    )
    assert f"months: {month_count}" in capsys.readouterr().out


@pytest.mark.parametrize("view", ["document_fact", "house.document_fact"])
def test_po_number_filter_is_pushed_down_to_all_document_scans(
    spark, odd_dir, built, view
):
    publish_kpi_views(spark, read_staging_tables(spark, odd_dir))
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        order_df = spark.sql(f"SELECT * FROM {view} WHERE po_number = '42'")
        plan = order_df._jdf.queryExecution().executedPlan().toString()
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "ebeln" in line
    ]
    for table in ("ekko", "ekpo", "eban", "mseg", "rseg"):
        pushed_filters = [
            scan.partition("PushedFilters")[2] for scan in scans if f"/{table}" in scan
        ]
        assert pushed_filters and all(
            "EqualTo(ebeln,42)" in filters for filters in pushed_filters
        ), pushed_filters


def test_store_does_not_overwrite_unowned_tables_or_folders(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "folder"))
    spark.range(3).write.saveAsTable("default.theirs")
    for table in ("folder", "theirs"):
        with pytest.raises(FileExistsError):
            StoredSchema(spark, "default", str(tmp_path)).store(table, spark.range(0))
    assert spark.table("default.theirs").count() == 3
