"""Tests for batch job outputs, logging, and handling of interruptions and missing inputs."""

import csv
import json
import logging
from dataclasses import replace
from types import SimpleNamespace

import pytest

from spendtrail import cli
from spendtrail.operators import anomalies
from spendtrail.operators.quality import audit_references, profile_columns
from spendtrail.operators.rollup import FACT_SCHEMA
from spendtrail.plans import etl
from spendtrail.plans.anomaly_report import run_anomaly_report
from spendtrail.plans.controls import run_controls
from spendtrail.plans.dashboard import run_dashboard
from spendtrail.plans.nightly import run_nightly
from spendtrail.queries import cleansing
from spendtrail.queries.definitions import load_query_sql
from spendtrail.sources.extracts import read_raw_extracts
from spendtrail.sources.layers import IncompleteLayerError, Layer
from spendtrail.sources.tables import raw_extracts
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_dataframes_equal,
    day,
    write_extract_csv,
    make_df,
    stopped_at,
    values,
)


@pytest.fixture(scope="module")
def raw_dir(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    for name, df in raw_extracts(spark, odd_dir).items():
        write_extract_csv(folder, name, df.filter("row_no % 2 = 0"))
        write_extract_csv(
            folder, name, df.filter("row_no % 2 <> 0").select(*reversed(df.columns))
        )
    return str(folder)


@pytest.fixture
def out(tmp_path):
    names = ("cleansed", "analytics", "reports", "logs")
    return SimpleNamespace(**{name: str(tmp_path / name) for name in names})


def _assert_layers_match_sql(spark, out, odd_dir):
    tables = etl.read_cleansed(Layer(spark, out.cleansed))
    tables |= etl.read_analytics(Layer(spark, out.analytics))
    assert len(tables) == 7
    for name, df in tables.items():
        assert_matches_sql(df, load_query_sql(name), odd_dir)


def _read_csv_rows(folder):
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def _write_settings_file(tmp_path, out, raw_dir, extra_toml=""):
    folders = "".join(
        f"{k} = {json.dumps(v)}\n" for k, v in (vars(out) | {"raw": raw_dir}).items()
    )
    path = tmp_path / "settings.toml"
    path.write_text(f"[folders]\n{folders}{extra_toml}")
    return str(path)


def test_raw_extract_profile_covers_every_column(spark, raw_dir, odd_dir):
    profile = profile_columns(read_raw_extracts(spark, raw_dir))
    assert_matches_sql(profile, load_query_sql("column_profile"), odd_dir)


def test_etl_writes_csv_layers_and_logs_row_counts(
    spark, raw_dir, odd_dir, out, caplog
):
    caplog.set_level(logging.INFO, "spendtrail")
    summary = etl.run_etl(spark, raw_dir, out.cleansed, out.analytics, "csv")
    assert_matches_sql(summary, load_query_sql("pipeline_summary"), odd_dir)
    _assert_layers_match_sql(spark, out, odd_dir)
    assert "order_extract: 400 rows before cleansing" in caplog.text


def test_interrupted_etl_resumes_without_rewriting_completed_layers(
    spark, raw_dir, odd_dir, out, tmp_path
):
    def run():
        etl.run_etl(spark, raw_dir, out.cleansed, out.analytics, resume=True)

    for table in ("clean_receipts", "vendor_scorecard"):
        with pytest.raises(Interrupted), stopped_at(
            Layer, "write", lambda *args: args[1] == table
        ):
            run()
    with pytest.raises(IncompleteLayerError):
        run_dashboard(spark, out.analytics, out.reports)
    cleansed_files = set(tmp_path.glob("cleansed/*/*"))
    run()
    assert set(tmp_path.glob("cleansed/*/*")) == cleansed_files
    _assert_layers_match_sql(spark, out, odd_dir)


def test_etl_does_not_reuse_stale_invoices_when_extract_is_missing(
    spark, raw_dir, odd_dir, out, tmp_path, caplog
):
    etl.run_etl(spark, raw_dir, out.cleansed, out.analytics)
    write_extract_csv(
        tmp_path / "raw", "order_extract", raw_extracts(spark, odd_dir)["order_extract"]
    )
    summary = etl.run_etl(
        spark, str(tmp_path / "raw"), out.cleansed, out.analytics, resume=True
    )
    assert values(summary, "inv_posted_rate") == [None]
    assert "invoice_extract is missing" in caplog.text
    assert spark.read.parquet(f"{out.cleansed}/clean_invoices").isEmpty()


def test_dashboard_skips_missing_tables(spark, out):
    with pytest.raises(FileNotFoundError, match="run the ETL job first"):
        run_dashboard(spark, out.analytics, out.reports)
    groups = [{"matkl": "Cable", "total_spend": 2_500_000}]
    Layer(spark, out.analytics).write(
        "spend_by_group",
        make_df(spark, etl.ANALYTICS_SCHEMAS["spend_by_group"], groups),
    )
    Layer(spark, out.reports, "csv").write("kpi_grades", spark.range(3))
    metrics = run_dashboard(spark, out.analytics, out.reports)
    assert spark.read.csv(f"{out.reports}/kpi_grades", header=True).isEmpty()
    assert values(metrics) == [("top_group", "Cable", None, 2.5, None)]


def test_anomaly_report_tolerates_failing_check_and_malformed_date(spark, out, caplog):
    def broken(fact, thresholds):
        return fact.selectExpr(
            "ebeln", "string(raise_error('out of order')) AS risk_level"
        )

    with pytest.raises(FileNotFoundError, match="run the ETL job first"):
        run_anomaly_report(spark, out.analytics, out.reports)
    # The second date is intentionally invalid.
    rows = [
        {"ebeln": "1", "pr_date": "2024-02-29"},
        {"ebeln": "2", "pr_date": "2024-02-31"},
    ]
    analytics = Layer(spark, out.analytics, "csv")
    analytics.write("rollup_fact", make_df(spark, "ebeln string, pr_date string", rows))
    checks = [broken, anomalies.maverick_orders]
    report = run_anomaly_report(spark, out.analytics, out.reports, checks=checks)
    assert values(report, "ebeln") == ["2"]
    assert "The check broken failed" in caplog.text

    analytics.write("rollup_fact", make_df(spark, FACT_SCHEMA, []))
    report = run_anomaly_report(spark, out.analytics, out.reports)
    assert report.isEmpty() and len(report.columns) == 20


def test_nightly_run_applies_settings(spark, raw_dir, out, tmp_path):
    extra_toml = "[targets]\non_time_pct = 0\n[thresholds]\nprice_tolerance = 0.2\n"
    counts = run_nightly(
        spark, _write_settings_file(tmp_path, out, raw_dir, extra_toml)
    ).first()
    report = _read_csv_rows(tmp_path / "reports/anomaly_report")
    expected_levels = ["HIGH"] * counts.high_findings + [
        "MEDIUM"
    ] * counts.medium_findings
    assert [row["risk_level"] for row in report] == expected_levels
    assert "Invoice Price Deviation > 20%" in {row["anomaly_type"] for row in report}
    assert _read_csv_rows(tmp_path / "reports/kpi_grades")[0]["grade"] == "good"
    (log_file,) = tmp_path.glob("logs/*.log")
    assert (
        f"{counts.total_findings} findings: {counts.high_findings} HIGH"
        in log_file.read_text()
    )
    n_maverick = sum(row["anomaly_type"].startswith("Maverick") for row in report)
    assert f"maverick_orders: {n_maverick} found" in log_file.read_text()


def test_standalone_anomaly_job_reads_thresholds_from_nightly_settings(
    spark, out, tmp_path, capsys
):
    fact = make_df(spark, FACT_SCHEMA, [{"netwr": 100, "inv_amount": 102}])
    Layer(spark, out.analytics).write("rollup_fact", fact)
    settings_path = _write_settings_file(
        tmp_path, out, "unused", "[thresholds]\nprice_tolerance = 0.01\n"
    )
    folder_args = ["--analytics", out.analytics, "--reports", out.reports]
    assert cli.main(["anomalies", *folder_args, "--limits-from", settings_path]) == 0
    assert "Invoice Price Deviation > 1%" in capsys.readouterr().out


def test_controls_read_approval_limit_per_profile_from_settings(
    spark, out, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "spendtrail")
    orders = [
        {"ebeln": number, "lifnr": "v", "bedat": day(0), "netwr": 40}
        for number in "123"
    ]
    Layer(spark, out.analytics).write(
        "rollup_fact", make_df(spark, FACT_SCHEMA, orders)
    )
    limits_toml = (
        "[thresholds]\napproval_limit = 120\n[profiles.lax]\napproval_limit = 120.01\n"
    )
    counts = run_controls(
        spark, _write_settings_file(tmp_path, out, "unused", limits_toml)
    )
    split_counts = counts.filter("check_name = 'split_orders'")
    assert values(split_counts, "profile", "n_findings", "n_vendors") == [
        ("default", 1, 1),
        ("lax", 0, 0),
    ]
    assert "Profile lax, maverick_orders: 3 findings" in caplog.text


def test_nightly_run_fails_when_order_extract_is_missing(spark, odd_dir, out, tmp_path):
    write_extract_csv(
        tmp_path / "raw",
        "invoice_extract",
        raw_extracts(spark, odd_dir)["invoice_extract"],
    )
    settings_path = _write_settings_file(tmp_path, out, str(tmp_path / "raw"))
    assert cli.main(["nightly", "--settings", settings_path]) == 1
    (log_file,) = tmp_path.glob("logs/*.log")
    assert "has no order_extract" in log_file.read_text()
    assert not (tmp_path / "cleansed").exists() and not (tmp_path / "reports").exists()


def test_etl_loads_output_of_extract_command(spark, odd_dir, out, tmp_path, capsys):
    raw_args = ["--raw", str(tmp_path / "raw")]
    assert cli.main(["extract", "--tables", odd_dir, *raw_args]) == 0
    assert (
        cli.main(
            ["etl", *raw_args, "--cleansed", out.cleansed, "--analytics", out.analytics]
        )
        == 0
    )
    assert "top_vendor_name" in capsys.readouterr().out
    assert all(
        values(etl.compute_layer_totals(spark, out.cleansed, out.analytics), "n_rows")
    )


def test_quarantined_rows_preserve_raw_values(spark, odd_dir, tmp_path):
    cleansing.rejected_rows(spark, odd_dir, str(tmp_path))
    raw_df = raw_extracts(spark, odd_dir)["order_extract"]
    quarantined_df = spark.read.parquet(str(tmp_path / "order_extract")).select(
        *raw_df.columns
    )
    assert_dataframes_equal(
        quarantined_df, raw_df.join(quarantined_df, "row_no", "left_semi")
    )
