"""Test CLI workflows end to end, with later commands reading the output of earlier ones."""

import pytest

from spendtrail import cli
from spendtrail.sources.tables import raw_extracts
from tests.support import write_extract_csv

# Each workflow maps its commands, in execution order, to a substring expected in stdout.
CLI_WORKFLOWS = {
    "inspect a delivery": {
        "profile --raw {raw}": "n_unreadable",
        "quarantine --raw {raw} --output {out}/quarantine --format csv": "unreadable_field",
    },
    "load incrementally and report": {
        "refresh-fact --raw {raw} --output {out}/fact": "",
        "publish-fact --output {out}/fact --analytics {out}/analytics": "",
        "dashboard --analytics {out}/analytics --reports {out}/reports": "median_pr_to_po",
        "anomalies --analytics {out}/analytics --reports {out}/reports": "Invoice Posted Before GR",
        "track-cases --analytics {out}/analytics --reports {out}/reports --output {out}/cases "
        "--run-no 1": "new",
    },
    "merge loads": {
        "merge-invoices --raw {raw} --output {out}/invoices --load-no 1": "",
        "upsert-orders --raw {raw} --output {out}/lines": "",
        "normalise-orders --raw {raw} --tables {tables} --output {out}/orders": "unknown_vendor",
        "stream monthly-spend --raw {raw} --output {out}/spend": "",
    },
    "work on the staging tables": {
        "scope --tables {tables} --output {out}/plant --company 1100 --purchasing-org B110 "
        "--plant W111 --as-of 2025-12-31": "ekpo",
        "reports --tables {out}/plant --reports {out}/reports": "clearing_backlog",
        "conform --tables {out}/plant --schema plant": "n_defaulted",
        "payables --tables {tables} --output {out}/payables": "unpaid",
        "refresh-kpis --tables {tables} --output {out}/kpis --since 2025-12-01": "2025-12",
        "query monthly_spend --tables {tables} --as-of 2025-12-31 --save-to {out}/saved": "2024-12",
    },
}


@pytest.fixture(scope="module")
def raw_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("raw")
    for name, df in raw_extracts(spark, odd_dir).items():
        write_extract_csv(output_dir, name, df)
    return output_dir


@pytest.mark.parametrize("session", CLI_WORKFLOWS)
def test_workflow_commands_succeed(session, raw_dir, odd_dir, tmp_path, capsys):
    paths = {"raw": raw_dir, "tables": odd_dir, "out": tmp_path}
    for command, expected_output in CLI_WORKFLOWS[session].items():
        assert cli.main([arg.format(**paths) for arg in command.split()]) == 0
        assert expected_output in capsys.readouterr().out


@pytest.mark.parametrize("command", ["upsert-orders", "refresh-fact"])
def test_incremental_loads_require_row_no(spark, tmp_path, command):
    (tmp_path / "order_extract.csv").write_text("ebeln\n1\n")
    with pytest.raises(ValueError, match="needs row_no"):
        cli.main([command, "--raw", str(tmp_path), "--output", str(tmp_path / "table")])
