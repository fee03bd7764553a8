"""Test the per-task row counts and shuffle volume of the data quality checks."""

from spendtrail.operators import quality
from spendtrail.operators.cleansing import REQUISITION_RULE
from spendtrail.primitives.frames import conform_to_schema
from spendtrail.sources.schemas import LAYOUTS
from tests.support import CLUSTER_LIKE_CONF, sql_settings, get_completed_stages, values


def test_key_audit_distributes_large_table_across_tasks(spark):
    hashed_df = spark.range(600_001).selectExpr("md5(string(id % 600000)) AS key")
    keys_df = hashed_df.selectExpr(
        "left(key, 10) AS belnr", "right(key, 4) AS buzei", "2025 AS gjahr"
    )
    tables = {"rseg": conform_to_schema(keys_df, LAYOUTS["rseg"].schema)}
    size_conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    actual = []
    # With eleven other tables, a table's share of parallelism is too small to limit AQE coalescing.
    settings = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        size_conf_key: "64MB",
    }
    with sql_settings(spark, settings):
        stages = get_completed_stages(
            spark, lambda: actual.extend(quality.audit_keys(tables).collect())
        )
        assert spark.conf.get(size_conf_key) == "64MB"
    assert [(row.rule, row.n_rows) for row in actual] == [("repeated_key", 2)]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= 300_001
    )


def test_quarantine_does_not_shuffle_valid_row_payloads(spark):
    n_rows, text_bytes, actual = 10_000, 512, []
    column_exprs = dict.fromkeys(REQUISITION_RULE.layout.columns, "string(NULL)") | {
        "banfn": f"string(nullif(id % {n_rows - 3}, 0))",
        "txz01": "concat_ws('', transform(sequence(1, 4), n -> sha2(concat(id, '/', n), 512)))",
        "menge": "IF(id = 7, '?', '1')",
    }
    raw_df = spark.range(n_rows).selectExpr(
        "id AS row_no",
        "DATE '2025-01-01' AS extracted_on",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )

    def collect_rejected_rows():
        rejected_df = quality.find_rejected_rows(raw_df, REQUISITION_RULE)
        actual.extend(values(rejected_df, "row_no", "reason", "first_row_no", "txz01"))

    with sql_settings(spark, CLUSTER_LIKE_CONF):
        stages = get_completed_stages(spark, collect_rejected_rows)
    duplicates = [(n_rows - 3 + n, "repeated", n) for n in range(3)]
    assert sorted(row[:3] for row in actual) == [
        (7, "unreadable_field", None),
        *duplicates,
    ]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < n_rows * text_bytes / 5
