"""Data quality checks: control totals, malformed fields, key violations and orphan records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendtrail.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    zero_if_null,
    percent,
    percent_true,
)
from spendtrail.functions.parsing import build_parse_sql, build_is_malformed_sql
from spendtrail.operators.cleansing import (
    CleansingRule,
    find_duplicate_keys,
    with_first_row_no,
)
from spendtrail.primitives.frames import create_local_df, union_by_name
from spendtrail.primitives.keyed import hint_shuffle_join, with_may_match
from spendtrail.session import merging_partitions_up_to
from spendtrail.sources.schemas import (
    EXTRACTS,
    INVOICES,
    LAYOUTS,
    FOREIGN_KEYS,
    TableLayout,
)
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize

# Nearly all keys are distinct, so counting them takes over 10x their shuffle size in memory.
_KEY_BYTES_PER_TASK = 4 << 20


def compute_control_totals(
    tables: Tables,
    control_columns: Mapping[str, str],
    label_column: str,
    total_type: str = MONEY_TOTAL,
) -> DataFrame:
    """Return each table's name (in ``label_column``), row count and control column sum."""
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS {label_column}",
            "count(*) AS n_rows",
            f"CAST(coalesce(sum({control_columns[name]}), 0) AS {total_type}) AS control_total",
        )
        for name, df in tables.items()
    )


def _compute_metrics(extract_name: str, df: DataFrame, **metrics: Column) -> DataFrame:
    totals = df.agg(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    return totals.unpivot(
        F.lit(extract_name).alias("extract_name"), list(metrics), "metric", "value"
    )


def _compute_invoice_metrics(invoices: DataFrame) -> DataFrame:
    key_counts = invoices.groupBy(*INVOICES.key).agg(
        F.count("*").alias("n"),
        F.count_if("is_blocked").alias("n_blocked"),
        F.count("is_blocked").alias("n_known"),
    )
    return _compute_metrics(
        INVOICES.name,
        key_counts,
        n_rows=zero_if_null(F.sum("n")),
        blocked_pct=percent(F.sum("n_blocked"), F.sum("n_known")),
        repeated_invoices=zero_if_null(F.sum("n")) - F.count("*"),
    )


def profile_extracts(extracts: Tables) -> DataFrame:
    """Compute control totals for the typed extracts before cleansing, one row per metric."""
    extra_metrics = {
        "order_extract": {"total_spend": money_total("netwr")},
        "receipt_extract": {"on_time_pct": percent_true("on_time")},
    }
    return union_by_name(
        (
            _compute_invoice_metrics(df)
            if name == INVOICES.name
            else _compute_metrics(
                name, df, n_rows=F.count("*"), **extra_metrics.get(name, {})
            )
        )
        for name, df in extracts.items()
    )


def _unpivot_fields(raw_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Unpivot to one row per field: column name, non-empty flag and parsed value as a string."""
    fields_sql = ", ".join(
        f"'{field.name}', {field.name} <> '', CAST({build_parse_sql(field)} AS string)"
        for field in layout.schema
    )
    return raw_df.selectExpr(
        f"stack({len(layout.columns)}, {fields_sql}) AS (column_name, filled, value)"
    )


def profile_columns(raw_extracts: Tables) -> DataFrame:
    """Count total, empty, malformed and distinct values for each column of each raw extract."""
    value_counts = union_by_name(
        _unpivot_fields(raw_df, EXTRACTS[name])
        .groupBy("column_name", "filled", "value")
        .count()
        .withColumn("extract_name", F.lit(name))
        for name, raw_df in raw_extracts.items()
    )
    # Add zero counts so that the columns of an empty extract still appear in the profile.
    zero_counts = create_local_df(
        value_counts.sparkSession,
        "extract_name string, column_name string, count bigint",
        [
            (name, column, 0)
            for name in raw_extracts
            for column in EXTRACTS[name].columns
        ],
    )
    return (
        union_by_name([value_counts, zero_counts])
        .groupBy("extract_name", "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(filled, 0, count)) AS n_empty"),
            F.expr("sum(IF(filled AND value IS NULL, count, 0)) AS n_unreadable"),
            F.expr("count(value) AS n_distinct"),
        )
    )


def find_rejected_rows(raw_df: DataFrame, rule: CleansingRule) -> DataFrame:
    """Return the raw rows that cleansing drops or cannot fully parse, with the rejection reason.

    Raw values are preserved so that a row can be corrected and resubmitted. They are shuffled only
    for rows that fail a row-level check or may have a duplicate key.
    """
    schema = rule.layout.schema
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    malformed_columns_sql = ", ".join(
        f"IF({build_is_malformed_sql(field)}, '{field.name}', NULL)"
        for field in sorted(non_string_fields, key=lambda field: field.name)
    )
    rule_columns = [*rule.key, *rule.positive, *filter(None, [rule.deletion_flag])]
    parsed_df = raw_df.selectExpr(
        "row_no",
        f"struct(extracted_on, {', '.join(schema.names)}) AS delivered",
        f"concat_ws(',', {malformed_columns_sql}) AS unreadable",
        *(f"{build_parse_sql(schema[name])} AS {name}" for name in rule_columns),
    )
    has_malformed_field = F.col("unreadable") != ""
    reason = (
        F.when(rule.is_deleted(), "deleted")
        .when(F.col("first_row_no").isNotNull(), "repeated")
        .when(~rule.is_valid(), "not_positive")
        .when(has_malformed_field, "unreadable_field")
    )
    duplicate_keys = materialize(find_duplicate_keys(parsed_df, rule))
    reject_candidates = with_may_match(parsed_df, duplicate_keys, rule.key).filter(
        F.col("may_match") | rule.is_deleted() | ~rule.is_valid() | has_malformed_field
    )
    return (
        with_first_row_no(reject_candidates, rule, hint_shuffle_join(duplicate_keys))
        .select(
            F.lit(rule.layout.name).alias("extract_name"),
            "row_no",
            reason.alias("reason"),
            "first_row_no",
            F.when(has_malformed_field, F.col("unreadable")).alias(
                "unreadable_columns"
            ),
            "delivered.*",
        )
        .filter("reason IS NOT NULL")
    )


def _find_key_violations(df: DataFrame, layout: TableLayout) -> DataFrame:
    has_null_sql = " OR ".join(f"{name} IS NULL" for name in layout.key)
    key_values_sql = ", ".join(f"coalesce(string({name}), '')" for name in layout.key)
    return (
        df.groupBy(*layout.key)
        .count()
        .filter(f"count > 1 OR {has_null_sql}")
        .selectExpr(
            f"'{layout.name}' AS table_name",
            f"IF({has_null_sql}, 'null_key', 'repeated_key') AS rule",
            "string(NULL) AS column_name",
            f"concat_ws('/', {key_values_sql}) AS value",
            "count AS n_rows",
        )
    )


def _find_length_violations(df: DataFrame, layout: TableLayout) -> DataFrame:
    fields_sql = ", ".join(
        f"'{name}', {name}, {width}" for name, width in layout.widths.items()
    )
    return (
        df.filter(exceeds_max_length(layout))
        .selectExpr(
            f"'{layout.name}' AS table_name",
            "'too_long' AS rule",
            f"stack({len(layout.widths)}, {fields_sql}) AS (column_name, value, width)",
        )
        .filter("length(value) > width")
    )


def exceeds_max_length(layout: TableLayout) -> Column:
    """Return whether any string column exceeds its declared width in code points; never null."""
    too_long_sql = " OR ".join(
        f"length({name}) > {width}" for name, width in layout.widths.items()
    )
    return F.expr(f"coalesce({too_long_sql}, false)")


def audit_keys(tables: Tables) -> DataFrame:
    """Report null keys, duplicate keys and length violations in staging tables and typed extracts.

    Files do not enforce constraints, so this reports the values a database would have rejected.
    """
    tables_with_layouts = [(df, LAYOUTS[name]) for name, df in tables.items()]
    length_violations = (
        union_by_name(
            _find_length_violations(df, layout) for df, layout in tables_with_layouts
        )
        .groupBy("table_name", "rule", "column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    key_violations = union_by_name(
        _find_key_violations(df, layout) for df, layout in tables_with_layouts
    )
    with merging_partitions_up_to(key_violations.sparkSession, _KEY_BYTES_PER_TASK):
        return union_by_name([materialize(key_violations), length_violations])


def _find_orphan_keys(tables: Tables, child: str, parent: str) -> DataFrame:
    key = LAYOUTS[parent].key
    key_1, key_2 = [*key, "NULL"][:2]
    return (
        tables[child]
        .dropna(subset=key)
        .groupBy(*key)
        .count()
        .join(tables[parent], key, "left_anti")
        .selectExpr(
            f"'{child}' AS child_table",
            f"'{parent}' AS parent_table",
            f"string({key_1}) AS key_1",
            f"string({key_2}) AS key_2",
            "count AS n_rows",
        )
    )


def audit_references(tables: Tables) -> DataFrame:
    """Report orphan foreign keys in the given staging tables, ignoring keys that contain a null."""
    return union_by_name(
        _find_orphan_keys(tables, child, parent)
        for child, parent in FOREIGN_KEYS
        if child in tables and parent in tables
    )
