"""Validate copied goods document headers and audit them against their movement lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.quality import exceeds_max_length
from spendtrail.primitives.frames import union_by_name
from spendtrail.primitives.keyed import get_first_per_key
from spendtrail.sources.schemas import GOODS_DOCUMENTS

_KEY = GOODS_DOCUMENTS.key


def with_rejection_reason(headers: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for each document's first valid row by ``row_no``."""
    has_null_key = F.isnull("mblnr") | F.isnull("mjahr")
    violation = F.when(has_null_key, "null_key").when(
        exceeds_max_length(GOODS_DOCUMENTS), "too_long"
    )
    first_valid = get_first_per_key(
        headers.filter(violation.isNull()), _KEY, ["row_no"]
    )
    flagged = headers.join(
        first_valid.selectExpr("row_no", "true AS is_first"), "row_no", "left"
    )
    reason = F.coalesce(violation, F.when(F.isnull("is_first"), "repeated"))
    return flagged.select(*headers.columns, reason.alias("reason"))


def audit_goods_headers(
    loaded: DataFrame, rejected: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile goods document headers with their movement lines.

    Returns the header fields, row counts and a ``verdict`` for each document found in any input.
    """
    tagged_inputs = [
        loaded.withColumn("has_header", F.lit(True)),
        rejected.selectExpr(*_KEY, "true AS is_rejected"),
        lines.selectExpr(*_KEY, "true AS is_line", "budat AS line_date"),
    ]
    return (
        union_by_name(tagged_inputs)
        .dropna(subset=_KEY)
        .groupBy(*_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("has_header", "bldat", "budat", "usnam")
            ),
            F.count("is_rejected").alias("n_rejected"),
            F.count("is_line").alias("n_lines"),
            F.min("line_date").alias("earliest"),
            F.max("line_date").alias("latest"),
        )
        .selectExpr(
            *GOODS_DOCUMENTS.columns,
            "datediff(budat, bldat) AS posting_lag_days",
            "n_rejected",
            "n_lines",
            """CASE
                WHEN has_header IS NULL THEN 'no_header'
                WHEN n_lines = 0 THEN 'no_lines'
                WHEN budat IS NULL THEN 'undated'
                WHEN earliest <> budat OR latest <> budat THEN 'date_differs'
                ELSE 'ok'
            END AS verdict""",
        )
    )
