"""Process variant analysis for purchase orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.numbers import percent
from spendtrail.operators.documents import (
    get_invoice_lines,
    get_active_orders,
    get_order_receipts,
)
from spendtrail.operators.rollup import aggregate_order_totals
from spendtrail.primitives.frames import union_by_name
from spendtrail.sources.tables import Tables

# Requisition, order, goods receipt and invoice. List order breaks ties between same-day steps.
STEPS = ["PR", "PO", "GR", "IV"]


def compute_process_variants(tables: Tables) -> DataFrame:
    """Compute the count and end-to-end duration of active, dated orders per step sequence.

    Each step counts once, on its earliest date.
    """
    documents = union_by_name(
        [
            tables["eban"].selectExpr("ebeln", "badat AS PR"),
            get_order_receipts(tables).selectExpr("ebeln", "budat AS GR"),
            get_invoice_lines(tables).selectExpr("ebeln", "budat AS IV"),
        ]
    )
    orders = get_active_orders(tables).selectExpr("ebeln", "bedat AS PO").dropna()
    steps_sql = ", ".join(
        f"struct({step} AS day, {rank} AS rank, IF({step} IS NULL, NULL, '{step}') AS step)"
        for rank, step in enumerate(STEPS)
    )
    duration_days = F.datediff(F.greatest(*STEPS), F.least(*STEPS))
    # The unpartitioned window is safe because four steps yield at most 49 variants.
    # The median only stores one counter per distinct duration.
    total_orders = F.sum("n_orders").over(Window.partitionBy())
    return (
        orders.join(aggregate_order_totals(documents), "ebeln", "left")
        .groupBy(
            F.expr(f"concat_ws('>', sort_array(array({steps_sql})).step)").alias(
                "variant"
            )
        )
        .agg(
            F.count("*").alias("n_orders"),
            F.avg(duration_days).alias("avg_days"),
            F.median(duration_days).alias("median_days"),
        )
        .select(
            "variant",
            "n_orders",
            percent("n_orders", total_orders).alias("order_pct"),
            "avg_days",
            "median_days",
        )
    )
