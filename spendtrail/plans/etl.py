"""Main ETL job: build the cleansed and analytics layers from raw CSV extracts."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from spendtrail.operators import kpis
from spendtrail.operators.cleansing import RULES, cleanse_and_count
from spendtrail.operators.quality import compute_control_totals
from spendtrail.operators.rollup import FACT_SCHEMA, rollup_fact
from spendtrail.primitives.frames import run_concurrently, create_local_df
from spendtrail.session import entry_point
from spendtrail.sources.extracts import Delivery
from spendtrail.sources.layers import Layer
from spendtrail.sources.schemas import ORDERS
from spendtrail.sources.tables import Tables

log = logging.getLogger(__name__)

ANALYTICS_SCHEMAS = {
    "rollup_fact": FACT_SCHEMA,
    "vendor_scorecard": kpis.SCORECARD_SCHEMA,
    "spend_by_group": kpis.GROUP_SPEND_SCHEMA,
}
# Control total column for each stored table, summed to detect lost or duplicated rows.
CONTROL_COLUMNS = {
    "clean_orders": "netwr",
    "clean_requisitions": "menge",
    "clean_receipts": "dmbtr",
    "clean_invoices": "dmbtr",
    "rollup_fact": "netwr",
    "vendor_scorecard": "total_spend",
    "spend_by_group": "total_spend",
}
_ROW_COUNT_COLUMNS = [
    "rows_before",
    "rows_deleted",
    "rows_repeated",
    "rows_not_positive",
    "rows_after",
]


def store_cleansed(
    extracts: Tables, layer: Layer, source_digest: str | None = None
) -> DataFrame:
    """Cleanse and write the given typed extracts, reading each only once.

    Returns a row count reconciliation with one row per extract.
    """

    def cleanse_and_write(name: str) -> tuple:
        observation = Observation()
        layer.write(
            RULES[name].table,
            cleanse_and_count(extracts[name], RULES[name], observation),
        )
        counts = observation.get
        rows_before = counts["rows_before"]
        rows_after = counts["rows_after"]
        log.info(
            "%s: %d rows before cleansing, %d after", name, rows_before, rows_after
        )
        return name, *(counts[column] for column in _ROW_COUNT_COLUMNS)

    with layer.rebuilding([RULES[name].table for name in extracts], source_digest):
        row_counts = run_concurrently(layer.spark, cleanse_and_write, extracts)
    schema = ", ".join(
        ["extract_name string", *(f"{column} bigint" for column in _ROW_COUNT_COLUMNS)]
    )
    return create_local_df(layer.spark, schema, row_counts)


def read_cleansed(layer: Layer) -> dict[str, DataFrame]:
    """Read the cleansed tables that exist in the layer, such as ``clean_orders``."""
    return layer.read_all(
        {rule.table: rule.schema(layer.spark) for rule in RULES.values()}
    )


def store_analytics(
    fact: DataFrame, layer: Layer, source_digest: str | None = None
) -> None:
    """Write the rollup fact, then read it back to write the vendor scorecard and group spend."""
    with layer.rebuilding(list(ANALYTICS_SCHEMAS), source_digest):
        # Sort by order date so that readers can use Parquet statistics to skip unneeded months.
        stored_fact = layer.store("rollup_fact", fact.sortWithinPartitions("bedat"))
        layer.store_all(
            {
                "vendor_scorecard": kpis.vendor_scorecard(stored_fact),
                "spend_by_group": kpis.spend_by_group(stored_fact),
            }
        )
    log.info("Stored the analytics layer in %s", layer.folder)


def read_analytics(layer: Layer) -> dict[str, DataFrame]:
    """Read the analytics tables that exist in the layer."""
    return layer.read_all(ANALYTICS_SCHEMAS)


def load_layers(
    raw_dir: str, cleansed: Layer, analytics: Layer, resume: bool = False
) -> None:
    """Build both layers from the raw extracts. Only the order extract is required.

    With ``resume``, skip any layer that was already fully built from the same input files.
    """
    delivery = Delivery(cleansed.spark, raw_dir)
    extracts = delivery.extracts()
    source_digest = delivery.digest()
    if ORDERS.name not in extracts:
        raise FileNotFoundError(
            f"{raw_dir} has no {ORDERS.name}, so no fact can be built"
        )

    def needs_rebuild(layer: Layer) -> bool:
        can_skip = resume and layer.is_built_from(source_digest)
        if can_skip:
            log.info("The layer in %s is complete and is kept", layer.folder)
        return not can_skip

    if needs_rebuild(cleansed):
        store_cleansed(extracts, cleansed, source_digest)
    if needs_rebuild(analytics):
        tables = read_cleansed(cleansed)
        fact = rollup_fact(
            tables["clean_orders"],
            requisitions=tables.get("clean_requisitions"),
            receipts=tables.get("clean_receipts"),
            invoices=tables.get("clean_invoices"),
        )
        store_analytics(fact, analytics, source_digest)


@entry_point
def run_etl(
    spark: SparkSession,
    raw_dir: str,
    cleansed_dir: str,
    analytics_dir: str,
    file_format: str = "parquet",
    resume: bool = False,
) -> DataFrame:
    """Load the raw extracts, overwriting existing layers, and return a one-row summary."""
    analytics = Layer(spark, analytics_dir, file_format)
    load_layers(raw_dir, Layer(spark, cleansed_dir, file_format), analytics, resume)
    tables = read_analytics(analytics)
    return kpis.pipeline_summary(tables["rollup_fact"], tables["vendor_scorecard"])


def compute_layer_totals(
    spark: SparkSession, cleansed_dir: str, analytics_dir: str
) -> DataFrame:
    """Return the row count and control total of each cleansed and analytics table."""
    tables = read_cleansed(Layer(spark, cleansed_dir)) | read_analytics(
        Layer(spark, analytics_dir)
    )
    return compute_control_totals(
        tables, CONTROL_COLUMNS, "table_name", "decimal(24,3)"
    )
