"""Jobs that export the staging tables as flat extracts or as a scoped subset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.codes import is_set
from spendtrail.functions.dates import months_before
from spendtrail.functions.numbers import money_total
from spendtrail.operators.documents import INVOICE_KEY, ITEM_KEY
from spendtrail.operators.flattening import build_flat_extracts
from spendtrail.primitives.frames import union_by_name
from spendtrail.primitives.keyed import filter_by_keys
from spendtrail.session import entry_point
from spendtrail.settings import Scope
from spendtrail.sources.layers import Layer
from spendtrail.sources.schemas import STAGING_TABLES
from spendtrail.sources.tables import Tables


@entry_point
def run_extraction(spark: SparkSession, tables: Tables, raw_dir: str) -> DataFrame:
    """Write the four CSV extracts that the ETL job loads, and return their control totals.

    Totals are computed from the written files. ``n_flagged`` counts deleted order lines, on-time
    receipts and blocked invoice lines.
    """
    extracts = Layer(spark, raw_dir, "csv").store_all(build_flat_extracts(tables))
    control_columns = {
        "order_extract": ("netwr", is_set("loekz")),
        "receipt_extract": ("dmbtr", "on_time"),
        "invoice_extract": ("dmbtr", "is_blocked"),
    }

    def compute_totals(name: str) -> DataFrame:
        agg_exprs = [F.lit(name).alias("extract_name"), F.count("*").alias("n_rows")]
        if name in control_columns:
            amount_col, flag_col = control_columns[name]
            agg_exprs.append(money_total(amount_col).alias("total_amount"))
            agg_exprs.append(F.count_if(flag_col).alias("n_flagged"))
        return extracts[name].agg(*agg_exprs)

    return union_by_name(map(compute_totals, extracts))


def _filter_referenced_rows(
    df: DataFrame, key: list[str], *referencing_dfs: DataFrame
) -> DataFrame:
    return filter_by_keys(
        df, union_by_name(table.select(*key) for table in referencing_dfs).dropna(), key
    )


def scope_tables(
    spark: SparkSession, tables: Tables, scope: Scope, output_dir: str
) -> dict[str, DataFrame]:
    """Write the in-scope order items with their documents and master data, including deleted rows.

    Each step joins against the stored output of the previous step, so Spark knows its size.
    """
    layer = Layer(spark, output_dir)

    def write_tables(outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        stored_tables = layer.store_all(
            {f"{name}.parquet": df for name, df in outputs.items()}
        )
        return dict(zip(outputs, stored_tables.values()))

    headers = tables["ekko"].filter(
        (F.col("bukrs") == scope.company)
        & (F.col("ekorg") == scope.purchasing_org)
        & (F.col("bedat") >= months_before(scope.as_of, scope.months))
    )
    plant_items = tables["ekpo"].filter(F.col("werks") == scope.plant)
    scoped = write_tables({"ekpo": plant_items.join(headers, "ebeln", "left_semi")})
    items = scoped["ekpo"]
    scoped |= write_tables(
        {
            "ekko": _filter_referenced_rows(headers, ["ebeln"], items),
            "mara": _filter_referenced_rows(tables["mara"], ["matnr"], items),
            "eban": _filter_referenced_rows(tables["eban"], ITEM_KEY, items),
            "mseg": _filter_referenced_rows(tables["mseg"], ITEM_KEY, items),
            "rseg": _filter_referenced_rows(tables["rseg"], ITEM_KEY, items),
        }
    )
    scoped |= write_tables(
        {"rbkp": _filter_referenced_rows(tables["rbkp"], INVOICE_KEY, scoped["rseg"])}
    )
    scoped |= write_tables(
        {
            "lfa1": _filter_referenced_rows(
                tables["lfa1"], ["lifnr"], scoped["ekko"], scoped["rbkp"]
            )
        }
    )
    return scoped


def list_keys(tables: Tables) -> DataFrame:
    """Return the table name and up to three key columns, as strings, for every staging row."""

    def select_keys(name: str) -> DataFrame:
        key_parts = [*STAGING_TABLES[name].key, "NULL", "NULL"][:3]
        key_exprs = (
            f"string({part}) AS key_{n}" for n, part in enumerate(key_parts, start=1)
        )
        return tables[name].selectExpr(f"'{name}' AS table_name", *key_exprs)

    return union_by_name(map(select_keys, tables))
