"""Incremental refresh of the stored fact table and monthly KPIs."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.dates import year_month
from spendtrail.operators.cleansing import RULES
from spendtrail.operators.document_fact import build_weighted_items
from spendtrail.operators.document_kpis import MONTHLY_KPIS_SCHEMA, monthly_kpis
from spendtrail.operators.documents import INVOICE_KEY
from spendtrail.operators.rollup import FACT_KEY, FACT_SCHEMA, rollup_fact
from spendtrail.primitives.frames import (
    run_concurrently,
    create_local_df,
    union_by_name,
)
from spendtrail.primitives.keyed import (
    any_of,
    get_first_per_key,
    build_range_filter,
    null_safe_join,
)
from spendtrail.session import apply_defaults
from spendtrail.sources.journal import IS_ABSENT, KeyedTable
from spendtrail.sources.schemas import (
    INVOICES,
    ORDERS,
    RECEIPTS,
    REQUISITIONS,
    TableLayout,
)
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

DATE_COLUMN_BY_TABLE = {"ekko": "bedat", "mseg": "budat", "rbkp": "budat"}

# Columns the rollup fact needs from each document type.
_ROLLUP_INPUT_COLUMNS = {
    REQUISITIONS.name: ["ebeln", "badat"],
    RECEIPTS.name: ["ebeln", "budat", "menge", "dmbtr"],
    INVOICES.name: ["ebeln", "belnr", "bldat", "dmbtr", "is_blocked"],
}


def _with_change_type(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``previous`` (the key's old row) and ``change_kind`` (inserted, updated or unchanged)."""
    row_struct = f"struct({', '.join(after.columns)})"
    previous_df = before.selectExpr(*key, f"{row_struct} AS previous")
    change_type = f"IF(previous IS NULL, 'inserted', IF(previous = {row_struct}, 'unchanged', 'updated'))"
    return null_safe_join(after, previous_df, key, "left").withColumn(
        "change_kind", F.expr(change_type)
    )


def detect_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each refreshed fact row's lifecycle progress and whether any column changed."""
    return _with_change_type(before, after, FACT_KEY).selectExpr(
        *FACT_KEY,
        "netwr",
        "pr_date",
        "gr_date",
        "gr_qty",
        "inv_date",
        "inv_amount",
        "lifecycle_status",
        "previous.lifecycle_status AS previous_status",
        "change_kind",
    )


def detect_kpi_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the refreshed monthly KPIs, marking each month as inserted, updated or unchanged."""
    return _with_change_type(before, after, ["year_month"]).drop("previous")


def _finish_cleansing(extract_name: str, deduplicated_df: DataFrame) -> DataFrame:
    return RULES[extract_name].finish(deduplicated_df.drop("displaced_ebeln"))


class IncrementalFact:
    """An incrementally maintained cleansed layer and rollup fact that always match a full rebuild.

    A refresh merges the new rows into the cleansed tables, and recomputes the fact only for the
    orders whose cleansed rows changed. The fact is written last, so a refresh that fails before
    that write has no effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = apply_defaults(spark)
        self._fact = KeyedTable(spark, f"{folder}/rollup_fact", FACT_SCHEMA, FACT_KEY)
        # First row per key. Invalid rows are kept as tombstones so they still suppress duplicates.
        self._firsts = {
            name: KeyedTable(
                spark,
                f"{folder}/{rule.table}",
                rule.layout.arrival_schema.add("displaced_ebeln", "string"),
                rule.key,
            )
            for name, rule in RULES.items()
        }

    def rows(self) -> DataFrame:
        """Return a snapshot of the current fact table, unaffected by later refreshes."""
        return self._fact.read()

    def cleansed(self, extract_name: str) -> DataFrame:
        """Return an extract's cleansed table as of the last completed refresh."""
        return _finish_cleansing(
            extract_name,
            self._firsts[extract_name].read(before=self._fact.next_load_no()),
        )

    def refresh(self, extracts: Tables) -> None:
        """Merge typed rows from any of the four extracts. Previously loaded rows have no effect."""
        load_no = self._fact.next_load_no()
        with scratch_scope(self._spark):
            run_concurrently(
                self._spark, lambda name: self._merge(name, extracts, load_no), RULES
            )
            self._fact.upsert(load_no, self._restated_rows(load_no))

    def _changes(self, extract_name: str, load_no: int) -> DataFrame:
        return self._firsts[extract_name].changes.load(load_no)

    def _merge(self, extract_name: str, extracts: Tables, load_no: int) -> None:
        """Upsert rows with new keys, and late-arriving rows that precede their key's stored row."""
        rule = RULES[extract_name]
        table = self._firsts[extract_name]
        batch_df = extracts.get(
            extract_name, create_local_df(self._spark, rule.layout.arrival_schema)
        )
        joined_df = table.beside_stored(rule.first_rows(batch_df), load_no)
        changes_df = joined_df.filter("stored.row_no IS NULL OR row_no < stored.row_no")
        metadata_columns = {
            IS_ABSENT: ~rule.is_valid(),
            "displaced_ebeln": F.col("stored.ebeln"),
        }
        table.upsert(load_no, changes_df.withColumns(metadata_columns))

    def _restated_rows(self, load_no: int) -> DataFrame:
        """Recompute fact rows for a load's affected orders, with tombstones for voided lines."""
        orders = materialize(self._affected_orders(load_no)) if load_no > 1 else None
        if orders is not None and orders.isEmpty():
            log.info("Load %d affects no order", load_no)
            return create_local_df(self._spark, FACT_SCHEMA)

        def read_affected_rows(layout: TableLayout) -> DataFrame:
            table = self._firsts[layout.name]
            next_load_no = load_no + 1
            if orders is None:
                return _finish_cleansing(layout.name, table.read(next_load_no))
            columns = _ROLLUP_INPUT_COLUMNS.get(layout.name, ())
            return _finish_cleansing(
                layout.name, table.having(orders, "ebeln", next_load_no, columns)
            )

        inputs = run_concurrently(
            self._spark, read_affected_rows, [ORDERS, REQUISITIONS, RECEIPTS, INVOICES]
        )
        if orders is None:
            # The initial load has no existing fact rows to delete.
            return rollup_fact(*inputs)
        tombstones = self._changes(ORDERS.name, load_no).filter(IS_ABSENT)
        return union_by_name(
            [rollup_fact(*inputs), tombstones.select(*FACT_KEY, IS_ABSENT)]
        )

    def _affected_orders(self, load_no: int) -> DataFrame:
        """Return the distinct order numbers affected by a load.

        Order lines with a null order number count as one order. Other documents with a null order
        number are ignored.
        """
        document_orders = union_by_name(
            self._changes(name, load_no).selectExpr(
                "stack(2, ebeln, displaced_ebeln) AS ebeln"
            )
            for name in RULES
            if name != ORDERS.name
        )
        changed_orders = self._changes(ORDERS.name, load_no).select("ebeln")
        return changed_orders.union(document_orders.dropna()).distinct()


class IncrementalMonthlyKpis:
    """A ``monthly_kpis`` table keyed by month, recomputed for months affected by late documents."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = apply_defaults(spark)
        self._table = KeyedTable(spark, folder, MONTHLY_KPIS_SCHEMA, ["year_month"])

    def rows(self) -> DataFrame:
        """Return a snapshot of the current KPIs, unaffected by later refreshes."""
        return self._table.read()

    def refresh(
        self, tables: Tables, new_rows: Tables | None = None
    ) -> list[str | None]:
        """Recompute the order months affected by ``new_rows``, and return those months.

        Recomputes all months if ``new_rows`` is ``None``. ``tables`` must be the full staging
        tables, including the new rows.
        """
        headers = tables["ekko"]
        month = year_month("bedat")
        if new_rows is None:
            affected_months = headers.select(month).union(
                self.rows().select("year_month")
            )
        else:
            affected_months = headers.join(
                _get_affected_orders(new_rows, tables), "ebeln", "left_semi"
            ).select(month)
        # At most one row per calendar month is collected.
        months = [row[0] for row in affected_months.distinct().collect()]
        # A month whose orders were all deleted gets no new row, so a tombstone removes the old one.
        tombstones = create_local_df(
            self._spark,
            f"year_month string, {IS_ABSENT} boolean",
            [(m, True) for m in months],
        )
        with scratch_scope(self._spark):
            scoped = (
                tables
                if new_rows is None
                else filter_documents_by_months(tables, months)
            )
            items = build_weighted_items(
                scoped, vendor_names=False, material_types=False
            )
            candidates_df = union_by_name([monthly_kpis(items), tombstones])
            changes_df = get_first_per_key(candidates_df, ["year_month"], [IS_ABSENT])
            self._table.upsert(self._table.next_load_no(), changes_df)
        log.info("Restated the KPIs of %d months", len(months))
        return months


def filter_documents_by_months(
    tables: Tables, months: Sequence[str | None]
) -> dict[str, DataFrame]:
    """Return the orders in the given months and their documents. ``None`` selects undated orders.

    Months are pushed down to the order scan as date ranges, and order numbers are pushed down to
    the other scans as key ranges. A semi-join drops the remaining unmatched rows before any window
    function runs. It runs in a separate stage from the later joins, so no task sorts unneeded rows
    from several tables at once.
    """

    def build_month_filter(month: str | None) -> Column:
        start = F.lit(f"{month}-01").try_cast("date")
        return (
            F.col("bedat").between(start, F.last_day(start))
            if month
            else F.isnull("bedat")
        )

    def filter_tables(names: Sequence[str], keys_df: DataFrame) -> dict[str, DataFrame]:
        keys_df, join_key = materialize(keys_df.dropna().distinct()), keys_df.columns
        range_filter = build_range_filter(keys_df, join_key[0])
        return {
            name: null_safe_join(
                tables[name].filter(range_filter), keys_df, join_key, "semi"
            )
            for name in names
        }

    headers = tables["ekko"].filter(
        any_of([build_month_filter(month) for month in months])
    )
    scoped = filter_tables(["eban", "ekpo", "mseg", "rseg"], headers.select("ebeln"))
    return (
        {"ekko": headers}
        | scoped
        | filter_tables(["rbkp"], scoped["rseg"].select(*INVOICE_KEY))
    )


def filter_documents_since(tables: Tables, start_date: date) -> dict[str, DataFrame]:
    """Return orders placed, and goods movements and invoices posted, on or after ``start_date``."""
    return {
        name: tables[name].filter(F.col(date_col) >= start_date)
        for name, date_col in DATE_COLUMN_BY_TABLE.items()
    }


def _get_affected_orders(new_rows: Tables, tables: Tables) -> DataFrame:
    """Return the orders referenced by new rows, resolving invoice headers through their lines."""
    orders = [df.select("ebeln") for df in new_rows.values() if "ebeln" in df.columns]
    if "rbkp" in new_rows:
        invoice_lines = tables["rseg"].join(new_rows["rbkp"], INVOICE_KEY, "left_semi")
        orders.append(invoice_lines.select("ebeln"))
    return union_by_name([tables["ekko"].select("ebeln").limit(0), *orders]).distinct()
