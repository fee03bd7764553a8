"""Tables that merge extracts incrementally, keeping either the first or the latest row per key."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.operators.cleansing import ORDER_RULE, CleansingRule
from spendtrail.primitives.frames import union_by_name
from spendtrail.primitives.keyed import get_first_per_key, null_safe_join
from spendtrail.session import apply_defaults
from spendtrail.sources.journal import IS_ABSENT, LOAD_NO, Journal, KeyedTable
from spendtrail.sources.schemas import ORDERS
from spendtrail.storage import materialize, scratch_scope

log = logging.getLogger(__name__)


class CleansedTable:
    """An append-only cleansed table that keeps the first row per key across loads.

    Each load is cleansed with the given rule. If a key's first row is invalid, the key is recorded
    and permanently excluded. Rejected rows are stored separately, partitioned by ``outcome``.
    """

    def __init__(self, spark: SparkSession, folder: str, rule: CleansingRule):
        self._rule = rule
        schema = rule.schema(spark).add("outcome", "string")
        self._journal = Journal(
            apply_defaults(spark), folder, schema, ranged_by=rule.key[0]
        )

    def merge(self, load_no: int, df: DataFrame) -> None:
        """Merge typed extract rows. Load numbers must increase; existing loads are skipped."""
        journal, rule = self._journal, self._rule
        if journal.latest(before=load_no + 1) == load_no:
            log.info("Load %d is already in %s and is skipped", load_no, journal.folder)
            return
        with scratch_scope(journal.spark):
            batch_df = materialize(df, journal.spark)
            existing_df = journal.read(near=batch_df).filter(
                "outcome IN ('kept', 'not_positive')"
            )
            new_df = null_safe_join(
                rule.first_rows(batch_df), existing_df, rule.key, "left_anti"
            )
            dropped_df = batch_df.join(new_df.select("row_no"), "row_no", "left_anti")
            validation_outcome = F.when(rule.is_valid(), "kept").otherwise(
                "not_positive"
            )
            drop_reason = F.when(rule.is_deleted(), "deleted").otherwise("repeated")
            outcome_dfs = [
                rule.finish(new_df).withColumn("outcome", validation_outcome),
                dropped_df.withColumn("outcome", drop_reason),
            ]
            journal.write(load_no, union_by_name(outcome_dfs), apart_by="outcome")

    def rows(self) -> DataFrame:
        """Return the cleansed rows, each with the ``load_no`` that inserted it."""
        return self._journal.read().filter("outcome = 'kept'").drop("outcome")

    def rejected(self) -> DataFrame:
        """Return the rejected rows, whose ``outcome`` is deleted, repeated or not_positive."""
        return self._journal.read().filter("outcome <> 'kept'")


class OrderLines:
    """The current state of each order line: the row with the highest ``row_no``, unless deleted.

    Unlike in cleansing, corrections overwrite earlier rows, and quantity and price are not
    validated. Deletes are kept as tombstones, so loads are idempotent and can arrive in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = apply_defaults(spark)
        self._lines = KeyedTable(
            spark, f"{folder}/lines", ORDERS.arrival_schema, ORDERS.key
        )
        self._set_aside = Journal(
            spark, f"{folder}/no_order_number", ORDERS.arrival_schema
        )

    def apply(self, df: DataFrame) -> None:
        """Apply a batch of typed order rows as inserts, updates and deletes."""
        load_no = self._lines.next_load_no()
        self._set_aside.write(load_no, df.filter("ebeln IS NULL"))
        latest_df = get_first_per_key(
            df.filter("ebeln IS NOT NULL"), ORDERS.key, [F.desc("row_no")]
        )
        with scratch_scope(self._spark):
            joined_df = self._lines.beside_stored(latest_df, load_no)
            changes_df = joined_df.filter(
                "stored.row_no IS NULL OR row_no > stored.row_no"
            )
            self._lines.upsert(
                load_no, changes_df.withColumn(IS_ABSENT, ORDER_RULE.is_deleted())
            )

    def rows(self) -> DataFrame:
        """Return one row per non-deleted order line."""
        return self._lines.read()

    def without_order_number(self) -> DataFrame:
        """Return the distinct rows rejected for having a null order number."""
        return self._set_aside.read().drop(LOAD_NO).distinct()
