"""Tests for broadcast and collect size limits, and for the worker memory allocator."""

from unittest.mock import patch

import pyarrow as pa
import pytest

from spendtrail.llm import runtime
from spendtrail.llm.decontamination import drop_contaminated
from tests.llm.samples import documents, table
from tests.support import CLUSTER_LIKE_CONF, get_final_plan, sql_settings, values


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "is_broadcast"),
    [(100, 10**6, True), (99, 10**6, False), (100, 200, False)],
)
def test_lookup_is_broadcast_only_within_row_and_byte_limits(
    spark, max_rows, max_bytes, is_broadcast
):
    byte_limit_patch = patch.object(runtime, "MAX_BROADCAST_BYTES", max_bytes)
    with sql_settings(spark, CLUSTER_LIKE_CONF), byte_limit_patch:
        joined = spark.range(500).join(
            runtime.lookup_table(spark.range(100), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined)) == is_broadcast


def test_decontamination_returns_same_rows_without_broadcast(spark):
    docs = documents(spark, ["clean", *["one common passage"] * 300, "common one"])
    items = table(spark, "item_id long, text string", [(1, "common passage")])
    with sql_settings(spark, CLUSTER_LIKE_CONF), patch.object(
        runtime, "MAX_BROADCAST_BYTES", 0
    ):
        assert sorted(values(drop_contaminated(docs, items), "doc_id")) == [0, 301]


@pytest.mark.parametrize(
    ("own", "allocator"),
    [({}, "system"), ({"ARROW_DEFAULT_MEMORY_POOL": "mimalloc"}, "mimalloc")],
)
def test_workers_use_system_allocator_unless_overridden(spark, own, allocator):
    def report_allocator(batches):
        for _ in batches:
            yield pa.record_batch(
                {"allocator": [pa.default_memory_pool().backend_name]}
            )

    with patch.dict(spark.sparkContext.environment, own, clear=True):
        result = (
            runtime.apply_corpus_defaults(spark)
            .range(1)
            .mapInArrow(report_allocator, "allocator string")
        )
        assert values(result, "allocator") == [allocator]


def test_collect_most_frequent_respects_limit_without_splitting_ties(spark):
    word_counts = table(spark, "word string, n long", zip("abcde", [1, 9, 4, 4, 2]))
    for max_rows, words in {2: "b", 3: "bcd", 9: "abcde"}.items():
        assert [
            row.word
            for row in runtime.collect_most_frequent(word_counts, "n", max_rows)
        ] == list(words)
