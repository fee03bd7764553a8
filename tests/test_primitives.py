"""Tests that the primitives match brute-force results and spread hot keys across tasks."""

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendtrail.primitives.frames import create_local_df
from spendtrail.primitives.graphs import find_chain_roots, connected_components
from spendtrail.primitives.keyed import (
    get_first_per_key,
    filter_by_keys,
    build_range_filter,
    null_safe_join,
    skew_join,
)
from spendtrail.primitives.ordered import (
    with_count_below,
    with_previous,
    with_running_totals,
)
from spendtrail.primitives.quantiles import exact_quantiles
from spendtrail.storage import materialize
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_dataframes_equal,
    day,
    get_final_plan,
    make_df,
    sql_settings,
    values,
)

N_ROWS = 20_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed rows: half share one key, a sixth have a null key. Days repeat; values may be null."""
    return spark.range(N_ROWS, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 <> 0 THEN id % 997 END AS key",
        "nullif(pmod(hash(id), 3), 0) AS day",
        "nullif(pmod(hash(id, 1), 50), 7) AS value",
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_with_previous_matches_window_lag(lopsided, key):
    window = Window.partitionBy(*key).orderBy("day", "id")
    assert_dataframes_equal(
        with_previous(lopsided, key, ["day", "id"], ["id", "value"]),
        lopsided.withColumns(
            {f"previous_{c}": F.lag(c).over(window) for c in ("id", "value")}
        ),
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_running_totals_match_window_aggregates(lopsided, key):
    order_by = ["day", -F.col("id")]
    window = Window.partitionBy(*key).orderBy(*order_by)
    expected = {
        "n": F.count("*").over(window),
        "sum": F.zeroifnull(F.sum("value").over(window)),
    }
    assert_dataframes_equal(
        with_running_totals(lopsided, key, order_by, {"n": F.lit(1), "sum": "value"}),
        lopsided.withColumns(expected),
    )


def test_running_totals_spread_hot_key_across_partitions(spark, lopsided):
    with sql_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        numbered_df = with_running_totals(lopsided, ["key"], ["id"], {"n": F.lit(1)})
        partition_sizes = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.expr("count_if(n > 0) AS rows")
        )
        assert max(values(partition_sizes, "rows")) < N_ROWS / 8


def test_running_totals_support_large_shuffle_partition_count(spark, lopsided):
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        numbered_df = with_running_totals(lopsided, [], ["id"], {"n": F.lit(1)})
        assert numbered_df.filter("n = id + 1").count() == N_ROWS


def test_deep_binary_search_result_supports_filter_and_join(spark):
    df = spark.range(9).selectExpr("sequence(0L, 7L) AS a", "id AS x")
    result = with_count_below(df, "id", "a", "x", max_length=2**24).filter("id > 5")
    assert sorted(values(result.join(spark.range(8), "id"), "x")) == [6, 7]


def test_binary_search_counts_smaller_elements(spark):
    cases = [
        {"a": list(range(0, 2 * n, 2)), "x": x} for n in range(9) for x in range(-1, 17)
    ]
    df = make_df(spark, "a array<int>, x int", [*cases, {"x": 1}])
    expected = [sum(element < case["x"] for element in case["a"]) for case in cases]
    assert values(with_count_below(df, "n", "a", "x", max_length=8), "n") == [
        *expected,
        0,
    ]


def test_duplicates_are_dropped_before_shuffle(lopsided):
    plan = get_final_plan(get_first_per_key(lopsided, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.parametrize("join", [skew_join, null_safe_join])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_triggers_skew_join_against_aggregate(spark, lopsided, join, how):
    with sql_settings(spark, CLUSTER_LIKE_CONF):
        joined_df = join(lopsided, lopsided.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize("keys", [[5, 11, 11], [5, None], [None], []])
def test_filter_by_keys_returns_matching_rows(spark, lopsided, keys):
    batch_df = make_df(spark, "key bigint", [{"key": key} for key in keys])
    expected = [row.id for row in lopsided.collect() if row.key in keys]
    assert sorted(values(filter_by_keys(lopsided, batch_df, ["key"]), "id")) == expected


def test_batch_key_ranges_are_pushed_down_to_scan(spark, lopsided):
    batch_df = make_df(spark, "key bigint", [{"key": 5}, {"key": 11}, {"key": 90_000}])
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(filter_by_keys(materialize(lopsided), batch_df, ["key"]))
    assert "GreaterThanOrEqual(key,5),LessThanOrEqual(key,11)" in plan
    assert "GreaterThanOrEqual(key,90000),LessThanOrEqual(key,90000)" in plan


def test_range_filter_caps_range_count_and_excludes_widest_gaps(spark):
    history_df = materialize(
        spark.range(1_000_000, 2_000_000, 500).selectExpr("string(id) AS key")
    )
    batch_df = history_df.filter(
        "int(key) % 4000 = 0 AND key NOT BETWEEN '1200001' AND '1799999'"
    )
    filtered_df = history_df.filter(build_range_filter(batch_df, "key"))
    plan = get_final_plan(filtered_df.distinct())
    assert (
        next(line for line in plan.splitlines() if " Filter " in line).count(">=") <= 8
    )
    assert set(values(batch_df, "key")) <= set(values(filtered_df, "key"))
    assert filtered_df.filter("key BETWEEN '1200001' AND '1799999'").isEmpty()


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("bigint", [n * 70_001 for n in range(-40, 40)]),
        ("date", [day(n * n) for n in range(80)]),
        (
            "string",
            [str(3**n) for n in range(60)] + ["", " 7", "-5", "007", "1.5", "A-1", "é"],
        ),
    ],
)
def test_filter_by_keys_retains_sparse_irregular_and_duplicate_keys(spark, kind, keys):
    def make_keys_df(key_values):
        return make_df(
            spark, f"key {kind}", [{"key": key} for key in [None, *key_values] * 2]
        )

    for batch_df in (make_keys_df(keys[::2]), make_keys_df(keys[1::2])):
        assert_dataframes_equal(
            filter_by_keys(make_keys_df(keys), batch_df, ["key"]), batch_df
        )


@pytest.mark.parametrize("n", [2, 5, 3000])
def test_quartiles_are_exact(spark, n):
    rng = random.Random(n)
    amounts = [
        Decimal(rng.choice([100, rng.randint(-(10**6), 10**6)])) / 100 for _ in range(n)
    ]
    df = make_df(spark, "x decimal(13,2)", [{"x": x} for x in [*amounts, None]])
    quartiles = exact_quantiles(df, "x", [Decimal(k) / 4 for k in (1, 2, 3)])
    assert quartiles == statistics.quantiles(amounts, n=4, method="inclusive")


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)),
        (9000, 9000),
    ]
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    labels = connected_components(create_local_df(spark, "a int, b int", edges))
    assert sorted(values(labels)) == sorted(
        (node, min(members)) for node, members in components.items()
    )


def test_find_chain_roots_handles_deep_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 260)}
    parents |= {300: 128, 400: 400, 500: 501, 501: 502, 502: 500}
    parents |= {node: node - 1 for node in range(503, 900)}
    edges_df = create_local_df(spark, "node int, parent int", parents.items())
    expected = dict.fromkeys(parents, (None, None))
    expected |= {node: (0, node) for node in range(1, 260)} | {300: (0, 129)}
    assert {
        node: (root, depth) for node, root, depth in values(find_chain_roots(edges_df))
    } == expected
