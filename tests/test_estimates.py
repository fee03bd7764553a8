"""Sketches stay within their error bounds, and models beat their baselines on held-out rows."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendtrail.models import risk
from spendtrail.models.material_groups import impute_material_group
from spendtrail.models.outliers import find_multivariate_outliers
from spendtrail.models.segments import segment_vendors
from spendtrail.operators.rollup import CYCLE_MEASURES, FACT_SCHEMA
from spendtrail.queries import estimates
from spendtrail.queries.definitions import load_query_sql
from spendtrail.queries.inputs import TRAINING_CUTOFF
from spendtrail.sources.tables import read_staging_tables
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    data_dir,
    day,
    make_df,
    make_staging_tables,
    values,
)

RISK_CASE_QUERIES = {
    "late_delivery_risk": "late_delivery_cases",
    "invoice_block_risk": "invoice_block_cases",
}


@pytest.fixture(params=["samples", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.1")


def _run_sql(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def _select_fact_columns(folder, columns, condition="true"):
    return _run_sql(
        folder,
        f"SELECT {columns} FROM ({load_query_sql('rollup_fact')}) WHERE {condition}",
    )


def _assert_approx_quantile(value, sorted_values, probability):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= probability * len(sorted_values)
        <= max_rank + tolerance
    )


def _area_under_curve(labels, scores):
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    mean_rank_sum = sum(
        np.searchsorted(negatives, positives, side).mean() for side in ("left", "right")
    )
    return mean_rank_sum / 2 / len(negatives)


def test_quartiles_are_within_tolerance_and_outlier_counts_are_exact(spark, folder):
    groups = defaultdict(list)
    for group, value in _select_fact_columns(
        folder, "matkl, netwr", "netwr NOTNULL ORDER BY netwr"
    ):
        groups[False, group].append(value)
        groups[True, None].append(value)
    for row in estimates.approx_iqr_fences(spark, folder).collect():
        amounts, fence_offset = (
            groups.pop((row.is_total, row.matkl)),
            (row.q3 - row.q1) * 3 / 2,
        )
        _assert_approx_quantile(row.q1, amounts, 0.25)
        _assert_approx_quantile(row.q3, amounts, 0.75)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        outliers = [a for a in amounts if not row.lower_fence <= a <= row.upper_fence]
        assert (row.n_values, row.n_outliers) == (len(amounts), len(outliers))
    assert not groups


def test_cycle_percentiles_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for purchasing_group, *durations in _select_fact_columns(
        folder, f"ekgrp, {', '.join(CYCLE_MEASURES)}"
    ):
        for measure, days in zip(CYCLE_MEASURES, durations):
            if days is not None:
                groups[purchasing_group, measure].append(days)
    for row in estimates.approx_cycle_percentiles(spark, folder).collect():
        days = sorted(groups.pop((row.ekgrp, row.measure)))
        assert (row.n_values, row.min_days, row.max_days) == (
            len(days),
            days[0],
            days[-1],
        )
        for value, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            _assert_approx_quantile(value, days, probability)
    assert not groups


def test_distinct_counts_are_within_tolerance(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in _run_sql(folder, load_query_sql("exact_category_counts"))
    }
    for row in estimates.approx_category_counts(spark, folder).collect():
        n_items, *counts = exact.pop(row[:2])
        assert row.n_items == n_items
        for estimate, count in zip(row[3:], counts, strict=True):
            assert abs(estimate - count) <= (max(3, 0.05 * count) if count else 0)
    assert not exact


@pytest.mark.parametrize("name", RISK_CASE_QUERIES)
def test_risk_models_beat_overall_and_vendor_rate_baselines(spark, name):
    folder = data_dir("sf0.1")
    cases = _run_sql(folder, load_query_sql(RISK_CASE_QUERIES[name]))
    vendor_by_order = {order: vendor for order, vendor, *_ in cases}
    labels_by_vendor = defaultdict(list)
    for _, vendor, *_, label in cases:
        if label is not None:
            labels_by_vendor[vendor].append(label)
    base_rate = np.concatenate(list(labels_by_vendor.values())).mean()
    vendor_rates = {
        vendor: np.mean(history)
        for vendor, history in labels_by_vendor.items()
        if vendor
    }

    scored = getattr(estimates, name)(spark, folder).collect()
    new_cases = [(order, label) for order, _, is_new, label, _ in cases if is_new]
    assert_rows_equal([(row.ebeln, row[-2]) for row in scored], new_cases)
    assert all(0 < row[-1] < 1 for row in scored)
    held_out = [row for row in scored if row[-2] is not None]
    labels, scores = (np.array([row[n] for row in held_out]) for n in (-2, -1))
    vendor_baseline = np.array(
        [vendor_rates.get(vendor_by_order[row.ebeln], base_rate) for row in held_out]
    )
    assert np.mean((scores - labels) ** 2) < np.mean((base_rate - labels) ** 2)
    assert _area_under_curve(labels, scores) > _area_under_curve(
        labels, vendor_baseline
    )


@pytest.mark.parametrize("name", RISK_CASE_QUERIES)
def test_risk_models_ignore_postings_after_training_cutoff(spark, odd_dir, name):
    def predict_risk(tables):
        return {
            row[:-2]: row[-1]
            for row in getattr(risk, name)(tables, TRAINING_CUTOFF).collect()
        }

    tables = dict(read_staging_tables(spark, odd_dir))
    before_cutoff = {
        t: tables[t].filter(F.col("budat") < TRAINING_CUTOFF) for t in ("mseg", "rbkp")
    }
    assert predict_risk(tables | before_cutoff) == pytest.approx(predict_risk(tables))


def test_risk_defaults_to_one_half_without_training_data(spark):
    tables = make_staging_tables(spark, ekko=[{"ebeln": "1", "bedat": day(1)}])
    assert values(risk.invoice_block_risk(tables, day(0))) == [("1", None, 0.5)]


def test_material_group_accuracy_on_free_text_items(spark):
    items = estimates.fill_material_group(spark, data_dir("sf0.1"))
    held_out = items.dropna(subset=["txz01", "matkl"]).collect()
    is_correct = [row.predicted_matkl == row.matkl for row in held_out]
    assert len(is_correct) >= 500 and np.mean(is_correct) >= 0.8


def test_predicted_material_group_depends_only_on_description_tokens(spark):
    labeled = [
        {"matnr": "1", "txz01": "Steel bolt 8", "matkl": "FASTENER"},
        {"matnr": "2", "txz01": "Steel bolt 10", "matkl": "FASTENER"},
        {"matnr": "3", "txz01": "Steel wire 8", "matkl": "CABLE"},
    ]
    expected = {
        "wire": "CABLE",
        " WIRE ": "CABLE",
        "novel": "FASTENER",
        "": "FASTENER",
        None: None,
    }
    unlabeled = [{"txz01": text} for text in expected]

    def predict_groups(training_rows):
        items = make_staging_tables(spark, ekpo=training_rows + unlabeled)["ekpo"]
        return dict(values(impute_material_group(items), "txz01", "predicted_matkl"))

    assert predict_groups(labeled) == expected
    assert predict_groups(labeled[2:]) == dict.fromkeys(expected, "CABLE") | {
        None: None
    }
    assert predict_groups([]) == dict.fromkeys(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact(spark, scale):
    vendors = estimates.vendor_segments(spark, data_dir(scale))
    rows = np.array([row[1:] for row in vendors.collect()])
    features, segments = np.column_stack([np.log(rows[:, 0]), rows[:, 1:4]]), rows[
        :, 4
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array([features[segments == n].mean(axis=0) for n in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.65 * (features**2).sum()


@pytest.mark.parametrize(("lines", "n_segments"), [([5, 5, 4], 1), ([5, 5, 9, 9], 2)])
def test_vendors_with_identical_features_share_a_segment(spark, lines, n_segments):
    rows = [
        {"lifnr": str(vendor)}
        for vendor, count in enumerate(lines)
        for _ in range(count)
    ]
    actual = set(
        values(segment_vendors(make_df(spark, FACT_SCHEMA, rows)), "n_lines", "segment")
    )
    assert len(actual) == len({segment for _, segment in actual}) == n_segments


def test_multivariate_outliers_match_numpy_mahalanobis_distances(spark, folder):
    is_complete = f"netwr > 0 AND {' + '.join(CYCLE_MEASURES)} NOTNULL"
    rows = _select_fact_columns(
        folder, f"ebeln, matnr, ln(netwr), {', '.join(CYCLE_MEASURES)}", is_complete
    )
    features = np.array([row[2:] for row in rows])
    centered = features - features.mean(axis=0)
    sq_distances = (
        centered @ np.linalg.inv(np.cov(features.T, bias=True)) * centered
    ).sum(axis=1)
    expected = {
        row[:2]: sq_distance**0.5
        for row, sq_distance in zip(rows, sq_distances)
        if sq_distance > 16
    }
    actual = {
        row[:2]: row.distance
        for row in estimates.joint_outliers(spark, folder).collect()
    }
    assert expected and actual == pytest.approx(expected)


@pytest.mark.parametrize("third", [lambda a, b: 7, lambda a, b: a - 2 * b])
def test_singular_covariance_returns_no_outliers(spark, third):
    days = [(n % 7, n % 5) for n in range(200)] + [(900, 3)]
    rows = [
        {"netwr": 1 + n % 11, **dict(zip(CYCLE_MEASURES, (a, b, third(a, b))))}
        for n, (a, b) in enumerate(days)
    ]
    assert find_multivariate_outliers(make_df(spark, FACT_SCHEMA, rows)).isEmpty()
