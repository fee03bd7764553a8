"""Multivariate outlier detection on order line value and cycle times."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.rollup import CYCLE_MEASURES
from spendtrail.storage import materialize

_FEATURE_EXPRS = ["ln(netwr)", *CYCLE_MEASURES]
# Correlation matrix eigenvalues below this are treated as zero, to allow for rounding error.
_SINGULARITY_TOLERANCE = 1e-11


def _fit_whitening(samples: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the mean and whitening matrix, or None if the covariance is singular or undefined."""
    pairs = list(combinations_with_replacement(range(len(_FEATURE_EXPRS)), 2))
    all_features_vary, mean, pair_covariances = samples.selectExpr(
        " AND ".join(f"min({feature}) < max({feature})" for feature in _FEATURE_EXPRS),
        f"array({', '.join(f'avg({feature})' for feature in _FEATURE_EXPRS)})",
        f"array({', '.join(f'covar_pop({_FEATURE_EXPRS[i]}, {_FEATURE_EXPRS[j]})' for i, j in pairs)})",
    ).first()
    if not all_features_vary:
        return None
    covariance = np.empty((len(_FEATURE_EXPRS), len(_FEATURE_EXPRS)))
    for (i, j), pair_covariance in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = pair_covariance
    stddev = np.sqrt(covariance.diagonal())
    if (
        np.linalg.eigvalsh(covariance / np.outer(stddev, stddev)).min()
        < _SINGULARITY_TOLERANCE
    ):
        return None
    return np.array(mean), np.linalg.inv(np.linalg.cholesky(covariance))


def find_multivariate_outliers(fact: DataFrame, max_distance: float = 4.0) -> DataFrame:
    """Return fact rows whose Mahalanobis distance from the mean exceeds ``max_distance``.

    The features are the log net value and the three cycle times. Only rows with a positive value
    and all three cycle times are included. If the features are constant or collinear, the distance
    is undefined and nothing is flagged.
    """
    samples = materialize(
        fact.select("ebeln", "matnr", "lifnr", "netwr", *CYCLE_MEASURES)
        .filter("netwr > 0")
        .dropna(subset=CYCLE_MEASURES)
    )
    distance_sql = "double(NULL)"
    if model := _fit_whitening(samples):
        mean, whitening = (array.tolist() for array in model)
        centred = [
            f"({feature} - {mu!r}D)" for feature, mu in zip(_FEATURE_EXPRS, mean)
        ]
        whitened = (
            " + ".join(f"{w!r}D * {x}" for w, x in zip(row, centred))
            for row in whitening
        )
        distance_sql = (
            f"sqrt({' + '.join(f'pow({component}, 2)' for component in whitened)})"
        )
    return samples.withColumn("distance", F.expr(distance_sql)).filter(
        F.col("distance") > max_distance
    )
