"""Vendor segmentation by order volume, delivery performance and invoice behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.numbers import percent_true
from spendtrail.storage import materialize

_RATE_COLUMNS = {
    "on_time_pct": "on_time_delivery",
    "match_pct": "price_match",
    "blocked_pct": "has_blocked_inv",
}


def segment_vendors(
    fact: DataFrame, n_segments: int = 4, min_lines: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster vendors with at least ``min_lines`` fact rows using k-means. Segment IDs start at 0.

    The features are the log line count and the three rates, standardized to zero mean and unit
    variance. Constant or all-null features, such as a rate whose extract is missing, are excluded.
    """
    vendors = materialize(
        fact.filter("lifnr IS NOT NULL")
        .groupBy("lifnr")
        .agg(
            F.count("*").alias("n_lines"),
            *(percent_true(flag).alias(name) for name, flag in _RATE_COLUMNS.items()),
        )
        .filter(F.col("n_lines") >= min_lines)
    )
    features = [F.log("n_lines"), *map(F.col, _RATE_COLUMNS)]
    stats = vendors.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
    if not scaled_features:
        return vendors.withColumn("segment", F.lit(0))
    vendor_features = vendors.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    return k_means.fit(vendor_features).transform(vendor_features).drop("features")
