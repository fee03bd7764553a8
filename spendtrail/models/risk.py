"""Predict late delivery risk for new order items and blocked invoice risk for new orders.

Both models are logistic regressions on features known at order time and on the vendor's history.
They train only on outcomes observed before the cutoff, and score orders placed on or after it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.codes import BLOCKED, POSTED, has_status
from spendtrail.operators.documents import (
    ITEM_KEY,
    get_invoice_lines,
    get_active_items,
    get_active_orders,
    get_order_receipts,
)
from spendtrail.primitives.keyed import skew_join
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize

# Pseudo-observations at the base rate added per vendor, to avoid overfitting short histories.
_PRIOR_PSEUDOCOUNT = 6
_NUM_FOLDS = 10
_NUM_HASH_FEATURES = 1 << 12
_REGULARISATION = 0.003


def _with_vendor_log_odds(
    samples: DataFrame, vendor_stats: DataFrame, key: list[str], base_rate: float
) -> DataFrame:
    """Add the vendor's historical log-odds of a positive label, smoothed towards ``base_rate``."""
    positives = F.zeroifnull("n_bad") + _PRIOR_PSEUDOCOUNT * base_rate
    total = F.zeroifnull("n_cases") + _PRIOR_PSEUDOCOUNT
    log_odds = F.log(positives / (total - positives))
    return skew_join(samples, vendor_stats, key, "left").withColumn(
        "vendor_odds", log_odds
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Build a probability expression over sparse ``features`` from the model's coefficients.

    ``model.transform`` would send the training summary, and with it the session, to the executors.
    That fails in a session that has ever used an ``Observation``.
    """
    weights = {
        index: w for index, w in enumerate(model.coefficients.toArray().tolist()) if w
    }
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<int>"),
        F.lit(list(weights.values())).cast("array<double>"),
    )
    vector = F.unwrap_udt("features")
    margin = F.aggregate(
        F.zip_with(
            vector["indices"], vector["values"], lambda index, x: weight_map[index] * x
        ),
        F.lit(model.intercept),
        lambda acc, term: acc + F.coalesce(term, F.lit(0.0)),
    )
    return 1 / (1 + F.exp(-margin))


def _fit_and_score(samples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Train on rows with a ``label``, and return the ``is_new`` rows with ``probability`` added.

    String features are treated as categorical and the others as numeric.
    """
    samples = materialize(samples.withColumn("label", F.col("label").cast("double")))
    scoring_data = samples.filter("is_new")
    training_data = samples.filter("label IS NOT NULL").withColumn(
        "fold", F.pmod(F.hash("ebeln"), _NUM_FOLDS)
    )
    n_samples, n_positive = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_positive + 1) / (n_samples + 2)
    if n_positive in (0, n_samples):
        return scoring_data.withColumn("probability", F.lit(base_rate))

    count_cols = ["n_cases", "n_bad"]
    fold_stats = training_data.groupBy("lifnr", "fold").agg(
        F.count("*").alias("n_cases"), F.sum("label").alias("n_bad")
    )
    vendor_stats = fold_stats.groupBy("lifnr").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    # Use out-of-fold vendor statistics for training rows to avoid target leakage.
    out_of_fold_stats = fold_stats.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("lifnr")) - F.col(name)
            for name in count_cols
        }
    )
    hasher = FeatureHasher(
        inputCols=[*feature_cols, "vendor_odds"],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(
        hasher.transform(
            _with_vendor_log_odds(
                training_data, out_of_fold_stats, ["lifnr", "fold"], base_rate
            )
        )
    )
    featurized = hasher.transform(
        _with_vendor_log_odds(scoring_data, vendor_stats, ["lifnr"], base_rate)
    )
    return featurized.withColumn("probability", _predict_probability(model))


def late_delivery_risk(tables: Tables, cutoff: date) -> DataFrame:
    """Predict ``late_probability`` for active items with a due date ordered on or after ``cutoff``.

    ``is_late`` is the actual outcome, for model evaluation; it is null until the first receipt.
    """
    first_receipts = (
        get_order_receipts(tables)
        .groupBy(*ITEM_KEY)
        .agg(F.min("budat").alias("arrived"))
    )
    is_new = F.col("bedat") >= F.lit(cutoff)
    is_late = F.expr("arrived > eindt")
    features = {
        "order_type": F.col("bsart"),
        "plant": F.col("werks"),
        "due_month": F.month("eindt").cast("string"),
        "lead_time": F.expr("ln(1 + greatest(datediff(eindt, bedat), 0))"),
    }
    samples = (
        get_active_items(tables, "lifnr", "bsart", "bedat")
        .dropna(subset=["bedat", "eindt"])
        .join(first_receipts, ITEM_KEY, "left")
        .select(
            *ITEM_KEY,
            "lifnr",
            is_new.alias("is_new"),
            is_late.alias("is_late"),
            F.when(~is_new & (F.col("arrived") < F.lit(cutoff)), is_late).alias(
                "label"
            ),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    scored = _fit_and_score(samples, list(features))
    return scored.selectExpr(*ITEM_KEY, "is_late", "probability AS late_probability")


def invoice_block_risk(tables: Tables, cutoff: date) -> DataFrame:
    """Predict ``block_probability`` for active orders dated on or after ``cutoff``.

    ``is_blocked`` is the actual outcome, for model evaluation; it is null until the first
    invoice.
    """
    is_blocked = has_status(BLOCKED)
    outcomes = (
        get_invoice_lines(tables)
        .filter(F.col("rbstat").isin(POSTED, BLOCKED) & F.isnotnull("budat"))
        .groupBy("ebeln")
        .agg(
            F.bool_or(is_blocked).alias("is_blocked"),
            F.bool_or(F.when(F.col("budat") < F.lit(cutoff), is_blocked)).alias(
                "was_blocked"
            ),
        )
    )
    feature_exprs = {
        "size": "ln(count(*))",
        "free_text_share": "avg(int(matnr IS NULL))",
        "unpriced_share": "avg(int(infnr IS NULL))",
        "billed_by_receipt_share": "avg(int(webre <=> 'X'))",
    }
    item_stats = (
        tables["ekpo"]
        .groupBy("ebeln")
        .agg(*(F.expr(v).alias(n) for n, v in feature_exprs.items()))
    )
    is_new = F.col("bedat") >= F.lit(cutoff)
    samples = (
        get_active_orders(tables)
        .dropna(subset="bedat")
        .join(item_stats, "ebeln", "left")
        .join(outcomes, "ebeln", "left")
        .select(
            "ebeln",
            "lifnr",
            is_new.alias("is_new"),
            "is_blocked",
            F.when(~is_new, F.col("was_blocked")).alias("label"),
            F.col("bsart").alias("order_type"),
            *feature_exprs,
        )
    )
    scored = _fit_and_score(samples, ["order_type", *feature_exprs])
    return scored.selectExpr("ebeln", "is_blocked", "probability AS block_probability")
