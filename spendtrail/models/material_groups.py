"""Predict material groups for free-text and ungrouped items from their descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from spendtrail.operators.documents import ITEM_KEY
from spendtrail.storage import materialize

# Tokenize into runs of Unicode letters. Digits are mostly sizes, which say little about a group.
_WORDS_SQL = (
    r"regexp_extract_all(lower(coalesce(txz01, '')), r'[\p{L}\p{M}]+', 0) AS words"
)
_NUM_HASH_FEATURES = 1 << 15
# Most hash buckets are empty, so the default smoothing of 1 would dominate the counts.
_SMOOTHING = 0.01


def impute_material_group(items: DataFrame) -> DataFrame:
    """Return ``predicted_matkl`` for each order item that lacks a material or a material group.

    A naive Bayes model is trained on the items that have both. Descriptions are deduplicated per
    group, so frequently ordered materials do not dominate. The prediction is null if the item has
    no description or there is no training data.
    """
    columns = [*ITEM_KEY, "txz01", "matkl"]
    unclassified = items.filter("matnr IS NULL OR matkl IS NULL").selectExpr(
        *columns, _WORDS_SQL
    )
    training_data = materialize(
        items.dropna(subset=["matnr", "matkl", "txz01"])
        .select("txz01", "matkl")
        .distinct()
        .selectExpr(_WORDS_SQL, "matkl")
    )
    if training_data.isEmpty():
        return unclassified.selectExpr(*columns, "string(NULL) AS predicted_matkl")

    stages = [
        StringIndexer(inputCol="matkl", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    indexer, hasher, classifier = Pipeline(stages=stages).fit(training_data).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="group", labels=indexer.labels
    )
    return label_decoder.transform(
        classifier.transform(hasher.transform(unclassified))
    ).selectExpr(*columns, "IF(txz01 IS NULL, NULL, group) AS predicted_matkl")
