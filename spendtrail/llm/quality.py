"""Document quality classifier: logistic regression on hashed word n-grams, using FTRL-Proximal.

Each word has two representations: its lowercase form and its word shape, which encodes its case,
its ending and whether it repeats the previous word. Unigrams and bigrams of both are hashed into
one feature space. Shape features generalise to low-quality text with out-of-vocabulary words.

Updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.runtime import (
    iter_strings,
    iter_utf8_bytes,
    release_memory,
    ship_package,
)
from spendtrail.primitives.keyed import get_first_per_key
from spendtrail.storage import materialize, scratch_scope

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_WORD = 4
_SHARD_EXAMPLES = 2_000
_SHARD_BYTES = 8 << 20

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: model size, per-coordinate learning rates and regularisation."""

    bits: int = 18
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 1e-3
    l2: float = 1e-3
    epochs: int = 6

    @property
    def intercept(self) -> int:
        """Index of the intercept, immediately after the hashed feature weights."""
        return 1 << self.bits

    def weights(
        self, linear: np.ndarray, grad_norms: np.ndarray, n_shards: int = 1
    ) -> np.ndarray:
        """Return the weights that minimise the accumulated regularised objective."""
        quadratic = (
            n_shards * self.beta + grad_norms
        ) / self.alpha + n_shards * self.l2
        return -np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0) / quadratic

    def follow(self, examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
        """Run the online FTRL updates and return each weight's linear term and gradient norm."""
        linear, grad_norms = np.zeros((2, self.intercept + 1))
        for indices, values, label in examples * self.epochs:
            old_norms = grad_norms[indices]
            weights = self.weights(linear[indices], old_norms)
            gradient = (_sigmoid(weights @ values) - label) * values
            grad_norms[indices] = new_norms = np.sqrt(old_norms**2 + gradient**2)
            linear[indices] += gradient - (new_norms - old_norms) / self.alpha * weights
        return linear, grad_norms


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case and its leading and trailing character classes as a bitmask."""
    last_char = pc.utf8_slice_codeunits(words, -1)
    flags = [
        pc.utf8_is_upper(words),
        pc.utf8_is_lower(words),
        pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, 0, 1)),
        pc.utf8_is_alnum(
            pc.utf8_slice_codeunits(pc.utf8_slice_codeunits(words, -2), 0, 1)
        ),
        pc.utf8_is_alpha(last_char),
        pc.utf8_is_digit(last_char),
        pc.is_in(last_char, pa.array(list(".,;:"), last_char.type)),
    ]
    return sum(
        np.asarray(flag).astype(np.uint64) << bit for bit, flag in enumerate(flags)
    )


def hash_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return four n-gram hash buckets per word, and the offset of each text's first word."""
    stripped = pa.array(
        (text.strip() or None for text in iter_strings(texts)), pa.large_string()
    )
    words = pc.utf8_split_whitespace(stripped)
    offsets = words.offsets.to_numpy()
    encoded = words.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()

    def lag_within_text(values: np.ndarray) -> np.ndarray:
        shifted = np.concatenate([np.zeros(1, np.uint64), values])
        shifted[offsets] = 0
        return shifted[:-1]

    lowercase_words = iter_utf8_bytes(pc.utf8_lower(encoded.dictionary))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowercase_words), np.uint64)[
        word_ids
    ]
    shapes = (
        _encode_word_shapes(encoded.dictionary)[word_ids] << 2
        | 2
        | (hashes == lag_within_text(hashes))
    )
    bigrams = [
        (lag_within_text(unigram) + 1) * _HASH_MULTIPLIER ^ unigram
        for unigram in (hashes, shapes)
    ]
    buckets = [
        (ngram * _HASH_MULTIPLIER >> 64 - bits).astype(np.int32)
        for ngram in (hashes, shapes, *bigrams)
    ]
    return np.stack(buckets, axis=1), offsets


def _build_examples(batch: pa.RecordBatch, config: FtrlConfig) -> list[Example]:
    """Build sparse examples from n-gram counts normalised by word count, plus the intercept."""
    buckets, offsets = hash_ngrams(batch["text"], config.bits)
    examples = []
    for start, end, label in zip(offsets, offsets[1:], batch["label"].to_pylist()):
        indices, counts = np.unique(buckets[start:end], return_counts=True)
        values = counts / max(end - start, 1)
        examples.append(
            (np.append(indices, config.intercept), np.append(values, 1.0), label)
        )
    return examples


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier with ``2 ** bits`` hashed n-gram weights followed by the intercept."""

    bits: int
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of the dot product of each text's sparse features and the weights."""
        buckets, offsets = hash_ngrams(texts, self.bits)
        n_words = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), n_words * _NGRAMS_PER_WORD)
        dot_products = np.bincount(
            text_indices, self.weights[buckets.ravel()], len(texts)
        )
        return _sigmoid(dot_products / np.maximum(n_words, 1) + self.weights[-1])

    def score(self, docs: DataFrame, output: str = "score") -> DataFrame:
        """Add the probability that each row's full ``text`` is high quality, without a shuffle.

        All rows are preserved, including duplicates, and an existing ``output`` column is replaced.
        Null, empty and blank texts have no n-grams and are scored by the intercept alone. Features
        are normalised by word count, so length alone does not affect the score. Empty input
        returns an empty DataFrame.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = pa.array(broadcast_model.value.probabilities(texts))
            release_memory()
            return scores

        return docs.withColumn(output, predict_quality("text"))

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows scoring at least ``threshold``, with the input columns unchanged."""
        temp_col = "_" * max(map(len, docs.columns)) + "score"
        return (
            self.score(docs, temp_col)
            .filter(F.col(temp_col) >= threshold)
            .drop(temp_col)
        )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = docs.select("doc_id", "text")
    labelled = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .withColumn("turn", F.shiftrightunsigned(F.xxhash64("doc_id"), 1))
    )
    # `turn` is a uniform hash, so prefiltering to this fraction of its range keeps the sort small.
    fraction = (2 * max_examples + 100) / max(labelled.count(), 1)
    sampled = (
        labelled.filter(F.col("turn") < fraction * 2.0**63)
        .orderBy("turn")
        .limit(max_examples)
    )
    return get_first_per_key(
        texts.join(F.broadcast(sampled), "doc_id"), ["doc_id"], ["text"]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    max_examples: int = 20_000,
) -> QualityModel:
    """Train on documents ``(doc_id, text)`` and labels ``(doc_id, label)``; 1 means high quality.

    Up to ``max_examples`` labelled documents are sampled by id hash and partitioned into shards of
    bounded size. Each shard runs the online updates in deterministic hash order. The per-shard
    objectives are then summed and minimised to get the final weights.

    Null ids and labels other than 0 and 1 are ignored. Ids are deduplicated, keeping the lowest
    label and the first text in sort order. With no training examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def train_shard(shard: pa.Table) -> pa.Table:
        batches = shard.sort_by("turn").to_batches(max_chunksize=256)
        linear, grad_norms = config.follow(
            [e for batch in batches for e in _build_examples(batch, config)]
        )
        indices = np.flatnonzero(grad_norms)
        return pa.table(
            {"place": indices, "pull": linear[indices], "root": grad_norms[indices]}
        )

    with scratch_scope(spark):
        sample = materialize(_sample_labelled_docs(docs, labels, max_examples))
        n_examples, n_bytes = sample.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        n_shards = math.ceil(
            max(1, n_examples / _SHARD_EXAMPLES, (n_bytes or 0) / _SHARD_BYTES)
        )
        totals = (
            sample.withColumn("shard", F.pmod("turn", F.lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(train_shard, "place long, pull double, root double")
            .groupBy("place")
            .agg(F.sum("pull").alias("pull"), F.sum("root").alias("root"))
            .toArrow()
        )
    indices, linear, grad_norms = (column.to_numpy() for column in totals.columns)
    weights = np.zeros(config.intercept + 1, np.float32)
    weights[indices] = config.weights(linear, grad_norms, n_shards)
    return QualityModel(config.bits, weights)
