"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Values in a standard format that pass validation are always redacted. High-recall patterns generate
additional, overlapping candidates. Boosted trees score these on format and context, and a per-kind
threshold is applied to the calibrated probability. Detection and redaction are a single projection
of built-in functions, with no shuffle and no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendtrail.llm.boosting import BoostedTrees, LabelCounts
from spendtrail.llm.columns import let, empty_if_null, prefix_scan
from spendtrail.llm.pii_candidates import (
    PII_KINDS,
    LOOSE_PATTERNS,
    find_candidate_spans,
    features,
    is_valid,
    kind_index,
)
from spendtrail.llm.runtime import collect_most_frequent

_THRESHOLDS = np.linspace(0.05, 0.95, 19)
_UTF32_MARK = b"\x00\x00\xfe\xff"


def _prefix_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop model-predicted spans contained in another span, and sort the rest by start and kind."""

    def key_by_start_and_length(span: Column) -> Column:
        sort_key = F.struct(
            span["start"], -span["end"], ~span["is_strict"], -span["probability"]
        )
        return F.struct(sort_key, span.alias("span"))

    def key_by_start_and_kind(span: Column) -> Column:
        return F.struct(
            span["start"], kind_index(span["kind"]), span["end"], span.alias("span")
        )

    def drop_contained(sorted_spans: Column) -> Column:
        return let(
            _prefix_max_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["is_strict"] | (s["end"] > max_ends[i])
            ),
        )

    filtered_spans = let(
        F.sort_array(F.transform(spans, key_by_start_and_length))["span"],
        drop_contained,
    )
    return F.sort_array(F.transform(filtered_spans, key_by_start_and_kind))["span"]


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    Substrings are sliced from the fixed-width UTF-32 encoding to avoid scanning for each offset.
    """

    def replace_spans(sorted_spans: Column, context: Column) -> Column:
        utf32 = context["wide"]
        max_ends = context["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

    def redact_if_needed(sorted_spans: Column) -> Column:
        utf32 = F.encode(text, "UTF-32").alias("wide")
        max_ends = _prefix_max_ends(sorted_spans).alias("reach")
        redacted = let(
            F.struct(utf32, max_ends),
            lambda context: replace_spans(sorted_spans, context),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier for candidate spans, with a redaction threshold per PII kind."""

    model: BoostedTrees
    thresholds: Mapping[str, float]

    def spans(self, text: Column | str) -> Column:
        """Return ``(kind, start, end, is_strict, probability)`` spans, sorted by start and kind.

        Offsets are in code points and the end is exclusive. Null or empty text has no spans, and
        long text is never truncated. Among model-predicted spans with identical offsets, the one
        with the highest probability is kept.
        """
        thresholds = F.lit([self.thresholds[kind] for kind in PII_KINDS])

        def score_candidate(candidate: Column) -> Column:
            rule_score = F.when(is_valid(candidate), 1.0)
            model_score = let(features(candidate), self.model.probability)
            return F.struct(
                *(
                    candidate[name].alias(name)
                    for name in ("kind", "start", "end", "is_strict")
                ),
                F.when(candidate["is_strict"], rule_score)
                .otherwise(model_score)
                .alias("probability"),
            )

        def meets_threshold(span: Column) -> Column:
            return span["probability"] >= F.element_at(
                thresholds, kind_index(span["kind"])
            )

        scored_spans = F.transform(
            find_candidate_spans(empty_if_null(text)), score_candidate
        )
        return _drop_nested_spans(F.filter(scored_spans, meets_threshold))

    def detect(self, docs: DataFrame, output_col: str = "spans") -> DataFrame:
        """Add the PII spans found in ``text`` to every row, including duplicates.

        An existing ``output_col`` column is replaced and all others are unchanged. Empty input
        gives empty output.
        """
        return docs.withColumn(output_col, self.spans("text"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Redact ``text`` in every row. Nulls, text without PII and other columns are unchanged."""
        return docs.withColumn("text", redact_spans(F.col("text"), self.spans("text")))


def _to_label_counts(rows: list[Row]) -> LabelCounts:
    if not rows:
        raise ValueError(
            "The examples hold too few candidates to train and calibrate on"
        )
    return LabelCounts(
        *(np.array([row[name] for row in rows]) for name in LabelCounts._fields)
    )


def _select_best_threshold(
    probabilities: np.ndarray, held_out: LabelCounts, kind: str, beta: float
) -> float:
    """Return the median of the thresholds that maximise the held-out F-beta score for ``kind``."""
    kind_mask = held_out.features[:, 0] == PII_KINDS.index(kind) + 1
    predicted = kind_mask & (probabilities >= _THRESHOLDS[:, None])
    true_positives = predicted @ held_out.positives
    false_positives = predicted @ held_out.negatives
    scores = true_positives / np.maximum(
        beta**2 * (kind_mask @ held_out.positives) + true_positives + false_positives, 1
    )
    return float(np.median(_THRESHOLDS[scores == scores.max()]))


def train_detector(
    examples: DataFrame, recall_weight: float = 1.0, max_patterns: int = 100_000
) -> PiiDetector:
    """Fit a detector to rows of ``text`` and ground-truth ``spans``, each ``(kind, start, end)``.

    A candidate is positive if it exactly matches a ground-truth span. Spark counts positives and
    negatives per distinct feature vector, and the trees are fitted to at most the ``max_patterns``
    most frequent vectors. A third of the texts is held out to calibrate probabilities and tune
    thresholds, with recall ``recall_weight`` times as important as precision.
    """

    def matches_candidate(span: Column) -> Column:
        candidate_key, label_key = (
            F.struct(s["kind"], s["start"], s["end"]) for s in (F.col("found"), span)
        )
        return candidate_key == label_key

    candidates_df = examples.select(
        (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("is_held_out"),
        "spans",
        F.explode(find_candidate_spans(empty_if_null("text"), LOOSE_PATTERNS)).alias(
            "found"
        ),
    )
    n_positives = F.count_if(F.exists("spans", matches_candidate))
    label_counts_df = (
        candidates_df.withColumn("features", features(F.col("found")))
        .groupBy("is_held_out", "features")
        .agg(
            n_positives.alias("positives"),
            (F.count("*") - n_positives).alias("negatives"),
        )
    )
    patterns = collect_most_frequent(
        label_counts_df, "positives + negatives", max_patterns
    )
    held_out = _to_label_counts([row for row in patterns if row.is_held_out])
    model = BoostedTrees.fit(
        _to_label_counts([row for row in patterns if not row.is_held_out]), held_out
    )
    probabilities = model.probabilities(held_out.features)
    thresholds = {
        kind: _select_best_threshold(probabilities, held_out, kind, recall_weight)
        for kind in PII_KINDS
    }
    return PiiDetector(model, thresholds)
