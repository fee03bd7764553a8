"""Detect benchmark contamination in training documents using the positional index.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.columns import ascii_lower
from spendtrail.llm.postings import (
    DOCUMENT_KEY,
    PositionalIndex,
    extract_raw_words,
    document_version,
)
from spendtrail.llm.runtime import lookup_table
from spendtrail.primitives.keyed import null_safe_join, skew_join
from spendtrail.storage import materialize


def build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return distinct sliding word windows as ``(item_id, terms)``. Short items give one window."""
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    words = F.col("words")
    width = F.least(F.size(words), F.lit(window_size))
    positions = F.sequence(F.col("start"), F.col("start") + width - 1)
    return (
        benchmark.select(
            "item_id",
            F.transform(extract_raw_words("text"), ascii_lower).alias("words"),
        )
        .filter(F.size(words) > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size(words) - width)))
        .select(
            "item_id", F.transform(positions, lambda pos: words[pos]).alias("terms")
        )
        .distinct()
    )


def find_benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, window_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return one row per window match: document key, ``item_id``, ``first``, ``last``, ``gaps``.

    Windows are deduplicated across items, so each is searched only once.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_size))
    distinct_windows = windows.select("terms").distinct()
    phrases = materialize(
        distinct_windows.withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrase_items = skew_join(windows, phrases, ["terms"]).select("phrase_id", "item_id")
    return skew_join(index.search(phrases, slop), phrase_items, ["phrase_id"]).drop(
        "phrase_id"
    )


def compute_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_size: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark items ``(item_id, text)``.

    Returns the document key, ``n_words``, ``n_hit`` (words covered by an exact window match,
    counting overlaps once), the sorted ``item_ids`` of those matches, and ``near_item_ids``
    (additional items with a window that matches with up to ``slop`` inserted words).

    Null and empty texts have no words in either input. Duplicate rows count as one document, while
    rows that share only their id, null or not, are reported separately. Items with a null id count
    towards hits but are not listed. Other columns are ignored, and texts are never truncated. An
    empty benchmark produces no hits, and an empty index produces no rows.
    """
    matches = materialize(find_benchmark_matches(index, benchmark, window_size, slop))
    is_exact = F.col("gaps") == 0
    hit_counts = (
        matches.filter(is_exact)
        .select(*DOCUMENT_KEY, F.explode(F.sequence("first", "last")).alias("position"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    exact_items = F.collect_set(F.when(is_exact, F.col("item_id")))
    matched_items = matches.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(exact_items).alias("item_ids"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_items)).alias(
            "near_item_ids"
        ),
    )
    match_summary = null_safe_join(matched_items, hit_counts, DOCUMENT_KEY, "left")
    return null_safe_join(
        index.documents(), match_summary, DOCUMENT_KEY, "left"
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("item_ids", "near_item_ids")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, leaving the columns unchanged."""
    matches = find_benchmark_matches(
        PositionalIndex.build(docs), benchmark, window_size
    )
    contaminated = lookup_table(matches.select(*DOCUMENT_KEY).distinct())
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        document_version(docs) == contaminated["version"]
    )
    return docs.join(contaminated, join_condition, "left_anti")
