"""I-Match fingerprints: hashes of the sorted terms that a text shares with a lexicon.

The lexicon excludes the most and least frequent terms, so word order, stop words, misspellings and
serial numbers do not change a fingerprint. Additional signatures are computed over random subsets
of the lexicon; an edit leaves a signature unchanged if its subset has no changed term. See Kolcz,
Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004). Uses only built-in DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.numbers import as_column
from spendtrail.llm.columns import extract_all_matches, let, empty_if_null
from spendtrail.llm.runtime import lookup_table
from spendtrail.storage import materialize

# Size of each lexicon subset relative to the previous one. Large subsets distinguish
# near-duplicates, while small ones are robust to heavy edits.
_SHRINKAGE = 0.75
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SEPARATOR = "-"


def _distinct_term_ids(text: Column | str) -> Column:
    """Return the distinct 64-bit hashes of a text's lowercased alphanumeric terms."""
    terms = extract_all_matches(empty_if_null(text), _TERM_PATTERN)
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(F.lower(term))))


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = (0.2, 0.8)
) -> DataFrame:
    """Return the ``term`` ids whose inverse document frequency (IDF) is within ``idf_range``.

    IDF is normalised as ``log(rows / rows with the term) / log(rows)``: 0 for a term in every row,
    1 for a term in a single row. Both bounds are inclusive. Duplicate rows and null texts are
    included in the row count, and fewer than two rows produce an empty lexicon.
    """
    n_docs = max(docs.count(), 1)
    max_doc_freq, min_doc_freq = (n_docs ** (1 - bound) for bound in idf_range)
    doc_freqs = (
        docs.select(F.explode(_distinct_term_ids("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    in_range = F.col("count").between(min_doc_freq - 1e-9, max_doc_freq + 1e-9) & F.lit(
        n_docs > 1
    )
    return materialize(doc_freqs.filter(in_range).select("term"))


def _to_hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _subset_signature(terms: Column, subset_id: Column) -> Column:
    """Hash a deterministic sample of the sorted terms. An empty sample gives an empty string."""

    def hash_sample(threshold: Column) -> Column:
        sampled = F.filter(terms, lambda term: F.hash(subset_id, term) < threshold)
        return let(
            sampled,
            lambda ids: F.when(F.size(ids) > 0, _to_hex(F.xxhash64(ids))).otherwise(""),
        )

    sample_fraction = F.pow(_SHRINKAGE, subset_id)
    return let(((2 * sample_fraction - 1) * (2**31 - 1)).cast("int"), hash_sample)


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    n_subsets: int = 31,
    min_terms: int = 5,
) -> DataFrame:
    """Return ``key_cols``, ``n_terms`` (lexicon term count) and two hashes for each ``text``.

    ``text_sha256`` is the exact content hash. ``fingerprint`` is the full-lexicon signature plus
    one signature per random subset, joined by dashes. A text with fewer than ``min_terms`` lexicon
    terms would match too many others, so its first signature covers all its terms instead.

    Null text is treated as empty, and all texts without terms share one fingerprint. Rows are
    deduplicated on key and text, with null keys treated as equal. Other columns are dropped. No
    shuffle occurs if ``docs`` is already partitioned by a subset of ``key_cols`` and the lexicon is
    small. Texts are never truncated, and empty input produces empty output.
    """
    key_aliases = [f"key_{i}" for i in range(len(key_cols))]
    hashed = docs.select(
        *(F.col(name).alias(alias) for name, alias in zip(key_cols, key_aliases)),
        F.unhex(F.sha2(empty_if_null("text"), 256)).alias("digest"),
        F.sort_array(_distinct_term_ids("text")).alias("terms"),
    )
    # Prepend a null so that texts with no lexicon terms still produce a row.
    exploded = hashed.withColumn("of_all_terms", F.xxhash64("terms")).select(
        *key_aliases,
        "digest",
        "of_all_terms",
        F.explode(F.array_prepend("terms", None)).alias("term"),
    )
    lexicon_lookup = lookup_table(lexicon.select("term", F.lit(True).alias("is_known")))
    doc_terms = (
        exploded.join(lexicon_lookup, "term", "left")
        .filter("is_known OR term IS NULL")
        .groupBy(*key_aliases, "digest", "of_all_terms")
        .agg(F.sort_array(F.collect_set("term")).alias("terms"))
    )
    terms = F.col("terms")
    full_signature = F.when(F.size(terms) >= min_terms, F.xxhash64(terms)).otherwise(
        F.col("of_all_terms")
    )
    subset_ids = F.lit(list(range(1, n_subsets + 1))).cast("array<int>")
    subset_signatures = F.transform(subset_ids, lambda i: _subset_signature(terms, i))
    return doc_terms.select(
        *(F.col(alias).alias(name) for name, alias in zip(key_cols, key_aliases)),
        F.size(terms).alias("n_terms"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.concat_ws(_SEPARATOR, _to_hex(full_signature), subset_signatures).alias(
            "fingerprint"
        ),
    )


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity J of two texts' lexicon terms; 1 for equal fingerprints.

    A subset that samples k terms from the two texts on average gives both the same non-empty
    signature with probability ``exp(-k * (1 - J)) - exp(-k)``. Over geometrically shrinking subsets
    this sums to ``log(1 - J) / log(shrinkage)``, which is solved for J. The estimate is biased low
    for texts with thousands of terms, where even the smallest subset samples some of them.
    """
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda a, b: (a == b) & (a != ""),
    )
    estimate = 1 - F.pow(
        _SHRINKAGE, F.array_size(F.filter(matches, lambda is_match: is_match))
    )
    return F.when(as_column(left) == as_column(right), 1.0).otherwise(estimate)
