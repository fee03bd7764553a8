"""A positional inverted index with phrase and proximity search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.columns import extract_all_matches, ascii_lower, empty_if_null
from spendtrail.llm.runtime import lookup_table
from spendtrail.primitives.keyed import null_safe_join, skew_join
from spendtrail.storage import materialize

# Composite key: the ID plus a hash of ID and text, to distinguish rows that share an ID.
DOCUMENT_KEY = ["doc_id", "version"]

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]++"
_MAX_BROADCAST_PHRASES = 200_000
_MIN_BLOCK_WORDS = 32
_PARQUET_OPTIONS = {"parquet.block.size": str(32 << 20)}


def extract_raw_words(text: Column | str) -> Column:
    """Tokenise into runs of ASCII letters, digits and non-ASCII characters, preserving case."""
    return extract_all_matches(empty_if_null(text), _WORD_PATTERN)


def document_version(docs: DataFrame) -> Column:
    """Hash ``doc_id`` and ``text`` into the ``version`` part of the document key."""
    return F.xxhash64(docs["doc_id"], docs["text"])


class PositionalIndex:
    """Materialized postings ``(term, doc_id, version, position)``, one per word in the corpus.

    The index is partitioned by document, so building it needs no shuffle and a frequent term's
    posting list is spread across all files. A document without words has one null-term posting.
    """

    def __init__(self, postings: DataFrame):
        self.postings = postings

    @classmethod
    def build(cls, docs: DataFrame, output_dir: str | None = None) -> "PositionalIndex":
        """Index the full text of ``(doc_id, text)`` rows, in scratch space or a new ``output_dir``.

        To reuse a saved index for later benchmarks, read it as Parquet and pass it to the constructor.
        """
        keyed_df = docs.select(
            "doc_id", document_version(docs).alias("version"), "text"
        )
        words_df = keyed_df.select(
            "*", F.posexplode_outer(extract_raw_words("text")).alias("position", "word")
        )
        postings = words_df.select(
            ascii_lower(F.col("word")).alias("term"), *DOCUMENT_KEY, "position"
        )
        if output_dir is None:
            return cls(materialize(postings, options=_PARQUET_OPTIONS))
        postings.write.options(**_PARQUET_OPTIONS).parquet(output_dir)
        return cls(docs.sparkSession.read.parquet(output_dir))

    def documents(self) -> DataFrame:
        """Return each document's key and word count (``n_words``)."""
        n_words = F.coalesce(F.max("position") + 1, F.lit(0)).cast("long")
        return self.postings.groupBy(*DOCUMENT_KEY).agg(n_words.alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find materialized phrases ``(phrase_id, terms)`` with at most ``slop`` intervening words.

        Returns the document key, ``phrase_id``, the ``first`` and ``last`` positions, and ``gaps``,
        the number of intervening words (0 for an exact match). There is one row for each occurrence
        of the phrase's rarest term that is part of a match.

        The posting lists of the two rarest terms are intersected first, shifted by their offsets in
        the phrase. Other posting lists, however long, are only read near the remaining candidates.
        """
        terms = phrases.select(
            "phrase_id", "terms", F.posexplode("terms").alias("offset", "term")
        )
        query_postings = self._lists_of(terms)
        plans = lookup_table(
            _select_rarest_terms(terms, query_postings), _MAX_BROADCAST_PHRASES
        )
        rare_terms = plans.select(
            F.explode(F.array("term", "second_term")).alias("term")
        )
        candidates = materialize(
            _intersect_postings(materialize(self._lists_of(rare_terms)), plans, slop)
        )

        max_distance = (phrases.agg(F.max(F.size("terms"))).first()[0] or 0) + slop
        enriched_df = _with_nearby_postings(
            candidates, query_postings, max_distance
        ).join(plans, "phrase_id")
        matches = F.filter(
            F.array(_tightest_match()), lambda m: _count_gaps(m.first, m.last) <= slop
        )
        matches_df = enriched_df.select(
            *DOCUMENT_KEY, "phrase_id", "terms", F.inline(matches)
        )
        return matches_df.withColumn(
            "gaps", _count_gaps(F.col("first"), F.col("last"))
        ).drop("terms")

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        distinct_terms = lookup_table(terms.select("term").distinct())
        return self.postings.join(distinct_terms, "term", "left_semi")


def _select_rarest_terms(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each phrase's two rarest terms, dropping phrases with a term absent from the index."""
    term_counts_df = skew_join(terms, postings.groupBy("term").count(), ["term"])
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    rarest = F.col("by_rarity")[0]
    second_rarest = F.coalesce(F.get("by_rarity", 1), rarest)
    return (
        term_counts_df.groupBy("phrase_id", "terms")
        .agg(by_rarity.alias("by_rarity"))
        .filter(F.size("by_rarity") == F.size("terms"))
        .select(
            "phrase_id",
            "terms",
            rarest["term"].alias("term"),
            rarest["offset"].alias("offset"),
            second_rarest["term"].alias("second_term"),
            (second_rarest["offset"] - rarest["offset"]).alias("shift"),
        )
    )


def _intersect_postings(postings: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
    """Find positions of each phrase's rarest term with the second rarest at an allowed offset."""
    exact_position = F.col("position") + F.col("shift")
    furthest_position = exact_position + F.signum("shift").cast("int") * slop
    expected_df = postings.join(plans, "term").select(
        *DOCUMENT_KEY,
        "phrase_id",
        "position",
        "second_term",
        F.explode(F.sequence(exact_position, furthest_position)).alias(
            "second_position"
        ),
    )
    join_keys = ["version", "second_term", "second_position"]
    second_term_df = postings.select("version", "term", "position").toDF(*join_keys)
    matched_df = expected_df.join(second_term_df, join_keys, "left_semi")
    return matched_df.select(*DOCUMENT_KEY, "phrase_id", "position").distinct()


def _with_nearby_postings(
    candidates: DataFrame, postings: DataFrame, max_distance: int
) -> DataFrame:
    """Add the ``postings`` in each candidate's block or within ``max_distance`` words of it."""
    block_size = max(_MIN_BLOCK_WORDS, 2 * max_distance)

    def get_block_id(shift: int) -> Column:
        return F.floor((F.col("position") + shift) / block_size)

    candidate_blocks_df = candidates.withColumn("block", get_block_id(0))
    versions_df = lookup_table(candidates.select("version").distinct())
    block_keys_df = lookup_table(
        candidate_blocks_df.select(
            F.xxhash64("version", "block").alias("spot")
        ).distinct()
    )
    block_postings_df = (
        postings.join(versions_df, "version", "left_semi")
        .withColumn(
            "block",
            F.explode(
                F.sequence(get_block_id(-max_distance), get_block_id(max_distance))
            ),
        )
        .join(
            block_keys_df, F.xxhash64("version", "block") == F.col("spot"), "left_semi"
        )
        .groupBy(*DOCUMENT_KEY, "block")
        .agg(F.collect_set(F.struct("position", "term")).alias("postings"))
    )
    return null_safe_join(
        candidate_blocks_df, block_postings_df, [*DOCUMENT_KEY, "block"], "inner"
    )


def _tightest_match() -> Column:
    """Expand a match in both directions from the rarest term, using each term's nearest posting."""

    def get_positions(term: Column) -> Column:
        return F.filter("postings", lambda posting: posting["term"] == term)["position"]

    def find_previous(current: Column, term: Column) -> Column:
        return F.array_max(
            F.filter(get_positions(term), lambda position: position < current)
        )

    def find_next(current: Column, term: Column) -> Column:
        return F.array_min(
            F.filter(get_positions(term), lambda position: position > current)
        )

    preceding_terms = F.reverse(F.slice("terms", 1, F.col("offset")))
    following_terms = F.slice("terms", F.col("offset") + 2, F.size("terms"))
    return F.struct(
        F.aggregate(preceding_terms, F.col("position"), find_previous).alias("first"),
        F.aggregate(following_terms, F.col("position"), find_next).alias("last"),
    )


def _count_gaps(first: Column, last: Column) -> Column:
    return last - first + 1 - F.size("terms")
