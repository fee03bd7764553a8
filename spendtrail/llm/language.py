"""Language identification for web pages, using Bayesian fusion of four signals.

``P(language | page)`` is proportional to the product of

- the likelihood of the visible text under a byte-trigram model of each language,
- the likelihood of the declared HTML language, estimated from how often declarations are right, and
- a hierarchical URL prior that smooths each host towards its domain, each domain towards its
  suffix, and each suffix towards the crawl-wide distribution and the country code's language.

The text dominates on long pages; pages with little or no text fall back on their markup and host.
"""

import operator
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.columns import let, empty_if_null, url_host, strip_html
from spendtrail.llm.runtime import iter_strings, ship_package
from spendtrail.primitives.frames import create_local_df
from spendtrail.primitives.keyed import skew_join
from spendtrail.storage import materialize

UNDETERMINED = "und"
# Country-code TLDs where each language is predominant.
COUNTRY_CODES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_NUM_BUCKETS = 1 << 16
_MAX_LANGUAGES = 256
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})\b""",
)
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)\z"
)
_URL_LEVELS = ("suffix", "domain", "host")
# Prior probabilities that the declaration is correct, that it is missing, and that the ccTLD is right.
_DECLARES_TRULY = 0.65
_DECLARES_NOTHING = 0.3
_COUNTRY_SPEAKS = 0.7


def _hash_trigrams(text: str) -> np.ndarray:
    """Return the hash bucket of each byte trigram in the lowercased, space-padded words."""
    words = text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    encoded = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    return (encoded[:-2] << 16 | encoded[1:-1] << 8 | encoded[2:]) * np.uint32(
        0x9E3779B1
    ) >> 16


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(
            batch["lang"].to_pylist(), iter_strings(batch["text"])
        ):
            np.add.at(counts_by_language[language], _hash_trigrams(text), 1)
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "at": buckets,
                "n": counts[buckets],
            }
        )


@dataclass(frozen=True)
class TextModel:
    """The log-probability of each trigram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray | None:
        """Return the full text's log-likelihood per language, or None if it has no letters."""
        buckets, counts = np.unique(_hash_trigrams(text), return_counts=True)
        return counts @ self.log_chances[buckets] if len(buckets) else None


def train_text_model(docs: DataFrame) -> TextModel:
    """Train a trigram model on all ``(lang, text)`` rows, ignoring those with a null in either.

    If no labelled text contains letters, the only language is ``und``. Raises ``ValueError`` for
    more than 256 distinct labels.
    """
    labelled_df = docs.select("lang", "text").filter(F.col("lang") != "")
    if labelled_df.select("lang").distinct().count() > _MAX_LANGUAGES:
        raise ValueError(f"More than {_MAX_LANGUAGES} languages")
    ship_package(docs.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        _count_trigrams, "lang string, at long, n long"
    )
    labels, buckets, totals = (
        partial_counts_df.groupBy("lang", "at").sum("n").toArrow().columns
    )
    languages = tuple(sorted(labels.unique().to_pylist())) or (UNDETERMINED,)
    counts = np.zeros((_NUM_BUCKETS, len(languages)))
    counts[buckets.to_numpy(), pc.index_in(labels, pa.array(languages)).to_numpy()] = (
        totals
    )
    # Use the same probability floor for all languages so unseen trigrams favour none of them.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=0), 1) + 0.01 / _NUM_BUCKETS
    )
    return TextModel(languages, np.log(probabilities).astype(np.float32))


def _combine_elementwise(
    combine: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    return F.zip_with(left, right, lambda x, y: combine(x, y))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            sum_expr, lambda total: F.transform(values, lambda weight: weight / total)
        )

    return let(weights, divide_by_sum)


def _extract_language_signals(
    pages: DataFrame, model: TextModel, text_weight: float
) -> DataFrame:
    """Extract each page's URL, markup and text signals.

    ``vote`` holds the probability of each language given the text alone.
    """
    ship_package(pages.sparkSession)
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def predict_proba(text: str) -> np.ndarray | None:
        if (scores := broadcast_model.value.log_likelihoods(text)) is None:
            return None
        likelihoods = np.exp(text_weight * (scores - scores.max()))
        return likelihoods / likelihoods.sum()

    @F.arrow_udf("array<double>")
    def predict_proba_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(predict_proba, iter_strings(texts))), pa.list_(pa.float64())
        )

    declared_codes = (
        F.regexp_extract(empty_if_null("html"), pattern, 1)
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    declared = F.lower(
        F.coalesce(*(F.nullif(code, F.lit("")) for code in declared_codes))
    )
    host = F.nullif(
        F.regexp_replace(url_host("url"), r"^.*@|\.?(:[0-9]*)?\z", ""), F.lit("")
    )
    return pages.select(
        "page_id",
        host.alias("host"),
        F.coalesce(F.regexp_substr(host, F.lit(_DOMAIN_PATTERN)), host).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        declared.alias("declared"),
        predict_proba_udf(strip_html("html")).alias("vote"),
    )


def _estimate_markup_likelihoods(
    votes: dict[str, np.ndarray], languages: tuple, prior_strength: float
) -> list:
    """Return ``(claim, P(claim | language))`` per declared language; ``""`` means undeclared."""
    page_counts = sum(votes.values(), np.zeros(len(languages)))
    error_rate = (1 - _DECLARES_TRULY - _DECLARES_NOTHING) / max(len(languages) - 1, 1)
    rates = np.where(np.eye(len(languages)), _DECLARES_TRULY, error_rate)
    prior_rates = {"": _DECLARES_NOTHING} | dict(zip(languages, rates))
    return [
        (
            claim,
            (
                (votes.get(claim, 0) + prior_strength * rate)
                / (page_counts + prior_strength)
            ).tolist(),
        )
        for claim, rate in prior_rates.items()
    ]


def _url_prior(
    global_counts: np.ndarray, languages: tuple, prior_strength: float
) -> Column:
    """Build a Dirichlet-smoothed prior over the URL hierarchy, excluding the page's own vote."""
    tld_matches = [
        F.col("suffix").isin(COUNTRY_CODES.get(lang, "").split()) for lang in languages
    ]
    odds = _COUNTRY_SPEAKS / (1 - _COUNTRY_SPEAKS)
    base_rates = (global_counts / global_counts.sum()).tolist()
    prior = F.array(
        *(
            F.when(is_match, odds).otherwise(0) + rate
            for is_match, rate in zip(tld_matches, base_rates)
        )
    )
    zeros = F.array_repeat(F.lit(0.0), len(languages))
    for level in _URL_LEVELS:
        other_votes = _combine_elementwise(
            operator.sub, F.col(f"{level}_votes"), F.coalesce("vote", zeros)
        )
        prior = F.zip_with(
            F.coalesce(other_votes, zeros),
            _normalise(prior),
            lambda count, parent_prior: F.greatest(count, F.lit(0.0))
            + prior_strength * parent_prior,
        )
    return prior


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    text_weight: float = 1 / 3,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Predict the ``language`` of each ``(page_id, url, html)`` row, with its ``confidence``.

    ``text_language`` is the text-only prediction and ``declared`` is the language in the markup.
    Trigrams overlap, so the text's log-likelihood is scaled by ``text_weight``. Each URL level is
    the prior for the next, with a pseudo-count of ``prior_strength`` pages. Only one narrow row per
    page is shuffled.

    Null, empty and unknown-language signals are ignored, ultimately falling back on the crawl-wide
    distribution. Every input row, including duplicates, yields one output row and counts as a vote.
    Ties go to the language that sorts first. Other columns are dropped. Pages are never truncated,
    and empty input gives empty output.
    """
    languages = model.languages
    claim = F.when(F.col("declared").isin(*languages), F.col("declared")).otherwise("")
    signals_df = materialize(
        _extract_language_signals(pages, model, text_weight)
    ).withColumn("claim", claim)

    def sum_elementwise(column: str) -> Column:
        sums = (F.sum(F.col(column)[i]) for i in range(len(languages)))
        return F.array(*(F.coalesce(total, F.lit(0.0)) for total in sums))

    claim_votes_df = signals_df.groupBy("claim").agg(sum_elementwise("vote"))
    votes_by_claim = {code: np.array(votes) for code, votes in claim_votes_df.collect()}
    likelihoods = _estimate_markup_likelihoods(
        votes_by_claim, languages, prior_strength
    )
    markup_df = create_local_df(
        pages.sparkSession, "claim string, markup array<double>", likelihoods
    )
    prior = _url_prior(
        sum(votes_by_claim.values(), np.ones(len(languages))), languages, prior_strength
    )

    with_host_df = signals_df.filter(F.col("host").isNotNull())
    url_votes_df = host_votes_df = materialize(
        with_host_df.groupBy(*_URL_LEVELS).agg(
            sum_elementwise("vote").alias("host_votes")
        )
    )
    for level in ("domain", "suffix"):
        level_votes_df = host_votes_df.groupBy(level).agg(
            sum_elementwise("host_votes").alias(f"{level}_votes")
        )
        url_votes_df = skew_join(url_votes_df, level_votes_df, [level])
    enriched_df = skew_join(
        signals_df, url_votes_df.drop("domain", "suffix"), ["host"], "left"
    )

    def argmax_language(column: str) -> Column:
        position = F.array_position(column, F.array_max(column)).cast("int")
        return F.get(F.lit(list(languages)), position - 1)

    text_likelihood = F.coalesce("vote", F.array_repeat(F.lit(1.0), len(languages)))
    posterior = _normalise(
        _combine_elementwise(
            operator.mul,
            _combine_elementwise(operator.mul, text_likelihood, F.col("markup")),
            prior,
        )
    )
    scored_df = enriched_df.join(F.broadcast(markup_df), "claim").withColumn(
        "posterior", posterior
    )
    return scored_df.select(
        "page_id",
        argmax_language("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
        argmax_language("vote").alias("text_language"),
        "declared",
        "host",
    )
