"""Allow or block pages based only on their URL.

Explicit rules take precedence where they match. Otherwise the names in the host and the path, which
are often written without spaces, are segmented into words by Viterbi search under a unigram model,
and a multinomial naive Bayes classifier scores those words. This catches ``freecasinobets`` without
a false positive on ``alphabets``.

Both models are DataFrames with one row per observed word or token, and are applied with joins.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.columns import (
    extract_all_matches,
    empty_if_null,
    url_host,
    url_path,
)
from spendtrail.llm.runtime import lookup_table, ship_package
from spendtrail.primitives.frames import create_local_df
from spendtrail.primitives.keyed import skew_join
from spendtrail.storage import materialize, scratch_scope

# Words that indicate gambling, adult, pharmacy, advertising, fraud and piracy sites.
BLOCKLIST_WORDS = tuple("""
    bet bets betting casino casinos gambling jackpot lottery poker roulette slots
    adult escort escorts nude porn sex xxx
    cialis pills steroids viagra
    ads adserver clickbait popunder spam
    malware payday phishing scam
    keygen torrent warez
    """.split())
# Common words in site names, which a corpus in another language may lack.
COMMON_WORDS = tuple("""
    about alphabet alphabets art article bank best better big blog book books business buy car cheap
    city club code com data docs download downloads edu essex example farm food forum free game
    games garden get good gov group health help home hot info leads library life live local mail
    market media mobile music my net new news now online open org page photo play reads roads school
    science search shop site sport store sussex tech the top track travel university video web wiki
    win world www your
    """.split())

_MAX_WORD_LETTERS = 20
_PATH_TOKEN_PREFIX = "/"
_LETTER_LOG_PROB = math.log(1 / 26)


class Rule(NamedTuple):
    """A verdict for URLs that match a host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def _word_log_prob(
    word: str, log_probs: Mapping[str, float], oov_log_prob: float
) -> float:
    return log_probs.get(word, oov_log_prob + _LETTER_LOG_PROB * len(word))


def _viterbi_segment(
    name: str, log_probs: Mapping[str, float], oov_log_prob: float
) -> list[str]:
    best_scores, backpointers = [0.0], [0]
    for end in range(1, len(name) + 1):
        starts = range(max(end - _MAX_WORD_LETTERS, 0), end)
        scores = [
            best_scores[start]
            + _word_log_prob(name[start:end], log_probs, oov_log_prob)
            for start in starts
        ]
        best_scores.append(max(scores))
        backpointers.append(starts[scores.index(best_scores[-1])])
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _join_model(df: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df`` to the model rows matching its keys, broadcasting that subset if small."""
    model_subset = model.join(df.select(key).distinct(), key)
    return skew_join(df, lookup_table(model_subset), [key])


@dataclass(frozen=True)
class WordModel:
    """A unigram model backed by a ``(word, log_chance)`` table of log-probabilities.

    An out-of-vocabulary (OOV) word scores ``unknown`` plus a per-letter penalty. ``segment`` and
    ``log_chance`` query the table for a single string; use ``segment_all`` for bulk segmentation.
    """

    log_chances: DataFrame
    unknown: float = math.log(1e-3)
    _asked: dict[str, float] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def segment(self, name: str) -> list[str]:
        """Return the most likely word segmentation of ``name``. Ties favour a longer last word."""
        lengths = range(1, _MAX_WORD_LETTERS + 1)
        self._look_up(
            {name[start : start + n] for start in range(len(name)) for n in lengths}
        )
        return _viterbi_segment(name, self._asked, self.unknown)

    def log_chance(self, word: str) -> float:
        """Return the log-probability of any string treated as a single word."""
        self._look_up({word})
        return self._asked[word]

    def segment_all(self, names: DataFrame) -> DataFrame:
        """Segment each distinct ``name`` and return a ``(name, words)`` lookup table."""
        ship_package(names.sparkSession)
        oov_log_prob = self.unknown

        @F.arrow_udf("array<string>")
        def segment_udf(name_batch: pa.Array, log_probs_batch: pa.Array) -> pa.Array:
            pairs = zip(name_batch.to_pylist(), log_probs_batch.to_pylist())
            splits = [
                _viterbi_segment(name, dict(log_probs or ()), oov_log_prob)
                for name, log_probs in pairs
            ]
            return pa.array(splits, pa.list_(pa.string()))

        # Key substrings by a surrogate ID; copying the name to each is quadratic in its length.
        names_with_id = materialize(
            names.select("name")
            .distinct()
            .withColumn("name_no", F.monotonically_increasing_id())
        )
        longest_substrings = F.regexp_extract_all(
            "name", F.lit(f"(?=(.{{1,{_MAX_WORD_LETTERS}}}))"), 1
        )
        substrings = (
            names_with_id.select(
                "name_no", F.explode(longest_substrings).alias("longest")
            )
            .withColumn("letters", F.explode(F.sequence(F.lit(1), F.length("longest"))))
            .select("name_no", F.left("longest", "letters").alias("word"))
        )
        vocab_matches = (
            _join_model(substrings, self.log_chances, "word")
            .groupBy("name_no")
            .agg(
                F.map_from_entries(F.collect_set(F.struct("word", "log_chance"))).alias(
                    "known"
                )
            )
        )
        with_log_probs = names_with_id.join(vocab_matches, "name_no", "left")
        return lookup_table(
            with_log_probs.select("name", segment_udf("name", "known").alias("words"))
        )

    def _look_up(self, words: set[str]) -> None:
        if uncached := [word for word in words if word not in self._asked]:
            log_probs = dict(
                self.log_chances.filter(F.col("word").isin(uncached)).collect()
            )
            self._asked.update(
                {
                    word: _word_log_prob(word, log_probs, self.unknown)
                    for word in uncached
                }
            )


def train_word_model(
    docs: DataFrame, seed_words: Sequence[str] = BLOCKLIST_WORDS + COMMON_WORDS
) -> WordModel:
    """Train a unigram model on the ASCII words in ``text``, without pruning the vocabulary.

    ``seed_words`` are always in the vocabulary, and share 10% of the probability mass.
    """
    spark = docs.sparkSession
    word_pattern = rf"(?<!\p{{L}})[a-zA-Z]{{1,{_MAX_WORD_LETTERS}}}+(?!\p{{L}})"
    words = docs.select(
        F.explode(extract_all_matches(empty_if_null("text"), word_pattern)).alias(
            "word"
        )
    )
    seed_probs = [(word, 0.1 / len(seed_words)) for word in seed_words]
    with scratch_scope(spark) as persist:
        word_counts = materialize(words.groupBy(F.lower("word").alias("word")).count())
        total = word_counts.agg(F.sum("count")).first()[0] or 1
        corpus_probs = word_counts.select(
            "word", (0.9 * F.col("count") / total).alias("chance")
        )
        probs = corpus_probs.union(
            create_local_df(spark, "word string, chance double", seed_probs)
        )
        log_probs = probs.groupBy("word").agg(
            F.log(F.sum("chance")).alias("log_chance")
        )
        return WordModel(persist(log_probs))


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    return pages.withColumns({"host": url_host("url"), "path": url_path("url")})


def _tokenize_urls(urls: DataFrame, word_model: WordModel, *kept: str) -> DataFrame:
    """Return the ``kept`` columns and one ``token`` row per host word or prefixed path word."""
    parts = F.create_map(F.lit(""), "host", F.lit(_PATH_TOKEN_PREFIX), "path")
    names = urls.select(*kept, F.explode(parts).alias("mark", "part")).select(
        *kept,
        "mark",
        F.explode(extract_all_matches(F.lower("part"), "[a-z]+")).alias("name"),
    )
    return (
        skew_join(names, word_model.segment_all(names), ["name"])
        .select(*kept, "mark", F.explode("words").alias("word"))
        .select(*kept, F.concat("mark", "word").alias("token"))
    )


def generate_weak_labels(
    pages: DataFrame, word_model: WordModel, blocklist: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Label an unlabelled crawl as ``(url, is_blocked)`` by matching blocklist words in hosts."""
    urls = pages.select("url", url_host("url").alias("host"))
    hosts = materialize(urls.select("host").distinct()).withColumn("path", F.lit(""))
    matches = _tokenize_urls(hosts, word_model, "host").filter(
        F.col("token").isin(list(blocklist))
    )
    blocked_hosts = lookup_table(matches.groupBy("host").count())
    labelled = skew_join(urls, blocked_hosts, ["host"], "left")
    return labelled.select("url", F.col("count").isNotNull().alias("is_blocked"))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    rule_matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))


@dataclass(frozen=True)
class UrlClassifier:
    """A naive Bayes model in log-odds of blocking: a prior plus a ``(token, weight)`` table."""

    words: WordModel
    prior: float
    weights: DataFrame

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each ``url``.

        The longest matching rule sets the verdict, with ties broken by rule order. If none matches,
        a page is blocked when its score exceeds 0.5. A null URL, or one without ``://``, has an
        empty host and path and is scored by the prior. All rows are preserved, including
        duplicates, and existing columns with those five names are overwritten. The pages are
        shuffled only if the score table is too large to broadcast. URLs are segmented without
        truncation, and empty input gives empty output.
        """
        # Key tokens by a digest; copying the URL to each is quadratic in its length.
        digest = F.unhex(F.sha2(empty_if_null("url"), 256))
        distinct_urls = materialize(
            pages.select(empty_if_null("url").alias("url")).distinct()
        )
        urls = _with_host_and_path(distinct_urls).withColumn("_address", digest)
        weighted_tokens = _join_model(
            _tokenize_urls(urls, self.words, "_address"), self.weights, "token"
        )
        # Sum as decimals so the result is deterministic regardless of row order.
        weight_sum = (
            F.sum(F.col("weight").cast("decimal(24,18)"))
            .cast("double")
            .alias("_evidence")
        )
        url_scores = lookup_table(weighted_tokens.groupBy("_address").agg(weight_sum))
        scored = skew_join(
            pages.withColumn("_address", digest), url_scores, ["_address"], "left"
        )

        log_odds = self.prior + F.coalesce("_evidence", F.lit(0.0))
        rule = _longest_matching_rule(rules)
        model_verdict = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
        return (
            _with_host_and_path(scored)
            .withColumn("block_score", 1 / (1 + F.exp(-log_odds)))
            .withColumns(
                {"rule": rule[0], "verdict": F.coalesce(rule[1], model_verdict)}
            )
            .drop("_address", "_evidence")
        )


def train_url_classifier(
    labelled: DataFrame,
    word_model: WordModel,
    blocklist: Sequence[str] = BLOCKLIST_WORDS,
    smoothing: float = 0.1,
) -> UrlClassifier:
    """Fit a naive Bayes classifier on all ``(url, is_blocked)`` rows, ignoring null labels.

    Tokens are deduplicated per host, so a host with many pages does not dominate. Each
    ``blocklist`` word gets a pseudocount of 1% of the blocked hosts, with a minimum of five.
    Every token gets a weight. ``smoothing`` is split between the classes in proportion to their
    size, which keeps unseen tokens neutral.
    """
    spark = labelled.sparkSession
    is_blocked = F.col("is_blocked")
    class_counts = F.count_if(is_blocked).alias("blocked"), F.count_if(
        ~is_blocked
    ).alias("allowed")
    urls = _with_host_and_path(labelled.filter(is_blocked.isNotNull()))
    with scratch_scope(spark) as persist:
        host_tokens = materialize(
            _tokenize_urls(urls, word_model, "host", "is_blocked").distinct()
        )
        host_totals = (
            host_tokens.select("host", "is_blocked")
            .distinct()
            .agg(*class_counts)
            .first()
        )
        token_totals = host_tokens.agg(*class_counts).first()
        pseudocounts = [
            (word, max(5.0, host_totals.blocked / 100), 0.0) for word in blocklist
        ]
        counts = create_local_df(
            spark, "token string, blocked double, allowed double", pseudocounts
        ).union(host_tokens.groupBy("token").agg(*class_counts))
        n_blocked = token_totals.blocked + 1
        n_allowed = token_totals.allowed + 1
        epsilon = smoothing / (n_blocked + n_allowed)
        likelihood_ratio = (F.sum("blocked") / n_blocked + epsilon) / (
            F.sum("allowed") / n_allowed + epsilon
        )
        weights = persist(
            counts.groupBy("token").agg(F.log(likelihood_ratio).alias("weight"))
        )
    return UrlClassifier(
        word_model,
        math.log((host_totals.blocked + 1) / (host_totals.allowed + 2)),
        weights,
    )
