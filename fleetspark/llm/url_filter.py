"""Classify URLs with allow/block rules, falling back to a model of the words in their host and path.

Hostnames concatenate words. The Viterbi algorithm segments them into the most likely words under a unigram
model of the crawl's own text, and multinomial naive Bayes scores those words. The classifier is trained on pages
labeled manually or from their text, and can then classify a URL before its page is fetched.
"""

import math
import re
from array import array
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.frames import broadcast_cached, scratch_steps, store, stores_result
from fleetspark.llm.lexicon import Lexicon, map_with_dictionary
from fleetspark.llm.words import count_words, is_letter
from fleetspark.operators.keyed import lookup

ALLOW, BLOCK = "allow", "block"

# Keywords typical of gambling, adult, drug, piracy and advertising sites, used to label pages when no labels are given.
UNWANTED_WORDS = (
    *("casino", "poker", "bets", "betting", "gambling", "jackpot", "roulette"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("warez", "keygen", "phishing", "malware"),
    *("ads", "spam", "clickbait", "payday"),
)

_UNKNOWN_LETTER_PENALTY = math.log(10)
_LETTER_RUN_PATTERN = re.compile(r"[^\W\d_]+")
_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"


@dataclass(frozen=True)
class NaiveBayes:
    """Model of the log odds that a URL is unwanted: a ``prior`` plus a table with the ``weight`` of each ``token``."""

    prior: float
    weights: DataFrame


class Segmenter:
    """Segments a run of letters into its most likely words. An unknown word is ten times less likely per letter.

    If the model is too large for memory, pass only the ``total`` of its counts and call ``split`` with the word
    occurrences for each run.
    """

    def __init__(self, counts: Mapping[str, int], total: int | None = None):
        self._unknown = math.log((total or sum(counts.values())) + 10)
        self._counts = counts
        self._lexicon = Lexicon(counts.items())

    def cost(self, word: str) -> float:
        return self._unknown + (
            -math.log(self._counts[word])
            if word in self._counts
            else len(word) * _UNKNOWN_LETTER_PENALTY
        )

    def tokens(self, host: str, path: str) -> list[str]:
        """Return the words in a host and path. Digits and punctuation act only as separators."""
        return [
            word for run in _extract_letter_runs(host, path) for word in self.split(run)
        ]

    def split(
        self, letters: str, occurrences: Iterable[tuple[int, int, int]] | None = None
    ) -> tuple[str, ...]:
        """Return the most likely segmentation of ``letters``.

        ``occurrences`` holds the ``(start, end, count)`` of each known word, sorted by start.
        """
        matches = iter(
            self._lexicon.occurrences(letters) if occurrences is None else occurrences
        )
        best_costs = array("d", [0.0]) + array("d", [math.inf]) * len(letters)
        backpointers = array("i", [0]) * (len(letters) + 1)

        def relax_edge(start: int, end: int, cost: float) -> None:
            if best_costs[start] + self._unknown + cost < best_costs[end]:
                best_costs[end], backpointers[end] = (
                    best_costs[start] + self._unknown + cost,
                    start,
                )

        match, unknown_start = next(matches, None), 0
        for pos in range(len(letters)):
            while match is not None and match[0] == pos:
                relax_edge(pos, match[1], -math.log(match[2]))
                match = next(matches, None)
            # Either extend the lowest-cost unknown word so far or start a new one at this position.
            if (
                best_costs[pos]
                < best_costs[unknown_start]
                + (pos - unknown_start) * _UNKNOWN_LETTER_PENALTY
            ):
                unknown_start = pos
            relax_edge(
                unknown_start,
                pos + 1,
                (pos + 1 - unknown_start) * _UNKNOWN_LETTER_PENALTY,
            )
        words, end = [], len(letters)
        while end:
            words.append(letters[backpointers[end] : end])
            end = backpointers[end]
        return tuple(reversed(words))


@stores_result
def learn_words(pages: DataFrame, also: Iterable[str] = UNWANTED_WORDS) -> DataFrame:
    """Return the ``count`` of each ``word`` that repeats in the tag-stripped ``html``, plus the words in ``also``.

    Words in ``also`` get a minimum frequency of 1 in 100,000. Strings that occur only once are dropped; otherwise
    a page that mentions its own hostname would prevent that name from being segmented.
    """
    corpus_words_df = store(
        count_words(pages, _page_text(), is_letter, lower=True).filter(
            F.col("count") > 1
        )
    )
    extra_words_df = _create_word_counts_df(
        pages, dict.fromkeys(also, 1 + _total_word_count(corpus_words_df) // 100_000)
    )
    return (
        corpus_words_df.unionByName(extra_words_df)
        .groupBy("word")
        .agg(F.max("count").alias("count"))
    )


@stores_result
def segment_urls(
    pages: DataFrame, words: DataFrame | Mapping[str, int], label: Column | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ASCII-lowercased ``host``, ``path``, and the ``tokens`` of the host and path.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; the path ends at ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``. ``label`` is evaluated on ``pages`` and returned as ``unwanted``.

    Duplicate rows are preserved, other columns are ignored, and empty input produces no rows. URLs are never
    truncated, and segmenting one takes about 200 times its size in task memory.
    """
    url = F.ifnull(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    unwanted = F.lit(label).cast("boolean").alias("unwanted")
    urls_df = pages.select(
        F.col("page_id").cast("long"), host.alias("host"), path.alias("path"), unwanted
    )

    @F.arrow_udf("array<string>")
    def extract_runs(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_letter_runs, hosts.to_pylist(), paths.to_pylist()),
            pa.list_(pa.string()),
        )

    urls_df = store(
        urls_df.withColumn("runs", extract_runs("host", "path"))
    ).withColumn("address", F.xxhash64("runs"))
    runs_df = (
        urls_df.select("address", "runs")
        .distinct()
        .select("address", F.posexplode("runs").alias("place", "run"))
    )
    words = (
        words if isinstance(words, DataFrame) else _create_word_counts_df(pages, words)
    )
    segmentations_df = map_with_dictionary(
        words,
        runs_df.select("run"),
        Segmenter({}, _total_word_count(words)).split,
        pa.list_(pa.string()),
    )
    segmented_runs_df = lookup(runs_df, segmentations_df, {"key": F.xxhash64("run")})
    sorted_runs = F.sort_array(F.collect_list(F.struct("place", "result")))
    tokens_df = segmented_runs_df.groupBy("address").agg(
        F.flatten(sorted_runs["result"]).alias("tokens")
    )
    tokens = F.ifnull("tokens", F.array()).alias("tokens")
    return lookup(urls_df, tokens_df, ["address"]).select(
        "page_id", "host", "path", tokens, "unwanted"
    )


def mentions_keywords(
    words: Iterable[str] = UNWANTED_WORDS, min_matches: int = 1
) -> Column:
    """Return a weak label: whether the tag-stripped text matches ``words`` at least ``min_matches`` times.

    The label is null if ``html`` is null.
    """
    pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
    return F.regexp_count(_page_text(), F.lit(pattern)) >= min_matches


def train(
    segmented_df: DataFrame, unwanted: Column, smoothing: float = 0.1
) -> NaiveBayes:
    """Fit the model on the rows from ``segment_urls`` that have a non-null label. Every token gets a weight.

    Tokens are deduplicated within each URL, and URLs are deduplicated by tokens and label, so a host with
    millions of numbered pages has no more influence than one with a few. Unless both classes have examples, the
    model blocks nothing.
    """
    label = unwanted.alias("unwanted")
    class_counts = [
        F.count_if(F.col("unwanted")).alias("bad"),
        F.count_if(~F.col("unwanted")).alias("good"),
    ]
    with scratch_steps() as store_result:
        examples_df = store(
            segmented_df.select(F.array_distinct("tokens").alias("tokens"), label)
            .dropna()
            .distinct()
        )
        num_positive, num_negative = examples_df.agg(*class_counts).first()
        counts_df = store(
            examples_df.select(F.explode("tokens").alias("token"), "unwanted")
            .groupBy("token")
            .agg(*class_counts)
        )
        vocab_size, positive_total, negative_total = counts_df.agg(
            F.count("*"), F.zeroifnull(F.sum("bad")), F.zeroifnull(F.sum("good"))
        ).first()

        def log_likelihood(count_col: str, total: int) -> Column:
            return F.log(
                (F.col(count_col) + smoothing) / (total + smoothing * vocab_size)
            )

        weights_df = counts_df.select(
            "token",
            (
                log_likelihood("bad", positive_total)
                - log_likelihood("good", negative_total)
            ).alias("weight"),
        )
        if not (num_positive and num_negative):
            return NaiveBayes(0.0, store_result(weights_df.limit(0)))
        return NaiveBayes(
            math.log(num_positive / num_negative), store_result(weights_df)
        )


def judge(
    segmented_df: DataFrame, model: NaiveBayes, rules: Mapping[str, str]
) -> DataFrame:
    """Add the model's ``log_odds``, the matching ``rule`` (or null) and the ``verdict`` to ``segment_urls`` output.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``ALLOW`` or ``BLOCK``. A rule also
    matches the host's subdomains. The longest match takes precedence, with ties broken by the longer host.
    If no rule matches, URLs with positive log odds are blocked. Unknown tokens don't affect the score, so an empty
    URL is classified by the prior alone.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            f"a rule is a host and a path, and either {ALLOW}s or {BLOCK}s"
        )
    get_matcher = broadcast_cached(
        segmented_df.sparkSession, _UrlRuleMatcher, dict(rules)
    )
    tokens_hash = F.xxhash64("tokens")
    token = F.explode(F.array_distinct("tokens")).alias("token")
    tokens_df = (
        segmented_df.select("tokens")
        .distinct()
        .select(tokens_hash.alias("address"), token)
    )
    # Sum in sorted order so that floating-point rounding is deterministic across runs.
    weight_sum = F.aggregate(
        F.sort_array(F.collect_list("weight")),
        F.lit(0.0),
        lambda total, weight: total + weight,
    )
    weight_sums_df = (
        lookup(tokens_df, model.weights, ["token"], "inner")
        .groupBy("address")
        .agg(weight_sum.alias("log_odds"))
    )
    scored_df = lookup(
        segmented_df.drop("log_odds", "rule", "verdict"),
        weight_sums_df,
        {"address": tokens_hash},
    )
    scored_df = scored_df.withColumn("log_odds", F.zeroifnull("log_odds") + model.prior)
    schema = f"{scored_df.schema.toDDL()}, rule string, verdict string"
    return scored_df.mapInArrow(
        lambda batches: map(get_matcher().judge, batches), schema
    )


class _UrlRuleMatcher:
    def __init__(self, rules: dict[str, str]):
        self._verdicts = rules
        self._paths: dict[str, list[str]] = {}
        for rule in rules:
            host, slash, path = rule.partition("/")
            self._paths.setdefault(host, []).append(slash + path)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._paths), default=0
        )

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        log_odds = batch["log_odds"].to_pylist()
        rules = list(
            map(self._rule_for, batch["host"].to_pylist(), batch["path"].to_pylist())
        )
        verdicts = [
            self._verdicts.get(rule, BLOCK if score > 0 else ALLOW)
            for rule, score in zip(rules, log_odds)
        ]
        return batch.append_column("rule", pa.array(rules, pa.string())).append_column(
            "verdict", pa.array(verdicts)
        )

    def _rule_for(self, host: str, path: str) -> str | None:
        labels = host.split(".")[-self._most_labels :]
        domains = (".".join(labels[i:]) for i in range(len(labels)))
        candidates = (
            (domain, prefix)
            for domain in domains
            for prefix in self._paths.get(domain, ())
        )
        return max(
            (
                domain + prefix
                for domain, prefix in candidates
                if path.startswith(prefix)
            ),
            key=len,
            default=None,
        )


def _extract_letter_runs(host: str, path: str) -> list[str]:
    return _LETTER_RUN_PATTERN.findall(f"{host}/{unquote(path)}".lower())


def _create_word_counts_df(pages: DataFrame, counts: Mapping[str, int]) -> DataFrame:
    columns = {
        "word": pa.array(list(counts), pa.string()),
        "count": pa.array(list(counts.values()), pa.int64()),
    }
    return pages.sparkSession.createDataFrame(pa.table(columns))


def _total_word_count(words: DataFrame) -> int:
    return words.agg(F.zeroifnull(F.sum("count"))).first()[0]


def _page_text() -> Column:
    return F.regexp_replace(F.col("html").cast("string"), _MARKUP_PATTERN, " ")
