"""Quality filter that rejects documents with much higher perplexity than the trusted text in their language.

A model underestimates the perplexity of its own training data. Texts are therefore split into two folds by
hash, and each fold is scored by a model trained on the trusted documents in the other. All scores are then
held out, and the scores of the trusted documents provide the reference distribution for good text.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm import frames
from fleetspark.llm.frames import store, stores_result, wrap_rows
from fleetspark.llm.kneser_ney import ModelSettings, compute_perplexities, train
from fleetspark.operators.keyed import lookup, union_by_name

# Quantiles are exact over perplexities rounded up to log-scale bins that are 0.1% apart.
_LOG_PERPLEXITY_SCALE = 1000
# Quantile used to measure the spread of good text. It is robust to a few mislabelled documents.
_SPREAD_QUANTILE = 0.9
# Upper bound for good text, as a fraction of the distance from its language's median to the gibberish score.
_CUTOFF_INTERPOLATION_FACTOR = 0.75


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return each ``doc_id`` labelled with ``quality`` 1, unless any label marks it as low quality or ``toxic``."""
    doc_labels = labels.groupBy(frames.doc_id()).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


@stores_result
def classify(
    docs: DataFrame,
    trusted: DataFrame,
    model: ModelSettings = ModelSettings(),
    trusted_quantile: float = 0.995,
    max_repetition: float = 0.5,
    max_broadcast: int = 2_000_000,
    passes: int = 2,
) -> DataFrame:
    """Classify every row of ``docs`` (``doc_id``, ``text``, ``lang``), given the ``doc_id`` of ``trusted`` documents.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``cutoff``, ``kept``, ``repetition``, ``trusted`` and ``row_key``.
    A text is kept if its perplexity is within its language's cutoff, unless more than ``max_repetition`` of its
    words repeat the previous word: spam that repeats one frequent word has lower perplexity than any prose.

    The cutoff is the ``trusted_quantile`` of the language's distinct trusted texts, shrunk towards an estimate
    pooled across all languages; the smaller the sample, the stronger the shrinkage. High outliers among the trusted
    texts are treated as mislabelled. A clean corpus therefore loses almost nothing, and no amount of low-quality
    text can raise the cutoff. A language without trusted text falls back to the pooled estimate, so label some
    documents in every language you want to keep. The cutoff is null only if no language has trusted text.

    All trusted documents are used for the models and the cutoffs. Up to ``max_broadcast`` ids are broadcast to
    avoid shuffling the corpus. Each fold is scored in ``passes`` batches to reduce peak disk usage, and in more
    when the model has more shards than a text has words. Neither setting affects the results.

    A document without words has no perplexity and is rejected. Null is treated as a separate language, a null id
    is never trusted, duplicate rows and ties get the same result, and empty input returns no rows. Each text is
    loaded whole by its task, which needs roughly 50 times the text's size in memory.
    """
    if not 0.5 <= trusted_quantile < 1:
        raise ValueError("the trusted quantile must be at least 0.5 and below 1")
    docs = docs.select(frames.doc_id(), frames.text(), F.col("lang").cast("string"))
    trusted = store(
        trusted.select(frames.doc_id())
        .dropna()
        .distinct()
        .withColumn("trusted", F.lit(True))
    )
    trusted = trusted.hint("broadcast" if trusted.count() <= max_broadcast else "merge")
    unknown_perplexities = []

    @stores_result
    def score_fold(fold: int) -> DataFrame:
        fitted_model = train(
            docs.filter(_hash_bucket(2) != fold).join(trusted, "doc_id", "left_semi"),
            model,
        )
        unknown_perplexities.append(fitted_model.unknown_perplexity)
        num_batches = int(passes * fitted_model.scoring_bulk)
        batches = (
            docs.filter(_hash_bucket(2 * num_batches) == bucket)
            for bucket in range(fold, 2 * num_batches, 2)
        )
        return union_by_name(
            store(compute_perplexities(batch, fitted_model)) for batch in batches
        )

    doc_keys = docs.select(
        "doc_id", "lang", frames.row_key(), F.xxhash64("text").alias("text_key")
    )
    doc_keys = doc_keys.join(trusted, "doc_id", "left").fillna({"trusted": False})
    scored = store(
        lookup(doc_keys, score_fold(0).unionByName(score_fold(1)), ["row_key"])
    )
    has_low_repetition = (F.col("repetition") <= max_repetition).eqNullSafe(True)
    gibberish_score = math.log(max(unknown_perplexities)) * _LOG_PERPLEXITY_SCALE
    with_cutoffs = _with_language_cutoff(
        scored,
        scored.filter(F.col("trusted") & has_low_repetition),
        trusted_quantile,
        gibberish_score,
    )
    is_accepted = (
        has_low_repetition
        & F.ifnull(_perplexity_bin() <= F.col("highest"), F.lit(True))
    ).alias("kept")
    cutoff = F.exp(F.col("highest") / _LOG_PERPLEXITY_SCALE).alias("cutoff")
    return with_cutoffs.select(
        "doc_id",
        "lang",
        "perplexity",
        cutoff,
        is_accepted,
        "repetition",
        "trusted",
        "row_key",
    )


def filter_accepted(docs: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return the documents accepted by ``classify``, with all their columns."""
    rejected = classifications.filter(~F.col("kept")).select("row_key").distinct()
    return lookup(
        wrap_rows(docs, frames.row_key()), rejected, ["row_key"], "left_anti"
    ).select("row.*")


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(num_buckets))


def _perplexity_bin() -> Column:
    return F.ceil(F.log("perplexity") * _LOG_PERPLEXITY_SCALE)


def _with_language_cutoff(
    scored: DataFrame, examples: DataFrame, quantile: float, gibberish_score: float
) -> DataFrame:
    """Add the ``highest`` perplexity bin accepted for each row's language, estimated from the scored ``examples``.

    The less training data a language has, the closer its good text scores to ``gibberish_score``. Scores are
    therefore normalized by the distance from the language's median to that score before they are pooled.
    """
    texts = store(
        examples.groupBy("lang", "text_key").agg(
            F.max(_perplexity_bin()).alias("point")
        )
    )
    medians = texts.groupBy("lang").agg(F.median("point").alias("median"))

    def distance_to_gibberish(score: Column) -> Column:
        return F.greatest(gibberish_score - score, F.lit(1))

    normalized_score = (F.col("point") - F.col("median")) / distance_to_gibberish(
        F.col("median")
    )
    texts = lookup(texts, medians, ["lang"], nulls_match=True)
    count, global_median, spread = texts.agg(
        F.count("*"),
        F.median("point"),
        F.percentile(normalized_score, _SPREAD_QUANTILE),
    ).first()
    if not count:
        return scored.withColumn("highest", F.lit(None).cast("long"))
    inliers = store(
        _remove_outliers(texts.withColumn("share", normalized_score), spread)
    )

    def quantile_of(column: str) -> Column:
        return F.expr(f"percentile_disc({quantile}D) WITHIN GROUP (ORDER BY {column})")

    # A small sample underestimates the tail, so use the quantile of a normal distribution as a lower bound.
    normal_estimate = (
        spread * NormalDist().inv_cdf(quantile) / NormalDist().inv_cdf(_SPREAD_QUANTILE)
    )
    normalized_cutoff = min(
        max(inliers.agg(quantile_of("share")).first()[0], normal_estimate),
        _CUTOFF_INTERPOLATION_FACTOR,
    )

    lang_aggs = F.count("*").alias("texts"), quantile_of("point").alias("own")
    with_lang_stats = lookup(
        scored,
        store(inliers.groupBy("lang", "median").agg(*lang_aggs)),
        ["lang"],
        nulls_match=True,
    )
    # The median of a small sample is unreliable, and far too low if the texts are near-duplicates.
    median = F.greatest("median", F.lit(global_median))
    margin = F.zeroifnull(
        (_CUTOFF_INTERPOLATION_FACTOR - normalized_cutoff) / (F.col("texts") + 1)
    )
    pooled_cutoff = median + (normalized_cutoff + margin) * distance_to_gibberish(
        median
    )
    weight = F.col("texts") / (F.col("texts") + 1 / (1 - quantile))
    return with_lang_stats.withColumn(
        "highest",
        F.ceil(pooled_cutoff + F.zeroifnull(weight * (F.col("own") - pooled_cutoff))),
    )


def _remove_outliers(texts: DataFrame, spread: float) -> DataFrame:
    """Drop texts that score near gibberish or past the first gap wider than ``spread`` above their language's median."""
    normalized_score = F.col("share")
    # Deduplicate so that each window partition holds only one row per perplexity bin.
    distinct_scores = (
        texts.filter(normalized_score >= 0).select("lang", normalized_score).distinct()
    )
    gaps = distinct_scores.withColumn(
        "gap",
        normalized_score
        - F.lag(normalized_score).over(
            Window.partitionBy("lang").orderBy(normalized_score)
        ),
    )
    outlier_thresholds = (
        gaps.filter(F.col("gap") > spread)
        .groupBy("lang")
        .agg(F.min(normalized_score).alias("first_stray"))
    )
    limit = F.least("first_stray", F.lit(_CUTOFF_INTERPOLATION_FACTOR))
    return lookup(texts, outlier_thresholds, ["lang"], nulls_match=True).filter(
        normalized_score < limit
    )
