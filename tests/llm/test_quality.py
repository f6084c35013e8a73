"""Test the language model against a reference implementation, and the quality classifier on held-out text."""

import math
import random
from collections import Counter, defaultdict
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import frames, kneser_ney, quality, queries
from fleetspark.llm.kneser_ney import ModelSettings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    split_words,
)
from tests.support import get_sample_folder


class ReferenceKneserNeyModel:
    """Recursive in-memory reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.known = {word for text in texts for word in split_words(text)}
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for order in range(settings.order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[order] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[order] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[order]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = split_words(text)
        order = self.settings.order
        tokens = [word if word in self.known else "<unk>" for word in words]
        padded = ["<s>"] * (order - 1) + tokens + ["</s>"] * bool(words)
        return [
            tuple(padded[start : start + order])
            for start in range(len(padded) - order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        following = self.following[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        discounts = self.discounts[len(ngram)]
        if not following:
            return lower_order_prob
        count, discount_mass = following.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in following.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(following.values())

    def perplexity(self, text):
        probabilities = list(map(self.probability, self.grams(text)))
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.mark.parametrize(
    "settings", [ModelSettings(2), ModelSettings(3, shard_words=500), ModelSettings(5)]
)
def test_sharded_perplexities_match_reference(session, settings):
    rng = random.Random(1)
    train_texts = [
        " ".join(generate_words(rng, rng.randint(1, 200))) for _ in range(60)
    ] + [None, "", "w1 " * 9]
    rows = [
        *enumerate(
            train_texts[:5]
            + [" ".join(generate_words(rng, 80)) for _ in range(20)]
            + ["w2 " * 30]
        ),
        *EDGE_CASE_TEXTS,
    ]
    model = kneser_ney.train(
        make_documents_df(session, enumerate(train_texts)), settings
    )
    docs = make_documents_df(session, rows + rows[:2])
    result_df = docs.select("text", frames.row_key()).join(
        kneser_ney.compute_perplexities(docs, model), "row_key"
    )
    reference = ReferenceKneserNeyModel(train_texts, settings)
    expected = {
        text: reference.perplexity(text) for _, text in rows if split_words(text)
    }
    assert {row.text: row.perplexity for row in result_df.collect()} == pytest.approx(
        expected
    )
    context = reference.grams(train_texts[0])[4][:-1]
    tokens = [*reference.known, "<unk>", "</s>"]
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)


def test_chunked_ngram_counts_match_reference_perplexities(session, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", 7)
    texts = [" ".join(generate_words(random.Random(seed), 60)) for seed in range(40)]
    model = kneser_ney.train(make_documents_df(session, enumerate(texts[:30])))
    result_df = kneser_ney.compute_perplexities(
        make_documents_df(session, enumerate(texts)), model
    )
    expected = map(
        ReferenceKneserNeyModel(texts[:30], ModelSettings()).perplexity, texts
    )
    assert model.counts.count() > 30 * model.shards
    assert sorted(row.perplexity for row in result_df.collect()) == pytest.approx(
        sorted(expected)
    )


def test_replicated_small_model_matches_reference(spark):
    custom_session = spark.newSession()
    custom_session.conf.set(
        "spark.sql.shuffle.partitions", str(3 * spark.sparkContext.defaultParallelism)
    )
    train_texts = ["w1 w2 w1 w2 w3"]
    texts = [" ".join(generate_words(random.Random(seed), 9)) for seed in range(60)]
    model = kneser_ney.train(make_documents_df(custom_session, enumerate(train_texts)))
    reference = ReferenceKneserNeyModel(train_texts, ModelSettings())
    result_df = kneser_ney.compute_perplexities(
        make_documents_df(custom_session, enumerate(texts)), model
    )
    assert sorted(row.perplexity for row in result_df.collect()) == pytest.approx(
        sorted(map(reference.perplexity, texts))
    )


def test_large_vocabulary_retains_rare_words(session):
    common_texts = [
        " ".join(f"c{i}" for i in range(start, start + 700))
        for start in range(0, 70_000, 700)
    ]
    train_texts = (
        common_texts * 3 + ["kleine Sprachen zählen auch"] * 2 + ["seen only once"]
    )
    texts = [
        "kleine Sprachen zählen auch",
        "seen only once",
        "none of these occurs",
        "c69999 auch c5 c6 new",
    ]
    docs = make_documents_df(session, enumerate(texts))
    reference = ReferenceKneserNeyModel(train_texts, ModelSettings())
    scores_df = kneser_ney.compute_perplexities(
        docs, kneser_ney.train(make_documents_df(session, enumerate(train_texts)))
    )
    actual = dict(
        docs.select("text", frames.row_key())
        .join(scores_df, "row_key")["text", "perplexity"]
        .collect()
    )
    assert 100 * max(actual[texts[0]], actual[texts[1]]) < actual[texts[2]]
    assert actual == pytest.approx({text: reference.perplexity(text) for text in texts})


def test_rejects_ngram_order_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        ModelSettings(order=1)


def reference_cutoffs(verdicts, quantile, unknown_perplexity):
    """Return per-language cutoffs that blend the language and pooled quantiles, weighted by trusted text count."""
    log_perplexities = defaultdict(list)
    log_unknown = math.log(unknown_perplexity)
    for row in (row for row in verdicts if row.trusted):
        log_perplexities[row.lang].append(math.log(row.perplexity))
    nearest_rank = partial(np.quantile, q=quantile, method="inverted_cdf")
    global_median = np.median(np.concatenate(list(log_perplexities.values())))
    normalized = [
        (value - np.median(values)) / (log_unknown - np.median(values))
        for values in log_perplexities.values()
        for value in values
    ]
    normal_estimate = (
        np.quantile(normalized, 0.9)
        * NormalDist().inv_cdf(quantile)
        / NormalDist().inv_cdf(0.9)
    )
    cutoffs = {}
    for language, values in log_perplexities.items():
        normalized_cutoff = (
            len(values) * max(nearest_rank(normalized), normal_estimate) + 0.75
        ) / (len(values) + 1)
        pooled = np.average(
            [max(np.median(values), global_median), log_unknown],
            weights=[1 - normalized_cutoff, normalized_cutoff],
        )
        weights = [len(values), 1 / (1 - quantile)]
        cutoffs[language] = math.exp(
            np.average([nearest_rank(values), pooled], weights=weights)
        )
    return cutoffs


def test_applies_per_language_cutoffs_and_handles_edge_cases(session):
    rng = random.Random(2)
    rows = [(doc_id, " ".join(generate_words(rng, 150)), "en") for doc_id in range(100)]
    rows += [
        (doc_id, " ".join(rng.choices("abcdef", k=150)), None)
        for doc_id in range(100, 200)
    ]
    # Deliberately garbled text.
    junk_rows = [
        (200, "$$$ zz### q!! " * 30, "en"),
        (201, "w1 " * 90, "en"),
        (202, " ".join(generate_words(rng, 150)), None),
    ]
    rows += [
        *junk_rows,
        junk_rows[0],
        rows[1],
        (203, "$$$ zz###", "xx"),
        *((doc_id, text, "xx") for doc_id, text in EDGE_CASE_TEXTS),
    ]
    docs = make_documents_df(session, rows)
    verdicts_df = quality.classify(
        docs, session.range(0, 200, 2).toDF("doc_id"), trusted_quantile=0.9
    )

    verdicts = verdicts_df.collect()
    trusted_docs = docs.filter("doc_id < 200 AND doc_id % 2 = 0")
    fold_models = (
        kneser_ney.train(trusted_docs.filter(f"pmod(xxhash64(text), 2) = {fold}"))
        for fold in (0, 1)
    )
    cutoffs = reference_cutoffs(
        verdicts, 0.9, max(model.unknown_perplexity for model in fold_models)
    )
    for language in ("en", None):
        language_rows = [row for row in verdicts if row.lang == language]
        assert all(
            row.cutoff == pytest.approx(cutoffs[language], 3e-3)
            for row in language_rows
        )
        assert all(
            row.kept == (row.perplexity <= row.cutoff and row.doc_id != 201)
            for row in language_rows
        )
    assert [row.repetition for row in verdicts if row.doc_id == 201] == [89 / 91]
    rejected_ids = {row.doc_id for row in verdicts if not row.kept}
    assert len(verdicts) == len(rows) and rejected_ids - set(range(200)) == {
        200,
        201,
        202,
        203,
        *dict(EDGE_CASE_TEXTS),
    }
    assert all(
        row.kept == (row.perplexity <= row.cutoff)
        for row in verdicts
        if row.lang == "xx" and row.perplexity
    )
    expected = Counter(row for row in docs.collect() if row.doc_id not in rejected_ids)
    assert Counter(quality.filter_accepted(docs, verdicts_df).collect()) == expected


def test_rejects_junk_making_up_a_third_of_a_language(session):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(generate_words(rng, 100)), "en" if doc_id < 60 else "de")
        for doc_id in range(120)
    ]
    # Synthetic garbled text: exact duplicates (ten mislabeled as trusted), followed by distinct junk documents.
    rows += [(doc_id, "$$$ zz### q!! " * 30, "en") for doc_id in range(120, 150)]
    rows += [
        (doc_id, " ".join(f"{word}%%%" for word in generate_words(rng, 100)), "de")
        for doc_id in range(150, 180)
    ]
    trusted_ids = session.range(130).toDF("doc_id")
    verdicts_df = quality.classify(
        make_documents_df(session, rows), trusted_ids, trusted_quantile=0.95, passes=1
    )
    accepted_ids = {row.doc_id for row in verdicts_df.collect() if row.kept}
    assert max(accepted_ids) < 120 and len(accepted_ids) >= 0.95 * 120


def test_filters_languages_with_few_or_no_trusted_texts(session):
    rng = random.Random(4)

    def generate_text(suffix=""):
        return " ".join(word + suffix for word in generate_words(rng, 150))

    rows = [
        (doc_id, generate_text(), "en" if doc_id < 60 else None) for doc_id in range(80)
    ]
    rows += [(doc_id, generate_text("ez"), "fr") for doc_id in range(80, 100)]
    # Synthetic garbled text. It makes up most of "fr", the language with few trusted texts.
    rows += [
        (doc_id, generate_text("%%%"), "fr" if doc_id < 140 else None)
        for doc_id in range(100, 150)
    ]
    trusted_ids = session.range(60).union(session.range(80, 88)).toDF("doc_id")
    verdicts = quality.classify(
        make_documents_df(session, rows), trusted_ids, passes=1
    ).collect()
    assert all(row.cutoff for row in verdicts) and not any(
        row.kept for row in verdicts if row.doc_id >= 100
    )
    accepted_counts = Counter(row.lang for row in verdicts if row.kept)
    assert (
        accepted_counts["en"] == 60
        and accepted_counts["fr"] >= 18
        and accepted_counts[None] >= 18
    )


@pytest.mark.parametrize("sizes", [(19, 20, 151), (20,)])
def test_tolerates_one_mislabeled_text_across_trusted_set_sizes(session, sizes):
    rng, rows, trusted_ids = random.Random(6), [], []
    for size in sizes:
        # The last 100 texts are deliberately garbled. Mislabeled examples add some of their words to the vocabulary.
        suffixes = [f"-{size}"] * 300 + ["%%%"] * 100
        texts = [
            " ".join(word + suffix for word in generate_words(rng, 150))
            for suffix in suffixes
        ]
        rows += [(1000 * size + i, text, str(size)) for i, text in enumerate(texts)]
        trusted_ids += [(1000 * size + i,) for i in (*range(size - 1), 300)]
    rows += [
        (
            300 + i,
            " ".join(f"{word}###" for word in generate_words(rng, 150)),
            "only junk",
        )
        for i in range(100)
    ]
    verdicts = quality.classify(
        make_documents_df(session, rows), make_documents_df(session, trusted_ids)
    ).collect()
    accepted_counts = Counter(
        (row.lang, row.doc_id % 1000 < 300) for row in verdicts if row.kept
    )
    assert all(
        accepted_counts[str(size), True] >= 0.98 * 300
        and accepted_counts[str(size), False] <= 5
        for size in sizes
    )
    assert not accepted_counts["only junk", False]


def test_extra_passes_for_short_texts_do_not_change_scores(session):
    rng = random.Random(5)
    docs = make_documents_df(
        session, [(doc_id, " ".join(generate_words(rng, 5))) for doc_id in range(1500)]
    )

    def compute_scores(passes):
        return dict(
            quality.classify(docs, docs, passes=passes)
            .select("doc_id", "perplexity")
            .collect()
        )

    assert kneser_ney.train(docs.filter("doc_id < 700")).scoring_bulk > 1.5
    assert len(baseline := compute_scores(2)) == 1500 and compute_scores(
        1
    ) == pytest.approx(baseline)


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_accepts_all_nonempty_texts_when_none_are_trusted(session, rows):
    verdicts_df = quality.classify(
        make_documents_df(session, rows), make_documents_df(session, []), passes=1
    )
    assert {row.doc_id: row.kept for row in verdicts_df.collect()} == {
        doc_id: bool(text) for doc_id, text in rows
    }


def test_models_and_cutoffs_use_all_ids_of_large_trusted_set(session):
    rng = random.Random(7)
    docs = make_documents_df(
        session,
        [(doc_id, " ".join(generate_words(rng, 60)), "en") for doc_id in range(80)],
    )
    expected, actual = (
        quality.classify(docs, session.range(num_ids).toDF("doc_id"), passes=1)
        .orderBy("doc_id")
        .collect()
        for num_ids in (80, 2_500_000)
    )
    assert [row.trusted for row in actual] == [True] * 80
    assert [row.perplexity for row in actual] == pytest.approx(
        [row.perplexity for row in expected]
    )
    assert [(row.cutoff, row.kept) for row in actual] == [
        (row.cutoff, row.kept) for row in expected
    ]


def test_trusted_ids_exclude_documents_with_any_bad_label(session):
    rows = [
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
    ]
    labels_df = table(
        session, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    assert {row.doc_id for row in quality.get_trusted_ids(labels_df).collect()} == {
        1,
        2,
    }


def test_held_out_accuracy_on_sample_data(spark):
    folder = str(get_sample_folder("sf0.01"))
    verdicts_df = queries.quality_classifier(spark, folder).join(
        queries.read(spark, folder, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.2
