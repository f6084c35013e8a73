"""Check that targets are proportional to the weights, up to each source's cap, and that the mix meets them."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetspark.llm import queries
from fleetspark.llm.mixing import assign_round_robin_weights, apply_mix_plan, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, split_words
from tests.support import get_sample_folder

SOURCE_SIZES = {
    "big": 400,
    "B": 12,
    "a": 3,
    "é": 40,
    "😀": 25,
    "\uffff": 1,
    "": 60,
    None: 30,
}


def make_corpus():
    rng = random.Random(1)
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * rng.randint(1, 60), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        *rows[-2:] * 3,
        *((doc_id, text, None, "a") for doc_id, text in EDGE_CASE_TEXTS),
        (990, None, None, "hollow"),
    ]


def reference_mixing_targets(sizes, share):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = Fraction(
            share * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                3 * sizes[source], weights.pop(source) * words_per_weight
            )
    return targets


@pytest.mark.parametrize("share", [1, 0.25, 5])
def test_each_source_is_within_half_a_document_of_target(session, share):
    docs_df = make_documents_df(session, make_corpus())
    sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in make_corpus():
        sizes[source] += len(split_words(text))
    plan_rows = plan_mix(
        docs_df, assign_round_robin_weights(docs_df, (1, 2, 3)), share
    ).collect()
    targets = reference_mixing_targets(sizes, share)
    assert len(plan_rows) == len(make_corpus())
    for row in plan_rows:
        assert (row["size"], row.source_size) == (
            len(split_words(row.row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
        assert not row["size"] or abs(row.copies - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 30 for source, target in targets.items()
    )


@pytest.mark.parametrize("share", [1, 0.25, 5])
def test_exact_mix_meets_targets_to_nearest_word(session, share):
    mixed_whitespace_text = " \n" + "".join(
        f"😀{i}\u00a0é" + (" ", "\t\r\n", "  ")[i % 3] for i in range(9000)
    )
    rows = [*make_corpus(), (991, mixed_whitespace_text, "en", "one long text")]
    docs_df = make_documents_df(session, rows).withColumn("n_chars", F.length("text"))
    original_texts = {row[0]: row[1] for row in rows}
    plan_df = plan_mix(
        docs_df, assign_round_robin_weights(docs_df, (1, 2, 3)), share, exact=True
    )
    plan_rows = plan_df.collect()
    mixed_df = apply_mix_plan(plan_df)
    assert mixed_df.dtypes == docs_df.dtypes and all(
        0 <= row.taken <= 3 * row["size"] for row in plan_rows
    )

    sampled_words = Counter()
    truncated_docs = Counter()
    for row in mixed_df.collect():
        words = split_words(row.text)
        assert original_texts[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        assert words and words == split_words(original_texts[row.doc_id])[: len(words)]
        sampled_words[row.source] += len(words)
        truncated_docs[row.source] += row.text != original_texts[row.doc_id]
    assert all(abs(sampled_words[row.source] - row.target) <= 0.5 for row in plan_rows)
    assert sampled_words.total() == sum(row.taken for row in plan_rows) and max(
        truncated_docs.values()
    ) == (share < 3)


def test_source_mix_query_meets_targets_for_small_sources(spark):
    totals_df = (
        queries.source_mix(spark, str(get_sample_folder("sf0.001")))
        .groupBy("source", "target")
        .sum("taken")
    )
    assert (
        max(
            abs(sampled_words - target)
            for _, target, sampled_words in totals_df.collect()
        )
        <= 0.5
    )


def test_mix_depends_on_seed_but_not_partitioning(session):
    docs_df = make_documents_df(session, make_corpus())
    weights = assign_round_robin_weights(docs_df, (1, 2, 3))
    expected = Counter(
        row.row
        for row in plan_mix(docs_df, weights).collect()
        for _ in range(row.copies)
    )
    assert (
        Counter(apply_mix_plan(plan_mix(docs_df.repartition(5), weights)).collect())
        == expected
    )
    assert (
        Counter(apply_mix_plan(plan_mix(docs_df, weights, seed=1)).collect())
        != expected
    )


def test_empty_input_returns_no_rows(session):
    docs_df = make_documents_df(session, [])
    assert plan_mix(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3))).isEmpty()
