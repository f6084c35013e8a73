"""Check the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter

import pytest

from fleetspark.llm import jaccard, queries
from fleetspark.llm.jaccard import JoinSettings, deduplicate_by_class, similar_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import get_sample_folder


def brute_force_similarity_classes(rows, settings):
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - settings.words + 1, bool(words)))
        shingle_sets.append(
            {hash(tuple(words[start : start + settings.words])) for start in starts}
        )

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= settings.percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    classes = brute_force_components([doc_id for doc_id, _ in rows], is_similar)
    return Counter(
        (*row, len(shingles)) for row, shingles in zip(classes, shingle_sets)
    )


def summary(classes_df):
    return Counter(
        map(
            tuple,
            classes_df.select(
                "doc_id", "n_links", "component_id", "n_shingles"
            ).collect(),
        )
    )


def make_near_duplicate_corpus():
    rng = random.Random(3)
    base = generate_words(rng, 160)
    boilerplate = generate_words(rng, 60)
    long_doc = generate_words(rng, 9000)
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(120)]
    texts += [boilerplate + generate_words(rng, rng.randint(0, 25)) for _ in range(60)]
    texts += [generate_words(rng, rng.randint(1, 6)) for _ in range(60)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 40),
        apply_random_edits(rng, long_doc, 900),
        [word.upper() for word in base],
    ]
    # Add a chain in which only neighbouring documents are similar, and pairs at and just below each threshold.
    texts += [long_doc[start : start + 100] for start in range(0, 120, 4)]
    texts += [[f"u{i}" for i in range(length)] for length in (83, 84, 91, 92, 102, 104)]
    rows = list(zip(rng.sample(range(1000, 9000), len(texts)), map(" ".join, texts)))
    return [
        *rows,
        rows[0],
        rows[-1],
        *EDGE_CASE_TEXTS,
        (906, ""),
        (None, " ".join(base)),
        (rows[1][0], "an id used twice"),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(3, 90),
        JoinSettings(5, 80, shard_shingles=5000, block_sets=50),
        JoinSettings(1, 50, orders=5),
    ],
)
def test_similarity_join_matches_brute_force(session, settings):
    rows = make_near_duplicate_corpus()
    assert summary(
        similar_documents(make_documents_df(session, rows), settings)
    ) == brute_force_similarity_classes(rows, settings)


def test_pass_count_grows_with_corpus_size_up_to_limit():
    passes = [
        JoinSettings().for_corpus(n_sets, 300 * n_sets).passes
        for n_sets in (10**3, 10**5, 10**6, 10**7, 10**10)
    ]
    assert passes == [2, 2, 3, 5, 5]


def test_large_clusters_match_brute_force_with_fewer_comparisons(session, monkeypatch):
    rng = random.Random(4)
    comparison_count = session.sparkContext.accumulator(0)
    original_similar = jaccard._similar

    def count_comparisons(settings, left, right):
        comparison_count.add(len(left) * len(right))
        return original_similar(settings, left, right)

    # Two large clusters connected by a single similar pair, and a third cluster with outliers.
    words = [f"u{i}" for i in range(120)]
    base = generate_words(rng, 100)
    texts = [words[:100] + [f"a{n}"] for n in range(200)] + [
        [f"b{n}"] + words[11:111] for n in range(200)
    ]
    texts += [words[:101], words[10:111]] + [
        apply_random_edits(rng, base, 1 + 2 * (n % 20 == 0)) for n in range(200)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    settings = JoinSettings(block_sets=40, count_links=False)
    monkeypatch.setattr(jaccard, "_similar", count_comparisons)
    classes = similar_documents(make_documents_df(session, rows), settings).collect()
    actual = [
        (row.doc_id, row.class_key is not None, row.component_id) for row in classes
    ]
    expected = [
        (doc_id, n_links > 0, component_id)
        for doc_id, n_links, component_id, _ in brute_force_similarity_classes(
            rows, settings
        )
    ]
    assert sorted(actual) == sorted(expected)
    assert comparison_count.value < 400**2 / 2


def test_deduplication_keeps_one_row_per_class_with_all_columns(session):
    text, other_text = (
        " ".join(generate_words(random.Random(seed), 200)) for seed in (1, 2)
    )
    expected = [
        (1, text),
        (4, other_text),
        (5, ""),
        (5, ""),
        (6, None),
        (None, "without an id"),
        (2, "another text of id 2"),
    ]
    expected += [(None, "also without an id")]
    duplicates = [
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (9, other_text.replace("w", "W")),
        expected[5],
        expected[7],
    ]
    docs_df = make_documents_df(session, expected + duplicates)
    deduplicated_df = deduplicate_by_class(docs_df, similar_documents(docs_df))
    assert Counter(deduplicated_df.collect()) == Counter(
        make_documents_df(session, expected).collect()
    )


def test_empty_input_returns_no_rows(session):
    assert similar_documents(make_documents_df(session, [])).isEmpty()


def test_jaccard_query_matches_brute_force_on_sample_data(spark):
    folder = str(get_sample_folder("sf0.01"))
    rows = queries.read(spark, folder, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, n_shingles, component_id)
        for doc_id, _, component_id, n_shingles in brute_force_similarity_classes(
            rows, JoinSettings(3, 90)
        ).elements()
    ]
    assert sorted(queries.shingle_jaccard_join(spark, folder).collect()) == sorted(
        expected
    )
