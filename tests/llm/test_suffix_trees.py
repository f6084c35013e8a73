"""Test substring deduplication against a brute-force sliding window search."""

import hashlib
import random
from collections import Counter

import pytest

from fleetspark.llm import queries
from fleetspark.llm.suffix_trees import SuffixTreeSettings, remove_repeated_passages
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import get_sample_folder


def brute_force_deduplicate(rows, window):
    """Yield (doc_id, word count, removed positions, retained words) for each row."""
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_ids.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        removed_positions = {
            pos
            for s in starts
            if min_doc_ids[words[s : s + window]] < doc_id
            for pos in range(s, s + window)
        }
        yield doc_id, len(words), frozenset(removed_positions), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def make_repetitive_corpus(window):
    rng = random.Random(window)
    passage = generate_words(rng, 2 * window)
    short_passage = generate_words(rng, max(1, window // 2))
    base_words = generate_words(rng, 300)
    texts = [
        generate_words(rng, 30) + passage + generate_words(rng, rng.randint(0, 5))
        for _ in range(700)
    ]
    texts += [
        generate_words(rng, window) + short_passage + generate_words(rng, window)
        for _ in range(300)
    ]
    texts += [apply_random_edits(rng, base_words, rng.randint(0, 6)) for _ in range(30)]
    texts += [
        ["only"] + base_words[7 : 7 + length] + ["here"]
        for length in (window - 1, window, window + 1)
    ]
    texts += [["echo"] * length for length in (3000, window - 1, window, 400)] + [
        ["ab", "ba"] * 200
    ] * 2
    texts += [
        generate_words(rng, 70) * 3,
        generate_words(rng, 20_000) + base_words[-window:],
    ]
    rows = list(zip(rng.sample(range(1000, 9000), len(texts)), map(" ".join, texts)))
    same_id_text = " ".join(generate_words(rng, 90))
    return [
        *rows,
        rows[3],
        *EDGE_CASE_TEXTS,
        (None, " ".join(base_words)),
        (10, same_id_text),
        (10, same_id_text),
        (10, f"{same_id_text} and more"),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SuffixTreeSettings(),
        SuffixTreeSettings(50, 500),
        SuffixTreeSettings(11, 3000),
        SuffixTreeSettings(3),
    ],
)
def test_deduplication_matches_brute_force(session, settings):
    rows = make_repetitive_corpus(settings.window)
    actual = remove_repeated_passages(
        make_documents_df(session, rows), settings
    ).collect()
    summaries = []
    for row in actual:
        removed_positions = frozenset(
            pos for start, end in row.removed for pos in range(start, end)
        )
        assert row.n_removed == len(removed_positions) and all(
            a.end < b.start for a, b in zip(row.removed, row.removed[1:])
        )
        summaries.append(
            (row.doc_id, row.n_words, removed_positions, tuple(split_words(row.text)))
        )
    assert Counter(summaries) == Counter(brute_force_deduplicate(rows, settings.window))


def test_preserves_whitespace_in_retained_text(session):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b\nc   z\n")]
    result_df = remove_repeated_passages(
        make_documents_df(session, rows), SuffixTreeSettings(3)
    ).select("doc_id", "text")
    assert dict(result_df.collect()) == {1: "a b c", 2: " x\ty\n\nz\n"}


def test_no_false_positives_among_many_texts_differing_by_one_word(spark):
    template = " ".join(f"t{i}" for i in range(49))
    docs = spark.range(400_000).selectExpr(
        "id AS doc_id", f"concat('{template} order', id) AS text"
    )
    assert remove_repeated_passages(docs).filter("n_removed > 0").isEmpty()


def test_handles_32_bit_hash_collisions_and_preserves_other_columns(session):
    template = " ".join(f"t{i}" for i in range(49))
    rows = [(1, f"{template} order93573", "en"), (2, f"{template} order322763", "de")]
    result_df = remove_repeated_passages(make_documents_df(session, rows)).select(
        "doc_id", "text", "lang", *CONFLICTING_COLUMN_NAMES
    )
    assert sorted(result_df.collect()) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows
    ]


def test_empty_input_returns_no_rows(session):
    assert remove_repeated_passages(make_documents_df(session, [])).isEmpty()


def test_query_returns_sha256_of_retained_words(spark):
    folder = str(get_sample_folder("sf0.01"))
    rows = queries.read(spark, folder, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            num_words,
            len(removed_positions),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, num_words, removed_positions, retained_words in brute_force_deduplicate(
            rows, 50
        )
    ]
    assert sorted(
        map(tuple, queries.substring_dedup(spark, folder).collect())
    ) == sorted(expected)
