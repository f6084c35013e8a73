"""Test spelling variant grouping against a brute-force edit distance search."""

import random
import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pytest

from fleetspark.llm import spelling
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, table


def tokenize_words(text):
    return re.findall(
        "[A-Za-z\xc0-\xff]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def brute_force_near_words(words):
    neighbors = {word: set() for word in words}
    for left, right in combinations(words, 2):
        if abs(len(left) - len(right)) < 2 and is_one_edit_apart(left, right):
            neighbors[left].add(right)
            neighbors[right].add(left)
    return neighbors


def reference_variants(counts, neighbors, ratio=10):
    """Yield (word, preferred form, root form, count, neighbor count, preferred form count) for each word."""
    top_neighbors = {
        word: min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        for word in counts
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if form is not None and counts[form] >= ratio * counts[word]
    }
    for word, count in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, count, len(
            neighbors[word]
        ), counts.get(preferred_forms.get(word))


def run_group_variants(session, counts, *extra_rows, ratio=10):
    spellings_df = table(
        session,
        [*counts.items(), *extra_rows],
        word=pa.string(),
        occurrences=pa.int64(),
    )
    spellings_df = spellings_df.drop("n").withColumnRenamed("occurrences", "n")
    return sorted(map(tuple, spelling.group_variants(spellings_df, ratio).collect()))


@pytest.mark.parametrize("ratio", [10, 1.5])
def test_dense_vocabulary_variants_match_brute_force(session, ratio):
    rng = random.Random(3)
    words = ["".join(rng.choices("aab$ÿ😀", k=rng.randint(0, 6))) for _ in range(2500)]
    counts = {
        word: rng.choice([2, 2, 3, 19, 20, 21, 200, 200, 2000, 10**5]) for word in words
    }
    actual = run_group_variants(
        session, counts, (None, 5), ("unseen", 0), ("uncounted", None), ratio=ratio
    )
    assert actual == sorted(
        reference_variants(counts, brute_force_near_words(counts), ratio)
    )


def test_finds_neighbors_across_hashing_length_threshold(session):
    rng, counts = random.Random(4), {}
    for length in (63, 64, 65, 66, 20_000):
        word = "".join(rng.choices("abé", k=length))
        counts[word] = 50
        for pos in (0, length // 2, length - 1)[: 1 if length > 100 else 3]:
            edits = ("", "z", word[pos] * 2, f"z{word[pos]}", "zz")
            counts |= {word[:pos] + edit + word[pos + 1 :]: 2 for edit in edits}
    counts |= {"x" * length: 10 ** (70 - length) for length in range(61, 70)}
    assert run_group_variants(session, counts) == sorted(
        reference_variants(counts, brute_force_near_words(counts))
    )


def test_word_counts_include_full_texts_and_duplicate_rows(session):
    rows = [
        (1, "Spelling SPELLING, spélling×2 ÉCLAIRÉS éclairés short short"),
        (2, "ÉclairÉs" + " filler" * 9000),
    ]
    rows += [rows[0], *EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[5]]
    counts = Counter(word for _, text in rows for word in tokenize_words(text))
    result_df = spelling.count_spellings(
        spelling.extract_word_occurrences(make_documents_df(session, rows))
    )
    assert dict(result_df.collect()) == {
        word: count for word, count in counts.items() if len(word) >= 7 and count >= 2
    }


def test_empty_input_returns_no_rows(session):
    assert run_group_variants(session, {}) == []
