"""Check that sequence packing preserves token IDs exactly and adds little padding."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fleetspark.llm import queries
from fleetspark.llm.packing import assemble_sequences, pack
from fleetspark.llm.packing_plan import (
    enumerate_packing_combinations,
    plan_sequences,
    solve_repeat_counts,
)
from fleetspark.llm.tokens import Vocabulary, tokenize_and_split
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import get_sample_folder


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(Vocabulary.word_bpe().path)
    return lambda text: np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
    )


def get_validated_sequence_lengths(pieces, window):
    """Return each sequence's token count, asserting that IDs and offsets are contiguous and fit the window."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return list(lengths.values())


def test_least_squares_solution_is_optimal():
    combinations = np.array(list(enumerate_packing_combinations(24, 3, 24)))
    assert (
        len({tuple(row) for row in combinations}) == 61
        and (combinations.sum(axis=1) == 24).all()
    )
    histogram = np.random.default_rng(1).integers(0, 1000, 25)
    matrix = np.array(
        [np.bincount(row, minlength=25) * np.arange(25) for row in combinations]
    ).T
    repeats = solve_repeat_counts(combinations, histogram)
    neg_gradient = matrix.T @ (histogram * np.arange(25) - matrix @ repeats)
    assert (
        (repeats >= 0).all()
        and neg_gradient.max() < 0.1
        and np.abs(neg_gradient[repeats > 0]).max() < 0.1
    )


def test_least_squares_fills_windows_that_best_fit_cannot():
    histogram = np.bincount([50, 27, 23, 26, 26, 48] * 1000, minlength=101)
    assert (
        max(
            entry.first_sequence + entry.count // entry.each
            for entry in plan_sequences(histogram)
        )
        == 2000
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 300]), min_size=1, max_size=50),
    st.integers(1, 20),
    st.integers(1, 4),
)
def test_plan_assigns_each_piece_once_without_overflow(counts, bins, depth):
    ranks = defaultdict(list)
    sequence_lengths = Counter()
    for entry in plan_sequences(np.array([0, *counts]), depth, bins):
        ranks[entry.length] += range(entry.first, entry.first + entry.count)
        for i in range(entry.count):
            sequence_lengths[entry.first_sequence + i // entry.each] += entry.length
    assert all(
        sorted(ranks[length]) == list(range(count))
        for length, count in enumerate(counts, 1)
    )
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths))) and max(
        sequence_lengths.values(), default=0
    ) <= len(counts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 1, 2, 7, 90]), min_size=1, max_size=50),
    st.sampled_from([0, 0.05, 0.2]),
)
def test_plan_with_splitting_assigns_each_token_once_within_padding_limit(
    counts, max_padding
):
    token_positions = defaultdict(list)
    sequence_lengths = Counter()
    for entry in plan_sequences(np.array([0, *counts]), max_padding=max_padding):
        for i in range(entry.count):
            token_positions[entry.length, entry.first + i] += range(
                entry.skip, entry.skip + entry.take
            )
            sequence_lengths[entry.first_sequence + i // entry.each] += entry.take
    pieces = [
        (length, rank)
        for length, count in enumerate(counts, 1)
        for rank in range(count)
    ]
    assert token_positions == {piece: list(range(piece[0])) for piece in pieces}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths))) and max(
        sequence_lengths.values(), default=0
    ) <= len(counts)
    assert (len(sequence_lengths) - 1) * len(counts) * (
        1 - max_padding
    ) < sequence_lengths.total()


def test_plan_with_splitting_stays_small_for_billions_of_pieces():
    histogram = np.zeros(4097, np.int64)
    histogram[2100:3500] = np.random.default_rng(3).integers(1, 10**8, 1400)
    plan = plan_sequences(histogram, max_padding=0.01)
    n_sequences = max(
        entry.first_sequence + entry.count // entry.each for entry in plan
    )
    assert (
        len(plan) < 20_000 and histogram @ np.arange(4097) > 0.989 * 4096 * n_sequences
    )


def test_splits_documents_just_over_half_a_window_to_reduce_padding(session, encode):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices(["red", "green", "blue"], k=66)))
        for doc_id in range(100)
    ]
    packed_df = pack(
        tokenize_and_split(
            make_documents_df(session, rows), Vocabulary.word_bpe(), 128
        ),
        128,
        max_padding=0.01,
    )
    pieces = packed_df.orderBy("start").collect()
    reassembled = defaultdict(bytes)
    for piece in pieces:
        assert (2 * piece.start, 2 * piece.length, piece.doc_tokens) == (
            len(reassembled[piece.doc_id]),
            len(piece.ids),
            67,
        )
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {
        doc_id: encode(text).astype("<u2").tobytes() for doc_id, text in rows
    }
    assert len(get_validated_sequence_lengths(pieces, 128)) == 53 and len(pieces) == 147


@pytest.mark.parametrize("by_word, id_bytes", [(True, 2), (True, 4), (False, 4)])
def test_sequences_contain_each_token_exactly_once(session, encode, by_word, id_bytes):
    rng = random.Random(2)
    edge_case_fragments = [
        "it's",
        "'",
        "s",
        "A",
        "e\u0301",
        "\u0301",
        "=",
        "\u0338",
        "ΟΔΟΣ",
        "<|endoftext|>",
        *"!.7 \n",
    ]
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, 90))))
        for doc_id in range(80)
    ]
    rows += [
        (doc_id, "".join(rng.choices(edge_case_fragments, k=60)))
        for doc_id in range(80, 140)
    ]
    rows += [rows[0], rows[0], *EDGE_CASE_TEXTS]
    vocabulary = replace(Vocabulary.word_bpe(), by_word=by_word, id_bytes=id_bytes)
    packed_df = pack(
        tokenize_and_split(make_documents_df(session, rows), vocabulary, 128), 128
    )

    pieces = packed_df.collect()
    encoded = [(doc_id, encode(text).astype(f"<u{id_bytes}")) for doc_id, text in rows]
    splits = (
        (doc_id, ids, start)
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )
    expected = [
        (doc_id, start, len(ids), ids[start : start + 128].tobytes())
        for doc_id, ids, start in splits
    ]
    assert Counter(
        (row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in pieces
    ) == Counter(expected)
    sequences = np.full(
        (len(get_validated_sequence_lengths(pieces, 128)), 128), 49407, f"<u{id_bytes}"
    )
    for piece in pieces:
        ids = np.frombuffer(piece.ids, sequences.dtype)
        sequences[piece.sequence_id, piece.offset : piece.offset + piece.length] = ids
    assembled = (
        assemble_sequences(packed_df, 128, pad_id=49407)
        .orderBy("sequence_id")
        .collect()
    )
    assert b"".join(row.ids for row in assembled) == sequences.tobytes()


def test_rejects_token_id_that_overflows_byte_width(session):
    with pytest.raises(PythonException, match="70000 does not fit in 2 bytes"):
        tokenize_and_split(
            make_documents_df(session, [(1, "word")]),
            Vocabulary.word_bpe(end_id=70_000),
            64,
        ).collect()


def test_empty_input_returns_no_rows(session):
    assert pack(
        tokenize_and_split(make_documents_df(session, []), Vocabulary.word_bpe(), 64),
        64,
    ).isEmpty()


def test_packing_query_padding_is_under_two_percent_on_sample_data(spark, encode):
    folder = str(get_sample_folder("sf0.01"))
    encoded = {
        row.doc_id: encode(row.text)
        for row in queries.read(spark, folder, "documents").collect()
    }
    pieces = queries.sequence_packing(spark, folder).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(encoded[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    sequence_lengths = get_validated_sequence_lengths(pieces, 4096)
    assert (
        sum(map(len, encoded.values()))
        == sum(sequence_lengths)
        > 0.98 * 4096 * len(sequence_lengths)
    )
