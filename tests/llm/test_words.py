"""Tests for word tokenization, hashing and shuffle block encoding."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetspark.llm.exchange import ShuffleBlockCodec
from fleetspark.llm.words import (
    PhraseHasher,
    Words,
    count_words,
    normalize_whitespace,
    word_count,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\x00", "é", "😀", " ", "\n", "\x0b", "\x1c", "abcdefgh", "z" * 63]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert words.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert words.spell(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_phrase_hash_is_independent_of_position():
    hasher = PhraseHasher(Words.of(pa.array(["a b c b a a b"])).hashes())
    ab, bc, cb, ba, aa, ab_again = hasher.hashes(np.arange(6), 2)
    assert ab == ab_again and len({ab, bc, cb, ba, aa}) == 5


def test_shuffle_blocks_route_items_to_shards_with_their_headers():
    codec = ShuffleBlockCodec(np.dtype("<i8"), np.dtype("<u2"))
    items = np.arange(100)
    header_indices = np.arange(100) // 30
    headers = np.array([7, 8, 9, 10])
    blocks = codec.deal(items % 7, header_indices, headers, items)
    for shard in range(7):
        shard_headers, item_counts, shard_items = codec.unpack([blocks.slice(shard, 1)])
        assert shard_items.tolist() == list(range(shard, 100, 7))
        assert (
            shard_headers.repeat(item_counts).tolist()
            == headers[shard_items // 30].tolist()
        )


def test_spark_tokenization_matches_reference(session):
    docs_df = make_documents_df(session, [*EDGE_CASE_TEXTS, (1, "\n one  one\ttwo \n")])
    for text, count, normalized in docs_df.select(
        "text", word_count(F.col("text")), normalize_whitespace(F.col("text"))
    ).collect():
        assert (count, normalized or "") == (
            len(split_words(text)),
            " ".join(split_words(text)),
        )
    expected = Counter(
        word for row in docs_df.collect() for word in split_words(row.text)
    )
    assert dict(count_words(docs_df, F.col("text")).collect()) == expected
