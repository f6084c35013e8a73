"""Test deep-shallow suffix sorting against Python's sort, and byte-level deduplication against brute force."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings as hypothesis_settings, strategies as st

from fleetspark.llm import queries, suffix_arrays
from fleetspark.llm.deep_shallow import SuffixPrefixes, sort_suffixes
from fleetspark.llm.suffix_arrays import SuffixArraySettings, remove_repeated_bytes
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.support import get_sample_folder


def brute_force_deduplicate(rows, window):
    """Yield (doc_id, byte count, maximal removed spans, retained bytes) for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_docs:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[data[start : start + window]] < doc_id:
                removed_mask[start : start + window] = b"\1" * window
        removed_runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), tuple(
            (offsets[0], offsets[-1] + 1) for offsets in removed_runs
        ), retained_bytes


def collect_summaries(result_df):
    for row in result_df.collect():
        assert row.n_removed == row.n_bytes - len(row.kept)
        yield row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept)


def make_repetitive_corpus(window):
    rng = random.Random(window)

    def generate_text(num_words):
        return " ".join(generate_words(rng, num_words))

    passage = generate_text(window)
    short_passage = generate_text(window)[: window * 4 // 5]
    base_words = generate_words(rng, 150)
    texts = [
        generate_text(4) + passage + generate_text(rng.randint(0, 2))
        for _ in range(2500)
    ]
    texts += [generate_text(8) + short_passage + generate_text(8) for _ in range(2500)]
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randint(0, 9)))
        for _ in range(30)
    ]
    texts += [
        f"<{' '.join(base_words)[9 : 9 + length]}>"
        for length in (window - 1, window, window + 1)
    ]
    texts += ["x" * length for length in (window - 1, window, 400)] + [
        "ab" * 9000,
        "ba" * 9000,
        "\0" * 200,
    ] * 2
    texts += [generate_text(40) * 3, "é😀" * 40, "ü😀" + "é😀" * 30 + "è"]
    rows = list(zip(rng.sample(range(100, 90_000), len(texts)), texts))
    same_id_text = generate_text(90)
    return [
        *rows,
        rows[3],
        *EDGE_CASE_TEXTS,
        (None, " ".join(base_words)),
        (10, same_id_text),
        (10, same_id_text),
        (10, f"{same_id_text} {passage}"),
    ]


@hypothesis_settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 19, b"ab" * 13]),
        max_size=40,
    ),
    st.data(),
)
def test_sort_suffixes_returns_sorted_order_and_lcp_array(parts, data):
    text = b"".join(parts)
    depth = data.draw(st.integers(1, 300))
    shallow_depth = data.draw(st.integers(1, 40))
    order, lcp = sort_suffixes(
        SuffixPrefixes(np.frombuffer(text, np.uint8), depth),
        np.arange(len(text)),
        shallow_depth,
    )
    suffixes = [text[start:].ljust(depth, b"\0")[:depth] for start in order]
    assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SuffixArraySettings(),
        SuffixArraySettings(50, 8, 3000, 2),
        SuffixArraySettings(9, passes=1),
    ],
)
def test_deduplication_matches_brute_force(session, settings):
    rows = make_repetitive_corpus(settings.window)
    result_df = remove_repeated_bytes(make_documents_df(session, rows), settings)
    assert Counter(collect_summaries(result_df)) == Counter(
        brute_force_deduplicate(rows, settings.window)
    )


def test_finds_duplicates_throughout_multi_megabyte_text(session):
    text = random.Random(1).randbytes(2_500_000).hex()
    offsets = [0, (2 << 20) - 25, (4 << 20) - 49, len(text) - 50]
    rows = [
        (9, text),
        *(
            (doc_id, f"<{text[offset : offset + 50]}>")
            for doc_id, offset in enumerate(offsets)
        ),
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(session, rows), SuffixArraySettings(passes=1)
    ).where("n_removed > 0")
    assert result_df.select("doc_id", "removed").collect() == [
        (9, [(offset, offset + 50) for offset in offsets])
    ]


def test_hot_passage_is_emitted_once_per_task_and_spread_across_shards():
    passage = " ".join(generate_words(random.Random(2), 60))
    settings = SuffixArraySettings(passes=1)
    doc_ids = np.random.default_rng(0).permutation(3000)
    batch = pa.record_batch(
        {
            "doc_id": doc_ids,
            "version": np.zeros(3000, np.int32),
            "text": [passage] * 3000,
        }
    )
    hot_anchors = pd.Index(
        next(suffix_arrays._iter_fragments([batch], settings)).anchors
    ).unique()
    shuffle_rows = pa.Table.from_batches(
        suffix_arrays._partition_fragments(
            settings, 0, 10, lambda: hot_anchors, [batch]
        )
    )
    rows_with_sizes = shuffle_rows.append_column(
        "bytes", pa.array(map(len, shuffle_rows["items"].to_pylist()))
    )
    bytes_per_shard = (
        rows_with_sizes.group_by("shard")
        .aggregate([("bytes", "sum")])["bytes_sum"]
        .to_pylist()
    )
    assert (
        sum(bytes_per_shard) <= len(passage.encode()) * settings.window
        and max(bytes_per_shard) < sum(bytes_per_shard) / 5
    )


def test_preserves_input_columns_and_utf8_character_boundaries(session):
    rows = [
        (1, "éabcdéx", "fr"),
        (2, "→ ũabcdè ←", "xx"),
        (3, None, None),
        (4, "", "en"),
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(session, rows), SuffixArraySettings(window=4, passes=1)
    )
    assert result_df.select("doc_id", "text", "lang").sort("doc_id").collect() == [
        rows[0],
        (2, "→  ←", "xx"),
        *rows[2:],
    ]
    passthrough_columns = [name for name in CONFLICTING_COLUMN_NAMES if name != "kept"]
    assert (
        tuple(result_df.select(passthrough_columns).first())
        == tuple(passthrough_columns)
        and result_df.columns.count("kept") == 1
    )


def test_empty_input_returns_no_rows(session):
    assert remove_repeated_bytes(make_documents_df(session, [])).isEmpty()


def test_query_returns_sha256_of_retained_bytes(spark):
    folder = str(get_sample_folder("sf0.01"))
    rows = queries.read(spark, folder, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, retained_bytes in brute_force_deduplicate(
            rows, 50
        )
    ]
    assert sorted(
        map(tuple, queries.suffix_array_dedup(spark, folder).collect())
    ) == sorted(expected)
