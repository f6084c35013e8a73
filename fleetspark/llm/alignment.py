"""Token alignment between two tokenizations of the same texts, for cross-tokenizer distillation.

A shared boundary is a byte offset at which both a token of A and a token of B end; those two tokens form a link.
The tokens between consecutive shared boundaries form a group, whose A and B sides decode to the same bytes.

Each task finds the boundaries with a two-pointer merge of the token end offsets. The merge is sequential within a
document, so it is vectorized across the documents of a batch, which form the columns of one pointer array.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm import frames
from fleetspark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    rechunk_batches,
    concat_ranges,
)
from fleetspark.llm.frames import broadcast_cached, store
from fleetspark.llm.token_pairs import PairEncoder, TokenizerPair, TokenBatch

_COUNT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups")
_COUNT_SCHEMA = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
# Longer documents get extra pointers at later shared boundaries, so that they do not become stragglers in the merge.
_TOKENS_PER_POINTER = 512


def align(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode each space-prefixed ``text`` with both tokenizers, and store the tokens and their shared boundaries.

    Returns ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, the ``a_ids`` and ``b_ids`` as little-endian
    integers of the pair's id width, and the bitmaps ``a_cuts`` and ``b_cuts``: one bit per token, most significant
    bit first, set where the token ends its group. The n-th marked tokens of A and B form the n-th link.

    Special token strings are treated as plain text. A text yields no tokens if it is null or empty, or if it does
    not round-trip through both tokenizers. Every row is aligned, regardless of its id and including duplicates.
    Other columns are ignored, and empty input returns no rows. Each text is loaded fully into its task, which
    needs about 60 times the text's size in memory.
    """
    schema = (
        f"{_COUNT_SCHEMA}, a_ids binary, a_cuts binary, b_ids binary, b_cuts binary"
    )
    texts = docs.select(frames.doc_id(), frames.text())
    return store(
        texts.mapInArrow(partial(_align_batches, pair.share(docs.sparkSession)), schema)
    )


def count_token_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count links per ``a_id`` and ``b_id``; ``is_best`` marks the highest ``count`` per B id, including ties."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "a_ids"):
            codes, link_keys = pd.factorize(_link_keys(*_decode_sides(chunk, pair)))
            yield pa.record_batch(
                {
                    "a_id": link_keys >> 32,
                    "b_id": link_keys & 0xFFFFFFFF,
                    "count": np.bincount(codes),
                }
            )

    partial_counts = aligned.mapInArrow(
        count_partition, "a_id long, b_id long, count long"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def describe_alignments(
    aligned: DataFrame, counts: DataFrame, pair: TokenizerPair
) -> DataFrame:
    """Compute link frequency statistics for each aligned row, and format its ``groups`` as a string.

    ``counts`` is the output of ``count_token_links``. Returns the id and count columns of ``align``, plus
    ``n_links``, ``n_best`` (the number of links marked ``is_best``) and ``count_sum`` (the sum of their counts over
    all links). Links missing from ``counts`` add to neither. Groups are formatted as ``a1,a2|b1;a3|b2,b3``.

    The counts are broadcast. When two tokens end at the same offset, one is a suffix of the other, so the number of
    distinct links is bounded by the byte size of the two vocabularies, regardless of corpus size.
    """
    link_key = F.shiftleft("a_id", 32).bitwiseOR(F.col("b_id"))
    table = counts.select(link_key, "count", F.col("is_best").cast("long")).toArrow()
    count_lookup = broadcast_cached(
        aligned.sparkSession,
        _LinkCountLookup,
        *(column.to_numpy() for column in table.columns),
    )
    schema = (
        f"{_COUNT_SCHEMA}, n_links long, n_best long, count_sum long, groups string"
    )
    return aligned.mapInArrow(partial(_describe_batches, pair, count_lookup), schema)


def explode_groups(described: DataFrame) -> DataFrame:
    """Explode ``describe_alignments`` to one row per group: ``doc_id``, 0-based ``position``, ``a_ids``, ``b_ids``."""
    exploded = described.where(F.col("n_groups") > 0).select(
        "doc_id", F.posexplode(F.split("groups", ";"))
    )
    id_columns = (
        F.split(F.split_part("col", F.lit("|"), F.lit(side)), ",").cast("array<int>")
        for side in (1, 2)
    )
    return exploded.select("doc_id", "pos", *id_columns).toDF(
        "doc_id", "position", "a_ids", "b_ids"
    )


def find_shared_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A and B tokens that end at the same offset. Both sides must encode the same bytes.

    Each column of the state tracks one document: its A pointer, its B pointer and the A pointer's stop index. Each
    step advances past the token that ends first or, on a tie, links the two tokens and advances both pointers.
    Finished documents are dropped from the state.
    """
    state = _init_pointers(a, b)
    b_matches = np.empty(len(a.ids), np.int64)
    while state.shape[1]:
        a_pos, b_pos, a_stops = state
        end_diff = a.ends[a_pos] - b.ends[b_pos]
        b_matches[a_pos] = np.where(end_diff == 0, b_pos, -1)
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
        state = state.compress(a_pos < a_stops, axis=1)
    a_indices = np.flatnonzero(b_matches >= 0)
    return a_indices, b_matches[a_indices]


def _init_pointers(a: TokenBatch, b: TokenBatch) -> np.ndarray:
    """Place pointers at each document's start, and at regular intervals in long ones if a shared boundary is there."""
    num_segments = -(-a.sizes // _TOKENS_PER_POINTER)
    a_pos = (
        sizes_to_offsets(a.sizes)[:-1].repeat(num_segments)
        + concat_ranges(0 * num_segments, num_segments) * _TOKENS_PER_POINTER
    )
    a_starts = np.append(np.int32(0), a.ends)[a_pos]
    b_starts = np.append(np.int32(0), b.ends)
    b_pos = np.searchsorted(b_starts, a_starts)
    a_pos, b_pos = (
        pointers[b_starts[b_pos] == a_starts] for pointers in (a_pos, b_pos)
    )
    return np.stack([a_pos, b_pos, np.append(a_pos, len(a.ids))[1:]])


def _align_batches(
    encoder: Callable[[], PairEncoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        a, b = encoder().encode(chunk["text"])
        links = find_shared_boundaries(a, b)
        group_counts = np.diff(np.searchsorted(links[0], sizes_to_offsets(a.sizes)))
        columns = dict(
            zip(_COUNT_COLUMNS, (chunk["doc_id"], a.sizes, b.sizes, group_counts))
        )
        for side, tokens, boundaries in zip("ab", (a, b), links):
            bitmap_offsets = sizes_to_offsets(-(-tokens.sizes // 8))
            bits = np.zeros(8 * bitmap_offsets[-1], bool)
            bits[
                boundaries
                + _padding_bits(bitmap_offsets, tokens.sizes).repeat(group_counts)
            ] = True
            columns[f"{side}_ids"] = to_binary_array(
                tokens.ids, sizes_to_offsets(tokens.sizes)
            )
            columns[f"{side}_cuts"] = to_binary_array(np.packbits(bits), bitmap_offsets)
        yield pa.record_batch(columns)


def _padding_bits(bitmap_offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative number of padding bits before each document's bitmap."""
    return (8 * bitmap_offsets - sizes_to_offsets(sizes))[:-1]


class _AlignedTokens(NamedTuple):
    """The concatenated token ids of a batch of aligned rows, and the indices of the tokens that end a group."""

    ids: np.ndarray
    cuts: np.ndarray


def _decode_sides(
    chunk: pa.RecordBatch, pair: TokenizerPair
) -> Iterator[_AlignedTokens]:
    for side in "ab":
        bitmap, bitmap_offsets = flatten_binary_array(chunk[f"{side}_cuts"])
        padding = _padding_bits(bitmap_offsets, chunk[f"n_{side}"].to_numpy()).repeat(
            chunk["n_groups"].to_numpy()
        )
        boundaries = np.flatnonzero(np.unpackbits(bitmap).view(bool)) - padding
        yield _AlignedTokens(
            flatten_binary_array(chunk[f"{side}_ids"])[0].view(pair.id_type), boundaries
        )


def _link_keys(a: _AlignedTokens, b: _AlignedTokens) -> np.ndarray:
    return a.ids[a.cuts].astype(np.int64) << 32 | b.ids[b.cuts]


class _LinkCountLookup:
    def __init__(self, keys: np.ndarray, counts: np.ndarray, best: np.ndarray):
        # Unknown links get index -1, so the appended zeros act as their default values.
        self._keys = pd.Index(keys)
        self._values = {"n_best": np.append(best, 0), "count_sum": np.append(counts, 0)}

    def sums(self, keys: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        indices = self._keys.get_indexer(keys)
        offsets = sizes_to_offsets(sizes)
        return {
            name: np.diff(sizes_to_offsets(values[indices])[offsets])
            for name, values in self._values.items()
        }


def _describe_batches(
    pair: TokenizerPair,
    tally: Callable[[], _LinkCountLookup],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "a_ids"):
        (a, b), n_links = _decode_sides(chunk, pair), chunk["n_groups"].to_numpy()
        token_counts = chunk["n_a"].to_numpy() + chunk["n_b"].to_numpy()
        stats = (
            {name: chunk[name] for name in _COUNT_COLUMNS}
            | {"n_links": n_links}
            | tally().sums(_link_keys(a, b), n_links)
        )
        yield pa.record_batch(stats | {"groups": _format_groups(a, b, token_counts)})


def _format_groups(
    a: _AlignedTokens, b: _AlignedTokens, token_counts: np.ndarray
) -> pa.Array:
    """Format each row's groups using a lookup table of every token id followed by each of the three separators."""
    num_ids = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    id_strings = pa.array(np.arange(num_ids)).cast(pa.string())
    table = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, separator, "") for separator in ",|;"]
    )
    table_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
    for separator_index, side, other_side_offsets in (
        (1, a, np.append(0, b.cuts + 1)[:-1]),
        (2, b, a.cuts + 1),
    ):
        codes = side.ids.astype(np.int32)
        codes[side.cuts] += separator_index * num_ids
        table_indices[
            np.arange(len(codes))
            + other_side_offsets.repeat(np.diff(side.cuts, prepend=-1))
        ] = codes
    data, offsets = flatten_binary_array(table.take(table_indices))
    return pc.binary_slice(
        to_binary_array(data, offsets[sizes_to_offsets(token_counts)]), 0, -1
    ).view(pa.string())
