"""Passage deduplication using word-level suffix trees, built one prefix group at a time.

The tree is partitioned as in Mansour et al., "ERa: Efficient Serial and Parallel Suffix Tree Construction for
Very Long Strings" (2011): a hot prefix, one shared by too many suffixes, is extended until its subtree fits in
memory. Each task represents its subtrees as sorted suffixes with a longest common prefix (LCP) array. An
interval whose LCP values reach a given depth corresponds to the internal node at that depth.

The tree is sparse. Every window of words has an anchor, the position of its minimizer (the short phrase with the
lowest hash), so identical windows have identical anchors and adjacent windows usually share one. Only suffixes
that start at an anchor become leaves, about one in twenty, and each leaf carries the words of its windows. A
node's depth gives how far a match extends to the right; sorting its leaves by their preceding words gives how far
it extends to the left. Every duplicate at least one window long is found. Words are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm import frames
from fleetspark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    rechunk_batches,
    mark_first_seen,
    argsort_labels,
    to_list_array,
    splitmix64,
    concat_ranges,
    records,
    find_runs,
)
from fleetspark.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleBlockCodec,
    repartition_by_shard,
    compute_num_shards,
)
from fleetspark.llm.frames import (
    broadcast_cached,
    store,
    stores_result,
    unwrap_rows,
    wrap_rows,
)
from fleetspark.llm.words import PhraseHasher, Words
from fleetspark.operators.keyed import lookup, union_by_name

# A leaf's windows begin at word ``start`` of the document, ``lead`` words before its suffix. The payload holds
# the word hashes of those windows. A leaf with an empty payload is a single window that is a known duplicate.
_LEAF_DTYPE = np.dtype(
    [("row_key", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("lead", "<i2")]
)
_LEAF_CODEC = ShuffleBlockCodec(_LEAF_DTYPE, np.dtype("<u8"))
_LEAVES_PER_BATCH = 10_000
_SAMPLE_INTERVAL = 128
_MIN_SAMPLES = 4
_PREFIXES_PER_GROUP = 4
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SuffixTreeSettings:
    """Settings for suffix tree deduplication.

    ``window`` is the minimum passage length in words. Each task builds the subtrees for about ``group_size``
    suffixes. The shuffle is split into ``passes``, which reduces peak disk usage without affecting the result.
    """

    window: int = 50
    group_size: int = 80_000
    passes: int = 2

    def __post_init__(self):
        if not 1 <= self.window <= np.iinfo(_LEAF_DTYPE["lead"]).max:
            raise ValueError(f"cannot look for windows of {self.window} words")

    @property
    def prefix_lengths(self) -> list[int]:
        """The prefix lengths tried for partitioning. The last is also the phrase length used to select anchors."""
        return [length for length in (1, 2, 4, 8) if length <= self.window]


def remove_repeated_passages(
    docs: DataFrame, settings: SuffixTreeSettings = SuffixTreeSettings()
) -> DataFrame:
    """Remove every word covered by a window of words that also occurs in a document with a smaller ``doc_id``.

    Words are delimited by ASCII whitespace, and all windows are matched against the original input. Adds or
    overwrites ``text`` (the remaining text with its original spacing), ``n_words``, ``n_removed`` and ``removed``
    (maximal spans of word positions with exclusive ends), and preserves other columns.

    Null text is treated as empty, and empty input returns no rows. Matches within one text or between rows with
    the same ID are not duplicates. Rows with a null ID are excluded from matching and keep their full text. Each
    text is loaded in full by its task and needs about thirty times its size in memory.
    """
    rows = wrap_rows(docs, frames.text(), frames.row_key()).withColumn(
        "row", F.col("row").dropFields("text")
    )
    joined = lookup(rows, repeated_spans(docs, settings), ["row_key"]).drop("row_key")
    schema = f"{joined.select('row').schema.toDDL()}, text string, n_words long, n_removed long, removed {_SPANS_TYPE}"
    deduplicated = joined.mapInArrow(_remove_spans, schema)
    return unwrap_rows(
        deduplicated, **{name: F.col(name) for name in deduplicated.columns[1:]}
    )


@stores_result
def repeated_spans(
    docs: DataFrame, settings: SuffixTreeSettings = SuffixTreeSettings()
) -> DataFrame:
    """Return ``row_key`` and the word ``spans`` of each document that duplicates earlier content. Spans may overlap."""
    docs = docs.select(frames.row_key(), frames.doc_id(), frames.text()).dropna()
    num_groups, get_hot_prefixes = _plan_groups(docs, settings)

    def run_pass(turn: int) -> DataFrame:
        leaves = docs.mapInArrow(
            partial(_partition_leaves, settings, turn, num_groups, get_hot_prefixes),
            SHUFFLE_BLOCK_SCHEMA,
        )
        find_spans = partial(_find_repeats, settings)
        return store(
            repartition_by_shard(leaves, num_groups).mapInArrow(
                find_spans, "row_key long, start int, end int"
            )
        )

    spans = union_by_name(map(run_pass, range(settings.passes)))
    return spans.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _plan_groups(
    docs: DataFrame, settings: SuffixTreeSettings
) -> tuple[int, Callable[[], pd.Series]]:
    """Return the number of groups per pass and a getter for the broadcast hot prefixes, which must be extended.

    Each hot prefix hash maps to the ID of a document that contains it, and there are at most a few hundred per
    group. Suffixes are sampled from all documents. Sampling only affects load balancing, never the result.
    """
    schema = "doc_id long, prefixes array<long>, windows array<long>"
    sample = store(docs.mapInArrow(partial(_sample_leaves, settings), schema))
    sample_size = sample.count()
    num_groups = compute_num_shards(
        docs.sparkSession,
        sample_size * _SAMPLE_INTERVAL // settings.passes,
        settings.group_size,
    )
    exploded_hashes = F.posexplode(F.concat("prefixes", "windows")).alias(
        "step", "hash"
    )
    grouped_by_hash = sample.select(
        "doc_id", F.size("windows").alias("windows"), exploded_hashes
    ).groupBy("hash")
    # Each window of a hot anchor becomes a separate leaf.
    extra_leaves = F.when(
        F.col("step") == len(settings.prefix_lengths) - 1, F.col("windows") - 1
    ).otherwise(0)
    counts = grouped_by_hash.agg(
        F.count("*").alias("n"),
        F.min("doc_id").alias("id"),
        F.sum(extra_leaves).alias("added"),
    )
    hot_threshold = max(
        _MIN_SAMPLES, sample_size / settings.passes / num_groups / _PREFIXES_PER_GROUP
    )
    hot_prefixes = counts.where(F.col("n") >= hot_threshold).toArrow()
    leaves_per_pass = (
        (sample_size + int(hot_prefixes["added"].to_numpy().sum()))
        * _SAMPLE_INTERVAL
        // settings.passes
    )
    get_hot_prefixes = broadcast_cached(
        docs.sparkSession,
        pd.Series,
        hot_prefixes["id"].to_numpy(),
        hot_prefixes["hash"].to_numpy(),
    )
    return (
        compute_num_shards(docs.sparkSession, leaves_per_pass, settings.group_size),
        get_hot_prefixes,
    )


class _SuffixBatch:
    """The leaves of a batch of documents, each with its ``anchor``, ``first`` window and number of ``windows``."""

    def __init__(
        self, chunk: pa.RecordBatch, settings: SuffixTreeSettings, seen_keys: set[int]
    ):
        words = Words.of(chunk["text"])
        self.keys = chunk["row_key"].to_numpy()
        self.ids = chunk["doc_id"].to_numpy()
        self.bounds = words.bounds
        self.hashes = words.hashes()
        self.phrases = PhraseHasher(self.hashes)
        window_counts = (words.sizes - settings.window + 1).clip(0) * mark_first_seen(
            self.keys, seen_keys
        )
        window_starts = concat_ranges(words.bounds[:-1], window_counts)

        # Sliding minimum over packed (hash, position) values, doubling the width until it covers a window.
        phrase_length = settings.prefix_lengths[-1]
        positions = np.arange(max(len(self.hashes) - phrase_length + 1, 0))
        minima = (self.phrases.hashes(positions, phrase_length) << 32) | positions.view(
            np.uint64
        )
        width = 1
        phrases_per_window = settings.window - phrase_length + 1
        while step := min(width, phrases_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors = minima[window_starts].astype(np.uint32)
        run_starts, self.windows = find_runs(anchors)
        self.first = window_starts[run_starts]
        self.anchor = anchors[run_starts].astype(np.int64)

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def prefix(self, positions: np.ndarray, length: int) -> np.ndarray:
        return self.phrases.hashes(positions, length).view(np.int64)


def _sample_leaves(
    settings: SuffixTreeSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_keys = set()
    for chunk in rechunk_batches(batches, "text"):
        suffixes = _SuffixBatch(chunk, settings, seen_keys)
        doc_indices = suffixes.document_of(suffixes.anchor)
        is_sampled = (
            splitmix64(
                suffixes.keys[doc_indices]
                + suffixes.anchor
                - suffixes.bounds[doc_indices]
            )
            % _SAMPLE_INTERVAL
            == 0
        )
        doc_indices = doc_indices[is_sampled]
        window_counts = suffixes.windows[is_sampled]
        prefixes = np.column_stack(
            [
                suffixes.prefix(suffixes.anchor[is_sampled], n)
                for n in settings.prefix_lengths
            ]
        )
        window_hashes = suffixes.prefix(
            concat_ranges(suffixes.first[is_sampled], window_counts), settings.window
        )
        yield pa.record_batch(
            {
                "doc_id": suffixes.ids[doc_indices],
                "prefixes": to_list_array(
                    prefixes.ravel(), np.full(len(prefixes), prefixes.shape[1])
                ),
                "windows": to_list_array(window_hashes, window_counts),
            }
        )


def _partition_leaves(
    settings: SuffixTreeSettings,
    turn: int,
    groups: int,
    crowded: Callable[[], pd.Series],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle blocks for the leaves of pass ``turn``, partitioned by each leaf's shortest non-hot prefix."""
    seen_keys = set()
    find_hot_prefix = crowded().index.get_indexer
    known_doc_ids = np.append(crowded().to_numpy(), np.iinfo(np.int64).max)
    for chunk in rechunk_batches(batches, "text"):
        suffixes = _SuffixBatch(chunk, settings, seen_keys)
        prefixes = np.zeros(len(suffixes.anchor), np.int64)
        is_hot = np.ones(len(suffixes.anchor), bool)
        for length in settings.prefix_lengths:
            prefixes[is_hot] = suffixes.prefix(suffixes.anchor[is_hot], length)
            is_hot[is_hot] = find_hot_prefix(prefixes[is_hot]) >= 0

        # If the full anchor phrase is hot, partition each window by its own hash. If that is also hot, any document
        # with a larger ID than one known to contain the window is a duplicate and needs no comparison.
        window_starts = concat_ranges(suffixes.first[is_hot], suffixes.windows[is_hot])
        window_hashes = suffixes.prefix(window_starts, settings.window)
        doc_indices = suffixes.document_of(window_starts)
        is_duplicate = (
            suffixes.ids[doc_indices] > known_doc_ids[find_hot_prefix(window_hashes)]
        )

        offsets = np.concatenate([suffixes.first[~is_hot], window_starts])
        leads = np.concatenate(
            [
                (suffixes.anchor - suffixes.first)[~is_hot],
                np.zeros(len(window_starts), np.int64),
            ]
        )
        sizes = np.concatenate(
            [
                suffixes.windows[~is_hot] + settings.window - 1,
                settings.window * ~is_duplicate,
            ]
        )
        partition_keys = np.concatenate(
            [
                prefixes[~is_hot],
                np.where(is_duplicate, suffixes.keys[doc_indices], window_hashes),
            ]
        )
        in_pass = np.flatnonzero(partition_keys % settings.passes == turn)
        offsets = offsets[in_pass]
        leads = leads[in_pass]
        sizes = sizes[in_pass]
        shard_ids = partition_keys[in_pass] // settings.passes % groups
        doc_indices = suffixes.document_of(offsets)
        starts = offsets - suffixes.bounds[doc_indices]
        headers = records(
            _LEAF_DTYPE,
            row_key=suffixes.keys[doc_indices],
            doc_id=suffixes.ids[doc_indices],
            start=starts,
            lead=leads,
        )
        symbols = suffixes.hashes
        order = argsort_labels(shard_ids)
        for batch_start in range(0, len(order), _LEAVES_PER_BATCH):
            indices = order[batch_start : batch_start + _LEAVES_PER_BATCH]
            yield _LEAF_CODEC.pack(
                shard_ids[indices],
                headers.take(indices),
                sizes[indices],
                symbols[concat_ranges(offsets[indices], sizes[indices])],
            )


def _build_subtree(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the suffixes at ``starts``, comparing up to ``depth`` symbols."""
    prefixes = sliding_window_view(np.pad(symbols, (0, depth)), depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth * symbols.itemsize}").ravel())
    lcp = np.zeros(len(order), np.int64)
    for offset in range(0, len(order), _LEAVES_PER_BATCH):
        block = prefixes[order[offset : offset + _LEAVES_PER_BATCH + 1]]
        lcp[offset + 1 : offset + len(block)] = np.logical_and.accumulate(
            block[1:] == block[:-1], axis=1
        ).sum(axis=1)
    return order, lcp


def _find_repeats(
    settings: SuffixTreeSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a group's subtrees and yield the spans of windows that also occur in a document with a smaller ID."""
    window = settings.window
    leaves, sizes, symbols = _LEAF_CODEC.unpack(batches)
    known_duplicates = leaves[sizes == 0]
    yield _to_span_batch(
        known_duplicates["row_key"],
        known_duplicates["start"],
        known_duplicates["start"] + window,
    )
    anchors = (sizes_to_offsets(sizes)[:-1] + leaves["lead"])[sizes > 0]
    leaves = leaves[sizes > 0]
    sizes = sizes[sizes > 0]

    # A suffix may run into the next leaf's payload. This is safe because none of its windows extend that far.
    order, forward_lcp = _build_subtree(symbols, anchors, window)
    matches_previous = forward_lcp >= settings.prefix_lengths[-1]
    shares_anchor = matches_previous | np.roll(matches_previous, -1)
    if not shares_anchor.any():
        return
    order = order[shares_anchor]
    forward_lcp = forward_lcp[shares_anchor]
    leaves = leaves[order]
    window_counts = sizes[order] - window + 1
    backward_depth = int(leaves["lead"].max()) + 1
    backward_rank, backward_lcp = _build_subtree(
        symbols[::-1], len(symbols) - anchors[order], backward_depth
    )
    backward_rank = np.argsort(backward_rank)

    # Windows with the same anchor offset are identical if they share a node in both the forward and backward trees.
    is_duplicate = np.zeros((len(leaves), backward_depth), np.int8)
    for anchor_offset in range(backward_depth):
        window_index = leaves["lead"] - anchor_offset
        candidates = np.flatnonzero(
            (window_index >= 0) & (window_index < window_counts)
        )
        right_nodes = np.cumsum(forward_lcp < window - anchor_offset)
        left_nodes = np.cumsum(backward_lcp < anchor_offset)[backward_rank]
        node_ids, unique_nodes = pd.factorize(
            (right_nodes * (len(leaves) + 1) + left_nodes)[candidates]
        )
        doc_ids = leaves["doc_id"][candidates]
        min_doc_ids = np.full(len(unique_nodes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, node_ids, doc_ids)
        is_duplicate[candidates, window_index[candidates]] = (
            doc_ids > min_doc_ids[node_ids]
        )
    transitions = np.diff(is_duplicate, axis=1, prepend=np.int8(0), append=np.int8(0))
    (leaf_indices, run_starts), (_, run_ends) = np.nonzero(transitions > 0), np.nonzero(
        transitions < 0
    )
    starts = leaves["start"][leaf_indices]
    yield _to_span_batch(
        leaves["row_key"][leaf_indices],
        starts + run_starts,
        starts + run_ends - 1 + window,
    )


def _to_span_batch(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "row_key": keys.copy(),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans into maximal passages and remove them along with their trailing whitespace."""
    for chunk in rechunk_batches(batches, "text"):
        words, spans = Words.of(chunk["text"]), chunk["spans"].flatten()
        doc_indices = np.repeat(
            np.arange(len(chunk)),
            chunk["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts = np.sort(spans.field("start").to_numpy() + words.bounds[doc_indices])
        ends = np.sort(spans.field("end").to_numpy() + words.bounds[doc_indices])
        is_passage_start = np.ones(len(starts), bool)
        is_passage_start[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        doc_indices, starts, ends = (
            doc_indices[is_passage_start],
            starts[is_passage_start],
            ends[np.roll(is_passage_start, -1)],
        )

        _, offsets = flatten_binary_array(chunk["text"])
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends], offsets[doc_indices + 1]
        )
        byte_lengths = byte_ends - words.starts[starts]
        remaining_bytes = np.delete(
            words.data, concat_ranges(words.starts[starts], byte_lengths)
        )
        remaining_offsets = offsets - sizes_to_offsets(
            np.bincount(doc_indices, byte_lengths, len(chunk))
        )
        word_positions = [
            (endpoints - words.bounds[doc_indices]).astype(np.int32)
            for endpoints in (starts, ends)
        ]
        passages = pa.StructArray.from_arrays(word_positions, ["start", "end"])
        yield pa.record_batch(
            {
                "row": chunk["row"],
                "text": to_binary_array(
                    remaining_bytes, remaining_offsets, pa.string()
                ),
                "n_words": words.sizes,
                "n_removed": np.bincount(doc_indices, ends - starts, len(chunk)).astype(
                    np.int64
                ),
                "removed": to_list_array(
                    passages, np.bincount(doc_indices, minlength=len(chunk))
                ),
            }
        )
