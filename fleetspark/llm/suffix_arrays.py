"""Exact substring deduplication on bytes, using one suffix array per corpus shard.

Identical windows must reach the same shard, but shuffling every window individually is too expensive. Each window
therefore has an anchor that depends only on its content: about half of the window, starting or ending at its
minimizer, the four bytes with the lowest hash (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). About
sixteen adjacent windows share an anchor and are shuffled to that anchor's shard as a single fragment.

Each shard first sorts the suffixes that start at its anchors. It then sorts every suffix around the anchors that
occur in at least two documents; an interval of that array whose common prefix spans a full window is a duplicate.
Hashes are only used for partitioning, and comparisons use the actual bytes.

To avoid skew, fragments with a hot anchor are split into single windows, which are partitioned by their own
bytes. These are deduplicated map-side, so a passage found in a third of all documents is shuffled once per task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm import frames
from fleetspark.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    flatten_binary_array,
    argsort_labels,
    splitmix64,
    sizes_to_segment_ids,
    concat_ranges,
    records,
    find_runs,
)
from fleetspark.llm.deep_shallow import SuffixPrefixes, sort_suffixes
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
from fleetspark.operators.keyed import lookup, union_by_name

# A fragment covers a document's bytes from ``start`` to ``end``, with its anchor at offset ``lead``. ``version``
# distinguishes different texts with the same ID. A fragment with an empty payload is a known duplicate.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("lead", "<i2"),
    ]
)
_FRAGMENT_CODEC = ShuffleBlockCodec(_HEADER_DTYPE, np.dtype(np.uint8))
_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_SCHEMA = "doc_id long, version int, start int, end int"

_MINIMIZER_BYTES = 4
# A minimizer's hash and its position within a block of windows are packed into 32 bits.
_BLOCK_WINDOWS = _LONGEST_WINDOW = 1 << 15
_WINDOWS_PER_BATCH = 100_000
_SAMPLE_INTERVAL = 256
_MIN_SAMPLES = 8
_ANCHORS_PER_SHARD = 8
_MAX_HOT_ANCHORS = 1 << 20


@dataclass(frozen=True)
class SuffixArraySettings:
    """Settings for suffix array deduplication. Only ``window`` affects the result.

    ``window`` is the minimum duplicate length in bytes. Suffix sorting switches from quicksort to blind tries
    after ``shallow`` bytes. Each shard holds about ``shard_fragments`` fragments. Fragments total about five
    times the size of the text, so the shuffle is split into ``passes`` to reduce peak disk usage.
    """

    window: int = 50
    shallow: int = 16
    shard_fragments: int = 200_000
    passes: int = 3

    def __post_init__(self):
        if not _MINIMIZER_BYTES <= self.window <= _LONGEST_WINDOW:
            raise ValueError(
                f"the window must have {_MINIMIZER_BYTES} to {_LONGEST_WINDOW} bytes"
            )
        if min(self.shallow, self.shard_fragments, self.passes) < 1:
            raise ValueError("depths, shard sizes and passes start at 1")

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return (self.window - _MINIMIZER_BYTES + 2) // 2

    @property
    def anchor(self) -> int:
        return self.window - self.leads + 1


def remove_repeated_bytes(
    docs: DataFrame, settings: SuffixArraySettings = SuffixArraySettings()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that also occurs in a document with a smaller ``doc_id``.

    All windows are matched against the original input. Adds or overwrites ``n_bytes``, ``n_removed``, ``removed``
    (maximal spans with exclusive ends) and ``kept`` (the remaining bytes), and preserves other columns. A span
    may split a multi-byte character; the new ``text`` is the remaining bytes without such partial characters.

    Null text is treated as empty and stays null, and empty input returns no rows. Matches within one text or
    between rows with the same ID are not duplicates. Rows with a null ID keep their full text. Any text that
    fits in a Spark row is searched in full, in two-megabyte chunks.
    """
    joined = lookup(
        wrap_rows(docs, frames.doc_id(), _text_version()),
        repeated_spans(docs, settings),
        _DOCUMENT_KEY,
    )
    data = F.ifnull(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    joined = joined.select(
        "row", data.alias("data"), F.ifnull("removed", F.array()).alias("removed")
    )

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring("data", start + 1, end - start).cast("string")

    def trim_partial_characters(text: Column) -> Column:
        return F.ifnull(
            F.try_validate_utf8(text),
            F.btrim(F.make_valid_utf8(text), F.lit("\N{REPLACEMENT CHARACTER}")),
        )

    segments = F.zip_with(
        F.array_prepend("removed.end", 0),
        F.array_append("removed.start", F.length("data")),
        slice_bytes,
    )
    return unwrap_rows(
        joined,
        text=F.when(
            F.isnotnull("row.text"),
            F.array_join(F.transform(segments, trim_partial_characters), ""),
        ),
        n_bytes=F.length("data").cast("long"),
        n_removed=F.aggregate(
            "removed",
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ),
        removed=F.col("removed"),
        kept=F.array_join(segments, "").cast("binary"),
    )


@stores_result
def repeated_spans(
    docs: DataFrame, settings: SuffixArraySettings = SuffixArraySettings()
) -> DataFrame:
    """Return ``doc_id``, ``version`` and the maximal ``removed`` spans of each text that duplicates earlier content."""
    docs = docs.select(frames.doc_id(), _text_version(), frames.text()).dropna()
    num_shards, get_hot_anchors = _plan_shards(docs, settings)

    def run_pass(turn: int) -> DataFrame:
        blocks = docs.mapInArrow(
            partial(_partition_fragments, settings, turn, num_shards, get_hot_anchors),
            SHUFFLE_BLOCK_SCHEMA,
        )
        return store(
            repartition_by_shard(blocks, num_shards).mapInArrow(
                partial(_find_duplicate_spans, settings), _SPAN_SCHEMA
            )
        )

    spans = F.collect_set(F.struct("start", "end"))
    endpoints = (
        F.sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end")
    )
    sorted_endpoints = (
        union_by_name(map(run_pass, range(settings.passes)))
        .groupBy(_DOCUMENT_KEY)
        .agg(*endpoints)
    )
    # Merge intervals: with starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: ~(F.get("starts", i + 1) <= end).eqNullSafe(True)
    )
    merged = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return sorted_endpoints.select(*_DOCUMENT_KEY, merged.alias("removed"))


def _text_version() -> Column:
    return F.hash(frames.text()).alias("version")


def _plan_shards(
    docs: DataFrame, settings: SuffixArraySettings
) -> tuple[int, Callable[[], pd.Index]]:
    """Return the number of shards per pass and a getter for the broadcast hashes of hot anchors.

    Fragments are sampled from all documents, and at most ``_MAX_HOT_ANCHORS`` anchors are selected, most frequent
    first. Sampling only affects load balancing, never the result.
    """

    def sample_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _iter_fragments(batches, settings):
            sampled = np.flatnonzero(
                splitmix64(fragments.anchors + fragments.places()) % _SAMPLE_INTERVAL
                == 0
            )
            yield pa.record_batch(
                {
                    "anchor": fragments.anchors[sampled],
                    "windows": fragments.windows[sampled],
                }
            )

    sample = docs.mapInArrow(sample_fragments, "anchor long, windows long").groupBy(
        "anchor"
    )
    sample = store(
        sample.agg(F.count("*").alias("n"), F.sum(F.col("windows") - 1).alias("added"))
    )
    sample_size = sample.agg(F.zeroifnull(F.sum("n"))).first()[0]

    def estimate_num_shards(num_sampled: int) -> int:
        return compute_num_shards(
            docs.sparkSession,
            num_sampled * _SAMPLE_INTERVAL // settings.passes,
            settings.shard_fragments,
        )

    hot_threshold = max(
        _MIN_SAMPLES,
        sample_size
        / settings.passes
        / estimate_num_shards(sample_size)
        / _ANCHORS_PER_SHARD,
    )
    hot_anchors = (
        sample.where(F.col("n") >= hot_threshold)
        .orderBy(F.desc("n"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()
    )
    num_shards = estimate_num_shards(
        sample_size + int(hot_anchors["added"].to_numpy().sum())
    )
    return num_shards, broadcast_cached(
        docs.sparkSession, pd.Index, hot_anchors["anchor"].to_numpy()
    )


class _FragmentBatch:
    """The fragments in one chunk of a record batch's text bytes.

    For each fragment, ``first`` is the offset of its first window in ``data``, ``windows`` is its window count and
    ``anchors`` holds its anchor hash. Document ``i`` of the batch spans ``bounds[i]`` to ``bounds[i + 1]``; these
    offsets may fall outside the chunk.
    """

    def __init__(
        self,
        batch: pa.RecordBatch,
        data: np.ndarray,
        bounds: np.ndarray,
        settings: SuffixArraySettings,
    ):
        self.data = data
        self._batch = batch
        self._bounds = bounds
        self._window = settings.window
        minimizers = _minimizer_positions(data, settings.window)
        is_boundary = np.ones(len(minimizers) + 1, bool)
        np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
        # Once the minimizer is in the first half of the window, the anchor starts at it, which begins a new fragment.
        boundaries = np.flatnonzero(is_boundary)
        is_boundary[
            (minimizers[boundaries[:-1]] - settings.leads + 1).clip(
                boundaries[:-1], boundaries[1:]
            )
        ] = True
        is_boundary[
            np.concatenate([bounds, bounds - settings.window + 1]).clip(
                0, len(minimizers)
            )
        ] = True

        boundaries = np.flatnonzero(is_boundary)
        doc_indices = sizes_to_segment_ids(
            np.diff(np.searchsorted(boundaries[:-1], bounds))
        )
        in_bounds = np.flatnonzero(
            boundaries[:-1] + settings.window <= bounds[doc_indices + 1]
        )
        self.first = boundaries[in_bounds]
        self.windows = np.diff(boundaries)[in_bounds]
        self._owners = doc_indices[in_bounds]
        self._leads = (minimizers[self.first] - self.first) % settings.leads
        self.anchors = SuffixPrefixes(data, settings.anchor).hashes(
            self.first + self._leads
        )

    def places(self) -> np.ndarray:
        """Return a position key for each fragment: its hashed document ID plus its offset in the document."""
        return (
            splitmix64(self._batch["doc_id"].to_numpy()).view(np.int64)
            - self._bounds[:-1]
        )[self._owners] + self.first

    def heads(self, indices: np.ndarray) -> np.ndarray:
        doc_indices = self._owners[indices]
        starts = self.first[indices] - self._bounds[doc_indices]
        key_columns = {
            name: self._batch[name].to_numpy()[doc_indices] for name in _DOCUMENT_KEY
        }
        ends = starts + self.windows[indices] + self._window - 1
        return records(
            _HEADER_DTYPE,
            **key_columns,
            start=starts,
            end=ends,
            lead=self._leads[indices],
        )

    def parcels(self, indices: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
        """Pack the selected fragments and their bytes into shuffle blocks. They must already be sorted by shard."""
        sizes = (self.windows[indices] + self._window - 1).astype(np.uint16)
        max_size = int(sizes.max())
        payloads = sliding_window_view(np.pad(self.data, (0, max_size)), max_size)[
            self.first[indices]
        ]
        payload_mask = np.arange(max_size, dtype=np.uint16) < sizes[:, None]
        return _FRAGMENT_CODEC.pack(
            shards, self.heads(indices), sizes, payloads[payload_mask]
        )

    def singles(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the selected fragments into single windows, returning a header and a row of bytes for each."""
        window_counts = self.windows[indices]
        headers = self.heads(indices).repeat(window_counts)
        offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
        headers["start"] += offsets
        headers["end"], headers["lead"] = (
            headers["start"] + self._window,
            headers["lead"] - offsets,
        )
        return (
            headers,
            sliding_window_view(self.data, self._window)[
                self.first[indices].repeat(window_counts) + offsets
            ],
        )


def _iter_fragments(
    batches: Iterator[pa.RecordBatch], settings: SuffixArraySettings
) -> Iterator[_FragmentBatch]:
    for batch in batches:
        data, bounds = flatten_binary_array(batch["text"])
        for offset in range(0, len(data) - settings.window + 1, CHUNK_BYTES):
            yield _FragmentBatch(
                batch,
                data[offset : offset + CHUNK_BYTES + settings.window - 1],
                bounds - offset,
                settings,
            )


def _minimizer_positions(data: np.ndarray, window: int) -> np.ndarray:
    """Return the offset in ``data`` of each window's minimizer (lowest-hashing 4-gram), taking the leftmost on ties."""
    ngrams = np.ndarray(len(data) - _MINIMIZER_BYTES + 1, "<u4", data, strides=(1,))
    minimizers = np.empty(len(data) - window + 1, np.int32)
    ngrams_per_window = window - _MINIMIZER_BYTES + 1
    positions = np.arange(_BLOCK_WINDOWS + ngrams_per_window - 1, dtype=np.uint32)
    for offset in range(0, len(minimizers), _BLOCK_WINDOWS):
        block = ngrams[offset : offset + len(positions)]
        minima = (block.copy() * np.uint32(0x9E3779B1)) & np.uint32(
            0xFFFF0000
        ) | positions[: len(block)]
        width = 1
        while step := min(width, ngrams_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minimizers[offset : offset + len(minima)] = (minima & 0xFFFF) + offset
    return minimizers


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to about ``_WINDOWS_PER_BATCH``."""
    for start, count in zip(
        *find_runs(sizes_to_offsets(sizes)[:-1] // _WINDOWS_PER_BATCH)
    ):
        yield slice(start, start + count)


def _partition_fragments(
    settings: SuffixArraySettings,
    turn: int,
    shards: int,
    crowded: Callable[[], pd.Index],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle blocks for the fragments whose anchors are assigned to pass ``turn``."""
    deduplicator = _HotWindowDeduplicator(settings, shards)
    for fragments in _iter_fragments(batches, settings):
        in_pass = np.flatnonzero(fragments.anchors % settings.passes == turn)
        is_hot = crowded().get_indexer(fragments.anchors[in_pass]) >= 0
        regular_indices = in_pass[~is_hot]
        hot_indices = in_pass[is_hot]
        shard_ids = fragments.anchors[regular_indices] // settings.passes % shards
        order = argsort_labels(shard_ids)
        for batch_slice in _batch_slices(
            np.full(len(order), 1 + settings.window // 64)
        ):
            yield fragments.parcels(
                regular_indices[order[batch_slice]], shard_ids[order[batch_slice]]
            )
        for batch_slice in _batch_slices(fragments.windows[hot_indices]):
            yield from deduplicator.admit(*fragments.singles(hot_indices[batch_slice]))
    yield deduplicator.release()


class _HotWindowDeduplicator:
    """Map-side deduplicator that buffers only the single windows not yet seen in a document with a smaller ID."""

    def __init__(self, settings: SuffixArraySettings, shards: int):
        self._settings, self._shards = settings, shards
        self._heads = np.empty(0, _HEADER_DTYPE)
        self._rows = np.empty((0, settings.window), np.uint8)

    def admit(
        self, headers: np.ndarray, payloads: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Add windows to the buffer and emit the spans now known to be duplicates. Flush the buffer if it is full."""
        headers = np.concatenate([self._heads, headers])
        payloads = np.concatenate([self._rows, payloads])
        suffixes, starts = self._suffixes(payloads)
        class_ids, is_duplicate = _find_duplicate_windows(
            suffixes,
            starts,
            headers["doc_id"],
            suffixes.hashes(starts) & 0xFFFF,
            self._settings,
        )
        duplicates = headers.compress(is_duplicate)
        duplicates, _ = _merge_adjacent_headers(
            duplicates, np.zeros(len(duplicates), bool)
        )
        yield self._send(
            splitmix64(duplicates["doc_id"]) % self._shards,
            duplicates,
            np.empty((len(duplicates), 0), np.uint8),
        )

        # Merge identical overlapping windows, such as a long run of one character, into a single fragment.
        remaining = np.flatnonzero(~is_duplicate)
        remaining = remaining[np.argsort(class_ids[remaining], kind="stable")]
        self._heads, run_starts = _merge_adjacent_headers(
            headers.take(remaining), class_ids[remaining]
        )
        self._rows = payloads[remaining[run_starts]]
        if len(run_starts) > _WINDOWS_PER_BATCH:
            yield self.release()

    def release(self) -> pa.RecordBatch:
        headers, payloads = self._heads, self._rows
        self._heads, self._rows = headers[:0], payloads[:0]
        suffixes, starts = self._suffixes(payloads)
        return self._send(suffixes.hashes(starts) % self._shards, headers, payloads)

    def _suffixes(self, payloads: np.ndarray) -> tuple[SuffixPrefixes, np.ndarray]:
        return SuffixPrefixes(payloads.ravel(), self._settings.window), np.arange(
            0, payloads.size, self._settings.window
        )

    @staticmethod
    def _send(
        shards: np.ndarray, headers: np.ndarray, payloads: np.ndarray
    ) -> pa.RecordBatch:
        order = argsort_labels(shards)
        return _FRAGMENT_CODEC.pack(
            shards[order],
            headers.take(order),
            np.full(*payloads.shape),
            payloads[order].ravel(),
        )


def _merge_adjacent_headers(
    headers: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive headers with the same document and label whose spans overlap or touch, in start order.

    Returns the merged headers and the index at which each merged run starts.
    """
    previous, current = headers[:-1], headers[1:]
    continues_run = (
        (previous["start"] <= current["start"])
        & (current["start"] <= previous["end"])
        & (labels[1:] == labels[:-1])
    )
    is_run_start = np.ones(len(headers), bool)
    is_run_start[1:] = (
        ~continues_run
        | (previous["doc_id"] != current["doc_id"])
        | (previous["version"] != current["version"])
    )
    run_starts = np.flatnonzero(is_run_start)
    merged = headers.take(run_starts)
    merged["end"] = np.maximum.reduceat(headers["end"], run_starts)
    return merged, run_starts


def _lcp_intervals(lcp: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each suffix array interval whose suffixes share a prefix of length ``depth``."""
    interval_starts = np.flatnonzero(lcp < depth)
    return interval_starts, np.diff(interval_starts, append=len(lcp))


def _find_duplicate_windows(
    suffixes: SuffixPrefixes,
    starts: np.ndarray,
    doc_ids: np.ndarray,
    buckets: np.ndarray,
    settings: SuffixArraySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's equivalence class ID and whether an identical window has a smaller document ID."""
    order, lcp = sort_suffixes(suffixes, starts, settings.shallow, buckets)
    interval_starts, interval_sizes = _lcp_intervals(lcp, settings.window)
    class_ids = np.empty(len(order), np.int64)
    class_ids[order] = sizes_to_segment_ids(interval_sizes)
    return (
        class_ids,
        doc_ids > np.minimum.reduceat(doc_ids[order], interval_starts)[class_ids],
    )


def _find_duplicate_spans(
    settings: SuffixArraySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's windows that also occur in a document with a smaller ID. Spans may overlap."""
    headers, sizes, data = _FRAGMENT_CODEC.unpack(batches)
    yield _to_span_batch(headers.compress(sizes == 0))
    non_empty = np.flatnonzero(sizes)
    headers = headers.take(non_empty)
    data_offsets = sizes_to_offsets(sizes)[non_empty]
    window_counts = sizes[non_empty] - settings.window + 1

    order, lcp = sort_suffixes(
        SuffixPrefixes(data, settings.anchor),
        data_offsets + headers["lead"],
        settings.shallow,
    )
    (interval_starts, interval_sizes), doc_ids = (
        _lcp_intervals(lcp, settings.anchor),
        headers["doc_id"][order],
    )
    is_shared = np.minimum.reduceat(doc_ids, interval_starts) < np.maximum.reduceat(
        doc_ids, interval_starts
    )
    order = order[is_shared.repeat(interval_sizes)]
    interval_sizes = interval_sizes[is_shared]

    suffixes = SuffixPrefixes(data, settings.window)
    bounds = sizes_to_offsets(interval_sizes)
    for anchor_slice in _batch_slices(
        np.add.reduceat(window_counts[order], bounds[:-1])
    ):
        selected = order[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        counts = window_counts[selected]
        window_offsets = concat_ranges(np.zeros_like(selected), counts)
        # Identical windows have the same anchor at the same offset, so bucketing on both keeps the buckets small.
        buckets = (
            sizes_to_segment_ids(interval_sizes[anchor_slice]) * settings.leads
            + headers["lead"][selected]
        ).repeat(counts) - window_offsets
        starts = data_offsets[selected].repeat(counts) + window_offsets
        doc_ids = headers["doc_id"][selected].repeat(counts)
        _, is_duplicate = _find_duplicate_windows(
            suffixes, starts, doc_ids, buckets, settings
        )

        fragment_indices = selected.repeat(counts)
        run_starts, run_lengths = find_runs(fragment_indices, is_duplicate)
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        spans = headers.take(fragment_indices[run_starts])
        spans["start"] += window_offsets[run_starts]
        spans["end"] -= (
            window_counts[fragment_indices[run_starts]]
            - window_offsets[run_starts]
            - run_lengths
        )
        yield _to_span_batch(spans)


def _to_span_batch(headers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: headers[name].copy() for name in (*_DOCUMENT_KEY, "start", "end")}
    )
