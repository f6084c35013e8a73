"""Split, hash and count words in batches of a few megabytes of text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    rechunk_batches,
    splitmix64,
    concat_ranges,
)
from fleetspark.llm.frames import store
from fleetspark.operators.lineage import temporary_steps

BytePredicate = Callable[[np.ndarray], np.ndarray]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_INLINE_WORD_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def is_solid(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - 0x09 > 4)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and all non-ASCII bytes."""
    return is_ascii_letter(data) | (data >= 0x80)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate the text to ``num_words`` words, preserving whitespace. The text must have more words than that."""
    remainder = F.element_at(
        F.split(
            text, r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]", (num_words + 1).cast("int")
        ),
        -1,
    )
    return F.left(text, F.length(text) - F.length(remainder) - 1)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges of UTF-8 ``data``. Text ``i`` starts at word ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: BytePredicate = is_solid,
        breaks: BytePredicate | None = None,
    ) -> "Words":
        """Split texts into runs matching ``is_word_byte``; ``breaks`` marks extra boundaries between adjacent bytes."""
        data, offsets = flatten_binary_array(texts)
        in_word = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        if breaks:
            continues_word[1:-1] &= ~breaks(data)
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, vectorized across words and reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            (lanes[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
            + lengths.view(np.uint64) * _HASH_BASE
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_INLINE_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            lane = lanes[self.starts[pending_indices] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending_indices] = splitmix64(hashes[pending_indices] ^ lane)
            pending_indices = pending_indices[remaining_bytes > 8]
        for i in pending_indices:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def spell(self, indices: np.ndarray) -> pa.StringArray:
        lengths = self.ends[indices] - self.starts[indices]
        return to_binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            sizes_to_offsets(lengths),
            pa.string(),
        )


class PhraseHasher:
    """Computes the polynomial rolling hash of any span of words in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._rewind = np.full(
            len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._rewind[starts]
        )


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique hashes, the index of one occurrence of each, and the inverse index of every input element."""
    codes, unique_hashes = pd.factorize(hashes, size_hint=len(hashes) // 4)
    indices = np.empty(len(unique_hashes), np.int64)
    indices[codes] = np.arange(len(codes))
    return unique_hashes, indices, codes


def count_words(
    df: DataFrame,
    text: Column,
    is_word_byte: BytePredicate = is_solid,
    lower: bool = False,
) -> DataFrame:
    """Return each ``word`` in the texts with its ``count``. If ``lower`` is set, lowercase ASCII letters first."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes, word_arrays, counts = [], [], []
            for chunk in rechunk_batches([batch], "text"):
                words = Words.of(
                    pc.ascii_lower(chunk["text"]) if lower else chunk["text"],
                    is_word_byte,
                )
                unique_hashes, indices, codes = distinct(words.hashes())
                hashes.append(unique_hashes)
                word_arrays.append(words.spell(indices))
                counts.append(np.bincount(codes))
            _, indices, codes = distinct(np.concatenate(hashes))
            totals = np.bincount(codes, np.concatenate(counts)).astype(np.int64)
            yield pa.record_batch(
                {"word": pa.concat_arrays(word_arrays).take(indices), "count": totals}
            )

    partial_counts_df = df.select(text.alias("text")).mapInArrow(
        count_batches, "word string, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


@temporary_steps()
def commonest(counts: DataFrame, size: int) -> dict[str, int]:
    """Return the top ``size`` words from ``count_words`` that occur more than once, in descending order of count.

    The minimum qualifying count is computed first, so that each partition doesn't have to send its own top words.
    """
    counts = store(counts.where(F.col("count") > 1))
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .limit(size)
        .collect()
    )
    cumulative = zip(histogram, accumulate(num_words for _, num_words in histogram))
    min_count = next(
        (count for (count, _), total_words in cumulative if total_words >= size), 0
    )
    top_words = (
        counts.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(size)
        .toArrow()
    )
    return dict(zip(top_words["word"].to_pylist(), top_words["count"].to_pylist()))
