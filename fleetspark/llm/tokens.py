"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetspark.llm import frames
from fleetspark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    rechunk_batches,
    sizes_to_segment_ids,
    concat_ranges,
)
from fleetspark.llm.frames import broadcast_cached
from fleetspark.llm.words import Words, distinct, is_ascii_letter

_MAX_CACHED_WORDS = 1_500_000
_TEXTS_PER_BATCH = 1000


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file and its end-of-document token id.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and never merges a letter with the punctuation
    after it. Each distinct word is then encoded only once, which is several times faster.
    ``id_bytes`` is the storage width of a token id. Two bytes cover 65,536 ids and halve output and shuffle size.
    """

    path: str
    end_id: int
    by_word: bool = False
    id_bytes: int = 4

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @classmethod
    def word_bpe(cls, folder: str | None = None, end_id: int = 2) -> "Vocabulary":
        """Return the lowercasing BPE with end-of-word markers in ``folder``, which defaults to ``TOKENIZER_DIR``."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        return cls(path, end_id, by_word=True, id_bytes=2)


def tokenize_and_split(
    docs_df: DataFrame, vocabulary: Vocabulary, window: int
) -> DataFrame:
    """Tokenize each row's ``text``, append the end id, and split the ids into full windows plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, packed as little-endian unsigned integers
    of the vocabulary's width. A null or empty text yields only the end id. Every row is encoded regardless of its
    ``doc_id``.
    """
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    encoder = broadcast_cached(
        docs_df.sparkSession,
        _WordEncoder if vocabulary.by_word else _Encoder,
        tokenizer_json,
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs_df.select(frames.doc_id(), frames.text()).mapInArrow(
        partial(_tokenize_batches, encoder, vocabulary, window), schema
    )


def checksum(ids: Column, vocabulary: Vocabulary) -> Column:
    """Compute the CRC-32 of the ids as little-endian unsigned 32-bit integers, regardless of storage width."""

    def compute_crc32(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(packed_ids)
        id_arrays = (
            data[start:end].view(vocabulary.id_type)
            for start, end in pairwise(offsets.tolist())
        )
        return pa.array(
            [zlib.crc32(row_ids.astype("<u4")) for row_ids in id_arrays], pa.int64()
        )

    return F.arrow_udf(compute_crc32, "long")(ids)


class _Encoder:
    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and the token count per text."""
        encoded = []
        for offset in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = (
                texts.slice(offset, _TEXTS_PER_BATCH)
                .fill_null("")
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
            map(len, encoded), np.int64
        )


class _WordEncoder:
    def __init__(self, tokenizer_json: str):
        self._cache = WordCache(_Encoder(tokenizer_json).encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._cache.encode(Words.of(texts, breaks=_punctuation_after_letter))


class WordCache:
    """Per-process cache of token ids, keyed by word hash and cleared when full."""

    def __init__(self, encode_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode_fn
        self._forget()

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all words and the token count per source text."""
        if (
            len(self._hashes) > _MAX_CACHED_WORDS
            or len(self._ids) > 8 * _MAX_CACHED_WORDS
        ):
            self._forget()
        hashes, word_indices, codes = distinct(words.hashes())
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        is_miss = slots == np.searchsorted(self._hashes, hashes[order], "right")

        ids, sizes = self._encode(words.spell(word_indices[order[is_miss]]))
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[order[is_miss]])
        self._starts = np.insert(
            self._starts, slots[is_miss], len(self._ids) + sizes_to_offsets(sizes)[:-1]
        )
        self._sizes = np.insert(self._sizes, slots[is_miss], sizes)
        self._ids = np.concatenate([self._ids, ids])

        cache_indices = np.empty(len(order), np.int64)
        cache_indices[order] = slots + sizes_to_offsets(is_miss)[:-1]
        starts = self._starts[cache_indices][codes]
        sizes = self._sizes[cache_indices][codes]
        return self._ids[concat_ranges(starts, sizes)], np.diff(
            sizes_to_offsets(sizes)[words.bounds]
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint8)
        self._starts = self._sizes = np.empty(0, np.int32)


def _punctuation_after_letter(data: np.ndarray) -> np.ndarray:
    """Mark letters followed by a byte from ``!`` to ``?``, except an apostrophe, which may start a contraction."""
    next_bytes = data[1:]
    return (
        is_ascii_letter(data[:-1])
        & (next_bytes - ord("!") <= ord("?") - ord("!"))
        & (next_bytes != ord("'"))
    )


def _tokenize_batches(
    encoder: Callable[[], _Encoder],
    vocabulary: Vocabulary,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        ids, sizes = encoder().encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(sizes), vocabulary.end_id)
        sizes = sizes + 1
        if ids.max() > np.iinfo(vocabulary.id_type).max:
            raise ValueError(
                f"the id {ids.max()} does not fit in {vocabulary.id_bytes} bytes"
            )
        num_windows = -(-sizes // window)
        doc_indices = sizes_to_segment_ids(num_windows)
        starts = concat_ranges(np.zeros_like(num_windows), num_windows) * window
        lengths = (sizes[doc_indices] - starts).clip(max=window)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": sizes[doc_indices],
                "ids": to_binary_array(
                    ids.astype(vocabulary.id_type), sizes_to_offsets(lengths)
                ),
            }
        )
