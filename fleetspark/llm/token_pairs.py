"""Encode the same bytes with two tokenizers so that their tokens can be aligned."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetspark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
)
from fleetspark.llm.frames import broadcast_cached
from fleetspark.llm.tokens import WordCache
from fleetspark.llm.words import Words, is_ascii_letter, is_solid

_TEXTS_PER_BATCH = 2000
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that field.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class TokenizerPair:
    """Configuration for tokenizer A (a byte-level ``tokenizers`` file) and tokenizer B (a SentencePiece model).

    Set ``by_word`` only if both are plain BPE without normalization and A uses the standard byte-level
    pre-tokenization pattern. Each distinct word is then encoded only once, which produces the same ids several
    times faster. ``id_bytes`` is the storage width of a token id.
    """

    byte_level: str
    sentence_piece: str
    by_word: bool = False
    id_bytes: int = 4

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @classmethod
    def bytes_and_pieces(cls, folder: str | None = None) -> "TokenizerPair":
        """Return the byte-level BPE and byte-fallback BPE pair in ``folder``, which defaults to ``TOKENIZER_DIR``."""
        resolve_path = partial(os.path.join, folder or os.environ["TOKENIZER_DIR"])
        return cls(
            resolve_path("byte_bpe_50k.json"),
            resolve_path("piece_bpe_32k.model"),
            by_word=True,
            id_bytes=2,
        )

    def share(self, spark: SparkSession) -> Callable[[], "PairEncoder"]:
        """Read both files on the driver and broadcast their contents, so executors don't need access to the paths."""
        contents = (
            Path(self.byte_level).read_text(encoding="utf-8"),
            Path(self.sentence_piece).read_bytes(),
        )
        return broadcast_cached(spark, partial(PairEncoder, self), *contents)


class TokenBatch(NamedTuple):
    """Concatenated token ``ids``, the token count per text (``sizes``) and each token's end byte offset (``ends``)."""

    ids: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray


class PairEncoder:
    def __init__(self, pair: TokenizerPair, tokenizer_json: str, model_proto: bytes):
        self._sides = _load_byte_level_tokenizer(
            tokenizer_json, pair.id_type
        ), _load_sentencepiece_tokenizer(model_proto, pair.id_type)
        self._caches = (
            [WordCache(adapter.encode) for adapter in self._sides]
            if pair.by_word
            else None
        )
        self._cuts = (
            _word_boundary_pairs()
            & ~self._sides[0].joined_bytes()
            & ~self._sides[1].joined_bytes()
        )

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode each text, prefixed with a space, with both tokenizers.

        A text that fails to round-trip through either tokenizer gets no tokens from either.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        ).fill_null("")
        if self._caches:
            words = Words.of(
                prefixed, partial(np.ones_like, dtype=bool), self._safe_cuts
            )
            encoded = [cache.encode(words) for cache in self._caches]
        else:
            encoded = [adapter.encode(prefixed) for adapter in self._sides]

        expected_lengths = pc.binary_length(prefixed).to_numpy()
        tokens = list(map(_TokenizerAdapter.tokens, self._sides, encoded))
        is_complete = np.logical_and(
            *(
                np.diff(np.append(0, ends)[sizes_to_offsets(sizes)]) == expected_lengths
                for _, sizes, ends in tokens
            )
        )
        if is_complete.all():
            return tuple(tokens)
        encoded = [
            (ids[is_complete.repeat(sizes)], sizes * is_complete)
            for ids, sizes in encoded
        ]
        return tuple(map(_TokenizerAdapter.tokens, self._sides, encoded))

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries between adjacent bytes that neither tokenizer merges or looks across."""
        can_split = self._cuts.take(_byte_pairs(data))
        # Outside ASCII, only two-byte characters from U+00C0 onward are guaranteed not to be whitespace.
        can_split[1:] &= (data[1:-1] < 0x80) | (data[:-2] - 0xC3 <= 0xDF - 0xC3)
        return can_split


class _TokenizerAdapter:
    """Common interface for a tokenizer, built from its batch encode function and the bytes of each token id."""

    def __init__(
        self,
        encode_fn: Callable[[list[str]], list[list[int]]],
        token_bytes: list[bytes],
        id_type: np.dtype,
    ):
        if len(token_bytes) - 1 > np.iinfo(id_type).max:
            raise ValueError(
                f"{len(token_bytes)} ids do not fit in {id_type.itemsize} bytes"
            )
        self._encode, self._id_type = encode_fn, id_type
        self._spellings = pa.array(token_bytes, pa.binary())
        self._lengths = pc.binary_length(self._spellings).to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and the token count per text. Texts that don't round-trip get no tokens."""
        encoded = []
        for offset in range(0, len(texts), _TEXTS_PER_BATCH):
            encoded += self._encode(
                texts.slice(offset, _TEXTS_PER_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
        ids = np.fromiter(chain.from_iterable(encoded), self._id_type)
        sizes = np.fromiter(map(len, encoded), np.int64)
        data, byte_offsets = flatten_binary_array(self._spellings.take(ids))
        round_trips = pc.equal(
            to_binary_array(data, byte_offsets[sizes_to_offsets(sizes)]),
            texts.cast(pa.binary()),
        )
        round_trips = round_trips.to_numpy(zero_copy_only=False)
        return ids[round_trips.repeat(sizes)], sizes * round_trips

    def tokens(self, encoded: tuple[np.ndarray, np.ndarray]) -> TokenBatch:
        return TokenBatch(
            *encoded, np.cumsum(self._lengths.take(encoded[0]), dtype=np.int32)
        )

    def joined_bytes(self) -> np.ndarray:
        """Return a mask over all byte pairs, marking those that are adjacent within at least one token."""
        data, byte_offsets = flatten_binary_array(self._spellings)
        return (
            np.bincount(
                np.delete(_byte_pairs(np.pad(data, 1)), byte_offsets), minlength=1 << 16
            )
            > 0
        )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _word_boundary_pairs() -> np.ndarray:
    """Return a mask of the byte pairs that the byte-level pattern splits regardless of context."""
    first, second = np.ix_(*[np.arange(256, dtype=np.uint8)] * 2)
    before_space = (first > 0x20) & ~is_solid(second)
    return (
        before_space | is_ascii_letter(first) & np.isin(second, list(b'.,;:!?)"'))
    ).ravel()


def _load_byte_level_tokenizer(
    tokenizer_json: str, id_type: np.dtype
) -> _TokenizerAdapter:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    # Printable Latin-1 characters map to their own byte; code points from 256 onward map to the remaining bytes.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, 256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _TokenizerAdapter(encode, token_bytes, id_type)


def _load_sentencepiece_tokenizer(
    model_proto: bytes, id_type: np.dtype
) -> _TokenizerAdapter:
    processor = SentencePieceProcessor(model_proto=model_proto + _NO_DUMMY_PREFIX_PROTO)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )

    return _TokenizerAdapter(
        partial(processor.encode, num_threads=1),
        list(map(id_to_bytes, range(len(processor)))),
        id_type,
    )
