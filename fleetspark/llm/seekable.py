"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# The format's magic numbers, and the flag indicating that seek table entries include checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80

_FRAME_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptBundleError(ValueError):
    """Raised when a bundle's contents do not match its seek table or record digests."""


class SeekableWriter:
    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []
        self.size = 0

    @property
    def frames(self) -> int:
        return len(self._entries)

    def add_frame(self, content: bytes) -> None:
        compressed = self._compressor.compress(content)
        self._file.write(compressed)
        self._entries.append(
            struct.pack(_ENTRY, len(compressed), len(content), _checksum(content))
        )
        self.size += len(compressed)

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, self.frames, _WITH_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Loads the seek table eagerly and reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, os.SEEK_END) - struct.calcsize(_FOOTER)
        if footer_offset < struct.calcsize(_FRAME_HEADER):
            raise CorruptBundleError("the file is too short to have a seek table")
        self.frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        table_size = self.frames * struct.calcsize(_ENTRY)
        if (
            magic != _SEEKABLE_MAGIC
            or flags != _WITH_CHECKSUMS
            or table_size > footer_offset
        ):
            raise CorruptBundleError(
                "the file does not end in a seek table with checksums"
            )
        self._entries = list(
            struct.iter_unpack(
                _ENTRY, self._read(footer_offset - table_size, table_size)
            )
        )
        self._starts = list(
            accumulate(
                (compressed_size for compressed_size, _, _ in self._entries), initial=0
            )
        )

    def read_frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._read(self._starts[index], compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(f"frame {index} cannot be decompressed") from error
        if len(content) != decompressed_size or _checksum(content) != checksum:
            raise CorruptBundleError(f"frame {index} does not match its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
