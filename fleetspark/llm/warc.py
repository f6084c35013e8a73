"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles, with an index for random access.

Each task writes its own bundles, with a few hundred records per frame. The index stores each record's bundle,
frame and offset within the frame, so fetching a record reads only one frame. Bundles get unique random names and
are visible only once the index lists them, so a failed task attempt leaves at most an orphaned file.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetspark.llm.arrays import rechunk_batches
from fleetspark.llm.frames import get_shuffle_partitions, store
from fleetspark.llm.seekable import CorruptBundleError, SeekableReader, SeekableWriter
from fleetspark.operators.keyed import lookup

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_FRAMES_PER_READ = 8


@dataclass(frozen=True)
class BundleSettings:
    """Size thresholds and compression ``level`` for writing bundles.

    A frame is flushed at ``frame_bytes`` (uncompressed), and a bundle rolls over at ``bundle_bytes`` (compressed).
    Payloads smaller than ``min_revisit_bytes`` are not deduplicated, since a revisit record would save no space.
    """

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 100


class Archive:
    """A directory of ``bundles`` and their Parquet ``index``, on a filesystem accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def write(
        self,
        pages_df: DataFrame,
        settings: BundleSettings = BundleSettings(),
        date: datetime | None = None,
    ) -> None:
        """Write one record for each row of ``page_id``, ``url`` and ``html``. The archive must not already exist.

        Among pages with identical payloads, the one with the smallest id is written as a response and the rest as
        revisits. Null ids sort last, and null HTML is treated as empty. Spaces and control characters in URLs are
        percent-encoded. Record ids are derived from the row, so exact duplicate rows produce identical records.
        """
        payload = F.encode(F.ifnull(F.col("html").cast("string"), F.lit("")), "UTF-8")
        pages_df = pages_df.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
        )
        pages_df = pages_df.withColumn("digest", F.sha2("payload", 256))
        pages_df = pages_df.withColumn(
            "name", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
        )
        canonical_page = F.min(F.struct(F.isnull("page_id"), "page_id", "name", "url"))
        duplicates_df = pages_df.groupBy("digest").agg(
            canonical_page.alias("original"),
            F.count("*").alias("pages"),
            F.min(F.length("payload")).alias("bytes"),
        )
        duplicates_df = duplicates_df.where(
            (F.col("pages") > 1) & (F.col("bytes") >= settings.min_revisit_bytes)
        )
        joined_df = lookup(
            pages_df, store(duplicates_df.select("digest", "original")), ["digest"]
        )
        stamp = (
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        index_df = joined_df.mapInArrow(
            partial(_write_bundles, self._bundles, settings, stamp),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        index_df.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Return ``record_id``, ``page_id``, ``bundle``, ``frame`` and the ``offset`` within the decompressed frame."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def scan(self) -> DataFrame:
        """Read all records, with ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to`` and the payload.

        A response's ``payload`` is verified against its ``payload_digest``; a revisit has only the digest.
        """
        return self._read(self.index().select("bundle", "frame").distinct())

    def fetch(self, record_ids_df: DataFrame) -> DataFrame:
        """Like ``scan``, but for the ``record_id`` values in ``record_ids_df``. Only their frames are read."""
        matched_df = self.index().join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )
        return self._read(
            matched_df.groupBy("bundle", "frame").agg(
                F.collect_list("offset").alias("offsets")
            )
        )

    @property
    def _bundles(self) -> str:
        return f"{self.folder}/bundles"

    def _read(self, frames_df: DataFrame) -> DataFrame:
        partitioned_df = frames_df.repartition(
            get_shuffle_partitions(self.spark),
            "bundle",
            F.floor(F.col("frame") / _FRAMES_PER_READ),
        )
        read_partition = partial(_read_frames, self._bundles)
        return partitioned_df.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill in ``columns`` for each revisit from the response it refers to, and add its ``original_page_id``."""
    originals_df = records_df.where(F.col("record_type") == RESPONSE).groupBy(
        "record_id"
    )
    originals_df = originals_df.agg(
        F.first(F.struct("page_id", *columns)).alias("_original")
    )
    joined_df = lookup(
        records_df, originals_df, {"record_id": F.coalesce("refers_to", "record_id")}
    )
    resolved_cols = {name: F.col("_original")[name] for name in columns}
    resolved_cols["original_page_id"] = F.when(
        F.col("record_type") == REVISIT, F.col("_original.page_id")
    )
    return joined_df.withColumns(resolved_cols).drop("_original")


def _record_id(page_hash: str) -> str:
    return uuid.UUID(page_hash, version=3).urn


def _escape_header_url(url: str | None) -> str | None:
    return url and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _format_record(page: dict, stamp: str) -> bytes:
    original = page["original"]
    is_revisit = original is not None and original["name"] != page["name"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    block += _BLANK_LINE + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{_record_id(page['name'])}>",
        "WARC-Date": stamp,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<{_record_id(original['name'])}>"
        fields["WARC-Refers-To-Target-URI"] = _escape_header_url(original["url"])
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(frame: bytes, start: int) -> tuple[dict, int]:
    """Parse the record at offset ``start`` and return it with the offset of the next record."""
    block_start = frame.index(_BLANK_LINE, start) + len(_BLANK_LINE)
    version, *lines = (
        frame[start : block_start - len(_BLANK_LINE)].decode().split("\r\n")
    )
    if version != "WARC/1.1":
        raise CorruptBundleError(f"no record begins at offset {start}")
    fields = dict(line.split(": ", 1) for line in lines)
    end = block_start + int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == RESPONSE:
        payload = frame[frame.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : end]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise CorruptBundleError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }
    return record, end + len(_BLANK_LINE)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    parts = urlsplit(folder)
    if parts.scheme in ("", "file"):
        return LocalFileSystem(), unquote(parts.path) if parts.scheme else folder
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _build_frames(
    pages: Iterable[dict], frame_bytes: int, stamp: str
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield each frame's content and index entries. Records never span frames."""
    content, entries = bytearray(), []
    for page in pages:
        entries.append(
            {
                "record_id": _record_id(page["name"]),
                "page_id": page["page_id"],
                "offset": len(content),
            }
        )
        content += _format_record(page, stamp)
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    folder: str, settings: BundleSettings, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in rechunk_batches(batches, "payload")
    )
    frames = _build_frames(pages, settings.frame_bytes, stamp)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{bundle}", compression=None
        ) as file:
            writer = SeekableWriter(file, settings.level)
            for content, entries in chain([first_frame], frames):
                location = {"bundle": bundle, "frame": writer.frames}
                writer.add_frame(content)
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                if writer.size >= settings.bundle_bytes:
                    break
            writer.finish()


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for bundle, frames in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("bundle"),
    ):
        with filesystem.open_input_file(f"{path}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame in frames:
                content = reader.read_frame(frame["frame"])
                yield pa.RecordBatch.from_pylist(
                    list(_iter_records(content, frame.get("offsets"))), _RECORD_SCHEMA
                )


def _iter_records(content: bytes, offsets: list[int] | None) -> Iterator[dict]:
    """Yield the records at ``offsets``, or all records if ``offsets`` is None."""
    if offsets is not None:
        yield from (_parse_record(content, offset)[0] for offset in offsets)
        return
    start = 0
    while start < len(content):
        record, start = _parse_record(content, start)
        yield record
