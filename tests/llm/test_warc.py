"""Round-trip tests for WARC archives, using both full scans and single-record lookups."""

import hashlib
import io
import random
from collections import Counter

import pytest
import zstandard

from fleetspark.llm import queries
from fleetspark.llm.seekable import CorruptBundleError, SeekableReader, SeekableWriter
from fleetspark.llm.warc import Archive, BundleSettings, resolve_revisits
from tests.llm.corpora import make_pages_df, generate_words

SHARED_PAYLOAD = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
ROWS = [
    (
        key,
        f"https://example.com/{key}",
        " ".join(generate_words(random.Random(key), 150)),
    )
    for key in range(100, 160)
]
ROWS += [
    (key, f"https://example.org/{key}", SHARED_PAYLOAD)
    for key in (7, 5, None, *range(10, 40))
]
ROWS += [(50, None, None), (51, "", ""), (52, "u", "é" * 50), (53, "v", "é" * 50)]
ROWS += [(54, "w", "x" * 99), (55, "w", "x" * 99)]
ROWS += [
    (56, "https://example.com/a b\r\nWARC-Type: revisit", "z" * 3_000_000),
    ROWS[0],
]
REVISITS = dict.fromkeys((7, None, *range(10, 40)), 5) | {53: 52}


@pytest.fixture(scope="module")
def folder(session, tmp_path_factory):
    archive_path = tmp_path_factory.mktemp("archives") / "one"
    Archive(session, archive_path).write(
        make_pages_df(session, ROWS),
        BundleSettings(frame_bytes=4000, bundle_bytes=5000),
    )
    return archive_path


def test_round_trip_preserves_pages_and_deduplicates_payloads(session, folder):
    records_df = Archive(session, folder.as_uri()).scan()
    assert (
        sum(row.payload == SHARED_PAYLOAD.encode() for row in records_df.collect()) == 1
    )
    resolved_rows = resolve_revisits(records_df, "payload").collect()
    actual = Counter(
        (row.page_id, row.url, row.payload.decode(), row.original_page_id)
        for row in resolved_rows
    )
    url_escapes = {ord(" "): "%20", ord("\r"): "%0D", ord("\n"): "%0A"}
    expected = [
        (key, url and url.translate(url_escapes), html or "", REVISITS.get(key))
        for key, url, html in ROWS
    ]
    assert actual == Counter(expected)


def test_fetches_records_by_id(session, folder):
    archive = Archive(session, folder)
    predicate = "page_id IN (5, 7, 131, 159)"
    fetched = archive.fetch(archive.index().filter(predicate)).collect()
    assert len(fetched) == 4 and sorted(fetched) == sorted(
        archive.scan().filter(predicate).collect()
    )


def test_standard_zstd_decoder_reads_bundles(folder):
    bundles = list((folder / "bundles").iterdir())
    record_count = 0
    for bundle in bundles:
        reader = SeekableReader(io.BytesIO(bundle.read_bytes()))
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        assert content == b"".join(
            map(reader.read_frame, range(reader.frames))
        ) and content.startswith(b"WARC/1.1\r\n")
        record_count += content.count(b"\r\nWARC-Record-ID: <urn:uuid:")
    assert len(bundles) > 3 and record_count == len(ROWS)


def test_corrupt_bundle_raises_error():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer)
    writer.add_frame(random.Random(1).randbytes(500))
    writer.add_frame(b"intact")
    writer.finish()
    # Corrupt the bundle in two ways: flip a single bit, and truncate the file.
    corrupted = bytearray(buffer.getvalue())
    corrupted[100] ^= 1
    reader = SeekableReader(io.BytesIO(corrupted))
    assert reader.read_frame(1) == b"intact"
    with pytest.raises(CorruptBundleError):
        reader.read_frame(0)
    with pytest.raises(CorruptBundleError):
        SeekableReader(io.BytesIO(buffer.getvalue()[:-3]))


@pytest.mark.parametrize("rows", [ROWS, []])
def test_round_trip_query_returns_resolved_payload_metadata(session, tmp_path, rows):
    make_pages_df(session, rows).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = [(key, (html or "").encode()) for key, _, html in rows]
    record_types = {
        key: "revisit" if key in REVISITS else "response" for key, _ in payloads
    }
    expected = [
        (
            key,
            len(data),
            hashlib.sha256(data).hexdigest(),
            record_types[key],
            REVISITS.get(key),
        )
        for key, data in payloads
    ]
    assert Counter(
        map(tuple, queries.warc_round_trip(session, str(tmp_path)).collect())
    ) == Counter(expected)
