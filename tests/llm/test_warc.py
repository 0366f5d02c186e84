import base64
import hashlib
import re
import struct
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import LONG_TEXT, create_documents_df, generate_text
from tests.support.tables import sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.warc import Archive, CompressionConfig, read_archives, write_archives

RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def create_pages_df(spark, rows):
    """Create a pages DataFrame from (page_id, html, url) rows."""
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "url"}
    return create_documents_df(spark, rows).withColumnsRenamed(column_mapping)


def expected_records(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, html, *_ in rows]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, content in payloads
            if content == payload and other_id is not None
        ]
        canonical_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        yield page_id, len(payload), digest, *record


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, target, min_revisit_bytes):
    rows = [(1, None), (2, ""), (3, "a"), (None, "a"), (None, "alone")]
    rows += [(5, LONG_TEXT), (4, LONG_TEXT)]
    rows += [
        (6, "é😀\r\n\r\nWARC/1.1\r\n\x00", "http://a.example/ é\r\nWARC-Type: x")
    ] * 2
    write_archives(
        create_pages_df(spark, rows), target, min_revisit_bytes=min_revisit_bytes
    )
    records = read_archives(spark, target).toArrow()
    expected = sort_rows(expected_records(rows, min_revisit_bytes))
    assert collect_sorted_rows(records, *RECORD_COLUMNS, "payload") == expected
    expected_urls = {"about:blank", "http://a.example/%20é%0D%0AWARC-Type:%20x"}
    assert set(records["url"].to_pylist()) == expected_urls


def test_revisit_records_reference_pages_across_archives(
    spark, target, without_broadcasts
):
    rows = [
        (page_id, generate_text(page_id % 3 and page_id, 300), "")
        for page_id in range(300)
    ]
    config = CompressionConfig(archive_bytes=20_000, training_bytes=8_000)
    assert (
        write_archives(create_pages_df(spark, rows), target, compression=config).count()
        > 8
    )
    records = collect_sorted_rows(
        read_archives(spark, target), *RECORD_COLUMNS, "payload"
    )
    assert records == sort_rows(expected_records(rows))


@pytest.fixture
def archive(spark, target):
    rows = [
        (i, f"<nav>{generate_text(0, 400)}</nav><p>{generate_text(i // 2, 40)}</p>")
        for i in range(200)
    ]
    captured_at = datetime(2025, 1, 15, 12, tzinfo=timezone.utc)
    write_archives(
        create_pages_df(spark, rows).coalesce(1), target, captured_at=captured_at
    )
    [path] = Path(target).glob("*.warc.zst")
    return path


def test_standard_zstd_reader_can_use_embedded_dictionary(archive):
    content = archive.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    )
    _, *records = reader.read().split(b"WARC/1.1\r\n")
    assert magic == 0x184D2A5D and len(records) == 201
    assert all(b"WARC-Date: 2025-01-15T12:00:00Z\r\n" in record for record in records)
    assert (
        len(content) < sum(len(zstandard.compress(record, 6)) for record in records) / 2
    )

    def get_header_values(header):
        return set(re.findall(header + rb": (\S+)", b"".join(records)))

    assert len(get_header_values(b"WARC-Record-ID")) == 201
    assert (
        len(get_header_values(b"WARC-Refers-To") & get_header_values(b"WARC-Record-ID"))
        == 100
    )
    assert get_header_values(b"WARC-Refers-To-Target-URI") == {b"about:blank"}


def test_reads_single_record_by_offset(spark, target, archive):
    record_df = read_archives(spark, target).filter("page_id = 77")
    [(offset, payload)] = collect_sorted_rows(record_df, "offset", "payload")
    headers, block, _ = Archive(pa.BufferReader(archive.read_bytes())).record_at(offset)
    assert headers["WARC-Page-ID"] == "77" and block.endswith(b"\r\n\r\n" + payload)


def test_rejects_truncated_archive(spark, target, archive):
    # Simulate corruption by truncating the archive.
    last_offset = max(read_archives(spark, target).toArrow()["offset"].to_pylist())
    for size, message in (
        (last_offset + 9, "ends inside"),
        (last_offset, "lacks 1 of"),
    ):
        archive.write_bytes(archive.read_bytes()[:size])
        with pytest.raises(Exception, match=message):
            read_archives(spark, target).count()


def test_empty_input_writes_no_archives(spark, target):
    assert collect_sorted_rows(write_archives(create_pages_df(spark, []), target)) == []
    assert collect_sorted_rows(read_archives(spark, target)) == []


def test_page_archives_job_lists_every_page(spark, sample):
    rows = collect_sorted_rows(
        jobs.read_table(spark, sample, "pages"), "page_id", "html"
    )
    expected = [record[:-1] for record in expected_records(rows)]
    assert collect_sorted_rows(jobs.page_archives(spark, sample)) == expected
