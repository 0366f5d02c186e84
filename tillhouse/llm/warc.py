"""Read and write web pages as WARC 1.1 archives with per-record Zstandard dictionary compression.

The layout follows the IIPC's "Zstandard Compression for WARC Files". An archive starts with a
skippable frame containing a dictionary trained on its own records. Each record is a separate frame,
which allows random access by offset while markup shared between pages is stored only once.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import files
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.sources.scratch import pin, temporary_pins

# Constants defined by the WARC Zstandard and WARC 1.1 specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = struct.Struct("<II")
_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MIN_SAMPLES = 16
_READ_BYTES = 8 << 10
_BATCH_BYTES = 4 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings. Archives roll over at `archive_bytes`. Each trains a dictionary of up
    to `dictionary_bytes` on its first `training_bytes` of records, which is all a task buffers.
    """

    level: int = 6
    archive_bytes: int = 1 << 30
    dictionary_bytes: int = 110 << 10
    training_bytes: int = 4 << 20


def write_archives(
    pages_df: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: CompressionConfig | None = None,
) -> DataFrame:
    """Write `pages_df` (`page_id`, `url`, `html`) to archives under `path` and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id` gets the
    response record and the others get revisit records that refer to it. `captured_at` defaults to
    now. Payloads are shuffled only if the duplicate lookup table is too large to broadcast.

    Null html becomes an empty payload, and payloads are never truncated. A null `url` becomes
    about:blank, and spaces and control characters in URLs are percent-encoded. A null `page_id`
    ranks lowest, and rows tied for the highest, such as duplicate rows, are all responses. Other
    columns are ignored. Empty input produces no archive.
    """
    folder = files.resolve_output_folder(pages_df.sparkSession, path)
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures_df = pages_df.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    with temporary_pins():
        originals_df = pin(
            captures_df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("pages"),
            )
            .where(F.col("pages") > 1)
            .select("content", "original.*")
            .toDF("content", "original_id", "original_url")
        )
        joined_df = lookup(
            captures_df, broadcast_if_small(originals_df), "content", "left"
        )
        date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
        write_partition = partial(
            _write_archive_partition, folder, date, compression or CompressionConfig()
        )
        manifest_df = map_batches(
            joined_df, write_partition, "file string, records long, bytes long"
        )
        return files.commit_manifest(manifest_df, folder)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page, with the `file` and `offset` of its record.

    The other columns are `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`,
    `payload_digest` (base32 SHA-1) and `payload`, which is null for a revisit. A corrupt or
    truncated archive raises an error.
    """
    folder, manifest_df = files.load_manifest(spark, path)
    schema = from_arrow_schema(_RECORDS_SCHEMA).simpleString()
    return map_batches(manifest_df, partial(_read_archive_partition, folder), schema)


class Archive:
    """Reader for an open archive, with sequential iteration and random access by offset."""

    def __init__(self, file: pa.NativeFile):
        magic, dictionary_size = _FRAME_HEADER.unpack(
            file.read_at(_FRAME_HEADER.size, 0)
        )
        if magic != DICTIONARY_FRAME_MAGIC:
            raise ValueError("the archive does not start with a dictionary")
        dictionary = file.read_at(dictionary_size, _FRAME_HEADER.size)
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        self._file = file
        self._first_offset = _FRAME_HEADER.size + dictionary_size
        self._frames = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def __iter__(self) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """Yield the offset, header fields and content block of each record."""
        offset = self._first_offset
        file_size = self._file.size()
        while offset < file_size:
            fields, block, next_offset = self.record_at(offset)
            yield offset, fields, block
            offset = next_offset

    def record_at(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return a record's header fields and content block, and the offset of the next record."""
        decompressor = self._frames.decompressobj()
        parts = []
        while not decompressor.eof:
            if not (chunk := self._file.read_at(_READ_BYTES, offset)):
                raise ValueError("the archive ends inside a record")
            parts.append(decompressor.decompress(chunk))
            offset += len(chunk)
        fields, body = _split_header(b"".join(parts))
        return (
            fields,
            body[: int(fields["Content-Length"])],
            offset - len(decompressor.unused_data),
        )


def _write_archive_partition(
    folder: str, date: str, settings: CompressionConfig, batches: Batches
) -> Batches:
    records = (
        _build_page_record(page, date)
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch[start : start + 256].to_pylist()
    )
    for file_index in count():
        samples = _take_records_by_size(
            records, min(settings.training_bytes, settings.archive_bytes)
        )
        if not samples:
            return
        dictionary = _train_dictionary(samples, settings)
        compressor = zstandard.ZstdCompressor(
            settings.level, dictionary, write_checksum=True
        )
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        name, file = files.create_file(folder, file_index, ".warc.zst")
        with file:
            file_size = file.write(
                _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed_dict))
                + compressed_dict
            )
            file_size += file.write(
                compressor.compress(_build_warcinfo_record(name, date))
            )
            for record_count, record in enumerate(chain(samples, records), 1):
                file_size += file.write(compressor.compress(record))
                if file_size >= settings.archive_bytes and record_count >= len(samples):
                    break
        yield pa.record_batch(
            {"file": [name], "records": [record_count], "bytes": [file_size]}
        )


def _take_records_by_size(records: Iterator[bytes], target_bytes: int) -> list[bytes]:
    buffered, total_bytes = [], 0
    for record in records:
        buffered.append(record)
        if (total_bytes := total_bytes + len(record)) >= target_bytes:
            break
    return buffered


def _train_dictionary(
    records: list[bytes], settings: CompressionConfig
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, splitting large records so the trainer has enough samples."""
    total_bytes = sum(map(len, records))
    sample_bytes = total_bytes // _MIN_SAMPLES
    samples = [
        record[i : i + sample_bytes]
        for record in records
        for i in range(0, len(record), sample_bytes)
    ]
    dictionary_size = max(1024, min(settings.dictionary_bytes, total_bytes // 16))
    return zstandard.train_dictionary(
        dictionary_size, samples, k=256, d=8, split_point=1.0, level=settings.level
    )


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    """Build a response or revisit record. A revisit omits the payload but keeps the HTTP header,
    which preserves the payload length."""
    payload = page["payload"]
    original_id = page["original_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_sha1_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id in (None, page["page_id"]):
        return _serialize_record(fields, block + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, original_id, page["content"]),
        "WARC-Refers-To-Target-URI": _escape_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original_id,
    }
    return _serialize_record(fields | revisit_fields, block)


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _escape_uri(url: str) -> str:
    return _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_archive_partition(folder: str, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        for row in _iter_archive_pages(
            folder, manifest_entry["file"], manifest_entry["records"]
        ):
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes + 256 + len(row["payload"] or b"")
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_archive_pages(
    folder: str, name: str, expected_records: int
) -> Iterator[dict]:
    with files.open_file(folder, name) as file:
        for offset, fields, block in Archive(file):
            if fields["WARC-Type"] != "warcinfo":
                expected_records -= 1
                yield {
                    **_parse_page_record(fields, block),
                    "file": name,
                    "offset": offset,
                }
    if expected_records:
        raise ValueError(f"{name} lacks {expected_records} of its records")


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    http_headers, payload = _split_header(block)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _sha1_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id = fields.get("WARC-Page-ID")
    original_id = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": original_id and int(original_id),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
