"""Store a corpus as shards of token ids, each compressed with its own Re-Pair grammar.

A shard starts with `MAGIC`, followed by the bytes per symbol and the item count of each of
`SECTIONS` as 64-bit integers, then the sections themselves. All values are little-endian. The
expansion lengths and a position checkpoint every `CHECKPOINT_INTERVAL` symbols let a reader decode
any range of ids without reading the rest of the sequence.

Shards are small enough to compress in memory, so each task concatenates its shards into one file.
The folder's manifest records each shard's `file` and `offset`, its global token offset `start` and
its `doc_id` range.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import lru_cache, partial
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import files
from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets, to_binary
from tillhouse.llm.documents import doc_id, row_hash, valid_utf8_text, text_or_empty
from tillhouse.llm.grammar import Grammar, compress
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    release_memory,
    with_shuffle_cleanup,
    with_small_batches,
    rebatch_by_text_size,
)
from tillhouse.llm.tokenizer import Encoder
from tillhouse.operators.ordering import with_running_values
from tillhouse.sources.scratch import pin, temporary_pins

MAGIC = b"REPAIR01"
# The dtype of each section. None means the shard's symbol dtype.
SECTIONS = {
    "doc_ids": "<i8",
    "doc_id_is_null": "?",
    "doc_offsets": "<i8",
    "terminals": "<u4",
    "rules": None,
    "lengths": "<u4",
    "marks": "<i8",
    "sequence": None,
}
CHECKPOINT_INTERVAL = 1024
_MANIFEST_NUMERIC_COLUMNS = (
    "offset",
    "bytes",
    "first_id",
    "last_id",
    "documents",
    "n_tokens",
)
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(_MANIFEST_NUMERIC_COLUMNS, pa.int64())}
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize `docs` into shards under `path` in ascending `doc_id` order and return the manifest.

    Each text is encoded without added special tokens and followed by `eos_id`. A shard holds about
    `shard_bytes` of text. Texts are range-partitioned by `doc_id` in a single shuffle, and each
    partition becomes one file. `tokenizer_file` is read on the driver and shipped with the tasks.

    An empty text is encoded as just `eos_id`, and a text larger than `shard_bytes` gets its own
    shard. Rows with a null `doc_id` sort first. All rows with a duplicate `doc_id` are written, in
    an order that depends only on their texts. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = files.resolve_output_folder(spark, path)
    definition = Path(tokenizer_file).read_text("utf-8")
    job = uuid4()

    def encode(texts: pa.Array) -> RaggedArray:
        ids = _get_cached_encoder(job, definition).encode(texts)
        return RaggedArray.of(
            np.insert(ids.values, ids.offsets[1:], eos_id), ids.sizes + 1
        )

    def write_partition(batches: Batches) -> Batches:
        with ExitStack() as stack:
            for shard_index, batch in enumerate(
                rebatch_by_text_size(batches, shard_bytes)
            ):
                if shard_index == 0:
                    name, file = files.create_file(folder, shard_index, ".repair")
                    stack.enter_context(file)
                ids = encode(batch["text"])
                release_memory()
                yield _append_shard(name, file, batch["doc_id"], ids)
                release_memory()

    sorted_docs = (
        docs.select(doc_id(), row_hash(), text_or_empty())
        .repartitionByRange("doc_id", "row_hash")
        .sortWithinPartitions("doc_id", "row_hash")
        .select("doc_id", valid_utf8_text())
    )
    with with_shuffle_cleanup(spark), with_small_batches(spark), temporary_pins():
        shards = pin(
            map_batches(
                sorted_docs,
                write_partition,
                from_arrow_schema(_MANIFEST_SCHEMA).simpleString(),
            )
        )
        running_totals = with_running_values(
            shards, ["file", "offset"], sums={"start": F.col("n_tokens")}
        )
        manifest = running_totals.withColumn(
            "start", F.col("start") - F.col("n_tokens")
        )
        return files.commit_manifest(manifest, folder)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` per stored document.

    `ids` holds little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
    """
    folder, manifest = files.load_manifest(spark, path)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(manifest, partial(_read_shards, folder), schema)


class Shard:
    """Random-access reader for the token ids of the shard at `offset` in an open file."""

    def __init__(self, file: pa.NativeFile, offset: int = 0):
        header_bytes = len(MAGIC) + 8 * (1 + len(SECTIONS))
        header = file.read_at(header_bytes, offset)
        if len(header) < header_bytes or not header.startswith(MAGIC):
            raise ValueError("not a token shard")
        symbol_bytes, *counts = np.frombuffer(header[len(MAGIC) :], "<i8").tolist()
        self._file = file
        self._sections = {}
        position = offset + header_bytes
        for (name, dtype), count in zip(SECTIONS.items(), counts, strict=True):
            dtype = np.dtype(dtype or f"<u{symbol_bytes}")
            self._sections[name] = (position, count, dtype)
            position += count * dtype.itemsize
        if position > file.size():
            raise ValueError(
                f"a token shard lacks its last {position - file.size()} bytes"
            )

        self.doc_ids = pa.array(
            self._read("doc_ids"), mask=self._read("doc_id_is_null")
        )
        self.doc_offsets = self._read("doc_offsets")
        rules = self._read("rules").reshape(-1, 2)
        self.grammar = Grammar(self._read("terminals"), rules, self._read("lengths"))
        self._marks = self._read("marks")

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in `[start, stop)`. `stop` defaults to the end of this shard."""
        stop = self.doc_offsets[-1] if stop is None else stop
        first = np.searchsorted(self._marks, start, "right") - 1
        last = max(first, np.searchsorted(self._marks, stop))
        symbols = self._read(
            "sequence", first * CHECKPOINT_INTERVAL, last * CHECKPOINT_INTERVAL
        )
        return self.grammar.expand(symbols)[start - self._marks[first] :][
            : max(stop - start, 0)
        ]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in this shard."""
        return self.ids(self.doc_offsets[index], self.doc_offsets[index + 1])

    def _read(
        self, section: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        position, count, dtype = self._sections[section]
        read_count = (count if stop is None else min(stop, count)) - start
        content = self._file.read_at(
            read_count * dtype.itemsize, position + start * dtype.itemsize
        )
        return np.frombuffer(content, dtype)


@lru_cache(maxsize=1)
def _get_cached_encoder(job: object, definition: str) -> Encoder:
    """Return one encoder per worker and job, so that tasks share its word cache."""
    return Encoder(definition)


def _append_shard(
    name: str, file: pa.NativeFile, doc_ids: pa.Array, ids: RaggedArray
) -> pa.RecordBatch:
    grammar, sequence = compress(ids.values)
    checkpoints = np.arange(0, len(sequence), CHECKPOINT_INTERVAL)
    sections = {
        "doc_ids": doc_ids.fill_null(0),
        "doc_id_is_null": doc_ids.is_null(),
        "doc_offsets": ids.offsets,
        "terminals": grammar.terminals,
        "rules": grammar.rules.ravel(),
        "lengths": grammar.lengths,
        "marks": sizes_to_offsets(
            np.add.reduceat(grammar.lengths.take(sequence), checkpoints)
        )[:-1],
        "sequence": sequence,
    }
    contents = [
        np.asarray(sections[key], dtype or sequence.dtype)
        for key, dtype in SECTIONS.items()
    ]
    header = np.array([sequence.itemsize, *map(len, contents)], "<i8")
    offset = file.tell()
    size = sum(
        map(file.write, [MAGIC, *(part.tobytes() for part in [header, *contents])])
    )
    id_range = pc.min_max(doc_ids).as_py()
    entry = [
        name,
        offset,
        size,
        id_range["min"],
        id_range["max"],
        len(ids),
        len(ids.values),
    ]
    return pa.record_batch([[value] for value in entry], _MANIFEST_SCHEMA)


def _read_shards(folder: str, batches: Batches) -> Batches:
    # A worker that is reading shards has finished writing them, so its word cache can be freed.
    _get_cached_encoder.cache_clear()
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with files.open_file(folder, entry["file"]) as file:
            shard = Shard(file, entry["offset"])
            ids = RaggedArray(shard.ids().astype("<u4", copy=False), shard.doc_offsets)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + ids.offsets[:-1],
                "n_tokens": ids.sizes,
                "ids": to_binary(ids),
            }
        )
